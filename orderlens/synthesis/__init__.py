"""Synthetic load-test data of any size, generated from the caller's dimension tables.

This package only samples raw inputs, such as customers, products, lead times and lost quantities. Business rules
are applied by the same operators that build the real tables, which keeps synthetic and real data consistent.
"""
