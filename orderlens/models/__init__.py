"""Models trained on delivery history: lead time, late-shipment probability and order cut risk.

Each model is a directory of Parquet tables. ``fit`` writes it and ``score`` reads it, so scoring needs no retraining,
and tables that grow with the catalog are joined like any other instead of being serialized to every task.
"""
