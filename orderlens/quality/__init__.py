"""Data-quality rules, structural checks for the six fact tables, and reporting of check results."""
