"""Table sources and sinks: declared layouts, Parquet and CSV directories, the catalog and working directories."""
