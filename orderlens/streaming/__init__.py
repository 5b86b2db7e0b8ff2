"""Tables maintained incrementally with Structured Streaming.

Each module has three entry points. ``start_...`` takes any streaming DataFrame and returns the running query, a table
accessor opens its sink table, and ``stream_...`` processes all available Parquet files in a folder and returns the
result. A stream restarted with the same output folder resumes from its checkpoint.

No stream uses a watermark, because rows can arrive months late and must still be included. State is kept per business
key, is partially aggregated before the shuffle, and does not grow with duplicate rows. ``build_session`` configures
RocksDB as the state store.
"""
