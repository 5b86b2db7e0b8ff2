"""Entry points. Each takes a session and a source (see ``orderlens.sources.tables``) and returns a DataFrame.

``questions`` and ``analyses`` are read-only. ``jobs`` also write to ``output_dir`` (default: a new shared directory).
"""
