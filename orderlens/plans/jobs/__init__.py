"""Jobs that build, validate, modify and publish datasets.

Each job writes full tables to ``output_dir``, overwriting its previous output, and returns their main columns or a
summary read back from the written tables. Jobs refuse to overwrite their input and are safe to rerun if interrupted.
If ``output_dir`` is omitted, a new folder under ``spark.checkpoint.dir`` is used. Jobs that run checks log every
failure and, with ``strict=True``, raise ``ChecksFailed`` after completing their work.
"""
