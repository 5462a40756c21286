"""Ready-to-run jobs.

Every job is a function ``(spark, data_dir, *, options) -> DataFrame``. Input tables are read by
name from ``data_dir``. Jobs that write files accept ``output_dir``; if it is omitted, they write to
a new directory under ``spark.checkpoint.dir`` and report its path.

The ``*_sql`` modules contain the DuckDB SQL reference implementations that tests compare against.
"""
