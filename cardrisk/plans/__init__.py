"""Ready-to-run jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory holds the tables in ``cardrisk.schemas.TABLE_SCHEMAS`` as ``<name>.parquet`` and
is treated as read-only. Plans write any output to a new directory under ``spark.checkpoint.dir``.

Most plans have a matching ``*_SQL`` constant containing an equivalent DuckDB reference query. The
tests compare each plan's output against it.
"""
