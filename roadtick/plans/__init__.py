"""Ready-to-run jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

``data_dir`` holds the Parquet tables listed in ``roadtick.schemas.TABLES``. Jobs that write use
a new directory under ``spark.checkpoint.dir`` and never modify their input. Each module has a
matching ``*_sql`` module with equivalent DuckDB queries that tests use as a reference.
"""
