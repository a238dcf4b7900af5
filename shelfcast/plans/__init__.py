"""Named queries over a directory of Parquet tables. Each takes ``(spark, data_dir)``.

Queries that write output use a new scratch directory that lasts until the application exits.
``shelfcast.jobs`` and ``shelfcast.streaming`` run the same logic in caller-specified directories.
Each ``*_sql`` module holds the DuckDB reference queries that the tests compare its PySpark counterpart against.
"""
