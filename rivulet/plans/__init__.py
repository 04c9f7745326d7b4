"""End-to-end jobs over named input tables.

Each public job takes ``(spark, data_dir)`` and reads its inputs as
``<data_dir>/<table>.parquet``; jobs with side outputs (CSV folders, tables,
stream sinks) write them under a new folder below ``spark.checkpoint.dir``
and return the result as a DataFrame.  The module-level ``*_SQL`` constants
state the same results in plain SQL over the input tables; the tests run them
in DuckDB and compare.
"""
