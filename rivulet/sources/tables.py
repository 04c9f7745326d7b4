"""Readers for the inputs the jobs consume.

All readers return lazy DataFrames; filters and projections applied later are
pushed into the scan by Catalyst (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_text_lines(spark: SparkSession, path: str, with_file: bool = True) -> DataFrame:
    """One row per line of the text files at ``path`` (a file, folder or glob).

    Columns: ``line`` and, when ``with_file``, ``file_name`` (the base name of
    the source file).
    """
    df = spark.read.text(path).withColumnRenamed("value", "line")
    if with_file:
        df = df.withColumn("file_name", F.regexp_extract(F.input_file_name(), r"([^/]*)$", 1))
    return df


def read_csv_header(spark: SparkSession, path: str, encoding: str = "UTF-8", trim_names: bool = True) -> DataFrame:
    """CSV with a header line; every column is read as a string.

    Header names are trimmed (files written by hand often carry spaces after
    the delimiter).  Any Hadoop URI works (``hdfs://``, ``s3a://``, ``file:``).
    Non-UTF encodings such as GBK need ``spark.sql.legacy.javaCharsets=true``.
    """
    df = spark.read.option("header", True).option("encoding", encoding).option("inferSchema", False).csv(path)
    if trim_names:
        df = df.toDF(*[c.strip() for c in df.columns])
    return df


def read_csv_headerless(spark: SparkSession, path: str, names: list[str] | None = None, encoding: str = "UTF-8") -> DataFrame:
    """CSV without a header: columns ``_c0.._cN`` or ``names``; a header line stays data."""
    df = spark.read.option("header", False).option("encoding", encoding).csv(path)
    return df.toDF(*names) if names else df


def read_csv_typed(spark: SparkSession, path: str, schema: str, view: str | None = None) -> DataFrame:
    """CSV read with a declared DDL schema, optionally registered as a temp view."""
    df = spark.read.schema(schema).option("header", False).csv(path)
    if view:
        df.createOrReplaceTempView(view)
    return df


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A whole relational table over JDBC.

    Pass ``partition_column`` with bounds and ``num_partitions`` to read in
    parallel range slices instead of through one connection.
    """
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)
