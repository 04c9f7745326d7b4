"""Streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_files_glob(name: str) -> str:
    """File names that hold the table ``name``: ``name.parquet`` and its parts ``name-<part>.parquet``."""
    return f"{name}{{,-*}}.parquet"


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir`` read as a stream.

    The table is either a folder ``name.parquet/`` of part files or a file
    ``name.parquet`` with later parts ``name-<part>.parquet`` beside it; new
    files become new micro-batches, in file-time order.
    """
    base = data_dir.rstrip("/")
    pattern = table_files_glob(name)
    batch = spark.read.parquet(f"{base}/{pattern}")
    folder_table = any(f"/{name}.parquet/" in f for f in batch.inputFiles())
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if folder_table:
        return reader.parquet(f"{base}/{name}.parquet")
    return reader.option("pathGlobFilter", pattern).parquet(base)


def kafka_stream(spark: SparkSession, servers: str, topic: str, **options) -> DataFrame:
    """Messages of a Kafka topic with ``value`` as text (needs the Kafka connector on the classpath)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .options(**options)
        .load()
    )
    return raw.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("msg_ts"),
        F.col("value").cast("string").alias("value"),
    )


def parse_csv_messages(messages: DataFrame, schema_ddl: str, value_col: str = "value") -> DataFrame:
    """Typed columns parsed from CSV text messages with a declared schema.

    Fields that do not fit their type become null, and so do empty fields
    (quoted or not).
    """
    parsed = F.from_csv(F.col(value_col), schema_ddl, {"mode": "PERMISSIVE"})
    return messages.select("*", parsed.alias("_rv_csv")).select(*messages.columns, "_rv_csv.*")
