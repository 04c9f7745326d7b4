"""Readings as files: sampling, compaction, key-bucketed layout and text export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.render import double_text
from rivulet.operators.layout import partition_profile, sample_bernoulli, sample_with_replacement, write_compacted, write_key_buckets
from rivulet.plans.sensors import dedup_readings
from rivulet.session import cut_lineage, workspace
from rivulet.sinks.files import write_text_lines
from rivulet.sources.tables import read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def readings_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Each reading row (replays included) kept independently with probability ``fraction``."""
    return sample_bernoulli(_raw(spark, data_dir), fraction, seed)


def readings_sample_with_replacement(spark: SparkSession, data_dir: str, mean: float = 2.0, seed: int = 17) -> DataFrame:
    """Each reading row repeated a Poisson(``mean``) number of times."""
    return sample_with_replacement(_raw(spark, data_dir), mean, seed)


def readings_compact_files(spark: SparkSession, data_dir: str, n_files: int = 4, out_dir: str | None = None) -> DataFrame:
    """All reading rows rewritten as ``n_files`` files in a new folder, read back."""
    out = out_dir or workspace(spark, "readings_compact")
    raw = _raw(spark, data_dir)
    write_compacted(raw, out, n_files)
    return spark.read.schema(raw.schema).parquet(out)


def readings_bucketed_write(spark: SparkSession, data_dir: str, n: int = 8, out_dir: str | None = None) -> DataFrame:
    """All reading rows written into ``n`` sensor buckets (one subfolder each), read back with ``bucket``."""
    out = out_dir or workspace(spark, "readings_buckets")
    raw = _raw(spark, data_dir)
    staged = write_key_buckets(raw, out, "sensor_id", n)
    return spark.read.schema(staged.schema).parquet(out).select(*raw.columns, "bucket")


def readings_partition_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and the smallest and largest ``seq`` per physical partition of the readings scan.

    A size and skew report of the input layout: uneven row counts show
    files or splits that will make uneven tasks.
    """
    return partition_profile(_raw(spark, data_dir), "seq")


def render_lines(readings_df: DataFrame) -> DataFrame:
    """``seq, line`` with line ``sensor_id,event_ms,temperature`` (empty temperature field when null)."""
    line = F.concat_ws(
        ",", F.col("sensor_id"), F.col("event_ms").cast("string"), F.coalesce(double_text("temperature"), F.lit(""))
    )
    return readings_df.select("seq", line.alias("line"))


def readings_export_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each reading (replays once) rendered as a comma-separated line and written to a text folder."""
    out = out_dir or workspace(spark, "readings_text")
    lines = cut_lineage(render_lines(dedup_readings(_raw(spark, data_dir))))
    write_text_lines(lines, out)
    return lines


# Reference SQL for the readings file jobs.
COMPACT_FILES_SQL = "SELECT * FROM readings"

EXPORT_TEXT_SQL = """
SELECT DISTINCT seq, sensor_id || ',' || CAST(event_ms AS VARCHAR) || ',' || coalesce(CAST(temperature AS VARCHAR), '') AS line
FROM readings
"""
