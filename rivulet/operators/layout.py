"""Sampling and the physical layout of written outputs."""

from __future__ import annotations

import math
import os
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCHEME = "^[a-z0-9]+:/+"


def _uniform(df: DataFrame, seed: int) -> Column:
    """A number in [0, 1) for each row of a file: the same for the same seed, however the files are split.

    Files are told apart by their path below the folder that holds them all,
    so a copied table gives the same numbers.
    """
    # Spark writes a path's start in more than one way.
    common = os.path.commonprefix([re.sub(SCHEME, "", f).split("/")[:-1] for f in df.inputFiles()])
    parts = F.split(F.regexp_replace("_metadata.file_path", SCHEME, ""), "/")
    path = F.array_join(F.slice(parts, len(common) + 1, 1_000_000), "/")
    bits = F.xxhash64(F.lit(seed), path, F.col("_metadata.row_index"))
    return F.shiftrightunsigned(bits, 11) / F.lit(float(1 << 53))


def sample_bernoulli(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``; same seed, same rows.

    ``df`` is read from files: a row is known by its file and its place in it.
    """
    return df.where(_uniform(df, seed) < fraction)


def sample_with_replacement(df: DataFrame, mean: float, seed: int) -> DataFrame:
    """Repeat each row of files a Poisson(``mean``) number of times; same seed, same rows."""
    limits, chance, below = [], math.exp(-mean), 0.0
    while below + chance > below or len(limits) <= mean:
        below += chance
        limits.append(below)
        chance *= mean / len(limits)
    times = F.size(F.filter(F.array(*map(F.lit, limits)), lambda limit: limit <= F.col("_rv_draw")))
    drawn = df.select("*", _uniform(df, seed).alias("_rv_draw"))
    return drawn.select(*df.columns, F.explode(F.array_repeat(F.lit(1), times)).alias("_rv_copy")).drop("_rv_copy")


def write_compacted(df: DataFrame, path: str, n_files: int, fmt: str = "parquet") -> None:
    """Write the rows as ``n_files`` files (fewer only when there are fewer rows).

    ``df`` is read from files.  If these can be joined to ``n_files`` shares of
    similar size, each task copies its share straight from them.  Else a
    round-robin repartition spreads the rows evenly.
    """
    joined = df.coalesce(n_files)
    shares = [r["count"] for r in joined.groupBy(F.spark_partition_id().alias("share")).count().collect()]
    even = len(shares) == n_files and max(shares) <= 1.5 * min(shares)
    (joined if even else df.repartition(n_files)).write.format(fmt).mode("errorifexists").save(path)


def key_bucket(key: str, n: int):
    """Deterministic bucket ``0..n-1`` of a key column (64-bit xxhash)."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(n)).cast("int")


def write_key_buckets(df: DataFrame, path: str, key: str, n: int, bucket_col: str = "bucket", fmt: str = "parquet") -> DataFrame:
    """Write rows into ``n`` key buckets, one subfolder per bucket.

    Equal keys always share a bucket.  Adaptive execution sizes the writer
    tasks: it splits a bucket that holds a hot key and joins small ones.
    Returns the staged frame that was written.
    """
    staged = df.withColumn(bucket_col, key_bucket(key, n))
    staged.hint("rebalance", bucket_col).write.format(fmt).partitionBy(bucket_col).mode("errorifexists").save(path)
    return staged


def partition_profile(df: DataFrame, value: str) -> DataFrame:
    """Per physical partition: rows and the smallest and largest ``value`` (a size and skew report)."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(value).alias("min_value"), F.max(value).alias("max_value")
    )
