"""Sorting, global top-k and top-n per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order_by`` order, numbered 1..n.

    Ties take distinct ranks, so repeated values count separately.  Spark
    plans ``row_number() <= n`` as a group limit applied before the shuffle,
    so each task sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, numbered 1..k.

    Planned as a distributed take-ordered (each task keeps its own top k);
    only the final ``k`` rows are numbered, in one small partition.
    """
    head = df.orderBy(*order_by).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))


def extreme_rows(df: DataFrame, value: str, tiebreak: str, payload: Sequence[str], kind_col: str = "kind") -> DataFrame:
    """Two rows: ``min`` and ``max`` of ``value``; ties go to the smallest ``tiebreak``.

    One aggregation pass with ``min_by`` / ``max_by`` over the whole rows.
    """
    record = F.struct(*[F.col(c) for c in payload])
    low = F.min_by(record, F.struct(F.col(value), F.col(tiebreak)))
    high = F.max_by(record, F.struct(F.col(value), -F.col(tiebreak)))
    both = df.where(F.col(value).isNotNull()).agg(low.alias("min"), high.alias("max"))
    rows = F.array(
        F.struct(F.lit("min").alias(kind_col), F.col("min").alias("r")),
        F.struct(F.lit("max").alias(kind_col), F.col("max").alias("r")),
    )
    exploded = both.select(F.inline(rows)).where(F.col("r").isNotNull())
    return exploded.select(kind_col, *[F.col("r").getField(c).alias(c) for c in payload])
