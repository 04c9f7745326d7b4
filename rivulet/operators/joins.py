"""Joins: inner equi-join, cogroup into lists, and zip by position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ordering import ordered_positions


def inner_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Rows of both sides with equal keys; null keys never match."""
    return left.join(right, left[left_key] == right[right_key], "inner")


def cogroup_lists(sides: dict[str, DataFrame], key: str, value: Column, name_format: str = "{}") -> DataFrame:
    """One row per non-null key of any side, with each side's values as an ascending list.

    Lists keep duplicates and put nulls last; a side without rows for a key
    gives an empty list.  Sides are tagged and unioned so a single shuffle
    groups them, and equal values are counted first so large groups move as
    ``(value, count)`` pairs.
    """
    tagged = None
    for tag, frame in sides.items():
        part = frame.select(F.col(key).alias("_rv_key"), value.alias("_rv_v"), F.lit(tag).alias("_rv_side"))
        tagged = part if tagged is None else tagged.unionByName(part)
    tagged = tagged.where(F.col("_rv_key").isNotNull())
    counted = tagged.groupBy("_rv_key", "_rv_side", "_rv_v").agg(F.count(F.lit(1)).alias("_rv_n"))
    pair = F.struct(F.col("_rv_v").alias("v"), F.col("_rv_n").alias("n"))
    grouped = counted.groupBy("_rv_key").agg(
        *[F.collect_list(F.when(F.col("_rv_side") == tag, pair)).alias(f"_rv_{i}") for i, tag in enumerate(sides)]
    )

    def expand(c: str) -> Column:
        ordered = F.array_sort(c, by_value_nulls_last)
        return F.flatten(F.transform(ordered, lambda p: F.array_repeat(p.getField("v"), p.getField("n").cast("int"))))

    return grouped.select(
        F.col("_rv_key").alias(key),
        *[expand(f"_rv_{i}").alias(name_format.format(tag)) for i, tag in enumerate(sides)],
    )


def by_value_nulls_last(a: Column, b: Column) -> Column:
    x, y = a.getField("v"), b.getField("v")
    return (
        F.when(x.isNull() & y.isNull(), 0)
        .when(x.isNull(), 1)
        .when(y.isNull(), -1)
        .when(x < y, -1)
        .when(x > y, 1)
        .otherwise(0)
    )


def zip_by_position(
    left: DataFrame,
    right: DataFrame,
    left_order: Sequence[Column],
    right_order: Sequence[Column],
    position_col: str = "position",
    strict: bool = False,
) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right``.

    Both sides are numbered with a range-partitioned sort and joined on the
    number; neither side needs equal partitioning.  Rows beyond the shorter
    side pair with nulls, or raise when ``strict``.
    """
    lpos = ordered_positions(left, left_order, position_col)
    rpos = ordered_positions(right, right_order, position_col)
    if strict:
        nl, nr = lpos.count(), rpos.count()
        if nl != nr:
            raise ValueError(f"zip needs equal sizes, got {nl} and {nr}")
    return lpos.join(rpos, position_col, "full_outer")


def cogroup_first(sides: dict[str, DataFrame], key: str, value: Column, order: Column, default=0, name_format: str = "{}") -> DataFrame:
    """One row per non-null key of any side with each side's first value (smallest ``order``), or ``default``.

    The sides are tagged and unioned so one shuffle groups them; each side
    keeps only its running ``min_by`` per key, so no group is collected.
    """
    tagged = None
    for tag, frame in sides.items():
        part = frame.select(F.col(key).alias("_rv_key"), value.alias("_rv_v"), order.alias("_rv_o"), F.lit(tag).alias("_rv_side"))
        tagged = part if tagged is None else tagged.unionByName(part)
    tagged = tagged.where(F.col("_rv_key").isNotNull())
    firsts = [
        F.min_by(F.col("_rv_v"), F.when(F.col("_rv_side") == tag, F.col("_rv_o"))).alias(f"_rv_{i}")
        for i, tag in enumerate(sides)
    ]
    grouped = tagged.groupBy("_rv_key").agg(*firsts)
    return grouped.select(
        F.col("_rv_key").alias(key),
        *[F.coalesce(F.col(f"_rv_{i}"), F.lit(default)).alias(name_format.format(tag)) for i, tag in enumerate(sides)],
    )
