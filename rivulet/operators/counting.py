"""Count-based windows and changelogs over keyed, ordered rows, in batch.

These serve whole tables; streams keep such results up to date in slots.  Rows
are numbered per key with the bucketed positions of
:mod:`rivulet.operators.ordering`, so a key holding a large share of the rows
is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.ordering import DEFAULT_ROWS_PER_BUCKET, keyed_positions, position_frame


def count_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    size: int,
    aggs: dict[str, Column],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Per key, ``aggs`` over each full block of ``size`` consecutive rows; an incomplete tail block is left out.

    Output: ``keys``, ``block_no`` (from 0) and the aggregates.
    """
    numbered = keyed_positions(df, keys, order_cols, "_rv_pos", rows_per_bucket)
    blocks = numbered.groupBy(*keys, F.floor((F.col("_rv_pos") - 1) / size).alias("block_no")).agg(
        F.count(F.lit(1)).alias("_rv_n"), *[agg.alias(name) for name, agg in aggs.items()]
    )
    return blocks.where(F.col("_rv_n") == size).drop("_rv_n")


def count_slides(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    size: int,
    slide: int,
    aggs: dict[str, Column],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Per key, at every ``slide``-th row, ``aggs`` over the last ``size`` rows (short at the start).

    Output: ``keys``, ``end_no`` (the row number that closes the window) and
    the aggregates.
    """
    numbered = keyed_positions(df, keys, order_cols, "_rv_no", rows_per_bucket)
    framed = position_frame(numbered, keys, "_rv_no", size - 1, aggs, rows_per_bucket)
    fired = framed.where(F.pmod(F.col("_rv_no"), F.lit(slide)) == 0)
    return fired.select(*keys, F.col("_rv_no").alias("end_no"), *aggs)


def count_changelog(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], count_col: str = "count", rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """The retract/add changelog of each key's running row count.

    Row k of a key gives ``(change_no=2k-1, is_add=true, k)`` and, when
    ``k > 1``, first ``(change_no=2k-2, is_add=false, k-1)``.
    """
    return changes_of_counts(keyed_positions(df, keys, order_cols, "_rv_k", rows_per_bucket), keys, F.col("_rv_k"), count_col)


def changes_of_counts(numbered: DataFrame, keys: Sequence[str], k: Column, count_col: str = "count") -> DataFrame:
    """The changes that each row makes as the ``k``-th of its key."""
    changes = F.array(
        F.struct((2 * k - 1).alias("change_no"), F.lit(True).alias("is_add"), k.alias(count_col)),
        F.struct((2 * k - 2).alias("change_no"), F.lit(False).alias("is_add"), (k - 1).alias(count_col)),
    )
    exploded = numbered.select(*keys, F.inline(changes))
    return exploded.where(F.col(count_col) > 0)
