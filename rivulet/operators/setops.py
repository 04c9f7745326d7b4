"""Bag and set operations."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: Sequence[DataFrame], tags: Sequence[str] | None = None, tag_col: str = "source") -> DataFrame:
    """All rows of ``frames`` stacked by column position, duplicates kept.

    With ``tags``, each row records which input it came from in ``tag_col``.
    """
    if tags is not None:
        frames = [f.withColumn(tag_col, F.lit(t)) for f, t in zip(frames, tags)]
    return reduce(DataFrame.union, frames)


def intersect_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows present in both inputs."""
    return left.intersect(right)


def subtract_keep_duplicates(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose ``keys`` never occur in ``right``, with their repeats.

    Null keys match null keys.  ``right`` is reduced to its distinct keys
    before the anti join, which is all the join needs.
    """
    right_keys = right.select(*[F.col(k).alias(f"_rv_k{i}") for i, k in enumerate(keys)]).distinct()
    cond = [left[k].eqNullSafe(right_keys[f"_rv_k{i}"]) for i, k in enumerate(keys)]
    return left.join(right_keys, cond, "left_anti")


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` that are not rows of ``right``."""
    return left.subtract(right)
