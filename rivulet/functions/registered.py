"""Functions registered by name so that query text can call them.

The scalar hash and the word-splitting table function are SQL functions:
their bodies are built-in expressions, so they run inside generated code with
no Python round trip.  The mean aggregate is a grouped pandas function that
merges partial ``(mean, count)`` states, so it only ever sees a handful of
rows per group.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# 32-bit polynomial string hash over UTF-16 code units (h = 31*h + unit).
STRING_HASH32_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION string_hash32(s STRING) RETURNS INT RETURN
  CAST(
    CASE WHEN s IS NULL THEN NULL
         WHEN s = '' THEN 0
         ELSE (
           SELECT CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END
           FROM (SELECT aggregate(
                   transform(sequence(0, length(hex(encode(s, 'UTF-16BE'))) DIV 4 - 1),
                             i -> CAST(conv(substr(hex(encode(s, 'UTF-16BE')), i * 4 + 1, 4), 16, 10) AS BIGINT)),
                   CAST(0 AS BIGINT),
                   (acc, u) -> pmod(acc * 31 + u, 4294967296)) AS h)
         )
    END AS INT)
"""

# hash * factor - 10000, wrapped to a signed 32-bit integer.
KEY_HASH_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION key_hash(s STRING, factor INT) RETURNS INT RETURN
  CAST(
    CASE WHEN pmod(CAST(string_hash32(s) AS BIGINT) * factor - 10000, 4294967296) >= 2147483648
         THEN pmod(CAST(string_hash32(s) AS BIGINT) * factor - 10000, 4294967296) - 4294967296
         ELSE pmod(CAST(string_hash32(s) AS BIGINT) * factor - 10000, 4294967296)
    END AS INT)
"""

# Pieces of a string split at a literal separator: trailing empty pieces are
# dropped, leading and interior ones kept; an empty string or one made only of
# separators has no pieces.
SPLIT_WORDS_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION split_words(s STRING, sep STRING)
RETURNS TABLE (position INT, word STRING, word_length INT)
RETURN
  SELECT p + 1, w, char_length(w)
  FROM (
    SELECT posexplode(
      CASE WHEN regexp_replace(s, concat('(\\\\Q', sep, '\\\\E)+\\\\z'), '') = '' THEN array()
           ELSE split(regexp_replace(s, concat('(\\\\Q', sep, '\\\\E)+\\\\z'), ''), concat('\\\\Q', sep, '\\\\E'), -1)
      END) AS (p, w)
  )
"""


def register_key_hash(spark: SparkSession) -> None:
    """Register ``string_hash32(s)`` and ``key_hash(s, factor)``."""
    spark.sql(STRING_HASH32_SQL)
    spark.sql(KEY_HASH_SQL)


def register_split_words(spark: SparkSession) -> None:
    """Register the table function ``split_words(s, sep)``."""
    spark.sql(SPLIT_WORDS_SQL)


class MeanState:
    """The ``(sum, count)`` state of a mean: create, add values, merge states, finish."""

    @staticmethod
    def create() -> tuple[float, int]:
        return 0.0, 0

    @staticmethod
    def add(state: tuple[float, int], values: pd.Series) -> tuple[float, int]:
        present = values.dropna()
        return state[0] + float(present.sum()), state[1] + int(present.count())

    @staticmethod
    def merge_means(means: pd.Series, counts: pd.Series) -> float | None:
        mask = counts.fillna(0) > 0
        n = counts[mask].sum()
        if n == 0:
            return None
        return float((means[mask] * counts[mask]).sum() / n)

    @staticmethod
    def finish(state: tuple[float, int]) -> float | None:
        return state[0] / state[1] if state[1] else None


def register_mean_merge(spark: SparkSession, name: str = "merge_means") -> None:
    """Register the aggregate ``name(mean, count)``: the mean of partial means weighted by their counts."""

    @F.pandas_udf(DoubleType())
    def merge_means(means: pd.Series, counts: pd.Series) -> float:
        return MeanState.merge_means(means, counts)

    spark.udf.register(name, merge_means)


def register_mean(spark: SparkSession, name: str = "mean_value") -> None:
    """Register the aggregate ``name(value)``: the mean of a column's non-null values, null without any.

    A Python aggregate sees a whole group at once.  For groups of any size, take
    it per key and a salt first and join the parts with :func:`register_mean_merge`.
    """

    @F.pandas_udf(DoubleType())
    def mean_value(values: pd.Series) -> float:
        return MeanState.finish(MeanState.add(MeanState.create(), values))

    spark.udf.register(name, mean_value)
