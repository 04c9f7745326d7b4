"""String expressions: field splitting, word splitting, trimming, tokens."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace runs that separate words in free text.
WORD_SEPARATOR = r"\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_regex(literal: str) -> str:
    """A Java regex that matches ``literal`` exactly."""
    return re.sub(r"([\\.^$|?*+()\[\]{}-])", r"\\\1", literal)


def split_fields(c: Column | str, sep: str = ",", drop_trailing_empty: bool = True) -> Column:
    """Split at a literal separator with no quoting.

    With ``drop_trailing_empty`` the trailing empty fields are removed (so
    ``"a,b,,"`` gives two fields), as line-oriented parsers of delimited text
    usually do; interior empty fields are kept.
    """
    pat = quote_regex(sep)
    value = _col(c)
    if drop_trailing_empty:
        value = F.regexp_replace(value, rf"({pat})+\z", "")
    return F.split(value, pat, -1)


def split_words(c: Column | str, pattern: str = WORD_SEPARATOR) -> Column:
    """Words of a line: split at runs of ``pattern`` and drop empty tokens."""
    return F.filter(F.split(_col(c), pattern, -1), lambda w: w != F.lit(""))


def strip_control(c: Column | str) -> Column:
    """Remove leading and trailing characters with code point <= 32."""
    return F.regexp_replace(_col(c), r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def normalize_token(c: Column | str, token: str = "NA", replacement: str | None = "") -> Column:
    """Trim spaces; a value equal to ``token`` after trimming becomes ``replacement``.

    Nulls stay null.  Matching is exact and case-sensitive, so ``BANANA`` and
    ``NANA`` are left alone.
    """
    trimmed = F.trim(_col(c))
    return F.when(trimmed == F.lit(token), F.lit(replacement)).otherwise(trimmed)


def is_missing_token(c: Column | str, token: str = "NA") -> Column:
    """True for null, empty or blank cells and for cells equal to ``token`` after trimming."""
    trimmed = F.trim(_col(c))
    return F.coalesce(_col(c).isNull() | (trimmed == F.lit("")) | (trimmed == F.lit(token)), F.lit(True))
