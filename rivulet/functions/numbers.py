"""Numeric parsing of text columns, rounding and percentage text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.functions.render import double_text

# Optional sign followed by ASCII digits, anchored at the true end of input.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
UNSIGNED_PATTERN = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str, trim: bool = True) -> Column:
    """The base-10 integer written in ``c`` (spaces trimmed), else null.

    Decimal points, words and values outside the 32-bit range give null; a
    strict regex check comes first because a plain cast accepts more forms.
    """
    text = F.trim(_col(c)) if trim else _col(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_long(c: Column | str, trim: bool = True) -> Column:
    """As :func:`parse_int`, for 64-bit integers."""
    text = F.trim(_col(c)) if trim else _col(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_number(c: Column | str) -> Column:
    """The decimal number written in ``c`` after trimming spaces, as a double; null if it is not one.

    Forms that only a cast knows (``12d``, ``0x1p3``, ``NaN``, ``Infinity``) are not numbers.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def round_half_even(c: Column | str, scale: int = 2) -> Column:
    """Half-even rounding of the decimal form of a double (``1.015`` gives ``1.02``)."""
    return F.bround(_col(c), scale)


def ratio_percent_text(part: Column | str, total: Column | str, scale: int = 2) -> Column:
    """``part / total * 100`` rounded half-even, as text with a ``%`` suffix.

    ``1`` of ``2`` gives ``50.0%``.  Null when either side is null or
    ``total`` is zero.
    """
    ratio = F.try_divide(_col(part).cast("double"), _col(total).cast("double")) * F.lit(100.0)
    return F.concat(double_text(round_half_even(ratio, scale)), F.lit("%"))
