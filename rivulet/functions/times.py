"""Parsing and formatting of date-times written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first-free, 24-hour pattern of visit logs, e.g. 2015/5/12 9:19.
VISIT_TIME_FORMAT = "yyyy/M/d H:mm"


def parse_time(c: Column | str, fmt: str = VISIT_TIME_FORMAT) -> Column:
    """Timestamp from text in ``fmt`` (session time zone); null when it does not parse."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_to_timestamp(col, F.lit(fmt))


def format_time(c: Column | str, fmt: str = VISIT_TIME_FORMAT) -> Column:
    """Text of a timestamp in ``fmt``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, fmt)
