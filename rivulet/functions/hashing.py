"""The 32-bit polynomial string hash, computed with built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 1 << 32
_TWO_31 = 1 << 31


def _signed32(unsigned: Column) -> Column:
    return F.when(unsigned >= F.lit(_TWO_31), unsigned - F.lit(_TWO_32)).otherwise(unsigned)


def java_string_hash(c: Column | str) -> Column:
    """``h = 31*h + unit`` over the UTF-16 code units of the string, as a signed 32-bit int.

    The string is encoded as UTF-16BE, cut into 16-bit units and folded with
    ``aggregate`` while keeping ``h`` reduced modulo 2^32 in a 64-bit long.
    """
    col = F.col(c) if isinstance(c, str) else c
    hexed = F.hex(F.encode(col, "UTF-16BE"))
    units = F.transform(
        F.sequence(F.lit(0), F.floor(F.length(hexed) / 4).cast("int") - 1),
        lambda i: F.conv(F.substring(hexed, i * 4 + 1, 4), 16, 10).cast("bigint"),
    )
    folded = F.aggregate(
        F.when(F.length(hexed) > 0, units).otherwise(F.array().cast("array<bigint>")),
        F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * 31 + u, F.lit(_TWO_32)),
    )
    return F.when(col.isNotNull(), _signed32(folded).cast("int"))


def scaled_key_hash(c: Column | str, factor: int = 22, offset: int = -10000) -> Column:
    """``hash(s) * factor + offset`` wrapped to a signed 32-bit integer."""
    h = java_string_hash(c).cast("bigint")
    return _signed32(F.pmod(h * F.lit(factor) + F.lit(offset), F.lit(_TWO_32))).cast("int")
