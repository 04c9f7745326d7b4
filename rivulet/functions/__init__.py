"""Column expressions built only from Spark's built-in functions."""

from rivulet.functions.hashing import java_string_hash, scaled_key_hash
from rivulet.functions.numbers import parse_int, parse_long, parse_number, ratio_percent_text, round_half_even
from rivulet.functions.strings import (
    is_missing_token,
    normalize_token,
    split_fields,
    split_words,
    strip_control,
)
from rivulet.functions.times import format_time, parse_time

__all__ = [
    "java_string_hash",
    "scaled_key_hash",
    "parse_int",
    "parse_long",
    "parse_number",
    "round_half_even",
    "ratio_percent_text",
    "split_fields",
    "split_words",
    "strip_control",
    "normalize_token",
    "is_missing_token",
    "parse_time",
    "format_time",
]
