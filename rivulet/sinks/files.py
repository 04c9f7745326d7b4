"""CSV and text folder writers.  Each write goes to a new folder and fails if it exists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str, header: bool = True, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header line.

    Output is one file per partition; ``single_file`` coalesces to one file,
    which funnels the write through one task and is only for small outputs.
    Values are written exactly, surrounding spaces included; empty strings
    are quoted so that they read back distinct from nulls.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("errorifexists")
        .option("header", header)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_text_lines(df: DataFrame, path: str, line_col: str = "line") -> None:
    """Write one text line per row from the string column ``line_col``."""
    df.select(F.col(line_col).alias("value")).write.mode("errorifexists").text(path)
