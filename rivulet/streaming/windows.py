"""Time windows over a stream whose readings all count, however late they come.

A micro-batch is summed up per key and window, and these sums are recorded.
Windows that several batches touched are merged when the result is read, so
nothing is held between batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.streaming.runner import BATCH_COL, keep_summaries, read_batches

START, BLOCK, TIME = "_rv_start", "_rv_block", "_rv_time"
# Windows' lengths that a block of one key's rows spans.
WINDOWS_PER_BLOCK = 16


def microseconds(df: DataFrame, interval: str) -> int:
    """Length of an interval such as ``10 seconds``."""
    end = F.window(F.timestamp_micros(F.lit(0)), interval)["end"]
    return df.sparkSession.range(1).select(F.unix_micros(end)).first()[0]


def floor(time: Column, step: int) -> Column:
    """The last multiple of ``step`` up to ``time``."""
    return time - F.pmod(time, F.lit(step))


def keep_windows(
    stream: DataFrame,
    out_dir: str,
    key: str,
    time: Column,
    unique: str,
    size: str,
    values: dict[str, tuple[Column, str]],
    slide: str | None = None,
    disorder: str | None = None,
) -> DataFrame:
    """``values`` per ``key`` and window ``[start, start + size)``, for every start that is a multiple of ``slide``.

    ``time`` is in microseconds.  ``values`` maps a name to what a row
    contributes and the aggregate (``sum``, ``min`` or ``max``) that joins
    contributions.  Rows are dealt out in blocks of a key's time, and those
    near a block's start also go to the block before, whose last windows reach
    over.  So a row is shuffled about once, however many windows hold it.

    With ``disorder``, windows that ended that long before the newest time of
    all earlier micro-batches are closed: later rows don't count in them.

    Returns ``key``, ``window_start``, ``window_end`` and the values.
    """
    width = microseconds(stream, size)
    step = microseconds(stream, slide) if slide else width
    allowed = microseconds(stream, disorder) if disorder else None
    span = -(-WINDOWS_PER_BLOCK * width // step) * step
    names = {**values, **({TIME: (F.col(TIME), "max")} if disorder else {})}

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy(key, START).agg(*[getattr(F, kind)(name).alias(name) for name, (_, kind) in names.items()])

    def windows(rows: DataFrame, batch_id: int) -> DataFrame:
        t = F.col(TIME)
        newest = floor(t, step)
        if width == step:
            placed = rows.withColumn(START, newest)
        else:
            oldest = newest - F.floor((width - 1 - F.pmod(t, F.lit(step))) / step) * step
            placed = rows.withColumn(START, F.explode(F.sequence(oldest, newest, F.lit(step))))
            placed = placed.where(floor(F.col(START), span) == F.col(BLOCK))
        # A block's rows lie in one task, so grouping by it too needs no shuffle.
        shares = placed.select(key, BLOCK, START, *[value.alias(name) for name, (value, _) in names.items()])
        found = shares.groupBy(key, BLOCK, START).agg(*[getattr(F, kind)(name).alias(name) for name, (_, kind) in names.items()]).drop(BLOCK)
        if allowed is None or not batch_id:
            return found
        earlier = read_batches(stream.sparkSession, out_dir, found.schema).where(F.col(BATCH_COL) < batch_id)
        closed = earlier.agg(F.max(TIME)).first()[0]
        return found if closed is None else found.where(F.col(START) + width > closed - allowed)

    timed = stream.withColumn(TIME, time).where(F.col(TIME).isNotNull())
    own = floor(F.col(TIME), span)
    reach = F.pmod(F.col(TIME), F.lit(span)) < width - step
    blocks = F.explode(F.when(reach, F.array(own, own - span)).otherwise(F.array(own))) if width > step else own
    result = keep_summaries(timed.withColumn(BLOCK, blocks), out_dir, unique, windows, merge, [key, BLOCK])
    start = F.col(START)
    return result.select(key, F.timestamp_micros(start).alias("window_start"), F.timestamp_micros(start + width).alias("window_end"), *values)
