"""Order-dependent operators that never funnel a table or a key into one task.

A DataFrame has no row order, so every operator here takes explicit ordering
columns.  Two building blocks keep the work distributed:

* :func:`ordered_positions` numbers rows in a global order with a range
  shuffle (sampled boundaries, so partitions stay balanced even when one key
  or one run of equal values holds a large share of the rows) and a small
  table of per-partition offsets.
* :func:`order_buckets` cuts the rows, in the order of their keys and their
  ordering column, into buckets of about equal row counts.  Window functions
  then run per ``(key, bucket)`` and a small per-bucket summary carries results
  across bucket edges, so a hot key is spread over many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.session import cut_lineage

BUCKET = "_rv_bucket"
# Rows a bucket should hold on average.
DEFAULT_ROWS_PER_BUCKET = 1_000_000


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner", never_null: Sequence[str] = ()) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left key columns only.

    Keys in ``never_null`` hold no nulls.  If both sides are partitioned alike
    by them, neither is shuffled.
    """
    if not keys:
        raise ValueError("join_on_keys needs at least one key")
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_rv_r_{k}")
    cond = [left[k] == renamed[f"_rv_r_{k}"] if k in never_null else left[k].eqNullSafe(renamed[f"_rv_r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_rv_r_{k}" for k in keys])


def ordered_positions(
    df: DataFrame, order_by: Sequence[Column], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in the order ``order_by``.

    Rows that tie on every ordering column get adjacent positions in an
    unspecified order.  Cost: one range shuffle plus an aggregate of one row
    per partition, which is broadcast (its size is the partition count).
    The sorted rows are needed twice (partition sizes, then positions) and a
    range shuffle may choose other borders each time, so they are written once
    to the shared folder and both reads use that copy.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    staged = df.withColumn("_rv_tie", F.monotonically_increasing_id())
    keys = list(order_by) + [F.col("_rv_tie").asc()]
    indexed = (
        staged.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rv_pid", F.spark_partition_id())
        .withColumn("_rv_rid", F.monotonically_increasing_id())
    )
    indexed = cut_lineage(indexed)
    sizes = indexed.groupBy("_rv_pid").agg(F.count(F.lit(1)).alias("_rv_n"))
    before = Window.orderBy("_rv_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_rv_pid", F.coalesce(F.sum("_rv_n").over(before), F.lit(0)).alias("_rv_offset"))
    local = F.col("_rv_rid") - F.shiftleft(F.col("_rv_pid").cast("bigint"), 33)
    return (
        indexed.join(F.broadcast(offsets), "_rv_pid")
        .withColumn(name, F.col("_rv_offset") + local + F.lit(1))
        .drop("_rv_tie", "_rv_pid", "_rv_rid", "_rv_offset")
    )


def order_buckets(
    df: DataFrame, keys: Sequence[str], order_col: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, rows: int | None = None
) -> DataFrame:
    """Add ``BUCKET``: consecutive ranges of ``(keys, order_col)`` with about ``rows_per_bucket`` rows each.

    A key's buckets ascend with ``order_col``, and its rows with equal values
    share a bucket.  Borders come from a sample of the rows, not from the
    span of the values, so a far-off value doesn't upset them.  The rows are
    written once to the shared folder, as a second reading could choose other
    borders.  ``rows`` is their number, if it is known.
    """
    buckets = -(-(df.count() if rows is None else rows) // rows_per_bucket)
    if buckets <= 1:
        return df.withColumn(BUCKET, F.lit(0))
    return cut_lineage(df.repartitionByRange(buckets, *keys, order_col).withColumn(BUCKET, F.spark_partition_id()))


_LOCAL = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
# How per-bucket results combine across buckets: counts add up, sums add up,
# extremes take the extreme.
_CARRY = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, local: Column, carry: Column) -> Column:
    if kind == "count":
        return F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
    if kind == "sum":
        return F.when(local.isNull() & carry.isNull(), F.lit(None)).otherwise(
            F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
        )
    if kind == "max":
        return F.greatest(local, carry)
    return F.least(local, carry)


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggs: dict[str, tuple],
    exclusive: bool = False,
    ties_share: bool = False,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    rows: int | None = None,
) -> DataFrame:
    """Running aggregates per key in the order ``order_cols``.

    ``aggs`` maps an output name to ``(kind, expression)`` or
    ``(kind, expression, frame)`` with kind one of ``sum``, ``count``
    (non-null values), ``max`` and ``min``.  The frame is every earlier row
    and, unless ``exclusive``, the row itself.  With frame ``range`` (or
    ``ties_share`` as the default) rows equal on ``order_cols[0]`` share one
    result (a RANGE frame); ``rows`` frames count rows one by one.  All
    frames are computed in the same pass.  Results are exact: each bucket is aggregated by a window and
    the totals of earlier buckets are added from a per-bucket summary.
    ``rows`` is the number of rows or a little more, if it is known.
    """
    rows = df.count() if rows is None else rows
    staged = order_buckets(df, keys, order_cols[0], rows_per_bucket, rows)
    part = list(keys) + [BUCKET]
    names = list(aggs)
    for name in names:
        staged = staged.withColumn(f"_rv_v_{name}", aggs[name][1])
    end = -1 if exclusive else 0
    windows = {
        "range": Window.partitionBy(*part).orderBy(order_cols[0]).rangeBetween(Window.unboundedPreceding, end),
        "rows": Window.partitionBy(*part).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, end),
    }
    default_frame = "range" if ties_share else "rows"
    local = staged.select(
        "*",
        *[
            _LOCAL[aggs[n][0]](f"_rv_v_{n}").over(windows[aggs[n][2] if len(aggs[n]) > 2 else default_frame]).alias(f"_rv_l_{n}")
            for n in names
        ],
    )
    helpers = [BUCKET] + [f"_rv_{p}_{n}" for n in names for p in ("v", "l", "c")]
    if rows <= rows_per_bucket:
        # One bucket has nothing to carry over.
        return local.withColumns({n: _combine(aggs[n][0], F.col(f"_rv_l_{n}"), F.lit(None)) for n in names}).drop(*helpers)
    summary = staged.groupBy(*part).agg(*[_LOCAL[aggs[n][0]](f"_rv_v_{n}").alias(f"_rv_s_{n}") for n in names])
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*part, *[_CARRY[aggs[n][0]](f"_rv_s_{n}").over(earlier).alias(f"_rv_c_{n}") for n in names])
    joined = join_on_keys(local, carry, part)
    for name in names:
        joined = joined.withColumn(name, _combine(aggs[name][0], F.col(f"_rv_l_{name}"), F.col(f"_rv_c_{name}")))
    return joined.drop(*helpers)


def keyed_positions(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    name: str = "position",
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its key in ``order_cols`` order."""
    out = running_aggregates(df, keys, order_cols, {name: ("count", F.lit(1))}, rows_per_bucket=rows_per_bucket)
    return out.withColumn(name, F.col(name).cast("bigint"))


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    wrap: bool = True,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """``out_col``: ``value_col`` or, when null, the nearest earlier non-null value.

    With ``wrap``, nulls before the first non-null value take the key's last
    non-null value, as if the order wrapped round.  ``order_col`` must be
    unique per key.
    """
    staged = order_buckets(df, keys, order_col, rows_per_bucket)
    part = list(keys) + [BUCKET]
    v, o = F.col(value_col), F.col(order_col)
    upto = Window.partitionBy(*part).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    local = staged.withColumn("_rv_local", F.last(v, ignorenulls=True).over(upto))
    summary = staged.groupBy(*part).agg(F.max_by(v, F.when(v.isNotNull(), o)).alias("_rv_last"))
    ordered = Window.partitionBy(*keys).orderBy(BUCKET)
    carry_cols = [F.last("_rv_last", ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("_rv_carry")]
    if wrap:
        whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        carry_cols.append(F.last("_rv_last", ignorenulls=True).over(whole).alias("_rv_wrap"))
    carry = summary.select(*part, *carry_cols)
    joined = join_on_keys(local, carry, part)
    chain = [v, F.col("_rv_local"), F.col("_rv_carry")] + ([F.col("_rv_wrap")] if wrap else [])
    out = joined.withColumn(out_col, F.coalesce(*chain))
    return out.drop(BUCKET, "_rv_local", "_rv_carry", "_rv_wrap")


def lookahead(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """``out_col``: the next row's ``value_col`` if that is not null, else the row's own.

    The last row of a key uses its own value.  ``order_col`` must be unique
    per key.
    """
    staged = order_buckets(df, keys, order_col, rows_per_bucket)
    part = list(keys) + [BUCKET]
    v, o = F.col(value_col), F.col(order_col)
    w = Window.partitionBy(*part).orderBy(order_col)
    local = staged.withColumn("_rv_next", F.lead(v).over(w)).withColumn("_rv_has_next", F.lead(F.lit(True)).over(w))
    summary = staged.groupBy(*part).agg(F.min_by(F.struct(v.alias("v")), o).alias("_rv_first"))
    following = Window.partitionBy(*keys).orderBy(BUCKET)
    carry = summary.select(*part, F.lead("_rv_first").over(following).getField("v").alias("_rv_next_bucket"))
    joined = join_on_keys(local, carry, part)
    nxt = F.when(F.col("_rv_has_next").isNotNull(), F.col("_rv_next")).otherwise(F.col("_rv_next_bucket"))
    out = joined.withColumn(out_col, F.coalesce(nxt, v))
    return out.drop(BUCKET, "_rv_next", "_rv_has_next", "_rv_next_bucket")


def rows_frame(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    preceding: int,
    aggs: dict[str, Column],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Window aggregates over ``ROWS BETWEEN preceding PRECEDING AND CURRENT ROW`` per key.

    ``aggs`` maps output names to aggregate expressions (``F.avg("x")`` ...).
    Rows are numbered per key, cut into position buckets, and the last
    ``preceding`` rows of each bucket are copied into the next bucket as
    context, so every frame is evaluated exactly without a per-key task.
    """
    numbered = keyed_positions(df, keys, order_cols, "_rv_pos", rows_per_bucket)
    return position_frame(numbered, keys, "_rv_pos", preceding, aggs, rows_per_bucket).drop("_rv_pos")


def position_frame(
    numbered: DataFrame, keys: Sequence[str], position: str, preceding: int, aggs: dict[str, Column], rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """As :func:`rows_frame`, for rows whose column ``position`` numbers them per key without gaps."""
    width, pos = max(rows_per_bucket, preceding + 1), F.col(position)
    slot = F.floor((pos - 1) / width)
    own = numbered.withColumn("_rv_pb", slot).withColumn("_rv_own", F.lit(True))
    halo = (
        numbered.where(F.pmod(pos - 1, F.lit(width)) >= width - preceding)
        .withColumn("_rv_pb", slot + 1)
        .withColumn("_rv_own", F.lit(False))
    )
    both = own.unionByName(halo) if preceding > 0 else own
    w = Window.partitionBy(*keys, "_rv_pb").orderBy(position).rowsBetween(-preceding, 0)
    out = both.select("*", *[agg.over(w).alias(name) for name, agg in aggs.items()]).where(F.col("_rv_own"))
    return out.drop("_rv_pb", "_rv_own")


def range_frame(
    df: DataFrame, keys: Sequence[str], order_col: str, lower: int, aggs: dict[str, Column], frames_per_bucket: int = 8
) -> DataFrame:
    """Window aggregates over ``RANGE BETWEEN lower PRECEDING AND CURRENT ROW`` per key.

    The frame of a row at ``t`` is every row of its key with ``order_col`` (an
    integer) in ``[t - lower, t]``, equal values included.  Each key is cut into
    buckets that span ``frames_per_bucket`` frames, however many rows it has,
    and rows within ``lower`` of a bucket's end are copied into the next
    bucket as context.
    """
    o, width = F.col(order_col), frames_per_bucket * (lower + 1)
    own = df.withColumn(BUCKET, F.floor(o / width)).withColumn("_rv_own", F.lit(True))
    halo = (
        own.where(F.pmod(o, F.lit(width)) >= width - lower).withColumn(BUCKET, F.col(BUCKET) + 1).withColumn("_rv_own", F.lit(False))
    )
    w = Window.partitionBy(*keys, BUCKET).orderBy(order_col).rangeBetween(-lower, 0)
    out = own.unionByName(halo).select("*", *[agg.over(w).alias(name) for name, agg in aggs.items()]).where(F.col("_rv_own"))
    return out.drop(BUCKET, "_rv_own")


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    gap: int,
    aggs: dict[str, Column],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    end_col: str | None = None,
) -> DataFrame:
    """Per key, sessions of rows whose consecutive ``time_col`` values are at most ``gap`` apart.

    Returns one row per key and session: ``session_start`` (first time),
    ``session_end`` (last time plus ``gap``) and ``aggs`` over its rows.  With
    ``end_col`` a row lasts from ``time_col`` to it, as an earlier session does,
    and joins what lies within ``gap`` of either.  The
    previous time of each row and the running count of session breaks are
    bucketed running scans, so a key with a very long history is spread over
    many tasks.
    """
    order, end = [time_col, tiebreak_col], end_col or time_col
    with_prev = running_aggregates(df, keys, order, {"_rv_prev": ("max", F.col(end))}, exclusive=True, rows_per_bucket=rows_per_bucket)
    breaks = F.when(F.col("_rv_prev").isNull() | (F.col(time_col) - F.col("_rv_prev") > gap), 1).otherwise(0)
    numbered = running_aggregates(
        with_prev.withColumn("_rv_break", breaks), keys, order, {"_rv_session": ("sum", F.col("_rv_break"))}, rows_per_bucket=rows_per_bucket
    )
    return numbered.groupBy(*keys, "_rv_session").agg(
        F.min(time_col).alias("session_start"),
        (F.max(end) + F.lit(gap)).alias("session_end"),
        *[agg.alias(name) for name, agg in aggs.items()],
    ).drop("_rv_session")
