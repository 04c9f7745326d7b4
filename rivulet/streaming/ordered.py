"""Results over ordered readings of a stream, kept up to date as messages come in.

Results that depend on the order of rows change from the earliest new row on.
Readings and results lie in slots of the ordering column, and each key's last
rows in a slot are kept with their running totals.  A micro-batch therefore
reads the slots from its earliest row on and, of those before, only the few
rows per key that its frames reach back to.  When messages come in order, that
is the newest slot alone.  A late one changes later results as if it had come
in time.

Slots are worked out in blocks: a range of the ordering column for a share of
the keys.  A block's rows are brought together once; all else happens where they
are.  What blocks need of earlier ones, totals and a few last rows, is gathered
per block and sent to the rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from rivulet.operators.ordering import DEFAULT_ROWS_PER_BUCKET, join_on_keys
from rivulet.operators.ranking import top_n_per_group
from rivulet.session import written
from rivulet.streaming.runner import for_each_batch
from rivulet.streaming.slots import SLOT, SlotTables, pick

# Added to every row: its place and its key's totals up to it, and whether it belongs to an earlier block.
NUMBER, TOTAL, PRESENT, EARLIER = "number", "total", "present", "earlier"
BLOCK = "_rv_block"
# A block spans at least this many frames, so that few rows are copied to the next one.
FRAMES_PER_BLOCK = 8
# Rows that a task gets on average, and a block at most where slots and keys are alike.
ROWS_PER_TASK = 100_000


def in_block(key: str, *order: str) -> WindowSpec:
    """A key's rows of one block in their order, for frames within ``results`` of :func:`keep_ordered`."""
    return Window.partitionBy(key, BLOCK).orderBy(*(order or [NUMBER]))


def keep_ordered(
    stream: DataFrame,
    out_dir: str,
    key: str,
    order: Sequence[str],
    value: str,
    slot_width: int,
    results: Callable[[DataFrame], DataFrame],
    rows_back: int = 1,
    span_back: int = 0,
    rows_per_block: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Apply ``results`` to the rows of a stream in the order ``order`` of each ``key``, and return them all.

    ``results`` gets rows with ``number`` (their place in the key's history,
    from 1), ``total`` and ``present`` (sum and count of ``value`` so far), and
    ``earlier``: true for rows before the block, which only complete frames.
    These are the key's last ``rows_back`` rows, with their number but no totals,
    or with ``span_back`` all rows within so many units of ``order[0]``, with
    neither.  Frames are windows :func:`in_block`.  The rows returned keep the
    column ``SLOT``.  Exact copies of a message count once.
    """
    spark, base = stream.sparkSession, stream.schema
    running = [StructField(NUMBER, LongType()), StructField(TOTAL, base[value].dataType), StructField(PRESENT, LongType())]
    numbered = StructType([*base.fields, *running])
    places = [StructField(EARLIER, BooleanType()), StructField(BLOCK, LongType()), StructField(SLOT, LongType())]
    shape = results(spark.createDataFrame([], StructType([*numbered.fields, *places]))).drop(SLOT).schema
    tables = SlotTables(spark, f"{out_dir}/tables", {"rows": base, "ends": numbered, "results": shape})
    others = [c for c in base.names if c != key]
    place = F.col(order[0])

    def handle(batch: DataFrame, batch_id: int) -> None:
        slots = tables.slots(batch_id)
        slot = F.floor(place / slot_width)
        sizes = {r[0]: r[1] for r in batch.where(place.isNotNull()).groupBy(slot).count().collect()}
        if not sizes:
            tables.commit(batch_id, slots)
            return
        first, count = min(sizes), sum(sizes.values())
        # A join by block and key leaves rows that are partitioned by block where they are.  Holds for this stream's own session only.
        batch.sparkSession.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
        start = first * slot_width - span_back
        stored = pick(slots, [s for s in slots if s >= (start // slot_width if span_back else first)])
        rows = batch.where(place.isNotNull())
        if stored:
            found = tables.read("rows", stored).where(place >= start).drop(SLOT)
            rows, count = rows.unionByName(found), count + found.count()

        # Ranges per slot, and shares of the keys per range.  Few blocks to a slot save many small files.
        per_slot = count / len(sizes.keys() | stored.keys())
        ranges = max(1, min(round(per_slot / rows_per_block), slot_width // (FRAMES_PER_BLOCK * (span_back + 1))))
        shares = math.ceil(per_slot / ranges / ROWS_PER_TASK)
        # With a single task, Spark would shuffle again after the union below.
        tasks = max(2, math.ceil(count / ROWS_PER_TASK))
        parts = ranges * shares

        def block(at: Column) -> Column:
            own = F.floor(at / slot_width)
            nth = own * ranges + F.floor((at - own * slot_width) * ranges / slot_width)
            return (nth * shares + F.pmod(F.xxhash64(key), F.lit(shares))).cast("bigint")

        blocks = F.explode(F.sequence(block(place), block(place + span_back), F.lit(shares).cast("bigint"))) if span_back else block(place)
        placed = rows.withColumn(BLOCK, blocks).where(F.col(BLOCK) >= first * parts)
        dealt = placed.repartition(tasks, BLOCK).distinct().withColumn(EARLIER, F.col(BLOCK) != block(place))
        own, sofar = ~F.col(EARLIER), in_block(key, *order).rowsBetween(Window.unboundedPreceding, 0)
        local = {
            NUMBER: F.count(F.when(own, 1)).over(sofar),
            TOTAL: F.sum(F.when(own, F.col(value))).over(sofar),
            PRESENT: F.count(F.when(own, F.col(value))).over(sofar),
            "at_end": F.lead(F.lit(True), rows_back).over(in_block(key, *order)).isNull(),
        }
        current = dealt.withColumns(local).persist()
        try:
            before = tables.read("ends", pick(slots, [s for s in slots if s < first])).withColumn(BLOCK, F.lit(first * parts - 1))
            before = top_n_per_group(before, [key], [F.col(NUMBER).desc()], rows_back, "nth")
            ends = written(_ends(current.where(own & F.col("at_end")), before, key, others, rows_back), "block-ends")

            tables.write("rows", current.where(own).withColumn(SLOT, _slot(parts)), batch_id)
            # Dealt out like the rows, which therefore stay where they are.
            totals = ends.drop("tail", "context").repartition(tasks, BLOCK)
            rows = join_on_keys(current.drop("at_end"), totals, [key, BLOCK], never_null=[BLOCK])
            # A sum stays null until there is a value.
            total = F.when(~F.col(EARLIER), F.coalesce(F.col(TOTAL) + F.col("total_before"), TOTAL, "total_before"))
            counts = {NUMBER: F.col(NUMBER) + F.col("number_before"), PRESENT: F.col(PRESENT) + F.col("present_before")}
            rows = rows.withColumns({**counts, TOTAL: total}).drop("number_before", "total_before", "present_before")
            if not span_back:
                rows = rows.unionByName(_context(ends, key, others).repartition(tasks, BLOCK), allowMissingColumns=True)
            rows = rows.withColumn(SLOT, _slot(parts))
            tables.write("results", results(rows), batch_id)
        finally:
            current.unpersist()

        kept = ends.where(F.col(BLOCK) >= first * parts).select("*", F.inline("tail")).select(
            key,
            *[F.col("row").getField(c).alias(c) for c in others],
            (F.col(NUMBER) + F.col("number_before")).alias(NUMBER),
            F.coalesce(F.col(TOTAL) + F.col("total_before"), TOTAL, "total_before").alias(TOTAL),
            (F.col(PRESENT) + F.col("present_before")).alias(PRESENT),
            _slot(parts).alias(SLOT),
        )
        tables.write("ends", top_n_per_group(kept, [key, SLOT], [F.col(NUMBER).desc()], rows_back, "nth"), batch_id, gather=True)
        changed = {r[0]: (batch_id, None) for r in ends.where(F.col(BLOCK) >= first * parts).select(_slot(parts)).distinct().collect()}
        tables.commit(batch_id, slots | changed)

    for_each_batch(stream, f"{out_dir}/checkpoint", handle, keep=False)
    return tables.current("results")


def _slot(parts: int) -> Column:
    return F.floor(F.col(BLOCK) / parts)


def _ends(last_rows: DataFrame, before: DataFrame, key: str, others: list[str], rows_back: int) -> DataFrame:
    """Per key and block its last rows (``tail``), the totals before it and the last rows before it (``context``)."""
    row = F.struct(NUMBER, TOTAL, PRESENT, F.struct(*others).alias("row"))
    tails = last_rows.select(key, BLOCK, row.alias("end")).unionByName(before.select(key, BLOCK, row.alias("end")))
    tails = tails.groupBy(key, BLOCK).agg(F.sort_array(F.collect_list("end")).alias("tail"))
    by_block, end = Window.partitionBy(key).orderBy(BLOCK), F.element_at("tail", -1)
    earlier = by_block.rowsBetween(Window.unboundedPreceding, -1)
    near = F.flatten(F.collect_list("tail").over(by_block.rowsBetween(-rows_back, -1)))
    return tails.select(
        "*",
        F.coalesce(F.sum(end[NUMBER]).over(earlier), F.lit(0)).alias("number_before"),
        F.sum(end[TOTAL]).over(earlier).alias("total_before"),
        F.coalesce(F.sum(end[PRESENT]).over(earlier), F.lit(0)).alias("present_before"),
        F.slice(near["row"], F.greatest(F.size(near) - rows_back + 1, F.lit(1)), rows_back).alias("context"),
    )


def _context(ends: DataFrame, key: str, others: list[str]) -> DataFrame:
    """The last rows before each block, with their number but no totals."""
    rows = ends.select(key, BLOCK, "number_before", F.size("context").alias("rows"), F.posexplode("context").alias("i", "row"))
    number = F.col("number_before") - F.col("rows") + F.col("i") + 1
    return rows.select(key, BLOCK, *[F.col("row").getField(c).alias(c) for c in others], number.alias(NUMBER), F.lit(True).alias(EARLIER))
