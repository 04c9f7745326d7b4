"""Per-key summaries of a stream that grow with every micro-batch: changelogs of counts, and sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.operators.counting import changes_of_counts
from rivulet.operators.ordering import join_on_keys, keyed_positions, sessionize
from rivulet.session import written
from rivulet.streaming.runner import all_batches, for_each_new, write_batch
from rivulet.streaming.slots import BUCKETS, SLOT, SlotTables, pick, upsert

BLOCK = "_rv_block"
# Gaps that a block of one key's rows spans.
GAPS_PER_BLOCK = 64


def keep_count_changelog(stream: DataFrame, out_dir: str, key: str, order_col: str, count_col: str) -> DataFrame:
    """Append the changes of each key's running row count with every micro-batch, and return them all.

    A new row retracts its key's count and adds the next one.  Only the counts
    are kept between batches; a batch repeated after a restart starts from the
    same counts and replaces its own changes.  Rows equal in ``order_col`` are
    copies and count once.
    """
    spark = stream.sparkSession
    counts = StructType().add(key, stream.schema[key].dataType).add("rows", "long")
    tables = SlotTables(spark, f"{out_dir}/tables", {"counts": counts})

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = written(batch.groupBy(key).agg(F.count(F.lit(1)).alias("rows")), "new-counts")
        add_up = lambda rows: rows.groupBy(key).agg(F.sum("rows").alias("rows"))
        after = upsert(new, batch_id, tables, "counts", key, BUCKETS, add_up)
        before = join_on_keys(after, new.withColumnRenamed("rows", "added"), [key]).select(key, (F.col("rows") - F.col("added")).alias("before"))
        numbered = join_on_keys(keyed_positions(batch.select(key, order_col), [key], [order_col], "place"), before, [key])
        changes = changes_of_counts(numbered, [key], F.col("place") + F.col("before"), count_col)
        write_batch(changes, batch_id, f"{out_dir}/changes")

    for_each_new(stream, out_dir, order_col, handle, keep=True)
    shape = changes_of_counts(spark.createDataFrame([], counts), [key], F.col("rows"), count_col).schema
    return all_batches(spark, out_dir, shape)


def keep_sessions(stream: DataFrame, out_dir: str, key: str, time: Column, unique: str, gap: int, slot_width: int, values: dict[str, tuple[Column, str]]) -> DataFrame:
    """Sessions of a stream's rows per ``key``, split where ``time``, a whole number, leaps by more than ``gap``.

    ``values`` maps a name to what a row contributes, as a long or double, and
    the aggregate (``sum``, ``min`` or ``max``) that joins contributions.  Stored sessions
    lie in slots of their start.  A batch's rows are first joined to sessions
    within blocks of a key's time, and only these are merged further.  It reads only the slots with sessions
    that its rows could extend; a late row may join two of them.  Rows equal in
    ``unique`` are copies and count once.

    Returns ``key``, ``session_start``, ``session_end`` (the last time plus
    ``gap``) and the values.
    """
    spark = stream.sparkSession
    single = {"start": time, "last": time, "tie": F.col(unique), **{name: value for name, (value, _) in values.items()}}
    rows = stream.select(key, *[value.alias(name) for name, value in single.items()])
    merged = {"last": F.max("last"), "tie": F.min("tie"), **{name: getattr(F, kind)(name).alias(name) for name, (_, kind) in values.items()}}
    sessions = rows.schema
    tables = SlotTables(spark, f"{out_dir}/tables", {"sessions": sessions})
    slot = F.floor(F.col("start") / slot_width)

    def within_blocks(batch: DataFrame) -> DataFrame:
        # A block's rows lie in one task, so nothing is shuffled here.
        block = Window.partitionBy(key, BLOCK).orderBy("start", "tie")
        leap = F.coalesce(F.col("start") - F.lag("start").over(block) > gap, F.lit(False)).cast("int")
        numbered = batch.withColumn("_rv_leap", leap).withColumn("_rv_session", F.sum("_rv_leap").over(block.rowsBetween(Window.unboundedPreceding, 0)))
        found = numbered.groupBy(key, BLOCK, "_rv_session").agg(F.min("start").alias("start"), *[agg.alias(name) for name, agg in merged.items()])
        return found.select(*sessions.names)

    def handle(rows: DataFrame, batch_id: int) -> None:
        batch = written(within_blocks(rows), "sessions")
        slots = tables.slots(batch_id)
        spans = [tuple(r) for r in batch.groupBy(slot).agg(F.min("start"), F.max("last")).collect()]
        new_slots = {s for s, _, _ in spans}
        near = {s for s, (_, reach) in slots.items() if s in new_slots or any(low - gap <= reach and high + gap >= s * slot_width for _, low, high in spans)}
        both = tables.read("sessions", pick(slots, near)).drop(SLOT).unionByName(batch)
        joined = sessionize(both, [key], "start", "tie", gap, merged, end_col="last").withColumnRenamed("session_start", "start")
        found = tables.write("sessions", joined.withColumn(SLOT, slot), batch_id, gather=True)
        reach = {r[0]: (batch_id, r[1]) for r in found.groupBy(SLOT).agg(F.max("last")).collect()}
        tables.commit(batch_id, {s: v for s, v in slots.items() if s not in near} | reach)

    blocks = F.floor(F.col("start") / (GAPS_PER_BLOCK * gap))
    for_each_new(rows.withColumn(BLOCK, blocks), out_dir, "tie", handle, [key, BLOCK])
    return tables.current("sessions").select(key, F.col("start").alias("session_start"), (F.col("last") + gap).alias("session_end"), *values)
