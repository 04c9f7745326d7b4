"""Tables that a stream changes in place, a slot at a time.

Rows lie in slots: ranges of a time or a message number, or hash buckets of a
key.  A micro-batch writes the slots it changes into a new folder and then
records which folder holds each slot.  So work and writing follow what a batch
touches, not the table's size; readers that started earlier still find their
files, and a batch repeated after a restart starts from the same slots again.
Replaced folders stay until they are removed from outside.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rivulet.streaming.runner import BATCH_COL, write_batch

SLOT = "_rv_slot"
# Hash buckets of tables with one row per key.
BUCKETS = 16
_VERSION = "_rv_version"


class SlotTables:
    """Tables of the given schemas that share their slots, stored below ``path``."""

    def __init__(self, spark: SparkSession, path: str, schemas: dict[str, StructType]):
        self.spark, self.path, self.schemas = spark, path, schemas

    def slots(self, before_batch: int | None = None) -> dict[int, tuple[int, int | None]]:
        """Per slot the batch that wrote it and its reach, at present or as ``before_batch`` finds them."""
        try:
            records = self.spark.read.schema(f"slot bigint, version bigint, reach bigint, {BATCH_COL} bigint").parquet(f"{self.path}/slots")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return {}
        if before_batch is not None:
            records = records.where(F.col(BATCH_COL) < before_batch)
        last = records.agg(F.max(BATCH_COL)).first()[0]
        return {r["slot"]: (r["version"], r["reach"]) for r in records.where(F.col(BATCH_COL) == last).collect()} if last is not None else {}

    def read(self, table: str, slots: dict[int, tuple[int, int | None]]) -> DataFrame:
        """Rows of these slots, with their slot; files of other slots aren't opened."""
        stored = StructType([*self.schemas[table].fields, StructField(_VERSION, LongType()), StructField(SLOT, LongType())])
        by_version: dict[int, list[int]] = {}
        for slot, (version, _) in slots.items():
            by_version.setdefault(version, []).append(slot)
        if not by_version:
            return self.spark.createDataFrame([], stored).drop(_VERSION)
        base = f"{self.path}/{table}"
        rows = self.spark.read.schema(stored).option("basePath", base).parquet(*[f"{base}/{_VERSION}={v}" for v in by_version])
        wanted = reduce(lambda a, b: a | b, [(F.col(_VERSION) == v) & F.col(SLOT).isin(s) for v, s in by_version.items()])
        return rows.where(wanted).drop(_VERSION)

    def folder(self, table: str, slot: int, version: int) -> str:
        """Where a version of a slot lies."""
        return f"{self.path}/{table}/{_VERSION}={version}/{SLOT}={slot}"

    def current(self, table: str) -> DataFrame:
        """The table as the last batch left it."""
        return self.read(table, self.slots()).drop(SLOT)

    def write(self, table: str, rows: DataFrame, batch_id: int, gather: bool = False) -> DataFrame:
        """Write rows, which hold their slot, as the newest version of their slots, and read them back.

        ``gather`` brings a slot's rows together first, which saves many small
        files where a batch has rows of many slots.
        """
        schema, path = self.schemas[table], f"{self.path}/{table}/{_VERSION}={batch_id}"
        chosen = rows.select(*schema.names, SLOT)
        (chosen.hint("rebalance", SLOT) if gather else chosen).write.mode("overwrite").partitionBy(SLOT).parquet(path)
        return self.spark.read.schema(StructType([*schema.fields, StructField(SLOT, LongType())])).parquet(path)

    def commit(self, batch_id: int, slots: dict[int, tuple[int, int | None]]) -> None:
        """Record where the slots are now; what was written before counts from here on."""
        rows = [(slot, version, reach) for slot, (version, reach) in slots.items()]
        write_batch(self.spark.createDataFrame(rows, "slot bigint, version bigint, reach bigint").coalesce(1), batch_id, f"{self.path}/slots")


def upsert(
    batch: DataFrame, batch_id: int, tables: SlotTables, table: str, key: str, buckets: int, merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Merge a batch into a table with one row per ``key``, rewriting only the buckets that hold its keys.

    ``merge`` makes one row per key of stored and new rows.  Returns the
    merged rows of the buckets touched.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("bigint")
    new = batch.withColumn(SLOT, slot)
    slots = tables.slots(batch_id)
    touched = [r[0] for r in new.select(SLOT).distinct().collect()]
    stored = tables.read(table, {s: slots[s] for s in touched if s in slots})
    merged = merge(stored.drop(SLOT).unionByName(batch.select(*tables.schemas[table].names))).withColumn(SLOT, slot)
    changed = tables.write(table, merged, batch_id)
    tables.commit(batch_id, slots | {s: (batch_id, None) for s in touched})
    return changed.drop(SLOT)


def pick(slots: dict[int, tuple[int, int | None]], wanted: Iterable[int]) -> dict[int, tuple[int, int | None]]:
    return {s: slots[s] for s in wanted if s in slots}
