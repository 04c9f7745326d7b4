"""Per-batch writers for external systems: message topics, key-value hashes, relational tables.

Every writer is called as ``handler(batch, batch_id)`` from ``foreachBatch``.
Those that overwrite by key (hash fields, upserts) are idempotent, so a batch
replayed after a restart leaves the target unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.streaming.runner import write_batch
from rivulet.streaming.slots import BUCKETS, SlotTables, upsert


@dataclass
class TopicTarget:
    """A message topic: Kafka when ``servers`` is set, else a folder of text files per batch."""

    topic: str
    servers: str | None = None
    folder: str | None = None
    options: dict = field(default_factory=dict)


def publish(batch: DataFrame, batch_id: int, target: TopicTarget, value_col: str = "value", key_col: str | None = None) -> None:
    """Publish one text message per row of ``value_col``."""
    cols = [F.col(value_col).cast("string").alias("value")]
    if key_col:
        cols.append(F.col(key_col).cast("string").alias("key"))
    messages = batch.select(*cols)
    if target.servers:
        (
            messages.write.format("kafka")
            .option("kafka.bootstrap.servers", target.servers)
            .option("topic", target.topic)
            .options(**target.options)
            .save()
        )
        return
    write_batch(messages.select("value"), batch_id, f"{target.folder}/{target.topic}", fmt="text")


def csv_messages(df: DataFrame, cols: Sequence[str], value_col: str = "value") -> DataFrame:
    """One CSV text message per row holding ``cols`` in order (the payload of a CSV-format topic)."""
    return df.select(F.to_csv(F.struct(*[F.col(c) for c in cols])).alias(value_col))


def latest_per_key(batch: DataFrame, keys: Sequence[str], order_col: str, value_cols: Sequence[str]) -> DataFrame:
    """Per key, the values of the row with the greatest ``order_col`` in this batch."""
    row = F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.col(order_col))
    return batch.groupBy(*keys).agg(row.alias("_rv_row")).select(*keys, *[F.col("_rv_row").getField(c).alias(c) for c in value_cols])


def keep_latest(batch: DataFrame, batch_id: int, table: str, path: str, key: str, order_col: str, buckets: int = BUCKETS) -> DataFrame:
    """Update the catalog table ``table`` with a batch: per ``key``, the row with the greatest ``order_col`` stays.

    The table lies in hash buckets of ``key`` below ``path``, one partition
    each.  A batch writes the buckets that hold its keys anew and then points
    their partitions to the new files.  A batch repeated after a restart, or
    one with older rows, changes nothing.  Returns the rows of those buckets.
    """
    spark, tables = batch.sparkSession, SlotTables(batch.sparkSession, path, {"latest": batch.schema})
    others = [c for c in batch.columns if c != key]
    latest = lambda rows: latest_per_key(rows, [key], order_col, others).select(*batch.columns)
    changed = upsert(latest(batch), batch_id, tables, "latest", key, buckets, latest)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in batch.schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, bucket BIGINT) USING parquet PARTITIONED BY (bucket) LOCATION '{path}/table'")
    folders = {slot: tables.folder("latest", slot, version) for slot, (version, _) in tables.slots().items()}
    if folders:
        added = " ".join(f"PARTITION (bucket = {slot}) LOCATION '{folder}'" for slot, folder in folders.items())
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {added}")
    for slot, folder in folders.items():
        if folder == tables.folder("latest", slot, batch_id):
            spark.sql(f"ALTER TABLE {table} PARTITION (bucket = {slot}) SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)
    return changed.join(batch.select(key).distinct(), key, "left_semi").select(*batch.columns)


def hash_writer(
    client_factory: Callable[[], object], hash_name: str, field_col: str, value_col: str, chunk: int = 1000
) -> Callable[[DataFrame, int], None]:
    """A batch handler that sets ``field -> value`` entries of the hash ``hash_name``.

    ``client_factory`` builds a client with ``hset(name, mapping=...)`` (for
    example a Redis client) once per task; entries are sent ``chunk`` at a
    time, so no task holds a whole partition in memory.
    """

    def write_partition(rows) -> None:
        client, mapping = None, {}
        for r in rows:
            mapping[r[field_col]] = r[value_col]
            if len(mapping) >= chunk:
                client = client or client_factory()
                client.hset(hash_name, mapping=mapping)
                mapping = {}
        if mapping:
            (client or client_factory()).hset(hash_name, mapping=mapping)

    def handler(batch: DataFrame, batch_id: int) -> None:
        batch.select(field_col, value_col).foreachPartition(write_partition)

    return handler


@dataclass
class JdbcUpsertTarget:
    """A relational table updated in place by key through a staging table and one MERGE statement."""

    url: str
    table: str
    keys: Sequence[str]
    columns: Sequence[str]
    properties: dict = field(default_factory=dict)


def merge_statement(target: JdbcUpsertTarget, staging: str) -> str:
    """ANSI ``MERGE`` of the staging table into the target on the key columns."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in target.keys)
    others = [c for c in target.columns if c not in target.keys]
    sets = ", ".join(f"{c} = s.{c}" for c in others)
    cols = ", ".join(target.columns)
    vals = ", ".join(f"s.{c}" for c in target.columns)
    return (
        f"MERGE INTO {target.table} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {sets} WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    )


def jdbc_upsert(batch: DataFrame, batch_id: int, target: JdbcUpsertTarget) -> None:
    """Write the batch to a staging table, then merge it into the target in one statement.

    The staging write uses Spark's JDBC writer; the MERGE runs on one
    connection opened through the JVM's JDBC driver manager.
    """
    staging = f"{target.table}_staging"
    batch.select(*target.columns).write.mode("overwrite").jdbc(target.url, staging, properties=target.properties)
    jvm = batch.sparkSession.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in target.properties.items():
        props.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(target.url, props)
    try:
        conn.createStatement().executeUpdate(merge_statement(target, staging))
    finally:
        conn.close()
