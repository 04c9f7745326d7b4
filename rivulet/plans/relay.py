"""Message relay: parse CSV payloads, filter and republish, count, and archive by hour.

``relay_messages`` is a message topic: ``msg_offset``, ``topic_partition``,
``msg_ts`` and a ``value`` meant as ``field1,field2,field3`` with an integer
third field.  Replayed messages repeat an offset.  A message is valid when
its value splits at commas (no quoting) into exactly three fields and the
third, trimmed, is a 32-bit integer; invalid messages are quarantined with
their raw value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.functions.numbers import parse_int
from rivulet.session import cut_lineage, workspace
from rivulet.sources.tables import read_table
from rivulet.streaming import runner
from rivulet.streaming.counts import keep_count_changelog
from rivulet.streaming.sinks import TopicTarget, publish
from rivulet.streaming.sources import stream_table


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``field1, field2, field3`` (null when invalid) and ``valid``."""
    f = F.split(F.col("value"), ",", -1)
    third = parse_int(F.get(f, 2))
    ok = (F.size(f) == 3) & third.isNotNull()
    return messages.select(
        "*",
        F.when(ok, F.get(f, 0)).alias("field1"),
        F.when(ok, F.get(f, 1)).alias("field2"),
        F.when(ok, third).alias("field3"),
        F.coalesce(ok, F.lit(False)).alias("valid"),
    )


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "relay_messages").dropDuplicates(["msg_offset"])


def relay_parse_messages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed fields of every message; invalid messages are written with their raw value to a quarantine folder."""
    out = out_dir or workspace(spark, "relay_parse")
    parsed = cut_lineage(parse_messages(_messages(spark, data_dir)))
    parsed.where(~F.col("valid")).select("msg_offset", "value").write.mode("errorifexists").parquet(f"{out}/quarantine")
    return parsed.select("msg_offset", "field1", "field2", "field3", "valid")


def messages_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages as a stream, replayed copies dropped, with parsed fields."""
    raw = stream_table(spark, data_dir, "relay_messages", max_files_per_trigger)
    return parse_messages(raw.dropDuplicates(["msg_offset"]))


def _quarantine(batch: DataFrame, batch_id: int, out: str) -> None:
    runner.write_batch(batch.where(~F.col("valid")).select("msg_offset", "value"), batch_id, f"{out}/quarantine")


def relay_prefix_filter(spark: SparkSession, data_dir: str, out_dir: str | None = None, prefix: str = "aa", topic: TopicTarget | None = None) -> DataFrame:
    """Valid messages whose first field starts with ``prefix``, republished as ``field1,field3``."""
    out = out_dir or workspace(spark, "relay_prefix")
    target = topic or TopicTarget("relay_out", folder=f"{out}/topics")

    def handle(batch: DataFrame, batch_id: int) -> None:
        picked = batch.where(F.col("valid") & F.col("field1").startswith(prefix)).select(
            "field1", F.col("field3").alias("field2"), F.concat_ws(",", "field1", F.col("field3").cast("string")).alias("value")
        )
        publish(picked, batch_id, target)
        runner.write_batch(picked, batch_id, f"{out}/changes")
        _quarantine(batch, batch_id, out)

    runner.for_each_batch(messages_stream(spark, data_dir), f"{out}/checkpoint", handle)
    return runner.all_batches(spark, out, StructType.fromDDL("field1 string, field2 int, value string"))


def relay_uppercase(spark: SparkSession, data_dir: str, out_dir: str | None = None, topic: TopicTarget | None = None) -> DataFrame:
    """Every message republished with its text upper-cased."""
    out = out_dir or workspace(spark, "relay_upper")
    target = topic or TopicTarget("relay_upper", folder=f"{out}/topics")

    def handle(batch: DataFrame, batch_id: int) -> None:
        upper = batch.select("msg_offset", F.upper("value").alias("value"))
        publish(upper, batch_id, target)
        runner.write_batch(upper, batch_id, f"{out}/changes")

    runner.for_each_batch(messages_stream(spark, data_dir), f"{out}/checkpoint", handle)
    return runner.all_batches(spark, out, StructType.fromDDL("msg_offset long, value string"))


def relay_field_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running count of valid messages per first field, kept as a retract/add changelog; returns the final counts."""
    valid = messages_stream(spark, data_dir).where("valid")
    changes = keep_count_changelog(valid, out_dir or workspace(spark, "relay_counts"), "field1", "msg_offset", "message_count")
    return changes.where("is_add").groupBy("field1").agg(F.max("message_count").alias("message_count"))


def relay_stream_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid messages archived exactly once in a table partitioned by UTC hour; invalid ones quarantined.

    Two file-sink queries read the topic, each with its own checkpoint, so
    both outputs survive restarts without loss or repeats.
    """
    out = out_dir or workspace(spark, "relay_archive")
    parsed = messages_stream(spark, data_dir)
    archive = parsed.where(F.col("valid")).select(
        "msg_offset", "topic_partition", F.date_trunc("hour", "msg_ts").alias("msg_hour"), "field1", "field2", "field3"
    )
    runner.append_to_files(archive, f"{out}/archive", partition_by=["msg_hour"])
    runner.append_to_files(parsed.where(~F.col("valid")).select("msg_offset", "value"), f"{out}/quarantine")
    return spark.read.schema(archive.schema).parquet(f"{out}/archive/data").select(
        "msg_offset", "topic_partition", "msg_hour", "field1", "field2", "field3"
    )


# Reference SQL for the relay jobs.
PARSED_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT * FROM relay_messages),
p AS (SELECT *, string_split(value, ',') AS f FROM m),
q AS (SELECT *, CASE WHEN regexp_full_match(trim(f[3]), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[3]) AS INTEGER) END AS i3 FROM p),
r AS (SELECT *, len(f) = 3 AND i3 IS NOT NULL AS ok FROM q)
"""

PARSE_MESSAGES_SQL = PARSED_MESSAGES_SQL + """
SELECT msg_offset, CASE WHEN ok THEN f[1] END AS field1, CASE WHEN ok THEN f[2] END AS field2,
       CASE WHEN ok THEN i3 END AS field3, ok AS valid FROM r
"""

PREFIX_FILTER_SQL = PARSED_MESSAGES_SQL + """
SELECT f[1] AS field1, i3 AS field2, f[1] || ',' || CAST(i3 AS VARCHAR) AS value FROM r WHERE ok AND starts_with(f[1], 'aa')
"""

UPPERCASE_SQL = "SELECT msg_offset, upper(value) AS value FROM (SELECT DISTINCT * FROM relay_messages)"

FIELD_COUNTS_SQL = PARSED_MESSAGES_SQL + "SELECT f[1] AS field1, count(*) AS message_count FROM r WHERE ok GROUP BY 1"

STREAM_ARCHIVE_SQL = PARSED_MESSAGES_SQL + """
SELECT msg_offset, topic_partition, date_trunc('hour', msg_ts) AS msg_hour, f[1] AS field1, f[2] AS field2, i3 AS field3 FROM r WHERE ok
"""
