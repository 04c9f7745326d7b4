"""Sensor readings as a stream: routing, running aggregates, windows, changelogs and sinks.

Every job reads ``readings`` with ``readStream``, counts replayed copies
(same ``seq``) once however late they come, and writes through a checkpointed sink
under a new folder of the shared root.  The returned DataFrame is the sink's final content: the appended rows, or
one row per key.

Event time is ``event_ms`` as a UTC timestamp; arrival time is
``arrival_ts``.  Aggregations count every reading however late: each
micro-batch is summed up per key, and the sums of all batches are merged.
What earlier batches brought lies in files, not in the memory of executors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.functions.registered import register_mean, register_mean_merge
from rivulet.functions.render import double_text
from rivulet.operators.ranking import top_n_per_group
from rivulet.session import workspace, written
from rivulet.sinks.tables import Database, append_once
from rivulet.streaming import runner
from rivulet.streaming.counts import keep_count_changelog, keep_sessions
from rivulet.streaming.ordered import BLOCK, in_block, keep_ordered
from rivulet.streaming.sinks import JdbcUpsertTarget, hash_writer, jdbc_upsert, keep_latest
from rivulet.streaming.slots import BUCKETS, SLOT, SlotTables, upsert
from rivulet.streaming.sources import stream_table
from rivulet.streaming.windows import keep_windows

# Spans of the slots in which results over ordered readings are kept: event time, and message numbers.
HOUR_MS, MESSAGES = 3_600_000, 1_000_000


def _event_us() -> Column:
    return F.col("event_ms") * 1000


def _last_arrival() -> Column:
    return F.struct("seq", "event_ms")


def _one() -> tuple[Column, str]:
    """What a reading contributes to a count, and how contributions are joined."""
    return F.lit(1).cast("bigint"), "sum"


def _mean_parts() -> dict[str, tuple[Column, str]]:
    temperature = F.col("temperature")
    return {"reading_count": _one(), "total": (temperature, "sum"), "present": (temperature.isNotNull().cast("bigint"), "sum")}


def readings_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Readings as a stream, replayed copies included; what handles its micro-batches counts each ``seq`` once."""
    return stream_table(spark, data_dir, "readings", max_files_per_trigger)


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or workspace(spark, name)


def _append(
    spark: SparkSession, data_dir: str, name: str, out_dir: str | None, shape: Callable[[DataFrame], DataFrame], fmt: str = "parquet"
) -> DataFrame:
    return runner.append_new(readings_stream(spark, data_dir), _out(spark, name, out_dir), "seq", shape, fmt)


def _ordered(
    spark: SparkSession, data_dir: str, name: str, out_dir: str | None, order: list[str], width: int, results: Callable[[DataFrame], DataFrame], **reach: int
) -> DataFrame:
    """Results that depend on the order of readings, worked out again from the earliest new reading on."""
    stream = stream_table(spark, data_dir, "readings")
    return keep_ordered(stream, _out(spark, name, out_dir), "sensor_id", order, "temperature", width, results, **reach)


def _framed(rows: DataFrame, preceding: int, aggs: dict[str, Column]) -> DataFrame:
    """Ordered readings with ``aggs`` over each and the ``preceding`` ones before it."""
    frame = in_block("sensor_id").rowsBetween(-preceding, 0)
    return rows.withColumns({name: agg.over(frame) for name, agg in aggs.items()}).where(~F.col("earlier"))


def _windows(
    spark: SparkSession, data_dir: str, name: str, out_dir: str | None, time: Column, size: str, values: dict[str, tuple[Column, str]], **options
) -> DataFrame:
    return keep_windows(readings_stream(spark, data_dir), _out(spark, name, out_dir), "sensor_id", time, "seq", size, values, **options)


def select_labelled(stream: DataFrame, sensor: str = "sensor_1") -> DataFrame:
    """One filter run through query text and through DataFrame calls, each row labelled ``sql`` or ``api``."""
    spark = stream.sparkSession
    via_sql = spark.sql(
        "SELECT seq, sensor_id, temperature, 'sql' AS label FROM {s} WHERE sensor_id = :sensor", args={"sensor": sensor}, s=stream
    )
    via_api = stream.where(F.col("sensor_id") == sensor).select("seq", "sensor_id", "temperature", F.lit("api").alias("label"))
    return via_sql.unionByName(via_api)


def sensor_select_labelled(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings of sensor_1 from both query interfaces, appended with their label."""
    return _append(spark, data_dir, "select_labelled", out_dir, select_labelled)


def sensor_csv_filter_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, sensor: str = "sensor_1") -> DataFrame:
    """Readings of one sensor appended to a CSV folder as ``id, temperature`` (columns by position)."""
    picked = lambda rows: rows.where(F.col("sensor_id") == sensor).select(F.col("sensor_id").alias("id"), "temperature")
    return _append(spark, data_dir, "csv_filter", out_dir, picked, "csv")


def route_high_low(stream: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Tag readings ``high`` above ``threshold`` (else ``low``); union the high, low and combined streams."""
    tagged = stream.select(
        "seq", "sensor_id", "event_ms", "temperature",
        F.when(F.col("temperature") > threshold, "high").otherwise("low").alias("route"),
    )
    high = tagged.where(F.col("route") == "high")
    low = tagged.where(F.col("route") == "low")
    return high.unionByName(low).unionByName(tagged)


def sensor_high_low_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings routed to high and low streams and unioned back with the combined stream."""
    return _append(spark, data_dir, "high_low", out_dir, route_high_low)


def alerts(stream: DataFrame, threshold: float = 30.0) -> DataFrame:
    """Warnings ``(sensor_id, data, 'warning')`` for high readings, ``(sensor_id, 'healthy')`` for the rest."""
    high = stream.where(F.col("temperature") > threshold).select(
        "seq", "sensor_id", F.col("temperature").alias("data"), F.lit("warning").alias("status")
    )
    rest = stream.where(~F.coalesce(F.col("temperature") > threshold, F.lit(False))).select(
        "seq", "sensor_id", F.lit("healthy").alias("status")
    )
    return high.unionByName(rest, allowMissingColumns=True).select("seq", "sensor_id", "data", "status")


def sensor_alert_comap(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Warnings and healthy notices in one stream."""
    return _append(spark, data_dir, "alerts", out_dir, alerts)


def sensor_processing_time(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each reading stamped with the wall-clock time of the micro-batch that processed it."""
    stamped = lambda rows: rows.select("seq", "sensor_id", "event_ms", "temperature", F.current_timestamp().alias("processed_at"))
    return _append(spark, data_dir, "processing_time", out_dir, stamped)


def sensor_running_min_record(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per sensor, the whole reading with the lowest temperature so far (earliest arrival on ties)."""
    record = F.min_by(F.struct("seq", "event_ms", "temperature"), F.struct("temperature", "seq"))

    def lowest(rows: DataFrame, batch_id: int = 0) -> DataFrame:
        return rows.where(F.col("temperature").isNotNull()).groupBy("sensor_id").agg(record.alias("r")).select("sensor_id", "r.*")

    return runner.keep_summaries(readings_stream(spark, data_dir), _out(spark, "running_min", out_dir), "seq", lowest, lowest)


def sensor_running_reduce(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per sensor, the lowest temperature so far and the event time of the latest arrival."""
    lowest = F.min("min_temperature").alias("min_temperature")

    def reduce(rows: DataFrame) -> DataFrame:
        return rows.groupBy("sensor_id").agg(lowest, F.max("last").alias("last"))

    def summarise(rows: DataFrame, batch_id: int) -> DataFrame:
        return reduce(rows.select("sensor_id", F.col("temperature").alias("min_temperature"), _last_arrival().alias("last")))

    found = runner.keep_summaries(readings_stream(spark, data_dir), _out(spark, "running_reduce", out_dir), "seq", summarise, reduce)
    return found.select("sensor_id", "min_temperature", F.col("last.event_ms").alias("last_event_ms"))


def sensor_tumble_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None, size: str = "10 seconds") -> DataFrame:
    """Per sensor and event-time tumbling window: readings, mean temperature and window end; late readings count."""
    found = _windows(spark, data_dir, "tumble_stats", out_dir, _event_us(), size, _mean_parts())
    return found.select("sensor_id", "window_end", "reading_count", _mean("total", "present").alias("avg_temperature"))


def sensor_slide_sum(spark: SparkSession, data_dir: str, out_dir: str | None = None, size: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    """Per sensor, temperature sums over sliding event-time windows."""
    values = {"temperature_sum": (F.col("temperature"), "sum"), "reading_count": _one()}
    return _windows(spark, data_dir, "slide_sum", out_dir, _event_us(), size, values, slide=slide)


def sensor_session_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None, gap_ms: int = 10_000) -> DataFrame:
    """Per sensor, event-time sessions split by more than ``gap_ms`` of silence: bounds, readings and mean temperature."""
    sessions = keep_sessions(
        readings_stream(spark, data_dir), _out(spark, "session_stats", out_dir), "sensor_id", F.col("event_ms"), "seq", gap_ms, HOUR_MS, _mean_parts()
    )
    bounds = [F.timestamp_millis(c).alias(c) for c in ("session_start", "session_end")]
    return sessions.select("sensor_id", *bounds, "reading_count", _mean("total", "present").alias("avg_temperature"))


def sensor_arrival_tumble(spark: SparkSession, data_dir: str, out_dir: str | None = None, size: str = "15 seconds") -> DataFrame:
    """Per sensor and arrival-time tumbling window: lowest temperature and event time of the last arrival."""
    values = {"min_temperature": (F.col("temperature"), "min"), "last": (_last_arrival(), "max")}
    found = _windows(spark, data_dir, "arrival_tumble", out_dir, F.unix_micros("arrival_ts"), size, values)
    return found.select("sensor_id", "window_end", "min_temperature", F.col("last.event_ms").alias("last_event_ms"))


def sensor_arrival_slide(spark: SparkSession, data_dir: str, out_dir: str | None = None, size: str = "15 seconds", slide: str = "5 seconds") -> DataFrame:
    """Per sensor, lowest temperature over sliding arrival-time windows."""
    values = {"min_temperature": (F.col("temperature"), "min"), "reading_count": _one()}
    return _windows(spark, data_dir, "arrival_slide", out_dir, F.unix_micros("arrival_ts"), size, values, slide=slide)


def sensor_arrival_session(spark: SparkSession, data_dir: str, out_dir: str | None = None, gap_ms: int = 10_000) -> DataFrame:
    """Per sensor, arrival-time sessions split by more than ``gap_ms`` without arrivals: bounds, readings, lowest temperature."""
    values = {"reading_count": _one(), "min_temperature": (F.col("temperature"), "min")}
    sessions = keep_sessions(
        readings_stream(spark, data_dir), _out(spark, "arrival_session", out_dir), "sensor_id", F.unix_micros("arrival_ts"), "seq", gap_ms * 1000, HOUR_MS * 1000, values
    )
    bounds = [F.timestamp_micros(c).alias(c) for c in ("session_start", "session_end")]
    return sessions.select("sensor_id", *bounds, "reading_count", "min_temperature")


def sensor_count_changelog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Retract/add changelog of each sensor's running reading count, appended to with every micro-batch."""
    return keep_count_changelog(readings_stream(spark, data_dir), _out(spark, "count_changelog", out_dir), "sensor_id", "seq", "reading_count")


def sensor_count_tumble(spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = 5, slot: int = MESSAGES) -> DataFrame:
    """Per sensor, the lowest temperature of each full block of ``size`` consecutive arrivals."""

    def blocks(rows: DataFrame) -> DataFrame:
        found = rows.groupBy("sensor_id", BLOCK, SLOT, F.floor((F.col("number") - 1) / size).alias("block_no")).agg(
            F.min("temperature").alias("min_temperature"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("rows")
        )
        return found.where(F.col("rows") == size).drop("rows", BLOCK)

    return _ordered(spark, data_dir, "count_tumble", out_dir, ["seq"], slot, blocks, rows_back=size - 1)


def sensor_count_slide(spark: SparkSession, data_dir: str, out_dir: str | None = None, size: int = 10, slide: int = 5, slot: int = MESSAGES) -> DataFrame:
    """Per sensor, every ``slide`` arrivals, the mean temperature of the last ``size`` arrivals."""
    means = {"reading_count": F.count(F.lit(1)), "avg_temperature": F.avg("temperature")}

    def slides(rows: DataFrame) -> DataFrame:
        fired = _framed(rows, size - 1, means).where(F.col("number") % slide == 0)
        return fired.select("sensor_id", F.col("number").alias("end_no"), *means, SLOT)

    return _ordered(spark, data_dir, "count_slide", out_dir, ["seq"], slot, slides, rows_back=size - 1)


def sensor_top2_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per sensor, the two highest temperatures seen, with rank; only the best two of a micro-batch leave a task."""
    readings = readings_stream(spark, data_dir).where(F.col("temperature").isNotNull())
    schema = StructType.fromDDL("sensor_id string, temp_rank int, temperature double")

    def best(rows: DataFrame) -> DataFrame:
        return top_n_per_group(rows, ["sensor_id"], [F.col("temperature").desc()], 2, "temp_rank").select(*schema.names)

    return _merged(readings, _out(spark, "top2", out_dir), "sensor_id", best, best, schema)


def sensor_avg_udaf(spark: SparkSession, data_dir: str, out_dir: str | None = None, parts: int = 32) -> DataFrame:
    """Per sensor, the mean temperature by the registered aggregates ``mean_value`` and ``merge_means``.

    A Python aggregate sees a whole group at once, so each micro-batch is
    averaged per sensor and one of ``parts`` parts, which spreads a busy sensor
    over several tasks; the parts' means and counts are then merged with those
    kept from earlier batches.
    """
    register_mean(spark)
    register_mean_merge(spark)

    def average(batch: DataFrame) -> DataFrame:
        return batch.sparkSession.sql(
            """
            SELECT sensor_id, avg_temperature, present
            FROM (SELECT sensor_id, part, mean_value(temperature) AS avg_temperature FROM {readings} GROUP BY sensor_id, part)
            JOIN (SELECT sensor_id, part, count(temperature) AS present FROM {readings} GROUP BY sensor_id, part) USING (sensor_id, part)
            """,
            readings=batch,
        )

    def merge(rows: DataFrame) -> DataFrame:
        return rows.sparkSession.sql(
            """
            SELECT sensor_id, avg_temperature, present
            FROM (SELECT sensor_id, merge_means(avg_temperature, present) AS avg_temperature FROM {parts} GROUP BY sensor_id)
            JOIN (SELECT sensor_id, sum(present) AS present FROM {parts} GROUP BY sensor_id) USING (sensor_id)
            """,
            parts=rows,
        )

    readings = readings_stream(spark, data_dir).select("seq", "sensor_id", "temperature", (F.col("seq") % parts).alias("part"))
    schema = StructType.fromDDL("sensor_id string, avg_temperature double, present bigint")
    return _merged(readings, _out(spark, "avg_udaf", out_dir), "sensor_id", merge, average, schema).drop("present")


def _merged(
    stream: DataFrame,
    out: str,
    key: str,
    merge: Callable[[DataFrame], DataFrame],
    summarise: Callable[[DataFrame], DataFrame],
    schema: StructType,
) -> DataFrame:
    """A table of summaries per ``key``, with which each micro-batch, summed up first, is merged."""
    tables = SlotTables(stream.sparkSession, f"{out}/tables", {"summaries": schema})
    handle = lambda rows, n: upsert(written(summarise(rows), "summaries"), n, tables, "summaries", key, BUCKETS, merge)
    runner.for_each_new(stream, out, "seq", handle, keep=True)
    return tables.current("summaries")


def _mean(total: str, count: str) -> Column:
    return F.when(F.col(count) > 0, F.col(total) / F.col(count))


def sensor_over_arrival_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, slot: int = MESSAGES) -> DataFrame:
    """Per reading in arrival order: mean of its sensor's last three arrivals and the running mean."""
    last3 = {"last3_count": F.count(F.lit(1)), "last3_avg": F.avg("temperature")}

    def frames(rows: DataFrame) -> DataFrame:
        return _framed(rows, 2, last3).select("seq", "sensor_id", *last3, _mean("total", "present").alias("running_avg"), SLOT)

    return _ordered(spark, data_dir, "over_arrival", out_dir, ["seq"], slot, frames, rows_back=2)


def sensor_over_rows_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, slot_ms: int = HOUR_MS) -> DataFrame:
    """Per reading: count and mean of it and the sensor's two readings before it in event-time order."""
    frame = {"frame_count": F.count(F.lit(1)), "frame_avg": F.avg("temperature")}

    def frames(rows: DataFrame) -> DataFrame:
        return _framed(rows, 2, frame).select("seq", "sensor_id", "event_ms", *frame, SLOT)

    return _ordered(spark, data_dir, "over_rows", out_dir, ["event_ms", "seq"], slot_ms, frames, rows_back=2)


def sensor_over_frames_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, slot_ms: int = HOUR_MS, trailing_ms: int = 10_000) -> DataFrame:
    """Per reading: running sum and mean by rows, running mean by time, and the trailing mean of ``trailing_ms``."""

    def frames(rows: DataFrame) -> DataFrame:
        by_time = in_block("sensor_id", "event_ms")
        # Readings of one instant share the totals of the last of them.
        last = F.max(F.when(~F.col("earlier"), F.struct("number", "total", "present"))).over(by_time.rangeBetween(Window.unboundedPreceding, 0))
        framed = rows.withColumns({"trailing_avg": F.avg("temperature").over(by_time.rangeBetween(-trailing_ms, 0)), "last": last})
        return framed.where(~F.col("earlier")).select(
            "seq",
            "sensor_id",
            F.col("total").alias("rows_sum"),
            _mean("total", "present").alias("rows_avg"),
            _mean("last.total", "last.present").alias("range_avg"),
            "trailing_avg",
            SLOT,
        )

    return _ordered(spark, data_dir, "over_frames", out_dir, ["event_ms", "seq"], slot_ms, frames, span_back=trailing_ms)


def sensor_latest_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, target: JdbcUpsertTarget | None = None
) -> DataFrame:
    """A table ``(id, temp, seq)`` with each sensor's latest temperature, updated in place as readings stream in.

    The reading with the greatest ``seq`` counts, in whatever order readings
    arrive.  With a ``target`` the changed rows are also merged into a
    database table.
    """
    out = _out(spark, "latest_upsert", out_dir)
    table = _stable_name("sensor_latest", out)
    stream = stream_table(spark, data_dir, "readings").select(F.col("sensor_id").alias("id"), F.col("temperature").alias("temp"), "seq")

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = keep_latest(batch, batch_id, table, f"{out}/latest", "id", "seq")
        if target is not None:
            jdbc_upsert(changed.select("id", "temp"), batch_id, target)

    runner.for_each_batch(stream, f"{out}/checkpoint", handle)
    return _table(spark, table, "id string, temp double")


def sensor_latest_hash(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, client_factory=None, hash_name: str = "sensor_temp"
) -> DataFrame:
    """Each sensor's latest non-null temperature as text, kept as a field of a hash.

    The hash is a table ``(field, value, seq)`` named after ``hash_name``.  With
    ``client_factory`` the changed fields are also set in a key-value store
    through that client (for example a Redis client).
    """
    out = _out(spark, "latest_hash", out_dir)
    table = _stable_name(hash_name, out)
    stream = stream_table(spark, data_dir, "readings").where(F.col("temperature").isNotNull()).select(
        F.col("sensor_id").alias("field"), double_text("temperature").alias("value"), "seq"
    )
    writer = hash_writer(client_factory, hash_name, "field", "value") if client_factory else None

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = keep_latest(batch, batch_id, table, f"{out}/latest", "field", "seq")
        if writer:
            writer(changed, batch_id)

    runner.for_each_batch(stream, f"{out}/checkpoint", handle)
    return _table(spark, table, "field string, value string")


def _table(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """Columns of a table that a stream keeps; no rows if nothing has arrived yet."""
    if not spark.catalog.tableExists(table):
        return spark.createDataFrame([], schema)
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*StructType.fromDDL(schema).names)


def _stable_name(prefix: str, path: str) -> str:
    return f"{prefix}_{hashlib.sha1(path.encode()).hexdigest()[:12]}"


def not_null(c: str, message: str) -> F.Column:
    """``c``, failing the write instead of letting a null through."""
    return F.when(F.col(c).isNull(), F.raise_error(F.lit(message))).otherwise(F.col(c))


def sensor_log_append(spark: SparkSession, data_dir: str, out_dir: str | None = None, database: Database | None = None) -> DataFrame:
    """Append each reading's ``id, data`` to a table ``(id VARCHAR(20) NOT NULL, data DOUBLE NOT NULL)``.

    Readings with a null temperature are set aside in their own folder.  The
    table is partitioned by micro-batch and each batch overwrites only its
    own partition, so a restart neither loses nor repeats rows; a null that
    reached the writer would fail the batch.  With a ``database`` the rows are
    also appended to its table ``reading_log``, each batch once.
    """
    out = _out(spark, "log_append", out_dir)
    table = _stable_name("reading_log", out)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (id VARCHAR(20) NOT NULL, data DOUBLE NOT NULL, batch_id BIGINT) "
        f"USING parquet PARTITIONED BY (batch_id) LOCATION '{out}/log'"
    )
    stream = readings_stream(spark, data_dir).select("seq", "sensor_id", "temperature")

    def handle(batch: DataFrame, batch_id: int) -> None:
        good = batch.where(F.col("temperature").isNotNull() & F.col("sensor_id").isNotNull()).select(
            not_null("sensor_id", "reading log: id must not be null").alias("id"),
            not_null("temperature", "reading log: data must not be null").alias("data"),
        )
        batch.sparkSession.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION (batch_id = {int(batch_id)}) SELECT id, data FROM {{good}}", good=good
        )
        runner.write_batch(batch.where(F.col("temperature").isNull()), batch_id, f"{out}/set_aside")
        if database is not None:
            append_once(good, database, "reading_log", table, batch_id, "id VARCHAR(20) NOT NULL, data DOUBLE NOT NULL")

    runner.for_each_new(stream, out, "seq", handle, keep=True)
    spark.catalog.refreshTable(table)
    return spark.table(table).select("id", "data")


def sensor_tumble_watermark(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    size: str = "2 seconds",
    disorder: str = "1 second",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Per sensor, event-time tumbling windows with bounded disorder; readings later than their closed window are dropped.

    After each micro-batch, windows that end ``disorder`` before the newest
    event time close.  Windows still open when the input
    ends are part of the result.
    """
    stream, out = readings_stream(spark, data_dir, max_files_per_trigger), _out(spark, "tumble_watermark", out_dir)
    found = keep_windows(stream, out, "sensor_id", _event_us(), "seq", size, _mean_parts(), disorder=disorder)
    return found.select("sensor_id", "window_start", "window_end", "reading_count", _mean("total", "present").alias("avg_temperature"))


def sensor_stream_text(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings appended to a folder of text files, one ``SensorReading(id,event_ms,temperature)`` a line; null gives empty text."""
    fields = [F.coalesce(c, F.lit("")) for c in (F.col("sensor_id"), F.col("event_ms").cast("string"), double_text("temperature"))]
    line = F.concat(F.lit("SensorReading("), F.concat_ws(",", *fields), F.lit(")")).alias("line")
    return _append(spark, data_dir, "stream_text", out_dir, lambda rows: rows.select(line), "text")


# Reference SQL: the final content of each stream equals these batch queries.
_R = "(SELECT DISTINCT * FROM readings)"

SELECT_LABELLED_SQL = f"""
SELECT seq, sensor_id, temperature, l AS label FROM {_R}, (VALUES ('sql'), ('api')) v(l) WHERE sensor_id = 'sensor_1'
"""

CSV_FILTER_SQL = f"SELECT sensor_id AS id, temperature FROM {_R} WHERE sensor_id = 'sensor_1'"

HIGH_LOW_SQL = f"""
WITH t AS (SELECT seq, sensor_id, event_ms, temperature, CASE WHEN temperature > 30 THEN 'high' ELSE 'low' END AS route FROM {_R})
SELECT * FROM t UNION ALL SELECT * FROM t
"""

ALERTS_SQL = f"""
SELECT seq, sensor_id, CASE WHEN temperature > 30 THEN temperature END AS data,
       CASE WHEN temperature > 30 THEN 'warning' ELSE 'healthy' END AS status FROM {_R}
"""

RUNNING_MIN_SQL = f"""
SELECT sensor_id, arg_min(seq, (temperature, seq)) AS seq, arg_min(event_ms, (temperature, seq)) AS event_ms, min(temperature) AS temperature
FROM {_R} WHERE temperature IS NOT NULL GROUP BY sensor_id
"""

RUNNING_REDUCE_SQL = f"SELECT sensor_id, min(temperature) AS min_temperature, arg_max(event_ms, seq) AS last_event_ms FROM {_R} GROUP BY sensor_id"

TUMBLE_STATS_SQL = f"""
SELECT sensor_id, make_timestamp((event_ms // 10000 + 1) * 10000000) AS window_end, count(*) AS reading_count, avg(temperature) AS avg_temperature
FROM {_R} GROUP BY 1, 2
"""

SLIDE_SUM_SQL = f"""
WITH w AS (SELECT *, unnest([event_ms // 300000, event_ms // 300000 - 1]) AS k FROM {_R})
SELECT sensor_id, make_timestamp(k * 300000000) AS window_start, make_timestamp((k + 2) * 300000000) AS window_end,
       sum(temperature) AS temperature_sum, count(*) AS reading_count
FROM w GROUP BY 1, 2, 3
"""

SESSION_STATS_SQL = f"""
WITH o AS (SELECT *, CASE WHEN event_ms - lag(event_ms) OVER (PARTITION BY sensor_id ORDER BY event_ms, seq) <= 10000 THEN 0 ELSE 1 END AS brk FROM {_R}),
s AS (SELECT *, sum(brk) OVER (PARTITION BY sensor_id ORDER BY event_ms, seq) AS sid FROM o)
SELECT sensor_id, make_timestamp(min(event_ms) * 1000) AS session_start, make_timestamp((max(event_ms) + 10000) * 1000) AS session_end,
       count(*) AS reading_count, avg(temperature) AS avg_temperature
FROM s GROUP BY sensor_id, sid
"""

ARRIVAL_TUMBLE_SQL = f"""
SELECT sensor_id, make_timestamp((epoch_us(arrival_ts) // 15000000 + 1) * 15000000) AS window_end,
       min(temperature) AS min_temperature, arg_max(event_ms, seq) AS last_event_ms
FROM {_R} GROUP BY 1, 2
"""

ARRIVAL_SLIDE_SQL = f"""
WITH w AS (SELECT *, unnest([epoch_us(arrival_ts) // 5000000, epoch_us(arrival_ts) // 5000000 - 1, epoch_us(arrival_ts) // 5000000 - 2]) AS k FROM {_R})
SELECT sensor_id, make_timestamp(k * 5000000) AS window_start, make_timestamp((k + 3) * 5000000) AS window_end,
       min(temperature) AS min_temperature, count(*) AS reading_count
FROM w GROUP BY 1, 2, 3
"""

ARRIVAL_SESSION_SQL = f"""
WITH o AS (SELECT *, CASE WHEN epoch_us(arrival_ts) - lag(epoch_us(arrival_ts)) OVER (PARTITION BY sensor_id ORDER BY arrival_ts, seq) <= 10000000 THEN 0 ELSE 1 END AS brk FROM {_R}),
s AS (SELECT *, sum(brk) OVER (PARTITION BY sensor_id ORDER BY arrival_ts, seq) AS sid FROM o)
SELECT sensor_id, make_timestamp(min(epoch_us(arrival_ts))) AS session_start, make_timestamp(max(epoch_us(arrival_ts)) + 10000000) AS session_end,
       count(*) AS reading_count, min(temperature) AS min_temperature
FROM s GROUP BY sensor_id, sid
"""

COUNT_CHANGELOG_SQL = f"""
WITH n AS (SELECT sensor_id, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS k FROM {_R})
SELECT sensor_id, 2 * k - 1 AS change_no, true AS is_add, k AS reading_count FROM n
UNION ALL
SELECT sensor_id, 2 * k - 2 AS change_no, false AS is_add, k - 1 AS reading_count FROM n WHERE k > 1
"""

COUNT_TUMBLE_SQL = f"""
WITH n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) - 1 AS i FROM {_R}),
b AS (SELECT sensor_id, i // 5 AS block_no, min(temperature) AS min_temperature, max(seq) AS last_seq, count(*) AS c FROM n GROUP BY 1, 2)
SELECT sensor_id, block_no, min_temperature, last_seq FROM b WHERE c = 5
"""

COUNT_SLIDE_SQL = f"""
WITH n AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS k FROM {_R}),
w AS (SELECT sensor_id, k, count(*) OVER f AS c, avg(temperature) OVER f AS a FROM n
      WINDOW f AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT sensor_id, k AS end_no, c AS reading_count, a AS avg_temperature FROM w WHERE k % 5 = 0
"""

TOP2_SQL = f"""
SELECT sensor_id, CAST(r AS INTEGER) AS temp_rank, temperature FROM (
  SELECT sensor_id, temperature, row_number() OVER (PARTITION BY sensor_id ORDER BY temperature DESC) AS r
  FROM {_R} WHERE temperature IS NOT NULL
) WHERE r <= 2
"""

AVG_UDAF_SQL = f"SELECT sensor_id, avg(temperature) AS avg_temperature FROM {_R} GROUP BY sensor_id"

OVER_ARRIVAL_SQL = f"""
SELECT seq, sensor_id, count(*) OVER f AS last3_count, avg(temperature) OVER f AS last3_avg,
       avg(temperature) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_avg
FROM {_R} WINDOW f AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

OVER_ROWS_SQL = f"""
SELECT seq, sensor_id, event_ms, count(*) OVER f AS frame_count, avg(temperature) OVER f AS frame_avg
FROM {_R} WINDOW f AS (PARTITION BY sensor_id ORDER BY event_ms, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

OVER_FRAMES_SQL = f"""
SELECT seq, sensor_id,
       sum(temperature) OVER r AS rows_sum, avg(temperature) OVER r AS rows_avg,
       avg(temperature) OVER (PARTITION BY sensor_id ORDER BY event_ms RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS range_avg,
       avg(temperature) OVER (PARTITION BY sensor_id ORDER BY event_ms RANGE BETWEEN 10000 PRECEDING AND CURRENT ROW) AS trailing_avg
FROM {_R} WINDOW r AS (PARTITION BY sensor_id ORDER BY event_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

LATEST_UPSERT_SQL = f"SELECT sensor_id AS id, arg_max_null(temperature, seq) AS temp FROM {_R} GROUP BY sensor_id"

LATEST_HASH_SQL = f"""
SELECT sensor_id AS field, CAST(arg_max(temperature, seq) AS VARCHAR) AS value FROM {_R} WHERE temperature IS NOT NULL GROUP BY sensor_id
"""

LOG_APPEND_SQL = f"SELECT sensor_id AS id, temperature AS data FROM {_R} WHERE temperature IS NOT NULL"

TUMBLE_WATERMARK_SQL = f"""
SELECT sensor_id, make_timestamp(event_ms // 2000 * 2000000) AS window_start, make_timestamp((event_ms // 2000 + 1) * 2000000) AS window_end,
       count(*) AS reading_count, avg(temperature) AS avg_temperature
FROM {_R} GROUP BY ALL
"""

STREAM_TEXT_SQL = f"""
SELECT 'SensorReading(' || coalesce(sensor_id, '') || ',' || coalesce(CAST(event_ms AS VARCHAR), '') || ','
       || coalesce(CAST(temperature AS VARCHAR), '') || ')' AS line
FROM {_R}
"""
