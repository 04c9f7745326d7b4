"""Sensor readings in batch: de-duplication, per-sensor statistics, lateness and window frames.

``readings`` is a message stream stored in arrival order: ``seq`` (stream
offset), ``sensor_id``, ``event_ms`` (event time, epoch ms), ``temperature``
(null when unreadable) and ``arrival_ts``.  About 1% of messages are replayed
as exact copies with the same ``seq``; every job counts a reading once.
Sensor ids compare exactly as written.

One sensor can carry a large share of all readings, so per-sensor ordered
computations (running totals, frames, lateness) never put a whole sensor in
one task: they use the bucketed operators of :mod:`rivulet.operators.ordering`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.registered import register_key_hash, register_mean, register_mean_merge, register_split_words
from rivulet.operators.ordering import DEFAULT_ROWS_PER_BUCKET, join_on_keys, range_frame, rows_frame, running_aggregates
from rivulet.plans.reporting import JobResult, write_report
from rivulet.session import cut_lineage, workspace
from rivulet.sources.tables import read_table

READING_COLUMNS = ["seq", "sensor_id", "event_ms", "temperature", "arrival_ts"]


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One row per ``seq``: replayed copies collapse into one reading."""
    return readings.dropDuplicates(["seq"])


def readings(spark: SparkSession, data_dir: str, materialize: bool = False) -> DataFrame:
    """The de-duplicated readings.

    With ``materialize`` they are written once to the shared checkpoint
    folder, so jobs that read them in several passes shuffle the input once.
    """
    unique = dedup_readings(_raw(spark, data_dir))
    return cut_lineage(unique) if materialize else unique


def dedup_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> JobResult:
    """Remove replayed copies, report how many, and write the readings to a table folder."""
    out_dir = out_dir or workspace(spark, "readings_dedup")
    seen_in, seen_out = Observation("readings_in"), Observation("readings_out")
    raw = _raw(spark, data_dir).observe(seen_in, F.count(F.lit(1)).alias("rows"))
    unique = dedup_readings(raw).observe(seen_out, F.count(F.lit(1)).alias("rows"))
    unique.write.mode("errorifexists").parquet(f"{out_dir}/readings")
    written = spark.read.parquet(f"{out_dir}/readings")
    rows_in, rows_out = seen_in.get["rows"], seen_out.get["rows"]
    report = {"input_rows": rows_in, "readings": rows_out, "removed_copies": rows_in - rows_out}
    write_report(spark, f"{out_dir}/report", report)
    return JobResult(written.select(*READING_COLUMNS), report, {"readings": f"{out_dir}/readings"})


def sensor_dedup_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with replayed copies removed."""
    return dedup_job(spark, data_dir).frame


def sensor_reading_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per sensor, null temperatures included."""
    return readings(spark, data_dir).groupBy("sensor_id").agg(F.count(F.lit(1)).alias("reading_count"))


def sensor_avg_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the non-null temperatures per sensor, with their count."""
    return readings(spark, data_dir).groupBy("sensor_id").agg(
        F.avg("temperature").alias("avg_temperature"), F.count("temperature").alias("value_count")
    )


def sensor_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and event-time hour: readings, missing values and temperature range and mean."""
    hour = F.timestamp_millis(F.col("event_ms") - F.pmod(F.col("event_ms"), F.lit(3_600_000)))
    return readings(spark, data_dir).groupBy("sensor_id", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count_if(F.col("temperature").isNull()).alias("null_count"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("avg_temperature"),
    )


def lateness(readings_df: DataFrame, allowance_ms: int = 1000, rows_per_bucket: int | None = None) -> DataFrame:
    """Per sensor: readings, out-of-order readings, those later than ``allowance_ms``, and the worst lateness.

    A reading is out of order when an earlier arrival (smaller ``seq``) of
    the same sensor has a greater event time; its lateness is the greatest
    such event time minus its own.
    """
    kw = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    with_prev = running_aggregates(readings_df, ["sensor_id"], ["seq"], {"prev_max": ("max", F.col("event_ms"))}, exclusive=True, **kw)
    late = F.greatest(F.col("prev_max") - F.col("event_ms"), F.lit(0))
    return with_prev.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count_if(late > 0).alias("out_of_order_count"),
        F.count_if(late > allowance_ms).alias("beyond_allowance_count"),
        F.coalesce(F.max(late), F.lit(0)).cast("bigint").alias("max_lateness_ms"),
    )


def sensor_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-order arrivals per sensor against one second of allowed disorder."""
    return lateness(readings(spark, data_dir, materialize=True))


def recent_average(readings_df: DataFrame, preceding: int = 3, rows_per_bucket: int | None = None) -> DataFrame:
    """Per reading: sum, mean and count over it and the sensor's ``preceding`` readings before it by event time."""
    kw = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    framed = rows_frame(
        readings_df,
        ["sensor_id"],
        ["event_ms", "seq"],
        preceding,
        {"frame_sum": F.sum("temperature"), "frame_avg": F.avg("temperature"), "frame_count": F.count(F.lit(1))},
        **kw,
    )
    return framed.select("seq", "sensor_id", "frame_sum", "frame_avg", "frame_count")


def sensor_recent_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature of each reading and the sensor's three readings before it."""
    return recent_average(readings(spark, data_dir, materialize=True))


def daily_running_totals(readings_df: DataFrame, rows_per_bucket: int | None = None) -> DataFrame:
    """Per sensor and UTC day, in ``(event_ms, seq)`` order: running sum and mean by rows, running sum by time."""
    kw = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    staged = readings_df.withColumn("_day", F.floor(F.col("event_ms") / 86_400_000))
    temp = F.col("temperature")
    totals = running_aggregates(
        staged,
        ["sensor_id", "_day"],
        ["event_ms", "seq"],
        {"rows_sum": ("sum", temp, "rows"), "_rows_n": ("count", temp, "rows"), "range_sum": ("sum", temp, "range")},
        **kw,
    )
    return totals.select(
        "seq", "sensor_id", "rows_sum", (F.col("rows_sum") / F.nullif(F.col("_rows_n"), F.lit(0))).alias("rows_avg"), "range_sum"
    )


def sensor_daily_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running temperature totals per sensor and day, by rows and by time."""
    return daily_running_totals(readings(spark, data_dir, materialize=True))


def trailing_window(readings_df: DataFrame, span_ms: int = 10_000) -> DataFrame:
    """Per reading: count and mean of the sensor's readings with event time in ``[t - span_ms, t]``."""
    frame = {"frame_count": F.count(F.lit(1)), "frame_avg": F.avg("temperature")}
    framed = range_frame(readings_df, ["sensor_id"], "event_ms", span_ms, frame)
    return framed.select("seq", "sensor_id", "frame_count", "frame_avg")


def sensor_trailing_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean temperature of each sensor's readings in the 10 seconds up to each reading."""
    return trailing_window(readings(spark, data_dir, materialize=True))


def sensor_key_hash(spark: SparkSession, data_dir: str, factor: int = 22) -> DataFrame:
    """Each distinct sensor id fingerprinted by the registered ``key_hash`` function."""
    register_key_hash(spark)
    ids = _raw(spark, data_dir).select("sensor_id").distinct()
    return spark.sql("SELECT sensor_id, key_hash(sensor_id, :factor) AS key_hash FROM {ids}", args={"factor": int(factor)}, ids=ids)


def sensor_id_split_words(spark: SparkSession, data_dir: str, sep: str = "_") -> DataFrame:
    """Each distinct sensor id split into words by the registered ``split_words`` table function."""
    register_split_words(spark)
    ids = _raw(spark, data_dir).select("sensor_id").distinct()
    return spark.sql(
        "SELECT i.sensor_id, w.position, w.word, w.word_length FROM {ids} i, LATERAL split_words(i.sensor_id, :sep) w",
        args={"sep": sep},
        ids=ids,
    )


def average_with_registered_aggregate(readings_df: DataFrame, salt_buckets: int = 16, name: str = "merge_means") -> DataFrame:
    """Mean temperature per sensor through two registered aggregates, called from query text.

    ``mean_value`` takes the temperatures of one sensor and salt, so a sensor
    with many readings is spread over ``salt_buckets`` groups; ``name`` then
    merges at most so many partial means.
    """
    spark = readings_df.sparkSession
    register_mean(spark)
    register_mean_merge(spark, name)
    salted = readings_df.select("sensor_id", "temperature", F.pmod(F.xxhash64("seq"), F.lit(salt_buckets)).alias("salt"))
    means = spark.sql("SELECT sensor_id, salt, mean_value(temperature) AS part_mean FROM {salted} GROUP BY sensor_id, salt", salted=salted)
    counts = salted.groupBy("sensor_id", "salt").agg(F.count("temperature").alias("part_count"))
    parts = means.join(counts, ["sensor_id", "salt"])
    return spark.sql(
        f"SELECT sensor_id, {name}(part_mean, part_count) AS avg_temperature FROM {{parts}} GROUP BY sensor_id", parts=parts
    )


def hot_episodes(readings_df: DataFrame, threshold: float = 30.0, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Per sensor, each unbroken run of readings above ``threshold`` by event time.

    All readings of a run have seen the same number of readings at or below
    the threshold.  Readings without a temperature are left out.
    """
    cold = F.when(F.col("temperature") <= threshold, 1).otherwise(0)
    present = readings_df.where(F.col("temperature").isNotNull())
    counted = running_aggregates(present, ["sensor_id"], ["event_ms", "seq"], {"cold_before": ("sum", cold)}, rows_per_bucket=rows_per_bucket)
    first, last = F.struct("event_ms", "seq"), F.col("event_ms")
    runs = counted.where(F.col("temperature") > threshold).groupBy("sensor_id", "cold_before").agg(
        F.min(first).alias("first"),
        F.max(last).alias("end_ms"),
        F.count(F.lit(1)).alias("reading_count"),
        F.max("temperature").alias("peak_temperature"),
    )
    totals = present.groupBy("sensor_id").agg(F.sum(cold).alias("cold_total"))
    return join_on_keys(runs, totals, ["sensor_id"]).select(
        "sensor_id",
        F.col("first.seq").alias("start_seq"),
        F.col("first.event_ms").alias("start_ms"),
        "end_ms",
        "reading_count",
        "peak_temperature",
        (F.col("cold_before") == F.col("cold_total")).alias("still_open"),
    )


def sensor_hot_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert log: runs of readings above 30 degrees with their start, end, length and peak."""
    return hot_episodes(readings(spark, data_dir, materialize=True))


def minute_series(readings_df: DataFrame) -> DataFrame:
    """Per sensor, one row for each minute from its first to its last reading, gaps filled from the last known mean.

    Readings are averaged per minute first; each minute with readings then
    yields the empty ones up to the next, an hour at a time, so that a long
    silence isn't held in one row.
    """
    minutes = readings_df.groupBy("sensor_id", F.floor(F.col("event_ms") / 60_000).alias("minute")).agg(
        F.count(F.lit(1)).alias("reading_count"), F.avg("temperature").alias("avg_temperature")
    )
    by_minute = Window.partitionBy("sensor_id").orderBy("minute")
    spans = minutes.select(
        "*",
        F.last("avg_temperature", ignorenulls=True).over(by_minute).alias("filled_temperature"),
        F.coalesce(F.lead("minute").over(by_minute) - 1, F.col("minute")).alias("until"),
    )
    hours = spans.withColumn("hour", F.explode(F.sequence("minute", "until", F.lit(60).cast("bigint"))))
    each = hours.withColumn("at", F.explode(F.sequence("hour", F.least(F.col("hour") + 59, F.col("until")))))
    seen = F.col("at") == F.col("minute")
    return each.select(
        "sensor_id",
        F.timestamp_seconds(F.col("at") * 60).alias("minute_start"),
        F.when(seen, F.col("reading_count")).otherwise(F.lit(0)).alias("reading_count"),
        F.when(seen, F.col("avg_temperature")).alias("avg_temperature"),
        "filled_temperature",
    )


def sensor_minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """A regular one-minute temperature series per sensor."""
    return minute_series(readings(spark, data_dir))


# Reference SQL for the sensor batch jobs.
_READINGS = "(SELECT DISTINCT * FROM readings)"

READING_COUNT_SQL = f"SELECT sensor_id, count(*) AS reading_count FROM {_READINGS} GROUP BY sensor_id"

AVG_TEMPERATURE_SQL = (
    f"SELECT sensor_id, avg(temperature) AS avg_temperature, count(temperature) AS value_count FROM {_READINGS} GROUP BY sensor_id"
)

AVG_UDAF_SQL = f"SELECT sensor_id, avg(temperature) AS avg_temperature FROM {_READINGS} GROUP BY sensor_id"

DEDUP_SQL = f"SELECT * FROM {_READINGS}"

HOURLY_REPORT_SQL = f"""
SELECT sensor_id, make_timestamp((event_ms - event_ms % 3600000) * 1000) AS hour_start, count(*) AS reading_count,
       count(*) FILTER (WHERE temperature IS NULL) AS null_count, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(temperature) AS avg_temperature
FROM {_READINGS} GROUP BY 1, 2
"""

LATENESS_SQL = f"""
WITH p AS (SELECT sensor_id, event_ms,
                  max(event_ms) OVER (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
           FROM {_READINGS})
SELECT sensor_id, count(*) AS reading_count, count(*) FILTER (WHERE pm > event_ms) AS out_of_order_count,
       count(*) FILTER (WHERE pm - event_ms > 1000) AS beyond_allowance_count,
       CAST(coalesce(max(greatest(pm - event_ms, 0)), 0) AS BIGINT) AS max_lateness_ms
FROM p GROUP BY sensor_id
"""

RECENT_AVERAGE_SQL = f"""
SELECT seq, sensor_id,
       sum(temperature) OVER w AS frame_sum, avg(temperature) OVER w AS frame_avg, count(*) OVER w AS frame_count
FROM {_READINGS}
WINDOW w AS (PARTITION BY sensor_id ORDER BY event_ms, seq ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)
"""

DAILY_RUNNING_TOTALS_SQL = f"""
SELECT seq, sensor_id,
       sum(temperature) OVER (PARTITION BY sensor_id, d ORDER BY event_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rows_sum,
       avg(temperature) OVER (PARTITION BY sensor_id, d ORDER BY event_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rows_avg,
       sum(temperature) OVER (PARTITION BY sensor_id, d ORDER BY event_ms RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS range_sum
FROM (SELECT *, CAST(make_timestamp(event_ms * 1000) AS DATE) AS d FROM {_READINGS})
"""

TRAILING_10S_SQL = f"""
SELECT seq, sensor_id, count(*) OVER w AS frame_count, avg(temperature) OVER w AS frame_avg
FROM {_READINGS}
WINDOW w AS (PARTITION BY sensor_id ORDER BY event_ms RANGE BETWEEN 10000 PRECEDING AND CURRENT ROW)
"""

KEY_HASH_SQL = """
WITH ids AS (SELECT DISTINCT sensor_id FROM readings),
h AS (SELECT sensor_id, list_reduce(list_transform(string_split(sensor_id, ''), lambda c: CAST(unicode(c) AS BIGINT)),
                                    lambda acc, u: (acc * 31 + u) % 4294967296, CAST(0 AS BIGINT)) AS u32 FROM ids),
s AS (SELECT sensor_id, CASE WHEN u32 >= 2147483648 THEN u32 - 4294967296 ELSE u32 END AS h FROM h),
k AS (SELECT sensor_id, ((h * 22 - 10000) % 4294967296 + 4294967296) % 4294967296 AS u FROM s)
SELECT sensor_id, CAST(CASE WHEN u >= 2147483648 THEN u - 4294967296 ELSE u END AS INTEGER) AS key_hash FROM k
"""

SPLIT_WORDS_SQL = """
WITH ids AS (SELECT DISTINCT sensor_id FROM readings),
parts AS (SELECT sensor_id, string_split(regexp_replace(sensor_id, '_+$', ''), '_') AS ws FROM ids
          WHERE NOT (sensor_id <> '' AND regexp_replace(sensor_id, '_+$', '') = ''))
SELECT sensor_id, CAST(i AS INTEGER) AS position, ws[i] AS word, CAST(length(ws[i]) AS INTEGER) AS word_length
FROM parts, range(1, len(ws) + 1) t(i)
"""

HOT_EPISODES_SQL = """
WITH r AS (SELECT DISTINCT * FROM readings WHERE temperature IS NOT NULL),
c AS (SELECT *, count(*) FILTER (WHERE temperature <= 30) OVER (PARTITION BY sensor_id ORDER BY event_ms, seq) AS run,
             row_number() OVER (PARTITION BY sensor_id ORDER BY event_ms DESC, seq DESC) = 1 AS is_last FROM r)
SELECT sensor_id, arg_min(seq, (event_ms, seq)) AS start_seq, min(event_ms) AS start_ms, max(event_ms) AS end_ms,
       count(*) AS reading_count, max(temperature) AS peak_temperature, bool_or(is_last) AS still_open
FROM c WHERE temperature > 30 GROUP BY sensor_id, run
"""

MINUTE_SERIES_SQL = """
WITH m AS (SELECT sensor_id, event_ms // 60000 AS minute, count(*) AS n, avg(temperature) AS a FROM (SELECT DISTINCT * FROM readings) GROUP BY ALL),
g AS (SELECT sensor_id, unnest(range(min(minute), max(minute) + 1)) AS minute FROM m GROUP BY sensor_id)
SELECT g.sensor_id, make_timestamp(g.minute * 60000000) AS minute_start, coalesce(n, 0) AS reading_count, a AS avg_temperature,
       last_value(a IGNORE NULLS) OVER (PARTITION BY g.sensor_id ORDER BY g.minute) AS filled_temperature
FROM g LEFT JOIN m ON g.sensor_id IS NOT DISTINCT FROM m.sensor_id AND g.minute = m.minute
"""
