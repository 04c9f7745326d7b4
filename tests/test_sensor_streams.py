import os
import time

import pytest
from pyspark.sql import functions as F

from rivulet.plans import sensor_streams as ss
from tests.helpers import assert_same_rows
from tests.streams import split_table

CASES = [
    ("sensor_select_labelled", ss.SELECT_LABELLED_SQL),
    ("sensor_csv_filter_stream", ss.CSV_FILTER_SQL),
    ("sensor_high_low_split", ss.HIGH_LOW_SQL),
    ("sensor_alert_comap", ss.ALERTS_SQL),
    ("sensor_running_min_record", ss.RUNNING_MIN_SQL),
    ("sensor_running_reduce", ss.RUNNING_REDUCE_SQL),
    ("sensor_tumble_stats", ss.TUMBLE_STATS_SQL),
    ("sensor_slide_sum", ss.SLIDE_SUM_SQL),
    ("sensor_session_stats", ss.SESSION_STATS_SQL),
    ("sensor_arrival_tumble", ss.ARRIVAL_TUMBLE_SQL),
    ("sensor_arrival_slide", ss.ARRIVAL_SLIDE_SQL),
    ("sensor_arrival_session", ss.ARRIVAL_SESSION_SQL),
    ("sensor_count_changelog", ss.COUNT_CHANGELOG_SQL),
    ("sensor_count_tumble", ss.COUNT_TUMBLE_SQL),
    ("sensor_count_slide", ss.COUNT_SLIDE_SQL),
    ("sensor_top2_stream", ss.TOP2_SQL),
    ("sensor_avg_udaf", ss.AVG_UDAF_SQL),
    ("sensor_over_arrival_stream", ss.OVER_ARRIVAL_SQL),
    ("sensor_over_rows_stream", ss.OVER_ROWS_SQL),
    ("sensor_over_frames_stream", ss.OVER_FRAMES_SQL),
    ("sensor_latest_upsert", ss.LATEST_UPSERT_SQL),
    ("sensor_latest_hash", ss.LATEST_HASH_SQL),
    ("sensor_log_append", ss.LOG_APPEND_SQL),
    ("sensor_tumble_watermark", ss.TUMBLE_WATERMARK_SQL),
    ("sensor_stream_text", ss.STREAM_TEXT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_single_batch_matches_reference_sql(spark, odd_dir, name, sql):
    assert_same_rows(getattr(ss, name)(spark, odd_dir), sql, odd_dir)


@pytest.fixture(scope="module")
def replay_dir(odd_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("replay"))
    split_table(odd_dir, path, "readings", "seq", 5)
    return path


STATEFUL = [
    "sensor_running_min_record",
    "sensor_running_reduce",
    "sensor_tumble_stats",
    "sensor_session_stats",
    "sensor_count_changelog",
    "sensor_count_tumble",
    "sensor_count_slide",
    "sensor_top2_stream",
    "sensor_avg_udaf",
    "sensor_over_arrival_stream",
    "sensor_over_rows_stream",
    "sensor_over_frames_stream",
    "sensor_latest_upsert",
]


@pytest.mark.parametrize("name", STATEFUL)
def test_multi_batch_replay_equals_batch(spark, odd_dir, replay_dir, monkeypatch, name):
    sql = dict(CASES)[name]
    original = ss.readings_stream
    monkeypatch.setattr(ss, "readings_stream", lambda spark_, d, m=None, **kw: original(spark_, d, 1, **kw))
    assert_same_rows(getattr(ss, name)(spark, replay_dir), sql, odd_dir)


def test_restart_resumes_without_loss_or_repeats(spark, odd_dir, tmp_path, scratch):
    src = str(tmp_path / "src")
    split_table(odd_dir, src, "readings", "seq", 4, 0, 2)
    out = os.path.join(scratch, "csv")
    ss.sensor_csv_filter_stream(spark, src, out)
    upsert_out = os.path.join(scratch, "upsert")
    ss.sensor_latest_upsert(spark, src, upsert_out)
    log_out = os.path.join(scratch, "log")
    ss.sensor_log_append(spark, src, log_out)
    text_out = os.path.join(scratch, "text")
    ss.sensor_stream_text(spark, src, text_out)
    split_table(odd_dir, src, "readings", "seq", 4, 2, 4)
    assert_same_rows(ss.sensor_csv_filter_stream(spark, src, out), ss.CSV_FILTER_SQL, odd_dir)
    assert_same_rows(ss.sensor_latest_upsert(spark, src, upsert_out), ss.LATEST_UPSERT_SQL, odd_dir)
    assert_same_rows(ss.sensor_log_append(spark, src, log_out), ss.LOG_APPEND_SQL, odd_dir)
    assert_same_rows(ss.sensor_stream_text(spark, src, text_out), ss.STREAM_TEXT_SQL, odd_dir)


def test_only_readings_of_closed_windows_are_dropped(spark, scratch):
    # Made-up readings, one micro-batch each.  At 1.5 s a window closed long ago; at 8.1 s one is still open at 8.5 s + 1 s.
    data_dir = os.path.join(scratch, "late")
    rows = [(1, "s", 1_000, 1.0), (2, "s", 8_500, 2.0), (3, "s", 9_900, 3.0), (4, "s", 1_500, 9.0), (5, "s", 8_100, 4.0)]
    for row in rows:
        spark.createDataFrame([row], "seq long, sensor_id string, event_ms long, temperature double").withColumn(
            "arrival_ts", F.timestamp_millis(F.col("seq") * 1000)
        ).coalesce(1).write.mode("append").parquet(f"{data_dir}/readings.parquet")
        time.sleep(0.05)
    out = ss.sensor_tumble_watermark(spark, data_dir, max_files_per_trigger=1)
    assert sorted((r["window_start"].timestamp(), r["reading_count"]) for r in out.collect()) == [(0.0, 1), (8.0, 3)]


@pytest.mark.parametrize(
    "job, sql",
    [
        (ss.sensor_alert_comap, ss.ALERTS_SQL),
        (ss.sensor_tumble_stats, ss.TUMBLE_STATS_SQL),
        (ss.sensor_over_rows_stream, ss.OVER_ROWS_SQL),
        (ss.sensor_over_frames_stream, ss.OVER_FRAMES_SQL),
        (ss.sensor_latest_upsert, ss.LATEST_UPSERT_SQL),
        (ss.sensor_latest_hash, ss.LATEST_HASH_SQL),
    ],
)
def test_older_messages_after_newer_ones_count_once(spark, odd_dir, scratch, job, sql):
    # The later half arrives first; then, after a restart, the earlier half with copies of the later one.
    rows = spark.read.parquet(f"{odd_dir}/readings.parquet").cache()
    middle = rows.approxQuantile("seq", [0.5], 0.0)[0]
    data_dir, out_dir = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    newer = rows.where(F.col("seq") > middle)
    newer.coalesce(1).write.parquet(f"{data_dir}/readings.parquet")
    job(spark, data_dir, out_dir=out_dir).count()
    rows.where(F.col("seq") <= middle).union(newer.limit(50)).coalesce(1).write.mode("append").parquet(f"{data_dir}/readings.parquet")
    assert_same_rows(job(spark, data_dir, out_dir=out_dir), sql, odd_dir)


@pytest.mark.parametrize("bucket", [2_500, 1_000_000])
def test_batch_sessionize_matches_sessions_sql(spark, odd_dir, bucket):
    from pyspark.sql import functions as F

    from rivulet.operators.ordering import sessionize
    from rivulet.plans.sensors import readings

    sessions = sessionize(
        readings(spark, odd_dir), ["sensor_id"], "event_ms", "seq", 10_000,
        {"reading_count": F.count(F.lit(1)), "avg_temperature": F.avg("temperature")}, rows_per_bucket=bucket,
    )
    shaped = sessions.select(
        "sensor_id", F.timestamp_millis("session_start").alias("session_start"), F.timestamp_millis("session_end").alias("session_end"),
        "reading_count", "avg_temperature",
    )
    assert_same_rows(shaped, ss.SESSION_STATS_SQL, odd_dir)


def test_log_table_rejects_nulls_and_long_ids(spark, scratch):
    from pyspark.sql import functions as F

    ss_table = ss._stable_name("reading_log", os.path.join(scratch, "unused"))
    spark.sql(f"CREATE TABLE {ss_table} (id VARCHAR(20) NOT NULL, data DOUBLE NOT NULL, batch_id BIGINT) USING parquet PARTITIONED BY (batch_id) LOCATION '{scratch}/t'")
    bad = spark.createDataFrame([(None, 1.0)], "sensor_id string, temperature double")
    with pytest.raises(Exception):
        bad.select(ss.not_null("sensor_id", "id must not be null").alias("id"), F.col("temperature").alias("data"), F.lit(0).cast("bigint").alias("batch_id")).write.insertInto(ss_table)
    long_id = spark.createDataFrame([("x" * 25, 1.0, 0)], "id string, data double, batch_id bigint")
    with pytest.raises(Exception):
        long_id.write.insertInto(ss_table)


def test_session_gap_of_exactly_ten_seconds_shares_a_session(spark, scratch):
    from pyspark.sql import functions as F

    # Made-up readings 0 s, 10 s and 20.001 s apart in event time.
    data_dir = os.path.join(scratch, "gap")
    rows = [(1, "s", 0, 1.0), (2, "s", 10_000, 2.0), (3, "s", 20_001, 3.0)]
    spark.createDataFrame(rows, "seq long, sensor_id string, event_ms long, temperature double").withColumn(
        "arrival_ts", F.timestamp_millis(F.col("seq") * 1000)
    ).coalesce(1).write.parquet(os.path.join(data_dir, "readings.parquet"))
    got = sorted((r["reading_count"], r["session_end"].timestamp()) for r in ss.sensor_session_stats(spark, data_dir).collect())
    assert got == [(1, 30.001), (2, 20.0)]
