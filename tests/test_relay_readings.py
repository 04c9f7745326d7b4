import os

import pytest
from pyspark.sql import functions as F

from rivulet.plans import readings, relay, text
from tests.helpers import assert_same_rows
from tests.streams import split_table

CASES = [
    (relay.relay_parse_messages, relay.PARSE_MESSAGES_SQL),
    (relay.relay_prefix_filter, relay.PREFIX_FILTER_SQL),
    (relay.relay_uppercase, relay.UPPERCASE_SQL),
    (relay.relay_field_counts, relay.FIELD_COUNTS_SQL),
    (relay.relay_stream_archive, relay.STREAM_ARCHIVE_SQL),
    (readings.readings_compact_files, readings.COMPACT_FILES_SQL),
    (readings.readings_export_text, readings.EXPORT_TEXT_SQL),
    (text.stream_word_count, text.WORD_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir)


def test_relay_multi_batch_and_restart(spark, odd_dir, tmp_path, scratch):
    src = str(tmp_path / "src")
    split_table(odd_dir, src, "relay_messages", "msg_offset", 4, 0, 2)
    out = os.path.join(scratch, "counts")
    relay.relay_field_counts(spark, src, out)
    split_table(odd_dir, src, "relay_messages", "msg_offset", 4, 2, 4)
    assert_same_rows(relay.relay_field_counts(spark, src, out), relay.FIELD_COUNTS_SQL, odd_dir)
    log = spark.read.parquet(os.path.join(out, "changes"))
    assert log.where(~F.col("is_add")).count() > 0


def test_prefix_filter_publishes_and_quarantines(spark, odd_dir, scratch):
    out = os.path.join(scratch, "prefix")
    rows = relay.relay_prefix_filter(spark, odd_dir, out)
    published = spark.read.text(os.path.join(out, "topics", "relay_out"))
    assert sorted(r[0] for r in published.collect()) == sorted(r["value"] for r in rows.collect())
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() > 0


def test_sampling_is_seeded_and_within_bounds(spark, sf_mid):
    n = spark.read.parquet(f"{sf_mid}/readings.parquet").count()
    a = readings.readings_sample(spark, sf_mid, 0.2, 5)
    b = readings.readings_sample(spark, sf_mid, 0.2, 5)
    ka = sorted(tuple(r) for r in a.collect())
    assert ka == sorted(tuple(r) for r in b.collect())
    assert abs(len(ka) - 0.2 * n) <= 5 * (n * 0.2 * 0.8) ** 0.5
    w = readings.readings_sample_with_replacement(spark, sf_mid, 2.0, 5).count()
    assert abs(w - 2 * n) <= 5 * (2 * n) ** 0.5


def test_compact_writes_exact_file_count(spark, sf_small, scratch):
    out = os.path.join(scratch, "compact")
    readings.readings_compact_files(spark, sf_small, 3, out)
    assert len([f for f in os.listdir(out) if f.endswith(".parquet")]) == 3


def test_buckets_keep_each_sensor_together(spark, odd_dir, scratch):
    out = os.path.join(scratch, "buckets")
    back = readings.readings_bucketed_write(spark, odd_dir, 4, out)
    raw = spark.read.parquet(f"{odd_dir}/readings.parquet")
    assert back.drop("bucket").exceptAll(raw).count() == 0 and raw.exceptAll(back.drop("bucket")).count() == 0
    assert back.groupBy("sensor_id").agg(F.countDistinct("bucket").alias("n")).where("n > 1").count() == 0
    assert sorted(d for d in os.listdir(out) if d.startswith("bucket=")) == [f"bucket={i}" for i in range(4)]


def test_partition_profile_covers_every_row(spark, sf_mid):
    prof = readings.readings_partition_profile(spark, sf_mid)
    raw = spark.read.parquet(f"{sf_mid}/readings.parquet")
    total = prof.agg(F.sum("rows")).first()[0]
    assert total == raw.count()
    assert prof.agg(F.min("min_value")).first()[0] == raw.agg(F.min("seq")).first()[0]


def test_csv_messages_round_trip(spark):
    from rivulet.streaming.sinks import csv_messages
    from rivulet.streaming.sources import parse_csv_messages

    rows = spark.createDataFrame([("aa1", 5), ("b,c", None), ("", 7)], "field1 string, field3 int")
    back = parse_csv_messages(csv_messages(rows, ["field1", "field3"]), "field1 string, field3 int").select("field1", "field3")
    # Empty text reads back as null; everything else round-trips, commas included.
    assert sorted(tuple(r) for r in back.collect() if r[0]) == [("aa1", 5), ("b,c", None)]
    assert [tuple(r) for r in back.collect() if not r[0]] == [(None, 7)]


def test_archive_restart_is_exactly_once(spark, odd_dir, tmp_path, scratch):
    src = str(tmp_path / "src")
    split_table(odd_dir, src, "relay_messages", "msg_offset", 3, 0, 1)
    out = os.path.join(scratch, "archive")
    relay.relay_stream_archive(spark, src, out)
    split_table(odd_dir, src, "relay_messages", "msg_offset", 3, 1, 3)
    assert_same_rows(relay.relay_stream_archive(spark, src, out), relay.STREAM_ARCHIVE_SQL, odd_dir)
    hours = {d for d in os.listdir(os.path.join(out, "archive", "data")) if d.startswith("msg_hour=")}
    assert len(hours) > 1


def test_prefix_relay_over_several_batches(spark, odd_dir, tmp_path, scratch, monkeypatch):
    src = str(tmp_path / "src")
    split_table(odd_dir, src, "relay_messages", "msg_offset", 4)
    original = relay.stream_table
    monkeypatch.setattr(relay, "stream_table", lambda spark_, d, name, m=None: original(spark_, d, name, 1))
    assert_same_rows(relay.relay_prefix_filter(spark, src, os.path.join(scratch, "prefix")), relay.PREFIX_FILTER_SQL, odd_dir)


def test_samples_do_not_depend_on_file_splits(spark, sf_mid):
    from rivulet.plans import readings

    samples = []
    for size in ("128m", "256k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append([sorted(map(str, job(spark, sf_mid).collect())) for job in (readings.readings_sample, readings.readings_sample_with_replacement)])
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1] and samples[0][0] and samples[0][1]


def test_only_decimal_numbers_are_numbers(spark):
    from pyspark.sql import functions as F

    from rivulet.functions.numbers import parse_number

    texts = {" 1.5 ": 1.5, "-2": -2.0, ".5": 0.5, "1e3": 1000.0, "12d": None, "1f": None, "0x1p3": None, "NaN": None, "Infinity": None, "": None, ".": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_number(F.col("t")).alias("n")).collect()
    assert {r.t: r.n for r in rows} == texts
