import pytest
from pyspark.sql import functions as F

from rivulet.plans import sensors
from tests.helpers import assert_same_rows

CASES = [
    ("sensor_dedup_replays", sensors.DEDUP_SQL),
    ("sensor_reading_count", sensors.READING_COUNT_SQL),
    ("sensor_avg_temperature", sensors.AVG_TEMPERATURE_SQL),
    ("sensor_hourly_report", sensors.HOURLY_REPORT_SQL),
    ("sensor_lateness_report", sensors.LATENESS_SQL),
    ("sensor_recent_average", sensors.RECENT_AVERAGE_SQL),
    ("sensor_daily_running_totals", sensors.DAILY_RUNNING_TOTALS_SQL),
    ("sensor_trailing_10s", sensors.TRAILING_10S_SQL),
    ("sensor_key_hash", sensors.KEY_HASH_SQL),
    ("sensor_id_split_words", sensors.SPLIT_WORDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, name, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(sensors, name)(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize(
    "job,sql",
    [
        (lambda df: sensors.lateness(df, rows_per_bucket=700), sensors.LATENESS_SQL),
        (lambda df: sensors.recent_average(df, rows_per_bucket=500), sensors.RECENT_AVERAGE_SQL),
        (lambda df: sensors.daily_running_totals(df, rows_per_bucket=900), sensors.DAILY_RUNNING_TOTALS_SQL),
        (lambda df: sensors.trailing_window(df), sensors.TRAILING_10S_SQL),
    ],
)
def test_small_buckets_split_hot_sensors_exactly(spark, odd_dir, job, sql):
    # Small buckets cut sensors into several parts, exercising the carries and halos.
    df = sensors.readings(spark, odd_dir)
    assert_same_rows(job(df), sql, odd_dir)


def test_key_hash_known_value(spark):
    from rivulet.functions.hashing import scaled_key_hash
    from rivulet.functions.registered import register_key_hash

    register_key_hash(spark)
    row = spark.sql("SELECT string_hash32('sensor_1') AS h, key_hash('sensor_1', 22) AS k, key_hash('', 22) AS e").first()
    assert (row["h"], row["k"], row["e"]) == (1262115052, 1996717368, -10000)
    df = spark.createDataFrame([("sensor_1",), ("ab😀",), ("",)], "s string")
    got = [r[0] for r in df.select(scaled_key_hash("s")).collect()]
    want = [r[0] for r in df.selectExpr("key_hash(s, 22)").collect()]
    assert got == want


def test_split_words_pieces(spark):
    from rivulet.functions.registered import register_split_words

    register_split_words(spark)
    rows = spark.sql(
        "SELECT t.s, w.* FROM VALUES ('sensor_1'), ('_a__b__'), ('___') AS t(s), LATERAL split_words(t.s, '_') w"
    ).collect()
    got = [(r["s"], r["position"], r["word"], r["word_length"]) for r in rows]
    assert ("sensor_1", 1, "sensor", 6) in got and ("sensor_1", 2, "1", 1) in got
    assert [g[2] for g in got if g[0] == "_a__b__"] == ["", "a", "", "b"]
    assert not [g for g in got if g[0] == "___"]


def test_registered_aggregate_mean(spark, odd_dir):
    df = sensors.readings(spark, odd_dir)
    assert_same_rows(sensors.average_with_registered_aggregate(df), sensors.AVG_UDAF_SQL, odd_dir)


def test_dedup_reports_removed_copies(spark, odd_dir):
    result = sensors.dedup_job(spark, odd_dir)
    raw = spark.read.parquet(f"{odd_dir}/readings.parquet")
    assert result.report["removed_copies"] == raw.count() - raw.select("seq").distinct().count()
    assert result.frame.count() == result.report["readings"]
