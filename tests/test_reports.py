"""Reports built on the cleaned tables, against their reference SQL."""

import pytest

from rivulet.plans import meals, sensors, users
from tests.helpers import assert_same_rows


def test_episodes_cross_bucket_borders(spark, odd_dir):
    episodes = sensors.hot_episodes(sensors.readings(spark, odd_dir), rows_per_bucket=900)
    assert_same_rows(episodes, sensors.HOT_EPISODES_SQL, odd_dir)


def test_long_silence_is_filled_minute_by_minute(spark):
    # Made-up readings 200 minutes apart; the second has no temperature.
    rows = [(1, "s", 0, 20.0), (2, "s", 200 * 60_000, None)]
    series = sensors.minute_series(spark.createDataFrame(rows, "seq long, sensor_id string, event_ms long, temperature double")).orderBy("minute_start").collect()
    assert [r["minute_start"].timestamp() for r in series] == [60.0 * i for i in range(201)]
    assert [r["reading_count"] for r in series] == [1] + [0] * 199 + [1]
    assert {r["filled_temperature"] for r in series} == {20.0}
