"""Streams count copies of a message once without holding messages on executors between micro-batches."""

import os

import pytest
from pyspark.sql import functions as F

from rivulet.plans import sensor_streams as ss

readings = lambda rows: rows.agg(F.sum("reading_count")).first()[0]
JOBS = [
    (ss.sensor_tumble_watermark, readings, 4),
    (ss.sensor_arrival_slide, readings, 15),
    (ss.sensor_tumble_stats, readings, 5),
    (ss.sensor_select_labelled, lambda rows: rows.count(), 10),
    (ss.sensor_high_low_split, lambda rows: rows.count(), 10),
    (ss.sensor_alert_comap, lambda rows: rows.count(), 5),
]


@pytest.mark.parametrize("job, measure, expected", JOBS)
def test_copies_in_later_batches_need_no_state(spark, scratch, job, measure, expected):
    # Made-up readings.  The second delivery repeats two and brings a late one, whose short window has closed.
    first = [(1, 1, 10.0), (2, 2, 35.0), (3, 40, 20.0), (4, 100, None)]
    data_dir, out_dir = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    for rows in (first, [*first[:2], (5, 41, 31.0)]):
        found = spark.createDataFrame(rows, "seq long, s long, temperature double")
        found = found.select("seq", F.lit("sensor_1").alias("sensor_id"), (F.col("s") * 1000).alias("event_ms"), "temperature", F.timestamp_seconds("s").alias("arrival_ts"))
        found.coalesce(1).write.mode("append").parquet(f"{data_dir}/readings.parquet")
        result = job(spark, data_dir, out_dir=out_dir)
    assert measure(result) == expected
    assert not os.path.exists(f"{out_dir}/checkpoint/state")
