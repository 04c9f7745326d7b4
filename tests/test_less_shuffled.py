"""Jobs move rows between tasks no more than they need to."""

import os

import pytest
from pyspark.sql import functions as F

from rivulet.operators.layout import write_compacted
from rivulet.plans import sensor_streams as ss
from rivulet.streaming import counts
from rivulet.streaming.slots import SlotTables


def test_only_sessions_are_merged_across_blocks(spark, scratch, monkeypatch):
    # Made-up readings: one a second for half an hour, then silence and one more.
    seconds = spark.range(1801).withColumn("s", F.when(F.col("id") == 1800, 5000).otherwise(F.col("id")))
    rows = seconds.select(
        F.col("id").alias("seq"), F.lit("sensor_1").alias("sensor_id"), (F.col("s") * 1000).alias("event_ms"),
        F.lit(20.0).alias("temperature"), F.timestamp_seconds("s").alias("arrival_ts"),
    )
    rows.coalesce(1).write.parquet(f"{scratch}/readings.parquet")
    merged, sessionize = [], counts.sessionize

    def watched(df, *args, **options):
        merged.append(df.count())
        return sessionize(df, *args, **options)

    monkeypatch.setattr(counts, "sessionize", watched)
    for job in (ss.sensor_session_stats, ss.sensor_arrival_session):
        assert sorted(r["reading_count"] for r in job(spark, scratch).collect()) == [1, 1800]
    assert max(merged) < 10


def test_files_of_similar_size_are_joined_without_a_shuffle(spark, scratch, monkeypatch):
    for i in range(16):
        spark.range(i * 1000, i * 1000 + 1000).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")
    try:
        rows = spark.read.parquet(f"{scratch}/in")
        monkeypatch.setattr(type(rows), "repartition", None)
        write_compacted(rows, f"{scratch}/out", 4)
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert len([f for f in os.listdir(f"{scratch}/out") if f.endswith(".parquet")]) == 4
    assert spark.read.parquet(f"{scratch}/out").distinct().count() == 16000


@pytest.mark.parametrize("job", [ss.sensor_over_rows_stream, ss.sensor_over_frames_stream, ss.sensor_count_tumble])
def test_ordered_readings_are_shuffled_once(spark, sf_small, scratch, monkeypatch, job):
    plans, write = {}, SlotTables.write

    def watched(self, table, rows, *args, **options):
        plans[table] = rows._jdf.queryExecution().executedPlan().toString()
        return write(self, table, rows, *args, **options)

    monkeypatch.setattr(SlotTables, "write", watched)
    # What blocks need of earlier ones may be too large to be broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        job(spark, sf_small, out_dir=scratch)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plans["results"]
    # Only the first shuffle, by block, is left; a range shuffle would read the input once more for its borders.
    assert "ENSURE_REQUIREMENTS" not in plans["results"]
    assert "rangepartitioning" not in plans["results"]
    # Rows of earlier blocks are added as they are, not unpacked from each row.
    assert "Generate inline" not in plans["results"]
    # The caller's session keeps its settings.
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"
