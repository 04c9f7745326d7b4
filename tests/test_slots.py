"""Tables that streams change in place: later runs read little, and repeated batches change nothing."""

import os
from functools import partial

import duckdb
import pytest
from pyspark.sql import functions as F

from rivulet.operators.ranking import top_n_per_group
from rivulet.plans import sensor_streams as ss
from rivulet.sinks.tables import append_once
from rivulet.streaming import ordered
from rivulet.streaming.ordered import keep_ordered
from rivulet.streaming.slots import SlotTables, upsert
from tests.helpers import assert_same_rows

ORDERED = [
    (ss.sensor_count_tumble, ss.COUNT_TUMBLE_SQL, {"slot": 300}),
    (ss.sensor_count_slide, ss.COUNT_SLIDE_SQL, {"slot": 300}),
    (ss.sensor_over_arrival_stream, ss.OVER_ARRIVAL_SQL, {"slot": 300}),
    (ss.sensor_over_rows_stream, ss.OVER_ROWS_SQL, {}),
    (ss.sensor_over_frames_stream, ss.OVER_FRAMES_SQL, {}),
    (ss.sensor_session_stats, ss.SESSION_STATS_SQL, {}),
    (ss.sensor_arrival_session, ss.ARRIVAL_SESSION_SQL, {}),
    (ss.sensor_count_changelog, ss.COUNT_CHANGELOG_SQL, {}),
    (ss.sensor_top2_stream, ss.TOP2_SQL, {}),
    (ss.sensor_avg_udaf, ss.AVG_UDAF_SQL, {}),
]


def deliver(rows, data_dir: str) -> None:
    rows.coalesce(1).write.mode("append").parquet(f"{data_dir}/readings.parquet")


@pytest.mark.parametrize("job, sql, options", ORDERED)
def test_results_follow_late_and_repeated_messages(spark, odd_dir, scratch, job, sql, options):
    # Three deliveries: the middle of the messages, the newest, and at last the oldest with copies of some others.
    rows = spark.read.parquet(f"{odd_dir}/readings.parquet")
    low, high = rows.approxQuantile("seq", [0.3, 0.7], 0.0)
    data_dir, out_dir = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    for part in (rows.where(f"seq > {low} AND seq <= {high}"), rows.where(f"seq > {high}"), rows.where(f"seq <= {low} OR seq % 50 = 0")):
        deliver(part, data_dir)
        result = job(spark, data_dir, out_dir=out_dir, **options)
    assert_same_rows(result, sql, odd_dir)


@pytest.mark.parametrize("job, sql, options", ORDERED[:7])
def test_later_runs_leave_old_slots_alone(spark, odd_dir, scratch, monkeypatch, job, sql, options):
    rows = spark.read.parquet(f"{odd_dir}/readings.parquet")
    # In order of arrival and of event time, so that nothing is late.
    order = "event_ms" if "slot" not in options else "seq"
    middle = rows.approxQuantile(order, [0.6], 0.0)[0]
    data_dir, out_dir = os.path.join(scratch, "tables"), os.path.join(scratch, "out")
    deliver(rows.where(F.col(order) <= middle), data_dir)
    job(spark, data_dir, out_dir=out_dir, **options)
    deliver(rows.where(F.col(order) > middle), data_dir)
    asked = []
    read = SlotTables.read

    def watched(self, table, slots):
        asked.append((table, set(slots)))
        return read(self, table, slots)

    monkeypatch.setattr(SlotTables, "read", watched)
    monkeypatch.setattr(SlotTables, "current", lambda self, table: read(self, table, self.slots()).drop("_rv_slot"))
    result = job(spark, data_dir, out_dir=out_dir, **options)
    assert_same_rows(result, sql, odd_dir)
    # Of the slots before, only the last one or two are read, but for the few rows per sensor in "ends".
    read_again = set().union(*[slots for table, slots in asked if table in ("rows", "sessions")])
    assert len(read_again) <= 2


def test_repeated_batch_changes_nothing(spark, scratch):
    tables = SlotTables(spark, scratch, {"best": spark.createDataFrame([], "k string, v int").schema})
    best = lambda rows: top_n_per_group(rows, ["k"], [F.col("v").desc()], 1, "place").drop("place")
    batches = [[("a", 1), ("b", 5)], [("a", 3), ("c", 1)], [("b", 4)]]
    early = None
    for n in (0, 1, 1, 2, 2):
        upsert(spark.createDataFrame(batches[n], "k string, v int"), n, tables, "best", "k", 4, best)
        early = early or tables.current("best")
    assert sorted(map(tuple, tables.current("best").collect())) == [("a", 3), ("b", 5), ("c", 1)]
    # A reader that started after the first batch still finds its files.
    assert sorted(map(tuple, early.collect())) == [("a", 1), ("b", 5)]


class InProcessDatabase:
    """Stands in for a database reached over JDBC: the same calls, answered by DuckDB within this process."""

    def __init__(self):
        self.tables, self.fails = duckdb.connect(), False

    def write(self, rows, table, mode, column_types=None):
        frame = rows.toArrow()
        self.tables.execute(f"CREATE {'OR REPLACE TABLE' if mode == 'overwrite' else 'TABLE IF NOT EXISTS'} {table} AS SELECT * FROM frame LIMIT 0")
        self.tables.execute(f"INSERT INTO {table} SELECT * FROM frame")

    def connect(self, spark):
        return self

    createStatement = lambda self: self
    close = lambda self: None

    def setAutoCommit(self, on):
        self.tables.execute("BEGIN")

    def executeQuery(self, sql):
        self.found = self.tables.execute(sql).fetchall()
        return self

    next = lambda self: True
    getLong = lambda self, column: self.found[0][column - 1]

    def executeUpdate(self, sql):
        if self.fails and "_batches" in sql:
            raise ConnectionError("made up for the test")
        self.tables.execute(sql)

    commit = lambda self: self.tables.execute("COMMIT")
    rollback = lambda self: self.tables.execute("ROLLBACK")


def test_database_gets_each_batch_once(spark):
    database, rows = InProcessDatabase(), spark.createDataFrame([("s", 1.5), ("t", 2.5)], "id string, data double")
    content = lambda: database.tables.execute("SELECT id, count(*) FROM log GROUP BY id ORDER BY id").fetchall()
    database.fails = True
    with pytest.raises(ConnectionError):
        append_once(rows, database, "log", "a", 0)
    assert content() == []
    database.fails = False
    assert append_once(rows, database, "log", "a", 0)
    assert not append_once(rows, database, "log", "a", 0)
    assert append_once(rows, database, "log", "another stream", 0)
    assert content() == [("s", 2), ("t", 2)]


@pytest.mark.parametrize("job, sql, options", ORDERED[:5])
def test_small_blocks_share_totals_and_frames(spark, sf_small, scratch, monkeypatch, job, sql, options):
    monkeypatch.setattr(ss, "keep_ordered", partial(keep_ordered, rows_per_block=100))
    assert_same_rows(job(spark, sf_small, out_dir=scratch), sql, sf_small)


@pytest.mark.parametrize("job, sql, options", ORDERED[:5])
def test_blocks_share_out_keys(spark, scratch, monkeypatch, job, sql, options):
    # Made-up readings: sensors without a name or a value, copies, and one reading with a clock that wasn't set.
    rows = spark.range(600).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 5 > 0, F.concat(F.lit("sensor_"), F.col("id") % 5)).alias("sensor_id"),
        F.when(F.col("id") != 77, 1_772_409_600_000 + F.col("id") * 7_919 % 600 * 20_000).otherwise(0).alias("event_ms"),
        F.when(F.col("id") % 7 > 0, F.col("id") % 40 / 2).alias("temperature"),
        F.timestamp_seconds(F.col("id") + 1_772_409_600).alias("arrival_ts"),
    )
    deliver(rows.union(rows.where("seq % 9 = 0")), scratch)
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(ss, "keep_ordered", partial(keep_ordered, rows_per_block=50))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        result = job(spark, scratch, **options)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert_same_rows(result, sql, scratch)
