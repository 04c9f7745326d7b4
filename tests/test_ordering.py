import random

import pytest
from pyspark.sql import functions as F

from rivulet.operators.ordering import (
    forward_fill,
    keyed_positions,
    lookahead,
    order_buckets,
    ordered_positions,
    range_frame,
    rows_frame,
    running_aggregates,
)

SCHEMA = "k string, t long, s long, v double"


def _rows(seed, n=200):
    rng = random.Random(seed)
    keys = ["hot"] * (n // 3) + [rng.choice(["a", "b", "c", None]) for _ in range(n - n // 3)]
    return [(k, rng.randint(0, 60), i, rng.choice([None, rng.random() * 10])) for i, k in enumerate(keys)]


def _by_key(rows):
    out = {}
    for r in rows:
        out.setdefault(r[0], []).append(r)
    return out


@pytest.mark.parametrize("bucket", [1, 3, 50, 10_000])
def test_running_aggregates_brute_force(spark, bucket):
    rows = _rows(bucket)
    df = spark.createDataFrame(rows, SCHEMA)
    out = running_aggregates(
        df,
        ["k"],
        ["t", "s"],
        {
            "rsum": ("sum", F.col("v")),
            "rcnt": ("count", F.col("v")),
            "rmax": ("max", F.col("t")),
            "tsum": ("sum", F.col("v"), "range"),
        },
        rows_per_bucket=bucket,
    )
    got = {r["s"]: (r["rsum"], r["rcnt"], r["rmax"], r["tsum"]) for r in out.collect()}
    for key, group in _by_key(rows).items():
        group.sort(key=lambda r: (r[1], r[2]))
        for i, r in enumerate(group):
            upto = group[: i + 1]
            same_or_before = [x for x in group if x[1] <= r[1]]
            vals = [x[3] for x in upto if x[3] is not None]
            tvals = [x[3] for x in same_or_before if x[3] is not None]
            want = (sum(vals) if vals else None, len(vals), max(x[1] for x in upto), sum(tvals) if tvals else None)
            g = got[r[2]]
            assert g[1:3] == want[1:3]
            for a, b in ((g[0], want[0]), (g[3], want[3])):
                assert (a is None and b is None) or abs(a - b) < 1e-9


@pytest.mark.parametrize("bucket", [2, 1000])
def test_exclusive_running_max(spark, bucket):
    rows = _rows(7, 60)
    df = spark.createDataFrame(rows, SCHEMA)
    out = running_aggregates(df, ["k"], ["s"], {"prev": ("max", F.col("t"))}, exclusive=True, rows_per_bucket=bucket)
    got = {r["s"]: r["prev"] for r in out.collect()}
    for group in _by_key(rows).values():
        group.sort(key=lambda r: r[2])
        for i, r in enumerate(group):
            assert got[r[2]] == (max(x[1] for x in group[:i]) if i else None)


def test_rows_and_range_frames_brute_force(spark):
    rows = _rows(11, 150)
    df = spark.createDataFrame(rows, SCHEMA)
    framed = rows_frame(df, ["k"], ["t", "s"], 2, {"c": F.count(F.lit(1)), "m": F.max("s")}, rows_per_bucket=4)
    ranged = range_frame(df, ["k"], "t", 5, {"c": F.count(F.lit(1))}, frames_per_bucket=1)
    got_rows = {r["s"]: (r["c"], r["m"]) for r in framed.collect()}
    got_range = {r["s"]: r["c"] for r in ranged.collect()}
    assert len(got_rows) == len(rows) == len(got_range)
    for group in _by_key(rows).values():
        group.sort(key=lambda r: (r[1], r[2]))
        for i, r in enumerate(group):
            frame = group[max(0, i - 2): i + 1]
            assert got_rows[r[2]] == (len(frame), max(x[2] for x in frame))
            assert got_range[r[2]] == sum(1 for x in group if r[1] - 5 <= x[1] <= r[1])


def test_positions_with_ties_and_nulls(spark):
    vals = [3, None, 1, 3, 2, None, 3]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v int")
    out = ordered_positions(df, [F.col("v").desc_nulls_last()], "pos", partitions=3).collect()
    assert sorted(r["pos"] for r in out) == list(range(1, 8))
    by_pos = [r["v"] for r in sorted(out, key=lambda r: r["pos"])]
    assert by_pos == [3, 3, 3, 2, 1, None, None]


def test_keyed_positions_dense(spark):
    rows = _rows(5, 90)
    df = spark.createDataFrame(rows, SCHEMA)
    got = keyed_positions(df, ["k"], ["t", "s"], "p", rows_per_bucket=2).collect()
    per_key = {}
    for r in got:
        per_key.setdefault(r["k"], []).append(r["p"])
    for ps in per_key.values():
        assert sorted(ps) == list(range(1, len(ps) + 1))


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert running_aggregates(empty, ["k"], ["t"], {"x": ("sum", F.col("v"))}).count() == 0
    assert ordered_positions(empty, [F.col("t").asc()]).count() == 0
    assert forward_fill(empty.select("t", "v"), [], "t", "v", "f").count() == 0
    assert lookahead(empty.select("t", "v"), [], "t", "v", "n").count() == 0


def test_single_row(spark):
    one = spark.createDataFrame([("a", 5, 1, None)], SCHEMA)
    assert [tuple(r) for r in forward_fill(one.select("t", "v"), [], "t", "v", "f").collect()] == [(5, None, None)]
    assert [r["n"] for r in lookahead(one.select("t", "v"), [], "t", "v", "n").collect()] == [None]


def test_positions_are_exact_when_range_borders_are_guessed(spark):
    spark.conf.set("spark.sql.execution.rangeExchange.sampleSizePerPartition", 1)
    try:
        rows = spark.range(20_000).select((F.col("id") * 7919 % 20_000).alias("value"), F.col("id").cast("string").alias("note"))
        numbered = ordered_positions(rows, [F.col("value").asc()], "place")
        assert numbered.where("place = value + 1").select("place").distinct().count() == 20_000
    finally:
        spark.conf.unset("spark.sql.execution.rangeExchange.sampleSizePerPartition")


def test_buckets_stay_even_with_one_far_off_value(spark):
    rows = spark.range(100_000).select(F.lit("a").alias("k"), F.when(F.col("id") == 0, 0).otherwise(F.col("id") + 10**12).alias("t"))
    sizes = [r["count"] for r in order_buckets(rows, ["k"], "t", 1_000).groupBy("_rv_bucket").count().collect()]
    assert sum(sizes) == 100_000 and max(sizes) < 3_000
