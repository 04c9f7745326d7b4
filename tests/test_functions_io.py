import os
import random
import shutil

import pytest
from pyspark.sql import functions as F

from rivulet.functions.hashing import java_string_hash, scaled_key_hash
from rivulet.functions.numbers import parse_number
from rivulet.functions.strings import is_missing_token, normalize_token, split_fields, split_words, strip_control
from rivulet.functions.times import format_time, parse_time
from rivulet.sinks.files import write_csv, write_text_lines
from rivulet.sources.tables import read_csv_header, read_csv_headerless, read_csv_typed, read_text_lines


def _py_hash(s: str) -> int:
    h = 0
    data = s.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i : i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def test_string_hash_matches_brute_force(spark):
    rng = random.Random(3)
    alphabet = "abcXYZ_ 09é中😀\t"
    words = ["", "sensor_1", " sensor_1", "SENSOR_1"] + ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 30))) for _ in range(200)]
    df = spark.createDataFrame([(w,) for w in words] + [(None,)], "s string")
    got = df.select("s", java_string_hash("s").alias("h"), scaled_key_hash("s").alias("k")).collect()
    for r in got:
        if r["s"] is None:
            assert r["h"] is None
            continue
        h = _py_hash(r["s"])
        k = (h * 22 - 10000) & 0xFFFFFFFF
        assert r["h"] == h
        assert r["k"] == (k - (1 << 32) if k >= 1 << 31 else k)


def test_string_helpers(spark):
    df = spark.createDataFrame([("a,b,,",), (",x,",), ("",), ("  NA ",), ("BANANA",), ("\t z \x01",)], "s string")
    rows = df.select(
        split_fields("s").alias("f"), split_words("s").alias("w"), normalize_token("s").alias("n"), is_missing_token("s").alias("m"), strip_control("s").alias("c")
    ).collect()
    assert [r["f"] for r in rows] == [["a", "b"], ["", "x"], [""], ["  NA "], ["BANANA"], ["\t z \x01"]]
    assert [r["w"] for r in rows] == [["a,b,,"], [",x,"], [], ["NA"], ["BANANA"], ["z", "\x01"]]
    assert [r["n"] for r in rows][3:5] == ["", "BANANA"]
    assert [r["m"] for r in rows] == [False, False, True, True, False, False]
    assert rows[5]["c"] == "z"


def test_visit_times_round_trip(spark):
    df = spark.createDataFrame([("2015/05/12 09:19",), ("2016/6/18 13:19",), ("2020/1/1 0:00",), ("bad",)], "t string")
    got = [r[0] for r in df.select(format_time(parse_time("t"))).collect()]
    assert got == ["2015/5/12 9:19", "2016/6/18 13:19", "2020/1/1 0:00", None]


def test_text_lines_round_trip(spark, scratch):
    rows = spark.createDataFrame([("x y",), ("",), ("中文 z",)], "line string")
    path = os.path.join(scratch, "text")
    write_text_lines(rows.coalesce(1), path)
    back = read_text_lines(spark, path)
    assert sorted(r["line"] for r in back.collect()) == sorted(r["line"] for r in rows.collect())
    assert {r["file_name"] for r in back.collect()} and all(n.startswith("part-") for n in {r["file_name"] for r in back.collect()})
    with pytest.raises(Exception):
        write_text_lines(rows, path)


def test_csv_round_trips(spark, scratch):
    # Made-up merchant rows for the test.
    rows = spark.createDataFrame([("1", " 东君", None), ("2", "", "3.5")], "id string, name string, price string")
    path = os.path.join(scratch, "csv")
    write_csv(rows, path)
    back = read_csv_header(spark, path)
    assert back.columns == ["id", "name", "price"]
    # Surrounding spaces survive; an empty string reads back as null, as CSV has one spelling for both.
    assert sorted(tuple(r) for r in back.collect()) == [("1", " 东君", None), ("2", None, "3.5")]
    headerless = read_csv_headerless(spark, path, ["a", "b", "c"])
    assert headerless.where(F.col("a") == "id").count() >= 1
    typed = read_csv_typed(spark, path, "id int, name string, price double", view="typed_shops")
    assert spark.sql("SELECT count(*) FROM typed_shops WHERE price = 3.5").first()[0] == 1
    assert typed.schema.simpleString() == "struct<id:int,name:string,price:double>"


def test_csv_other_encoding(spark, scratch):
    path = os.path.join(scratch, "gbk")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "wb") as fh:
        # A made-up two-line GBK file for the test.
        fh.write("city,name\n上海,帝豪\n".encode("gbk"))
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    back = read_csv_header(spark, path, encoding="GBK")
    assert [tuple(r) for r in back.collect()] == [("上海", "帝豪")]


def test_only_the_true_end_of_a_text_is_trimmed(spark):
    texts = spark.createDataFrame([("a,b,,\r",), ("a ,,",), (" a \u2028",)], "s string")
    got = [(r["f"], r["c"]) for r in texts.select(split_fields("s").alias("f"), strip_control("s").alias("c")).collect()]
    assert got == [(["a", "b", "", "\r"], "a,b,,"), (["a "], "a ,,"), ([" a \u2028"], "a \u2028")]


def test_files_of_one_name_are_sampled_apart(spark, scratch):
    from rivulet.operators.layout import sample_bernoulli

    for part in (1, 2):
        spark.range(1000).coalesce(1).write.parquet(f"{scratch}/raw-{part}")
        os.makedirs(f"{scratch}/table/part={part}")
        shutil.copy(next(f.path for f in os.scandir(f"{scratch}/raw-{part}") if f.name.endswith(".parquet")), f"{scratch}/table/part={part}/rows.parquet")
    rows = sample_bernoulli(spark.read.parquet(f"{scratch}/table"), 0.5, 1).collect()
    picked = [{r["id"] for r in rows if r["part"] == part} for part in (1, 2)]
    assert all(400 < len(p) < 600 for p in picked) and picked[0] != picked[1]
