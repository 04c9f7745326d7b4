import json
import os

from pyspark.sql import functions as F

from rivulet.plans import sensor_streams as ss
from rivulet.streaming.sinks import JdbcUpsertTarget, merge_statement
from tests.helpers import duck_rows


def test_hash_writer_sets_latest_fields(spark, odd_dir, scratch):
    store = os.path.join(scratch, "hash")
    os.makedirs(store)

    def factory():
        # A made-up key-value client for the test: each hset call appends its fields to a file.
        class FileHashClient:
            def hset(self, name, mapping):
                with open(os.path.join(store, f"{os.getpid()}-{id(self)}.jsonl"), "a") as fh:
                    fh.write(json.dumps({"name": name, "mapping": mapping}) + "\n")

        return FileHashClient()

    result = ss.sensor_latest_hash(spark, odd_dir, os.path.join(scratch, "out"), client_factory=factory)
    fields = {}
    for f in os.listdir(store):
        for line in open(os.path.join(store, f)):
            entry = json.loads(line)
            assert entry["name"] == "sensor_temp"
            fields.update(entry["mapping"])
    expected = {r["field"]: r["value"] for r in result.collect()}
    assert fields == expected
    _, rows = duck_rows(ss.LATEST_HASH_SQL, odd_dir)
    assert expected == dict(rows)


def test_processing_time_stamps_every_reading(spark, odd_dir):
    before = spark.sql("SELECT current_timestamp() AS t").first()["t"]
    out = ss.sensor_processing_time(spark, odd_dir)
    after = spark.sql("SELECT current_timestamp() AS t").first()["t"]
    readings = spark.read.parquet(f"{odd_dir}/readings.parquet").select("seq").distinct().count()
    stats = out.agg(F.count(F.lit(1)).alias("n"), F.countDistinct("seq").alias("d"), F.min("processed_at").alias("lo"), F.max("processed_at").alias("hi")).first()
    assert stats["n"] == readings == stats["d"]
    assert before <= stats["lo"] <= stats["hi"] <= after


def test_merge_statement_updates_and_inserts():
    target = JdbcUpsertTarget("jdbc:example", "sensor_latest", ["id"], ["id", "temp"])
    sql = merge_statement(target, "sensor_latest_staging")
    assert sql.startswith("MERGE INTO sensor_latest t USING sensor_latest_staging s ON t.id = s.id")
    assert "WHEN MATCHED THEN UPDATE SET temp = s.temp" in sql
    assert "WHEN NOT MATCHED THEN INSERT (id, temp) VALUES (s.id, s.temp)" in sql
