import pytest
from pyspark.sql import functions as F

from rivulet.operators.counting import count_blocks, count_changelog, count_slides
from rivulet.plans import sensor_streams as ss
from rivulet.plans.sensors import readings
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("bucket", [4_000, 1_000_000])
def test_batch_count_windows_match_stream_sql(spark, odd_dir, bucket):
    df = readings(spark, odd_dir)
    blocks = count_blocks(df, ["sensor_id"], ["seq"], 5, {"min_temperature": F.min("temperature"), "last_seq": F.max("seq")}, bucket)
    assert_same_rows(blocks.select("sensor_id", "block_no", "min_temperature", "last_seq"), ss.COUNT_TUMBLE_SQL, odd_dir)
    slides = count_slides(df, ["sensor_id"], ["seq"], 10, 5, {"reading_count": F.count(F.lit(1)), "avg_temperature": F.avg("temperature")}, bucket)
    assert_same_rows(slides, ss.COUNT_SLIDE_SQL, odd_dir)
    log = count_changelog(df, ["sensor_id"], ["seq"], "reading_count", bucket)
    assert_same_rows(log.select("sensor_id", "change_no", "is_add", "reading_count"), ss.COUNT_CHANGELOG_SQL, odd_dir)
