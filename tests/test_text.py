import pytest

from rivulet.plans import text
from tests.helpers import assert_same_rows

CASES = [
    ("word_count", text.WORD_COUNT_SQL),
    ("top_word", text.TOP_WORD_SQL),
    ("text_line_stats", text.LINE_STATS_SQL),
    ("text_zip_files", text.ZIP_FILES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, name, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(text, name)(spark, data_dir), sql, data_dir)


def test_zip_two_files(spark):
    rows = [(1, "x", "1"), (2, "x", "2"), (3, "y", "5"), (5, "x", "3"), (6, "y", "2"), (7, "x", "7"), (9, "y", "3"), (10, "y", "4")]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, line string")
    got = sorted((r["position"], r["left_line"], r["right_line"]) for r in text.zip_files(df, "x", "y").collect())
    assert got == [(1, "1", "5"), (2, "2", "2"), (3, "3", "3"), (4, "7", "4")]
