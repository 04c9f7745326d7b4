import pytest

from rivulet.plans import users
from tests.helpers import assert_same_rows

CASES = [
    ("user_drop_null_rows", users.DROP_NULL_ROWS_SQL),
    ("user_next_visit_lookahead", users.LOOKAHEAD_SQL),
    ("user_visit_gap", users.VISIT_GAP_SQL),
    ("user_sparse_columns", users.SPARSE_COLUMNS_SQL),
    ("user_visits_fill", users.VISITS_FILL_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, name, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(users, name)(spark, data_dir), sql, data_dir)


def test_forward_fill_wraps_and_counts(spark):
    # Gaps as in a ten-row sample: values at rows 3, 6 and 8.
    values = [None, None, "10", None, None, "22", None, "34", None, None]
    rows = [(i + 1, str(i), v, "2020/1/1 0:00") for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "line_no bigint, user_id string, FIRST_VISIT string, LAST_VISITS string")
    from rivulet.operators.ordering import forward_fill

    filled = forward_fill(df, [], "line_no", "FIRST_VISIT", "f", wrap=True, rows_per_bucket=3)
    got = [r["f"] for r in filled.orderBy("line_no").collect()]
    assert got == ["34", "34", "10", "10", "10", "22", "22", "34", "34", "34"]


def test_fill_visits_gap_and_report(spark):
    # Made-up visit rows for the test: a missing first visit, a missing last visit, an unparseable time.
    rows = [
        (1, "a", None, "2020/1/2 0:00"),
        (2, "b", "2020/1/1 0:00", "2020/1/3 0:00"),
        (3, "c", "2020/1/1 12:00", None),
        (4, "d", "bad", "2020/1/5 13:19"),
    ]
    df = spark.createDataFrame(rows, "line_no bigint, user_id string, FIRST_VISIT string, LAST_VISITS string")
    result = users.fill_visits(df)
    got = {r["user_id"]: (r["FIRST_VISIT"], r["LAST_VISITS"], r["first_filled"], r["last_filled"]) for r in result.frame.collect()}
    assert got["a"] == ("2020/1/1 12:00", "2020/1/2 0:00", True, False)
    assert got["c"] == ("2020/1/1 12:00", "2020/1/3 12:00", False, True)
    assert got["d"] == ("2020/1/1 12:00", "2020/1/5 13:19", True, False)
    assert result.report["filled_first_visits"] == 2 and result.report["filled_last_visits"] == 1


def test_lookahead_across_buckets(spark):
    from rivulet.operators.ordering import lookahead

    vals = ["a", None, "c", None, None, "f", "g"]
    df = spark.createDataFrame([(i * 3 + 1, v) for i, v in enumerate(vals)], "line_no bigint, v string")
    got = [r["n"] for r in lookahead(df, [], "line_no", "v", "n", rows_per_bucket=2).orderBy("line_no").collect()]
    assert got == ["a", "c", "c", None, "f", "g", "g"]


def test_sparse_report_names_columns(spark, sf_mid):
    result = users.sparse_columns(spark.read.parquet(f"{sf_mid}/user_visits.parquet"))
    assert "wechat_id" in result.report["dropped"] and "remark" in result.report["dropped"]
    assert result.report["kept"][0] == "user_id"
