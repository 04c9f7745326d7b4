import pytest
from pyspark.sql import functions as F

from rivulet.operators.joins import cogroup_lists
from rivulet.operators.setops import subtract_keep_duplicates
from rivulet.plans import meals
from tests.helpers import assert_same_rows

CASES = [
    ("meal_orders_top10", meals.ORDERS_TOP10_SQL),
    ("meal_details_merge", meals.DETAILS_MERGE_SQL),
    ("meal_details_missing_report", meals.DETAILS_MISSING_REPORT_SQL),
    ("meal_details_common_dishes", meals.COMMON_DISHES_SQL),
    ("meal_details_subtract", meals.SUBTRACT_SQL),
    ("meal_details_union_all", meals.UNION_ALL_SQL),
    ("meal_order_details_join", meals.ORDER_DETAILS_JOIN_SQL),
    ("meal_order_spend_check", meals.SPEND_CHECK_SQL),
    ("meal_orders_cogroup", meals.ORDERS_COGROUP_SQL),
    ("meal_orders_profile", meals.ORDERS_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, name, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(meals, name)(spark, data_dir), sql, data_dir)


def test_merge_normalizes_tokens(spark):
    # Made-up detail rows for the test, with padded and look-alike NA tokens.
    cols = "detail_id string, order_id string, dishes_name string"
    a = spark.createDataFrame([("1", " NA", "BANANA"), ("2", "NA ", " NANA "), (None, "x", "y")], cols)
    b = spark.createDataFrame([("3", "na", ""), ("4", None, "   ")], cols)
    got = sorted(tuple(r) for r in meals.merge_details([a, b]).collect())
    assert got == [("1", "", "BANANA"), ("2", "", "NANA"), ("3", "na", ""), ("4", None, "")]


def test_cogroup_sides(spark):
    # Made-up stock of two shelves: an article on both, on one only, without an article number and without an amount.
    left = spark.createDataFrame([("tea", 40), ("tea", 12), (None, 8), ("rice", 90)], "article string, amount int")
    right = spark.createDataFrame([("tea", 12), ("salt", None), ("salt", 33), ("tea", 12)], "article string, amount int")
    got = {r["article"]: (r["left"], r["right"]) for r in cogroup_lists({"left": left, "right": right}, "article", F.col("amount")).collect()}
    got.pop(None, None)
    assert got == {"tea": ([12, 40], [12, 12]), "rice": ([90], []), "salt": ([], [33, None])}


def test_subtract_keeps_duplicates_and_matches_nulls(spark):
    ordered = spark.createDataFrame([("soup",), ("soup",), (None,), ("fish",), ("cake",)], "dish string")
    served = spark.createDataFrame([(None,), ("cake",), ("cake",), ("stew",)], "dish string")
    assert sorted(r[0] for r in subtract_keep_duplicates(ordered, served, ["dish"]).collect()) == ["fish", "soup", "soup"]


def test_spend_beyond_64_bits_is_null(spark, odd_dir, scratch):
    # Made-up amounts whose product needs more than 64 bits.
    orders = spark.read.parquet(f"{odd_dir}/meal_orders.parquet").limit(1).withColumns({"info_id": F.lit("1"), "expenditure": F.lit("5")})
    orders.write.parquet(f"{scratch}/meal_orders.parquet")
    for n, table in enumerate("abc"):
        detail = spark.read.parquet(f"{odd_dir}/meal_detail_{table}.parquet").limit(1)
        amounts = {"order_id": F.lit("1"), "amounts": F.lit("5000000000000000000" if n else "3"), "counts": F.lit("4")}
        detail.withColumns(amounts).write.parquet(f"{scratch}/meal_detail_{table}.parquet")
    assert [tuple(r) for r in meals.meal_order_spend_check(spark, scratch).collect()] == [("1", 5, None, 3, None)]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_first_detail_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(meals.meal_orders_first_detail(spark, data_dir), meals.ORDERS_FIRST_DETAIL_SQL, data_dir)


def test_cogroup_first_defaults(spark):
    from pyspark.sql import functions as F

    from rivulet.operators.joins import cogroup_first

    a = spark.createDataFrame([("x", 5, 2), ("x", 7, 1), ("y", 3, 1)], "k string, v int, o int")
    b = spark.createDataFrame([("y", 9, 4), (None, 1, 1)], "k string, v int, o int")
    got = {r["k"]: (r["a"], r["b"]) for r in cogroup_first({"a": a, "b": b}, "k", F.col("v"), F.col("o")).collect()}
    assert got == {"x": (7, 0), "y": (3, 9)}
