import pytest
from pyspark.sql import functions as F

from rivulet.plans import delivery
from tests.helpers import assert_same_rows

CASES = [
    ("delivery_price_summary", delivery.PRICE_SUMMARY_SQL),
    ("delivery_upper_median_price", delivery.UPPER_MEDIAN_SQL),
    ("delivery_remove_anomalies", delivery.REMOVE_ANOMALIES_SQL),
    ("delivery_fill_price_median", delivery.FILL_PRICE_MEDIAN_SQL),
    ("delivery_good_ratio", delivery.GOOD_RATIO_SQL),
    ("delivery_clean_names", delivery.CLEAN_NAMES_SQL),
    ("delivery_column_profile", delivery.COLUMN_PROFILE_SQL),
    ("delivery_detect_numeric_columns", delivery.DETECT_NUMERIC_SQL),
    ("delivery_duplicate_rows", delivery.DUPLICATE_ROWS_SQL),
    ("delivery_fill_mean_price", delivery.FILL_MEAN_PRICE_SQL),
    ("delivery_label_encode_tag", delivery.LABEL_ENCODE_TAG_SQL),
    ("delivery_min_max_scale", delivery.MIN_MAX_SCALE_SQL),
    ("delivery_by_receive_desc", delivery.BY_RECEIVE_DESC_SQL),
    ("delivery_features", delivery.FEATURES_SQL),
    ("delivery_cleaning_chain", delivery.FEATURES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_reference_sql(spark, request, name, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(getattr(delivery, name)(spark, data_dir), sql, data_dir)


def test_approx_median_rank_error(spark, sf_mid):
    row = delivery.delivery_approx_median_price(spark, sf_mid).first()
    values = sorted(
        r[0] for r in spark.read.parquet(f"{sf_mid}/delivery_shops.parquet").select(delivery.price().alias("price")).dropna().collect()
    )
    n = len(values)
    assert row["value_count"] == n
    assert row["approx_median"] in values
    lo = values.index(row["approx_median"])
    hi = n - 1 - values[::-1].index(row["approx_median"])
    assert lo - 0.01 * n <= n / 2 <= hi + 0.01 * n


def test_upper_median_small(spark):
    df = spark.createDataFrame([("4",), ("2",), (" 1 ",), ("3",), ("--",), (None,)], "customePrice string")
    row = delivery.upper_median(df, delivery.price(), ["customePrice"]).first()
    assert (row["median"], row["n"], row["customePrice"]) == (3.0, 4, "3")


def test_ratio_text(spark):
    df = spark.createDataFrame([("1", "2"), ("2", "3"), ("5", "0"), (None, "3"), ("x", "3")], "good_comment string, comment_number string")
    got = [r[0] for r in delivery.with_comment_proportion(df).select("commentProportion").collect()]
    assert got == ["50.0%", "66.67%", None, None, None]


def test_chain_writes_every_stage(spark, sf_small):
    result = delivery.cleaning_chain(spark, sf_small)
    assert set(result.outputs) == {"clean", "filled", "with_proportion", "core_unscaled", "features"}
    assert "anomalous_rows" in result.report and "null_prices" in result.report
    back = spark.read.option("header", True).csv(result.outputs["features"])
    assert back.count() == result.frame.count()
    assert back.columns == ["tagType", "receiveNum", "customePrice", "commentProportion"]


def test_features_order_is_receive_desc(spark, sf_small):
    shops = spark.read.parquet(f"{sf_small}/delivery_shops.parquet")
    filled, _ = delivery.fill_price_median(delivery.remove_anomalies(shops))
    _, unscaled, _ = delivery.features(filled)
    nums = [r[0] for r in unscaled.select(delivery.parse_number(F.col("receiveNum"))).collect()]
    present = [x for x in nums if x is not None]
    assert present == sorted(present, reverse=True)
    assert all(x is None for x in nums[len(present):])


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 10, 101, 1000])
def test_upper_median_matches_sorted_index(spark, n):
    import random

    rng = random.Random(n)
    vals = [rng.choice([rng.random() * 100, 7.0, 7.0, None]) for _ in range(n)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    present = sorted(v for v in vals if v is not None)
    row = delivery.upper_median(df, F.col("x")).first()
    assert row["n"] == len(present)
    assert row["median"] == (present[len(present) // 2] if present else None)


def test_upper_median_with_narrow_bracket_falls_back(spark):
    df = spark.createDataFrame([(float(i % 7),) for i in range(500)], "x double")
    row = delivery.upper_median(df, F.col("x"), margin=0.0, accuracy=10).first()
    assert row["median"] == sorted(float(i % 7) for i in range(500))[250]
