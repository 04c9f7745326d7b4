"""Food-delivery merchants: anomaly removal, price imputation, profiling and features.

Input table ``delivery_shops`` is a merchant CSV read with a header, every
column a string.  It holds exact duplicate rows, one stray header row whose
id is the bracketed list of the column names, rows with fewer pushed than
accepted orders, missing or textual prices (``--``) and padded names.

The cleaning chain has three stages, each saving its output:
:func:`remove_anomalies` -> :func:`fill_price_median` -> :func:`features`.
Numbers are read from text by trimming spaces and parsing; text that does
not parse counts as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.numbers import UNSIGNED_PATTERN, parse_number, ratio_percent_text
from rivulet.functions.strings import strip_control
from rivulet.operators.aggregates import approx_median, global_summary, upper_median
from rivulet.operators.ordering import ordered_positions
from rivulet.operators.quality import (
    column_profile,
    detect_pattern_columns,
    duplicate_count,
    fill_with_mean,
    label_encode,
    min_max_scale,
)
from rivulet.operators.segments import segment_centres, with_segment
from rivulet.plans.reporting import JobResult, write_report
from rivulet.session import cut_lineage, workspace, written
from rivulet.sinks.files import write_csv
from rivulet.sources.tables import read_table

# Merchant columns in file order.
DELIVERY_COLUMNS = [
    "id", "province", "city", "name", "score", "comment_number", "good_comment", "month_sales", "avg_price",
    "customePrice", "category", "delivery_time", "min_price", "shipping_fee", "lat", "lng", "hours", "pushNum",
    "receiveNum", "position", "platform", "tagType", "battleGroup", "complainNum",
]

# Columns that hold numbers written as text.
NUMERIC_LOOKING_COLUMNS = [
    "score", "comment_number", "good_comment", "month_sales", "avg_price", "customePrice", "delivery_time",
    "min_price", "shipping_fee", "lat", "lng", "pushNum", "receiveNum", "complainNum",
]


def stray_header_id(columns: list[str] = DELIVERY_COLUMNS) -> str:
    """The id of a header row that was written out as data: the bracketed, quoted column list."""
    return "[" + ", ".join(f"'{c}'" for c in columns) + "]"


def _shops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delivery_shops")


def price(c: str = "customePrice"):
    return parse_number(F.col(c))


def anomalous() -> F.Column:
    """Fewer pushed than accepted orders, when both parse as numbers."""
    return F.coalesce(parse_number(F.col("pushNum")) < parse_number(F.col("receiveNum")), F.lit(False))


def remove_anomalies(shops: DataFrame) -> DataFrame:
    """Distinct rows that are not anomalous, with a non-null id that is not the stray header."""
    kept = shops.where(~anomalous() & F.col("id").isNotNull() & (F.col("id") != F.lit(stray_header_id(shops.columns))))
    return kept.distinct()


def remove_anomalies_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> JobResult:
    """Stage 1: count anomalies, remove them with duplicates and the stray header, save as CSV."""
    out_dir = out_dir or workspace(spark, "delivery_clean")
    seen = Observation("delivery_anomalies")
    shops = _shops(spark, data_dir).observe(seen, F.count_if(anomalous()).alias("anomalous_rows"))
    clean = cut_lineage(remove_anomalies(shops))
    report = {"anomalous_rows": seen.get["anomalous_rows"]}
    write_csv(clean, f"{out_dir}/clean")
    write_report(spark, f"{out_dir}/report", report)
    return JobResult(clean, report, {"clean": f"{out_dir}/clean"})


def delivery_remove_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants without anomalies, duplicates or the stray header row."""
    return remove_anomalies_job(spark, data_dir).frame


def median_price_text(shops: DataFrame) -> str | None:
    """The upper-median customePrice, as the text it was written with."""
    row = upper_median(shops, price(), carry=["customePrice"]).first()
    return row["customePrice"] if row and row["n"] else None


def fill_price_median(clean: DataFrame) -> tuple[DataFrame, dict]:
    """Replace null customePrice with the upper-median price text; report the nulls."""
    stats = clean.agg(F.count_if(F.col("customePrice").isNull()).alias("nulls"), F.count(F.lit(1)).alias("rows")).first()
    median = median_price_text(clean)
    report = {
        "null_prices": stats["nulls"],
        "null_share": stats["nulls"] / stats["rows"] if stats["rows"] else 0.0,
        "median_price": median,
    }
    filled = clean.withColumn("customePrice", F.coalesce(F.col("customePrice"), F.lit(median).cast("string")))
    return filled.select(*clean.columns), report


def fill_price_median_job(spark: SparkSession, clean: DataFrame, out_dir: str) -> JobResult:
    """Stage 2: fill missing prices with the median and save the table as CSV."""
    filled, report = fill_price_median(clean)
    filled = cut_lineage(filled)
    write_csv(filled, f"{out_dir}/filled")
    write_report(spark, f"{out_dir}/fill_report", report)
    return JobResult(filled, report, {"filled": f"{out_dir}/filled"})


def delivery_fill_price_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned merchants with missing prices filled by the upper median."""
    out_dir = workspace(spark, "delivery_fill")
    clean = written(remove_anomalies(_shops(spark, data_dir)), "delivery_clean")
    return fill_price_median_job(spark, clean, out_dir).frame


def with_comment_proportion(df: DataFrame) -> DataFrame:
    """Add ``commentProportion``: good reviews as a percentage text with two decimals."""
    good, total = parse_number(F.col("good_comment")), parse_number(F.col("comment_number"))
    return df.withColumn("commentProportion", ratio_percent_text(good, total))


def features(filled: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The proportion table, the four unscaled columns and the encoded, scaled features.

    The last two are ordered by accepted orders, as numbers, descending with
    unparseable values last.
    """
    with_ratio = with_comment_proportion(filled)
    order = parse_number(F.col("receiveNum")).desc_nulls_last()
    core = with_ratio.select("tagType", "receiveNum", "customePrice", "commentProportion")
    unscaled = core.orderBy(order)
    encoded = label_encode(core, "tagType", "_tag_code")
    scaled = min_max_scale(
        encoded.withColumn("_receive", parse_number(F.col("receiveNum"))),
        {"_receive_scaled": F.col("_receive"), "_price_scaled": parse_number(F.col("customePrice"))},
    )
    result = scaled.orderBy(F.col("_receive").desc_nulls_last()).select(
        F.col("_tag_code").alias("tagType"),
        F.col("_receive_scaled").alias("receiveNum"),
        F.col("_price_scaled").alias("customePrice"),
        "commentProportion",
    )
    return with_ratio, unscaled, result


def features_job(spark: SparkSession, filled: DataFrame, out_dir: str) -> JobResult:
    """Stage 3: write the proportion table, the unscaled columns and the features as CSV."""
    with_ratio, unscaled, result = features(filled)
    write_csv(with_ratio, f"{out_dir}/with_proportion")
    write_csv(unscaled, f"{out_dir}/core_unscaled")
    result = cut_lineage(result)
    write_csv(result, f"{out_dir}/features")
    return JobResult(result, {}, {k: f"{out_dir}/{k}" for k in ("with_proportion", "core_unscaled", "features")})


def delivery_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded package, scaled accepted orders and price, and review ratio per merchant."""
    out_dir = workspace(spark, "delivery_features")
    filled, _ = fill_price_median(written(remove_anomalies(_shops(spark, data_dir)), "delivery_clean"))
    return features_job(spark, filled, out_dir).frame


def delivery_shop_segments(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Merchants grouped into ``k`` segments of similar accepted orders, price and share of good reviews.

    Merchants of the cleaned and filled table take part if all these numbers
    parse and they have reviews.  Orders and prices are scaled to run from 0
    to 1 over them, so that no feature outweighs the others.
    """
    filled, _ = fill_price_median(written(remove_anomalies(_shops(spark, data_dir)), "delivery_clean"))
    numbers = filled.select(
        "id",
        parse_number(F.col("receiveNum")).alias("receive"),
        price().alias("price"),
        parse_number(F.col("good_comment")).alias("good"),
        parse_number(F.col("comment_number")).alias("comments"),
    )
    merchants = written(numbers.dropna().where("comments > 0"), "delivery_merchants")
    lowest = merchants.agg(*[f(c) for c in ("receive", "price") for f in (F.min, F.max)]).first()

    def scaled(c: str, low: float | None, high: float | None) -> F.Column:
        return (F.col(c) - low) / (high - low) if low != high else F.lit(0.0)

    shaped = merchants.select(
        "id",
        scaled("receive", *lowest[:2]).alias("receive_scaled"),
        scaled("price", *lowest[2:]).alias("price_scaled"),
        (F.col("good") / F.col("comments")).alias("good_share"),
    )
    features = shaped.columns[1:]
    return with_segment(shaped, features, segment_centres(shaped, features, k)).select("id", "segment", *features)


def cleaning_chain(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> JobResult:
    """All three stages end to end, each saving its output below ``out_dir``."""
    out_dir = out_dir or workspace(spark, "delivery_chain")
    stage1 = remove_anomalies_job(spark, data_dir, f"{out_dir}/stage1")
    stage2 = fill_price_median_job(spark, stage1.frame, f"{out_dir}/stage2")
    stage3 = features_job(spark, stage2.frame, f"{out_dir}/stage3")
    report = {**stage1.report, **stage2.report}
    return JobResult(stage3.frame, report, {**stage1.outputs, **stage2.outputs, **stage3.outputs})


def delivery_cleaning_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merchant cleaning chain; returns the final feature table."""
    return cleaning_chain(spark, data_dir).frame


def delivery_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and the count, mean, maximum and minimum of parseable prices."""
    return global_summary(_shops(spark, data_dir), price(), "price")


def delivery_upper_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact upper median of the parseable prices."""
    return upper_median(_shops(spark, data_dir), price()).select(
        F.col("median").alias("median_price"), F.col("n").alias("value_count")
    )


def delivery_approx_median_price(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median of the parseable prices, rank error at most ``n / accuracy``."""
    return approx_median(_shops(spark, data_dir), price(), accuracy)


def delivery_clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names without surrounding spaces or control characters, upper-cased, with their length."""
    clean = F.upper(strip_control(F.col("name")))
    return _shops(spark, data_dir).select("id", clean.alias("clean_name"), F.char_length(clean).alias("name_length"))


def delivery_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum, minimum, mean, sample variance and count of each numeric-looking column."""
    return column_profile(_shops(spark, data_dir), NUMERIC_LOOKING_COLUMNS).select(
        "column_name", "max_value", "min_value", "mean_value", "variance", "value_count"
    )


def delivery_detect_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns hold only unsigned integers."""
    shops = _shops(spark, data_dir)
    return detect_pattern_columns(shops, shops.columns, UNSIGNED_PATTERN)


def delivery_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and surplus duplicates."""
    return duplicate_count(_shops(spark, data_dir))


def delivery_fill_mean_price(spark: SparkSession, data_dir: str, min_missing_ratio: float = 0.0) -> DataFrame:
    """Prices with nulls replaced by the mean price."""
    filled = fill_with_mean(_shops(spark, data_dir), "customePrice", parse_number, min_missing_ratio)
    return filled.select("id", "customePrice", "was_filled")


def delivery_label_encode_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business package names replaced by their index in sorted order."""
    return label_encode(_shops(spark, data_dir), "tagType", "tag_code").select("id", "tagType", "tag_code")


def delivery_min_max_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted orders and price scaled to the unit range."""
    scaled = min_max_scale(
        _shops(spark, data_dir),
        {"receive_scaled": parse_number(F.col("receiveNum")), "price_scaled": price()},
    )
    return scaled.select("id", "receive_scaled", "price_scaled")


def delivery_good_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of good reviews per merchant as percentage text."""
    return with_comment_proportion(_shops(spark, data_dir)).select("id", "commentProportion")


def delivery_by_receive_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants ordered by accepted orders, as numbers, descending, unparseable last."""
    shops = _shops(spark, data_dir)
    order = [parse_number(F.col("receiveNum")).desc_nulls_last(), F.col("id").asc()]
    order += [F.col(c).asc_nulls_first() for c in shops.columns if c != "id"]
    return ordered_positions(shops, order, "sort_pos").select("sort_pos", "id", "receiveNum")


# Reference SQL for the delivery jobs.
_PRICE = "TRY_CAST(trim(customePrice) AS DOUBLE)"
_HEADER_ID = stray_header_id().replace("'", "''")

PRICE_SUMMARY_SQL = f"""
SELECT count(*) AS row_count, count({_PRICE}) AS price_count, avg({_PRICE}) AS mean_price,
       max({_PRICE}) AS max_price, min({_PRICE}) AS min_price
FROM delivery_shops
"""

UPPER_MEDIAN_SQL = f"""
WITH v AS (SELECT {_PRICE} AS x FROM delivery_shops WHERE {_PRICE} IS NOT NULL)
SELECT (SELECT x FROM v ORDER BY x LIMIT 1 OFFSET (SELECT count(*) // 2 FROM v)) AS median_price,
       (SELECT count(*) FROM v) AS value_count
"""

REMOVE_ANOMALIES_SQL = f"""
SELECT DISTINCT * FROM delivery_shops
WHERE id IS NOT NULL AND id <> '{_HEADER_ID}'
  AND NOT coalesce(TRY_CAST(trim(pushNum) AS DOUBLE) < TRY_CAST(trim(receiveNum) AS DOUBLE), false)
"""

FILL_PRICE_MEDIAN_SQL = f"""
WITH clean AS ({REMOVE_ANOMALIES_SQL}),
v AS (SELECT customePrice AS t, {_PRICE} AS x FROM clean WHERE {_PRICE} IS NOT NULL),
med AS (SELECT x FROM v ORDER BY x LIMIT 1 OFFSET (SELECT count(*) // 2 FROM v))
SELECT * REPLACE (coalesce(customePrice, (SELECT min(t) FROM v WHERE x = (SELECT x FROM med))) AS customePrice)
FROM clean
"""

# Half-even rounding of the shortest decimal text of a double, rendered back as a double's text.
def _round2_text(x: str) -> str:
    return f"CAST(CAST(round_even(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS VARCHAR)"


def _round2(x: str) -> str:
    return f"CAST(round_even(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE)"


_RATIO = "TRY_CAST(trim(good_comment) AS DOUBLE) / nullif(TRY_CAST(trim(comment_number) AS DOUBLE), 0) * 100"

GOOD_RATIO_SQL = f"""
SELECT id, {_round2_text(_RATIO)} || '%' AS commentProportion FROM delivery_shops
"""

CLEAN_NAMES_SQL = """
SELECT id, upper(regexp_replace(name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS clean_name,
       CAST(length(regexp_replace(name, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS INTEGER) AS name_length
FROM delivery_shops
"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, max(v) AS max_value, min(v) AS min_value, avg(v) AS mean_value, "
    f"var_samp(v) AS variance, count(v) AS value_count FROM (SELECT TRY_CAST(trim({c}) AS DOUBLE) AS v FROM delivery_shops)"
    for c in NUMERIC_LOOKING_COLUMNS
)

DETECT_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (count({c}) > 0 AND coalesce(bool_and(regexp_full_match({c}, '[0-9]+')), false)) AS is_numeric "
    f"FROM delivery_shops"
    for c in DELIVERY_COLUMNS
)

DUPLICATE_ROWS_SQL = """
SELECT count(*) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_shops)) AS distinct_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_shops)) AS duplicate_count
FROM delivery_shops
"""

FILL_MEAN_PRICE_SQL = f"""
SELECT id,
       CASE WHEN customePrice IS NULL THEN (SELECT avg({_PRICE}) FROM delivery_shops) ELSE {_PRICE} END AS customePrice,
       customePrice IS NULL AS was_filled
FROM delivery_shops
"""

LABEL_ENCODE_TAG_SQL = """
WITH codes AS (SELECT tagType AS t, CAST(row_number() OVER (ORDER BY tagType) - 1 AS INTEGER) AS tag_code
               FROM (SELECT DISTINCT tagType FROM delivery_shops WHERE tagType IS NOT NULL))
SELECT id, tagType, tag_code FROM delivery_shops LEFT JOIN codes ON tagType = t
"""


def _scaled(x: str, table: str = "delivery_shops") -> str:
    lo, hi = f"(SELECT min({x}) FROM {table})", f"(SELECT max({x}) FROM {table})"
    return f"CASE WHEN {hi} = {lo} THEN NULL ELSE {_round2(f'(({x}) - {lo}) / ({hi} - {lo})')} END"


_RECEIVE = "TRY_CAST(trim(receiveNum) AS DOUBLE)"

MIN_MAX_SCALE_SQL = f"""
SELECT id, {_scaled(_RECEIVE)} AS receive_scaled, {_scaled(_PRICE)} AS price_scaled FROM delivery_shops
"""

BY_RECEIVE_DESC_SQL = f"""
SELECT row_number() OVER (ORDER BY {_RECEIVE} DESC NULLS LAST, id,
       {", ".join(c + " NULLS FIRST" for c in DELIVERY_COLUMNS if c != "id")}) AS sort_pos, id, receiveNum
FROM delivery_shops
"""

FEATURES_SQL = f"""
WITH filled AS ({FILL_PRICE_MEDIAN_SQL}),
codes AS (SELECT tagType AS t, CAST(row_number() OVER (ORDER BY tagType) - 1 AS INTEGER) AS code
          FROM (SELECT DISTINCT tagType FROM filled WHERE tagType IS NOT NULL))
SELECT code AS tagType, {_scaled(_RECEIVE, "filled")} AS receiveNum, {_scaled(_PRICE, "filled")} AS customePrice,
       {_round2_text(_RATIO)} || '%' AS commentProportion
FROM filled LEFT JOIN codes ON tagType = t
"""
