"""Restaurant orders and order details: rankings, merges, reconciliation and profiles.

``meal_orders`` holds order headers (all text except ``line_no``); header
lines were read as data, so rows whose ``info_id`` is exactly ``info_id``
are header copies.  An order id may repeat with different contents; the row
with the smallest ``line_no`` counts.  ``meal_detail_a/b/c`` are three
order-detail tables of the same shape with missing values spelled as null,
blanks or ``NA``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.numbers import INTEGER_PATTERN, parse_int, parse_long
from rivulet.functions.strings import is_missing_token, normalize_token
from rivulet.operators.joins import cogroup_first, cogroup_lists
from rivulet.operators.quality import missing_report, unpivot_cells
from rivulet.operators.ranking import top_k
from rivulet.operators.setops import intersect_distinct, subtract_keep_duplicates, union_all
from rivulet.session import written
from rivulet.sources.tables import read_jdbc, read_table

DETAIL_TABLES = {"a": "meal_detail_a", "b": "meal_detail_b", "c": "meal_detail_c"}


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meal_orders")


def _detail(spark: SparkSession, data_dir: str, tag: str) -> DataFrame:
    return read_table(spark, data_dir, DETAIL_TABLES[tag])


def without_header_copies(orders: DataFrame) -> DataFrame:
    """Order rows that are not header lines read as data."""
    return orders.where(~F.col("info_id").eqNullSafe(F.lit("info_id")))


def first_per_order(orders: DataFrame) -> DataFrame:
    """One row per ``info_id``: the one with the smallest ``line_no``."""
    cols = [c for c in orders.columns if c != "info_id"]
    firsts = without_header_copies(orders).groupBy("info_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("line_no")).alias("_rv_row")
    )
    return firsts.select("info_id", *[F.col("_rv_row").getField(c).alias(c) for c in cols])


def meal_orders_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` orders with the most dishes, then highest expenditure, then amount payable."""
    firsts = first_per_order(_orders(spark, data_dir))
    scored = firsts.select(
        "info_id",
        "line_no",
        *[F.coalesce(parse_int(c), F.lit(0)).alias(c) for c in ("dishes_count", "expenditure", "accounts_payable")],
    )
    order = [F.desc("dishes_count"), F.desc("expenditure"), F.desc("accounts_payable"), F.asc("line_no")]
    ranked = top_k(scored, order, k, "rank")
    return ranked.select(F.col("rank").cast("int"), "info_id", "dishes_count", "expenditure", "accounts_payable")


def merge_details(frames: list[DataFrame], token: str = "NA") -> DataFrame:
    """Union the detail tables, drop rows without ``detail_id`` and normalize every cell.

    Cells are trimmed of spaces and a cell equal to ``token`` becomes the
    empty string; nulls stay null.
    """
    merged = union_all(frames).where(F.col("detail_id").isNotNull())
    return merged.select(*[normalize_token(F.col(c), token, "").alias(c) for c in merged.columns])


def meal_details_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three detail tables as one, with missing-value tokens normalized."""
    return merge_details([_detail(spark, data_dir, t) for t in DETAIL_TABLES])


def merge_details_from_jdbc(spark: SparkSession, url: str, tables: list[str], properties: dict | None = None) -> DataFrame:
    """:func:`merge_details` over detail tables read from a relational database."""
    return merge_details([read_jdbc(spark, url, t, properties) for t in tables])


def meal_details_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per detail table and column: missing cells and their percentage."""
    frames = {t: _detail(spark, data_dir, t) for t in DETAIL_TABLES}
    cols = frames["a"].columns
    return missing_report(frames, cols, is_missing_token).select("source", "column_name", "missing_count", "missing_pct")


def meal_details_common_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dish ids present in both the first and the second detail table."""
    a = _detail(spark, data_dir, "a").select("dishes_id").where(F.col("dishes_id").isNotNull())
    b = _detail(spark, data_dir, "b").select("dishes_id")
    return intersect_distinct(a, b)


def meal_details_subtract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the first detail table whose dish id never occurs in the second."""
    return subtract_keep_duplicates(_detail(spark, data_dir, "a"), _detail(spark, data_dir, "b"), ["dishes_id"])


def meal_details_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """All detail rows of the three tables with the table they came from."""
    return union_all([_detail(spark, data_dir, t) for t in DETAIL_TABLES], list(DETAIL_TABLES), "source")


def meal_order_details_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order headers joined with the first detail table on order id."""
    orders = without_header_copies(_orders(spark, data_dir)).select("line_no", "info_id")
    detail = _detail(spark, data_dir, "a").select("order_id", "detail_id", "dishes_name", "amounts")
    joined = orders.join(detail, orders["info_id"] == detail["order_id"], "inner")
    return joined.select("line_no", "info_id", "detail_id", "dishes_name", "amounts")


def meal_order_spend_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated expenditure of each order against the sum of its detail amounts.

    Detail rows are aggregated per order before the join, so the join moves
    one row per order id from each side.  Amounts beyond 64 bits are null.
    """
    firsts = first_per_order(_orders(spark, data_dir)).select("info_id", parse_long("expenditure").alias("expenditure"))
    details = union_all([_detail(spark, data_dir, t).select("order_id", "amounts", "counts") for t in DETAIL_TABLES])
    per_order = details.groupBy("order_id").agg(
        F.sum(parse_long("amounts").cast("decimal(19,0)") * parse_long("counts").cast("decimal(19,0)")).alias("detail_amount"),
        F.count(F.lit(1)).alias("detail_rows"),
    )
    joined = firsts.join(per_order, firsts["info_id"] == per_order["order_id"], "left")
    amount = F.coalesce(F.col("detail_amount"), F.lit(0))
    return joined.select(
        "info_id",
        "expenditure",
        amount.try_cast("bigint").alias("detail_amount"),
        F.coalesce(F.col("detail_rows"), F.lit(0)).cast("bigint").alias("detail_rows"),
        (F.col("expenditure") - amount).try_cast("bigint").alias("difference"),
    )


def meal_orders_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order id, the integer amounts of the first and second detail tables side by side."""
    sides = {"a": _detail(spark, data_dir, "a"), "b": _detail(spark, data_dir, "b")}
    return cogroup_lists(sides, "order_id", parse_int("amounts"), "amounts_{}")


def meal_orders_first_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order id, the amount of the first detail row (smallest ``detail_id``) in each detail table, or 0.

    Amounts are integers after trimming (null when unparseable); an order
    missing from a table gets 0 for it.
    """
    sides = {t: _detail(spark, data_dir, t) for t in DETAIL_TABLES}
    first = cogroup_first(sides, "order_id", parse_int("amounts"), F.col("detail_id"), 0, "first_amount_{}")
    return first.select("order_id", *[F.col(f"first_amount_{t}").cast("int") for t in DETAIL_TABLES])


def meal_orders_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum, minimum, mean, sample variance and count of each all-integer order column.

    Detection and statistics happen in the same pass; columns with any
    non-integer value are dropped from the result afterwards.
    """
    orders = without_header_copies(_orders(spark, data_dir))
    cols = [c for c in orders.columns if c != "line_no"]
    cells = unpivot_cells(orders, cols, lambda c: c.cast("string"))
    number = parse_long(F.col("value")).cast("double")
    stats = cells.groupBy("column_name").agg(
        F.count("value").alias("value_count"),
        F.bool_and(F.trim(F.col("value")).rlike(INTEGER_PATTERN)).alias("_rv_all_int"),
        F.max(number).alias("max_value"),
        F.min(number).alias("min_value"),
        F.avg(number).alias("mean_value"),
        F.var_samp(number).alias("variance"),
    )
    numeric = stats.where((F.col("value_count") > 0) & F.coalesce(F.col("_rv_all_int"), F.lit(False)))
    return numeric.select("column_name", "max_value", "min_value", "mean_value", "variance", "value_count")


def dish_pairs(details: DataFrame) -> DataFrame:
    """Pairs of dishes ordered together: their common orders, each dish's orders, and the lift over chance.

    A dish counts once per order.  Orders meet only themselves, so the rows
    between are as many as the pairs that share an order.
    """
    name = F.trim("dishes_name")
    dishes = written(
        details.select("order_id", name.alias("dish")).where(F.col("order_id").isNotNull() & (name != "") & (name != "NA")).distinct(), "order-dishes"
    )
    n_orders = dishes.agg(F.countDistinct("order_id")).first()[0]
    totals = dishes.groupBy("dish").agg(F.count(F.lit(1)).alias("orders"))
    left, right = dishes.withColumnRenamed("dish", "dish_a"), dishes.withColumnRenamed("dish", "dish_b")
    pairs = left.join(right, "order_id").where(F.col("dish_a") < F.col("dish_b")).groupBy("dish_a", "dish_b").agg(F.count(F.lit(1)).alias("order_count"))
    counted = pairs.join(totals.toDF("dish_a", "orders_a"), "dish_a").join(totals.toDF("dish_b", "orders_b"), "dish_b")
    lift = F.col("order_count") * F.lit(float(n_orders)) / (F.col("orders_a") * F.col("orders_b"))
    return counted.select("dish_a", "dish_b", "order_count", "orders_a", "orders_b", lift.alias("lift"))


def meal_dish_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dishes ordered together more or less often than chance, over all detail tables."""
    return dish_pairs(union_all([_detail(spark, data_dir, tag).select("order_id", "dishes_name") for tag in DETAIL_TABLES]))


# Reference SQL for the meal jobs.
def _int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS INTEGER) END)"


def _long(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS BIGINT) END)"


_FIRST_ORDERS = """
first_orders AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY info_id ORDER BY line_no) AS r
    FROM meal_orders WHERE info_id <> 'info_id'
  ) WHERE r = 1
)"""

ORDERS_TOP10_SQL = f"""
WITH {_FIRST_ORDERS},
scored AS (
  SELECT info_id, line_no, coalesce({_int('dishes_count')}, 0) AS dishes_count,
         coalesce({_int('expenditure')}, 0) AS expenditure, coalesce({_int('accounts_payable')}, 0) AS accounts_payable
  FROM first_orders
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY dishes_count DESC, expenditure DESC, accounts_payable DESC, line_no) AS INTEGER) AS rank,
         info_id, dishes_count, expenditure, accounts_payable
  FROM scored
) WHERE rank <= 10
"""

_DETAIL_COLS = ["detail_id", "order_id", "dishes_id", "dishes_name", "itemis_add", "counts", "amounts",
                "place_order_time", "discount_reason", "add_info", "emp_id"]

DETAILS_MERGE_SQL = "SELECT " + ", ".join(
    f"CASE WHEN trim({c}) = 'NA' THEN '' ELSE trim({c}) END AS {c}" for c in _DETAIL_COLS
) + """
FROM (SELECT * FROM meal_detail_a UNION ALL SELECT * FROM meal_detail_b UNION ALL SELECT * FROM meal_detail_c)
WHERE detail_id IS NOT NULL
"""

DETAILS_MISSING_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL OR trim({c}) = '' OR trim({c}) = 'NA') AS missing_count, "
    f"100.0 * count(*) FILTER (WHERE {c} IS NULL OR trim({c}) = '' OR trim({c}) = 'NA') / count(*) AS missing_pct "
    f"FROM meal_detail_{t}"
    for t in ("a", "b", "c")
    for c in _DETAIL_COLS
)

COMMON_DISHES_SQL = """
SELECT dishes_id FROM meal_detail_a WHERE dishes_id IS NOT NULL
INTERSECT SELECT dishes_id FROM meal_detail_b
"""

SUBTRACT_SQL = """
SELECT * FROM meal_detail_a a
WHERE NOT EXISTS (SELECT 1 FROM meal_detail_b b WHERE b.dishes_id IS NOT DISTINCT FROM a.dishes_id)
"""

UNION_ALL_SQL = """
SELECT *, 'a' AS source FROM meal_detail_a
UNION ALL SELECT *, 'b' AS source FROM meal_detail_b
UNION ALL SELECT *, 'c' AS source FROM meal_detail_c
"""

ORDER_DETAILS_JOIN_SQL = """
SELECT o.line_no, o.info_id, d.detail_id, d.dishes_name, d.amounts
FROM meal_orders o JOIN meal_detail_a d ON o.info_id = d.order_id
WHERE o.info_id <> 'info_id'
"""

SPEND_CHECK_SQL = f"""
WITH {_FIRST_ORDERS},
details AS (SELECT order_id, amounts, counts FROM meal_detail_a UNION ALL SELECT order_id, amounts, counts FROM meal_detail_b
            UNION ALL SELECT order_id, amounts, counts FROM meal_detail_c),
per_order AS (SELECT order_id, CAST(sum({_long('amounts')} * {_long('counts')}) AS BIGINT) AS amt, count(*) AS n
              FROM details GROUP BY order_id)
SELECT info_id, {_long('expenditure')} AS expenditure, coalesce(amt, 0) AS detail_amount, coalesce(n, 0) AS detail_rows,
       {_long('expenditure')} - coalesce(amt, 0) AS difference
FROM first_orders LEFT JOIN per_order ON info_id = order_id
"""

ORDERS_COGROUP_SQL = f"""
WITH ids AS (SELECT order_id FROM meal_detail_a WHERE order_id IS NOT NULL UNION SELECT order_id FROM meal_detail_b WHERE order_id IS NOT NULL)
SELECT ids.order_id,
       coalesce((SELECT list({_int('amounts')} ORDER BY {_int('amounts')} NULLS LAST) FROM meal_detail_a a WHERE a.order_id = ids.order_id), []) AS amounts_a,
       coalesce((SELECT list({_int('amounts')} ORDER BY {_int('amounts')} NULLS LAST) FROM meal_detail_b b WHERE b.order_id = ids.order_id), []) AS amounts_b
FROM ids
"""

_ORDER_COLS = ["info_id", "emp_id", "number_consumers", "mode", "dining_table_id", "dining_table_name", "expenditure",
               "dishes_count", "accounts_payable", "use_start_time", "check_closed", "lock_time", "order_status",
               "cashier_name"]

ORDERS_PROFILE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, max(CAST({_long(c)} AS DOUBLE)) AS max_value, min(CAST({_long(c)} AS DOUBLE)) AS min_value, "
    f"avg(CAST({_long(c)} AS DOUBLE)) AS mean_value, var_samp(CAST({_long(c)} AS DOUBLE)) AS variance, count({c}) AS value_count, "
    f"bool_and(regexp_full_match(trim({c}), '[+-]?[0-9]+')) AS ok "
    f"FROM meal_orders WHERE info_id <> 'info_id'"
    for c in _ORDER_COLS
) + ") WHERE value_count > 0 AND ok"
ORDERS_PROFILE_SQL = "SELECT column_name, max_value, min_value, mean_value, variance, value_count FROM (" + ORDERS_PROFILE_SQL + ")"

ORDERS_FIRST_DETAIL_SQL = """
WITH d AS (
  SELECT 'a' AS t, order_id, detail_id, amounts FROM meal_detail_a
  UNION ALL SELECT 'b', order_id, detail_id, amounts FROM meal_detail_b
  UNION ALL SELECT 'c', order_id, detail_id, amounts FROM meal_detail_c
), f AS (
  SELECT t, order_id, amounts FROM (
    SELECT *, row_number() OVER (PARTITION BY t, order_id ORDER BY detail_id) AS r FROM d WHERE detail_id IS NOT NULL AND order_id IS NOT NULL
  ) WHERE r = 1
), ids AS (SELECT DISTINCT order_id FROM d WHERE order_id IS NOT NULL)
SELECT ids.order_id,
""" + ",\n".join(
    f"  CAST(coalesce((SELECT {_int('amounts')} FROM f WHERE f.t = '{t}' AND f.order_id = ids.order_id), 0) AS INTEGER) AS first_amount_{t}"
    for t in ("a", "b", "c")
) + "\nFROM ids"

DISH_PAIRS_SQL = """
WITH r AS (FROM meal_detail_a UNION ALL FROM meal_detail_b UNION ALL FROM meal_detail_c),
d AS (SELECT DISTINCT order_id, trim(dishes_name) AS dish FROM r WHERE order_id IS NOT NULL AND trim(dishes_name) NOT IN ('', 'NA')),
t AS (SELECT dish, count(*) AS n FROM d GROUP BY dish),
p AS (SELECT a.dish AS dish_a, b.dish AS dish_b, count(*) AS order_count FROM d a JOIN d b ON a.order_id = b.order_id AND a.dish < b.dish GROUP BY ALL)
SELECT dish_a, dish_b, order_count, ta.n AS orders_a, tb.n AS orders_b,
       order_count * (SELECT count(DISTINCT order_id) FROM d) / (ta.n * tb.n) AS lift
FROM p JOIN t ta ON ta.dish = dish_a JOIN t tb ON tb.dish = dish_b
"""
