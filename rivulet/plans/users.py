"""User visit logs: null handling, fills in file order, sparse columns and visit gaps.

``user_visits`` is a user CSV read with a header (text except ``line_no``,
which numbers the file's lines).  Visit times are text ``yyyy/M/d H:mm``
(24-hour, UTC); text that does not parse counts as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.functions.times import VISIT_TIME_FORMAT, format_time, parse_time
from rivulet.operators.ordering import forward_fill, lookahead
from rivulet.operators.quality import row_null_histogram, split_sparse_columns
from rivulet.plans.reporting import JobResult, write_report
from rivulet.session import cut_lineage, workspace
from rivulet.sources.tables import read_table


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_visits")


def user_drop_null_rows(spark: SparkSession, data_dir: str, subset: list[str] | None = ("FIRST_VISIT", "LAST_VISITS")) -> DataFrame:
    """Users whose ``subset`` columns (all columns when None) are all present."""
    users = _users(spark, data_dir)
    return users.dropna(how="any", subset=list(subset) if subset else None)


def user_next_visit_lookahead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user row in file order: the next row's last visit if present, else its own."""
    users = _users(spark, data_dir).select("line_no", "user_id", "LAST_VISITS")
    return lookahead(users, [], "line_no", "LAST_VISITS", "lookahead")


def fill_visits(users: DataFrame, fmt: str = VISIT_TIME_FORMAT) -> JobResult:
    """Fill missing first visits forward and missing last visits by first visit plus the mean gap.

    First visits: a missing value takes the nearest earlier present value in
    ``line_no`` order; values before the first present one take the file's
    last present value.  Last visits: the filled first visit plus the mean of
    ``last - first`` over rows where both were present, truncated to whole
    minutes.  The report counts filled cells of each column.
    """
    first_ts, last_ts = parse_time("FIRST_VISIT", fmt), parse_time("LAST_VISITS", fmt)
    staged = users.select(
        "line_no",
        "user_id",
        F.when(first_ts.isNotNull(), F.col("FIRST_VISIT")).alias("_first"),
        F.when(last_ts.isNotNull(), F.col("LAST_VISITS")).alias("_last"),
    )
    gap_ms = staged.agg(
        F.avg(F.unix_millis(parse_time("_last", fmt)) - F.unix_millis(parse_time("_first", fmt))).alias("g")
    ).first()["g"]
    filled = forward_fill(staged, [], "line_no", "_first", "FIRST_VISIT", wrap=True)
    base_ms = F.unix_millis(parse_time("FIRST_VISIT", fmt)) + F.lit(gap_ms)
    estimate = format_time(F.timestamp_millis((F.floor(base_ms / 60000) * 60000).cast("bigint")), fmt)
    last = F.coalesce(F.col("_last"), F.when(F.lit(gap_ms).isNotNull(), estimate))
    out = filled.select(
        "line_no",
        "user_id",
        "FIRST_VISIT",
        last.alias("LAST_VISITS"),
        (F.col("_first").isNull() & F.col("FIRST_VISIT").isNotNull()).alias("first_filled"),
        (F.col("_last").isNull() & last.isNotNull()).alias("last_filled"),
    )
    out = cut_lineage(out)
    counts = out.agg(F.count_if("first_filled").alias("first"), F.count_if("last_filled").alias("last")).first()
    report = {"filled_first_visits": counts["first"], "filled_last_visits": counts["last"], "mean_gap_ms": gap_ms}
    return JobResult(out, report)


def user_visits_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """User visit times with both visit columns filled and fill flags; the fill counts are reported."""
    result = fill_visits(_users(spark, data_dir))
    write_report(spark, f"{workspace(spark, 'user_visits_fill')}/report", result.report)
    return result.frame


def sparse_columns(users: DataFrame, threshold: float = 0.95, exclude: tuple[str, ...] = ("line_no",)) -> JobResult:
    """Drop columns at least ``threshold`` null, then count rows by their number of nulls."""
    cols = [c for c in users.columns if c not in exclude]
    kept, dropped = split_sparse_columns(users, cols, threshold)
    histogram = row_null_histogram(users, kept)
    return JobResult(histogram, {"kept": kept, "dropped": dropped})


def user_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of per-row null counts over the columns that are not mostly null; kept and dropped names are reported."""
    result = sparse_columns(_users(spark, data_dir))
    write_report(spark, f"{workspace(spark, 'user_sparse_columns')}/report", result.report)
    return result.frame


def user_visit_gap(spark: SparkSession, data_dir: str, fmt: str = VISIT_TIME_FORMAT) -> DataFrame:
    """Calendar days and seconds between each user's first and last visit."""
    first_ts, last_ts = parse_time("FIRST_VISIT", fmt), parse_time("LAST_VISITS", fmt)
    return _users(spark, data_dir).select(
        "line_no",
        "user_id",
        first_ts.alias("first_ts"),
        last_ts.alias("last_ts"),
        F.datediff(F.to_date(last_ts), F.to_date(first_ts)).alias("gap_days"),
        (F.unix_seconds(last_ts) - F.unix_seconds(first_ts)).alias("gap_seconds"),
    )


def retention(users: DataFrame, fmt: str = VISIT_TIME_FORMAT) -> DataFrame:
    """Per month of first visits and number of months since: users still visiting, and their share.

    Users are counted by month and span first; every later step works on
    these few counts.
    """
    first, last = parse_time("FIRST_VISIT", fmt), parse_time("LAST_VISITS", fmt)
    months = (F.year(last) - F.year(first)) * 12 + F.month(last) - F.month(first)
    counts = users.where(last >= first).groupBy(F.trunc(first, "month").alias("cohort_month"), months.alias("span")).agg(
        F.count(F.lit(1)).alias("users")
    )
    cohort = Window.partitionBy("cohort_month")
    reached = counts.select(
        "cohort_month",
        F.sum("users").over(cohort).alias("cohort_size"),
        F.sum("users").over(cohort.orderBy(F.desc("span"))).alias("active_users"),
        F.coalesce(F.lag("span").over(cohort.orderBy("span")) + 1, F.lit(0)).alias("from_month"),
        "span",
    ).withColumn("month_no", F.explode(F.sequence("from_month", "span")))
    return reached.select("cohort_month", "month_no", "cohort_size", "active_users", (F.col("active_users") / F.col("cohort_size")).alias("retention"))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the users first seen in a month still visited months later."""
    return retention(_users(spark, data_dir))


# Reference SQL for the user jobs.
_TS = "try_strptime({0}, '%Y/%-m/%-d %-H:%M')"

DROP_NULL_ROWS_SQL = "SELECT * FROM user_visits WHERE FIRST_VISIT IS NOT NULL AND LAST_VISITS IS NOT NULL"

LOOKAHEAD_SQL = """
SELECT line_no, user_id, LAST_VISITS, coalesce(lead(LAST_VISITS) OVER (ORDER BY line_no), LAST_VISITS) AS lookahead
FROM user_visits
"""

VISIT_GAP_SQL = f"""
SELECT line_no, user_id, {_TS.format('FIRST_VISIT')} AS first_ts, {_TS.format('LAST_VISITS')} AS last_ts,
       CAST(date_diff('day', CAST({_TS.format('FIRST_VISIT')} AS DATE), CAST({_TS.format('LAST_VISITS')} AS DATE)) AS INTEGER) AS gap_days,
       CAST(epoch({_TS.format('LAST_VISITS')}) - epoch({_TS.format('FIRST_VISIT')}) AS BIGINT) AS gap_seconds
FROM user_visits
"""

_USER_COLS = ["user_id", "sex", "age", "city", "FIRST_VISIT", "LAST_VISITS", "visit_count", "wechat_id", "remark"]

SPARSE_COLUMNS_SQL = "SELECT CAST(" + " + ".join(
    f"(CASE WHEN (SELECT count(*) FILTER (WHERE {c} IS NULL) / count(*) FROM user_visits) < 0.95 "
    f"THEN CAST({c} IS NULL AS INTEGER) ELSE 0 END)"
    for c in _USER_COLS
) + " AS INTEGER) AS null_count, count(*) AS rows FROM user_visits GROUP BY 1"

VISITS_FILL_SQL = f"""
WITH staged AS (
  SELECT line_no, user_id,
         CASE WHEN {_TS.format('FIRST_VISIT')} IS NOT NULL THEN FIRST_VISIT END AS f,
         CASE WHEN {_TS.format('LAST_VISITS')} IS NOT NULL THEN LAST_VISITS END AS l
  FROM user_visits
), g AS (
  SELECT avg(epoch_ms({_TS.format('l')}) - epoch_ms({_TS.format('f')})) AS g FROM staged
), filled AS (
  SELECT *, coalesce(f, last_value(f IGNORE NULLS) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                     (SELECT f FROM staged WHERE f IS NOT NULL ORDER BY line_no DESC LIMIT 1)) AS ff
  FROM staged
)
SELECT line_no, user_id, ff AS FIRST_VISIT,
       coalesce(l, strftime(make_timestamp(CAST(floor((epoch_ms({_TS.format('ff')}) + (SELECT g FROM g)) / 60000) * 60000000 AS BIGINT)),
                            '%Y/%-m/%-d %-H:%M')) AS LAST_VISITS,
       f IS NULL AND ff IS NOT NULL AS first_filled,
       l IS NULL AND coalesce(l, strftime(make_timestamp(CAST(floor((epoch_ms({_TS.format('ff')}) + (SELECT g FROM g)) / 60000) * 60000000 AS BIGINT)),
                            '%Y/%-m/%-d %-H:%M')) IS NOT NULL AS last_filled
FROM filled
"""

RETENTION_SQL = f"""
WITH u AS (SELECT {_TS.format('FIRST_VISIT')} AS a, {_TS.format('LAST_VISITS')} AS b FROM user_visits),
s AS (SELECT CAST(date_trunc('month', a) AS DATE) AS cohort_month, date_diff('month', a, b) AS span FROM u WHERE b >= a),
m AS (SELECT cohort_month, unnest(range(max(span) + 1)) AS month_no FROM s GROUP BY cohort_month)
SELECT cohort_month, month_no, count(*) AS cohort_size, count(*) FILTER (WHERE span >= month_no) AS active_users,
       count(*) FILTER (WHERE span >= month_no) / count(*) AS retention
FROM m JOIN s USING (cohort_month) GROUP BY ALL
"""
