"""Free-text files: word counts, the top word, per-file statistics and line zipping.

``text_lines`` holds one row per line: ``line_id`` (unique, file order),
``file_name`` and ``line``.  Words are the non-empty pieces between runs of
white space, compared exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.strings import split_words
from rivulet.operators.aggregates import word_counts
from rivulet.operators.joins import zip_by_position
from rivulet.operators.ordering import ordered_positions
from rivulet.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over all lines."""
    return word_counts(_lines(spark, data_dir), "line")


def top_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent word; ties go to the smallest word in code point order."""
    counts = word_counts(_lines(spark, data_dir), "line")
    return counts.orderBy(F.desc("word_count"), F.asc("word")).limit(1)


def line_stats(lines: DataFrame) -> DataFrame:
    """Per file: lines, lines without words, words and distinct words.

    Line figures and distinct words are two aggregations over the same scan
    (each combined map-side) joined on the file name.
    """
    words = split_words("line")
    per_line = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.size(words) == 0).alias("empty_lines"),
        F.sum(F.size(words)).cast("bigint").alias("word_count"),
    )
    distinct = (
        lines.select("file_name", F.explode(words).alias("word"))
        .groupBy("file_name", "word")
        .agg(F.lit(1).alias("_rv_one"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("distinct_words"))
    )
    joined = per_line.join(distinct, "file_name", "left")
    return joined.select(
        "file_name", "line_count", "empty_lines", "word_count", F.coalesce(F.col("distinct_words"), F.lit(0)).alias("distinct_words")
    )


def text_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line, empty-line, word and distinct-word counts per text file."""
    return line_stats(_lines(spark, data_dir))


def zip_files(lines: DataFrame, left_file: str, right_file: str) -> DataFrame:
    """Pair the i-th line of ``left_file`` with the i-th line of ``right_file`` (file order)."""
    left = lines.where(F.col("file_name") == left_file).select(F.col("line_id").alias("left_line_id"), F.col("line").alias("left_line"))
    right = lines.where(F.col("file_name") == right_file).select(F.col("line_id").alias("right_line_id"), F.col("line").alias("right_line"))
    return zip_by_position(left, right, [F.col("left_line_id")], [F.col("right_line_id")])


def zip_consecutive_files(lines: DataFrame) -> DataFrame:
    """Zip every file with the next one in name order: files 1 and 2, 3 and 4, and so on.

    Each line gets its position within its file from one range-partitioned
    sort of the whole table (a large file spans many tasks); lines of paired
    files then meet in an equi-join on ``(pair, position)``.  A line without a
    partner (unequal lengths, or the last file of an odd count) pairs with
    nulls.  Columns: ``pair_no, position, left_file, left_line, right_file,
    right_line``.
    """
    files = lines.select("file_name").distinct()
    file_pos = ordered_positions(files, [F.col("file_name").asc()], "_rv_file_pos")
    numbered = ordered_positions(
        lines.select("line_id", "file_name", "line"), [F.col("file_name").asc(), F.col("line_id").asc()], "_rv_global"
    )
    starts = numbered.groupBy("file_name").agg(F.min("_rv_global").alias("_rv_start"))
    placed = (
        numbered.join(starts, "file_name")
        .join(file_pos, "file_name")
        .select(
            "file_name",
            "line",
            (F.col("_rv_global") - F.col("_rv_start") + 1).alias("position"),
            F.floor((F.col("_rv_file_pos") - 1) / 2).alias("pair_no"),
            ((F.col("_rv_file_pos") - 1) % 2 == 0).alias("_rv_left"),
        )
    )
    left = placed.where("_rv_left").select("pair_no", "position", F.col("file_name").alias("left_file"), F.col("line").alias("left_line"))
    right = placed.where(~F.col("_rv_left")).select("pair_no", "position", F.col("file_name").alias("right_file"), F.col("line").alias("right_line"))
    zipped = left.join(right, ["pair_no", "position"], "full_outer")
    return zipped.select("pair_no", "position", "left_file", "left_line", "right_file", "right_line")


def text_zip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of consecutive text files paired by position."""
    return zip_consecutive_files(_lines(spark, data_dir))


# Reference SQL for the text jobs.
_WORDS = "SELECT line_id, file_name, unnest(regexp_split_to_array(line, '\\s+')) AS word FROM text_lines"

WORD_COUNT_SQL = f"SELECT word, count(*) AS word_count FROM ({_WORDS}) WHERE word <> '' GROUP BY word"

TOP_WORD_SQL = WORD_COUNT_SQL + " ORDER BY word_count DESC, word LIMIT 1"

LINE_STATS_SQL = f"""
WITH w AS (SELECT * FROM ({_WORDS}) WHERE word <> ''),
per_line AS (SELECT line_id, file_name, (SELECT count(*) FROM w WHERE w.line_id = t.line_id) AS n FROM text_lines t)
SELECT p.file_name, count(*) AS line_count, count(*) FILTER (WHERE n = 0) AS empty_lines, CAST(sum(n) AS BIGINT) AS word_count,
       coalesce((SELECT count(DISTINCT word) FROM w WHERE w.file_name = p.file_name), 0) AS distinct_words
FROM per_line p GROUP BY p.file_name
"""

ZIP_FILES_SQL = """
WITH files AS (SELECT file_name, row_number() OVER (ORDER BY file_name) AS fp FROM (SELECT DISTINCT file_name FROM text_lines)),
placed AS (
  SELECT t.file_name, t.line, row_number() OVER (PARTITION BY t.file_name ORDER BY t.line_id) AS position,
         (f.fp - 1) // 2 AS pair_no, (f.fp - 1) % 2 = 0 AS is_left
  FROM text_lines t JOIN files f USING (file_name)
)
SELECT coalesce(l.pair_no, r.pair_no) AS pair_no, coalesce(l.position, r.position) AS position,
       l.file_name AS left_file, l.line AS left_line, r.file_name AS right_file, r.line AS right_line
FROM (SELECT * FROM placed WHERE is_left) l FULL OUTER JOIN (SELECT * FROM placed WHERE NOT is_left) r
  ON l.pair_no = r.pair_no AND l.position = r.position
"""


def stream_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running count of each word over a stream of text lines; returns the final counts.

    Counts are updated per micro-batch (update mode) and recorded as a
    changelog; the latest count per word is the result.
    """
    from rivulet.session import workspace
    from rivulet.streaming import runner
    from rivulet.streaming.sources import stream_table

    out = out_dir or workspace(spark, "stream_word_count")
    counts = word_counts(stream_table(spark, data_dir, "text_lines"), "line")
    runner.changelog(counts, out, "update")
    return runner.latest_by_key(spark, out, counts.schema, ["word"])
