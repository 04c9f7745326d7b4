"""Corpus pipeline: from raw documents to training tokens in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps;
its result is written to the shared folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.bpe import bpe_decode, bpe_encode
from rivulet.llm.decontamination import decontaminate
from rivulet.llm.jobs import BYTE_BPE, SURROGATE_KEY
from rivulet.llm.language_id import UNDETERMINED, identify_language, sample_by_language
from rivulet.llm.pii import replace_pii
from rivulet.llm.simhash import drop_near_duplicates
from rivulet.llm.vocabulary import tokenizer_file
from rivulet.session import written
from rivulet.sources import read_table

# From where on a predicted language counts for more than a given one.
CLEAR_SCORE = 0.3
CLEAR_CHARS = 200


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language; those without a letter go.

    Missing labels are filled in, and labels that clearly contradict a text of
    some length are put right.  They stay missing if no document has one, as
    there is then nothing to learn the languages from.
    """
    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    found = lettered.withColumn("_rv_found", identify_language(spark, F.col("text"), sample_by_language(docs)))
    language = F.nullif("_rv_found.lang", F.lit(UNDETERMINED))
    clear = (F.col("_rv_found.score") >= CLEAR_SCORE) & (F.char_length("text") >= CLEAR_CHARS)
    return found.withColumn("lang", F.coalesce(F.when(clear, language), "lang", language)).drop("_rv_found")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of benchmark items are cut, and documents that are mostly such passages go."""
    cleaned = decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("bigint"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data is replaced by surrogates."""
    replaced = docs.withColumn("text", replace_pii(F.col("text"), SURROGATE_KEY)["text"])
    return replaced.withColumn("n_chars", F.char_length("text").cast("bigint"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (little-endian unsigned 32-bit integers), and whether they decode to its text."""
    path = tokenizer_file(BYTE_BPE)
    # Written first, so that no task holds the tables for both directions.
    encoded = written(docs.select("doc_id", "lang", "source", "text", bpe_encode(spark, F.col("text"), path).alias("token_ids")), "encoded")
    exact = bpe_decode(spark, F.col("token_ids"), path) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids", exact.alias("decodes"))


STAGES = [
    ("language_id", known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("personal_data", without_personal_data),
    ("token_ids", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
