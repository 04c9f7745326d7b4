"""Jobs that apply the operators of this package to a folder of corpus tables.

Each takes ``(spark, data_dir)``, reads ``<data_dir>/documents.parquet`` and
what else it names, and returns one row per document.  Where an operator's
output is text or token ids, the job reports digests of it, which are small and
can be compared between runs.  Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.bpe import bpe_decode, bpe_encode
from rivulet.llm.decontamination import find_contamination
from rivulet.llm.language_id import identify_language, sample_by_language
from rivulet.llm.pii import replace_pii
from rivulet.llm.quality import learn_quality, score_quality
from rivulet.llm.secret_scan import KINDS, find_secrets
from rivulet.llm.simhash import near_duplicate_groups
from rivulet.llm.token_counts import count_tokens
from rivulet.llm.token_files import read_token_files, write_token_files
from rivulet.llm.vocabulary import tokenizer_file
from rivulet.llm.whitening import whiten
from rivulet.session import workspace
from rivulet.sources import read_table

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
END_ID = 1
CONTEXT_TOKENS = 512
GOOD_SCORE = 0.7
SURROGATE_KEY = b"corpus surrogates"


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again: token count and digests of both."""
    path = tokenizer_file(BYTE_BPE)
    ids = read_table(spark, data_dir, "documents").select("doc_id", bpe_encode(spark, F.col("text"), path).alias("ids"))
    both = ids.withColumn("decoded", bpe_decode(spark, F.col("ids"), path))
    return both.select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), sha256(F.col("decoded")).alias("decoded_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of them, chosen by id, is held out from training."""
    documents = read_table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    samples = sample_by_language(documents.where(~F.col("held_out")))
    found = documents.select("doc_id", "held_out", identify_language(spark, F.col("text"), samples).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in passages of benchmark items, and the items found."""
    found = find_contamination(read_table(spark, data_dir, "documents").select("doc_id", "text"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size("contamination.items").cast("bigint").alias("n_items"),
        sha256(F.array_join("contamination.items", ",")).alias("items_sha256"),
        (F.col("contamination.n_hit") > 0).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and positions."""
    found = read_table(spark, data_dir, "documents").select("doc_id", find_secrets(F.col("text")).alias("found"))
    patterns = KINDS[:3]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"].cast("string"), s["last"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["kind"].isin(patterns))
    return found.select("doc_id", *map(count, patterns), sha256(listed(base)).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def documents_without_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data, and how many entities it had."""
    found = read_table(spark, data_dir, "documents").select("doc_id", replace_pii(F.col("text"), SURROGATE_KEY).alias("new"))
    entities = F.col("new.entities")
    return found.select(
        "doc_id",
        "new.text",
        F.size(entities).cast("bigint").alias("n_replaced"),
        F.size(F.array_distinct(F.transform(entities, lambda e: F.struct(e["kind"], e["digest"])))).cast("bigint").alias("n_entities"),
        F.size(F.array_distinct(F.transform(entities, lambda e: F.struct(e["kind"], e["surrogate"])))).cast("bigint").alias("n_surrogates"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is longer than a model's context."""
    tokens = count_tokens(spark, F.col("text"), tokenizer_file(BYTE_BPE)).alias("n_tokens")
    counted = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"), tokens)
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document and the group of near duplicates it belongs to."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as training token files and read each one's place and checksum back."""
    folder = write_token_files(read_table(spark, data_dir, "documents"), workspace(spark, "token-files"), tokenizer_file(WORD_BPE), END_ID)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened principal components of every embedding, one row a component."""
    whitened = whiten(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    found = whitened.select("*", F.posexplode(F.arrays_zip("whitened", F.col("explained").alias("share"))))
    return found.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        "n",
        # Null where it needs more than 64 bits.
        F.expr("try_cast(deviation AS bigint)").alias("deviation"),
        F.col("col.whitened").alias("whitened"),
        F.col("col.share").alias("explained"),
        "identity_error",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document is; a quarter of them, chosen by id, is held out from training."""
    documents = read_table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    good = read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct()
    model = learn_quality(documents.where("NOT held_out").select("doc_id", "text").join(good, "doc_id", "left"), F.col("good"))
    scored = documents.select("doc_id", "held_out", score_quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))
