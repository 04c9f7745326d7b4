import random

import numpy as np
from pyspark.sql import functions as F

from rivulet.llm.quality import CHARACTERS, describe, estimate_share, learn_quality, score_quality


def made_up_text(rng: random.Random, good: bool) -> str:
    """Invented words; bad texts are shouted or repeat themselves."""
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(rng.randint(15, 80))]
    if good:
        return " ".join(words).capitalize() + "."
    return " ".join(words).upper() + "!!" if rng.random() < 0.5 else " ".join(words[:2] * 20)


def test_good_texts_are_told_from_bad_ones_without_bad_examples(spark):
    rng = random.Random(5)
    rows = [(n, made_up_text(rng, good := rng.random() < 0.7), good, good and n % 3 == 0) for n in range(1500)]
    texts = spark.createDataFrame(rows, "doc_id long, text string, good boolean, trusted boolean")
    model = learn_quality(texts.where("doc_id < 1000"), F.col("trusted"))
    assert abs(model.good_share - 0.7) < 0.1
    held_out = texts.where("doc_id >= 1000").select("good", score_quality(F.col("text"), model).alias("score")).collect()
    assert np.mean([(r["score"] >= 0.5) == r["good"] for r in held_out]) > 0.97


def test_odd_texts_have_a_score(spark, odd_documents, no_documents):
    model = learn_quality(odd_documents, F.col("lang") == "en")
    scored = odd_documents.select("text", score_quality(F.col("text"), model).alias("score")).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert len({r["score"] for r in scored if not r["text"]}) == 1
    assert len({r["score"] for r in scored if r["text"] == "same text"}) == 1
    assert no_documents.select(score_quality(F.col("text"), model)).count() == 0


def test_without_trusted_texts_all_score_alike(odd_documents, no_documents):
    for documents in (odd_documents, no_documents):
        model = learn_quality(documents, F.lit(None).cast("boolean"))
        assert model is None
        assert {r[0] for r in odd_documents.select(score_quality(F.col("text"), model)).collect()} == {0.5}


def test_characters_are_counted_by_kind():
    described = describe(["aB1 \n.#漢", None, ""])
    assert described[0, : len(CHARACTERS)].tolist() == [1 / 8] * 8
    assert np.array_equal(described[1], described[2]) and not described[1, : len(CHARACTERS)].any()


def test_share_of_good_texts_is_estimated():
    random_numbers = np.random.default_rng(1)
    draw = random_numbers.normal
    good, unlabelled = [draw(0, 1, (600, 3)) for _ in range(2)], [np.vstack([draw(0, 1, (900, 3)), draw(4, 1, (600, 3))]) for _ in range(2)]
    assert abs(estimate_share(good, unlabelled) - 0.6) < 0.05
