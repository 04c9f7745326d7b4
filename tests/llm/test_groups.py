"""Near duplicates, fingerprints and chat packs against plain recomputation."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from rivulet.llm.components import connected_components
from rivulet.llm.fingerprints import differing_digests, likeness, paragraph_digests, sketch
from rivulet.llm.simhash import drop_near_duplicates, fingerprint_links, near_duplicate_groups, simhash_of


def groups_of(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_connected_components(spark):
    draw = random.Random(1)
    links = [(n, n + 1) for n in range(100, 160)] + [(draw.randint(0, 99), draw.randint(0, 99)) for _ in range(60)] + [(7, 7)]
    rows = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert {r.node: r.component for r in rows} == {n: c for n, c in groups_of(linked, [(a, b) for a, b in links if a != b]).items()} and len(rows) == len(linked)


def test_close_fingerprints_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("rivulet.llm.simhash.SHARD_SIZE", 100)
    draw = np.random.default_rng(2)
    centres = draw.integers(0, 2**63, 30, dtype=np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (2, 30, 25), dtype=np.uint64), axis=0)
    values = np.unique(np.concatenate([centres, (centres[:, None] ^ flips).ravel()]))
    a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values[None, :]) <= 3)
    expected = groups_of(range(len(values)), zip(a, b, strict=True))
    signed = values.view(np.int64).tolist()
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    links = [(signed.index(r.a), signed.index(r.b)) for r in fingerprint_links(frame).collect()]
    assert groups_of(range(len(values)), links) == expected


def test_near_duplicates_of_documents(spark, odd_documents, no_documents):
    groups = {r.doc_id: r.component_id for r in near_duplicate_groups(odd_documents).collect()}
    prints = {r.doc_id: simhash_of(r.text) for r in odd_documents.collect()}
    pairs = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3 or (prints[a] ^ prints[b]) & (2**64 - 1) == 0]
    assert groups == groups_of(prints, pairs)
    assert groups[13] == 12 and groups[1] == groups[2] == 0
    kept = sorted(r.doc_id for r in drop_near_duplicates(odd_documents).collect())
    assert kept == sorted(set(groups.values()))
    assert drop_near_duplicates(no_documents).count() == 0


def test_sketches_give_the_differing_paragraphs(spark, odd_documents):
    draw = random.Random(4)
    rows = []
    for n in range(60):
        lines = [f"line {draw.random()}" for _ in range(draw.choice([0, 1, 5, 40, 300]))]
        rows.append((n, "\n".join(lines), "\n".join([w for w in lines if draw.random() < n / 60] + [f"new {k}" for k in range(n % 4)])))
    frame = spark.createDataFrame(rows, "id int, a string, b string").union(odd_documents.select("doc_id", "text", F.lit("same text")))
    digests = frame.select(paragraph_digests(F.col("a")).alias("a"), paragraph_digests(F.col("b")).alias("b"))
    columns = (F.col("a"), F.col("b"), sketch(F.col("a")), sketch(F.col("b")))
    for row in digests.select("a", "b", differing_digests(*columns).alias("d"), likeness(*columns).alias("l")).collect():
        assert sorted(row.d) == sorted({*row.a} ^ {*row.b})
        assert row.l == 1 - len({*row.a} ^ {*row.b}) / max(1, len(row.a) + len(row.b))
