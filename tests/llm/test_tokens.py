"""BPE encoding, token counts and token files against the tokenizers library."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm.bpe import TrieEncoder, bpe_decode, bpe_encode
from rivulet.llm.token_counts import SymbolCounter, count_tokens
from rivulet.llm.token_files import WordEncoder, read_token_files, write_token_files
from rivulet.llm.vocabulary import ByteVocabulary, ChunkResults

PIECES = [" ", "  ", "\n", " \n", "\t", "a", "aa", "b", "the", "ing", "er", "<|endoftext|>", ".", "...", "\x1c", "\x85", "é", "漢", "1", "12", "½", "'s", "'ll", "😀", "=="]


def random_texts(n=4000):
    draw = random.Random(5)
    return ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, 14))) for _ in range(n)] + ["a" * k for k in range(60)]


def expected(path, texts):
    return [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_trie_and_array_merging_agree_with_the_library(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    texts, vocabulary = random_texts(), ByteVocabulary(open(path).read())
    ids = expected(path, texts)
    encoded = ChunkResults(TrieEncoder(vocabulary).encode_parts, limit=50)
    assert [np.frombuffer(b"".join(e), "<u4").tolist() for t in texts for e in encoded.of([t])] == ids
    assert [sum(c) for c in ChunkResults(SymbolCounter(vocabulary).count_parts).of(texts)] == [len(i) for i in ids]


def test_word_encoder_agrees_with_the_library(tokenizers_dir):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    texts = random_texts()
    assert [np.frombuffer(e, "<u2").tolist() for e in WordEncoder(open(path).read()).encode(texts)] == expected(path, texts)


def test_round_trip_and_counts_of_odd_documents(spark, odd_documents, no_documents, tokenizers_dir):
    path = os.path.join(tokenizers_dir, "byte_bpe_50k.json")
    encoded = odd_documents.withColumn("ids", bpe_encode(spark, F.col("text"), path)).withColumn("n", count_tokens(spark, F.col("text"), path))
    rows = encoded.withColumn("back", bpe_decode(spark, F.col("ids"), path)).collect()
    for row, ids in zip(rows, expected(path, [r.text for r in rows]), strict=True):
        assert (np.frombuffer(row.ids, "<u4").tolist(), row.n, row.back) == (ids, len(ids), row.text or "")
    assert no_documents.select(bpe_encode(spark, F.col("text"), path)).count() == 0


def test_token_files_keep_every_document_in_order(spark, odd_documents, no_documents, tokenizers_dir, scratch):
    path = os.path.join(tokenizers_dir, "word_bpe_49k.json")
    folder = write_token_files(odd_documents.repartition(5), f"file://{scratch}/tokens", path, end_id=1)
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    source = sorted(odd_documents.collect(), key=lambda r: r.doc_id)
    start = 0
    for row, document, ids in zip(rows, source, expected(path, [d.text for d in source]), strict=True):
        assert (row.doc_id, row.start, row.n_tokens, np.frombuffer(row.token_ids, "<u4").tolist()) == (document.doc_id, start, len(ids) + 1, [*ids, 1])
        start += row.n_tokens
    assert read_token_files(spark, write_token_files(no_documents, f"{scratch}/none", path, end_id=1)).count() == 0
