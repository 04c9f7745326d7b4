"""Token counts without encoding: all pre-tokens of a batch are merged at once in ragged arrays.

The symbols of every distinct word lie in one array, word after word.  In each
step every word applies its own lowest-ranked pair, wherever it occurs, and the
words that have no pair left are done: their symbols are their tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.vocabulary import ByteVocabulary, ChunkResults, in_portions, parsed_on_workers

NO_PAIR = np.int32(2**31 - 1)
# Symbols merged together at most: small enough for the arrays to stay in a processor's cache.
SYMBOLS_PER_STEP = 400_000


class SymbolCounter:
    """Counts what is left of words after all merges of a vocabulary."""

    def __init__(self, vocabulary: ByteVocabulary):
        self.vocabulary = vocabulary
        keys = np.array([(a << 32) | b for a, b in vocabulary.merges], np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.rank = np.array([rank for rank, _ in vocabulary.merges.values()], np.int32)[order]
        self.merged = np.array([token for _, token in vocabulary.merges.values()], np.int64)
        self.byte_ids = np.array([vocabulary.token_ids[bytes([b])] for b in range(256)], np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair's merge, :data:`NO_PAIR` where there is none."""
        wanted = (left << 32) | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.rank[at], NO_PAIR)

    def count(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each word; an empty word has none."""
        lengths = np.array([len(w) for w in words], np.int64)
        out = np.zeros(len(words), np.int64)
        groups = np.cumsum(lengths) // SYMBOLS_PER_STEP
        edges = [0, *(np.flatnonzero(np.diff(groups)) + 1), len(words)]
        for first, end in zip(edges, edges[1:], strict=False):
            out[first:end] = self._merge(words[first:end], lengths[first:end])
        return out

    def _merge(self, words: list[bytes], lengths: np.ndarray) -> np.ndarray:
        left = lengths.copy()
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        # rank[i] belongs to the pair of symbols i and i + 1; a word's last symbol starts no pair.
        rank = np.full(len(symbols), NO_PAIR)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inside] = self.ranks(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            best = np.minimum.reduceat(rank, starts)
            spans = np.diff(np.r_[starts, len(symbols)])
            lowest = np.repeat(best, spans)
            hit = np.flatnonzero((rank == lowest) & (lowest != NO_PAIR))
            if not len(hit):
                break
            # In a run such as "aaa" every pair is the same one: take every second, from the left.
            run = np.flatnonzero(np.r_[True, np.diff(hit) != 1])
            hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(np.r_[run, len(hit)]))) % 2 == 0]
            symbols[hit] = self.merged[rank[hit]]
            keep = lowest != NO_PAIR
            keep[hit + 1] = False
            left -= np.bincount(owner[hit], minlength=len(left))
            changed = np.zeros(len(symbols), bool)
            changed[hit] = True
            changed[np.maximum(hit - 1, 0)] = True
            # The symbol before a merged pair may itself be one that was just merged away.
            changed[np.maximum(hit - 2, 0)] = True
            symbols, owner, rank, changed = symbols[keep], owner[keep], rank[keep], changed[keep]
            at = np.flatnonzero(changed)
            last = (at + 1 == len(symbols)) | (owner[np.minimum(at + 1, len(symbols) - 1)] != owner[at])
            rank[at[last]] = NO_PAIR
            at = at[~last]
            rank[at] = self.ranks(symbols[at], symbols[at + 1])
        return left

    def count_parts(self, parts: list[str]) -> list[int]:
        """Number of tokens of each string, which may hold any number of pre-tokens."""
        split = [self.vocabulary.pre_tokens(p) for p in parts]
        words = list(set(chain.from_iterable(split)) - self.vocabulary.special_ids.keys())
        counts = dict(zip(words, self.count([w.encode() for w in words]).tolist(), strict=True))
        counts |= dict.fromkeys(self.vocabulary.special_ids, 1)
        return [counts[words[0]] if len(words) == 1 else sum([counts[w] for w in words]) for words in split]


def count_tokens(spark: SparkSession, text: Column, vocabulary_path: str) -> Column:
    """Number of tokens of ``text`` under a byte-level BPE vocabulary (a ``tokenizers`` file).

    No tokens are added; a special token's own text counts as one token.  Null
    and empty texts have 0 tokens.
    """
    chunks = parsed_on_workers(spark, vocabulary_path, lambda source: ChunkResults(SymbolCounter(ByteVocabulary(source)).count_parts))

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for portion in in_portions(texts):
                yield pa.array([sum(counts) for counts in chunks().of(portion)], pa.int64())

    return count(F.coalesce(text, F.lit("")))
