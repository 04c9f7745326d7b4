"""Language identification by cross-parsing: which language's own text needs the fewest pieces to spell a document.

For each language a suffix automaton holds a sample of labelled text.  A
document is parsed into phrases, each the longest match from where the last one
ended, across as many words as it lasts.  Text in the sample's language is
covered by few long phrases, other text by many short ones.  Phrases are
weighed by the bits it takes to point to one of their places in the sample, so
that a word which one language uses often isn't mistaken for another's rare one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.llm.automata import SuffixAutomaton
from rivulet.llm.vocabulary import in_portions

UNDETERMINED = "und"
NOT_LETTERS = regex.compile(r"\P{L}+")
# Blocks are parsed side by side, so a phrase also ends where a block does.
BLOCK_BYTES = 512
HASH_GROUPS = 64


def letters_only(text: str | None) -> bytes:
    """Words in lower case as UTF-8, with a space before, between and after them; empty if there are none."""
    words = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    return f" {words} ".encode() if words else b""


def sample_by_language(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", documents_per_language: int = 40) -> dict[str, list[str]]:
    """Training texts per language: a bounded sample of the labelled rows.

    At most ``documents_per_language`` different whole texts of each language,
    chosen by their hash, so that copies don't crowd out other texts.  Rows
    without text or label are left out.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("text IS NOT NULL AND lang IS NOT NULL").withColumn("hash", F.xxhash64("text"))
    picked = rows.select("lang", "hash").distinct()
    # First within groups of hashes, so that no task ranks a whole language.
    for keys in (["lang", F.pmod("hash", F.lit(HASH_GROUPS))], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("hash"))
        picked = picked.withColumn("place", place).where(F.col("place") <= documents_per_language).drop("place")
    # As few rows as the sample has, so the texts needn't be shuffled to meet them.
    texts = rows.join(F.broadcast(picked), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("text").alias("text"))
    samples: dict[str, list[str]] = {}
    for row in texts.orderBy("lang", "hash").collect():
        samples.setdefault(row["lang"], []).append(row["text"])
    return samples


class CrossParser:
    """Phrase counts of texts against every language's sample, many blocks of text at a time."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        own = [[letters_only(t) for t in samples[language]] for language in self.languages]
        # Symbol 0 fills up blocks, and 1 stands for all bytes that no sample holds.
        used = sorted(set(b"".join(b"".join(texts) for texts in own)))
        self.symbols = np.ones(256, np.uint8)
        self.symbols[0] = 0
        self.symbols[used] = np.arange(2, len(used) + 2)
        self.width = len(used) + 2
        self.tables, self.bits = [], []
        for texts in own:
            sequences = [self.symbols[np.frombuffer(t, np.uint8)].tolist() for t in texts]
            automaton = SuffixAutomaton(sequences)
            self.tables.append(self._table(automaton))
            self.bits.append(self._bits(automaton, sequences))

    def _table(self, automaton: SuffixAutomaton) -> np.ndarray:
        """Where each state's row continues for each symbol; inverted (negative) if a new phrase starts there."""
        width, states = self.width, len(automaton.next)
        start = np.full(width, ~0, np.int32)
        for symbol, to in automaton.next[0].items():
            start[symbol] = ~(to * width)
        table = np.tile(start, (states, 1))
        for state in range(1, states):
            for symbol, to in automaton.next[state].items():
                table[state, symbol] = to * width
        table[:, 0] = np.arange(states) * width
        return table.ravel()

    @staticmethod
    def _bits(automaton: SuffixAutomaton, sequences: list[list[int]]) -> np.ndarray:
        """For each state, what it costs to point to one of the places of its strings; unknown bytes count as one place."""
        places = np.zeros(len(automaton.next), np.int64)
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = automaton.next[state][symbol]
                places[state] += 1
        total = places.sum()
        for state in np.argsort(automaton.length)[:0:-1].tolist():
            places[automaton.link[state]] += places[state]
        places[0] = 1
        return np.log2((total + 2) / places)

    def phrases(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each text, as :func:`letters_only` gives it, the number of phrases in each language, and their bits."""
        sizes = np.array([-(-len(t) // BLOCK_BYTES) for t in texts], np.int64)
        filled = b"".join([t.ljust(n * BLOCK_BYTES, b"\0") for t, n in zip(texts, sizes.tolist(), strict=True)])
        blocks = self.symbols[np.frombuffer(filled, np.uint8).reshape(-1, BLOCK_BYTES).T]
        counts, costs = np.zeros((2, len(self.languages), blocks.shape[1] + 1))
        for table, bits, count, cost in zip(self.tables, self.bits, counts, costs, strict=True):
            state, started = np.zeros(blocks.shape[1], np.int64), np.zeros(blocks.shape[1], np.int64)
            # The first phrase of a block ends none.
            spent = np.full(blocks.shape[1], -bits[0])
            for symbols in blocks:
                to = table[state + symbols]
                new = np.flatnonzero(to < 0)
                spent[new] += bits[state[new] // self.width]
                started[new] += 1
                to[new] = ~to[new]
                state = to.astype(np.int64)
            count[1:], cost[1:] = started.cumsum(), (spent + bits[state // self.width]).cumsum()
        ends = np.concatenate([[0], sizes.cumsum()])
        return np.diff(counts[:, ends], axis=1).T, np.diff(costs[:, ends], axis=1).T

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text."""
        if not self.languages or not texts:
            return [(UNDETERMINED, 0.0)] * len(texts)
        words = list(map(letters_only, texts))
        cost = self.phrases(words)[1]
        best, lowest = cost.argmin(1), cost.min(1)
        cost[np.arange(len(cost)), best] = np.inf
        score = 1 - lowest / np.maximum(cost.min(1), 1)
        return [(self.languages[b], s) if w else (UNDETERMINED, 0.0) for w, b, s in zip(words, best.tolist(), score.tolist(), strict=True)]


def identify_language(spark: SparkSession, text: Column, samples: dict[str, list[str]]) -> Column:
    """Struct of ``lang`` and ``score`` for the whole ``text``.

    ``samples`` holds training texts by language, as :func:`sample_by_language`
    gives them.  ``score`` runs from 0 (two languages fit equally) to 1 and is
    the share by which the best language needs less than the next.  Null
    texts and texts without a letter are ``und`` with score 0.  Equal costs go
    to the language whose name sorts first.
    """
    shared = spark.sparkContext.broadcast({"samples": samples})

    @F.arrow_udf("lang string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        held = shared.value
        if "parser" not in held:
            held["parser"] = CrossParser(held["samples"])
        for found in (held["parser"].predict(portion) for texts in batches for portion in in_portions(texts)):
            lang, score = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.StructArray.from_arrays([lang, score], ["lang", "score"])

    # Otherwise a filter on the result would have Spark work it out twice.
    return identify.asNondeterministic()(text)
