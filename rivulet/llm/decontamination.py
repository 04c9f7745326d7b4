"""Benchmark decontamination: find and cut passages of test items in training documents.

All normalised test items are held in one generalised suffix automaton over
words.  A document's words are streamed through it; the length of the longest
match at each word tells whether a whole window of an item ends there.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.automata import SuffixAutomaton
from rivulet.session import written

# Words are runs of ASCII digits, ASCII letters and all characters beyond ASCII.
WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b for b in range(256))
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).translate(LOWER)
# Words of test items that one automaton holds; larger item tables are searched in several blocks.
WORDS_PER_BLOCK = 1_000_000
FOUND = "n_words bigint, spans array<struct<first: int, last: int>>, items array<string>, cleaned string"


def normalized_words(text: str | None) -> list[bytes]:
    """Words of a text with A-Z in lower case, as UTF-8."""
    return (text or "").encode().translate(WORD_BYTES).split()


class ItemIndex:
    """Windows of test items: ``window`` words in a row, or the whole of a shorter item."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.word_ids = {w: n for n, w in enumerate(dict.fromkeys(w for _, words in items for w in words))}
        sequences = [(item, [self.word_ids[w] for w in words]) for item, words in items if words]
        self.automaton = SuffixAutomaton(words for _, words in sequences)
        self.longest = window
        self.shortest = min((min(window, len(words)) for _, words in sequences), default=window)
        # For each state, the windows that lead to it: their length and the items that hold them.
        self.windows: dict[int, dict[int, set[str]]] = {}
        for item, words in sequences:
            size, state, matched = min(window, len(words)), 0, 0
            for word in words:
                state, matched = self._step(state, matched, word, size)
                if matched >= size:
                    self.windows.setdefault(state, {}).setdefault(size, set()).update([item] if item is not None else [])

    def _step(self, state: int, matched: int, word: int, size: int) -> tuple[int, int]:
        """Follow ``word``, then forget words too far back for a window of ``size``, so that no match grows with the text."""
        state, matched = self.automaton.step(state, matched, word)
        link, length = self.automaton.link, self.automaton.length
        while length[link[state]] >= size:
            state = link[state]
            matched = length[state]
        return state, matched

    def search(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Spans of word positions inside windows, merged and in order, and the items found."""
        ids = list(map(self.word_ids.get, words))
        spans, items, start = [], set(), 0
        if len(ids) < self.shortest or ids.count(None) == len(ids):
            return spans, items
        # A window can only lie in a stretch of words that all occur in items.
        for end in [*(n for n, w in enumerate(ids) if w is None), len(ids)]:
            if end - start >= self.shortest:
                self._search_run(ids, start, end, spans, items)
            start = end + 1
        return spans, items

    def _search_run(self, ids: list[int], start: int, end: int, spans: list[list[int]], items: set[str]) -> None:
        automaton, state, matched = self.automaton, 0, 0
        for at in range(start, end):
            state, matched = self._step(state, matched, ids[at], self.longest)
            suffix, size = state, matched
            first = at + 1
            while suffix > 0 and size >= self.shortest:
                for window, found in self.windows.get(suffix, {}).items():
                    if window <= size:
                        items |= found
                        first = min(first, at - window + 1)
                suffix = automaton.link[suffix]
                size = automaton.length[suffix]
            if first <= at:
                while spans and spans[-1][1] >= first - 1:
                    first = min(first, spans.pop()[0])
                spans.append([first, at])

    def clean(self, text: str) -> str:
        """``text`` without the found passages, however often they join to new ones."""
        while spans := self.search(normalized_words(text))[0]:
            places = [m.span() for m in WORD.finditer(text)]
            kept, at = [], 0
            for first, last in spans:
                kept.append(text[at : places[first][0]])
                at = places[last][1]
            text = "".join([*kept, text[at:]])
        return text


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """Test items with their words, in blocks of about :data:`WORDS_PER_BLOCK` words."""
    block, size = [], 0
    for item, text in items.select(F.col(id_col).cast("string"), F.col(text_col)).toLocalIterator():
        words = normalized_words(text)
        block.append((item, words))
        size += len(words)
        if size >= WORDS_PER_BLOCK:
            yield block
            block, size = [], 0
    if block or not size:
        yield block


def _search_block(spark: SparkSession, text: Column, left: Column, block: list, window: int) -> Column:
    """Search ``text`` for a block's items and cut their passages from ``left``, what other blocks left of it."""
    shared = spark.sparkContext.broadcast({"items": block})

    @F.arrow_udf(FOUND)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        held = shared.value
        if "index" not in held:
            held["index"] = ItemIndex(held["items"], window)
        index = held["index"]
        names = ["n_words", "spans", "items", "cleaned"]
        types = [pa.int64(), pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])), pa.list_(pa.string()), pa.string()]
        for texts, rests in batches:
            rows = []
            for whole, rest in zip(texts, rests, strict=True):
                words = normalized_words(whole.as_py())
                spans, items = index.search(words)
                cleaned = index.clean(rest.as_py()) if spans else None
                rows.append((len(words), [{"first": a, "last": b} for a, b in spans], sorted(items), cleaned))
            yield pa.StructArray.from_arrays([pa.array([r[n] for r in rows], kind) for n, kind in enumerate(types)], names)

    # Otherwise a filter on the result would have Spark work it out twice.
    return search.asNondeterministic()(text, left)


def find_contamination(
    documents: DataFrame, items: DataFrame, name: str = "contamination", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text", window: int = 10
) -> DataFrame:
    """Add ``name``: what each document shares with the test items.

    A struct of ``n_words``, ``n_hit`` (words inside an occurrence of any
    window), ``items`` (ids of the items found, sorted as strings) and
    ``cleaned``, the text without those passages, or null if there are none.
    Case and everything but letters and digits are ignored.  Null and empty
    texts have no words, an item without words is never found, and an item
    without an id counts as a hit but isn't named.  If the items fill several
    blocks, the documents are written once for each further one.
    """
    spark, text = documents.sparkSession, F.col(text_col)
    out, cleaned, held = documents, text, []
    for n, block in enumerate(item_blocks(items, item_id_col, item_text_col)):
        if n:
            # Each block is searched in tasks of its own, so that no worker holds the indexes of two.
            out = written(out, "contamination")
        held.append(f"_rv_block_{n}")
        out = out.withColumn(held[-1], _search_block(spark, text, cleaned, block, window))
        cleaned = F.coalesce(F.col(f"{held[-1]}.cleaned"), cleaned)
    spans = F.flatten(F.array(*[F.col(f"{h}.spans") for h in held]))
    positions = F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["last"])))
    found = F.struct(
        F.col(f"{held[0]}.n_words").alias("n_words"),
        F.size(F.array_distinct(positions)).cast("bigint").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(f"{h}.items") for h in held])))).alias("items"),
        F.when(F.size(spans) > 0, cleaned).alias("cleaned"),
    )
    return out.withColumn(name, found).drop(*held)


def decontaminate(documents: DataFrame, items: DataFrame, text_col: str = "text", window: int = 10, max_share: float = 0.5) -> DataFrame:
    """Documents without the passages that they share with test items.

    A document of which more than ``max_share`` of the words are such passages
    goes altogether.  Documents without a match stay as they are, null and
    empty ones included.
    """
    found = find_contamination(documents, items, "_rv_found", text_col, window=window)
    share = F.col("_rv_found.n_hit") / F.greatest(F.col("_rv_found.n_words"), F.lit(1))
    return found.where(share <= max_share).withColumn(text_col, F.coalesce("_rv_found.cleaned", text_col)).drop("_rv_found")
