"""Byte-level BPE encoding by a depth-first walk over a trie of distinct words, and decoding.

The BPE encoding of a string, cut after its last token, is the encoding of the
shorter string.  The last token of every prefix therefore says everything: the
encoding is read off backwards, token by token.  Words with a common beginning
share those prefixes, so the distinct words of a batch are put in a trie and
each node's last token is found once, from the last tokens of the nodes above.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.vocabulary import ByteVocabulary, ChunkResults, in_portions, parsed_on_workers

NEVER = 1 << 60
PAIRS_HELD = 500_000
WORDS_HELD = 150_000
ROWS_DECODED = 500


class TrieEncoder:
    """Encodes words with the vocabulary's merges; ``encode`` takes many at once."""

    def __init__(self, vocabulary: ByteVocabulary):
        self.vocabulary = vocabulary
        self.longest = max(map(len, vocabulary.token_ids))
        self.sizes = {token: len(text) for token, text in vocabulary.token_bytes.items()}
        self.made_from = {}
        for pair, (rank, token) in vocabulary.merges.items():
            self.made_from.setdefault(token, (*pair, rank))
        self._edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        # Pairs that were looked at, left << 32 | right; the table starts afresh when it is full.
        self._apart: dict[int, bool] = {}
        self._known: dict[str, bytes] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stood at one end of ``token`` while it was merged, with the rank that ended each.

        ``side`` is 0 for the left end and 1 for the right one.
        """
        if (token, side) not in self._edges:
            out, at, until = [], token, NEVER
            while True:
                out.append((at, until))
                if at not in self.made_from:
                    break
                until = self.made_from[at][2]
                at = self.made_from[at][side]
            self._edges[token, side] = out
        return self._edges[token, side]

    def apart(self, left: int, right: int) -> bool:
        """Whether two tokens in a row stay two tokens.

        They don't if, at some time, what stands left and right of the border
        has a merge that comes first.  Of equal merges, the leftmost does.
        """
        merges = self.vocabulary.merges
        apart = self._apart[left << 32 | right] = not any(
            (pair := merges.get((a, b))) and pair[0] < until_a and pair[0] <= until_b for a, until_a in self.edge(left, 1) for b, until_b in self.edge(right, 0)
        )
        return apart

    def encode(self, words: set[str]) -> dict[str, bytes]:
        """Little-endian 32-bit token ids of each word.

        The sorted words are the trie's paths in depth-first order: each one
        leaves the path before it where the two begin to differ, and ``last``
        holds the state of every node on the current path, the root first.
        """
        token_id, sizes, longest = self.vocabulary.token_ids.get, self.sizes, self.longest
        if len(self._apart) > PAIRS_HELD:
            self._apart.clear()
        known_apart = self._apart.get
        out, last, before = {}, [-1], b""
        for word, text in sorted((w.encode(), w) for w in words):
            depth, most = 0, min(len(word), len(before))
            while depth < most and word[depth] == before[depth]:
                depth += 1
            del last[depth + 1 :]
            for end in range(depth + 1, len(word) + 1):
                for start in range(end - 1, end - longest - 1 if end > longest else -1, -1):
                    token = token_id(word[start:end])
                    if token is None:
                        continue
                    if not start or ((fits := known_apart(last[start] << 32 | token)) is None and self.apart(last[start], token)) or fits:
                        last.append(token)
                        break
            ids, at = [], len(word)
            while at:
                token = last[at]
                ids.append(token)
                at -= sizes[token]
            ids.reverse()
            out[text] = pack(f"<{len(ids)}I", *ids)
            before = word
        return out

    def encode_parts(self, parts: list[str]) -> list[bytes]:
        """Token ids of each string, which may hold any number of pre-tokens."""
        split = self.vocabulary.pre_tokens_of(parts)
        special = self.vocabulary.special_ids
        if len(self._known) > WORDS_HELD:
            self._known = {}
        ids = self._known
        ids.update((text, token.to_bytes(4, "little")) for text, token in special.items())
        ids.update(self.encode(set(chain.from_iterable(split)) - ids.keys()))
        return [ids[words[0]] if len(words) == 1 else b"".join([ids[w] for w in words]) for words in split]


def bpe_encode(spark: SparkSession, text: Column, vocabulary_path: str) -> Column:
    """Token ids of ``text`` as binary: little-endian unsigned 32-bit integers in a row.

    Gives what the ``tokenizers`` library gives for the same file without
    added special tokens.  A special token's own text inside ``text`` becomes
    that token.  Null and empty texts have no ids (an empty binary).
    """
    chunks = parsed_on_workers(spark, vocabulary_path, lambda source: ChunkResults(TrieEncoder(ByteVocabulary(source)).encode_parts))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for portion in in_portions(texts):
                yield pa.array((b"".join(ids) for ids in chunks().of(portion)), pa.binary(), size=len(portion))

    return encode(F.coalesce(text, F.lit("")))


def bpe_decode(spark: SparkSession, ids: Column, vocabulary_path: str) -> Column:
    """The text of token ids as :func:`bpe_encode` writes them; special tokens give their own text.

    Bytes that are not valid UTF-8 become U+FFFD, and null ids give null.
    """
    token_bytes = parsed_on_workers(spark, vocabulary_path, lambda source: ByteVocabulary(source).token_bytes)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        as_bytes = token_bytes().__getitem__
        for rows in (batch.slice(n, ROWS_DECODED) for batch in batches for n in range(0, len(batch), ROWS_DECODED)):
            texts = (b"".join(map(as_bytes, np.frombuffer(r.as_buffer(), "<u4").tolist())) if r.is_valid else None for r in rows)
            yield pa.array((None if t is None else t.decode("utf-8", "replace") for t in texts), pa.string(), size=len(rows))

    return decode(ids)
