"""Byte-level BPE vocabularies and the pre-tokens they are defined over.

A vocabulary file is read once, where the job is started, and its text goes to
the executors as a broadcast variable: a few MB, whatever the size of the
corpus.  Each Python worker parses it once, however many tasks it runs.
"""

from __future__ import annotations

import gc
import json
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import SparkSession

# The split rule of byte-level BPE: contractions, then runs of letters, numbers
# or other marks with at most one leading space, then white space.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file, mapped to that byte.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from U+0100 on, in ascending order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(other)}


class ByteVocabulary:
    """What a ``tokenizers`` file of the byte-level BPE kind says.

    ``token_ids`` maps the bytes of an ordinary token to its id,
    ``special_ids`` the text of a special token, ``token_bytes`` every id back
    to its bytes, and ``merges`` a pair of ids to ``(rank, id of the merged
    token)``, the lowest rank first.
    """

    def __init__(self, source: str):
        spec = json.loads(source)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"]:
            raise ValueError("not a byte-level BPE vocabulary without a normalizer")
        as_byte = printable_bytes()
        names = spec["model"]["vocab"]
        self.special_ids = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_ids = {bytes(map(as_byte.__getitem__, name)): i for name, i in names.items() if name not in self.special_ids}
        self.token_bytes = {i: token for token, i in self.token_ids.items()}
        self.token_bytes |= {i: text.encode() for text, i in self.special_ids.items()}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.merges = {(names[a], names[b]): (rank, names[a + b]) for rank, (a, b) in enumerate(pairs)}
        self._find = regex.compile(PRE_TOKEN).findall
        specials = "|".join(regex.escape(s) for s in sorted(self.special_ids, key=len, reverse=True))
        self._special = regex.compile(f"({specials})") if specials else None

    def pre_tokens(self, text: str) -> list[str]:
        """The units that BPE works on; a special token's text is a unit of its own."""
        if self._special is None or not self._special.search(text):
            return self._find(text)
        out: list[str] = []
        for part in self._special.split(text):
            out += [part] if part in self.special_ids else self._find(part)
        return out

    def pre_tokens_of(self, texts: list[str]) -> list[list[str]]:
        """:meth:`pre_tokens` of each text; most lists of texts hold no special token, which one search tells."""
        special = self._special is not None and self._special.search("".join(texts))
        return list(map(self.pre_tokens if special else self._find, texts))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of the tokenizer file ``name`` in ``folder``, by default the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def parsed_on_workers(spark: SparkSession, path: str, parse: Callable[[str], object]) -> Callable[[], object]:
    """A function that gives ``parse(text of the file at path)`` inside tasks.

    The file is broadcast.  A broadcast value lives as long as its Python
    worker, so the parsed object is kept there and serves later tasks too.
    """
    with open(path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast({"source": file.read()})

    def parsed():
        held = shared.value
        if "parsed" not in held:
            held["parsed"] = parse(held["source"])
        return held["parsed"]

    return parsed


def in_portions(texts: pa.Array, chars: int = 3 << 20) -> Iterator[list[str | None]]:
    """The texts of an Arrow batch, some at a time, so that what is made of them meanwhile stays small.

    The many small objects that word tables are made of never refer to each
    other in circles, so Python needn't search them for that meanwhile.
    """
    portion, size = [], 0
    gc.disable()
    try:
        for text in texts:
            portion.append(text.as_py())
            size += len(portion[-1] or "")
            if size > chars:
                yield portion
                portion, size = [], 0
        yield portion
    finally:
        gc.enable()


class ChunkResults:
    """Results of texts, put together from results of their space-separated chunks.

    A pre-token can start at a single space but never reaches across one, so a
    text is the sequence of its chunks, each with its leading space, and a chunk
    that was seen before needs no second look.  ``solve`` maps a list of
    strings to their results.  Where white space follows a space, the run
    belongs together and the text is solved whole.

    At most about ``limit`` chunks are held; then the store starts afresh,
    which costs time and changes no result.
    """

    def __init__(self, solve: Callable[[list[str]], list], limit: int = 300_000):
        self.solve = solve
        self.limit = limit
        self.known: dict[str, object] = {}

    def of(self, texts: list[str]) -> list[list]:
        """For each text, the results of its parts in order."""
        if len(self.known) > self.limit:
            self.known = {}
        known, parts, new = self.known, [t.split(" ") for t in texts], set()
        for chunks in parts:
            new.update(chunks)
        fresh = [c for c in new - known.keys() if c and not c[0].isspace()]
        known.update(dict.fromkeys(new - known.keys()))
        known.update(zip(fresh, self.solve([" " + c for c in fresh]), strict=True))
        firsts = list({chunks[0] for chunks in parts})
        first = dict(zip(firsts, self.solve(firsts), strict=True))
        out = []
        for text, chunks in zip(texts, parts, strict=True):
            got = [first[chunks[0]], *map(known.__getitem__, chunks[1:])]
            out.append(self.solve([text]) if None in got else got)
        return out
