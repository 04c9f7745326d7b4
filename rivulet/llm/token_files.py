"""Training token files: flat unsigned integers with 64-bit document offsets, written and read in parallel.

A data set is a folder of parts.  Part ``n`` holds the documents of one range
of ids in ascending order, as three flat little-endian files:

* ``*.tokens``: the token ids of all its documents in a row, 16-bit if the
  vocabulary fits and 32-bit otherwise;
* ``*.offsets``: 64-bit, where each document starts in the part, and its end;
* ``*.ids``: 64-bit document ids.

``manifest.parquet`` lists the parts with ``base``, the number of tokens in all
parts before it, so a document's place in the whole data set is its part's base
plus its offset.  The files can be memory-mapped without any library.
"""

from __future__ import annotations

import os
import string
import uuid
from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rivulet.llm.vocabulary import in_portions, parsed_on_workers

MANIFEST = "part int, file string, token_bytes int, n_docs bigint, n_tokens bigint"
WORDS_PER_CALL = 500
MARKS = string.punctuation
READ_BYTES = 8 << 20


class WordEncoder:
    """Encodes texts with a ``tokenizers`` tokenizer that drops white space, each distinct word once.

    Such a tokenizer works on every word alone, so a text's ids are those of
    its words in a row.  Words go to the library many at a time; the place of
    each token in that string tells which word it is from.  At most about
    ``limit`` words are held; then the store starts afresh.
    """

    def __init__(self, source: str, limit: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        splitter, normalizer = self.tokenizer.pre_tokenizer, self.tokenizer.normalizer
        self.cuts_marks = splitter is not None and len(splitter.pre_tokenize_str("a.")) == 2
        self.ignores_case = normalizer is not None and normalizer.normalize_str("Aa") == "aa"
        self.limit = limit
        self.known: dict[str, bytes] = {}

    def learn(self, words: list[str]) -> list[bytes]:
        """Token ids of new words, which are held from then on.

        Where the tokenizer takes punctuation at a word's end for itself, or
        ignores case, words that differ in no more are encoded once.
        """
        known, parts, together = self.known, [], "\n".join(words)
        special = [s for s in self.special if s in together]
        for word in words:
            stem = word.rstrip(MARKS) if self.cuts_marks else word
            # Other letters might join with what follows them, or be none to the tokenizer.
            if not stem or stem[-1] > "ÿ" or not stem[-1].isalpha() or (special and any(s in word for s in special)):
                parts.append((word, ""))
            else:
                parts.append((stem.lower() if self.ignores_case and stem.isascii() else stem, word[len(stem) :]))
        self._encode_words(list({p for both in parts for p in both} - known.keys()))
        ids = [known[stem] + known[marks] if marks else known[stem] for stem, marks in parts]
        known.update(zip(words, ids, strict=True))
        return ids

    def _encode_words(self, words: list[str]) -> None:
        size = self.dtype.itemsize
        groups = [words[i : i + WORDS_PER_CALL] for i in range(0, len(words), WORDS_PER_CALL)]
        for group, encoded in zip(groups, self.tokenizer.encode_batch([" ".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(encoded.ids, self.dtype).tobytes()
            places = np.fromiter(chain.from_iterable(encoded.offsets), np.int64, 2 * len(encoded.offsets))[::2]
            starts = np.cumsum([0, *map(len, group)]) + np.arange(len(group) + 1)
            cuts = (np.searchsorted(places, starts) * size).tolist()
            self.known.update(zip(group, [ids[a:b] for a, b in pairwise(cuts)], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as bytes of :attr:`dtype`."""
        if len(self.known) > self.limit:
            self.known = {}
        split = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        occurring = split.flatten().dictionary_encode()
        words = occurring.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, words))
        new = [n for n, found in enumerate(ids) if found is None]
        for n, found in zip(new, self.learn([words[n] for n in new]), strict=True):
            ids[n] = found
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // self.dtype.itemsize
        starts, which = np.cumsum(lengths) - lengths, occurring.indices.to_numpy()
        # Where each occurrence's ids end among those of all texts, and from there where each id comes from.
        ends = np.concatenate([[0], np.cumsum(lengths[which])])
        source = np.arange(ends[-1]) + np.repeat(starts[which] - ends[:-1], lengths[which])
        data = np.frombuffer(b"".join(ids), self.dtype)[source].tobytes()
        cuts = (ends[split.offsets.to_numpy()] * self.dtype.itemsize).tolist()
        return [data[a:b] for a, b in pairwise(cuts)]


def write_token_files(documents: DataFrame, out_dir: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> str:
    """Tokenize ``text_col`` and write the documents in ascending ``id_col`` order below ``out_dir``; returns ``out_dir``.

    ``out_dir`` is a new folder that all executors reach.  Each document gets
    ``end_id`` as its last token, so null and empty texts have one token.
    Documents without an id come first, with id -1.  Of equal ids, each row is
    a document.  A task that runs twice writes new files; the manifest names
    those of the run that counted.
    """
    spark = documents.sparkSession
    encoder = parsed_on_workers(spark, tokenizer_path, WordEncoder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, dtype = encoder().encode, encoder().dtype
        end = np.array([end_id], dtype).tobytes()
        part, name = TaskContext.get().partitionId(), uuid.uuid4().hex[:12]
        store, folder = fs.FileSystem.from_uri(out_dir)
        store.create_dir(folder, recursive=True)
        path, at, n_docs = f"{folder}/part-{part:05d}-{name}", 0, 0
        with store.open_output_stream(f"{path}.tokens") as tokens, store.open_output_stream(f"{path}.offsets") as offsets, store.open_output_stream(f"{path}.ids") as ids:
            for batch in batches:
                ids.write(batch.column(0).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                for encoded in ([e + end for e in encode(portion)] for portion in in_portions(batch.column(1))):
                    tokens.write(b"".join(encoded))
                    starts = at + np.cumsum([0, *map(len, encoded)]) // dtype.itemsize
                    offsets.write(starts[:-1].astype("<i8").tobytes())
                    at, n_docs = int(starts[-1]), n_docs + len(encoded)
            offsets.write(np.array([at], "<i8").tobytes())
        summary = [pa.array([part], pa.int32()), pa.array([path.rsplit("/", 1)[1]]), pa.array([dtype.itemsize], pa.int32()), pa.array([n_docs]), pa.array([at])]
        yield pa.RecordBatch.from_arrays(summary, ["part", "file", "token_bytes", "n_docs", "n_tokens"])

    texts = documents.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(-1)).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # One row per part comes back: its size follows the number of tasks, not of documents.
    parts = sorted(texts.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(write, MANIFEST).collect())
    bases = accumulate((p.n_tokens for p in parts), initial=0)
    manifest = [(*p, base) for p, base in zip(parts, bases, strict=False)]
    spark.createDataFrame(manifest, f"{MANIFEST}, base bigint").coalesce(1).write.parquet(f"{out_dir}/manifest.parquet")
    return out_dir


def read_token_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every document of a folder that :func:`write_token_files` wrote.

    Columns: ``doc_id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit integers).
    """
    manifest = spark.read.parquet(f"{out_dir}/manifest.parquet")

    def mapped(name: str, dtype: str) -> np.ndarray:
        store, path = fs.FileSystem.from_uri(f"{out_dir}/{name}")
        if store.get_file_info(path).size == 0:
            return np.empty(0, dtype)
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(path, dtype, mode="r")
        with store.open_input_file(path) as file:
            return np.frombuffer(file.read_buffer(), dtype)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            tokens = mapped(f"{part['file']}.tokens", f"<u{part['token_bytes']}")
            offsets, ids = mapped(f"{part['file']}.offsets", "<i8"), mapped(f"{part['file']}.ids", "<i8")
            first = 0
            while first < len(ids):
                # As many documents as fit READ_BYTES, one at least.
                end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + READ_BYTES // 4, "right")) - 1)
                own = offsets[first : end + 1]
                data = np.ascontiguousarray(tokens[own[0] : own[-1]], "<u4")
                ends = pa.array(((own - own[0]) * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[first:end]),
                        pa.array(part["base"] + own[:-1]),
                        pa.array(np.diff(own)),
                        pa.Array.from_buffers(pa.binary(), end - first, [None, ends.buffers()[1], pa.py_buffer(data)]),
                    ],
                    ["doc_id", "start", "n_tokens", "token_ids"],
                )
                first = end

    parts = manifest.repartitionByRange(max(1, manifest.count()), "part")
    return parts.mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary")
