"""Near-duplicate documents by SimHash, with vantage-point trees to find close fingerprints.

Distinct fingerprints are dealt out by their distance from vantage points: each
point parts them at a radius into a near and a far half.  Two fingerprints at
most ``r`` apart differ by at most ``r`` in their distance from any point, so
one that lies within ``r`` of a border is also compared with the other side,
and no other half needs a look.  The first levels of the tree give shards for
Spark's tasks, the deeper ones are grown inside each task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components, spanning_links
from rivulet.session import written

LOWER = bytes(b | 0x20 if 0x41 <= b <= 0x5A else b for b in range(256))
HASHES_AT_ONCE = 1 << 17
# Fingerprints that belong to one shard, about; more fingerprints make more shards.
SHARD_SIZE = 20_000
# Fingerprints from which vantage points and radii of the shards are chosen; any choice gives the same links.
SAMPLE_SIZE = 2_000
LEAF_SIZE = 200
PAIRS_AT_ONCE = 1 << 20


def simhash_of(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash, as a signed integer: a bit is set if it is in over half of the shingles' XXH64 hashes (seed 42)."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    shifted = [words[n:] for n in range(min(shingle_words, len(words)))]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(s), 42) for s in zip(*shifted, strict=False)], "<u8")
    set_bits = np.zeros(64, np.int64)
    for first in range(0, len(hashes), HASHES_AT_ONCE):
        part = hashes[first : first + HASHES_AT_ONCE]
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of the whole ``text`` as a signed 64-bit integer.

    A-Z count as lower case and ASCII white space parts words.  A text of fewer
    words than a shingle is one shingle; null and empty texts give 0.
    """

    @F.arrow_udf("bigint")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([simhash_of(t.as_py(), shingle_words) for t in texts], pa.int64())

    return fingerprint(text)


def distances(fingerprints: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.bitwise_count(fingerprints ^ point).astype(np.int16)


def choose_point(fingerprints: np.ndarray) -> tuple[np.uint64, int]:
    """The vantage point whose distances spread most among a few candidates, and their median."""
    step = max(1, len(fingerprints) // 16)
    some = fingerprints[:: max(1, len(fingerprints) // 500)]
    found = [(distances(some, p).std(), p) for p in fingerprints[::step][:16]]
    point = max(found)[1]
    return point, int(np.median(distances(fingerprints, point)))


class ShardTree:
    """The upper levels of the tree; its leaves are numbered shards."""

    def __init__(self, sample: np.ndarray, levels: int):
        # Each node's children are at 2n + 1 (near) and 2n + 2 (far); None where nothing is left to part.
        self.points: list[tuple[np.uint64, int] | None] = []
        parts = [sample]
        for _ in range(levels):
            following = []
            for part in parts:
                self.points.append(choose_point(part) if len(part) > 1 else None)
                near = distances(part, self.points[-1][0]) <= self.points[-1][1] if self.points[-1] else np.ones(len(part), bool)
                following += [part[near], part[~near]]
            parts = following

    def shards(self, fingerprints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """For each fingerprint, the shards with what lies within ``radius``: places in ``fingerprints`` and shards.

        A shard before a fingerprint's own is left out: the pair is found there
        from the other side.  The own shard comes with a negative number, -1 - n.
        """
        places, node, own = np.arange(len(fingerprints)), np.zeros(len(fingerprints), np.int64), np.ones(len(fingerprints), bool)
        while len(node) and node.min() < len(self.points):
            to = []
            for n in np.unique(node):
                here = node == n
                p, o = places[here], own[here]
                if self.points[n] is None:
                    to.append((p, np.full(len(p), 2 * n + 1), o))
                    continue
                point, middle = self.points[n]
                d = distances(fingerprints[p], point)
                near, far = d <= middle + radius, d > middle - radius
                to += [(p[near], np.full(near.sum(), 2 * n + 1), o[near] & (d[near] <= middle)), (p[far], np.full(far.sum(), 2 * n + 2), o[far] & (d[far] > middle))]
            places, node, own = (np.concatenate(x) for x in zip(*to, strict=True))
        home = np.zeros(len(fingerprints), np.int64)
        home[places[own]] = node[own]
        keep = own | (node > home[places])
        return places[keep], np.where(own, -1 - node, node)[keep]


def close_links(members: np.ndarray, others: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join every member to all of ``others`` within ``radius``, as few as are needed for that.

    Grows the rest of the tree over ``members`` and looks ``others`` up in it.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []
    waiting, tasks = 0, [(members, others)]
    while tasks:
        here, asked = tasks.pop()
        if not len(here) or not len(asked):
            continue
        if len(here) > LEAF_SIZE:
            point, middle = choose_point(here)
            d, q = distances(here, point), distances(asked, point)
            if (d > middle).any():
                tasks += [(here[d <= middle], asked[q <= middle + radius]), (here[d > middle], asked[q > middle - radius])]
                continue
            if (d < middle).any():
                tasks += [(here[d < middle], asked[q < middle + radius]), (here[d == middle], asked[abs(q - middle) <= radius])]
                continue
        rows = max(1, PAIRS_AT_ONCE // len(here))
        for first in range(0, len(asked), rows):
            part = asked[first : first + rows]
            a, b = np.nonzero(np.bitwise_count(part[:, None] ^ here[None, :]) <= radius)
            apart = part[a] != here[b]
            found.append((part[a][apart], here[b][apart]))
            waiting += len(found[-1][0])
            if waiting > PAIRS_AT_ONCE:
                found = [spanning_links(*map(np.concatenate, zip(*found, strict=True)))]
                waiting = 0
    return spanning_links(*map(np.concatenate, zip(*found, strict=True))) if found else (members[:0], members[:0])


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that join all pairs at most ``max_bits`` apart.

    ``fingerprints`` has one column of distinct 64-bit integers.  Pairs that
    other links already join are left out, so a group of close fingerprints
    gives about as many links as it has members.
    """
    column = fingerprints.columns[0]
    levels = max(0, int(np.ceil(np.log2(max(1, fingerprints.count() / SHARD_SIZE)))))
    sample = fingerprints.orderBy(F.xxhash64(column), column).limit(SAMPLE_SIZE).collect()
    tree = ShardTree(np.array([row[0] for row in sample], np.int64).view(np.uint64), levels)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            places, shards = tree.shards(own, max_bits)
            home = shards < 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.where(home, -1 - shards, shards)), pa.array(own[places].view(np.int64)), pa.array(home)], ["shard", "fingerprint", "home"]
            )

    def link(shard: pa.Table) -> pa.Table:
        values = shard["fingerprint"].to_numpy().view(np.uint64)
        a, b = close_links(values[shard["home"].to_numpy()], values, max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    dealt = fingerprints.mapInArrow(deal, "shard bigint, fingerprint bigint, home boolean")
    return dealt.groupBy("shard").applyInArrow(link, "a bigint, b bigint")


def near_duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Fingerprints link where at most ``max_bits`` of their 64 bits differ;
    ``component_id`` is the smallest id that links lead to, a document's own
    included.  Null and empty texts share fingerprint 0, and repeated rows stay
    repeated.
    """
    own = written(documents.select(F.col(id_col).alias("doc_id"), simhash(F.col(text_col), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = written(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    components = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    linked = distinct.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = linked.join(first, "component").select("fingerprint", "component_id")
    return own.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Of rows with that same id one stays.  Documents without an id can't be
    named as copies of each other: one of each text stays.
    """
    groups = near_duplicate_groups(documents.where(F.col(id_col).isNotNull()), id_col, text_col, shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_rv_kept")).distinct()
    named = F.col(id_col).isNotNull()
    stays = documents.where(named).join(kept, F.col(id_col) == F.col("_rv_kept"), "left_semi").dropDuplicates([id_col])
    return stays.unionByName(documents.where(~named).dropDuplicates([text_col]))
