"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive one.

Anchors and rows are dealt into blocks and every block of anchors meets every
block of rows in a task of its own.  A window of scores is wanted below each of
an anchor's positives.  The positives' scores, as upper limits, cut the scale
into slots that don't overlap, so each block hands on a few rows a slot, and
merging the slots from the lowest up gives the best of every window.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.vectors import exact_product, is_finite, whole_matrix
from rivulet.operators.ranking import top_n_per_group
from rivulet.session import written

# Vector entries that a task holds of its rows and of its anchors, scores it works on at once, and rows worth a task.
ROW_ENTRIES, ANCHOR_ENTRIES, HELD_SCORES, LEAST_ROWS = 2**23, 2**19, 2**21, 1024
BEST = "anchor_id bigint, slot int, score bigint, row_id bigint"


def leading(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and column of the ``count`` highest allowed scores of every line; of equal ones the first columns."""
    if scores.shape[1] > count:
        least = np.partition(np.where(allowed, scores, np.iinfo(np.int64).min), -count, axis=1)[:, -count, None]
        allowed = allowed & (scores >= least)
    line, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[line, column], line))
    line, column = line[order], column[order]
    first = np.arange(len(line)) - np.searchsorted(line, line) < count
    return line[first], column[first]


class Blocks:
    """Every anchor with every row, a block of each at a time."""

    def __init__(self, rows: DataFrame, scale: int):
        self.rows, self.scale = rows, scale
        size = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
        self.dims = max(size[2] or 0, 1)
        partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.row_blocks = max(-(-size[0] * self.dims // ROW_ENTRIES), min(partitions, size[0] // LEAST_ROWS), 1)
        self.anchor_blocks = max(-(-size[1] * self.dims // ANCHOR_ENTRIES), 1)

    def best(self, anchors: DataFrame, count: int, lowest_percent: int | None = None) -> DataFrame:
        """The ``count`` best rows of each anchor and slot.

        Without ``lowest_percent`` the only slot, 0, holds the other rows of
        the anchor's label.  With it, slot ``n`` holds rows of other labels
        that score at most ``limits[n]`` and more than ``limits[n + 1]``, and
        not less than that share of ``limits[n]``.
        """
        scale, dims = self.scale, self.dims
        # No score times a hundred leaves 64 bits.
        limit = isqrt(2**62 // (100 * dims))

        def meet(anchors: pa.Table, rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("id")
            labels = pa.chunked_array([*anchors["label"].chunks, *rows["label"].chunks]).combine_chunks().dictionary_encode().indices.to_numpy()
            anchor_labels, row_labels = labels[: len(anchors)], labels[len(anchors) :]
            anchor_ids, row_ids = anchors["id"].to_numpy(), rows["id"].to_numpy()
            matrix = whole_matrix(rows["vector"].combine_chunks(), dims, scale, limit).T
            wanted = whole_matrix(anchors["vector"].combine_chunks(), dims, scale, limit)
            found, step = [], max(1, HELD_SCORES // max(len(rows), 1))
            for n in range(0, len(anchors), step):
                scores = exact_product(wanted[n : n + step], matrix)
                same = anchor_labels[n : n + step, None] == row_labels
                if lowest_percent is None:
                    slots = [same & (anchor_ids[n : n + step, None] != row_ids)]
                else:
                    limits = whole_limits(anchors["limits"].combine_chunks()[n : n + step])
                    slots = [~same & (scores <= high) & (scores > low) & (100 * scores >= lowest_percent * high) for high, low in limits]
                for slot, allowed in enumerate(slots):
                    line, column = leading(scores, allowed, count)
                    found.append((anchor_ids[n + line], np.full(len(line), slot, np.int32), scores[line, column], row_ids[column]))
            columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 4
            return pa.table({"anchor_id": columns[0], "slot": columns[1].astype(np.int32), "score": columns[2], "row_id": columns[3]})

        block = lambda blocks, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(blocks))
        every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint")))
        left = anchors.select("*", block(self.anchor_blocks, 1).alias("a")).select("*", every(self.row_blocks).alias("r"))
        right = self.rows.select("id", "label", "vector", block(self.row_blocks, 2).alias("r")).select("*", every(self.anchor_blocks).alias("a"))
        met = left.groupBy("a", "r").cogroup(right.groupBy("a", "r")).applyInArrow(meet, BEST)
        return top_n_per_group(met, ["anchor_id", "slot"], [F.col("score").desc(), F.col("row_id")], count, "place")


def whole_limits(limits: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per slot, the highest score and the next lower limit of each anchor; anchors with fewer limits have empty slots."""
    lowest = np.iinfo(np.int64).min // 100
    lengths = np.asarray(limits.value_lengths())
    table = np.full((len(limits), int(lengths.max(initial=0)) + 1), lowest)
    table[np.arange(table.shape[1]) < lengths[:, None]] = limits.flatten().to_numpy()
    return [(table[:, n, None], table[:, n + 1, None]) for n in range(table.shape[1] - 1)]


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 5,
    lowest_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """Per anchor and positive, the best rows of other labels that score from ``lowest_percent`` of the positive's score up to it.

    An anchor's positives are the ``positives`` best other rows of its label.
    Scores are inner products of the entries in whole units of ``1 / scale``,
    rounded down, so they are the same however rows are dealt out; entries too
    large for a 64-bit score are held to the largest that fits.  Of equal
    scores the smaller id comes first.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.  Positives without such a row
    are left out, and so are rows with a null id or label, without a vector or
    with missing or infinite entries.  Of rows that share an id the first by
    label and vector counts.  Shorter vectors end in zeros.
    """
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & is_finite(F.col(vector_col)))
    row = F.struct(F.col(label_col).alias("label"), F.col(vector_col).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    once = usable.groupBy(F.col(id_col).cast("bigint").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*")
    rows = written(once, "vectors")
    blocks, anchors = Blocks(rows, scale), rows.where("is_anchor").select("id", "label", "vector")

    best = blocks.best(anchors, positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "row_id"))).alias("positives")
    )
    limited = written(anchors.join(best, "id").withColumn("limits", F.transform("positives", lambda p: -p["below"])), "anchors")
    found = blocks.best(limited.drop("positives"), negatives, lowest_percent).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("slot", F.struct((-F.col("score")).alias("below"), "row_id").alias("row"))).alias("found")
    )

    def merge(done: Column, slot: Column) -> Column:
        own = F.transform(F.filter("found", lambda f: f["slot"] == slot), lambda f: f["row"])
        lower = F.coalesce(F.get(done, F.size(done) - 1), F.array().cast("array<struct<below:bigint,row_id:bigint>>"))
        return F.concat(done, F.array(F.slice(F.sort_array(F.concat(own, lower)), 1, negatives)))

    slots = F.sequence(F.size("positives") - 1, F.lit(0), F.lit(-1))
    windows = F.reverse(F.aggregate(slots, F.array().cast("array<array<struct<below:bigint,row_id:bigint>>>"), merge))
    paired = limited.select("id", "positives").join(found, "id").select("id", F.explode(F.arrays_zip("positives", windows.alias("window"))).alias("pair"))
    high_enough = F.filter("pair.window", lambda n: -100 * n["below"] >= -lowest_percent * F.col("pair.positives.below"))
    return paired.select("id", "pair.positives", F.posexplode(high_enough)).select(
        F.col("id").alias("anchor_id"),
        F.col("positives.row_id").alias("positive_id"),
        (F.col("pos") + 1).alias("rank"),
        F.col("col.row_id").alias("negative_id"),
        (-F.col("positives.below")).alias("positive_score"),
        (-F.col("col.below")).alias("negative_score"),
    )
