"""Whitening of embeddings: their principal components, scaled to equal spread.

Entries are rounded to whole numbers once, so the scatter matrix is exact
however the rows are dealt out.  Its eigenvalues come from its characteristic
polynomial, worked out modulo many primes in as many tasks as there are, and
don't lose digits where components are almost alike or hardly vary.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.spectrum import characteristic_residues, eigenvectors, from_residues, largest_roots, primes_for
from rivulet.llm.vectors import exact_product, is_finite, squared_lengths, whole_matrix
from rivulet.session import written

# Entries are held to this size, so that sums of their products fit a decimal.
LARGEST_ENTRY = 2**31
# Numbers of a matrix that are worked on at once.
HELD_ENTRIES = 2**21


def scatter(vectors: DataFrame, vector_col: str, dims: int, scale: int) -> tuple[int, list[int], list[list[int]]]:
    """Count, sums and exact sums of products of all whole vectors."""
    above = np.triu_indices(dims)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 + dims + len(above[0]), object)
        for batch in batches:
            y = whole_matrix(batch.column(0), dims, scale, LARGEST_ENTRY)
            totals = totals + np.concatenate([[len(y)], y.sum(0), exact_product(y.T, y)[above]]).astype(object)
        if totals[0]:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(totals)), pa.int32()), pa.array(map(Decimal, totals), pa.decimal128(38, 0))], ["place", "total"])

    parts = vectors.select(vector_col).mapInArrow(sums, "place int, total decimal(38,0)")
    # As many rows as the matrix has entries, whatever the number of vectors.
    totals = [int(r["total"]) for r in parts.groupBy("place").agg(F.sum("total").alias("total")).orderBy("place").collect()]
    products = [[0] * dims for _ in range(dims)]
    for i, j, total in zip(*above, totals[1 + dims :], strict=False):
        products[i][j] = products[j][i] = total
    return (totals[0], totals[1 : 1 + dims], products) if totals else (0, [0] * dims, products)


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """Coefficients for a symmetric matrix of whole numbers without negative eigenvalues, constant term first."""
    dims = len(matrix)
    primes = primes_for(sum(matrix[i][i] for i in range(dims)), dims)
    shared = spark.sparkContext.broadcast(matrix)

    def residues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dealt = batch.column(0).to_numpy().astype(np.int64)
            step = max(1, HELD_ENTRIES // dims**2)
            for some in (dealt[n : n + step] for n in range(0, len(dealt), step)):
                whole = np.array(shared.value, object)
                found = characteristic_residues(np.stack([(whole % int(p)).astype(np.int64) for p in some]), some)
                yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(found.tolist(), pa.list_(pa.int64()))], ["p", "found"])

    rows = spark.createDataFrame([(p,) for p in primes], "p bigint").mapInArrow(residues, "p bigint, found array<bigint>").collect()
    found = {r["p"]: r["found"] for r in rows}
    return from_residues([found[p] for p in primes], primes)


def whiten(vectors: DataFrame, vector_col: str = "embedding", components: int = 8, scale: int = 1024) -> DataFrame:
    """Add what the first ``components`` principal components make of each vector.

    New columns: ``n``, the vectors that the components were fitted to, which
    are all those returned; ``deviation``, the exact squared distance from
    their mean in units of ``1 / (n * scale)``; ``whitened``, the coordinates
    with mean 0 and variance 1 over all rows; ``explained``, each component's
    share of the total variance; ``identity_error``, by how much the
    covariances of ``whitened``, measured over all rows, differ from 0 and 1 at
    most.  Columns of these names are replaced.

    Entries are rounded down to a multiple of ``1 / scale`` and held to
    ``LARGEST_ENTRY / scale``.  Rows without a
    vector, or with missing or infinite entries, are left out; of vectors that
    differ in length the shorter ones end in zeros.  Repeated rows count and
    stay.  Components without any variance don't exist: equal vectors have
    none, and then ``identity_error`` is null.  The components' signs are
    arbitrary but the same for all rows.  Work on the matrix grows steeply with
    the vectors' length, which should stay in the hundreds.
    """
    spark = vectors.sparkSession
    usable = vectors.where(is_finite(F.col(vector_col)))
    dims = usable.agg(F.max(F.size(vector_col))).first()[0] or 1
    n, sums, products = scatter(usable, vector_col, dims, scale)
    # n * n times the covariances, so that all are whole.
    matrix = [[n * p - a * b for p, b in zip(row, sums, strict=True)] for row, a in zip(products, sums, strict=True)]
    trace = sum(matrix[i][i] for i in range(dims))
    roots, shift = largest_roots(characteristic_polynomial(spark, matrix), components, trace) if trace else ([], 0)
    # One division of whole numbers keeps all digits.
    spread = np.array([(r / (n * n << shift)) ** 0.5 for r in roots])
    axes = np.array(list(eigenvectors(matrix, roots, shift))).reshape(-1, dims).T / spread
    explained = [r / (trace << shift) for r in roots]
    mean, total, squared_sums = np.array([s / max(n, 1) for s in sums]), np.array(sums, object)[:, None], sum(s * s for s in sums)

    @F.arrow_udf("deviation decimal(38,0), whitened array<double>")
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            y = whole_matrix(batch, dims, scale, LARGEST_ENTRY)
            squares, along = squared_lengths(y).astype(object), exact_product(y, total)[:, 0].astype(object)
            deviation = pa.array(map(Decimal, n * n * squares - 2 * n * along + squared_sums), pa.decimal128(38, 0))
            places = pa.array(np.arange(len(y) + 1) * axes.shape[1], pa.int32())
            whitened = pa.ListArray.from_arrays(places, ((y - mean) @ axes).ravel())
            yield pa.StructArray.from_arrays([deviation, whitened], ["deviation", "whitened"])

    kept = [c for c in vectors.columns if c not in ("n", "deviation", "whitened", "explained", "identity_error")]
    placed = usable.select(*kept, place(F.col(vector_col)).alias("_rv_placed")).select(*kept, "_rv_placed.*")
    placed = written(placed, "whitened")
    pairs = [(i, j) for i in range(len(roots)) for j in range(i + 1)]
    errors = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - int(i == j)) for i, j in pairs]
    error = max(placed.agg(*errors).first()) if errors else None
    return placed.select(
        *kept,
        F.lit(n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.lit(explained).cast("array<double>").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
