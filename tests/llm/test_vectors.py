import numpy as np
import pytest
from pyspark.sql import functions as F

from rivulet.llm.hard_negatives import mine_hard_negatives
from rivulet.llm.spectrum import characteristic_residues, eigenvectors, from_residues, largest_roots, primes_for
from rivulet.llm.whitening import whiten

VECTORS = "vec_id bigint, embedding array<float>, label int, n string, row_id int"


def made_up_vectors(count: int, dims: int, seed: int) -> list[tuple]:
    """Vectors with copies, equal scores, odd entries and a repeated row; two columns are named like the operators' own."""
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.3, (count, dims)).round(1)
    vectors[count // 2 :: 3] = vectors[0]
    rows = [(n, [float(x) for x in v], int(random.integers(0, 3)), "x", 1) for n, v in enumerate(vectors)]
    odd = [(None, 0), ([0.1] * (dims - 1) + [None], 0), ([float("nan")] * dims, 1), ([float("inf")] * dims, 1), ([0.5] * dims, None), ([0.9], 2), ([], 1)]
    return [*rows, *[(count + n, v, label, None, 2) for n, (v, label) in enumerate(odd)], rows[0]]


def usable(rows: list[tuple], dims: int) -> list[tuple]:
    """Id, padded vector and label of the rows that have all entries."""
    fine = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    return [(r[0], np.array(r[1] + [0.0] * (dims - len(r[1])), np.float32).astype(float), r[2]) for r in fine]


def expected_negatives(rows: list[tuple], dims: int, every: int) -> set[tuple]:
    once = {r[0]: r for r in usable(rows, dims) if r[2] is not None}
    whole = {i: np.floor(256 * v).astype(int) for i, v, _ in once.values()}
    found = set()
    for a in (i for i in once if i % every == 0):
        score = {i: int(whole[i] @ whole[a]) for i in once}
        best = sorted(once, key=lambda i: (-score[i], i))
        for p in [i for i in best if once[i][2] == once[a][2] and i != a][:5]:
            window = [i for i in best if once[i][2] != once[a][2] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found |= {(a, p, place, n, score[p], score[n]) for place, n in enumerate(window[:5], 1)}
    return found


@pytest.mark.parametrize("least_rows", [10, 10_000])
def test_hard_negatives_are_those_of_a_full_search(spark, monkeypatch, least_rows):
    monkeypatch.setattr("rivulet.llm.hard_negatives.LEAST_ROWS", least_rows)
    rows = made_up_vectors(150, 6, 1)
    mined = mine_hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 4 == 0)
    assert mined.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in mined.collect()]
    assert len(found) > 100 and len(found) == len(set(found))
    assert set(found) == expected_negatives(rows, 6, 4)


def test_many_blocks_of_anchors_give_the_same(spark, monkeypatch):
    monkeypatch.setattr("rivulet.llm.hard_negatives.ANCHOR_ENTRIES", 60)
    monkeypatch.setattr("rivulet.llm.hard_negatives.HELD_SCORES", 100)
    rows = made_up_vectors(120, 6, 2)
    mined = mine_hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 3 == 0)
    assert {tuple(r) for r in mined.collect()} == expected_negatives(rows, 6, 3)


def test_no_vectors_give_no_negatives(spark):
    assert mine_hard_negatives(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


def test_whitening_matches_double_precision(spark):
    rows = made_up_vectors(200, 5, 3)
    out = whiten(spark.createDataFrame(rows, VECTORS), components=4)
    assert out.columns == ["vec_id", "embedding", "label", "row_id", "n", "deviation", "whitened", "explained", "identity_error"]
    found = sorted(out.collect(), key=lambda r: r["vec_id"])
    x = np.floor(1024 * np.stack([v for _, v, _ in sorted(usable(rows, 5), key=lambda r: r[0])])).astype(int)
    n, centred = len(x), x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    expected = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    whitened = np.array([r["whitened"] for r in found])
    assert np.allclose(whitened * np.sign((whitened * expected).sum(0)), expected, atol=1e-9)
    assert [int(r["deviation"]) for r in found] == ((n * x - x.sum(0)) ** 2).sum(1).tolist()
    assert np.allclose(found[0]["explained"], values[::-1][:4] / values.sum()) and found[0]["identity_error"] < 1e-9
    assert {r["n"] for r in found} == {n}


@pytest.mark.parametrize("vectors, components", [([], 0), ([[0.5, 1.0]] * 3, 0), ([[0.0, 1.0], [1.0, 0.0]], 1), ([[1e30, 0.0], [0.0, 0.25], [0.5, 0.5]], 2), ([[]], 0)])
def test_components_without_variance_are_left_out(spark, vectors, components):
    out = whiten(spark.createDataFrame([(v,) for v in vectors], "embedding array<double>")).collect()
    assert len(out) == len(vectors)
    for row in out:
        assert len(row["whitened"]) == len(row["explained"]) == components
        assert (row["identity_error"] is None) == (components == 0)


@pytest.mark.parametrize("eigenvalues", [[9, 4, 4, 4, 1, 0, 0], [5, 5], [7], [10**12 + 1, 10**12, 3]])
def test_exact_spectrum_of_known_matrices(eigenvalues):
    # A reflection in whole numbers turns the diagonal into a full matrix with the same eigenvalues, times its squared scale.
    dims = len(eigenvalues)
    axis = list(range(1, dims + 1))
    length = sum(a * a for a in axis)
    mirror = [[length * (i == j) - 2 * axis[i] * axis[j] for j in range(dims)] for i in range(dims)]
    matrix = [[sum(mirror[i][k] * eigenvalues[k] * mirror[j][k] for k in range(dims)) for j in range(dims)] for i in range(dims)]
    trace = sum(matrix[i][i] for i in range(dims))
    primes = primes_for(trace, dims)
    residues = characteristic_residues(np.array([[[v % p for v in row] for row in matrix] for p in primes]), np.array(primes))
    polynomial = from_residues(residues.tolist(), primes)
    expected = [1]
    for value in (v * length**2 for v in eigenvalues):
        expected = [a - value * b for a, b in zip([0, *expected], [*expected, 0], strict=True)]
    assert polynomial == expected
    roots, scale = largest_roots(polynomial, dims, trace)
    assert roots == [v * length**2 << scale for v in eigenvalues if v]
    found = np.array(list(eigenvectors(matrix, roots, scale)))
    assert np.allclose(found @ found.T, np.eye(len(roots)), atol=1e-14)
    whole = np.array(matrix, float) / length**2
    assert np.allclose(found @ whole, found * np.array([v for v in eigenvalues if v])[:, None], rtol=1e-12, atol=1e-12 * max(eigenvalues))
