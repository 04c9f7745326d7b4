"""What the jobs return, worked out again from the tables in a plain way."""

import zlib

import numpy as np

from rivulet.llm.jobs import document_quality, embedding_components


def test_quality_of_held_out_documents(spark, sf_mid):
    out = document_quality(spark, sf_mid)
    assert out.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    rows = {r["doc_id"]: r for r in out.collect()}
    assert len(rows) == spark.read.parquet(f"{sf_mid}/documents.parquet").count()
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) and r["predicted"] == (r["score"] >= 0.7) for i, r in rows.items())
    labels = [r for r in spark.read.parquet(f"{sf_mid}/labels.parquet").collect() if rows[r["doc_id"]]["held_out"]]
    assert np.mean([rows[r["doc_id"]]["predicted"] == r["quality"] for r in labels]) > 0.95


def test_components_of_embeddings(spark, odd_dir):
    out = embedding_components(spark, odd_dir).toPandas()
    assert list(out.columns) == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    table = spark.read.parquet(f"{odd_dir}/embeddings.parquet").toPandas()
    table = table[[e is not None and all(x is not None and np.isfinite(x) for x in e) for e in table.embedding]].sort_values("vec_id")
    x = np.floor(1024 * np.stack(table.embedding).astype(float)).astype(int) + 100_000
    assert set(out.n) == {len(x)} and out.identity_error.max() < 1e-4
    first = out[out.component == 1].sort_values("vec_id")
    assert first.deviation.tolist() == ((len(x) * x - x.sum(0)) ** 2).sum(1).tolist()
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert np.allclose(out.groupby("component").explained.first(), values[:8] / values.sum(), rtol=1e-9)
    spread = out.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(spread.T @ spread / len(x), np.eye(8), atol=1e-9)
