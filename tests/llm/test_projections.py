import numpy as np
import pytest

from parkpulse.llm import topk, whitening

VECTORS = "vec_id long, embedding array<double>, rank string"
ODD = [(None, [1.0] * 9, ""), (9001, None, ""), (9002, [1.0, None], ""), (9003, [float("nan")], ""), (9004, [float("-inf")] * 9, "")]


def _rows(scale=1.0):
    """Vectors with ties, repeats, zeros, and some shorter than the others."""
    draw = np.random.RandomState(4)
    vectors = scale * np.where(draw.rand(300, 9) < 0.3, 0, draw.standard_normal((300, 9)))
    vectors[50:60], vectors[7], vectors[:, 8] = vectors[40:50], 0, 0
    return vectors, [(i, v[: 8 + i % 2].tolist(), "x") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("scale", [1.0, 1e5, 1e12])
def test_largest_products_equal_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(topk, "SCORED", 64)  # several blocks
    vectors, rows = _rows(scale)
    table = spark.createDataFrame(rows + rows[:30] + ODD, VECTORS)
    found = {}
    for r in topk.largest_products(table.where("vec_id % 10 = 0"), table, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    whole = [[int(x) for x in np.floor(256 * v)] for v in vectors]
    for query in range(0, 300, 10):
        scores = [(-min(max(sum(a * b for a, b in zip(whole[query], v, strict=True)), -2**63), 2**63 - 1), i) for i, v in enumerate(whole) if i != query]
        assert found.pop(query) == [(n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:5])]
    assert not found


def test_few_or_no_rows_to_search(spark):
    table = spark.createDataFrame([(0, [1.0], ""), (1, [], ""), (2, [-1.0, 3.0], "")], VECTORS)
    found = topk.largest_products(table.where("vec_id = 0"), table, 5).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 0), (0, 2, 2, -65536)]
    assert topk.largest_products(table.limit(0), table, 5).count() == 0
    assert topk.largest_products(table, table.limit(0), 5).count() == 0


@pytest.mark.parametrize("spread", ["even", "falling", "repeated", "blocks"])
def test_eigenvectors(spread):
    draw = np.random.RandomState(1)
    turn = np.linalg.qr(draw.standard_normal((40, 40)))[0]
    values = {"even": np.ones(40), "falling": 10.0 ** -np.arange(40) * 1e6, "repeated": np.repeat([9.0, 5.0, 5.0 - 1e-9, 1.0], 10)}.get(spread)
    matrix = np.kron(np.eye(10), np.array(np.diag([3.0, 2.0, 2.0, 1.0]))) if values is None else turn * values @ turn.T
    found, vectors = whitening.leading_eigenvectors((matrix + matrix.T) / 2, 12)
    scale = np.abs(matrix).max()
    assert np.allclose(found, np.linalg.eigvalsh(matrix)[::-1][:12], atol=1e-12 * scale)
    assert np.abs(vectors.T @ vectors - np.eye(12)).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * scale


def test_whitening_equals_dense_algebra(spark):
    vectors, rows = _rows()
    rows += rows[:3]
    x = np.floor(64 * np.array([vectors[r[0]] for r in rows])).astype(int) + 1_000_000
    n = len(x)
    found = whitening.whiten(spark.createDataFrame(rows + ODD[1:], VECTORS), 5).toPandas()
    assert len(found) == 5 * n and set(found["component"]) == set(range(1, 6)) and set(found["n"]) == {n}
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    white = (x - x.mean(0)) @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    for at, (row, own) in enumerate(zip(rows, x.tolist(), strict=True)):
        mine = found[found["vec_id"] == row[0]].drop_duplicates("component").sort_values("component")
        assert np.allclose(np.abs(mine["whitened"]), np.abs(white[at]), atol=1e-9)
        assert {int(d) for d in mine["deviation"]} == {sum((n * c - s) ** 2 for c, s in zip(own, x.sum(0).tolist(), strict=True))}
    assert np.allclose(found.drop_duplicates("component").sort_values("component")["explained"], values[::-1][:5] / values.sum())
    assert found["identity_error"].max() < 1e-9


def test_whitening_without_variance(spark):
    for rows in ([], [(1, None, "")], [(1, [], "")], [(1, [2.0, 3.0], ""), (2, [2.0, 3.0], "")]):
        assert whitening.whiten(spark.createDataFrame(rows, VECTORS)).count() == 0
    line = [(i, [float(i), 2.0 * i, 1e300 if i == 3 else 0.0], "") for i in range(4)]
    assert set(whitening.whiten(spark.createDataFrame(line, VECTORS)).toPandas()["component"]) <= {1, 2, 3}
