import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm.vectors import scaled, with_whole_vectors
from marketlens.llm.whitening import products, refined_eigenvectors, whiten


def _matrix(values):
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values), len(values))))[0]
    return basis @ np.diag(values) @ basis.T


@pytest.mark.parametrize("values", [
    [9, 7, 4, 2, 1], [5, 5, 5, 2, 2], [1 + 1e-9, 1, 1 - 1e-9, 0.5, 0], [0, 0, 0], [3.5], [1e12, 1e12 - 1, 7, 6, 1e-6],
    list(np.linspace(65, 66, 64))])
def test_eigenvectors_to_double_precision(values):
    a = _matrix(np.array(values, float))
    a = (a + a.T) / 2
    found, axes = refined_eigenvectors(a)
    size = max(np.abs(a).max(), 1e-300)
    assert np.abs(axes.T @ axes - np.eye(len(a))).max() < 1e-14
    assert np.abs(a @ axes - axes * found).max() < 1e-14 * size * len(a) ** 0.5
    assert np.allclose(found, np.linalg.eigvalsh(a)[::-1], rtol=0, atol=1e-13 * size)


def test_products_are_exact():
    rows = np.array([[2 ** 40 + 1, 3], [-(2 ** 41) + 7, 5], [1, 2]])
    wide = rows.astype(object)
    assert (products(rows) == wide.T @ wide).all()
    assert (products(rows[2:]) == np.array([[1, 2], [2, 4]])).all()


def test_whitened_rows(spark):
    rng = np.random.default_rng(5)
    made = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (904, []), (905, [1.0, 2.0])]
    rows = [(k, v) for k, v in enumerate(made.tolist())] + [(500 + k, made[0].tolist()) for k in range(200)] + odd
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").withColumn("n", F.lit("an older column"))
    whole = with_whole_vectors(df).withColumn("vector", scaled("embedding", 64, 1_000_000))
    found = {r.vec_id: r for r in whiten(whole, components=4).collect()}
    assert len(found) == 500

    x = np.floor(64 * made).astype(int) + 1_000_000
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    expected = (centred @ axes[:, ::-1] / np.sqrt(values[::-1]))[:, :4]
    got = np.array([found[k].whitened for k in range(300)])
    assert np.allclose(got * np.sign((got * expected).sum(0)), expected, atol=1e-8)
    for k in (0, 7, 299):
        assert found[k].n == 300
        assert found[k].deviation == sum((300 * int(v) - int(s)) ** 2 for v, s in zip(x[k], x.sum(0)))
        assert np.allclose(found[k].explained, values[::-1][:4] / values.sum(), rtol=1e-9)
        assert found[k].identity_error < 1e-9
    assert found[500].whitened == found[0].whitened


def test_without_variance(spark):
    schema = "vec_id bigint, vector array<bigint>"
    copies = whiten(spark.createDataFrame([(1, [3, 4]), (2, [3, 4]), (2, [3, 4])], schema)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in copies] == [(1, 0, [], [])] * 3
    line = whiten(spark.createDataFrame([(1, [0, 5]), (2, [2, 5])], schema)).orderBy("vec_id").collect()
    assert [abs(r.whitened[0]) for r in line] == [1, 1] and len(line[0].whitened) == 1
    assert whiten(spark.createDataFrame([], schema)).count() == 0


def test_deviation_beyond_64_bits(spark):
    far = 10 ** 11
    rows = whiten(spark.createDataFrame([(1, [far, 0]), (2, [-far, 0]), (3, [0, 3])], "vec_id bigint, vector array<bigint>")).collect()
    assert {r.vec_id: int(r.deviation) for r in rows} == {1: 9 * far ** 2 + 9, 2: 9 * far ** 2 + 9, 3: 36}
