import numpy as np

from kinlink.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def table(spark, vectors):
    rows = [(k, None if v is None else [None if x is None else float(x) for x in v], "old") for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def test_close_and_equal_eigenvalues():
    rng = np.random.default_rng(5)
    for values in ([9, 9, 9, 5, 5, 1], [7, 7 - 1e-9, 7 - 2e-9, 3, 1e-8, 0], [1e6, 1, 1 - 1e-12, 1e-3, 1e-3, 1e-4], [0] * 6, [2] * 6):
        turn, _ = np.linalg.qr(rng.normal(size=(6, 6)))
        matrix = turn @ np.diag(values) @ turn.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = whitening.eigenvectors(matrix)
        scale = max(values) or 1
        assert np.allclose(vectors.T @ vectors, np.eye(6), atol=1e-13)
        assert np.abs(matrix @ vectors - vectors * found).max() <= 1e-14 * scale
        assert np.abs(found - np.sort(values)[::-1]).max() <= 1e-14 * scale


def test_refinement_reaches_double_precision():
    rng = np.random.default_rng(6)
    data = rng.normal(size=(500, 64)) * np.linspace(1, 30, 64)
    matrix = data.T @ data / 500
    found, vectors = whitening.eigenvectors(matrix)
    want, exact = np.linalg.eigh(matrix)
    assert np.allclose(found, want[::-1], rtol=1e-12)
    assert np.abs(np.abs(vectors.T @ exact[:, ::-1]) - np.eye(64)).max() < 1e-12


def test_vectors_that_do_not_differ(spark):
    assert whitening.fit(table(spark, [[1.0, 2.0]] * 3)) is None
    assert whitening.fit(table(spark, [None])) is None
    assert whitening.fit(spark.createDataFrame([], SCHEMA)) is None
    df = table(spark, [[1.0, 2.0], [1.0, 4.0], [1.0, 6.0]])
    learned = whitening.fit(df)
    assert [len(r.whitened) for r in whitening.whiten(df, learned, 5).collect()] == [1, 1, 1]
