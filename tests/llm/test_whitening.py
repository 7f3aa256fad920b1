"""Tests for whitening against a dense eigendecomposition, including ill-conditioned and degenerate spectra."""

import numpy as np
import pytest

from gridframe.llm import whitening
from gridframe.llm.queries import read
from gridframe.llm.subspace import chebyshev_filter, leading_eigenpairs
from gridframe.llm.whitening import fit_whitening, identity_error, whiten
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    INVALID_VECTORS,
    embeddings,
    with_clashing_columns,
)
from tests.support import read_table, records

SPECTRA = {
    "decaying": 1 / np.arange(1, 201),
    "nearly flat": np.linspace(1.1, 1, 64),
    "two outliers": np.append([1e6, 1e3], np.linspace(1.2, 1, 62)),
    "steep": 10.0 ** -np.arange(64),
    "all equal": np.ones(64),
    "tied beyond the block": np.append(np.full(40, 2.0), np.linspace(1, 0.5, 24)),
    "low rank": np.append([3.0, 2.0, 1.0], np.zeros(61)),
    "one value far below the rest": np.append(np.linspace(1.1, 1, 299), 0),
    "narrow": np.array([2.0, 1.0]),
    "zero": np.zeros(30),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> np.ndarray:
    eigenvectors = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues), len(eigenvalues)))
    ).Q
    return eigenvectors * eigenvalues @ eigenvectors.T


def reference_whitening(
    rows: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    centred = rows - rows.mean(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(rows))
    leading_eigenvalues = eigenvalues[::-1][:n_components]
    eigenvectors = eigenvectors[:, ::-1][:, :n_components]
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(n_components)]
    )
    return (
        centred @ eigenvectors / np.sqrt(leading_eigenvalues),
        leading_eigenvalues / eigenvalues.sum(),
    )


def collect_whitened_vectors(vectors, model) -> np.ndarray:
    return np.array(
        [row["whitened"] for row in records(whiten(vectors, model).orderBy("vec_id"))]
    )


def test_filter_applies_chebyshev_polynomial():
    eigenvalues = np.linspace(0, 3, 7)[:, None]
    block = np.ones((7, 1))
    filtered = chebyshev_filter(
        lambda columns: eigenvalues * columns, block, eigenvalues, 0.0, 2.0, 5
    )
    expected = np.polynomial.Chebyshev.basis(5)(eigenvalues - 1)
    np.testing.assert_allclose(
        filtered / filtered[-1], expected / expected[-1], atol=1e-14
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs_are_accurate_to_double_precision(name):
    spectrum = SPECTRA[name]
    matrix = make_matrix_with_spectrum(spectrum)
    n_components = min(8, len(spectrum))
    result = leading_eigenpairs(matrix.__matmul__, len(matrix), n_components)
    np.testing.assert_allclose(
        result.values, spectrum[:n_components], rtol=0, atol=1e-12 * spectrum[0]
    )
    np.testing.assert_allclose(
        matrix @ result.vectors,
        result.vectors * result.values,
        rtol=0,
        atol=1e-12 * spectrum[0],
    )
    np.testing.assert_allclose(
        result.vectors.T @ result.vectors, np.eye(n_components), atol=1e-13
    )
    assert result.passes < 120


def test_eigensolver_raises_when_not_converged():
    with pytest.raises(ArithmeticError, match="residual"):
        leading_eigenpairs(
            make_matrix_with_spectrum(SPECTRA["nearly flat"]).__matmul__,
            64,
            8,
            max_passes=3,
        )


def test_whitened_embeddings_match_dense_solver(spark, tables):
    rows = sorted(read_table(tables, "embeddings"), key=lambda row: row["vec_id"])
    expected, explained_variance_ratio = reference_whitening(
        np.array([row["embedding"] for row in rows if row["embedding"]]), 8
    )
    vectors = read(spark, tables, "embeddings")
    model = fit_whitening(vectors)
    np.testing.assert_allclose(
        collect_whitened_vectors(vectors, model), expected, atol=1e-9
    )
    np.testing.assert_allclose(model.explained, explained_variance_ratio, rtol=1e-12)
    assert model.passes > 3 and identity_error(whiten(vectors, model), model) < 1e-12


def test_whitening_handles_large_mean_and_invalid_vectors_with_tree_aggregation(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    rows = np.random.default_rng(2).standard_normal((60, 3)) * [3, 2, 1] + 1e9
    rows[40:] = rows[0]
    vectors = with_clashing_columns(
        embeddings(spark, [*rows.tolist(), *INVALID_VECTORS], partitions=5)
    )
    model = fit_whitening(vectors, task_bytes=100)
    np.testing.assert_allclose(
        collect_whitened_vectors(vectors, model),
        reference_whitening(rows - 1e9, 3)[0],
        atol=1e-6,
    )
    result = whiten(vectors.withColumn("whitened", vectors["rank"]), model)
    assert model.count == 60 and result.columns == [*vectors.columns, "whitened"]
    assert all(
        row[name] == "mine" for row in records(result) for name in CLASHING_COLUMNS
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (INVALID_VECTORS[:-1], []),
        ([(None, [1.0, 2.0])], [[]]),
        ([[0.1, 0.7]] * 7, [[]] * 7),
        ([[0.0, 0.0, 5.0], [3.0, 4.0, 5.0]], [[-1.0], [1.0]]),
    ],
)
def test_zero_variance_components_are_dropped(spark, rows, expected):
    vectors = embeddings(spark, rows)
    model = fit_whitening(vectors)
    np.testing.assert_allclose(
        collect_whitened_vectors(vectors, model), np.array(expected), strict=True
    )
    assert (identity_error(whiten(vectors, model), model) is None) == (
        not any(expected)
    )
