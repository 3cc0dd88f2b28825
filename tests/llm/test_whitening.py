"""Tests for whitening, checked against the eigendecomposition of the dense covariance matrix."""

import math

import numpy as np
import pytest

from radiocov.llm import jacobi_davidson
from radiocov.llm.jacobi_davidson import largest_eigenpairs, minres
from radiocov.llm.queries import whitened_embeddings
from radiocov.llm.tables import TABLE_SCHEMAS, read_corpus_table
from radiocov.llm.whitening import fit_whitening, identity_error, whiten
from tests.builders import frame
from tests.compare import rows
from tests.llm.corpus import CONFLICTING_COLUMNS, with_conflicting_columns


def _symmetric_matrix(eigenvalues) -> np.ndarray:
    rotation = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues),) * 2)
    ).Q
    return rotation * eigenvalues @ rotation.T


def _embeddings_df(vectors):
    return frame(TABLE_SCHEMAS["embeddings"], list(enumerate(vectors)))


def _write_embeddings(output_dir, vectors) -> str:
    _embeddings_df(vectors).write.parquet(f"{output_dir}/embeddings.parquet")
    return str(output_dir)


def test_minres_solves_indefinite_system_with_multiple_right_hand_sides():
    matrix = _symmetric_matrix(np.r_[np.linspace(-9, -1, 15), np.linspace(2, 7, 15)])
    rhs = np.random.default_rng(2).standard_normal((30, 3)) * [1, 1e-9, 0]
    solution = minres(lambda block: matrix @ block, rhs, steps=200, reduction=1e-13)
    assert np.allclose(solution, np.linalg.solve(matrix, rhs), rtol=1e-9, atol=0)


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(66, 58, 600),
        1 / np.arange(1, 601),
        np.r_[[5.0] * 12, [4.0] * 30, np.linspace(3.99, 0, 458)],
        np.r_[1e8, 1 + 1e-9 * np.arange(40), np.linspace(0.9, 0, 359)],
        np.r_[3.0, 2.0, np.zeros(298)],
        np.array([2.0, 1.0]),
    ],
    ids=["flat", "falling", "repeated", "clustered", "singular", "tiny"],
)
def test_largest_eigenpairs_converge_to_double_precision(values):
    matrix = _symmetric_matrix(values)
    expected = np.sort(values)[::-1][:16]
    eigenvalues, eigenvectors, _ = largest_eigenpairs(
        lambda block: matrix @ block, len(values), 16
    )
    assert np.allclose(eigenvalues, expected, rtol=0, atol=1e-13 * expected[0])
    assert np.allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), rtol=0, atol=1e-13
    )
    assert (
        np.linalg.norm(matrix @ eigenvectors - eigenvalues * eigenvectors, axis=0).max()
        < 2e-13 * expected[0]
    )


def test_subspace_is_bounded_and_locked_eigenpairs_skip_matrix_products(monkeypatch):
    matrix = _symmetric_matrix(1 / np.arange(1, 801) ** 0.2)
    block_widths = []
    subspace_dims = []
    original_extension = jacobi_davidson._extension

    def matmul_spy(block):
        block_widths.append(block.shape[1])
        return matrix @ block

    def extension_spy(basis, directions):
        subspace_dims.append(basis.shape[1])
        return original_extension(basis, directions)

    monkeypatch.setattr(jacobi_davidson, "_extension", extension_spy)
    largest_eigenpairs(matmul_spy, 800, 8)
    assert max(subspace_dims) < 120 and subspace_dims != sorted(subspace_dims)
    assert (
        block_widths[0] == 16 > block_widths[-1]
        and len(subspace_dims) < len(block_widths) < 100
    )


def test_whitens_high_dimensional_vectors_with_large_mean(spark):
    noise = np.random.default_rng(3).standard_normal((400, 150)) * 0.7 ** np.arange(150)
    vectors = 1e9 + noise
    df = _embeddings_df(vectors.tolist()).repartition(3)
    model = fit_whitening(df, components=4)
    covariance = np.cov((vectors - 1e9).T, bias=True)
    assert np.allclose(
        model.variances, np.linalg.eigvalsh(covariance)[:-5:-1], rtol=1e-12, atol=0
    )
    assert model.total_variance == pytest.approx(covariance.trace(), rel=1e-12)
    assert identity_error(whiten(df, model)) < 1e-12
    assert identity_error(df, vector_col="embedding") == pytest.approx(1)


def test_embeddings_table_matches_numpy_reference(spark, data_dir):
    ids, vectors = zip(
        *rows(read_corpus_table(spark, data_dir, "embeddings")), strict=True
    )
    quantized = np.array(
        [[math.floor(64 * entry) + 1_000_000 for entry in v] for v in vectors]
    )
    scaled_deviations = len(ids) * quantized - quantized.sum(axis=0)
    centred = scaled_deviations / len(ids)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(ids))
    expected = (centred @ eigenvectors / np.sqrt(eigenvalues))[:, :-33:-1]

    result = whitened_embeddings(spark, data_dir).toArrow()
    result = result.sort_by([("vec_id", "ascending"), ("component", "ascending")])
    actual = {
        name: result[name].to_numpy().reshape(-1, 32) for name in result.column_names
    }
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == np.arange(1, 33)
    ).all()
    assert (actual["n"] == len(ids)).all() and (
        actual["deviation"].T == (scaled_deviations**2).sum(axis=1)
    ).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    assert np.allclose(actual["whitened"] * signs, expected, rtol=0, atol=1e-10)
    assert np.allclose(
        actual["explained"],
        eigenvalues[:-33:-1] / eigenvalues.sum(),
        rtol=1e-12,
        atol=0,
    )
    assert np.unique(actual["identity_error"]).item() < 1e-12


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [1, None, 0], [math.nan, 0, 0], [0, -math.inf, 0]]
    df = _embeddings_df([*invalid_vectors, [], [0, 0, 0], [4, 0, 0], [4], [0, 2, 0]])
    df = with_conflicting_columns(
        df.union(df.filter("vec_id = 8")), "whitened", "vector"
    )
    model = fit_whitening(df)
    result = whiten(df, model).collect()
    whitened = [row.whitened for row in result]
    assert (model.count, len(model.variances), model.explained.sum()) == (
        6,
        2,
        pytest.approx(1),
    )
    assert whitened[:4] == [None] * 4 and np.allclose(whitened[4::2], whitened[5::2])
    assert np.allclose(np.cov(np.array(whitened[4:]).T, bias=True), np.eye(2))
    assert {
        row[name] for row in result for name in (*CONFLICTING_COLUMNS, "vector")
    } == {"mine"}
    assert whiten(_embeddings_df([[1, 2, 3, 4]]), model).first().whitened is None


def test_deviation_is_null_on_64_bit_overflow(spark, tmp_path):
    result = whitened_embeddings(
        spark, _write_embeddings(tmp_path, [[1e30, 0], [-1e30], None])
    )
    columns = "vec_id", "component", "n", "deviation", "round(whitened, 9)"
    assert rows(result, *columns) == [(0, 1, 2, None, 1.0), (1, 1, 2, None, -1.0)]


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[0.1, 0.7]] * 3], ids=str)
def test_zero_variance_input_has_no_components(spark, tmp_path, vectors):
    assert (
        whitened_embeddings(spark, _write_embeddings(tmp_path, vectors)).collect() == []
    )
