import math

import numpy as np
import pytest

from hoofprint.llm.queries import _compute_deviations, whitened_embeddings
from hoofprint.llm.spectrum import Tridiagonal, leading_eigenpairs
from hoofprint.llm.whitening import (
    MIN_VARIANCE_RATIO,
    fit_whitening,
    identity_error,
    whiten,
)
from tests.llm.corpora import assert_documents_intact, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"
SPECTRA = {
    "spread": np.linspace(1, 2, 40),
    "graded": 10.0 ** -np.arange(16),
    "all equal": np.ones(12),
    "repeated": np.array([5, 5, 5, 3, 3, 1, 1, 1, 1, 0, 0]),
    "nearly repeated": 1
    + np.array([0, 1e-15, 1e-14, 1e-13, 1e-12, 1e-11, 1e-9, 1e-6, 1e-3]),
    "low rank": np.array([7, 2] + [0] * 30),
    "one dimension": np.array([3]),
}


def make_covariance_matrix(eigenvalues: np.ndarray, seed: int) -> np.ndarray:
    """Build a covariance matrix with the given eigenvalues. Seed 0 keeps it diagonal to exercise exact zero pivots."""
    size = len(eigenvalues)
    rotation = (
        np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
        if seed
        else np.eye(size)
    )
    return rotation * eigenvalues @ rotation.T


def reference_whitening(
    vectors: np.ndarray, components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return whitened coordinates and explained variance ratios.

    Each component is oriented so that its largest-magnitude entry is positive.
    """
    centred = vectors - vectors.mean(axis=0)
    eigenvalues, axes = np.linalg.eigh(centred.T @ centred / len(vectors))
    variance_ratios, eigenvalues, axes = (
        array[..., ::-1][..., :components]
        for array in (eigenvalues / eigenvalues.sum(), eigenvalues, axes)
    )
    return (
        centred
        @ (
            axes
            * np.sign(axes[np.abs(axes).argmax(axis=0), range(components)])
            / np.sqrt(eigenvalues)
        ),
        variance_ratios,
    )


def test_counts_eigenvalues_above_shift():
    matrix = Tridiagonal(make_covariance_matrix(np.arange(30), seed=1))
    assert [matrix.count_above(value - 0.5) for value in range(31)] == list(
        range(30, -1, -1)
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_sorted_orthonormal_and_accurate(name):
    eigenvalues = np.sort(SPECTRA[name])[::-1].astype(float)
    expected = eigenvalues[eigenvalues > MIN_VARIANCE_RATIO * eigenvalues.sum()]
    for seed in range(25):
        covariance = make_covariance_matrix(eigenvalues, seed)
        actual, eigenvectors, _ = map(
            np.array, zip(*leading_eigenpairs(covariance, 99, MIN_VARIANCE_RATIO))
        )
        assert actual == pytest.approx(expected, abs=1e-13 * eigenvalues.sum())
        assert (
            np.abs(eigenvectors @ eigenvectors.T - np.eye(len(expected))).max() < 1e-14
        )
        assert (
            np.abs(eigenvectors @ covariance - actual[:, None] * eigenvectors).max()
            < 1e-13 * eigenvalues.sum()
        )


def test_isolated_eigenvalues_converge_faster_than_bisection():
    steps = [
        pair.steps
        for pair in leading_eigenpairs(
            make_covariance_matrix(SPECTRA["spread"], 2), 8, MIN_VARIANCE_RATIO
        )
    ]
    assert max(steps) <= 9


def test_whitening_skips_invalid_vectors_and_stays_accurate_with_large_mean(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) + 1e8
    vectors[200:] = vectors[0]
    rows = [
        (None if i == 7 else i % 290, vector)
        for i, vector in enumerate(vectors.tolist())
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        *([1.0] * 11 + [last] for last in (None, math.nan, math.inf, -math.inf)),
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(
            rows + [(900, vector) for vector in invalid_vectors], SCHEMA
        )
    )

    whitening = fit_whitening(df, components=5)
    whitened_df, (coordinates, variance_ratios) = whiten(
        df, whitening
    ), reference_whitening(vectors - 1e8, 5)
    actual = whitened_df.collect()
    assert [row.vec_id for row in actual] == [vec_id for vec_id, _ in rows]
    assert np.array([row.embedding for row in actual]) == pytest.approx(
        coordinates, abs=1e-7
    )
    assert whitening.explained == pytest.approx(variance_ratios, rel=1e-12)
    assert identity_error(whitened_df) < 1e-12 < 1 < identity_error(df)
    assert_documents_intact(whitened_df, df)
    assert whiten(df.select("embedding"), whitening).collect() == [
        (row.embedding,) for row in actual
    ]


@pytest.mark.parametrize(
    ("vectors", "components", "deviations"),
    [
        ([[0.1, 0.7, 0.3]] * 3, 0, set()),
        ([[0.0, 0.0, 0.0], [1.0, 0.0, 0.0], None], 1, {1024**2}),
        ([[1e7, 0.0], [0.0, 0.0]], 1, {None}),
        ([[3e38, 0.0], [0.0, 3e38], [0.0, 0.0]], 2, {None}),
    ],
)
def test_component_count_matches_rank_for_degenerate_or_huge_vectors(
    spark, tmp_path, vectors, components, deviations
):
    spark.createDataFrame(list(enumerate(vectors)), SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    actual = whitened_embeddings(spark, str(tmp_path)).collect()
    assert len(actual) == components * sum(vector is not None for vector in vectors)
    assert {row.deviation for row in actual} == deviations
    assert all(row.identity_error < 1e-12 for row in actual)


def test_wide_deviation_is_exact_beyond_int64_range(spark, tmp_path):
    vectors = np.random.default_rng(8).integers(-(10**4), 10**4, size=(300, 3)).tolist()
    rows = [
        (vec_id, [float(entry) for entry in vector])
        for vec_id, vector in enumerate(vectors)
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    sums = list(map(sum, zip(*vectors)))
    expected = [
        sum((1024 * (300 * x - total)) ** 2 for x, total in zip(vector, sums))
        for vector in vectors
    ]
    assert min(expected) < 2**63 < max(expected)
    actual = sorted(
        whitened_embeddings(spark, str(tmp_path)).filter("component = 1").collect()
    )
    assert [(row.deviation, row.wide_deviation) for row in actual] == [
        (n if n < 2**63 else None, n) for n in expected
    ]


def test_deviations_are_exact_for_a_trillion_vectors(spark):
    count, rng = 10**12, np.random.default_rng(9)
    sums = rng.integers(99_900 * count, 100_100 * count, size=768).tolist()
    vector = rng.integers(99_000, 101_000, size=768).tolist()
    actual = _compute_deviations(
        spark.createDataFrame([(1, [float(x) for x in vector])], SCHEMA), count, sums
    )
    assert (
        actual.first().wide_deviation
        == sum((count * x - total) ** 2 for x, total in zip(vector, sums))
        > 10**32
    )
