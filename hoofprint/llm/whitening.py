"""PCA whitening: project embeddings onto their leading principal components, each scaled to unit variance.

The mean and covariance are aggregated on the executors in two passes. Only these statistics, whose size depends
solely on the embedding dimension, are collected to the driver, where `spectrum` computes the components.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hoofprint.functions.sql import aliased_columns
from hoofprint.llm.batches import lists_of, map_column, slice_batches
from hoofprint.llm.spectrum import leading_eigenpairs

# Components below this explained variance ratio are mostly rounding error, which scaling would amplify.
MIN_VARIANCE_RATIO = 1e-11


@dataclass(frozen=True)
class Moments:
    """The count, mean and population covariance of a set of vectors."""

    count: int
    mean: np.ndarray
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform. `components` has one component per column, in descending order of variance."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def filter_finite_vectors(df: DataFrame, dimension: int | None = None) -> DataFrame:
    """Keep rows whose `embedding` is non-empty, contains only finite values and has length `dimension`, if given."""
    has_valid_size = "size(embedding) > 0" + (
        "" if dimension is None else f" AND size(embedding) = {dimension}"
    )
    is_bounded = "array_min(embedding) > double('-Infinity') AND array_max(embedding) < double('Infinity')"
    # array_contains returns null for an array with a null and no NaN, so those rows are dropped too.
    # These functions all support codegen, unlike a higher-order function with a lambda.
    return df.filter(
        f"{has_valid_size} AND {is_bounded} AND NOT array_contains(embedding, double('NaN'))"
    )


def as_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    return (
        vectors.flatten()
        .cast(pa.float64(), safe=False)
        .to_numpy()
        .reshape(len(vectors), dimension)
    )


def _sum_by_dimension(
    df: DataFrame, aggregate_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply `aggregate_fn` to batches of equal-length vectors and return the `total` per `dimension` and `entry`."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in slice_batches(batches, "embedding"):
            dimensions = batch["embedding"].value_lengths().to_numpy()
            for dimension in np.unique(dimensions).tolist():
                totals[dimension] += aggregate_fn(
                    as_matrix(
                        batch["embedding"].filter(dimensions == dimension), dimension
                    )
                )
        for dimension, total in totals.items():
            indices = np.arange(len(total))
            yield pa.record_batch(
                {
                    "dimension": np.full_like(indices, dimension),
                    "entry": indices,
                    "value": total,
                }
            )

    partial_sums_df = df.select("embedding").mapInArrow(
        sum_partition, "dimension bigint, entry bigint, value double"
    )
    return partial_sums_df.groupBy("dimension", "entry").agg(
        *aliased_columns(total="sum(value)")
    )


def moments(df: DataFrame) -> Moments:
    """Compute the count, mean and covariance of the finite vectors with the most common dimension.

    Ties go to the highest dimension, and duplicate rows are all counted. Vectors are centred before multiplication,
    so a large mean causes no loss of precision. The input is scanned twice; materialize it first if it is expensive
    to compute.
    """
    counts_and_sums_df = _sum_by_dimension(
        filter_finite_vectors(df),
        lambda matrix: np.append(len(matrix), matrix.sum(axis=0)),
    )
    sorted_totals = aliased_columns(
        totals="sort_array(collect_list(struct(entry, total))).total"
    )
    most_common_expr = "max_by(totals, struct(totals[0], dimension))"
    totals = (
        counts_and_sums_df.groupBy("dimension")
        .agg(*sorted_totals)
        .selectExpr(most_common_expr)
        .first()[0]
    )
    if not totals:
        return Moments(0, np.empty(0), np.empty((0, 0)))
    count = int(totals[0])
    dimension = len(totals) - 1
    mean = np.array(totals[1:]) / totals[0]
    upper_mask = np.triu(np.ones((dimension, dimension), bool))

    def compute_centred_sums(matrix: np.ndarray) -> np.ndarray:
        centred = matrix - mean
        return np.concatenate([centred.sum(axis=0), (centred.T @ centred)[upper_mask]])

    centred_sums = (
        _sum_by_dimension(filter_finite_vectors(df, dimension), compute_centred_sums)
        .drop("dimension")
        .toArrow()
        .sort_by("entry")
    )
    # The mean of the centred vectors corrects the rounding error in the first-pass mean.
    mean_correction, products = np.split(
        centred_sums["total"].to_numpy() / count, [dimension]
    )
    covariance = np.zeros(upper_mask.shape)
    covariance[upper_mask] = covariance.T[upper_mask] = products
    return Moments(
        count,
        mean + mean_correction,
        covariance - np.outer(mean_correction, mean_correction),
    )


def fit_whitening(
    df: DataFrame, components: int, min_variance_ratio: float = MIN_VARIANCE_RATIO
) -> Whitening:
    """Fit a whitening transform with at most `components` components to the vectors selected by `moments`.

    Zero-variance directions cannot be scaled, so n vectors yield at most n - 1 components, and identical vectors or
    empty input yield none. Components with equal variance form an arbitrary orthonormal basis of their eigenspace.
    """
    stats = moments(df)
    eigenpairs = leading_eigenpairs(stats.covariance, components, min_variance_ratio)
    eigenvectors = np.array([pair.vector for pair in eigenpairs]).reshape(
        len(eigenpairs), len(stats.mean)
    )
    return Whitening(
        stats, np.array([pair.value for pair in eigenpairs]), eigenvectors.T
    )


def whiten(df: DataFrame, whitening: Whitening) -> DataFrame:
    """Replace `embedding` with its whitened coordinates, preserving all other columns.

    Rows are dropped if the vector is null, contains a null or non-finite value, or does not match the fitted dimension.
    """
    mean = whitening.moments.mean
    projection = whitening.components / np.sqrt(whitening.variances)

    def project(vectors: pa.ListArray) -> list[pa.ListArray]:
        coordinates = (as_matrix(vectors, len(mean)) - mean) @ projection
        return [
            lists_of(
                coordinates.ravel(), np.arange(len(vectors) + 1) * projection.shape[1]
            )
        ]

    packed_df = filter_finite_vectors(df, len(mean)).selectExpr(
        "struct(* EXCEPT (embedding)) AS others", "embedding"
    )
    projected_df = map_column(
        packed_df, "embedding", project, "embedding array<double>"
    )
    return projected_df.select(
        *(name if name == "embedding" else f"others.`{name}`" for name in df.columns)
    )


def identity_error(whitened_df: DataFrame) -> float:
    """Return the maximum absolute difference between the `embedding` covariance over all rows and the identity."""
    covariance = moments(whitened_df).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
