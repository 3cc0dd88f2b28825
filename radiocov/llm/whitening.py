"""PCA whitening: project embeddings onto their principal components and scale to unit variance.

The covariance matrix is never materialised. To multiply it by a block of directions, each task
centres its own vectors ``X`` and computes ``X' (X block)``, and Spark sums the partial results. The
Jacobi-Davidson method needs only these products, so time and memory are linear in the dimension.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import forall, size, when

from radiocov.llm.arrays import to_list_array, counts_to_offsets
from radiocov.llm.frames import column, iter_slices, with_arrow_columns
from radiocov.llm.jacobi_davidson import largest_eigenpairs

# Above this, sums of squared variances could overflow a double.
_MAX_ABS_VALUE = 1e60


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and contains only finite values of magnitude at most 1e60."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) <= _MAX_ABS_VALUE)
    return all_finite.eqNullSafe(True)


def _as_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to ``dimension``."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


@dataclass(frozen=True, eq=False)
class CompensatedMean:
    """A mean and its rounding error, to preserve precision when centring data far from the origin."""

    rounded: np.ndarray
    rest: np.ndarray

    def centre(self, matrix: np.ndarray) -> np.ndarray:
        return (matrix - self.rounded) - self.rest


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """PCA fit of ``count`` vectors, with ``components`` as columns in descending variance order."""

    count: int
    mean: CompensatedMean
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance


@dataclass(frozen=True, eq=False)
class _DistributedMatrix:
    """Vectors cached on the executors as dense row blocks, for repeated passes."""

    blocks: DataFrame
    count: int
    dimension: int

    def average(
        self, block_sum_fn: Callable[[np.ndarray], np.ndarray], *shape: int
    ) -> np.ndarray:
        """Sum ``block_sum_fn`` over all blocks in one pass and divide by the number of vectors."""
        dimension = self.dimension
        num_elements = math.prod(shape)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape)
            for block in (block for batch in batches for block in batch["block"]):
                total += block_sum_fn(
                    np.frombuffer(block.as_buffer()).reshape(-1, dimension)
                )
            yield pa.record_batch(
                {"cell": np.arange(num_elements), "total": total.ravel()}
            )

        if not num_elements:
            return np.zeros(shape)
        partial_sums = self.blocks.mapInArrow(
            sum_partition, "cell bigint, total double"
        )
        sums = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        return sums.sort_by("cell")["total"].to_numpy().reshape(shape) / self.count

    def mean(self) -> CompensatedMean:
        rounded = self.average(lambda rows: rows.sum(axis=0), self.dimension)
        return CompensatedMean(
            rounded,
            self.average(lambda rows: (rows - rounded).sum(axis=0), len(rounded)),
        )

    def covariance_times(self, mean: CompensatedMean, block: np.ndarray) -> np.ndarray:
        def compute_partial_product(rows: np.ndarray) -> np.ndarray:
            centred = mean.centre(rows)
            return centred.T @ (centred @ block)

        return self.average(compute_partial_product, *block.shape)


@contextmanager
def _cache_vector_blocks(
    rows: DataFrame, vector_col: str
) -> Iterator[_DistributedMatrix]:
    """Cache the valid vectors as blocks, preserving lineage so that lost blocks can be recomputed."""
    vector = column(vector_col)
    vectors = rows.filter(is_valid_vector(vector)).select(
        vector.cast("array<double>").alias("vector")
    )
    count, dimension = vectors.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 0)"
    ).first()

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for list_array in (batch["vector"] for batch in batches):
            for row_slice in iter_slices(list_array, 1 << 17):
                yield pa.record_batch(
                    {"block": [_as_matrix(list_array[row_slice], dimension).tobytes()]}
                )

    blocks = vectors.mapInArrow(pack_blocks, "block binary").persist()
    try:
        yield _DistributedMatrix(blocks, count, dimension)
    finally:
        blocks.unpersist()


def fit_whitening(
    rows: DataFrame, *, components: int = 32, vector_col: str = "embedding"
) -> WhiteningModel:
    """Fit the top principal components of the valid vectors, using the population covariance.

    Null vectors and those with null or non-finite entries are skipped, duplicates are all counted,
    and shorter vectors are zero-padded. Zero-variance directions cannot be whitened, so the model
    may have fewer components than requested, and has none for empty input or identical vectors.
    Components with equal variance form an arbitrary orthonormal basis of their eigenspace.
    """
    if components < 1:
        raise ValueError("at least one component is needed")
    with _cache_vector_blocks(rows, vector_col) as matrix:
        mean = matrix.mean()
        feature_variances = matrix.average(
            lambda rows: (mean.centre(rows) ** 2).sum(axis=0), matrix.dimension
        )
        if not feature_variances.any():
            return WhiteningModel(
                matrix.count, mean, np.empty((matrix.dimension, 0)), np.empty(0), 0.0
            )
        variances, eigenvectors, tolerance = largest_eigenpairs(
            lambda block: matrix.covariance_times(mean, block),
            matrix.dimension,
            components,
        )
    has_variance = variances > tolerance
    return WhiteningModel(
        matrix.count,
        mean,
        eigenvectors[:, has_variance],
        variances[has_variance],
        feature_variances.sum(),
    )


def whiten(
    rows: DataFrame, model: WhiteningModel, *, vector_col: str = "embedding"
) -> DataFrame:
    """Add a ``whitened`` column with each vector's standardised components, without a shuffle.

    The column is null for vectors that are invalid or longer than the model's input dimension. All
    rows are preserved, including duplicates, and empty input returns an empty DataFrame.
    """
    dimension, num_components = model.components.shape
    projection = model.components / np.sqrt(model.variances)

    def project(vectors: pa.ListArray) -> list:
        whitened = model.mean.centre(_as_matrix(vectors, dimension)) @ projection
        list_array = to_list_array(
            whitened.ravel(), counts_to_offsets(np.full(len(vectors), num_components))
        )
        return [
            list_array.take(
                pa.array(np.arange(len(list_array)), mask=np.asarray(vectors.is_null()))
            )
        ]

    vector = column(vector_col)
    valid_vector = when(is_valid_vector(vector) & (size(vector) <= dimension), vector)
    return with_arrow_columns(
        rows, project, "whitened array<double>", valid_vector.cast("array<double>")
    )


def identity_error(rows: DataFrame, *, vector_col: str = "whitened") -> float:
    """Return the maximum absolute entry of (covariance - identity), or 0 if no vector is valid."""
    with _cache_vector_blocks(rows, vector_col) as matrix:
        identity = np.eye(matrix.dimension)
        return float(
            abs(matrix.covariance_times(matrix.mean(), identity) - identity).max(
                initial=0
            )
        )
