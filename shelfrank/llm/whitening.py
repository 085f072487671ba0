"""PCA whitening of embeddings, using a covariance matrix that is exact until eigendecomposition.

Vectors are integer-valued. Tasks subtract an integer close to the mean and accumulate only sums of
squares: for each dimension, and for the sum of each pair of dimensions. The polarisation identity

    cov(a, b) = (var(a + b) - var(a) - var(b)) / 2

then gives all covariances. There is no intermediate rounding, so subtraction loses no precision
and the result is independent of both partitioning and the vectors' offset from the origin. Only
partial sums are shuffled, and the data collected scales with the dimension, not the row count.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from shelfrank.shipping import ship_package
from shelfrank.sources.scratch import materialize

# Capped because the covariance matrix is decomposed on the driver.
MAX_DIMENSIONS = 4_096

# Eigenvalues below this fraction of the largest are treated as rounding noise.
_NOISE_TOLERANCE = 1e-12
# Arbitrary-precision sums are shuffled as digits of this many bits, each summed as a decimal.
_DIGIT_BITS = 62
_DECIMAL_DIGITS = 38
_WIDE_DECIMAL_TYPE = f"decimal({_DECIMAL_DIGITS},0)"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted whitening model: vector count ``n``, per-dimension ``sums`` and top principal axes.

    ``axes`` has one unit eigenvector per column, ordered by descending eigenvalue (``variances``).
    """

    n: int
    sums: Sequence[int]
    variances: np.ndarray
    axes: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, or 0 if the total variance is 0."""
        return self.variances / (self.total_variance or 1)

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Return ``vec_id``, ``deviation`` and ``whitened`` for each valid row, without a shuffle.

        ``whitened`` is the centred vector projected onto each axis and divided by that axis's
        standard deviation, or 0 on a zero-variance axis. ``deviation`` is exactly ``n ** 2`` times
        the squared distance from the mean, as a decimal, or null if it exceeds 38 digits.
        """
        ship_package(vectors.sparkSession)
        broadcast_model = vectors.sparkSession.sparkContext.broadcast(self)

        @arrow_udf(f"deviation {_WIDE_DECIMAL_TYPE}, whitened array<double>")
        def whiten(column: pa.Array) -> pa.Array:
            return broadcast_model.value._whiten(column)

        valid_df = _complete(vectors).filter(size("vector") == len(self.sums))
        return valid_df.select("vec_id", whiten("vector").alias("new")).select(
            "vec_id", "new.*"
        )

    def _whiten(self, column: pa.Array) -> pa.Array:
        centre, remainder = _floor_mean_and_remainder(self.n, self.sums)
        centred = _centre_vectors(column, centre, max(len(self.sums), self.n))
        sq_norms = (centred * centred).sum(axis=1)
        dot_products = centred @ remainder.astype(centred.dtype)
        deviations = self.n * (
            self.n * sq_norms.astype(object) - 2 * dot_products.astype(object)
        )
        deviations += remainder @ remainder
        deviations[deviations >= 10**_DECIMAL_DIGITS] = None

        stds = np.sqrt(np.where(self.variances > 0, self.variances, np.inf))
        whitened = (
            (centred.astype(float) - (remainder / self.n).astype(float))
            @ self.axes
            / stds
        )
        offsets = np.arange(len(column) + 1) * len(stds)
        columns = {
            "deviation": pa.array(deviations.tolist(), pa.decimal128(_DECIMAL_DIGITS)),
            "whitened": pa.ListArray.from_arrays(offsets, whitened.ravel() + 0.0),
        }
        return pa.record_batch(columns).to_struct_array()


def quantize_embedding(embedding: Column | str, steps_per_unit: int = 64) -> Column:
    """Quantize an embedding to integers by scaling by ``steps_per_unit`` and rounding down.

    An element becomes null if it is null, non-finite, or at least 2 ** 62 in magnitude once scaled.
    """

    def quantize(element: Column) -> Column:
        scaled = element.cast("double") * steps_per_unit
        return when(F.abs(scaled) < 2.0**62, floor(scaled))

    return F.transform(embedding, quantize)


def fit_whitening(vectors: DataFrame, n_components: int = 32) -> WhiteningModel:
    """Fit a whitening model on all of ``vectors`` (``vec_id``, ``vector`` of longs) in two scans.

    Uses the population covariance (divisor ``n``). Keeps ``n_components`` axes, capped at the
    number of dimensions, each oriented so that its largest-magnitude element is positive. Axes with
    tied variances form an arbitrary basis of their eigenspace.

    A vector is invalid if it is null, is empty, contains a null, or does not have the most common
    length (the shorter on a tie). All valid rows are used, including duplicates and rows with a
    null id. Other columns are ignored, regardless of name. With no valid rows, the model has no
    axes and its transform returns no rows.
    """
    if n_components < 1:
        raise ValueError("n_components must be positive")
    complete_df = _complete(vectors).select("vector")
    n, sums = _count_and_sums(complete_df)
    covariance = _covariance(complete_df.filter(size("vector") == len(sums)), n, sums)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:n_components], axes[:, ::-1][:, :n_components]
    signs = [np.sign(axis[np.abs(axis).argmax()]) for axis in axes.T]
    variances = np.where(
        variances > _NOISE_TOLERANCE * variances.max(initial=0), variances, 0.0
    )
    return WhiteningModel(n, sums, variances, axes * signs, covariance.trace())


def identity_error(whitened_df: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    Zero-variance axes cannot be whitened and are excluded.
    """
    rank = np.count_nonzero(model.variances)
    if not rank:
        return 0.0
    sum_products = partial(_partial_product_sums, rank)
    partial_sums = whitened_df.select("whitened").mapInArrow(
        sum_products, "cell long, total double"
    )
    totals = partial_sums.groupBy("cell").sum("total").toArrow().sort_by("cell")
    moments = totals.column(1).to_numpy().reshape(rank + 1, rank + 1)
    moments = moments / moments[0, 0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(rank)).max())


def fit_transform_whitening(vectors: DataFrame, n_components: int = 32) -> DataFrame:
    """Fit and apply whitening, returning one row per valid vector and 1-based ``component``.

    Each row has the ``whitened`` value, ``vec_id``, the valid row count ``n``, the vector's
    ``deviation`` (null if it overflows a long), the component's ``explained`` variance ratio,
    and the ``identity_error`` of the whole result. See ``fit_whitening`` for how invalid and
    duplicate rows are handled.
    """
    model = fit_whitening(vectors, n_components)
    whitened_df = materialize(model.transform(vectors), "whitened")
    explained = array(*map(lit, model.explained.tolist())).cast("array<double>")
    base_cols = "vec_id", col("deviation").try_cast("long")
    return whitened_df.select(
        *base_cols, posexplode("whitened").alias("axis", "whitened")
    ).select(
        "vec_id",
        (col("axis") + 1).alias("component"),
        lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[col("axis")].alias("explained"),
        lit(identity_error(whitened_df, model)).alias("identity_error"),
    )


def _complete(vectors: DataFrame) -> DataFrame:
    wrapped_df = vectors.select(
        "vec_id", array(col("vector").cast("array<long>")).alias("one")
    )
    complete = F.filter(
        "one", lambda vector: (size(vector) > 0) & forall(vector, isnotnull)
    )
    # Use explode instead of a row filter, which would re-evaluate a derived vector column.
    return wrapped_df.select("vec_id", explode(complete).alias("vector"))


def _count_and_sums(complete_df: DataFrame) -> tuple[int, list[int]]:
    """Return the count and per-dimension sums of the vectors with the most common length."""
    elements = complete_df.select(size("vector").alias("length"), posexplode("vector"))
    by_position = elements.filter(col("pos") < MAX_DIMENSIONS).groupBy("length", "pos")
    stats = (
        by_position.agg(
            count("*").alias("n"),
            F.sum(col("col").cast(_WIDE_DECIMAL_TYPE)).alias("total"),
        )
        .groupBy("length", "n")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"].alias("sums"))
        .orderBy(desc("n"), "length")
        .first()
    )
    if stats and stats.length > MAX_DIMENSIONS:
        raise ValueError(
            f"Vectors of {stats.length} entries exceed {MAX_DIMENSIONS} dimensions"
        )
    return (stats.n, list(map(int, stats.sums))) if stats else (0, [])


def _covariance(valid_df: DataFrame, n: int, sums: Sequence[int]) -> np.ndarray:
    """Compute the covariance matrix by polarisation, rounding each entry only once at the end."""
    ship_package(valid_df.sparkSession)
    centre, remainder = _floor_mean_and_remainder(n, sums)
    digits = valid_df.mapInArrow(
        partial(_partial_square_sums, centre), "cell long, place long, digit long"
    )
    digit_sums = (
        digits.groupBy("cell", "place")
        .agg(F.sum(col("digit").cast(_WIDE_DECIMAL_TYPE)))
        .toArrow()
    )
    i, j = np.triu_indices(len(sums))
    square_sums = np.zeros(len(i), object)
    for batch in digit_sums.to_batches():
        for cell, place, total in zip(*batch.to_pydict().values()):
            square_sums[cell] += int(total) << _DIGIT_BITS * place

    # Variances scaled by n squared: of one dimension on the diagonal, of the sum of two elsewhere.
    is_pair = i != j
    variances = (
        n * square_sums - (remainder[i] + np.where(is_pair, remainder[j], 0)) ** 2
    )
    diagonal = variances[~is_pair]
    scaled_covariance = np.where(
        is_pair, variances - diagonal[i] - diagonal[j], 2 * variances
    )
    covariance = np.empty((len(sums), len(sums)))
    covariance[i, j] = covariance[j, i] = scaled_covariance / (2 * n * n)
    return covariance


def _floor_mean_and_remainder(
    n: int, sums: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each dimension's floored mean and the remainder of dividing its sum by ``n``."""
    exact_sums = np.array(sums, object)
    return exact_sums // n, exact_sums % n


def _centre_vectors(column: pa.Array, centre: np.ndarray, n_terms: int) -> np.ndarray:
    """Subtract ``centre``, using Python ints if summing ``n_terms`` squares could overflow int64."""
    vectors = column.flatten().to_numpy().reshape(len(column), len(centre))
    bound = max(
        *(vectors.max(axis=0) - centre), *(centre - vectors.min(axis=0)), len(centre)
    )
    fits_int64 = n_terms * (2 * bound) ** 2 < 2**63
    return vectors - (centre.astype(np.int64) if fits_int64 else centre)


def _partial_square_sums(centre: np.ndarray, batches: Batches) -> Batches:
    """Yield a partition's upper-triangle sums of squares: dimensions on the diagonal, else pairs."""
    totals = np.zeros(len(centre) * (len(centre) + 1) // 2, object)
    for batch in batches:
        dimensions = np.ascontiguousarray(
            _centre_vectors(batch["vector"], centre, len(batch)).T
        )
        rows = []
        for place, dimension in enumerate(dimensions):
            terms = dimensions[place:] + dimension
            terms[0] = dimension
            rows.append(np.einsum("ij,ij->i", terms, terms))
        totals += np.concatenate(rows).astype(object)
    for place in range(-(-totals.max(initial=0).bit_length() // _DIGIT_BITS)):
        digits = (totals >> _DIGIT_BITS * place & (1 << _DIGIT_BITS) - 1).astype(
            np.int64
        )
        cells = np.flatnonzero(digits)
        places = np.full(len(cells), place)
        yield pa.record_batch({"cell": cells, "place": places, "digit": digits[cells]})


def _partial_product_sums(rank: int, batches: Batches) -> Batches:
    """Yield a partition's Gram matrix for a constant 1 and the first ``rank`` components."""
    totals = np.zeros((rank + 1, rank + 1))
    for batch in batches:
        values = batch["whitened"].flatten().to_numpy().reshape(len(batch), -1)
        terms = np.column_stack([np.ones(len(batch)), values[:, :rank]])
        totals += terms.T @ terms
    yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})
