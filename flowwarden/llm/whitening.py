"""PCA whitening of embeddings via shifted CholeskyQR (Fukaya, Kannan, Nakatsukasa, Yamamoto and Yanagisawa, 2020).

Forming a covariance matrix squares the condition number, losing the low-variance directions that whitening amplifies
most. This module computes a QR factorisation of the centred rows X instead. Each pass aggregates the Gram matrix of
the partially orthogonalised rows, and its Cholesky factor adds one triangular solve to the next pass. A diagonal
shift prevents breakdown while the matrix is ill-conditioned. The product of the factors is R, which has the same
singular values and right singular vectors as X.

Q is never materialised and no rows are shuffled. Each pass collects one d x d matrix, for embedding dimension d.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    floor,
    get,
    lit,
    posexplode,
    size,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from flowwarden.llm.sums import sum_over_batches
from flowwarden.llm.tables import read_corpus, select_joined_columns
from flowwarden.llm.words import concat_ranges
from flowwarden.session import new_work_path, broadcast_value
from flowwarden.sources.tables import DataLocation

# Limits the size of the matrices that are broadcast and collected.
MAX_DIMENSIONS = 8_192

_MACHINE_EPSILON = np.finfo(np.float64).eps
# Each pass reduces the condition number by a factor of at least 1,000, so this is enough for double precision.
_MAX_PASSES = 6
# A Gram matrix with a condition number below this is factored to full accuracy without a shift.
_CONDITION_THRESHOLD = 8.0


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening model fitted on `rows` vectors, with their `mean` and principal `components`.

    `components` holds one unit vector per row, in descending order of variance. `deviations` holds their population
    standard deviations, and `explained` their explained variance ratios.
    """

    rows: int
    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    explained: np.ndarray

    def transform(self, spark: SparkSession, vector: Column) -> Column:
        """Project a vector onto the components and scale to unit variance. Invalid vectors yield null."""
        get_model = broadcast_value(spark, self)

        @arrow_udf("array<double>")
        def whiten(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = get_model()
            for vectors in batches:
                values = (
                    (_as_matrix(vectors, len(model.mean)) - model.mean)
                    @ model.components.T
                    / model.deviations
                )
                offsets = np.arange(len(values) + 1) * values.shape[1]
                yield pa.ListArray.from_arrays(
                    offsets, values.ravel(), mask=vectors.is_null()
                )

        vector = vector.cast("array<double>")
        return whiten(when(is_valid_vector(vector), F.slice(vector, 1, len(self.mean))))


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector of doubles is non-null and has only non-null, finite elements.

    `array_contains` returns null if there is no match and an element is null. Unlike a higher-order function, it
    supports code generation.
    """
    has_nan, has_pos_inf, has_neg_inf = (
        array_contains(vector, value) for value in (np.nan, np.inf, -np.inf)
    )
    return (has_nan | has_pos_inf | has_neg_inf).eqNullSafe(False)


def fit_whitening(
    embeddings: DataFrame, components: int | None = None
) -> WhiteningModel:
    """Fit a whitening model on the `embedding` column, keeping at most `components` components (default: all).

    Null vectors and vectors with null or non-finite elements are skipped. Shorter vectors, including empty ones, are
    zero-padded, and rows are not deduplicated. Directions whose variance is only rounding error cannot be whitened
    and are dropped, so an empty table or identical rows yield no components. Components with equal variance form an
    arbitrary orthogonal basis of their subspace. Each component's largest-magnitude element is positive. Other
    columns are ignored.
    """
    vectors = embeddings.select(
        embeddings["embedding"].cast("array<double>").alias("vector")
    )
    vectors = vectors.where(is_valid_vector(col("vector")))
    max_abs = "nvl(max(greatest(array_max(vector), -array_min(vector))), 0)"
    rows, dim, max_abs = vectors.selectExpr(
        "count(*)", "nvl(max(size(vector)), 0)", max_abs
    ).first()
    if dim > MAX_DIMENSIONS:
        raise ValueError(
            f"a vector has {dim} entries, and at most {MAX_DIMENSIONS} can be whitened"
        )
    if not max_abs:
        return WhiteningModel(
            rows, np.zeros(dim), np.zeros((0, dim)), np.zeros(0), np.zeros(0)
        )

    # Scaling by a power of two is exact, and prevents overflow or underflow when elements are squared.
    scale = np.ldexp(0.5, np.frexp(max_abs)[1])
    mean = (
        sum_over_batches(
            vectors,
            lambda batch: (_as_matrix(batch[0], dim) / scale).sum(axis=0),
            (dim,),
        )
        / rows
    )
    _, sigma, vt = np.linalg.svd(_triangular_factor(vectors, scale, mean, rows))
    tolerance = (
        8 * dim * _MACHINE_EPSILON * max(sigma[0], np.sqrt(rows) * np.linalg.norm(mean))
    )
    selected = np.flatnonzero(sigma > tolerance)[:components]
    signs = np.sign(vt[selected, np.abs(vt[selected]).argmax(axis=1)])
    stddevs = sigma[selected] / np.sqrt(rows) * scale
    variance_ratios = sigma[selected] ** 2 / (sigma**2).sum()
    return WhiteningModel(
        rows, mean * scale, vt[selected] * signs[:, None], stddevs, variance_ratios
    )


def whiten_embeddings(embeddings: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add a `whitened` column computed from `embedding`. An existing one is renamed to `input_whitened`.

    The result is null for vectors that `fit_whitening` would skip. Elements beyond the fitted dimensions are ignored.
    """
    whitened = model.transform(embeddings.sparkSession, embeddings["embedding"])
    return select_joined_columns(embeddings, embeddings, whitened=whitened)


def identity_error(whitened: DataFrame, dim: int) -> float:
    """Return the maximum absolute difference between the covariance of `whitened` and the identity, or 0 if empty."""

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.insert(_as_matrix(batch[0].drop_null(), dim), 0, 1, axis=1)
        return augmented.T @ augmented

    sums = sum_over_batches(
        whitened.select("whitened"), compute_moments, (dim + 1, dim + 1)
    )
    if not (dim and sums[0, 0]):
        return 0.0
    means = sums / sums[0, 0]
    return float(
        np.abs(means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]) - np.eye(dim)).max()
    )


def _as_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Convert vectors to a matrix with one zero-padded row per vector."""
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    if len(values) == len(vectors) * dim:
        return values.reshape(len(vectors), dim)
    matrix = np.zeros((len(vectors), dim))
    matrix.ravel()[concat_ranges(np.arange(len(vectors)) * dim, lengths)] = values
    return matrix


def _triangular_factor(
    vectors: DataFrame, scale: float, mean: np.ndarray, rows: int
) -> np.ndarray:
    """Compute the R factor of the QR factorisation of the centred rows, in units of `scale`."""
    factors: list[np.ndarray] = []
    gram = _gram_pass(vectors, scale, mean, factors)
    while gram.any() and len(factors) + 1 < _MAX_PASSES:
        factors.append(shifted_cholesky(gram, rows))
        gram = _gram_pass(vectors, scale, mean, factors)
        nonzero_dims = np.flatnonzero(gram.diagonal())
        if (
            np.linalg.cond(gram[np.ix_(nonzero_dims, nonzero_dims)])
            < _CONDITION_THRESHOLD
        ):
            break
    return reduce(np.matmul, reversed(factors), _unshifted_cholesky(gram))


def _gram_pass(
    vectors: DataFrame, scale: float, mean: np.ndarray, factors: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute `Q.T @ Q`, where Q is the centred rows after a triangular solve with each factor in turn."""
    get_factors = broadcast_value(vectors.sparkSession, factors)

    def compute_gram(batch: pa.RecordBatch) -> np.ndarray:
        q = reduce(
            solve_triangular,
            get_factors(),
            _as_matrix(batch[0], len(mean)) / scale - mean,
        )
        return q.T @ q

    return sum_over_batches(vectors, compute_gram, (len(mean), len(mean)))


def solve_triangular(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Solve `Q @ upper = rows` for Q by recursive block substitution."""
    if (half := len(upper) // 2) == 0:
        return rows / upper[0, 0]
    left = solve_triangular(rows[:, :half], upper[:half, :half])
    return np.hstack(
        (
            left,
            solve_triangular(
                rows[:, half:] - left @ upper[:half, half:], upper[half:, half:]
            ),
        )
    )


def shifted_cholesky(gram: np.ndarray, rows: int) -> np.ndarray:
    """Return the upper Cholesky factor of a Gram matrix after a diagonal shift that exceeds its rounding error.

    The error almost always grows with the square root of the row count. If the factorisation still fails, it is
    retried with a larger shift.
    """
    dim = len(gram)
    shift = 11 * (np.sqrt(rows) + dim + 1) * _MACHINE_EPSILON * np.trace(gram)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(dim), upper=True)
        except np.linalg.LinAlgError:
            shift *= 10


def _unshifted_cholesky(gram: np.ndarray) -> np.ndarray:
    """Return an upper triangular R such that `R.T @ R` equals `gram`, even if `gram` is rank-deficient."""
    try:
        return np.linalg.cholesky(gram, upper=True)
    except np.linalg.LinAlgError:
        eigenvalues, eigenvectors = np.linalg.eigh(gram)
        return np.linalg.qr((eigenvectors * np.sqrt(eigenvalues.clip(0))).T, mode="r")


def whitened_embeddings(
    spark: SparkSession, data_dir: DataLocation, *, components: int | None = None
) -> DataFrame:
    """Project every embedding onto the principal components, scaled to unit variance."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return whiten_embeddings(embeddings, fit_whitening(embeddings, components)).select(
        "vec_id", "whitened"
    )


def whitening_report(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    components: int = 8,
    scale: float = 1024.0,
    offset: int = 100_000,
) -> DataFrame:
    """Convert the embeddings to fixed point, whiten them, and report each coordinate with validation metrics.

    Each element c is quantised to x = floor(`scale` * c) + `offset`. Returns one row per valid vector and component:
    `n` is the number of fitted vectors; `deviation` is exactly n^2 times the vector's squared distance from the mean,
    or null on 64-bit overflow; `explained` is the component's explained variance ratio; and `identity_error` is
    computed over the whole result.
    """
    vectors = _to_fixed_point(read_corpus(spark, data_dir, "embeddings"), scale, offset)
    model = fit_whitening(vectors, components)
    whitened = whiten_embeddings(vectors, model)
    error = identity_error(whitened, len(model.components))
    metrics = whitened.select(
        "vec_id",
        _exact_squared_deviation(vectors, model.rows).alias("deviation"),
        "whitened",
    )
    variance_ratios = lit(model.explained.tolist()).cast("array<double>")
    return metrics.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "coordinate")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.rows).cast("long").alias("n"),
        "deviation",
        col("coordinate").alias("whitened"),
        get(variance_ratios, "place").alias("explained"),
        lit(error).alias("identity_error"),
    )


def _to_fixed_point(embeddings: DataFrame, scale: float, offset: int) -> DataFrame:
    """Pad valid vectors to equal length and quantise them. Materialised to avoid recomputation on every pass."""
    valid_df = embeddings.where(is_valid_vector(col("embedding")))
    dim = valid_df.selectExpr("nvl(max(size(embedding)), 0)").first()[0]
    padded = concat("embedding", array_repeat(lit(0.0), dim - size("embedding")))
    # Values outside the 64-bit range saturate at its limits.
    quantised = F.transform(
        padded,
        lambda c: coalesce(try_add(floor(c * scale), lit(offset)), floor(c * scale)),
    )
    vectors = valid_df.select("vec_id", quantised.alias("embedding"))
    path = new_work_path(valid_df.sparkSession, "fixed_point")
    vectors.write.parquet(path)
    return valid_df.sparkSession.read.schema(vectors.schema).parquet(path)


def _exact_squared_deviation(vectors: DataFrame, rows: int) -> Column:
    """Sum (rows * x - S)^2 over the elements x of an integer `embedding`, where S is the total for x's dimension."""
    exploded = vectors.select(posexplode("embedding").alias("dimension", "x"))
    sums = (
        exploded.groupBy("dimension")
        .agg(F.sum(col("x").cast("decimal(28, 0)")).try_cast("long"))
        .collect()
    )
    totals = lit([total for _, total in sorted(sums)]).cast("array<long>")
    diffs = zip_with(
        "embedding",
        totals,
        lambda x, total: try_subtract(try_multiply(x, lit(rows)), total),
    )
    return aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
