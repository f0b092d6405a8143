"""Shared utilities for the text classifiers: sparse hashed features and dot-product scoring."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, crc32

from flowwarden.llm.words import counts_to_offsets, get_chunk_slices, concat_ranges
from flowwarden.session import broadcast_value


@dataclass(frozen=True)
class SparseRows:
    """A CSR sparse matrix whose row `i` has the entries `bounds[i]:bounds[i + 1]` of `columns` and `values`."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, row_count: int
    ) -> "SparseRows":
        """Build a count matrix from (row, column) pairs. Column indices must be below 2^31."""
        packed_keys, counts = np.unique(
            rows.astype(np.int64) << 31 | columns.astype(np.int64), return_counts=True
        )
        bounds = np.searchsorted(packed_keys, np.arange(row_count + 1) << 31)
        return cls(
            (packed_keys & (1 << 31) - 1).astype(np.int32),
            counts.astype(np.float32),
            bounds,
        )

    @classmethod
    def stacked(cls, matrices: list["SparseRows"]) -> "SparseRows":
        """Stack one or more matrices vertically."""
        columns, values, lengths = zip(
            *((matrix.columns, matrix.values, matrix.lengths) for matrix in matrices)
        )
        return cls(
            np.concatenate(columns),
            np.concatenate(values),
            counts_to_offsets(np.concatenate(lengths)),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of entries in each row."""
        return np.diff(self.bounds)

    def rows(self, row_indices: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], lengths)
        return SparseRows(
            self.columns[entry_indices],
            self.values[entry_indices],
            counts_to_offsets(lengths),
        )

    def where(self, mask: np.ndarray) -> "SparseRows":
        """Filter entries by a boolean mask, preserving the number of rows."""
        return SparseRows(
            self.columns[mask], self.values[mask], counts_to_offsets(mask)[self.bounds]
        )

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum `entry_values`, which holds one value per stored entry, by row."""
        sums = np.zeros(len(self.bounds) - 1)
        is_nonempty = self.lengths > 0
        sums[is_nonempty] = np.add.reduceat(
            entry_values, self.bounds[:-1][is_nonempty], dtype=np.float64
        )
        return sums

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a dense vector."""
        return self.row_sums(weights[self.columns] * self.values)

    def scaled_entries(self, row_factors: np.ndarray) -> np.ndarray:
        """Return each entry multiplied by the factor for its row."""
        return self.values * np.repeat(row_factors, self.lengths)


class FeatureBatch(Protocol):
    """The features of a batch of texts."""

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each text's features."""


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def build_feature_matrix(
    texts: pa.Array, extract_features: Callable[[pa.Array], SparseRows]
) -> SparseRows:
    """Extract features from any number of texts in chunks and stack them into one matrix."""
    return SparseRows.stacked(
        [
            extract_features(texts[rows])
            for rows in get_chunk_slices(texts) or [slice(0)]
        ]
    )


@dataclass(frozen=True)
class LinearModel:
    """A logistic model over the hashed features of a text."""

    features: Callable[[pa.Array], FeatureBatch]
    weights: np.ndarray
    bias: float

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return a score from 0 to 1 for each full text. Null texts are scored as empty strings."""
        logits = [
            self.features(texts[rows]).dot(self.weights)
            for rows in get_chunk_slices(texts)
        ]
        return sigmoid(np.concatenate([[], *logits]) + self.bias)

    def score(self, spark: SparkSession, text_col: Column | str) -> Column:
        """Apply `predict` to a column. The weights are broadcast; feature hashing keeps their size fixed."""
        get_model = broadcast_value(spark, self)

        @arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = get_model()
            return (pa.array(model.predict(texts)) for texts in batches)

        return score(text_col)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of doc_id as a string, modulo `num_folds`, equals `fold`. Null IDs are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def score_report(
    documents: DataFrame, model: LinearModel, held_out: Column, threshold: float
) -> DataFrame:
    """Return doc_id, held_out, score and predicted for each document. predicted is 1 if score >= `threshold`."""
    score = model.score(documents.sparkSession, "text")
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
