"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Updates follow McMahan et al. (KDD 2013) and are applied to mini-batches of texts. Because they are sequential, the
labelled texts are randomly partitioned across workers. Each worker streams its partition, and the optimiser states
are merged after every epoch.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, pmod, struct, xxhash64

from flowwarden.llm.linear import (
    LinearModel,
    SparseRows,
    build_feature_matrix,
    in_fold,
    score_report,
    sigmoid,
)
from flowwarden.llm.sums import sum_over_partitions
from flowwarden.llm.tables import read_corpus
from flowwarden.llm.words import rebatch_by_size, tokenize_with_punctuation
from flowwarden.operators.joins import broadcast_if_small
from flowwarden.session import materialize, materialize_with_aggregates, broadcast_value
from flowwarden.sources.tables import DataLocation


@dataclass(frozen=True)
class NgramFeatures:
    """Hashing vectorizer that maps word n-grams of length 1 to `longest_ngram` into 2^`hash_bits` columns.

    Case is preserved and punctuation is tokenized, since both signal low-quality text. Any word that repeats the
    previous word is also counted in column 0. Each value is the square root of its column's relative frequency in
    the text, so rows have unit L2 norm regardless of text length.
    """

    longest_ngram: int = 2
    hash_bits: int = 20

    def __call__(self, texts: pa.Array) -> SparseRows:
        words = tokenize_with_punctuation(texts).hashed()
        ngrams = [words.ngrams(size) for size in range(1, self.longest_ngram + 1)]
        word_rows = words.owners
        repeat_rows = word_rows[1:][
            (words.hashes[1:] == words.hashes[:-1]) & (word_rows[1:] == word_rows[:-1])
        ]
        row_indices = np.concatenate([repeat_rows, *(ngram.owners for ngram in ngrams)])
        hashes = np.concatenate(
            [np.zeros(len(repeat_rows), np.uint64), *(ngram.hashes for ngram in ngrams)]
        )
        counts = SparseRows.counting(
            row_indices, hashes >> np.uint64(64 - self.hash_bits), len(texts)
        )
        frequencies = counts.scaled_entries(
            1 / np.maximum(counts.row_sums(counts.values), 1)
        )
        return SparseRows(
            counts.columns, np.sqrt(frequencies, dtype=np.float32), counts.bounds
        )


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. The per-weight learning rate is `alpha` / (`beta` + sqrt(sum of squared gradients)).

    `l1` keeps weights with little evidence at exactly 0, and `l2` shrinks the others. `workers` sets the parallelism,
    regardless of data size. If there are more than `max_labels` labels, a seeded sample of about that many is used.
    """

    alpha: float = 5.0
    beta: float = 0.1
    l1: float = 0.2
    l2: float = 0.01
    passes: int = 3
    batch_size: int = 8
    workers: int = 8
    max_labels: int = 500_000
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.passes, self.batch_size, self.workers) < 1:
            raise ValueError("passes, batch_size and workers must be positive")

    def inertia(self, squared_grads: np.ndarray) -> np.ndarray:
        """Return the denominator of the FTRL weight formula: the inverse learning rate plus `l2`."""
        return (self.beta + np.sqrt(squared_grads)) / self.alpha + self.l2


@dataclass(frozen=True)
class Leader:
    """Per-weight FTRL state, with the bias last: the accumulators z (`pulls`) and n (`squares`, squared gradients)."""

    ftrl: FtrlConfig
    pulls: np.ndarray
    squares: np.ndarray

    @classmethod
    def untrained(cls, num_features: int, ftrl: FtrlConfig) -> "Leader":
        return cls(ftrl, *np.zeros((2, num_features + 1), np.float32))

    def weights(self, columns: np.ndarray | slice = slice(None)) -> np.ndarray:
        thresholded = np.sign(self.pulls[columns]) * np.maximum(
            np.abs(self.pulls[columns]) - self.ftrl.l1, 0
        )
        return -thresholded / self.ftrl.inertia(self.squares[columns])

    def after(self, batches: Iterable[tuple[SparseRows, np.ndarray]]) -> "Leader":
        """Return a new state with one update applied per mini-batch of features and labels."""
        state = Leader(
            self.ftrl, self.pulls.astype(np.float64), self.squares.astype(np.float64)
        )
        for batch, labels in batches:
            columns, inverse = np.unique(
                np.append(batch.columns, len(self.pulls) - 1), return_inverse=True
            )
            weights = state.weights(columns)
            squared_grads = state.squares[columns]
            errors = (
                sigmoid(
                    batch.row_sums(weights[inverse[:-1]] * batch.values) + weights[-1]
                )
                - labels
            )
            gradient = np.bincount(
                inverse, np.append(batch.scaled_entries(errors), errors.sum())
            )
            sigma = (
                np.sqrt(squared_grads + gradient**2) - np.sqrt(squared_grads)
            ) / self.ftrl.alpha
            state.pulls[columns] += gradient - sigma * weights
            state.squares[columns] += gradient**2
        return state

    def change_to(self, updated: "Leader") -> np.ndarray:
        """Return the deltas of `pulls` and `squares` from this state to a worker's `updated` state."""
        return np.array([updated.pulls - self.pulls, updated.squares - self.squares])

    def merged(self, changes: np.ndarray) -> "Leader":
        """Return a new state with the summed deltas of all workers applied.

        Deltas of n are averaged. A weight is roughly proportional to z / sqrt(n), so deltas of z are divided only by
        the square root of the worker count. This avoids diluting weights that only a few workers have learned.
        """
        delta_z = changes[0] / np.sqrt(self.ftrl.workers)
        delta_n = changes[1] / self.ftrl.workers
        return Leader(
            self.ftrl,
            (self.pulls + delta_z).astype(np.float32),
            (self.squares + delta_n).astype(np.float32),
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    ftrl: FtrlConfig = FtrlConfig(),
) -> LinearModel:
    """Train a classifier on the `documents` (doc_id, text) labelled 0 or 1 in `labels` (doc_id, quality).

    Labels that are null, or whose id is null or unknown, are ignored. Null texts are treated as empty, long texts are
    not truncated, and examples are deduplicated by text and label. A text with conflicting labels is used once per
    label. If no document is labelled, every text scores 0.5. Other columns are ignored.
    """
    examples = _build_training_examples(documents, labels, ftrl).repartitionById(
        ftrl.workers, expr(f"int(pmod(draw, {ftrl.workers}))")
    )
    training_data = materialize(
        examples.sortWithinPartitions("draw", "quality").select("text", "quality")
    )
    state = Leader.untrained(1 << features.hash_bits, ftrl)
    for _ in range(ftrl.passes):
        state = _train_epoch(state, training_data, features)
    weights = state.weights().astype(np.float32)
    return LinearModel(features, weights[:-1], weights[-1])


def _build_training_examples(
    documents: DataFrame, labels: DataFrame, ftrl: FtrlConfig
) -> DataFrame:
    """Return one row per labelled (text, quality), deduplicating on the seeded hash `draw` to avoid shuffling texts."""
    valid_labels = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    is_sampled = (
        pmod(xxhash64(lit(ftrl.seed), "doc_id"), lit(valid_labels.count() or 1))
        < ftrl.max_labels
    )
    valid_labels = broadcast_if_small(valid_labels.where(is_sampled).distinct())
    hashed = documents.select(
        xxhash64(lit(ftrl.seed), "text").alias("draw"), "doc_id", "text"
    )
    labelled = (
        hashed.join(valid_labels, "doc_id").groupBy("draw", "quality", "doc_id").count()
    )
    deduped = labelled.groupBy("draw", "quality").agg(
        F.min(struct("doc_id", "count")).alias("first")
    )
    deduped, num_duplicate_keys = materialize_with_aggregates(
        deduped, count_if(col("first.count") > 1)
    )
    examples = hashed.join(
        broadcast_if_small(deduped.select("draw", "first.doc_id", "quality")),
        ["draw", "doc_id"],
    )
    return examples.distinct() if num_duplicate_keys else examples


def _train_epoch(
    state: Leader, training_data: DataFrame, features: NgramFeatures
) -> Leader:
    broadcast_state = broadcast_value(training_data.sparkSession, state)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        initial = broadcast_state()
        return initial.change_to(
            initial.after(iter_minibatches(batches, features, initial.ftrl.batch_size))
        )

    return state.merged(
        sum_over_partitions(training_data, train_partition, (2, len(state.pulls)))
    )


def iter_minibatches(
    batches: Iterable[pa.RecordBatch], features: NgramFeatures, size: int
) -> Iterator[tuple[SparseRows, np.ndarray]]:
    """Yield features and `quality` labels in mini-batches of `size` texts, regardless of input batch boundaries."""

    def to_minibatches(rows: pa.RecordBatch) -> Iterator[tuple[SparseRows, np.ndarray]]:
        matrix = build_feature_matrix(rows["text"], features)
        labels = rows["quality"].to_numpy()
        for start in range(0, len(rows), size):
            indices = np.arange(start, min(start + size, len(rows)))
            yield matrix.rows(indices), labels[indices]

    remainder = []
    for batch in rebatch_by_size(batches):
        rows = pa.concat_batches([*remainder, batch])
        split_index = len(rows) - len(rows) % size
        yield from to_minibatches(rows[:split_index])
        remainder = [rows[split_index:]]
    for rows in remainder:
        yield from to_minibatches(rows)


def quality_scores(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    threshold: float = 0.3,
    ftrl: FtrlConfig = FtrlConfig(),
) -> DataFrame:
    """Score every document for quality, holding out the labels of a fifth of them as a test set."""
    documents = read_corpus(spark, data_dir, "documents")
    is_held_out = in_fold(5, 0)
    labels = read_corpus(spark, data_dir, "labels").where(~is_held_out)
    return score_report(
        documents,
        train_quality_model(documents, labels, ftrl=ftrl),
        is_held_out,
        threshold,
    )
