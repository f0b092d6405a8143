"""A toxicity classifier trained on positive and unlabelled (PU) texts; no text is assumed to be non-toxic.

It minimises the non-negative positive-unlabelled risk of Kiryo, Niu, du Plessis and Sugiyama (NeurIPS 2017).
Features are binary indicators of the words and stems in a sliding window, weights are non-negative, and a text is
scored by max pooling over its windows. As a result, benign context cannot dilute a toxic passage, and weak signals
spread across a long text cannot accumulate into a high score.

The whole corpus serves as the unlabelled set. Texts with identical features are aggregated into counts, and every
optimisation step uses the exact full-batch gradient.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    broadcast,
    count,
    expr,
    lit,
    sort_array,
    xxhash64,
)

from flowwarden.llm.linear import (
    LinearModel,
    SparseRows,
    in_fold,
    score_report,
    sigmoid,
)
from flowwarden.llm.sums import sum_over_batches
from flowwarden.llm.tables import read_corpus
from flowwarden.llm.words import (
    Words,
    counts_to_offsets,
    rebatch_by_size,
    tokenize_alphanumeric,
)
from flowwarden.operators.joins import bloom_filter_join
from flowwarden.session import materialize, materialize_with_aggregates
from flowwarden.sources.tables import DataLocation

TOXICITY_THRESHOLD = 0.7

# Maps the weights and bias to an array holding the mean score of a set of texts, followed by its gradient.
MeanScore = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Windows:
    """Per-window features for a batch of texts. Text `i` spans rows `bounds[i]:bounds[i + 1]` of `terms` (at least one).

    `doublings` is a length penalty: twice as many windows double the chance of a false positive, so each doubling
    halves the text's odds.
    """

    terms: SparseRows
    bounds: np.ndarray
    doublings: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return each text's logit, excluding the bias."""
        return (
            np.maximum.reduceat(self.terms.dot(weights), self.bounds[:-1])
            - np.log(2) * self.doublings
        )

    def score_sums(self, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the sum of scores weighted by `counts`, followed by its gradient.

        All windows tied for a text's maximum logit contribute to the gradient.
        """
        logits, (text_indices, columns, pair_indices) = (
            self.terms.dot(weights),
            self._pairs,
        )
        max_logits = np.maximum.reduceat(logits, self.bounds[:-1])
        is_max = logits >= np.repeat(max_logits, np.diff(self.bounds)) - 1e-9
        is_active = np.zeros(len(text_indices), bool)
        is_active[pair_indices[np.repeat(is_max, self.terms.lengths)]] = True
        scores = sigmoid(max_logits - np.log(2) * self.doublings + weights[-1])
        logit_gradients = counts * scores * (1 - scores)
        term_gradients = np.bincount(
            columns, logit_gradients[text_indices] * is_active, len(weights) - 1
        )
        return np.concatenate(
            ([counts @ scores], term_gradients, [logit_gradients.sum()])
        )

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct (text index, column) pairs as two arrays, and the pair index of each entry in `terms`."""
        text_indices = np.repeat(
            np.arange(len(self.doublings)), np.diff(self.terms.bounds[self.bounds])
        )
        pairs, pair_indices = np.unique(
            text_indices << 31 | self.terms.columns, return_inverse=True
        )
        return *np.divmod(pairs, 1 << 31), pair_indices


@dataclass(frozen=True)
class TermFeatures:
    """Binary features for words and stems (prefixes of `stem_bytes` bytes), hashed into 2^`hash_bits` columns.

    Sliding windows span 2 * `step_words` words with a stride of `step_words`. A length penalty lowers the odds of
    texts with at least `usual_words` words.
    """

    stem_bytes: tuple[int, ...] = (4, 5, 6)
    hash_bits: int = 22
    step_words: int = 128
    usual_words: int = 4096
    is_wanted: np.ndarray | None = None

    def __call__(self, texts: pa.Array) -> Windows:
        """Extract features for each text's first window and every other window that contains a term."""
        words, positions, columns = self._occurrences(texts)
        text_indices = words.owners[positions]
        window_offsets = counts_to_offsets(words.counts // self.step_words + 2)
        window_ids = (
            window_offsets[text_indices]
            + (positions - words.bounds[text_indices]) // self.step_words
        )
        window_ids = np.append(window_ids, window_ids + 1)
        columns = np.tile(columns, 2)
        selected_ids = np.union1d(window_ids, window_offsets[:-1])
        terms = _build_presence_matrix(
            selected_ids.searchsorted(window_ids), columns, len(selected_ids)
        )
        return Windows(
            terms,
            selected_ids.searchsorted(window_offsets),
            np.log2(1 + words.counts // self.usual_words).astype(np.int32),
        )

    def of_whole_texts(self, texts: pa.Array) -> SparseRows:
        """Return a binary document-term matrix, without windowing."""
        words, positions, columns = self._occurrences(texts)
        return _build_presence_matrix(words.owners[positions], columns, len(texts))

    def _occurrences(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
        """Return the hashed words, plus the word position and feature column of each occurrence of a selected term."""
        spans = tokenize_alphanumeric(texts)
        terms = [
            spans.hashed(prefix_bytes) for prefix_bytes in (None, *self.stem_bytes)
        ]
        columns = np.concatenate(
            [term.hashes >> np.uint64(64 - self.hash_bits) for term in terms]
        ).view(np.int64)
        selected_indices = (
            np.arange(len(columns))
            if self.is_wanted is None
            else np.flatnonzero(self.is_wanted[columns])
        )
        return (
            terms[0],
            selected_indices % max(len(spans.starts), 1),
            columns[selected_indices],
        )

    def limited_to(self, terms: np.ndarray) -> "TermFeatures":
        """Return a copy restricted to the feature columns in `terms`, which skips most of the extraction work."""
        feature_mask = np.zeros(1 << self.hash_bits, bool)
        feature_mask[terms] = True
        return replace(self, is_wanted=feature_mask)


def _build_presence_matrix(
    rows: np.ndarray, columns: np.ndarray, row_count: int
) -> SparseRows:
    counts = SparseRows.counting(rows, columns, row_count)
    return replace(counts, values=np.ones_like(counts.values))


@dataclass(frozen=True)
class PuLearningConfig:
    """Hyperparameters for positive-unlabelled learning.

    `prior` is the fraction of toxic texts in the corpus. It defaults to their fraction of the labels, capped at 0.5.

    Adam runs for `steps` iterations with learning rate `rate`. A term is selected only if it is significantly more
    frequent in toxic texts: its log-likelihood ratio must reach `evidence` times the logarithm of the number of
    candidate terms. Training uses a seeded sample of at most `max_toxic` confirmed toxic texts.

    Aggregated features with up to `collected_terms` entries are collected to the driver once. Above that limit, each
    step runs a distributed pass over them, which produces the same model.
    """

    prior: float | None = None
    steps: int = 400
    rate: float = 0.1
    evidence: float = 0.5
    max_toxic: int = 50_000
    collected_terms: int = 4_000_000
    seed: int = 42

    def __post_init__(self) -> None:
        if self.prior is not None and not 0 < self.prior < 1:
            raise ValueError("prior must lie between 0 and 1")


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    features: TermFeatures = TermFeatures(),
    learning: PuLearningConfig = PuLearningConfig(),
) -> LinearModel:
    """Train a PU classifier on all `documents` (doc_id, text), using those marked 1 in `labels` (doc_id, toxic) as positives.

    A label of 0 only affects the default prior. Null labels and labels with a null or unknown id are ignored.
    Null texts are treated as empty, and long texts are not truncated. Duplicate texts count once, and are positive if
    any copy is labelled toxic. If there are no positive examples, every text scores 0. Other columns are ignored.
    """
    hashed_df = documents.select("doc_id", "text", xxhash64("text").alias("text_hash"))
    keys = materialize(
        hashed_df.groupBy("doc_id", "text_hash").agg(count("*").alias("copies"))
    )
    text_labels_df = _aggregate_labels_by_text(keys, labels, learning.seed)
    toxic_sample_df = (
        text_labels_df.where("toxic = 1")
        .orderBy("draw", "text_hash")
        .limit(learning.max_toxic)
    )
    selected_df, toxic_count = materialize_with_aggregates(
        _select_toxic_or_duplicate_texts(hashed_df, keys, toxic_sample_df),
        count("toxic"),
    )
    toxic_df = selected_df.where("toxic = 1").selectExpr("text", "1L AS times")
    texts = _with_deduplication_weights(documents, selected_df)
    weights = np.zeros(1 << features.hash_bits, np.float32)
    if not toxic_count:
        return LinearModel(features, weights, -np.inf)
    prior = learning.prior or min(text_labels_df.agg(avg("toxic")).first()[0], 0.5)
    terms = _select_predictive_terms(
        toxic_df, texts, features, prior, learning.evidence
    )
    features = features.limited_to(terms)
    scorers = (
        _build_mean_scorer(df, features, terms, learning.collected_terms)
        for df in (toxic_df, texts)
    )
    *weights[terms], bias = minimise_risk(*scorers, len(terms), prior, learning)
    return LinearModel(features, weights, bias)


def _select_toxic_or_duplicate_texts(
    hashed_df: DataFrame, keys: DataFrame, toxic_sample_df: DataFrame
) -> DataFrame:
    """Return one (text, copies, toxic) row for each text that is duplicated or is in the bounded toxic sample.

    This is the only join that carries the corpus text, so training shuffles the text at most once.
    """
    copy_counts_df = keys.groupBy("text_hash").agg(
        F.min("doc_id").alias("first_id"), F.sum("copies").alias("copies")
    )
    labelled_df = copy_counts_df.join(
        broadcast(toxic_sample_df.select("text_hash", "toxic")), "text_hash", "left"
    )
    lookup_df = labelled_df.where("copies > 1 OR toxic = 1").withColumnRenamed(
        "text_hash", "key"
    )
    texts = bloom_filter_join(hashed_df, hashed_df["text_hash"], lookup_df)
    return (
        texts.where("doc_id <=> first_id").select("text", "copies", "toxic").distinct()
    )


def _with_deduplication_weights(
    documents: DataFrame, copy_counts_df: DataFrame
) -> DataFrame:
    """Return rows whose `times` weights sum to 1 per distinct text.

    Duplicates are offset by an extra row with a negative weight instead of being located and removed.
    """
    corrections_df = copy_counts_df.where("copies > 1").selectExpr(
        "text", "1 - copies AS times"
    )
    return documents.selectExpr("text", "1L AS times").union(corrections_df)


def _aggregate_labels_by_text(
    keys: DataFrame, labels: DataFrame, seed: int
) -> DataFrame:
    """Return one row per labelled `text_hash`, with `toxic` set if any copy is toxic and a seeded sampling key, `draw`."""
    labelled_df = keys.join(
        labels.where("toxic IN (0, 1)").select("doc_id", "toxic").distinct(), "doc_id"
    )
    sampling_key = F.min(xxhash64(lit(seed), "doc_id"))
    return materialize(
        labelled_df.groupBy("text_hash").agg(
            F.max("toxic").alias("toxic"), sampling_key.alias("draw")
        )
    )


def _explode_terms(texts: DataFrame, features: TermFeatures) -> DataFrame:
    """Return one row for each distinct `term` in each text."""

    def extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            yield pa.record_batch(
                {"term": features.of_whole_texts(batch["text"]).columns}
            )

    return texts.select("text").mapInArrow(extract_terms, "term int")


def _select_predictive_terms(
    toxic_df: DataFrame,
    texts: DataFrame,
    features: TermFeatures,
    prior: float,
    significance_factor: float,
) -> np.ndarray:
    """Select the terms that pass a log-likelihood ratio test and have P(toxic | term) > 0.5 by Bayes' rule.

    Without feature selection, the classifier could overfit to the rarest words in its few toxic examples.
    """
    term_counts_df = (
        _explode_terms(toxic_df, features).groupBy("term").count().where("count > 1")
    )
    terms, toxic_counts = (
        column.to_numpy() for column in term_counts_df.toArrow().sort_by("term").columns
    )
    candidate_features = features.limited_to(terms)

    def count_terms(batch: pa.RecordBatch) -> np.ndarray:
        doc_frequencies = np.zeros(terms.shape)
        for chunk in rebatch_by_size([batch]):
            presence_matrix = candidate_features.of_whole_texts(chunk["text"])
            sample_weights = np.repeat(
                chunk["times"].to_numpy(), presence_matrix.lengths
            )
            doc_frequencies += np.bincount(
                np.searchsorted(terms, presence_matrix.columns),
                sample_weights,
                len(terms),
            )
        return doc_frequencies

    observed = np.array(
        [toxic_counts, sum_over_batches(texts, count_terms, terms.shape)]
    )
    totals = observed.sum(axis=1, keepdims=True)
    lift = observed / (observed.sum(axis=0) * totals / totals.sum())
    is_significant = (observed * np.log(lift)).sum(
        axis=0
    ) >= significance_factor * np.log1p(len(terms))
    return terms[is_significant & (prior * lift[0] > 0.5 * lift[1])]


def _build_mean_scorer(
    texts: DataFrame, features: TermFeatures, terms: np.ndarray, collected_terms: int
) -> MeanScore:
    """Build a function that computes the mean score of `texts`, weighted by `times`, and its gradient.

    The texts are scanned once, and their counts are materialized per distinct set of windows and length penalty.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            windows = features(batch["text"])
            term_indices = np.searchsorted(terms, windows.terms.columns).astype(
                np.int32
            )
            window_lists = pa.ListArray.from_arrays(
                windows.bounds,
                pa.ListArray.from_arrays(windows.terms.bounds, term_indices),
            )
            yield pa.record_batch(
                {
                    "windows": window_lists,
                    "doublings": windows.doublings,
                    "times": batch["times"],
                }
            )

    def build_batch_scorer(batch: pa.RecordBatch) -> MeanScore:
        windows = batch["windows"].flatten()
        columns = windows.flatten().to_numpy()
        presence_matrix = SparseRows(
            columns,
            np.ones(len(columns), np.float32),
            counts_to_offsets(windows.value_lengths().to_numpy()),
        )
        text_windows = Windows(
            presence_matrix,
            counts_to_offsets(batch["windows"].value_lengths().to_numpy()),
            batch["doublings"].to_numpy(),
        )
        return partial(text_windows.score_sums, batch["count"].to_numpy() / total_count)

    features_df = texts.mapInArrow(
        extract_features, "windows array<array<int>>, doublings int, times long"
    )
    grouped = features_df.groupBy(
        sort_array(array_distinct("windows")).alias("windows"), "doublings"
    )
    counts_df = grouped.agg(F.sum("times").alias("count"))
    entry_count = expr("sum(size(windows) + size(flatten(windows)))")
    counts_df, total_count, entry_count = materialize_with_aggregates(
        counts_df, F.sum("count"), entry_count
    )
    if entry_count > collected_terms:
        return lambda weights: sum_over_batches(
            counts_df,
            lambda batch: build_batch_scorer(batch)(weights),
            (len(terms) + 2,),
        )
    return build_batch_scorer(
        pa.concat_batches(
            counts_df.orderBy("windows", "doublings").toArrow().to_batches()
        )
    )


def minimise_risk(
    toxic_scorer: MeanScore,
    corpus_scorer: MeanScore,
    feature_count: int,
    prior: float,
    learning: PuLearningConfig,
) -> np.ndarray:
    """Minimise the non-negative PU risk with Adam and return `feature_count` weights followed by the bias.

    With s denoting the mean score, the risk under the sigmoid loss is:

        prior * (1 - s(toxic)) + max(0, s(corpus) - prior * s(toxic))

    The second term estimates the loss on non-toxic texts. An estimate below 0 indicates overfitting and is corrected
    by gradient ascent.
    """
    weights = np.append(np.zeros(feature_count), np.log(prior / (1 - prior)))
    momentum, variance = np.zeros((2, feature_count + 1))
    for step in range(1, learning.steps + 1):
        toxic_component = prior * toxic_scorer(weights)
        non_toxic_component = corpus_scorer(weights) - toxic_component
        gradient = (
            non_toxic_component - toxic_component
            if non_toxic_component[0] >= 0
            else -non_toxic_component
        )[1:]
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        weights -= (
            learning.rate
            * momentum
            / (1 - 0.9**step)
            / (np.sqrt(variance / (1 - 0.99**step)) + 1e-12)
        )
        weights[:-1] = np.maximum(weights[:-1], 0)
    return weights


def drop_toxic(
    documents: DataFrame, model: LinearModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows of `documents` whose `text` scores below `threshold`, preserving all columns regardless of name.

    Rows that score exactly the threshold are dropped. The score depends only on a row's full text, so duplicate rows
    are kept or dropped together. Null text is treated as empty. Empty input returns an empty DataFrame.
    """
    return documents.where(
        model.score(documents.sparkSession, documents["text"]) < threshold
    )


def toxicity_scores(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    threshold: float = TOXICITY_THRESHOLD,
    learning: PuLearningConfig = PuLearningConfig(),
) -> DataFrame:
    """Score every document for toxicity, holding a third of them out of training as a test set."""
    documents = read_corpus(spark, data_dir, "documents")
    is_held_out = in_fold(3, 1)
    labels = read_corpus(spark, data_dir, "labels").where(~is_held_out)
    model = train_toxicity_model(
        documents.where(~is_held_out), labels, learning=learning
    )
    return score_report(documents, model, is_held_out, threshold)
