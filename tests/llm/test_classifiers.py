"""Evaluate the toxicity and quality classifiers on held-out texts. The insults and junk texts are synthetic."""

import itertools
import math
import random
import shutil
import zlib
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from flowwarden.llm.linear import SparseRows, in_fold, score_report, sigmoid
from flowwarden.llm.quality import (
    FtrlConfig,
    Leader,
    NgramFeatures,
    quality_scores,
    train_quality_model,
)
from flowwarden.llm.tables import CORPUS_TABLES, read_corpus
from flowwarden.llm.toxicity import (
    PuLearningConfig,
    TermFeatures,
    Windows,
    drop_toxic,
    minimise_risk,
    toxicity_scores,
    train_toxicity_model,
)
from flowwarden.session import create_local_dataframe
from tests.llm.corpus import (
    INSULTS,
    make_documents_df,
    inserted,
    generate_words,
    to_sorted_tuples,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import load

# (job, label column, number of folds, held-out fold, decision threshold, minimum AUC)
CLASSIFIER_CASES = [
    (toxicity_scores, "toxic", 3, 1, 0.7, 0.85),
    (quality_scores, "quality", 5, 0, 0.3, 0.98),
]


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, list(rows), CORPUS_TABLES["labels"])


def insulting(rng: random.Random, is_toxic: bool) -> str:
    words = generate_words(rng, rng.randrange(10, 200))
    return " ".join(
        inserted(rng, words, [f"{rng.choice(INSULTS).title()}!"] * is_toxic)
    )


def junk(rng: random.Random, is_junk: bool) -> str:
    corrupt = rng.choice(
        [
            lambda word: f"{word.upper()}!!",
            lambda word: f"{word} |",
            lambda word: f"{word} " * 6,
        ]
    )
    return " ".join(
        map(corrupt if is_junk else str, generate_words(rng, rng.randrange(10, 200)))
    )


@pytest.mark.parametrize(
    "job, label, folds, fold, threshold, least_auc", CLASSIFIER_CASES
)
def test_meets_held_out_metrics_without_label_leakage(
    spark, sample_data, tmp_path, job, label, folds, fold, threshold, least_auc
):
    result = job(spark, sample_data)
    assert result.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    rows = {row.doc_id: row for row in result.collect()}
    assert rows.keys() == {row["doc_id"] for row in load(sample_data, "documents")}
    for doc_id, held_out, score, predicted in rows.values():
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % folds == fold
        ) and predicted == (score >= threshold)

    true_labels = {
        row["doc_id"]: row[label]
        for row in load(sample_data, "labels")
        if row[label] is not None
    }
    test_set = [
        (rows[doc_id], value)
        for doc_id, value in true_labels.items()
        if rows[doc_id].held_out
    ]
    neg_scores, pos_scores = (
        np.array([row.score for row, value in test_set if value == target])
        for target in (0, 1)
    )
    assert (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2 >= least_auc
    assert np.mean([row.predicted == value for row, value in test_set]) >= 0.93

    flipped_labels = [
        (doc_id, *[value ^ rows[doc_id].held_out] * 2)
        for doc_id, value in true_labels.items()
    ]
    shutil.copy(f"{sample_data}/documents.parquet", tmp_path)
    assert to_sorted_tuples(
        job(spark, write_corpus(tmp_path, labels=flipped_labels))
    ) == to_sorted_tuples(rows.values())


def test_toxicity_model_learns_from_few_positives_and_no_negatives(spark, as_if_large):
    rng = random.Random(0)
    documents = make_documents_df(
        spark, [(doc_id, insulting(rng, doc_id % 8 == 0)) for doc_id in range(1600)]
    )
    positive_labels = make_labels_df(
        spark, [(doc_id, None, 1) for doc_id in range(0, 1600, 16)]
    )
    model = train_toxicity_model(
        documents, positive_labels, learning=PuLearningConfig(prior=1 / 8, max_toxic=50)
    )
    assert {row.doc_id for row in drop_toxic(documents, model).collect()} == {
        i for i in range(1600) if i % 8
    }

    long_text = " ".join(generate_words(rng, 300_000))
    unseen_texts = [insulting(rng, i % 2) for i in range(200)] + [
        long_text,
        f"{long_text} {INSULTS[0]}",
    ]
    assert (model.predict(pa.array(unseen_texts)) >= 0.7).tolist() == [
        False,
        True,
    ] * 101


def test_negative_class_risk_stays_non_negative():
    # Each positive has a unique feature, so unconstrained risk minimisation would give all of them a score of 1.
    toxic = SparseRows.counting(np.arange(50), np.arange(50), 50)
    unlabelled = SparseRows.counting(np.arange(0), np.arange(0), 500)
    score_fns = (
        partial(
            Windows(terms, np.arange(count + 1), np.zeros(count)).score_sums,
            np.full(count, 1 / count),
        )
        for terms, count in ((toxic, 50), (unlabelled, 500))
    )
    *weights, bias = minimise_risk(*score_fns, 50, 0.3, PuLearningConfig())
    assert sigmoid(bias) - 0.3 * sigmoid(np.add(weights, bias)).mean() > -0.05


@pytest.mark.parametrize("collected_terms", [0, PuLearningConfig.collected_terms])
def test_toxicity_training_matches_finite_difference_reference(
    spark, as_if_large, collected_terms
):
    rng, prior = random.Random(5), 0.25
    texts = [generate_words(rng, rng.randrange(1, 40)) for _ in range(200)]
    for i in [*range(50)] * 2:
        texts[i] = inserted(rng, texts[i], [rng.choice(INSULTS)])
    texts = list(map(" ".join, texts))
    features = TermFeatures(stem_bytes=(), step_words=4, usual_words=10)
    config = PuLearningConfig(prior, steps=6, rate=0.5, collected_terms=collected_terms)
    positive_labels = make_labels_df(spark, [(doc_id, None, 1) for doc_id in range(40)])
    model = train_toxicity_model(
        make_documents_df(spark, enumerate(texts)), positive_labels, features, config
    )
    columns = features.of_whole_texts(pa.array(INSULTS)).columns
    vocabulary = list(itertools.compress(INSULTS, model.features.is_wanted[columns]))
    assert len(vocabulary) == model.features.is_wanted.sum() > 1

    def score(text: str, weights: np.ndarray) -> float:
        words = text.split()
        windows = [
            words[max(start, 0) : start + 8] for start in range(-4, len(words), 4)
        ]
        max_logit = max(
            sum(weight for term, weight in zip(vocabulary, weights) if term in window)
            for window in windows
        )
        return 1 / (
            1
            + math.exp(-weights[-1] - max_logit)
            * 2 ** int(math.log2(1 + len(words) // 10))
        )

    def compute_mean_and_gradient(batch: list[str], weights: np.ndarray) -> np.ndarray:
        deltas = (0, *1e-7 * np.eye(len(weights)))
        value, *perturbed = (
            np.mean([score(text, weights + delta) for text in batch])
            for delta in deltas
        )
        return np.array([value, *(perturbed - value) / 1e-7])

    params = np.append(
        model.weights[columns[model.features.is_wanted[columns]]], model.bias
    ).astype(float)
    assert model.predict(pa.array(texts)) == pytest.approx(
        [score(text, params) for text in texts]
    )
    score_fns = (
        partial(compute_mean_and_gradient, list(set(batch)))
        for batch in (texts[:40], texts)
    )
    assert params == pytest.approx(
        minimise_risk(*score_fns, len(vocabulary), prior, config), abs=1e-4
    )


def test_toxicity_predictions_are_robust_to_text_length(spark, sample_data):
    data_dir = str(Path(sample_data).parent / "sf0.1")
    rng = random.Random(6)
    tables = (
        read_corpus(spark, data_dir, table).where(~in_fold(3, 1))
        for table in ("documents", "labels")
    )
    model = train_toxicity_model(*tables)
    texts = {row["doc_id"]: row["text"] for row in load(data_dir, "documents")}
    held_out = [
        row
        for row in load(data_dir, "labels")
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    ]
    is_flagged = (
        model.predict(pa.array([texts[row["doc_id"]] for row in held_out])) >= 0.7
    )
    correct = [
        (texts[row["doc_id"]], row["toxic"])
        for row, flag in zip(held_out, is_flagged)
        if flag == row["toxic"]
    ]
    clean, toxic = (
        [text for text, label in correct if label == target] for target in (0, 1)
    )
    long_clean = [
        "\n".join(rng.choices(clean, k=700))[:700_000].rpartition(" ")[0]
        for _ in range(100)
    ]
    assert (
        min(map(len, long_clean)) > 690_000
        and np.sum(model.predict(pa.array(long_clean)) >= 0.7) <= 5
    )
    long_toxic = [
        f"{long_clean[0]} {rng.choice(toxic)} {text[:5000]}" for text in long_clean
    ]
    assert np.sum(model.predict(pa.array(long_toxic)) >= 0.7) >= 85


@pytest.mark.parametrize("workers", [1, 16])
def test_worker_count_does_not_reduce_accuracy(spark, sample_data, workers):
    data_dir = str(Path(sample_data).parent / "sf0.1")
    scores = quality_scores(spark, data_dir, ftrl=FtrlConfig(workers=workers)).where(
        "held_out"
    )
    assert (
        scores.join(read_corpus(spark, data_dir, "labels"), "doc_id")
        .where("predicted <> quality")
        .count()
        <= 1
    )


def test_quality_model_learns_regardless_of_partitioning(spark, as_if_large):
    rng = random.Random(1)
    documents = make_documents_df(
        spark, [(doc_id, junk(rng, doc_id % 4 == 0)) for doc_id in range(900)]
    )
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(900)]
    )
    model = train_quality_model(documents, labels, ftrl=FtrlConfig(workers=3))
    repartitioned_model = train_quality_model(
        documents.repartition(7), labels, ftrl=FtrlConfig(workers=3)
    )
    assert np.array_equal(repartitioned_model.weights, model.weights)
    junk_with_clean_prefix = (
        " ".join(generate_words(rng, 2000)) + " BUY!! NOW!!" * 100_000
    )
    unseen_texts = [junk(rng, i % 2) for i in range(200)] + [
        " ".join(generate_words(rng, 300_000)),
        junk_with_clean_prefix,
    ]
    assert (model.predict(pa.array(unseen_texts)) >= 0.3).tolist() == [
        True,
        False,
    ] * 101
    assert 0 < np.count_nonzero(model.weights) < 2000


def test_max_labels_limits_training_set_size(spark):
    documents = make_documents_df(
        spark, [(doc_id, f"word{doc_id}") for doc_id in range(1000)]
    )
    labels = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(1000)])
    model = train_quality_model(
        documents, labels, ftrl=FtrlConfig(l1=0, max_labels=200)
    )
    assert 150 < np.count_nonzero(model.weights) < 250


def reference_ftrl_weights(
    z: list[float], n: list[float], config: FtrlConfig
) -> list[float]:
    thresholded_z = [
        (z_i - math.copysign(config.l1, z_i)) * (abs(z_i) > config.l1) for z_i in z
    ]
    return [
        -z_i / ((config.beta + math.sqrt(n_i)) / config.alpha + config.l2)
        for z_i, n_i in zip(thresholded_z, n)
    ]


def reference_ftrl_pass(
    state: np.ndarray, examples: list[tuple[list, int]], config: FtrlConfig
) -> np.ndarray:
    """Apply the published FTRL-Proximal update once per dense row and return the z and n accumulators."""
    z, n = state.tolist()
    for row, label in examples:
        weights = reference_ftrl_weights(z, n, config)
        error = 1 / (1 + math.exp(-math.sumprod(weights, [*row, 1]))) - label
        for i, gradient in enumerate(error * value for value in [*row, 1]):
            z[i] += (
                gradient
                - (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i]))
                / config.alpha
                * weights[i]
            )
            n[i] += gradient**2
    return np.array([z, n])


def test_ftrl_updates_match_published_algorithm():
    rng = np.random.default_rng(0)
    config = FtrlConfig(alpha=0.5, beta=1, l1=0.4, l2=0.3)
    dense = rng.integers(0, 3, (60, 5))
    labels = rng.integers(0, 2, 60)
    expected = reference_ftrl_weights(
        *reference_ftrl_pass(
            np.zeros((2, 6)), [*zip(dense.tolist(), labels)] * 2, config
        ),
        config,
    )
    matrix = SparseRows.counting(
        *np.divmod(np.repeat(np.arange(dense.size), dense.ravel()), 5), 60
    )
    batches = [(matrix.rows(np.array([i])), labels[[i]]) for i in range(60)] * 2
    assert Leader.untrained(5, config).after(batches).weights() == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize("workers", [1, 3])
def test_quality_scores_match_reference_end_to_end(spark, as_if_large, workers):
    rng = random.Random(7)
    features = NgramFeatures(hash_bits=6)
    config = FtrlConfig(passes=2, batch_size=1, workers=workers)
    texts = [junk(rng, doc_id % 3 == 0) for doc_id in range(150)]
    labels = [int(doc_id % 3 > 0) for doc_id in range(150)]
    documents = make_documents_df(spark, enumerate(texts))
    dense = [
        np.bincount(row.columns, row.values, 64).tolist()
        for row in (features(pa.array([t])) for t in texts)
    ]
    shuffle_keys = sorted(
        documents.selectExpr(f"xxhash64({config.seed}, text)", "doc_id").collect()
    )
    shards = [
        [(dense[i], labels[i]) for key, i in shuffle_keys if key % workers == worker]
        for worker in range(workers)
    ]
    state = np.zeros((2, 65))
    for _ in range(config.passes):
        state += sum(
            reference_ftrl_pass(state, shard, config) - state for shard in shards
        ) / [[math.sqrt(workers)], [workers]]
    expected = sigmoid(
        np.insert(dense, 64, 1, axis=1) @ reference_ftrl_weights(*state, config)
    )
    model = train_quality_model(
        documents, make_labels_df(spark, enumerate(labels)), features, config
    )
    actual = (
        score_report(documents, model, in_fold(5, 0), 0.3).orderBy("doc_id").collect()
    )
    assert [row.score for row in actual] == pytest.approx(expected, abs=1e-4)


def test_heavily_duplicated_toxic_text_does_not_dominate_training(spark):
    rng = random.Random(2)
    texts = [insulting(rng, doc_id % 8 == 0) for doc_id in range(1600)] + [
        insulting(rng, True)
    ] * 800
    labels = make_labels_df(
        spark,
        [
            (doc_id, None, int(doc_id % 8 == 0 or doc_id >= 1600))
            for doc_id in range(0, 2400, 3)
        ],
    )
    model = train_toxicity_model(make_documents_df(spark, enumerate(texts)), labels)
    unseen_texts = [insulting(rng, i % 2) for i in range(200)]
    assert (model.predict(pa.array(unseen_texts)) >= 0.7).tolist() == [
        False,
        True,
    ] * 100


def test_toxic_label_applies_regardless_of_which_duplicate_is_labelled(
    spark, as_if_large
):
    rng = random.Random(4)
    texts = [insulting(rng, doc_id % 8 == 0) for doc_id in range(400)]
    documents = make_documents_df(spark, enumerate(texts * 2))
    label_sets = (
        make_labels_df(spark, [(offset + i, None, int(i % 8 == 0)) for i in range(400)])
        for offset in (0, 400)
    )
    first_model, second_model = (
        train_toxicity_model(documents, labels) for labels in label_sets
    )
    assert first_model.weights.any() and np.array_equal(
        first_model.weights, second_model.weights
    )


def test_duplicate_texts_do_not_change_toxicity_model(spark, as_if_large):
    rng = random.Random(7)
    texts = [insulting(rng, doc_id % 8 == 0) for doc_id in range(400)] + [None, ""]
    duplicates = [text for text in texts for _ in range(rng.choice([0, 0, 1, 5]))] + [
        None,
        "",
        texts[1],
    ] * 300
    labels = make_labels_df(
        spark, [(doc_id, None, int(doc_id % 8 == 0)) for doc_id in range(400)]
    )
    baseline, duplicated = (
        make_documents_df(spark, enumerate(corpus))
        for corpus in (texts, texts + duplicates)
    )
    expected = train_toxicity_model(baseline, labels)
    actual = train_toxicity_model(duplicated, labels)
    assert (
        expected.weights.any()
        and np.array_equal(expected.weights, actual.weights)
        and expected.bias == actual.bias
    )


@pytest.mark.parametrize(
    "train, text_of", [(train_toxicity_model, insulting), (train_quality_model, junk)]
)
def test_training_deduplicates_repeated_rows(spark, train, text_of):
    rng = random.Random(3)
    rows = [(doc_id, text_of(rng, doc_id % 8 == 0)) for doc_id in range(400)]
    labels = make_labels_df(
        spark, [(doc_id, *[int(doc_id % 8 == 0)] * 2) for doc_id in range(400)]
    )
    expected, actual = (
        train(make_documents_df(spark, rows + rows[:1] * repeats), labels)
        for repeats in (0, 3000)
    )
    assert expected.weights.any() and np.array_equal(expected.weights, actual.weights)


@pytest.mark.parametrize(
    "train, score_without_labels",
    [(train_toxicity_model, 0.0), (train_quality_model, 0.5)],
)
def test_handles_edge_case_rows_and_empty_tables(spark, train, score_without_labels):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, "long " * 400_000),
        (5, "?!"),
    ]
    documents = with_conflicting_columns(make_documents_df(spark, rows))
    label_rows = [(1, 1), (2, 0), (3, 1), (3, 1), (3, 0), (4, None), (None, 1), (9, 1)]
    labels = make_labels_df(
        spark, [(doc_id, label, label) for doc_id, label in label_rows]
    )
    model = train(documents, with_conflicting_columns(labels))
    report = score_report(documents, model, in_fold(2, 0), 0.5).collect()
    assert to_sorted_tuples([row.doc_id] for row in report) == to_sorted_tuples(
        row[:1] for row in rows
    )
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in report)
    assert len({row.score for row in report if row.doc_id in (1, 2)}) == 1

    empty_corpus = make_documents_df(spark, [])
    assert (
        score_report(
            empty_corpus, train(empty_corpus, labels), in_fold(2, 0), 0.5
        ).collect()
        == []
    )
    assert train(documents, make_labels_df(spark, [])).predict(
        pa.array(["any"])
    ).tolist() == [score_without_labels]
