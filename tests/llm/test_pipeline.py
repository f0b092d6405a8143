"""Test that each pipeline stage removes only its target rows. The insults and benchmark items are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from flowwarden.llm.tables import read_corpus
from tests.llm.corpus import (
    INSULTS,
    inserted,
    generate_words,
    with_conflicting_columns,
    write_corpus,
)

TOXIC = range(60)
COPIES = range(60, 100)
LEAKS = range(100, 120)
CLEAN = range(120, 500)
WORDLESS, LONG, REPEATED = [500, 501], 502, 499


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    rng = random.Random(0)
    texts, benchmark_items = [
        generate_words(rng, rng.randrange(80, 200)) for _ in range(500)
    ], [generate_words(rng, 25) for _ in LEAKS]
    for doc_id in TOXIC:
        texts[doc_id] = inserted(rng, texts[doc_id], rng.sample(INSULTS, 2))
    for doc_id in COPIES[1:]:
        texts[doc_id] = texts[COPIES[0]] + generate_words(rng, doc_id % 3)
    for doc_id, item in zip(LEAKS, benchmark_items):
        texts[doc_id] = inserted(rng, texts[doc_id], item)
    texts = [*map(" ".join, texts), None, "", " ".join(generate_words(rng, 30_000))]
    documents = [
        (i, text, None, rng.choice(["web", "web", "web", "books", None]))
        for i, text in enumerate(texts)
    ]
    return write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[*documents, documents[REPEATED], (None, "a row without an id")],
        labels=[(doc_id, 1, int(doc_id in TOXIC)) for doc_id in range(0, 500, 2)],
        benchmark=enumerate(map(" ".join, benchmark_items)),
    )


def test_each_stage_processes_previous_stage_output(spark, planted, tmp_path):
    documents_df, id_counts = (
        with_conflicting_columns(read_corpus(spark, planted, "documents")),
        {},
    )
    input_columns = documents_df.columns
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, documents_df, planted).write.parquet(f"{tmp_path}/{name}")
        documents_df = spark.read.parquet(f"{tmp_path}/{name}")
        id_counts[name] = Counter(
            row.doc_id for row in documents_df.select("doc_id").collect()
        )
        added_columns = ["size", "shard", "slot"] * (name == "sharding")
        assert (
            documents_df.columns
            == [
                f"input_{column}" if column in added_columns else column
                for column in input_columns
            ]
            + added_columns
        )

    retained_ids = [*CLEAN, *WORDLESS, LONG, None]
    assert id_counts["toxicity"] == Counter([*COPIES, *LEAKS, *retained_ids, REPEATED])
    assert id_counts["near_duplicates"] == Counter([COPIES[0], *LEAKS, *retained_ids])
    assert id_counts["decontamination"] == Counter([COPIES[0], *retained_ids])
    assert (
        id_counts["mixing"].keys() < id_counts["decontamination"].keys()
        and max(id_counts["mixing"].values()) == 3
    )
    assert id_counts["sharding"] == id_counts["mixing"]
    assert (
        documents_df.select("shard", "slot").distinct().count() == documents_df.count()
    )

    assignment_columns = ("doc_id", "shard", "slot")
    assert set(
        corpus_pipeline.run(spark, planted).select(*assignment_columns).collect()
    ) == set(documents_df.select(*assignment_columns).collect())


def test_empty_input_returns_no_rows_with_shard_columns(spark, tmp_path):
    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, documents=[], labels=[], benchmark=[])
    )
    assert result_df.isEmpty() and result_df.columns[-3:] == ["size", "shard", "slot"]
