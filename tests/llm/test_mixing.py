"""Test that source targets match iterative water-filling and sampled sizes are as close to them as possible."""

import random
from collections import Counter

import pytest

from flowwarden.llm.mixing import (
    MixtureConfig,
    assign_cyclic_weights,
    mix_documents,
    plan_mixture,
    source_mixture,
)
from flowwarden.session import create_local_dataframe
from tests.llm.corpus import (
    make_documents_df,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support.tables import load


def reference_water_filling(sizes: dict, weights: dict, config: MixtureConfig) -> dict:
    targets, uncapped, remaining_budget = (
        dict.fromkeys(sizes, 0.0),
        dict(weights),
        config.budget * sum(sizes.values()),
    )
    while uncapped:
        allocations = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source
            for source in uncapped
            if allocations[source] > config.max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | allocations
        for source in over_cap:
            targets[source] = config.max_epochs * sizes[source]
            remaining_budget -= targets[source]
            del uncapped[source]
    return targets


def assert_valid_plan(
    plan,
    rows: list[tuple],
    weights: dict | None = None,
    config: MixtureConfig = MixtureConfig(),
) -> None:
    doc_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    plan_rows, sizes = plan.collect(), Counter()
    assert to_sorted_tuples(
        (row.doc_id, row.size, row.source) for row in plan_rows
    ) == to_sorted_tuples(doc_sizes)
    for _, size, source in doc_sizes:
        sizes[source] += size
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_water_filling(
        sizes,
        weights or {source: 1 + i % 3 for i, source in enumerate(sorted_sources)},
        config,
    )
    for source, target in targets.items():
        source_rows, size_by_id = [
            row for row in plan_rows if row.source == source
        ], Counter()
        for row in source_rows:
            size_by_id[row.doc_id] += row.size
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert (
                row.taken == row.copies * row.size
                and row.copies < config.max_epochs + 1
            )
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(size_by_id.values()) / 2 + 1e-6
        )


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(0)
    sources = (
        ["hot"] * 300 + ["Zed"] * 60 + ["ärm"] * 25 + ["b"] * 9 + [None] * 4 + [""] * 2
    )
    return [
        (doc_id, "w " * rng.randrange(1, 90), source)
        for doc_id, source in enumerate(sources)
    ]


def test_sample_corpus_produces_valid_plan(spark, sample_data):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in load(sample_data, "documents")
    ]
    assert_valid_plan(source_mixture(spark, sample_data), rows)


def test_redistributes_excess_until_no_source_exceeds_cap(spark, as_if_large):
    edge_cases = [
        (900, None, "b"),
        (901, "", "blank"),
        (902, "a b\tc\n" * 20_000, "hot"),
        (None, "x y", "Zed"),
    ]
    rows = make_skewed_rows() + edge_cases + edge_cases[-1:] + make_skewed_rows()[:3]
    documents = with_conflicting_columns(make_documents_df(spark, rows))
    assert_valid_plan(plan_mixture(documents, assign_cyclic_weights(documents)), rows)


@pytest.mark.parametrize(
    "mix", [MixtureConfig(budget=0.3, max_epochs=1.5), MixtureConfig(budget=50)]
)
def test_respects_custom_weights_and_budgets(spark, mix):
    weight_rows = [
        ("hot", 0.2),
        ("Zed", 1.0),
        ("Zed", 2.0),
        (None, 1.0),
        ("b", None),
        ("", -1.0),
        ("absent", 9.0),
    ]
    weights = create_local_dataframe(spark, weight_rows, "source string, weight double")
    plan = plan_mixture(make_documents_df(spark, make_skewed_rows()), weights, mix)
    assert_valid_plan(
        plan, make_skewed_rows(), {"hot": 0.2, "Zed": 3.0, None: 1.0}, mix
    )


def test_mixture_matches_plan_and_is_deterministic_per_seed(spark):
    documents = with_conflicting_columns(make_documents_df(spark, make_skewed_rows()))
    weights = assign_cyclic_weights(documents)
    planned_copies = Counter(
        dict(plan_mixture(documents, weights).select("doc_id", "copies").collect())
    )
    mixed = mix_documents(documents.repartition(5), weights)
    assert (
        mixed.columns == documents.columns
        and mixed.where("whole <> 'mine' OR col <> 'mine'").isEmpty()
    )
    assert Counter(row.doc_id for row in mixed.collect()) == planned_copies
    assert (
        Counter(
            row.doc_id
            for row in mix_documents(
                documents, weights, MixtureConfig(seed=1)
            ).collect()
        )
        != planned_copies
    )


def test_query_plan_has_no_python_udfs(spark, sample_data, capsys):
    source_mixture(spark, sample_data).explain()
    assert not any(
        word in capsys.readouterr().out for word in ("Python", "Arrow", "Pandas")
    )


def test_handles_empty_table_and_blank_texts(spark):
    for rows in ([], [(1, None, "a"), (2, " ", "b")]):
        documents = make_documents_df(spark, rows)
        assert_valid_plan(
            plan_mixture(documents, assign_cyclic_weights(documents)), rows
        )
