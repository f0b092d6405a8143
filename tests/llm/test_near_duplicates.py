"""Test near-duplicate grouping against a brute-force pairwise comparison of full shingle sets."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from flowwarden.llm import near_duplicates
from flowwarden.llm.components import find_connected_components
from flowwarden.llm.minhash import MinHash
from flowwarden.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_documents,
    group_near_duplicates,
)
from flowwarden.llm.statements import NEAR_DUPLICATE_DOCUMENTS_SQL
from flowwarden.operators.joins import BROADCAST_SETTING
from flowwarden.session import create_local_dataframe
from tests.llm.corpus import (
    WORDS,
    make_documents_df,
    generate_words,
    run_duckdb_query,
    to_sorted_tuples,
    with_conflicting_columns,
)


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_groups(texts: dict[int, str]) -> list[tuple]:
    words_by_doc = {
        doc_id: text.encode().lower().split() for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for doc_id, words in words_by_doc.items()
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    ]
    return to_sorted_tuples(
        (node, len(shingles[node]), root, node == root)
        for node, root in reference_connected_components(shingles, edges).items()
    )


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(3)] = rng.choices(
            WORDS, k=rng.randrange(3)
        )
    return words


def test_sample_corpus_matches_duckdb(spark, sample_data):
    result_df = near_duplicate_documents(spark, sample_data)
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean>"
    )
    assert sorted(map(tuple, result_df.collect())) == run_duckdb_query(
        sample_data, NEAR_DUPLICATE_DOCUMENTS_SQL
    )


def test_groups_chains_clusters_and_boilerplate_with_small_blocks(spark, as_if_large):
    rng = random.Random(0)
    original = generate_words(rng, 150)
    boilerplate = generate_words(rng, 60)
    chain = [generate_words(rng, 200)]
    while len(chain) < 60:
        chain.append(apply_random_edits(rng, chain[-1], 5))
    cluster = [
        apply_random_edits(rng, original, rng.randrange(3, 9)) for _ in range(150)
    ]
    cluster += [
        apply_random_edits(rng, words, rng.randrange(4)) for words in cluster[:60]
    ]
    texts = (
        chain
        + cluster
        + [boilerplate + generate_words(rng, rng.randrange(30)) for _ in range(80)]
        + [boilerplate[:3]] * 50
    )
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))
    result_df = group_near_duplicates(
        make_documents_df(spark, texts.items()), block_bytes=40_000
    )
    assert to_sorted_tuples(result_df) == brute_force_groups(texts)


def test_cluster_of_edited_copies_needs_about_one_comparison_per_document(
    spark, monkeypatch
):
    def compare_spy(candidates_df, **kwargs):
        probe_counts.append(candidates_df.where("is_probe").count())
        return real_compare(candidates_df, **kwargs)

    rng = random.Random(1)
    original = WORDS[:150]
    probe_counts = []
    real_compare = near_duplicates._compare
    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    texts = {0: " ".join(original)}
    for doc_id in range(1, 600):
        edit_positions = rng.sample(range(150), rng.randrange(1, 12))
        texts[doc_id] = " ".join(
            f"{word}{doc_id}" if i in edit_positions else word
            for i, word in enumerate(original)
        )
    assert to_sorted_tuples(
        group_near_duplicates(make_documents_df(spark, texts.items()))
    ) == brute_force_groups(texts)
    assert sum(probe_counts) < 60


@pytest.mark.parametrize(
    "broadcast_bytes", [32 << 20, 32], ids=["keys broadcast", "keys in a Bloom filter"]
)
def test_similarity_threshold_case_folding_and_edge_case_rows(
    spark, session_setting, broadcast_bytes
):
    session_setting(BROADCAST_SETTING, str(broadcast_bytes))
    eight_word_text = "a b c d e f g h"
    long_doc_words = [str(number) for number in range(300_000)]
    rows = [
        *[
            (1, eight_word_text, 4, 1),
            (2, "A\tB\nC  d e f g", 3, 1),
            (3, "a b c d e f x y", 4, 3),
        ],
        *[(4, "É b", 1, 4), (5, "é B", 1, 5), (6, " é b ", 1, 5), (7, "é b", 1, 7)],
        *[(8, None, 0, 8), (9, "", 0, 9), (10, " \n", 0, 10)],
        *[
            (11, " ".join(long_doc_words), 299_996, 11),
            (12, " ".join(long_doc_words[30_000:]), 269_996, 11),
        ],
        (13, " ".join(long_doc_words[:100_000]), 99_996, 13),
        *[(14, "twice", 1, 14)] * 2,
        *[
            (14, eight_word_text, 4, 1),
            (None, eight_word_text, 4, 1),
            (None, "alone", 1, None),
        ],
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, [row[:2] for row in rows])
    )
    expected = [
        (doc_id, n_shingles, root, doc_id == root)
        for doc_id, _, n_shingles, root in rows
    ]
    assert to_sorted_tuples(group_near_duplicates(documents_df)) == to_sorted_tuples(
        expected
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    expected = {
        (doc_id, text, "mine") for doc_id, text, _, root in rows if doc_id == root
    }
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text", "key")
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_signature_and_band_collision_rates_match_theory():
    minhash = MinHash()
    texts = [
        " ".join(f"{pair}-{i}" for i in range(n_shingles + 4))
        for pair in range(500)
        for n_shingles in (75, 100)
    ]
    signatures = minhash.signatures(minhash.shingle_sets(pa.array(texts)))
    match_counts = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert (match_counts.mean(), match_counts.std()) == pytest.approx(
        (120, np.sqrt(30)), abs=0.8
    )
    assert match_counts.min() >= minhash.least_agreement() > 80
    buckets = minhash.buckets(signatures)
    assert (buckets[0::2] == buckets[1::2]).mean() == pytest.approx(0.75**4, abs=0.015)


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(300, 700))]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = find_connected_components(
        create_local_dataframe(spark, edges, "a long, b long")
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (node, root) for node, root in roots.items() if node != root
    )
