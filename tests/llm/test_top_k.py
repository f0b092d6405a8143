"""Test that the tree search exactly matches brute force and scores far fewer pairs when the data allows pruning."""

import math

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from flowwarden.llm.cover_tree import BASE, CoverTree, DualTreeSearch
from flowwarden.llm.statements import NEAREST_EMBEDDINGS_SQL
from flowwarden.llm.tables import CORPUS_TABLES
from flowwarden.llm.top_k import (
    SearchConfig,
    assign_tiles,
    nearest_embeddings,
    top_inner_products,
)
from flowwarden.session import create_local_dataframe
from tests.llm.corpus import (
    run_duckdb_query,
    to_sorted_tuples,
    with_conflicting_columns,
)


def generate_vectors(kind: str, count: int = 3000) -> np.ndarray:
    rng = np.random.default_rng(0)
    return {
        "clusters": rng.integers(-200, 200, (30, 16))[rng.integers(30, size=count)]
        + rng.integers(-4, 5, (count, 16)),
        "uniform": rng.integers(-60, 60, (count, 64)),
        "ties": rng.integers(-1, 2, (count, 3)),
        "uneven_lengths": rng.integers(-9, 10, (count, 4))
        * rng.integers(0, 100, (count, 1)),
        "huge": 2**29 + rng.integers(-3, 4, (count, 4)),
    }[kind]


def brute_force_top_k(
    vectors: np.ndarray, query_ids: np.ndarray, k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids.tolist():
        scores = (vectors @ vectors[query_id]).tolist()
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id != query_id
        )[:k]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return results


def make_embeddings_df(spark, rows):
    return create_local_dataframe(
        spark, list(rows), CORPUS_TABLES["embeddings"]
    ).repartition(3)


@pytest.mark.parametrize(
    "kind", ["clusters", "uniform", "ties", "uneven_lengths", "huge"]
)
@pytest.mark.parametrize("leaf_size", [3, 64])
def test_dual_tree_search_matches_brute_force(kind, leaf_size):
    vectors = generate_vectors(kind)
    vec_ids = np.arange(len(vectors))[::-1]
    query_ids = np.arange(0, len(vectors), 10)
    search = DualTreeSearch(
        *(
            CoverTree.build(point_ids, vectors[point_ids], leaf_size)
            for point_ids in (query_ids, vec_ids)
        ),
        k=5,
    )
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(vectors, query_ids, 5)
    ]
    assert to_sorted_tuples(
        zip(*(column.tolist() for column in search.run()))
    ) == to_sorted_tuples(expected)
    if (kind, leaf_size) == ("clusters", 3):
        assert search.scored_pairs < 0.25 * len(query_ids) * len(vectors)


def test_cover_tree_satisfies_covering_and_separation_invariants():
    tree = CoverTree.build(np.arange(3000), generate_vectors("clusters"), leaf_size=8)
    assert sorted(tree.ids) == list(range(3000))
    for node, (start, size, radius) in enumerate(
        zip(tree.starts, tree.sizes, tree.radii)
    ):
        assert (
            np.linalg.norm(
                tree.points[start : start + size] - tree.points[start], axis=1
            ).max()
            == radius
        )
        children = tree.first_children[node] + np.arange(tree.child_counts[node])
        if len(children):
            assert (
                tree.starts[children[0]] == start and tree.sizes[children].sum() == size
            )
            centers = tree.points[tree.starts[children]]
            sibling_distances = np.linalg.norm(centers[:, None] - centers, axis=2)[
                np.triu_indices(len(children), 1)
            ]
            assert tree.radii[children].max() <= radius / BASE < sibling_distances.min()


def test_sample_embeddings_match_duckdb(spark, sample_data):
    result_df = nearest_embeddings(spark, sample_data)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(map(tuple, result_df.collect())) == run_duckdb_query(
        sample_data, NEAREST_EMBEDDINGS_SQL
    )


def test_merging_tile_results_breaks_ties_by_smallest_id(spark, as_if_large):
    vectors = generate_vectors("ties", 600)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.astype(float).tolist()))
    result_df = top_inner_products(
        embeddings_df.where("vec_id % 7 = 0"),
        embeddings_df,
        SearchConfig(4, 1, query_block=30, data_block=110),
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        brute_force_top_k(vectors, np.arange(0, 600, 7), 4)
    )


@pytest.mark.parametrize("kind", ["clusters", "uniform", "uneven_lengths", "huge"])
def test_cell_pruning_preserves_exact_results(spark, kind):
    vectors = generate_vectors(kind)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.astype(float).tolist()))
    queries_df = embeddings_df.where("vec_id % 10 = 0")
    config = SearchConfig(5, 1, 30, 100, cells=40, sample_rows=600)
    expected = brute_force_top_k(vectors, np.arange(0, len(vectors), 10), 5)
    assert to_sorted_tuples(
        top_inner_products(queries_df, embeddings_df, config)
    ) == to_sorted_tuples(expected)
    if kind == "clusters":
        # Without pruning, each of the 300 queries would be replicated to 30 blocks and each of the 3,000 vectors to 10.
        num_query_rows, num_vector_rows = (
            df.count() for df in assign_tiles(queries_df, embeddings_df, config)
        )
        assert num_query_rows < 0.2 * 300 * 30 and num_vector_rows < 0.2 * 3000 * 10


def test_heavily_duplicated_vector_is_distributed_across_blocks(spark):
    embeddings_df = make_embeddings_df(
        spark, [(0, [1.0, 0.0])] + [(1, [1.0, 1.0])] * 3000
    )
    queries_df = embeddings_df.where("vec_id = 0")
    config = SearchConfig(2, 1, data_block=100)
    block_sizes_df = (
        assign_tiles(queries_df, embeddings_df, config)[1].groupBy("data_block").count()
    )
    assert max(size for _, size in block_sizes_df.collect()) < 150
    assert to_sorted_tuples(top_inner_products(queries_df, embeddings_df, config)) == [
        (0, 1, 1, 1),
        (0, 2, 1, 1),
    ]


def test_search_succeeds_when_sample_has_no_valid_vectors(spark):
    embeddings_df = make_embeddings_df(
        spark, [(0, [2.0]), (1, [3.0])] + [(vec_id, None) for vec_id in range(2, 3000)]
    )
    assert to_sorted_tuples(
        top_inner_products(
            embeddings_df, embeddings_df, SearchConfig(scale=1, sample_rows=1)
        )
    ) == [(0, 1, 1, 6), (1, 1, 0, 6)]


def test_large_vectors_score_exactly_and_raise_only_on_result_overflow(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [1.2e7, 0.0]),
        (2, [2.0, 1e30]),
        (3, [-1e30, 0.0]),
        (4, [2.0**44 + 1, 5.0]),
    ]
    embeddings_df = make_embeddings_df(spark, rows)
    expected = [
        (0, 1, 4, (2**44 + 1) * 65_536),
        (0, 2, 1, 12_000_000 * 65_536),
        (0, 3, 2, 2 * 65_536),
    ]
    assert (
        to_sorted_tuples(
            top_inner_products(
                embeddings_df.where("vec_id = 0"), embeddings_df, SearchConfig(k=3)
            )
        )
        == expected
    )
    with pytest.raises(
        SparkRuntimeException, match="query 0 with vector 3 exceeds 64 bits"
    ):
        top_inner_products(
            embeddings_df.where("vec_id = 0"), embeddings_df, SearchConfig(k=4)
        ).collect()


def test_handles_invalid_duplicate_and_ragged_vectors(spark):
    invalid_rows = [
        (10, None),
        (11, [None, 1.0]),
        (12, [math.nan, 1.0]),
        (13, [-math.inf]),
        (None, [9.0]),
    ]
    rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0] + [0.0] * 50_000),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, rows + invalid_rows)
    )
    result_df = top_inner_products(
        embeddings_df.where("vec_id NOT BETWEEN 1 AND 3"), embeddings_df
    )
    assert to_sorted_tuples(result_df) == [
        (0, 1, 1, 32768),
        (0, 2, 1, 32768),
        (0, 3, 2, 0),
        (0, 4, 3, -256),
    ]


def test_empty_input_or_only_self_match_returns_no_rows(spark):
    single_row_df = make_embeddings_df(spark, [(0, [1.0])])
    empty_df = make_embeddings_df(spark, [])
    assert [
        top_inner_products(*pair).collect()
        for pair in (
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        )
    ] == [[]] * 3
