"""Exact top-k inner product search, implemented as a distributed dual-tree search.

Queries and vectors are assigned to the same cells, and cell pairs are pruned by their covering radii. The remaining
pairs are grouped into tiles (one query block by one vector block), and each tile is searched with two cover trees.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    floor,
    forall,
    format_string,
    monotonically_increasing_id,
    raise_error,
    transform,
    when,
    xxhash64,
)

from flowwarden.llm.canopy import Canopy, as_matrices
from flowwarden.llm.cover_tree import LEAF_SIZE, OVERFLOW, CoverTree, DualTreeSearch
from flowwarden.llm.tables import read_corpus
from flowwarden.llm.words import counts_to_offsets
from flowwarden.operators.ordering import get_top_n_per_group
from flowwarden.session import create_local_dataframe, materialize, broadcast_value
from flowwarden.sources.tables import DataLocation

_CELL_ASSIGNMENT_SCHEMA = "vec_id long, vector array<double>, cell long, distance double, length double, floor double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score long"

# Number of rows scored against the sample at a time.
_CHUNK_SIZE = 512
# Every double of magnitude _WHOLE or more is an integer. Above _LARGEST, sums of squares could overflow to infinity.
_WHOLE, _LARGEST = 2.0**52, 2.0**480


@dataclass(frozen=True)
class SearchConfig:
    """Settings for finding the top `k` matches per query, with components quantised to floor(`scale` * x).

    Each task holds about one query block and one data block. Up to `cells` cell centres are chosen from a sample of
    about `sample_rows` vectors. These two settings affect only pruning, not the results.
    """

    k: int = 5
    scale: float = 256.0
    query_block: int = 8_192
    data_block: int = 16_384
    leaf_size: int = LEAF_SIZE
    cells: int = 256
    sample_rows: int = 4_096

    def __post_init__(self) -> None:
        if (
            min(
                self.k,
                self.query_block,
                self.data_block,
                self.leaf_size,
                self.cells,
                self.sample_rows,
            )
            < 1
        ):
            raise ValueError(
                "k, cells, and the sizes of blocks, leaves and the sample must be positive"
            )


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the top k vectors for each query as (query_id, rank, vec_id, score), with ranks starting at 1.

    Both inputs have the columns (vec_id, embedding). Components are quantised to integers, so scores are exact and
    machine-independent. Ties go to the smaller vec_id. A query never matches its own id, and gets fewer than k rows
    if there are not enough candidates.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Large vectors are also scored
    exactly; the job fails only if a result score overflows 64 bits or a component exceeds 480 bits. Shorter vectors
    are zero-padded. Duplicate rows are separate candidates but a single query, and different queries with the same id
    share one result list. Empty inputs return no rows, and other columns are ignored.
    """
    tiled_sides = assign_tiles(queries, vectors, search)
    if not tiled_sides:
        return create_local_dataframe(vectors.sparkSession, [], _RESULT_SCHEMA)

    def search_tile(query_rows: pa.Table, data_rows: pa.Table) -> pa.Table:
        if not (len(query_rows) and len(data_rows)):
            return pa.table(
                dict.fromkeys(("query_id", "vec_id", "score"), np.zeros(0, np.int64))
            )
        ids = (rows["vec_id"].to_numpy() for rows in (query_rows, data_rows))
        matrices = as_matrices(
            query_rows["vector"].combine_chunks(), data_rows["vector"].combine_chunks()
        )
        trees = (
            CoverTree.build(*side, search.leaf_size) for side in zip(ids, matrices)
        )
        matches = DualTreeSearch(*trees, search.k, query_rows["floor"].to_numpy()).run()
        return pa.table(dict(zip(("query_id", "vec_id", "score"), matches)))

    left, right = (side.groupBy("query_block", "data_block") for side in tiled_sides)
    candidates = left.cogroup(right).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    top_matches = get_top_n_per_group(
        candidates, ["query_id"], [desc("score"), "vec_id"], search.k
    )
    overflow_error = "raise_error(format_string('the score of query %d with vector %d exceeds 64 bits', query_id, vec_id))"
    score_expr = f"if(abs(score) < {OVERFLOW}, score, {overflow_error}) AS score"
    return top_matches.selectExpr("query_id", "row_no AS rank", "vec_id", score_expr)


def assign_tiles(
    queries: DataFrame, vectors: DataFrame, search: SearchConfig
) -> tuple[DataFrame, DataFrame] | None:
    """Replicate valid rows to each tile (query_block, data_block) that needs them. Return None if a side has none."""
    sample = vectors.sample(
        search.sample_rows / max(vectors.count(), search.sample_rows), seed=0
    )
    canopy = Canopy.over(_quantise(sample, search).toArrow(), search.cells)
    shared = broadcast_value(vectors.sparkSession, canopy)
    queries, query_cells = _assign_cells(
        _quantise(queries, search).distinct(), shared, search.k
    )
    vectors, data_cells = _assign_cells(_quantise(vectors, search), shared, None)
    if not (len(query_cells) and len(data_cells)):
        return None

    candidate_mask = canopy.in_reach(query_cells, data_cells)
    queries = _replicate_to_partner_blocks(
        queries,
        query_cells,
        search.query_block,
        candidate_mask,
        data_cells,
        search.data_block,
    )
    vectors = _replicate_to_partner_blocks(
        vectors,
        data_cells,
        search.data_block,
        candidate_mask.T,
        query_cells,
        search.query_block,
    )
    return (
        queries.selectExpr(
            "block AS query_block", "partner AS data_block", "vec_id", "vector", "floor"
        ),
        vectors.selectExpr(
            "partner AS query_block", "block AS data_block", "vec_id", "vector"
        ),
    )


def _quantise(df: DataFrame, search: SearchConfig) -> DataFrame:
    """Drop invalid rows and quantise components to integers, stored as doubles to stay exact at any magnitude."""

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * search.scale
        quantised = when(F.abs(scaled) < _WHOLE, floor(scaled).cast("double")).when(
            F.abs(scaled) < _LARGEST, scaled
        )
        return quantised.otherwise(
            raise_error(format_string("vector %d is too large to be scored", "vec_id"))
        )

    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    valid_df = df.select(col("vec_id").cast("long"), "embedding").where(
        col("vec_id").isNotNull() & is_finite
    )
    return valid_df.select(
        "vec_id", transform("embedding", quantise_component).alias("vector")
    )


def _assign_cells(
    df: DataFrame, shared: Callable[[], Canopy], k: int | None
) -> tuple[DataFrame, pa.Table]:
    """Assign each row a cell and a random salt (`lot`). Return the rows and statistics for each non-empty cell."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        canopy = shared()
        return (
            canopy.place(batch.slice(offset, _CHUNK_SIZE), k)
            for batch in batches
            for offset in range(0, len(batch), _CHUNK_SIZE)
        )

    assigned_df = materialize(
        df.mapInArrow(assign_batches, _CELL_ASSIGNMENT_SCHEMA).withColumn(
            "lot", xxhash64(monotonically_increasing_id())
        )
    )
    agg_exprs = (
        "count(*) AS size",
        "max(distance) AS radius",
        "max(length) AS longest",
        "min(floor) AS floor",
    )
    return assigned_df, assigned_df.groupBy("cell").agg(
        *map(expr, agg_exprs)
    ).toArrow().sort_by("cell")


def _replicate_to_partner_blocks(
    df: DataFrame,
    cells: pa.Table,
    block_size: int,
    candidate_mask: np.ndarray,
    other_cells: pa.Table,
    other_block_size: int,
) -> DataFrame:
    """Assign each row a `block` and replicate it for each `partner` block on the other side with a candidate cell.

    Each side's cells are concatenated and split into blocks, so a skewed cell spans as many blocks as it needs.
    """
    offsets = counts_to_offsets(cells["size"].to_numpy())
    other_offsets = counts_to_offsets(other_cells["size"].to_numpy())
    routes = [
        (cell, offsets[i], offsets[i + 1] - offsets[i], *partner_range)
        for i, (cell, is_candidate) in enumerate(
            zip(cells["cell"].to_pylist(), candidate_mask)
        )
        for partner_range in _merge_ranges(
            other_offsets[:-1][is_candidate] // other_block_size,
            (other_offsets[1:][is_candidate] - 1) // other_block_size,
        )
    ]
    routes = create_local_dataframe(
        df.sparkSession, routes, "cell long, start long, size long, low long, high long"
    )
    block_expr = f"(start + pmod(lot, size)) DIV {block_size} AS block"
    # Safe to broadcast: there is at most one route per cell pair, regardless of data size.
    return df.join(broadcast(routes), "cell").selectExpr(
        "*", block_expr, "explode(sequence(low, high)) AS partner"
    )


def _merge_ranges(lows: np.ndarray, highs: np.ndarray) -> Iterator[tuple[int, int]]:
    """Merge sorted inclusive ranges that overlap or are adjacent."""
    gaps = np.flatnonzero(lows[1:] > highs[:-1] + 1)
    return zip(np.append(lows[:1], lows[gaps + 1]), np.append(highs[gaps], highs[-1:]))


def nearest_embeddings(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    query_every: int = 50,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find the top matches among all embeddings for those whose vec_id is divisible by `query_every`."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return top_inner_products(
        embeddings.where(col("vec_id") % query_every == 0), embeddings, search
    )
