"""Balance shards by byte size using Karmarkar-Karp differencing, keeping identical texts in the same shard.

Differencing is sequential, so it runs as a tree reduction. Each task partitions one chunk of the groups into as many
bundles as there are shards, and the bundles become the indivisible items of the next level. An oversized group ends
up in its own bundle and is balanced at the root against bundles from all chunks.
"""

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    crc32,
    element_at,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from flowwarden.llm.tables import read_corpus, unused_column_name, select_joined_columns
from flowwarden.operators.joins import broadcast_if_small, compute_salt
from flowwarden.operators.ordering import number_rows, with_running_aggregates
from flowwarden.session import materialize, materialize_with_aggregates
from flowwarden.sources.tables import DataLocation


@dataclass(frozen=True)
class ShardingConfig:
    """`task_items` caps the items partitioned or duplicates numbered per task. `seed` sets the order within a shard."""

    shards: int = 8
    task_items: int = 16_384
    seed: int = 42

    def __post_init__(self) -> None:
        if not 1 <= self.shards <= self.task_items // 8:
            raise ValueError(
                "there must be at least one shard, and at least eight task_items for each"
            )


def largest_differencing(sizes: list[int], parts: int) -> np.ndarray:
    """Partition items with the largest differencing method and return each item's zero-based part index.

    Every item starts as its own partial partition. The two with the largest spread are merged, pairing the largest
    subset of one with the smallest of the other, until one remains. A subset is stored as (sum, representative item).
    """
    parents = list(range(len(sizes)))
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        # Subsets are sorted by descending sum, and empty ones are omitted.
        num_empty = parts - len(first)
        for offset, (size, item) in enumerate(second[num_empty:], 1):
            other_size, parents[item] = first[-offset]
            first[-offset] = (size + other_size, parents[item])
        subsets = sorted(first + second[:num_empty], reverse=True)
        min_sum = subsets[-1][0] if len(subsets) == parts else 0
        heapq.heappush(heap, (min_sum - subsets[0][0], tiebreaker, subsets))
    roots = np.array(parents, np.int64)
    while (roots != roots[roots]).any():
        roots = roots[roots]
    return np.unique(roots, return_inverse=True)[1].astype(np.int32)


def assign_shards(
    documents: DataFrame,
    sharding: ShardingConfig = ShardingConfig(),
    group_key: Column | None = None,
) -> DataFrame:
    """Add `size`, `shard` and `slot` to every row of `documents` (doc_id, text).

    A row's size is the UTF-8 byte length of its text plus one for a separator. Rows with the same string `group_key`,
    by default the text, share a shard. Slots number a shard's rows from 0 in a seeded order that spreads duplicates
    out, so they do not fill a single training batch. The result is deterministic, and size ties between groups are
    broken by hash. A conflicting input column such as `size` is renamed to `input_size`.

    Null texts are treated as empty, and long texts are not truncated. Duplicate rows and rows with duplicate or null
    ids each get their own slot. A group larger than the mean shard size is not split; the remaining rows are balanced
    across the other shards. With fewer groups than shards, some shards stay empty. Empty input returns no rows.
    """
    size = coalesce(octet_length(documents["text"]), lit(0)).cast("long") + 1
    digest = unhex(
        sha2(
            coalesce(documents["text"] if group_key is None else group_key, lit("")),
            256,
        )
    ).substr(1, 16)
    entry = struct(
        digest.alias("item"), documents["doc_id"].alias("doc_id"), size.alias("size")
    )
    entries = documents.groupBy(entry.alias("entry")).agg(count("*").alias("rows"))
    is_skewed = col("rows") > sharding.task_items
    entries, num_skewed = materialize_with_aggregates(entries, count_if(is_skewed))

    salted = entries.select(
        "*", "entry.item", compute_salt(entries, "entry").alias("salt")
    )
    partial_sizes = salted.groupBy("item", "salt").agg(
        F.sum(col("entry.size") * col("rows")).alias("size")
    )
    assignments = _place(
        partial_sizes.groupBy("item").agg(F.sum("size").alias("size")), sharding
    )
    entries = salted.join(
        partial_sizes.join(assignments, "item"), ["item", "salt"]
    ).select("entry", "rows", "shard")
    sort_keys = [xxhash64(lit(sharding.seed), "entry", "copy"), "entry", "copy"]
    copies = with_running_aggregates(
        _explode_copies(entries, sharding, bool(num_skewed)),
        ["shard"],
        sort_keys,
        filled=(F.sum, lit(1).cast("long")),
    )
    slots = copies.selectExpr("entry", "rows", "copy", "shard", "filled - 1 AS slot")
    if not num_skewed:
        return _with_slots(documents, entry, slots)
    slots = materialize(slots)
    # Alias these columns to avoid ambiguous references when they share a query plan with `slots`.
    skewed_keys = broadcast_if_small(
        slots.where(is_skewed)
        .where("copy = 0")
        .selectExpr("entry AS crowd", "rows AS size")
    )
    unskewed_documents = documents.join(
        skewed_keys, entry == skewed_keys["crowd"], "left_anti"
    )
    skewed_with_slots = _with_slots_for_skewed_entries(
        documents, entry, skewed_keys, slots.where(is_skewed)
    )
    return _with_slots(unskewed_documents, entry, slots.where(~is_skewed)).union(
        skewed_with_slots
    )


def _explode_copies(
    entries: DataFrame, sharding: ShardingConfig, has_skew: bool
) -> DataFrame:
    """Explode each entry into `rows` copies with a zero-based `copy` index, in chunks of at most `task_items`."""
    chunks = entries.selectExpr(
        "*", f"explode(sequence(0, rows - 1, {sharding.task_items})) AS first"
    )
    chunks = chunks.repartition("entry", "first") if has_skew else chunks
    copy_expr = f"explode(sequence(first, least(first + {sharding.task_items}, rows) - 1)) AS copy"
    return chunks.selectExpr(*entries.columns, copy_expr)


def _with_slots(documents: DataFrame, entry: Column, slots: DataFrame) -> DataFrame:
    """Assign each entry's slots to its rows in order. The row numbering and the join share one shuffle."""
    slot_lists = slots.groupBy("entry").agg(
        expr("min(shard) AS shard"), expr("sort_array(collect_list(slot)) AS slots")
    )
    # Project the join key before the shuffle, so the text is never shuffled if the caller drops it.
    key_col = unused_column_name(documents)
    copy_number = row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    numbered = documents.withColumn(key_col, entry).withColumn(
        f"{key_col}copy", copy_number
    )
    joined = numbered.join(
        slot_lists.hint("merge"), col(key_col) == slot_lists["entry"]
    )
    slot = element_at(slot_lists["slots"], col(f"{key_col}copy"))
    return select_joined_columns(
        joined,
        documents,
        size=slot_lists["entry.size"],
        shard=slot_lists["shard"],
        slot=slot,
    )


def _with_slots_for_skewed_entries(
    documents: DataFrame, entry: Column, skewed_keys: DataFrame, slots: DataFrame
) -> DataFrame:
    """Assign slots like `_with_slots`, for entries with too many rows to number in one task."""
    packed = documents.select(
        struct(documents["*"]).alias("row"), entry.alias("crowd")
    ).join(skewed_keys, "crowd")
    packed = materialize(packed.withColumn("copy", monotonically_increasing_id()))
    numbered, _ = number_rows(packed, ["crowd", "copy"])
    # An entry's row numbers are consecutive, so the modulo gives each row a unique copy index.
    joined = numbered.selectExpr("row", "crowd AS entry", "row_no % size AS copy").join(
        slots, ["entry", "copy"]
    )
    temp_col = unused_column_name(documents)
    unpacked = joined.select(
        "row.*", struct("entry.size", "shard", "slot").alias(temp_col)
    )
    return select_joined_columns(
        unpacked,
        unpacked.drop(temp_col),
        **{name: unpacked[temp_col][name] for name in ("size", "shard", "slot")},
    )


def _place(items: DataFrame, sharding: ShardingConfig) -> DataFrame:
    """Assign a `shard` to each indivisible `item`, balancing by `size`."""

    def partition_chunk(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("item")
        # Below the root, pass one item per chunk up unbundled so the next level can fine-tune the balance.
        unbundled = [-1] * (num_chunks > 1)
        parts = largest_differencing(
            chunk["size"].to_pylist()[len(unbundled) :], sharding.shards
        )
        return chunk.append_column("part", pa.array([*unbundled, *parts], pa.int32()))

    items, num_items = materialize_with_aggregates(items, count("*"))
    # Each level emits at least `task_items` / 2 bundles, so the root has small items to balance with.
    min_chunks = sharding.task_items // (2 * sharding.shards)
    num_chunks = (
        max(math.ceil(num_items / sharding.task_items), min_chunks)
        if num_items > sharding.task_items
        else 1
    )
    parts = items.withColumn("chunk", pmod(xxhash64("item"), lit(num_chunks))).groupBy(
        "chunk"
    )
    parts = parts.applyInArrow(
        partition_chunk, "item binary, size long, chunk long, part int"
    )
    if num_chunks == 1:
        return materialize(parts.select("item", col("part").alias("shard")))
    parts = materialize(
        parts.select(
            "item",
            "size",
            concat_ws("/", "chunk", "part").cast("binary").alias("bundle"),
        )
    )
    bundles = _place(
        parts.groupBy(col("bundle").alias("item")).agg(F.sum("size").alias("size")),
        sharding,
    )
    return parts.join(bundles.withColumnRenamed("item", "bundle"), "bundle").select(
        "item", "shard"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned into `shard=N` directories. Reading a shard's files by name yields slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def balanced_shards(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return the shard and slot of every document, with a checksum of its text (0 for null text)."""
    documents = read_corpus(spark, data_dir, "documents")
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    sharded = assign_shards(documents.withColumn("text_crc32", checksum), sharding)
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
