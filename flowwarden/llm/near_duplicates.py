"""Group near-duplicate documents with MinHash LSH, without enumerating the pairs in any bucket.

1. Sketch every text in one pass. Texts with identical shingle sets are collapsed into a single node.
2. Bucket the nodes that share a band. Compare each with one hub, the most representative node in any of its
   buckets. This resolves most buckets, regardless of size, with one comparison per member.
3. In the unresolved buckets, prune nodes with too many exclusive shingles to reach the similarity threshold.
   This filters out texts that only share boilerplate, as well as heavily edited copies.
4. Compare each remaining node with all candidates it is not yet connected to, in tiles of bounded size.

Steps 2 and 3 are only optimisations: every candidate edge that could merge two groups is verified on the full sets.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    greatest,
    isnull,
    monotonically_increasing_id,
    struct,
)

from flowwarden.llm.components import find_connected_components
from flowwarden.llm.minhash import MinHash, find_spanning_edges
from flowwarden.llm.tables import document_key, read_corpus, exclude_documents
from flowwarden.llm.words import rebatch_by_size
from flowwarden.operators.joins import (
    broadcast_if_small,
    bloom_filter_join,
    with_group_aggregates,
)
from flowwarden.session import materialize, materialize_with_aggregates
from flowwarden.sources.tables import DataLocation

# Approximate size of the shingle sets in one block. Each tile compares two blocks.
BLOCK_BYTES = 4 << 20

_KEY_FIELD = "key struct<doc_id: long, text_hash: long>"
_SKETCH_SCHEMA = (
    f"{_KEY_FIELD}, n_shingles long, fingerprint binary, buckets array<long>"
)
_SHINGLE_SET_SCHEMA = "node long, n_shingles long, sketch binary, shingles array<long>"


def group_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for each row of `documents` (doc_id, text).

    component_id is the minimum doc_id in the row's connected component, and kept is true if that is the row's own id.
    Null or blank texts have no shingles and match nothing. Long texts are not truncated. Duplicate rows each produce
    an output row. Rows with a null id are matched as usual, and component_id is null only if no member has an id.
    Empty input returns no rows, and other columns are ignored.
    """
    groups = with_group_aggregates(
        _assign_components(documents, method, block_bytes),
        "root",
        "node",
        least=(F.min, "key.doc_id"),
    )
    return groups.selectExpr(
        "key.doc_id",
        "n_shingles",
        "least AS component_id",
        "key.doc_id <=> least AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Keep the row with the minimum doc_id in each group from `group_near_duplicates`, preserving all columns.

    Exact duplicate rows are also deduplicated, unless their text is null or blank.
    """
    nodes = _assign_components(documents, method, block_bytes).where("n_shingles > 0")
    sort_key = struct(isnull("key.doc_id").alias("lacks_id"), "key", "node")
    duplicates = with_group_aggregates(
        nodes, "root", "node", first=(F.min, sort_key)
    ).where("node <> first.node")
    duplicates = duplicates.selectExpr("key", "key = first.key AS is_repeat")
    duplicates, exact_duplicate_count = materialize_with_aggregates(
        duplicates, count_if("is_repeat")
    )
    unique_docs = exclude_documents(documents, duplicates)
    if not exact_duplicate_count:
        return unique_docs
    keys = broadcast_if_small(duplicates.where("is_repeat").select("key").distinct())
    exact_duplicates = documents.join(
        keys, document_key(documents) == keys["key"]
    ).groupBy(keys["key"])
    return unique_docs.union(
        exact_duplicates.agg(first(struct(documents["*"])).alias("row")).select("row.*")
    )


def _assign_components(
    documents: DataFrame, method: MinHash, block_bytes: int
) -> DataFrame:
    """Return each row's key and n_shingles, with a unique `node` id and the `root` node of its component."""
    texts = documents.select(document_key(documents).alias("key"), documents["text"])
    sketches = texts.mapInArrow(partial(_sketch_batches, method), _SKETCH_SCHEMA)
    sketches = materialize(sketches.withColumn("node", monotonically_increasing_id()))
    # Fall back to the node id so that empty shingle sets never match each other.
    nodes = sketches.selectExpr(
        "node",
        "key",
        "n_shingles",
        "coalesce(fingerprint, binary(string(node))) AS class",
    )
    nodes = materialize(
        with_group_aggregates(nodes, "class", "node", first=(F.min, "node")).drop(
            "class"
        )
    )

    duplicate_nodes = broadcast_if_small(nodes.where("node <> first").select("node"))
    members = _find_bucket_collisions(
        sketches.where("n_shingles > 0").join(duplicate_nodes, "node", "left_anti")
    )
    candidates = members.groupBy("node").agg(F.sum("crowd").alias("company"))
    candidates = materialize(candidates.join(nodes.drop("first"), "node"))
    sets = bloom_filter_join(texts, texts["key"], candidates.select("key", "node"))
    sets = materialize(
        sets.mapInArrow(
            partial(_shingle_batches, method), _SHINGLE_SET_SCHEMA
        ).dropDuplicates(["node"])
    )

    compare = partial(_compare, sets=sets, method=method, block_bytes=block_bytes)
    hub_assignments = materialize(_with_hubs(members, candidates))
    hub_edges = materialize(compare(_build_hub_comparisons(hub_assignments)))
    labelled = members.drop("crowd").join(
        _with_labels(hub_assignments, hub_edges), "node"
    )
    edges = hub_edges.union(
        compare(_build_remaining_comparisons(labelled, sets, method))
    )
    roots = find_connected_components(edges.union(nodes.select("node", "first")))
    return materialize(
        nodes.join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
        .drop("first")
    )


def _sketch_batches(
    method: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        sets = method.shingle_sets(batch["text"])
        fingerprints = [
            xxhash.xxh3_128_digest(sets.of(i)) if size else None
            for i, size in enumerate(sets.counts)
        ]
        buckets = method.buckets(method.signatures(sets))
        yield pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": sets.counts,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "buckets": pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * method.bands, buckets.ravel()
                ),
            }
        )


def _shingle_batches(
    method: MinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidates' full shingle sets. `sketch` is the low byte of each MinHash value, enough to check agreement."""
    for batch in rebatch_by_size(batches):
        sets = method.shingle_sets(batch["text"])
        yield pa.record_batch(
            {
                "node": batch["node"],
                "n_shingles": sets.counts,
                "sketch": [
                    signature.tobytes()
                    for signature in method.signatures(sets).astype(np.uint8)
                ],
                "shingles": pa.ListArray.from_arrays(
                    sets.bounds, sets.hashes.view(np.int64)
                ),
            }
        )


def _with_bucket_totals(members: DataFrame, **aggregates: tuple) -> DataFrame:
    return with_group_aggregates(members, "bucket", "node", **aggregates)


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return the members of each bucket that has more than one node, with the bucket size as `crowd`.

    Most buckets have one node and are dropped after counting. A hot bucket only adds one partial count per task.
    """
    banded = sketches.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = (
        banded.groupBy("bucket").agg(count("*").alias("crowd")).where("crowd > 1")
    )
    return materialize(banded.join(broadcast_if_small(bucket_sizes), "bucket"))


def _with_hubs(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pick each candidate's `hub` by total bucket size (`company`), which favours the original of many edited copies."""
    ranked = _with_bucket_totals(
        members.join(candidates, "node"),
        best=(F.max, struct("company", "node", "n_shingles")),
    )
    return ranked.groupBy("company", "node", "n_shingles").agg(
        F.max("best").alias("hub")
    )


def _build_hub_comparisons(hub_assignments: DataFrame) -> DataFrame:
    """Build a comparison group (`meeting`) for each hub and its assigned nodes, with the hub as the only probe."""
    pair_expr = "inline(array(hub, struct(company, node, n_shingles)))"
    group_members = (
        hub_assignments.where("node <> hub.node")
        .selectExpr("hub.node AS meeting", pair_expr)
        .distinct()
    )
    return group_members.selectExpr("*", "node AS label", "node = meeting AS is_probe")


def _with_labels(hub_assignments: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a `label` shared only by connected nodes: the node's hub if verified as similar, otherwise its own id."""
    joined = hub_assignments.join(
        edges.selectExpr("b AS node", "a AS label"), "node", "left"
    )
    return joined.withColumn("label", coalesce("label", "node")).drop("hub")


def _build_remaining_comparisons(
    labelled: DataFrame, sets: DataFrame, method: MinHash
) -> DataFrame:
    """Build comparison groups covering all pairs that share a bucket, have different labels and might be similar.

    Each bucket is grouped under the label of its most representative member, so the many buckets of one duplicate
    cluster are compared only once. Nodes with that label do not need to be compared with each other.
    """
    label_range = {"least": (F.min, "label"), "greatest": (F.max, "label")}
    unresolved = _with_bucket_totals(
        labelled, **label_range, smallest=(F.min, "n_shingles")
    ).where("least < greatest")
    unresolved = materialize(unresolved.drop(*label_range))
    exclusive_counts = _count_exclusive_shingles(
        sets.join(broadcast_if_small(unresolved.select("node").distinct()), "node")
    )

    shared_count = col("n_shingles") - col("n_private")
    can_match = 100 * shared_count >= method.percent * (
        col("n_private") + greatest("smallest", shared_count)
    )
    candidates = materialize(
        unresolved.join(exclusive_counts, "node", "left")
        .fillna(0, "n_private")
        .where(can_match)
    )
    ranked = _with_bucket_totals(
        candidates, **label_range, leader=(F.max, struct("company", "label"))
    )
    group_members = ranked.where("least < greatest").selectExpr(
        "leader.label AS meeting", "node", "label", "n_shingles"
    )
    return group_members.distinct().withColumn(
        "is_probe", col("label") != col("meeting")
    )


def _count_exclusive_shingles(sets: DataFrame) -> DataFrame:
    """Count each node's shingles that occur in no other set, as `n_private`."""
    shingles = sets.select("node", explode("shingles").alias("shingle"))
    node_ranges = shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    )
    return (
        node_ranges.where("node = last")
        .groupBy("node")
        .agg(count("*").alias("n_private"))
    )


def _compare(
    attendees: DataFrame, sets: DataFrame, method: MinHash, block_bytes: int
) -> DataFrame:
    """Return verified edges from the probes (a) of each comparison group to its other members (b).

    Probes are hash-partitioned into blocks 0, 1, ... and other members into blocks -1, -2, ... Each tile pairs
    a probe block with itself or with a lower-numbered block.
    """
    row_bytes = 8 * col("n_shingles") + 1024
    size_aggs = {
        "probe_bytes": (F.sum, row_bytes * col("is_probe").cast("int")),
        "all_bytes": (F.sum, row_bytes),
    }
    # A small probe side is cheap to replicate, so split its targets into smaller blocks.
    target_block_bytes = (
        f"least(greatest(probe_bytes, {block_bytes // 16}), {block_bytes})"
    )
    blocks = with_group_aggregates(
        materialize(attendees), "meeting", "node", **size_aggs
    ).selectExpr(
        *("meeting", "node", "label", "is_probe"),
        f"ceil(probe_bytes / {block_bytes}) AS high",
        f"ceil((all_bytes - probe_bytes) / {target_block_bytes}) AS low",
    )
    blocks = blocks.withColumn(
        "own",
        expr(
            "if(is_probe, pmod(xxhash64(node), high), -1 - pmod(xxhash64(node), low))"
        ),
    )
    tiles = sets.join(broadcast_if_small(blocks), "node")
    tiles = tiles.withColumn(
        "other", expr("explode(sequence(if(is_probe, -low, 0), high - 1))")
    ).selectExpr(
        *(
            "meeting",
            "greatest(own, other) AS probes",
            "least(own, other) AS targets",
            "node",
            "label",
        ),
        *(
            "own >= other AS is_probe",
            "own <= other AS is_target",
            "sketch",
            "shingles",
        ),
    )
    min_agreement = method.least_agreement()
    tiles = tiles.groupBy("meeting", "probes", "targets")
    return tiles.applyInArrow(
        lambda tile: find_spanning_edges(tile, method, min_agreement), "a long, b long"
    )


def near_duplicate_documents(
    spark: SparkSession, data_dir: DataLocation, *, method: MinHash = MinHash()
) -> DataFrame:
    """Assign every document a near-duplicate group id and flag the one to keep in each group."""
    return group_near_duplicates(read_corpus(spark, data_dir, "documents"), method)
