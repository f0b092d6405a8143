"""Graph algorithms over hosts connected by anomalous flows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, timestamp_micros

from flowwarden.features import UNSPECIFIED_IP
from flowwarden.operators.joins import broadcast_if_small
from flowwarden.operators.ordering import number_rows, with_running_aggregates
from flowwarden.session import (
    create_local_dataframe,
    materialize,
    materialize_with_aggregates,
)
from flowwarden.sources.folders import resolve_output_folder

# Edges per time slice in the reachability search. Each slice is processed by a single task.
SLICE_LINKS = 200_000

_ARRIVAL_SCHEMA = "ip string, slice bigint, hops bigint, at_us bigint"


def get_anomalous_edges(events: DataFrame) -> DataFrame:
    """Return one edge per anomalous event between two distinct hosts with known addresses."""
    known = ~col("src_ip").isin("", UNSPECIFIED_IP) & ~col("dst_ip").isin(
        "", UNSPECIFIED_IP
    )
    return (
        events.where(known)
        .where("is_anomaly AND src_ip <> dst_ip")
        .select("src_ip", "dst_ip", "event_time")
    )


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each batch's edges with edges to the minimum host of each component, as a map-side combine."""
    for batch in batches:
        endpoints = pa.concat_arrays(batch.columns)
        hosts = endpoints.unique().sort()
        high, low = pc.index_in(endpoints, hosts).to_numpy().reshape(2, -1)
        root = np.arange(len(hosts))
        while (root[high] != root[low]).any():
            np.minimum.at(
                root,
                np.maximum(root[high], root[low]),
                np.minimum(root[high], root[low]),
            )
            while (root != root[root]).any():
                root = root[root]
        non_roots = np.flatnonzero(root != np.arange(len(hosts)))
        yield pa.record_batch(
            {"high": hosts.take(non_roots), "low": hosts.take(root[non_roots])}
        )


def _contract_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.distinct()
        .sortWithinPartitions("low")
        .mapInArrow(_contract_batches, "high string, low string")
    )


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return broadcast_if_small(
        edges.groupBy(col("high").alias("host")).agg(F.min("low").alias("least"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour."""
    joined = edges.join(_get_min_neighbours(edges), col("low") == col("host"), "left")
    return joined.selectExpr("high", "nvl(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each host and all its lower neighbours to its minimum neighbour."""
    joined = edges.join(_get_min_neighbours(edges), col("high") == col("host"))
    return joined.selectExpr("if(low = least, high, low) AS high", "least AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (host, is_high)")
    return (
        endpoints.groupBy("host")
        .agg(expr("bool_or(is_high) AND count(*) > 1 AS tangled"))
        .where("tangled")
        .isEmpty()
    )


def find_connected_components(links: DataFrame) -> DataFrame:
    """Return each host with its connected component's minimum address, host count and edge count.

    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014), so the number of iterations grows logarithmically with path length.
    """
    edges = _contract_edges(
        links.selectExpr(
            "greatest(src_ip, dst_ip) AS high", "least(src_ip, dst_ip) AS low"
        )
    )
    while not _is_star_forest(edges):
        edges = _contract_edges(_small_star(_contract_edges(_large_star(edges))))

    members = edges.selectExpr(
        "explode(array(high, low)) AS ip", "low AS group_ip"
    ).distinct()
    out_degrees = links.groupBy(col("src_ip").alias("ip")).count()
    components = (
        members.join(out_degrees, "ip", "left")
        .groupBy("group_ip")
        .agg(count("*").alias("group_hosts"), F.sum("count").alias("group_anomalies"))
    )
    return members.join(broadcast_if_small(components), "group_ip").select(
        "ip", *components.columns
    )


def _follow_slice(links: pa.Table, entries: pa.Table) -> pa.Table:
    """Return the arrivals within one time slice, starting from `entries`: hosts reached in `hops` hops at `at_us`.

    Runs a breadth-first search by hop count. When a host's earliest arrival improves, only its outgoing edges between
    the new and previous arrival times are added to the frontier, so each edge is traversed at most once.
    """
    hosts = pa.chunked_array(
        [*links["src_ip"].chunks, *links["dst_ip"].chunks]
    ).unique()
    addresses = (links["src_ip"], links["dst_ip"], entries["ip"])
    sources, targets, entry_hosts = (
        pc.index_in(column, hosts).to_numpy() for column in addresses
    )
    times, ranks = np.unique(links["at_us"].to_numpy(), return_inverse=True)
    edge_keys = sources.astype(np.int64) * len(times) + ranks
    order = np.argsort(edge_keys)
    edge_keys, targets, edge_times = (
        edge_keys[order],
        targets[order],
        times[ranks[order]],
    )

    def find_first_edge_after(host: np.ndarray, at_us: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            edge_keys,
            host.astype(np.int64) * len(times) + np.searchsorted(times, at_us, "right"),
        )

    entry_hops = entries["hops"].to_numpy()
    entry_times = entries["at_us"].to_numpy()
    levels = np.unique(entry_hops)[::-1].tolist()
    earliest = np.full(len(hosts), np.iinfo(np.int64).max)
    hops = 0
    frontier = order[:0]
    hops_by_edge = np.zeros(len(order), np.int64)
    while levels or len(frontier):
        hops = hops + 1 if len(frontier) else levels[-1]
        reached, at_us, hops_by_edge[frontier] = (
            targets[frontier],
            edge_times[frontier],
            hops,
        )
        if levels and levels[-1] == hops:
            level_mask = entry_hops == levels.pop()
            reached, at_us = np.append(reached, entry_hosts[level_mask]), np.append(
                at_us, entry_times[level_mask]
            )
        improved_hosts = np.unique(reached[at_us < earliest[reached]])
        end_offsets = find_first_edge_after(improved_hosts, earliest[improved_hosts])
        np.minimum.at(earliest, reached, at_us)
        counts = end_offsets - find_first_edge_after(
            improved_hosts, earliest[improved_hosts]
        )
        frontier = np.repeat(end_offsets - np.cumsum(counts), counts) + np.arange(
            counts.sum()
        )
    arrivals = (
        links.take(order)
        .append_column("hops", pa.array(hops_by_edge))
        .filter(hops_by_edge > 0)
    )
    first_arrivals = arrivals.group_by(["dst_ip", "slice", "hops"]).aggregate(
        [("at_us", "min")]
    )
    return first_arrivals.rename_columns({"dst_ip": "ip", "at_us_min": "at_us"})


def _find_improved_slice_entries(
    senders: DataFrame, known: DataFrame, found: DataFrame
) -> DataFrame:
    """Return entries into later slices that new arrivals (`found`) reach in fewer hops than the `known` arrivals.

    Only two arrival times matter for a slice: before its first edge, and exactly at that edge's timestamp. The
    arrivals of a frequently reached host are scanned by multiple tasks.
    """
    hosts = broadcast_if_small(found.select("ip").distinct())
    entry_points = senders.join(hosts, "ip").selectExpr(
        "ip", "slice", "explode(array(first_us - 1, first_us)) AS at_us"
    )
    new_arrivals = found.withColumnRenamed("hops", "new_hops")
    arrivals = new_arrivals.unionByName(
        known.join(hosts, "ip"), allowMissingColumns=True
    )
    timeline = entry_points.unionByName(arrivals, allowMissingColumns=True)
    is_arrival = coalesce("hops", "new_hops").isNotNull()
    order = ["at_us", "slice", is_arrival, "hops", "new_hops"]
    min_hops = {"known": (F.min, col("hops")), "fewest": (F.min, col("new_hops"))}
    entries = with_running_aggregates(timeline, ["ip"], order, **min_hops).where(
        ~is_arrival
    )
    return entries.where("fewest < nvl(known, fewest + 1)").selectExpr(
        "slice", "ip", "fewest AS hops", "at_us"
    )


def compute_temporal_reachability(links: DataFrame) -> DataFrame:
    """Return hosts reachable from an origin via time-ordered paths, with their minimum `hops` and earliest arrival.

    An origin has outgoing edges but no incoming ones. Edges are stored in time slices of equal row count. Each iteration
    searches, in parallel, only the slices that a host can enter for the first time or in fewer hops, starting only from
    those hosts. A long path therefore visits each slice once, and short paths need few iterations.
    """
    spark = links.sparkSession
    distinct_edges = links.selectExpr(
        "src_ip", "dst_ip", "unix_micros(event_time) AS at_us"
    ).distinct()
    numbered, _ = number_rows(distinct_edges, ["at_us", "src_ip", "dst_ip"])
    slice_folder = resolve_output_folder(spark, None, "link_slices")
    numbered.selectExpr(
        f"(row_no - 1) DIV {SLICE_LINKS} AS slice", *distinct_edges.columns
    ).write.parquet(slice_folder.path)
    sliced_edges = slice_folder.read()
    senders = sliced_edges.groupBy(col("src_ip").alias("ip"), "slice").agg(
        F.min("at_us").alias("first_us")
    )
    senders = materialize(
        senders.withColumn(
            "first_us", F.min("first_us").over(Window.partitionBy("slice"))
        )
    )
    origins = senders.join(
        sliced_edges.selectExpr("dst_ip AS ip").distinct(), "ip", "left_anti"
    )

    known = create_local_dataframe(spark, [], _ARRIVAL_SCHEMA)
    entries = origins.selectExpr("slice", "ip", "0L AS hops", "first_us - 1 AS at_us")
    while True:
        entries, min_slice, max_slice = materialize_with_aggregates(
            entries, F.min("slice"), F.max("slice")
        )
        if min_slice is None:
            break
        active_slices = broadcast_if_small(entries.select("slice").distinct())
        edges_by_slice = (
            sliced_edges.where(col("slice").between(min_slice, max_slice))
            .join(active_slices, "slice")
            .groupBy("slice")
        )
        found = materialize(
            edges_by_slice.cogroup(entries.groupBy("slice")).applyInArrow(
                _follow_slice, _ARRIVAL_SCHEMA
            )
        )
        entries = _find_improved_slice_entries(senders, known, found)
        known = materialize(known.union(found).hint("rebalance"))
    return known.groupBy("ip").agg(
        F.min("hops").cast("int").alias("hops"),
        timestamp_micros(F.min("at_us")).alias("first_reached_at"),
    )
