"""Correlate events with firewall actions to measure how effectively anomalies are blocked.

A high-volume attacker has many events and many actions, so joining on the address alone would be many-to-many.
Instead, one side is first aggregated to one row per join key, or both are unioned into a single timeline.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, expr, lit, struct, unix_micros

from flowwarden.functions.times import micros_between
from flowwarden.operators.blocklist import (
    BLOCK,
    UNBLOCK,
    filter_blocklist_actions,
    filter_block_actions,
    get_blocked_addresses,
)
from flowwarden.operators.events import order_newest_first, filter_anomalies_with_source
from flowwarden.operators.joins import broadcast_if_small
from flowwarden.operators.ordering import with_running_aggregates, get_top_n_per_group
from flowwarden.operators.sessions import get_time_bucket


def find_events_while_blocked(events: DataFrame, actions: DataFrame) -> DataFrame:
    """Return events whose source was blocked, according to its highest-ID action as of the event time."""
    timeline = filter_blocklist_actions(actions).selectExpr(
        "src_ip",
        "created_at AS event_time",
        "struct(id, is_block, created_at) AS action",
    )
    timeline = timeline.unionByName(
        events.selectExpr("src_ip", "event_time", "id AS event_id", "is_anomaly"),
        allowMissingColumns=True,
    )
    order = ["event_time", asc_nulls_first("event_id"), "action.id"]
    with_effective_action = with_running_aggregates(
        timeline, ["src_ip"], order, deciding=(F.max, col("action"))
    )
    return with_effective_action.where(
        "event_id IS NOT NULL AND deciding.is_block"
    ).select(
        "event_id",
        "src_ip",
        "event_time",
        "is_anomaly",
        col("deciding.id").alias("action_id"),
        micros_between("deciding.created_at", "event_time").alias("since_block_us"),
    )


def compute_block_delays(events: DataFrame, actions: DataFrame) -> DataFrame:
    """Return each source's first block at or after its first anomaly, with the delay and anomaly count up to that block."""
    anomalies = filter_anomalies_with_source(events).select("src_ip", "event_time")
    first_anomalies = broadcast_if_small(
        anomalies.groupBy("src_ip").agg(F.min("event_time").alias("first_anomaly_at"))
    )
    first_blocks = (
        filter_block_actions(actions)
        .join(first_anomalies, "src_ip")
        .where("created_at >= first_anomaly_at")
        .groupBy("src_ip")
        .agg(F.min(struct("created_at", "id")).alias("block"))
    )
    source_stats = (
        anomalies.join(broadcast_if_small(first_blocks), "src_ip", "left")
        .groupBy("src_ip", "block")
        .agg(
            F.min("event_time").alias("first_anomaly_at"),
            expr(
                "count_if(block IS NULL OR event_time <= block.created_at) AS anomalies_before"
            ),
        )
    )
    return source_stats.select(
        "src_ip",
        "first_anomaly_at",
        col("block.id").alias("action_id"),
        micros_between("first_anomaly_at", "block.created_at").alias("delay_us"),
        "anomalies_before",
    )


def get_block_evidence(events: DataFrame, actions: DataFrame, limit: int) -> DataFrame:
    """Return the anomaly count and latest `limit` anomalies per blocked address, or a placeholder row if it has none."""
    anomalies = events.where("is_anomaly").select(
        "src_ip", "id", "event_time", "dst_ip", "dst_port", "mlp_score"
    )
    evidence = get_top_n_per_group(
        anomalies, ["src_ip"], order_newest_first(), limit
    ).join(anomalies.groupBy("src_ip").count(), "src_ip")
    return (
        get_blocked_addresses(actions)
        .join(evidence, "src_ip", "left")
        .selectExpr(
            "src_ip",
            "nvl(row_no, 1) AS row_no",
            "nvl(count, 0) AS anomalies",
            "id AS event_id",
            *("event_time", "dst_ip", "dst_port", "mlp_score"),
        )
    )


def count_evidence_changes(rescored_events: DataFrame) -> DataFrame:
    """Count anomalies `confirmed`, `withdrawn` and `raised` by rescoring per source, omitting sources with none."""
    changes = rescored_events.groupBy("src_ip").agg(
        expr("count_if(was_anomaly AND is_anomaly) AS confirmed"),
        expr("count_if(was_anomaly AND NOT is_anomaly) AS withdrawn"),
        expr("count_if(is_anomaly AND NOT was_anomaly) AS raised"),
    )
    return changes.where("confirmed + withdrawn + raised > 0")


def find_required_corrections(
    changes: DataFrame, auto_block_state: DataFrame, staff_blocks: DataFrame
) -> DataFrame:
    """Return the `action_type` for each address whose automatic block state conflicts with `count_evidence_changes`."""
    joined = changes.selectExpr(
        "src_ip", "confirmed + raised > 0 AS has_evidence"
    ).join(auto_block_state, "src_ip", "full")
    mismatched = joined.where("(has_evidence IS TRUE) <> (blocked IS TRUE)")
    to_unblock = mismatched.where("blocked").join(staff_blocks, "src_ip", "left_anti")
    return (
        mismatched.where("has_evidence")
        .unionByName(to_unblock)
        .selectExpr(
            "src_ip", f"if(has_evidence, '{BLOCK}', '{UNBLOCK}') AS action_type"
        )
    )


def build_correction_report(
    changes: DataFrame, staff_blocks: DataFrame, final_blocks: DataFrame
) -> DataFrame:
    """Add `staff_blocked`, `correction` and the final `blocked` state to the output of `count_evidence_changes`."""
    for flag_col, addresses in (
        ("by_staff", staff_blocks),
        ("in_the_end", final_blocks),
    ):
        changes = changes.join(
            addresses.select("src_ip", lit(True).alias(flag_col)), "src_ip", "left"
        )
    return changes.selectExpr(
        *(
            "src_ip",
            "confirmed",
            "withdrawn",
            "raised",
            "by_staff IS TRUE AS staff_blocked",
        ),
        f"""CASE WHEN confirmed + withdrawn = 0 THEN '{BLOCK}'
            WHEN confirmed + raised = 0 AND by_staff IS NULL THEN '{UNBLOCK}' END AS correction""",
        "in_the_end IS TRUE AS blocked",
    )


def find_anomalies_without_block(
    anomalies: DataFrame, blocks: DataFrame, window_us: int
) -> DataFrame:
    """Return anomalies with no block created for their `src_ip` from `created_at` to `window_us` later, inclusive.

    The window spans two time buckets, so only the last block in the anomaly's bucket and the first block
    in the next bucket need to be checked.
    """
    created_us = unix_micros("created_at")
    bucketed = blocks.select(
        "src_ip", get_time_bucket(created_us, window_us), created_us.alias("at_us")
    )
    candidate_blocks = (
        bucketed.selectExpr(
            "src_ip",
            "stack(2, slot, at_us, NULL, slot - 1, NULL, at_us) AS (slot, own_us, next_us)",
        )
        .groupBy("src_ip", "slot")
        .agg(F.max("own_us").alias("own_us"), F.min("next_us").alias("next_us"))
    )
    has_block = (col("own_us") >= created_us) | (
        col("next_us") <= created_us + window_us
    )
    return (
        anomalies.select("*", get_time_bucket(created_us, window_us))
        .join(broadcast_if_small(candidate_blocks), ["src_ip", "slot"], "left")
        .where(~has_block.eqNullSafe(True))
        .select(anomalies.columns)
    )
