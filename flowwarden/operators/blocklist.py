"""Operators for the firewall action log and the blocklist derived from it.

Actions apply in id order, but an address's state depends only on its latest action. The log is therefore
aggregated rather than replayed, so an address with millions of actions does not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    lit,
    max_by,
    min_by,
    timestamp_micros,
    upper,
    when,
)

from flowwarden.functions.times import FAR_FUTURE
from flowwarden.operators.events import filter_anomalies_with_source
from flowwarden.operators.ordering import number_rows, with_running_aggregates

BLOCK, UNBLOCK = "BLOCK", "UNBLOCK"

# Field values for automatically generated action log entries.
AUTO_BLOCK_TARGET = "iptables"
AUTO_BLOCK_DESCRIPTION = "Auto-block triggered by anomaly verdict"
CORRECTION_DESCRIPTION = "Automatic correction after the evidence changed"

AUTO_ACTION_SCHEMA = """
    id bigint, src_ip string, action_type string, target string, description string, created_at timestamp,
    event_id bigint"""

ADDRESS_STATE_SCHEMA = """
    src_ip string, blocked boolean, action_id bigint, updated_at timestamp, blocks bigint, unblocks bigint,
    last_unblock_id bigint"""

# Initial watermark for a consumer that has not read any actions yet.
NO_WATERMARK = -(1 << 63)


def filter_blocklist_actions(actions: DataFrame) -> DataFrame:
    """Return block and unblock actions with an `is_block` flag. `action_type` is case-insensitive but not trimmed."""
    action_type = upper("action_type")
    blocklist_actions = actions.where(action_type.isin(BLOCK, UNBLOCK))
    return blocklist_actions.select(
        "id", "src_ip", "created_at", (action_type == BLOCK).alias("is_block")
    )


def filter_block_actions(actions: DataFrame) -> DataFrame:
    """Return only the block actions."""
    return filter_blocklist_actions(actions).where("is_block")


def aggregate_address_states(actions: DataFrame) -> DataFrame:
    """Return the latest action and the block and unblock counts per address. Supports streaming DataFrames."""
    return (
        filter_blocklist_actions(actions)
        .groupBy("src_ip")
        .agg(
            max_by("is_block", "id").alias("blocked"),
            F.max("id").alias("action_id"),
            max_by("created_at", "id").alias("updated_at"),
            expr("count_if(is_block) AS blocks"),
            expr("count_if(NOT is_block) AS unblocks"),
            expr("max(if(is_block, NULL, id)) AS last_unblock_id"),
        )
    )


def merge_address_states(states: DataFrame) -> DataFrame:
    """Merge `aggregate_address_states` results from disjoint parts of the log into one state per address."""
    return states.groupBy("src_ip").agg(
        max_by("blocked", "action_id").alias("blocked"),
        F.max("action_id").alias("action_id"),
        max_by("updated_at", "action_id").alias("updated_at"),
        F.sum("blocks").alias("blocks"),
        F.sum("unblocks").alias("unblocks"),
        F.max("last_unblock_id").alias("last_unblock_id"),
    )


def states_to_actions(states: DataFrame) -> DataFrame:
    """Convert address states to a compacted log of latest unblocks and active blocks, with a far-past timestamp."""
    stack_expr = f"stack(2, last_unblock_id, '{UNBLOCK}', if(blocked, action_id, NULL), '{BLOCK}') AS (id, action_type)"
    actions = states.selectExpr("src_ip", stack_expr).where("id IS NOT NULL")
    return actions.withColumn("created_at", timestamp_micros(lit(-FAR_FUTURE)))


def get_blocked_addresses(actions: DataFrame) -> DataFrame:
    """Return each blocked address with the id and timestamp of its latest block action."""
    return (
        aggregate_address_states(actions)
        .where("blocked")
        .selectExpr("src_ip", "action_id", "updated_at AS blocked_at")
    )


def get_max_action_id(actions: DataFrame, default: int = NO_WATERMARK) -> int:
    """Return the highest id across all action types, or `default` if there are no actions."""
    max_id = actions.agg(F.max("id")).first()[0]
    return default if max_id is None else max_id


def get_watermark_at(actions: DataFrame, stopped_at: Column) -> int:
    """Return the last id read by a consumer that stopped before the first action created at or after `stopped_at`."""
    first_unread_id = (
        actions.where(col("created_at") >= stopped_at).agg(F.min("id")).first()[0]
    )
    return get_max_action_id(
        actions
        if first_unread_id is None
        else actions.where(col("id") < first_unread_id)
    )


def get_commands_after(actions: DataFrame, watermark: int) -> DataFrame:
    """Return actions after `watermark`, with `row_no` in id order and a `command`: `add`, `remove` or `ignore`."""
    action_type = upper("action_type")
    command = (
        when(action_type == BLOCK, "add")
        .when(action_type == UNBLOCK, "remove")
        .otherwise("ignore")
    )
    pending = actions.where(col("id") > watermark).select(
        "id", "src_ip", command.alias("command")
    )
    numbered, _ = number_rows(pending, ["id"])
    return numbered.select("id", "row_no", "src_ip", "command")


def compute_blocklist_changes(
    blocklist: DataFrame, new_actions: DataFrame
) -> DataFrame:
    """Merge new actions into a blocklist. `change_type` is `added`, `removed`, `renewed` or `kept`."""
    merged = blocklist.alias("old").join(
        aggregate_address_states(new_actions).alias("new"), "src_ip", "full"
    )
    return merged.where("old.action_id IS NOT NULL OR blocked").selectExpr(
        "src_ip",
        """CASE WHEN old.action_id IS NULL THEN 'added' WHEN blocked THEN 'renewed' WHEN NOT blocked THEN 'removed'
           ELSE 'kept' END AS change_type""",
        "nvl(new.action_id, old.action_id) AS action_id",
        "nvl(updated_at, blocked_at) AS blocked_at",
    )


def get_blocked_periods(actions: DataFrame) -> DataFrame:
    """Return one row per period during which an address was blocked.

    Each action belongs to the period ended by the next unblock, so a running minimum of unblock ids
    in descending id order identifies its period.
    """
    unblock_id = expr("if(is_block, NULL, id)")
    with_end_id = with_running_aggregates(
        filter_blocklist_actions(actions),
        ["src_ip"],
        [desc("id")],
        end_id=(F.min, unblock_id),
    )
    periods = with_end_id.groupBy("src_ip", "end_id").agg(
        F.min("id").alias("start_id"),
        min_by("created_at", "id").alias("started_at"),
        expr("max(if(is_block, NULL, created_at)) AS ended_at"),
        count_if("is_block").alias("block_actions"),
    )
    return periods.where("block_actions > 0").select(
        "start_id", "src_ip", "started_at", "end_id", "ended_at", "block_actions"
    )


def build_automatic_actions(
    events: DataFrame, last_id: int, action_type: str = BLOCK
) -> DataFrame:
    """Build one action per anomalous event with a source IP, assigning ids after `last_id` in event id order."""
    anomalies = filter_anomalies_with_source(events).select(
        col("id").alias("event_id"), "src_ip", "created_at"
    )
    numbered, _ = number_rows(anomalies, ["event_id"])
    return numbered.select(
        (col("row_no") + last_id).alias("id"),
        "src_ip",
        lit(action_type).alias("action_type"),
        lit(AUTO_BLOCK_TARGET).alias("target"),
        lit(AUTO_BLOCK_DESCRIPTION).alias("description"),
        "created_at",
        "event_id",
    )


def build_correction_actions(addresses: DataFrame, last_id: int) -> DataFrame:
    """Build one automatic action per (`src_ip`, `action_type`, `created_at`) row, assigning ids after `last_id`."""
    numbered, _ = number_rows(addresses, ["src_ip"])
    return numbered.select(
        (col("row_no") + last_id).alias("id"),
        "src_ip",
        "action_type",
        lit(AUTO_BLOCK_TARGET).alias("target"),
        lit(CORRECTION_DESCRIPTION).alias("description"),
        "created_at",
        lit(None).cast("bigint").alias("event_id"),
    )
