"""Jobs on the firewall's action log, its blocklist and the rules found on gateways."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, now

from flowwarden.functions.times import timestamp_literal
from flowwarden.models.bundle import ModelReference
from flowwarden.models.scoring import rescore_events
from flowwarden.operators import blocklist, response
from flowwarden.operators.blocklist import (
    AUTO_ACTION_SCHEMA,
    BLOCK,
    NO_WATERMARK,
    get_max_action_id,
)
from flowwarden.operators.gateways import RuleShape, drift
from flowwarden.operators.ordering import number_rows
from flowwarden.operators.verdicts import Thresholds
from flowwarden.session import (
    create_local_dataframe,
    materialize,
    ensure_min_partitions,
)
from flowwarden.sources.folders import Location, VersionedOutput, resolve_output_folder
from flowwarden.sources.sinks import BatchTable, exclude_existing_rows
from flowwarden.sources.tables import DataLocation, read_table

# Assumed controller stop time, used when its output folder has no watermark yet.
STOPPED_AT = "2025-03-15T00:00:00Z"

_WATERMARK_FILE = "mark.json"
_BLOCKLIST_SCHEMA = "src_ip string, action_id bigint, blocked_at timestamp"


def _read_actions(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    return read_table(spark, data_dir, "firewall_actions")


def _read_events(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    return read_table(spark, data_dir, "flow_events")


def _read_watermark(version_dir: Location) -> int:
    return (version_dir / _WATERMARK_FILE).read_json()["mark"]


def _append_missing_actions(
    log: BatchTable, events: DataFrame, action_type: str
) -> None:
    last_id = 0
    if log.next_batch():
        events = exclude_existing_rows(
            events, log.read().selectExpr("event_id AS id"), ["id"]
        )
        last_id = get_max_action_id(log.read(), default=0)
    log.append(
        blocklist.build_automatic_actions(events, last_id, action_type),
        log.next_batch(),
    )


def auto_block_actions(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    output: str | None = None,
    action_type: str = BLOCK,
) -> DataFrame:
    """Append an automatic action to the action table for each stored anomaly that does not have one yet."""
    output_dir = resolve_output_folder(spark, output, "auto_block_actions")
    table = BatchTable(output_dir / "firewall_actions.parquet", AUTO_ACTION_SCHEMA)
    _append_missing_actions(table, _read_events(spark, data_dir), action_type)
    return table.read().select(
        "event_id", "src_ip", "action_type", "target", "description", "created_at"
    )


def current_blocklist(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Rebuild the sorted blocklist and its watermark from the full action log."""
    actions = _read_actions(spark, data_dir)
    numbered, _ = number_rows(blocklist.get_blocked_addresses(actions), ["src_ip"])
    watermark = actions.agg(F.max("id")).scalar()
    return numbered.select(
        "src_ip", "row_no", "action_id", "blocked_at", watermark.alias("high_water_id")
    )


def actions_after_mark(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    output: str | None = None,
    stopped_at: str = STOPPED_AT,
) -> DataFrame:
    """Fetch the actions that a stopped controller has not processed, in order, and store the new watermark.

    The first run starts from the log position at `stopped_at`; later runs resume from the stored watermark.
    """
    actions = _read_actions(spark, data_dir)
    versions = VersionedOutput(
        resolve_output_folder(spark, output, "actions_after_mark")
    )
    latest = versions.current()
    target = versions.following()
    watermark = (
        _read_watermark(latest)
        if latest
        else blocklist.get_watermark_at(actions, timestamp_literal(stopped_at))
    )
    commands = blocklist.get_commands_after(actions, watermark)
    new_watermark = get_max_action_id(commands, watermark)
    with target.publishing() as staging_dir:
        staging_dir.write_tables({"commands": commands})
        (staging_dir / _WATERMARK_FILE).write_json({"mark": new_watermark})
    return (
        (target / "commands")
        .read(commands.schema)
        .withColumn("new_mark", lit(new_watermark).cast("bigint"))
    )


def merge_into_blocklist(versions: VersionedOutput, actions: DataFrame) -> DataFrame:
    """Apply actions after the stored watermark, publish `blocklist` and watermark atomically, and return `changes`."""
    latest = versions.current()
    target = versions.following()
    if latest:
        stored_blocklist = (latest / "blocklist").read(_BLOCKLIST_SCHEMA)
        watermark = _read_watermark(latest)
    else:
        stored_blocklist = create_local_dataframe(
            actions.sparkSession, [], _BLOCKLIST_SCHEMA
        )
        watermark = NO_WATERMARK
    new_actions = actions.where(col("id") > watermark)
    merged = materialize(
        blocklist.compute_blocklist_changes(stored_blocklist, new_actions)
    )
    blocked = merged.where("change_type <> 'removed'").drop("change_type")
    changes = merged.drop("blocked_at")
    with target.publishing() as staging_dir:
        staging_dir.write_tables({"blocklist": blocked, "changes": changes})
        (staging_dir / _WATERMARK_FILE).write_json(
            {"mark": get_max_action_id(new_actions, watermark)}
        )
    return (target / "changes").read(changes.schema)


def blocklist_incremental_merge(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    output: str | None = None,
    stopped_at: str = STOPPED_AT,
) -> DataFrame:
    """Incrementally merge new actions into the stored blocklist, and return the change type for each address.

    If no blocklist is stored yet, it is first initialized with a snapshot as of `stopped_at`.
    """
    actions = _read_actions(spark, data_dir)
    versions = VersionedOutput(
        resolve_output_folder(spark, output, "blocklist_incremental_merge")
    )
    if versions.current() is None:
        merge_into_blocklist(
            versions,
            actions.where(
                col("id")
                <= blocklist.get_watermark_at(actions, timestamp_literal(stopped_at))
            ),
        )
    return merge_into_blocklist(versions, actions)


def revise_auto_blocks(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    output: str | None = None,
    model: ModelReference = ModelReference(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """After a model change, remove automatic blocks with no remaining evidence, and block newly detected sources.

    The action log in `output` is seeded with the manual actions, followed by the blocks for the stored anomalies.
    A correction is appended only if it differs from the address's latest automatic action, so reruns are idempotent,
    and a run with another model reverts corrections that no longer apply. Manual blocks are never removed.
    The `blocklist` is then updated from the log.

    Returns the number of `confirmed`, `withdrawn` and `raised` anomalies per source, with the outcome.
    """
    bundle = model.load(spark, data_dir)
    output_dir = resolve_output_folder(spark, output, "revise_auto_blocks")
    log = BatchTable(output_dir / "firewall_actions.parquet", AUTO_ACTION_SCHEMA)
    versions = VersionedOutput(output_dir / "blocklist")
    events = _read_events(spark, data_dir)
    manual_actions = _read_actions(spark, data_dir)
    log.append(manual_actions.withColumn("event_id", lit(None).cast("bigint")), 0)
    _append_missing_actions(log, events, BLOCK)

    rescored = rescore_events(
        ensure_min_partitions(events.where("src_ip <> ''"), "id"), bundle, thresholds
    )
    evidence_counts = materialize(response.count_evidence_changes(rescored))
    automatic_states = blocklist.aggregate_address_states(log.read_after(0))
    corrections = response.find_required_corrections(
        evidence_counts,
        automatic_states,
        blocklist.get_blocked_addresses(manual_actions),
    )
    correction_actions = blocklist.build_correction_actions(
        corrections.withColumn("created_at", now()),
        get_max_action_id(log.read(), default=0),
    )
    log.append(correction_actions, log.next_batch())
    blocked = merge_into_blocklist(versions, log.read()).where(
        "change_type <> 'removed'"
    )
    return response.build_correction_report(
        evidence_counts, blocklist.get_blocked_addresses(manual_actions), blocked
    )


def rule_drift(
    spark: SparkSession, data_dir: DataLocation, *, shape: RuleShape = RuleShape()
) -> DataFrame:
    """Compare each gateway's latest rules with the blocklist, and report missing, stale and duplicate rules."""
    return drift(
        read_table(spark, data_dir, "firewall_rules"),
        _read_actions(spark, data_dir),
        shape,
    )


def block_periods(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Derive the periods during which each address was blocked from the action log."""
    return blocklist.get_blocked_periods(_read_actions(spark, data_dir))


def events_from_blocked_sources(
    spark: SparkSession, data_dir: DataLocation
) -> DataFrame:
    """Find traffic seen from an address while it should have been blocked, a sign that enforcement failed."""
    return response.find_events_while_blocked(
        _read_events(spark, data_dir), _read_actions(spark, data_dir)
    )


def anomaly_to_block_delay(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Compute the delay from each source's first anomaly to its block, and count the anomalies in that interval."""
    return response.compute_block_delays(
        _read_events(spark, data_dir), _read_actions(spark, data_dir)
    )


def blocked_source_evidence(
    spark: SparkSession, data_dir: DataLocation, *, limit: int = 3
) -> DataFrame:
    """Return the latest anomalies for each blocked address, so staff can unblock false positives."""
    return response.get_block_evidence(
        _read_events(spark, data_dir), _read_actions(spark, data_dir), limit
    )
