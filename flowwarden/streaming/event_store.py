"""The event store: validates and authenticates requests, then stores them as events and block actions."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from flowwarden.functions.signing import require_secret
from flowwarden.functions.vectors import expand_features, with_stored_features
from flowwarden.operators import blocklist, nonces
from flowwarden.operators.blocklist import AUTO_ACTION_SCHEMA, BLOCK, UNBLOCK
from flowwarden.operators.nonces import NONCE_LIFETIME_S, AuthConfig
from flowwarden.operators.requests import (
    MAX_AGE_S,
    requests_to_events,
    check_freshness,
    validate_bodies,
)
from flowwarden.session import (
    materialize,
    materialize_with_aggregates,
    ensure_min_partitions,
    run_concurrently,
)
from flowwarden.sources.change_tables import ChangeTable
from flowwarden.sources.file_streams import Changes, compute_net_changes, stream_changes
from flowwarden.sources.folders import Location, resolve_output_folder
from flowwarden.sources.schemas import EVENT_FIELDS, TABLE_SCHEMAS, to_ddl
from flowwarden.sources.sinks import filter_by_matching_values, get_batch_id_offset
from flowwarden.sources.tables import (
    TABLE_LAYOUTS,
    DataLocation,
    read_table,
    stream_table,
)
from flowwarden.streaming.replay_guard import ReplayGuard
from flowwarden.streaming.runner import IngestConfig, run_chained_streams, run_stream

_QUARANTINE_LAYOUT = replace(
    TABLE_LAYOUTS["event_requests"],
    schema=f"{TABLE_SCHEMAS['event_requests']}, outcome string",
)
_PARSED_FIELDS = to_ddl(
    {name: kind for name, kind in EVENT_FIELDS.items() if name != "features_json"}
)
_VALIDATED_SCHEMA = f"{_QUARANTINE_LAYOUT.schema}, nonce_key string, {_PARSED_FIELDS}, features array<double>"


class EventStore:
    """The event, action and quarantine tables in an output folder, which other jobs can use as their data folder.

    If `action_type` is set, each stored anomaly triggers an action of that type, which is retracted with its event.
    Small batch files are deleted after compaction unless `keeps_batches` retains them for downstream streams.
    """

    def __init__(
        self,
        folder: Location,
        action_type: str | None = None,
        keeps_batches: bool = True,
    ) -> None:
        self._spark = folder.spark
        self._action_type = action_type
        actions_layout = replace(
            TABLE_LAYOUTS["firewall_actions"], schema=AUTO_ACTION_SCHEMA
        )
        self.events = ChangeTable(
            folder / "flow_events.parquet", TABLE_LAYOUTS["flow_events"], keeps_batches
        )
        self.actions = ChangeTable(
            folder / "firewall_actions.parquet", actions_layout, keeps_batches
        )
        self.quarantine = ChangeTable(
            folder / "quarantine", _QUARANTINE_LAYOUT, keeps_batches
        )

    def file_requests(
        self, requests: DataFrame, batch_id: int, withdrawn: DataFrame | None = None
    ) -> None:
        """Store the requests whose `outcome` is `accepted` as events, and quarantine the others.

        Rows that earlier batches wrote for the `withdrawn` requests are retracted.
        """
        is_accepted = col("outcome") == "accepted"

        def store_accepted() -> None:
            withdrawn_events = (
                None
                if withdrawn is None
                else withdrawn.selectExpr("request_id AS id", "event_time")
            )
            self.append(
                requests_to_events(requests.where(is_accepted)),
                batch_id,
                withdrawn_events,
            )

        def quarantine_rejected() -> None:
            needs_retraction = withdrawn is not None and not self.quarantine.has_batch(
                batch_id
            )
            retracted = (
                self.quarantine.matching(withdrawn, batch_id)
                if needs_retraction
                else None
            )
            self.quarantine.append(requests.where(~is_accepted), batch_id, retracted)

        run_concurrently(self._spark, store_accepted, quarantine_rejected)

    def append(
        self, events: DataFrame, batch_id: int, withdrawn: DataFrame | None = None
    ) -> None:
        """Store a batch of events, and retract those that match a `withdrawn` row on `id` and `event_time`.

        Actions are derived from the stored rows, so an action never exists without its event.
        """
        if not self.events.has_batch(batch_id):
            self.events.append(
                events,
                batch_id,
                (
                    None
                    if withdrawn is None
                    else self.events.matching(withdrawn, batch_id)
                ),
            )
        if self._action_type and not self.actions.has_batch(batch_id):
            self._act_on(batch_id)

    def _act_on(self, batch_id: int) -> None:
        actions = blocklist.build_automatic_actions(
            self.events.inserted_in(batch_id),
            get_batch_id_offset(batch_id),
            self._action_type,
        )
        retracted = self.events.retracted_in(batch_id)
        if retracted is not None:
            anomaly_keys = retracted.where("is_anomaly").selectExpr(
                "id AS event_id", "created_at"
            )
            retracted, retracted_count = materialize_with_aggregates(
                self.actions.matching(anomaly_keys, batch_id, on=["event_id"]),
                count("*"),
            )
            if retracted_count:
                actions = actions.unionByName(
                    self._unblocks(retracted, actions, batch_id)
                )
        self.actions.append(actions, batch_id, retracted)

    def _unblocks(
        self, retracted: DataFrame, inserted: DataFrame, batch_id: int
    ) -> DataFrame:
        """Build an unblock for each source whose last block is retracted, since gateways have already applied it."""
        remaining_actions = filter_by_matching_values(
            self.actions.read(batch_id), retracted, "src_ip"
        ).join(retracted, "id", "left_anti")
        still_blocked = (
            blocklist.filter_block_actions(remaining_actions.unionByName(inserted))
            .select("src_ip")
            .distinct()
        )
        affected_sources = (
            blocklist.filter_block_actions(retracted)
            .groupBy("src_ip")
            .agg(F.min("created_at").alias("created_at"))
        )
        unblocks = affected_sources.join(
            still_blocked, "src_ip", "left_anti"
        ).withColumn("action_type", lit(UNBLOCK))
        return blocklist.build_correction_actions(
            unblocks,
            blocklist.get_max_action_id(inserted, get_batch_id_offset(batch_id)),
        )


def ingest_unsigned_events(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    output: str | None = None,
    auto_block: bool = False,
    action_type: str = BLOCK,
    keep_batches: bool = True,
    intake: IngestConfig = IngestConfig(),
) -> DataFrame:
    """Validate request bodies, ignoring their headers, and append the valid ones to the event table.

    Invalid requests are quarantined with a reason. Returns the stored events with one column per feature. If no
    downstream stream reads the output, disable `keep_batches` to delete small batch files after compaction.
    """
    folder = resolve_output_folder(spark, output, "ingest_unsigned_events")
    store = EventStore(folder, action_type if auto_block else None, keep_batches)

    def with_validation_outcome(requests: DataFrame) -> DataFrame:
        outcome = expr("if(body_status = 'ok', 'accepted', body_status)")
        return materialize(
            validate_bodies(ensure_min_partitions(requests, "request_id"))
        ).withColumn("outcome", outcome)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        inserted, retracted = compute_net_changes(batch_df, ["request_id"])
        store.file_requests(
            with_validation_outcome(inserted),
            batch_id,
            None if retracted is None else with_validation_outcome(retracted),
        )

    run_stream(
        stream_table(spark, data_dir, "event_requests", intake.admission),
        folder,
        intake,
        ingest_batch,
    )
    events = with_stored_features(store.events.read()).drop("features_json")
    return expand_features(events.withColumnRenamed("id", "request_id"))


def ingest_signed_events(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    output: str | None = None,
    authentication: AuthConfig = AuthConfig(),
    auto_block: bool = True,
    action_type: str = BLOCK,
    keep_batches: bool = True,
    intake: IngestConfig = IngestConfig(),
) -> DataFrame:
    """Validate each request's body, freshness, nonce and signature in arrival order, and store those that pass.

    The first stream runs the per-request checks, including a lookup against the claims in `request_nonces`, and writes
    the requests to `checked`. The second detects replays, stores events with their block actions, and quarantines the
    rest. If a late request reveals that an accepted request was a replay of it, the accepted request is quarantined
    and its event and block are retracted. Returns every request's outcome, read back from these tables.
    """
    require_secret(authentication.secret)
    folder = resolve_output_folder(spark, output, "ingest_signed_events")
    store = EventStore(folder, action_type if auto_block else None, keep_batches)
    guard = ReplayGuard(
        folder, authentication.nonce_lifetime_s, authentication.nonce_collation
    )
    validated_table = ChangeTable(
        folder / "checked", replace(_QUARANTINE_LAYOUT, schema=_VALIDATED_SCHEMA)
    )

    def validate_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not validated_table.has_batch(batch_id):
            inserted, retracted = compute_net_changes(batch_df, ["request_id"])
            stored_claims = nonces.convert_request_nonces(
                read_table(spark, data_dir, "request_nonces")
            )
            validated = nonces.validate_requests(
                ensure_min_partitions(inserted, "request_id"),
                stored_claims,
                authentication,
            )
            validated_table.append(
                validated,
                batch_id,
                (
                    None
                    if retracted is None
                    else validated_table.matching(retracted, batch_id)
                ),
            )

    def store_batch(changes: Changes, batch_id: int) -> None:
        (requests, retracted), decisions = changes, guard.decisions.inserted_in(
            batch_id
        )
        if (retracted_decisions := guard.decisions.retracted_in(batch_id)) is not None:
            inverted_decisions = retracted_decisions.withColumn(
                "is_replay", ~col("is_replay")
            )
            reclassified = materialize(
                validated_table.matching(
                    inverted_decisions.join(
                        decisions, ["request_id", "is_replay"], "left_semi"
                    )
                )
            )
            requests = requests.unionByName(reclassified)
            retracted = (
                reclassified
                if retracted is None
                else reclassified.unionByName(retracted)
            )
        store.file_requests(
            nonces.with_replay_outcomes(requests, decisions), batch_id, retracted
        )

    def run_validation_stream(config: IngestConfig) -> None:
        run_stream(
            stream_table(spark, data_dir, "event_requests", config.admission),
            folder / "checker",
            config,
            validate_batch,
        )

    def run_storage_stream(config: IngestConfig) -> None:
        validated_table.folder.make_folder()
        guard.follow(
            stream_changes(
                validated_table.folder, _VALIDATED_SCHEMA, config.byte_bound
            ),
            config,
            store_batch,
        )

    run_chained_streams(folder, intake, run_validation_stream, run_storage_stream)
    blocks = store.actions.read().selectExpr("event_id AS id", "true AS block_written")
    accepted = (
        store.events.read()
        .join(blocks, "id", "left")
        .selectExpr(
            "id AS request_id",
            "'accepted' AS outcome",
            "event_time",
            "src_ip",
            "is_anomaly",
            "verdict",
            "block_written",
        )
    )
    rejected = store.quarantine.read().select("request_id", "outcome")
    return accepted.unionByName(rejected, allowMissingColumns=True).fillna(
        False, "block_written"
    )


def stream_replay_guard(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    output: str | None = None,
    max_age_s: int = MAX_AGE_S,
    nonce_lifetime_s: float = NONCE_LIFETIME_S,
    nonce_collation: str | None = None,
    intake: IngestConfig = IngestConfig(),
) -> DataFrame:
    """Detect replays among the fresh requests in a stream, persisting active nonce claims across restarts."""
    guard = ReplayGuard(
        resolve_output_folder(spark, output, "stream_replay_guard"),
        nonce_lifetime_s,
        nonce_collation,
    )
    requests = check_freshness(
        stream_table(spark, data_dir, "event_requests", intake.admission), max_age_s
    )
    nonce_key = when(
        col("header_status") == "fresh", nonces.nonce_key("x_nonce")
    ).alias("nonce_key")
    guard.follow(
        requests.select("request_id", "received_at", nonce_key, "is_retraction"), intake
    )
    return guard.decisions.read().select(
        "request_id", "nonce_key", "is_replay", "claim_id"
    )
