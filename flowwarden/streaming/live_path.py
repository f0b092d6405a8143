"""The end-to-end live pipeline as one stream: packets, flows, scores, events, block actions and the blocklist."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit, to_json

from flowwarden.functions.vectors import features_as_struct
from flowwarden.models.bundle import ModelReference
from flowwarden.models.scoring import score_and_classify_flows
from flowwarden.operators.blocklist import BLOCK
from flowwarden.operators.flows import FlowTimeouts
from flowwarden.operators.sensor import flows_to_records
from flowwarden.operators.verdicts import Thresholds
from flowwarden.sources.folders import resolve_output_folder
from flowwarden.sources.tables import DataLocation
from flowwarden.streaming.action_log import StoredBlocklist
from flowwarden.streaming.event_store import EventStore
from flowwarden.streaming.runner import IngestConfig
from flowwarden.streaming.sensor import FlowTracker


def packets_to_blocklist(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    output: str | None = None,
    timeouts: FlowTimeouts = FlowTimeouts(),
    model: ModelReference = ModelReference(),
    thresholds: Thresholds = Thresholds(),
    intake: IngestConfig = IngestConfig(),
) -> DataFrame:
    """Stream packets, score each expired flow into `flow_events`, and block the source of every anomaly.

    An event uses its flow's `record_id` as its ID, and is retracted with the flow if late packets change it. A source
    whose last anomaly is retracted this way is unblocked. Returns each source's current flow, anomaly and block action
    counts, and whether it is on the `blocklist`.
    """
    bundle = model.load(spark, data_dir)
    folder = resolve_output_folder(spark, output, "packets_to_blocklist")
    tracker = FlowTracker(folder, timeouts)
    store = EventStore(folder, BLOCK)
    blocklist = StoredBlocklist(folder)

    def process_batch(batch_id: int) -> None:
        records = flows_to_records(tracker.flows.inserted_in(batch_id))
        retracted_flows = tracker.flows.retracted_in(batch_id)
        events = score_and_classify_flows(
            records, bundle, thresholds, single_precision=True
        ).withColumns(
            {
                "id": col("record_id"),
                "created_at": col("exported_at"),
                "flow_id": lit(None).cast("bigint"),
                "features_json": to_json(features_as_struct()),
            }
        )
        store.append(
            events,
            batch_id,
            (
                None
                if retracted_flows is None
                else retracted_flows.selectExpr("record_id AS id", "event_time")
            ),
        )
        blocklist.apply(store.actions.inserted_in(batch_id), batch_id)

    tracker.follow(data_dir, intake, process_batch)
    block_counts = (
        store.actions.read()
        .groupBy("src_ip")
        .agg(count_if(col("action_type") == BLOCK).alias("actions"))
    )
    source_stats = (
        store.events.read()
        .groupBy("src_ip")
        .agg(
            count("*").alias("flows"),
            count_if("is_anomaly").alias("anomalies"),
            expr("min(if(is_anomaly, event_time, NULL)) AS first_anomaly_at"),
        )
    )
    summary = source_stats.join(block_counts, "src_ip", "left").join(
        blocklist.table.read(), "src_ip", "left"
    )
    return summary.selectExpr(
        *source_stats.columns,
        "nvl(actions, 0) AS block_actions",
        "blocked IS TRUE AS blocked",
    )
