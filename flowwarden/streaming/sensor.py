"""Streaming sensor that aggregates packets into flows and emits each flow when it expires."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, least, unix_micros, when, xxhash64

from flowwarden.functions.vectors import expand_features
from flowwarden.operators.flows import (
    HAS_ADDRESSES,
    FlowTimeouts,
    build_flows,
    conversation_columns,
)
from flowwarden.operators.joins import broadcast_if_small
from flowwarden.operators.ordering import number_rows
from flowwarden.operators.sensor import (
    RECORDS_PER_BODY,
    serialize_posts,
    flows_to_records,
    deserialize_sensor_posts,
)
from flowwarden.session import materialize
from flowwarden.sources.change_tables import (
    ChangeTable,
    TableLayout,
    end_of_day,
    get_covering_time_ranges,
)
from flowwarden.sources.folders import Location, resolve_output_folder
from flowwarden.sources.schemas import TABLE_SCHEMAS
from flowwarden.sources.sinks import IDS_PER_BATCH, get_batch_id_offset
from flowwarden.sources.tables import (
    TABLE_LAYOUTS,
    DataLocation,
    stream_table,
    get_table_path,
)
from flowwarden.streaming.runner import IngestConfig
from flowwarden.streaming.timers import TimedRows

_FLOW_SCHEMA = """
    record_id bigint, first_packet_id bigint, sensor_name string, src_ip string, src_port int, dst_ip string,
    dst_port int, proto string, event_time timestamp, ended_at timestamp, packets bigint, expiry string,
    features array<double>"""
_FLOWS_LAYOUT = TableLayout(_FLOW_SCHEMA, ("record_id",), "ended_at")
_PACKETS_LAYOUT = TableLayout(
    TABLE_SCHEMAS["packets"], ("packet_id",), "ts", rebalanced=False
)
_POSTS_LAYOUT = replace(
    TABLE_LAYOUTS["flow_posts"],
    schema=f"{TABLE_SCHEMAS['flow_posts']}, record_ids array<bigint>",
)

# If a flow keeps its first packet, a late packet can only add to it, so these columns are enough to detect changes.
_FLOW_DEDUP_KEYS = ["first_packet_id", "packets", "expiry"]


def _conversation_key() -> Column:
    return conversation_columns()["key"].alias("conversation")


def _timer_key() -> Column:
    return when(expr(HAS_ADDRESSES), xxhash64(conversation_columns()["key"]))


class FlowTracker:
    """Appends each flow to the `flows` table once, with an increasing `record_id`, when its last packet's timer fires.

    The timer fires one idle timeout after the packet, even if the active timeout ended the flow. If a packet arrives
    after its flow was written, its conversation is rebuilt from that point, and the flows that change are retracted.
    """

    def __init__(self, folder: Location, timeouts: FlowTimeouts) -> None:
        self._spark = folder.spark
        self._timeouts = timeouts
        self._idle_us = timeouts.in_micros().idle_us
        # How long after its start a flow can be affected by a packet.
        self._longest_us = timeouts.in_micros().span_us + self._idle_us
        self._packets = TimedRows(folder, _PACKETS_LAYOUT, _timer_key(), self._idle_us)
        self.flows = ChangeTable(folder / "flows", _FLOWS_LAYOUT)

    def follow(
        self,
        data_dir: DataLocation,
        intake: IngestConfig,
        on_batch_written: Callable[[int], None] | None = None,
    ) -> None:
        """Stream the packets, calling `on_batch_written` with the ID of each batch written to `flows`."""

        def on_timeout(expired_timers: DataFrame, batch_id: int) -> None:
            if not self.flows.has_batch(batch_id):
                self._expire(expired_timers, batch_id)
            if on_batch_written:
                on_batch_written(batch_id)

        packets = stream_table(self._spark, data_dir, "packets", intake.admission)
        self._packets.follow(
            packets,
            [Location(self._spark, get_table_path(data_dir, "packets"))],
            intake,
            on_timeout,
        )

    def _expire(self, expired_timers: DataFrame, batch_id: int) -> None:
        look_ahead_us = self._longest_us + self._idle_us
        bounds = {
            "since_us": col("first_us") - self._longest_us,
            "until_us": end_of_day(col("last_us") + look_ahead_us),
        }
        if self.flows.is_new(batch_id):
            time_ranges = broadcast_if_small(expired_timers.withColumns(bounds))
            packets = self._packets.within(time_ranges)
            reopened_flows = None
        else:
            existing_flows, time_ranges = self.flows.reached_from(
                expired_timers.withColumns(bounds),
                _timer_key(),
                look_ahead_us,
                batch_id,
            )
            packets, reopened_flows, time_ranges = self._reopen(
                existing_flows, time_ranges
            )

        flows = (
            build_flows(packets, self._timeouts)
            .withColumn("key", _timer_key())
            .join(time_ranges, "key")
        )
        has_expired = unix_micros("ended_at") <= least(
            "passed_us", col("until_us") - self._idle_us
        )
        expired_flows, _ = number_rows(flows.where(has_expired), [])
        flows_with_ids = expired_flows.withColumn(
            "record_id", col("row_no") + get_batch_id_offset(batch_id)
        )
        self.flows.revise(flows_with_ids, batch_id, reopened_flows, _FLOW_DEDUP_KEYS)

    def _reopen(
        self, existing_flows: DataFrame, time_ranges: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the packets to rebuild flows from, the existing flows to replace, and the updated time ranges.

        A conversation is rebuilt from the end of its last flow that the timed-out packets cannot affect. Flows that
        were closed ahead of the watermark because an earlier input ended stay closed.
        """
        ended_us = unix_micros("ended_at")
        is_affected = ended_us >= col("first_us") - self._idle_us
        cutoffs = (
            existing_flows.where(~is_affected)
            .groupBy(_conversation_key())
            .agg(F.max("ended_at").alias("settled_at"))
        )
        packets = self._packets.within(time_ranges).select("*", _conversation_key())
        packets = packets.join(broadcast_if_small(cutoffs), "conversation", "left")
        closed_ranges = (
            existing_flows.withColumn("passed_us", ended_us)
            .select(time_ranges.columns)
            .union(time_ranges)
        )
        time_ranges = closed_ranges.groupBy("key", "until_us").agg(
            F.max("passed_us").alias("passed_us")
        )
        return (
            packets.where("(ts <= settled_at) IS NOT TRUE"),
            existing_flows.where(is_affected),
            broadcast_if_small(time_ranges),
        )


def stream_packet_flows(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    output: str | None = None,
    timeouts: FlowTimeouts = FlowTimeouts(),
    intake: IngestConfig = IngestConfig(),
) -> DataFrame:
    """Stream the packets, and append each flow with all 34 features to `flows` once it has expired."""
    tracker = FlowTracker(
        resolve_output_folder(spark, output, "stream_packet_flows"), timeouts
    )
    tracker.follow(data_dir, intake)
    columns = (
        "first_packet_id",
        "event_time AS started_at",
        "ended_at",
        "packets",
        "expiry",
        "features",
    )
    return expand_features(tracker.flows.read().selectExpr(*columns))


def _find_posts_for_flows(
    posts: ChangeTable, flows: DataFrame, batch_id: int
) -> DataFrame:
    """Return earlier posts that contain a record of any of these flows. A post has the same date as all its records."""
    ended_us = unix_micros("ended_at")
    candidates = posts.read(
        batch_id, get_covering_time_ranges(flows, ended_us, end_of_day(ended_us))
    )
    matches = candidates.select(
        "post_id", explode("record_ids").alias("record_id")
    ).join(flows, "record_id", "left_semi")
    return materialize(
        candidates.join(
            broadcast_if_small(matches.select("post_id")), "post_id", "left_semi"
        )
    )


def sensor_flow_export(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    output: str | None = None,
    timeouts: FlowTimeouts = FlowTimeouts(),
    records_per_body: int = RECORDS_PER_BODY,
    intake: IngestConfig = IngestConfig(),
) -> DataFrame:
    """Stream the packets, write expired flows as batched JSON records, and return the deserialized records.

    The bodies form a `flow_posts` table, so `output` can serve as the data folder of the scoring jobs. If late packets
    change a flow, its post is retracted, and the flow and the other records of that post are reposted.
    """
    folder = resolve_output_folder(spark, output, "sensor_flow_export")
    tracker = FlowTracker(folder, timeouts)
    posts = ChangeTable(folder / "flow_posts.parquet", _POSTS_LAYOUT)

    def write_posts(batch_id: int) -> None:
        new_posts = serialize_posts(
            flows_to_records(tracker.flows.inserted_in(batch_id)), records_per_body
        )
        stale_posts = None
        if (
            not posts.has_batch(batch_id)
            and (retracted_flows := tracker.flows.retracted_in(batch_id)) is not None
        ):
            stale_posts = _find_posts_for_flows(posts, retracted_flows, batch_id)
            unchanged_records = deserialize_sensor_posts(stale_posts).join(
                retracted_flows, "record_id", "left_anti"
            )
            # A post takes the ID of its first record, so repost IDs start above the batch's record IDs.
            reposts, _ = number_rows(
                serialize_posts(unchanged_records, records_per_body), [], "post_id"
            )
            new_posts = new_posts.union(
                reposts.withColumn(
                    "post_id",
                    col("post_id") + get_batch_id_offset(batch_id) + IDS_PER_BATCH // 2,
                )
            )
        posts.append(new_posts, batch_id, stale_posts)

    tracker.follow(data_dir, intake, write_posts)
    records = expand_features(deserialize_sensor_posts(posts.read()))
    return records.join(
        tracker.flows.read().select("record_id", "first_packet_id"), "record_id", "left"
    ).select(
        *(
            "first_packet_id",
            "event_time",
            "sensor_name",
            "src_ip",
            "src_port",
            "dst_ip",
            "proto",
        ),
        *(
            "destination_port",
            "flow_duration",
            "total_length_of_fwd_packets",
            "total_length_of_bwd_packets",
        ),
        *("packet_length_mean", "packet_length_std", "flow_bytes_s", "flow_packets_s"),
    )
