"""Live views of the event stream, for dashboards and alerts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, when, window, xxhash64

from flowwarden.functions.times import seconds_to_micros, micros_between
from flowwarden.operators.blocklist import BLOCK
from flowwarden.operators.joins import broadcast_if_small
from flowwarden.operators.response import find_anomalies_without_block
from flowwarden.session import materialize
from flowwarden.sources.change_tables import ChangeTable, TableLayout
from flowwarden.sources.folders import Location, resolve_output_folder
from flowwarden.sources.tables import DataLocation, stream_table, get_table_path
from flowwarden.streaming.runner import IngestConfig, run_stream
from flowwarden.streaming.timers import TimedRows

_WINDOW = ("window_start", "sensor_name")
_WINDOW_SCHEMA = "window_start timestamp, sensor_name string"
_COUNT_COLUMNS = ("events", "anomalies", "anomalous_sources", "late_events")
_WINDOWS_LAYOUT = TableLayout(
    ", ".join([_WINDOW_SCHEMA, *(f"{name} bigint" for name in _COUNT_COLUMNS)]),
    _WINDOW,
    "window_start",
)
# Per-batch deltas of the anomaly count for each source and window.
_SOURCES_LAYOUT = TableLayout(
    f"{_WINDOW_SCHEMA}, src_ip string, anomalies bigint",
    (*_WINDOW, "src_ip"),
    "window_start",
)

_ALERT_SCHEMA = "src_ip string, sensor_name string, created_at timestamp"
_UNANSWERED_ALERTS_LAYOUT = TableLayout(
    f"event_id bigint, {_ALERT_SCHEMA}", ("event_id",), "created_at"
)
_ALERTS_AND_BLOCKS_LAYOUT = TableLayout(
    f"id bigint, {_ALERT_SCHEMA}, is_block boolean",
    ("id", "is_block"),
    "created_at",
    rebalanced=False,
)


def stream_anomaly_windows(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    output: str | None = None,
    window_s: int = 300,
    late_after_s: float = 120.0,
    intake: IngestConfig = IngestConfig(),
) -> DataFrame:
    """Maintain counts of events, anomalies and anomalous sources per sensor in tumbling event-time windows.

    An event updates its window no matter how late it arrives, and is subtracted if it is retracted. The stream is
    stateless: each batch looks up the affected windows in the `windows` table, and their sources in `sources`.
    """
    folder = resolve_output_folder(spark, output, "stream_anomaly_windows")
    windows_table = ChangeTable(folder / "windows", _WINDOWS_LAYOUT)
    sources_table = ChangeTable(
        folder / "sources", _SOURCES_LAYOUT, keeps_batches=False
    )

    def net_count_if(condition: Column) -> Column:
        return F.sum(when(condition, expr("if(is_retraction, -1, 1)")).otherwise(0))

    def update_window_counts(events: DataFrame, batch_id: int) -> None:
        window_start = window("event_time", f"{window_s} seconds")["start"].alias(
            "window_start"
        )
        deltas = materialize(
            events.groupBy(
                window_start,
                "sensor_name",
                expr("if(is_anomaly, src_ip, '') AS src_ip"),
            ).agg(
                net_count_if(lit(True)).alias("events"),
                net_count_if(col("is_anomaly")).alias("anomalies"),
                net_count_if(
                    micros_between("event_time", "created_at")
                    > seconds_to_micros(late_after_s)
                ).alias("late_events"),
            )
        )
        source_deltas = deltas.where("src_ip <> ''")
        sources_table.append(source_deltas, batch_id)
        previous_deltas = sources_table.matching(
            source_deltas, batch_id
        ).withColumnRenamed("anomalies", "earlier")
        distinct_delta_expr = "int(sum(anomalies) + nvl(sum(earlier), 0) > 0) - int(nvl(sum(earlier), 0) > 0) AS anomalous_sources"
        distinct_deltas = (
            source_deltas.unionByName(previous_deltas, allowMissingColumns=True)
            .groupBy(*_SOURCES_LAYOUT.keys)
            .agg(expr(distinct_delta_expr))
        )
        previous_totals = windows_table.matching(deltas, batch_id)
        combined = deltas.unionByName(
            distinct_deltas, allowMissingColumns=True
        ).unionByName(previous_totals, allowMissingColumns=True)
        totals = combined.groupBy(*_WINDOW).agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        windows_table.append(
            totals.where("events <> 0").fillna(0), batch_id, previous_totals
        )

    run_stream(
        stream_table(spark, data_dir, "flow_events", intake.admission),
        folder,
        intake,
        update_window_counts,
    )
    return windows_table.read()


def stream_unanswered_anomalies(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    output: str | None = None,
    within_s: float = 30.0,
    intake: IngestConfig = IngestConfig(),
) -> DataFrame:
    """Monitor events and actions, and alert on each anomaly whose source was not blocked within `within_s`.

    An alert is emitted once either stream passes the anomaly's deadline plus the allowed lateness, or the input ends,
    so alerts continue even if the action stream stalls. If the block arrives late, the alert is retracted.
    """
    folder = resolve_output_folder(spark, output, "stream_unanswered_anomalies")
    alerts_table = ChangeTable(folder / "unanswered", _UNANSWERED_ALERTS_LAYOUT)
    within_us = seconds_to_micros(within_s)
    source_key = xxhash64("src_ip")
    timed_rows = TimedRows(
        folder,
        _ALERTS_AND_BLOCKS_LAYOUT,
        when(isnotnull("is_block"), source_key),
        within_us,
    )

    def update_alerts(due_ranges: DataFrame, batch_id: int) -> None:
        time_ranges = broadcast_if_small(
            due_ranges.selectExpr(
                "key", f"first_us - {within_us} AS since_us", "last_us AS until_us"
            )
        )
        anomalies_and_blocks = timed_rows.within(
            time_ranges.withColumn("until_us", col("until_us") + within_us)
        )
        overdue_anomalies = anomalies_and_blocks.where(
            f"NOT is_block AND unix_micros(created_at) <= until_us - {within_us}"
        )
        alerts = find_anomalies_without_block(
            overdue_anomalies, anomalies_and_blocks.where("is_block"), within_us
        ).withColumnRenamed("id", "event_id")
        alerts_table.revise(
            alerts,
            batch_id,
            (
                None
                if alerts_table.is_new(batch_id)
                else alerts_table.within(time_ranges, source_key, batch_id)
            ),
        )

    # `is_block` is null for rows that are neither a block nor an anomaly with a source IP.
    table_names = ("flow_events", "firewall_actions")
    common_columns = ("id", "src_ip", "created_at", "is_retraction")
    events, actions = (
        stream_table(spark, data_dir, name, intake.admission) for name in table_names
    )
    events = events.selectExpr(
        *common_columns,
        "sensor_name",
        "if(is_anomaly AND src_ip <> '', false, NULL) AS is_block",
    )
    actions = actions.selectExpr(
        *common_columns, f"if(upper(action_type) = '{BLOCK}', true, NULL) AS is_block"
    )
    input_locations = [
        Location(spark, get_table_path(data_dir, name)) for name in table_names
    ]
    timed_rows.follow(
        events.unionByName(actions, allowMissingColumns=True),
        input_locations,
        intake,
        update_alerts,
    )
    return alerts_table.read()
