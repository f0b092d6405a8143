"""Queries over the stored events table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

from flowwarden.features import UNSPECIFIED_IP
from flowwarden.functions.common import ceil_divide
from flowwarden.functions.times import micros_between, utc_date
from flowwarden.operators.joins import broadcast_if_small
from flowwarden.operators.ordering import with_running_aggregates, get_top_n_per_group
from flowwarden.operators.sessions import get_time_bucket, with_session_start

DEFAULT_PAGE_SIZE = 100
MAX_PAGE_SIZE = 2000


def order_newest_first() -> list[Column]:
    """Return the sort order for event lists: event time descending, then id descending."""
    return [desc("event_time"), desc("id")]


def filter_anomalies_with_source(events: DataFrame) -> DataFrame:
    """Return anomalous events with a non-empty source IP."""
    return events.where("is_anomaly AND src_ip <> ''")


def get_latest_events(
    events: DataFrame, limit: int = DEFAULT_PAGE_SIZE, only_anomaly: bool = False
) -> DataFrame:
    """Return the first page of events, newest first, with `row_no`.

    The page is located using only timestamps and ids. Pushing down its id range then skips nearly every Parquet row
    group, so the wide columns are read only around the latest events. A timestamp filter would not skip row groups:
    Spark ignores statistics for timestamps stored without a time zone.
    """
    if not 1 <= limit <= MAX_PAGE_SIZE:
        raise ValueError(f"the limit must be from 1 to {MAX_PAGE_SIZE}, not {limit}")
    filtered = events.where("is_anomaly") if only_anomaly else events
    page_keys = (
        filtered.select("event_time", "id").orderBy(order_newest_first()).limit(limit)
    )
    min_id, max_id = page_keys.agg(F.min("id"), F.max("id")).first()
    page = (
        filtered.where(col("id").between(min_id, max_id))
        .orderBy(order_newest_first())
        .limit(limit)
    )
    return page.select(
        row_number().over(Window.orderBy(order_newest_first())).alias("row_no"), "*"
    )


def rank_events_per_source(events: DataFrame) -> DataFrame:
    """Add `row_no`, numbering each source's events newest first. Skewed sources are split across tasks."""
    numbered = with_running_aggregates(
        events, ["src_ip"], order_newest_first(), row_no=(F.sum, lit(1).cast("bigint"))
    )
    return numbered.select("row_no", *events.columns)


def get_top_sources(events: DataFrame, limit: int) -> DataFrame:
    """Return the sources with the most anomalies per UTC day, with their distinct target host and port counts."""
    group_keys = ["event_date", "src_ip"]
    dated_events = events.withColumn("event_date", utc_date("event_time")).where(
        "src_ip <> ''"
    )
    counts = dated_events.groupBy(group_keys).agg(
        count("*").alias("events"), count_if("is_anomaly").alias("anomalies")
    )
    top_sources = broadcast_if_small(
        get_top_n_per_group(
            counts.where("anomalies > 0"),
            ["event_date"],
            [desc("anomalies"), "src_ip"],
            limit,
        )
    )
    return (
        dated_events.where("is_anomaly")
        .join(top_sources, group_keys)
        .groupBy("event_date", "row_no", "src_ip", "events", "anomalies")
        .agg(
            count_distinct("dst_ip").alias("victims"),
            count_distinct("dst_port").alias("ports"),
        )
    )


def sessionize_incidents(events: DataFrame, gap_us: int) -> DataFrame:
    """Sessionize each source's anomalies into one row per incident, splitting at gaps longer than `gap_us`."""
    anomalies = filter_anomalies_with_source(events).withColumn(
        "at_us", unix_micros("event_time")
    )
    anomalies = anomalies.select("*", get_time_bucket(col("at_us"), gap_us))
    buckets = anomalies.groupBy("src_ip", "slot").agg(
        F.min("at_us").alias("first_us"), F.max("at_us").alias("last_us")
    )
    session_starts = with_session_start(buckets, "src_ip", gap_us).select(
        "src_ip", "slot", "session_us"
    )
    return (
        anomalies.join(broadcast_if_small(session_starts), ["src_ip", "slot"])
        .groupBy("src_ip", "session_us")
        .agg(
            expr("min(if(at_us = session_us, id, NULL)) AS first_id"),
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            count("*").alias("anomalies"),
            count_distinct("dst_ip").alias("victims"),
            count_distinct("dst_port").alias("ports"),
            count_distinct("sensor_name").alias("sensors"),
        )
        .select(
            "first_id",
            "src_ip",
            "started_at",
            "ended_at",
            "anomalies",
            "victims",
            "ports",
            "sensors",
        )
    )


def compute_daily_health(events: DataFrame) -> DataFrame:
    """Compute volume, anomaly rate, missing-data counts and exact median and p95 delay per sensor and UTC day."""
    # A struct join key makes the join null-safe for missing sensor names.
    sensor_day = struct(
        "sensor_name", utc_date("event_time").alias("event_date")
    ).alias("day")
    is_missing_address = col("src_ip").isin("", UNSPECIFIED_IP) | col("dst_ip").isin(
        "", UNSPECIFIED_IP
    )
    daily_stats = broadcast_if_small(
        events.groupBy(sensor_day).agg(
            count("*").alias("events"),
            (count_if("is_anomaly") / count("*")).alias("anomaly_rate"),
            count_if(isnull("mlp_score")).alias("unscored"),
            count_if(is_missing_address).alias("no_address"),
        )
    )
    delay_counts = events.groupBy(
        sensor_day, micros_between("event_time", "created_at").alias("delay_us")
    ).count()
    ranked = with_running_aggregates(
        delay_counts, ["day"], ["delay_us"], place=(F.sum, col("count"))
    )

    def get_delay_percentile(percentile: int) -> Column:
        return F.min(
            when(
                col("place") >= ceil_divide(col("events") * percentile, 100),
                col("delay_us"),
            )
        )

    metric_columns = daily_stats.columns[1:]
    return (
        ranked.join(daily_stats, "day")
        .groupBy("day.sensor_name", "day.event_date", *metric_columns)
        .agg(
            get_delay_percentile(50).alias("median_delay_us"),
            get_delay_percentile(95).alias("p95_delay_us"),
        )
    )
