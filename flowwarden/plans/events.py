"""Jobs on the table of stored events: listing, loading, rescoring and investigating."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, input_file_name

from flowwarden.functions.times import seconds_to_micros, utc_date
from flowwarden.functions.vectors import with_stored_features
from flowwarden.models.bundle import ModelReference
from flowwarden.models.explanation import get_top_features
from flowwarden.models.scaler import compute_feature_drift
from flowwarden.models.scoring import rescore_events
from flowwarden.operators.events import (
    DEFAULT_PAGE_SIZE,
    MAX_PAGE_SIZE,
    compute_daily_health,
    sessionize_incidents,
    get_latest_events,
    rank_events_per_source,
    get_top_sources,
)
from flowwarden.operators.host_graph import (
    get_anomalous_edges,
    find_connected_components,
    compute_temporal_reachability,
)
from flowwarden.operators.verdicts import (
    VERDICT_COLUMNS,
    Thresholds,
    find_inconsistent_verdicts,
)
from flowwarden.session import ensure_min_partitions
from flowwarden.sources.change_tables import FILE_BYTES
from flowwarden.sources.folders import VersionedOutput, resolve_output_folder
from flowwarden.sources.schemas import TABLE_SCHEMAS
from flowwarden.sources.sinks import append_new_events
from flowwarden.sources.tables import DataLocation, compact_table, read_table


def _read_events(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    return read_table(spark, data_dir, "flow_events")


def latest_events(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    limit: int = DEFAULT_PAGE_SIZE,
    only_anomaly: bool = False,
) -> DataFrame:
    """Return the latest stored events. `limit` must be between 1 and 2000."""
    return get_latest_events(_read_events(spark, data_dir), limit, only_anomaly)


def latest_anomalies(
    spark: SparkSession, data_dir: DataLocation, *, limit: int = MAX_PAGE_SIZE
) -> DataFrame:
    """Return the latest anomalous events. `limit` defaults to the maximum page size."""
    return get_latest_events(_read_events(spark, data_dir), limit, only_anomaly=True)


def event_table_load(
    spark: SparkSession, data_dir: DataLocation, *, output: str | None = None
) -> DataFrame:
    """Load events, one ingestion date at a time, into a table partitioned by event date, and summarize that table.

    Each load inserts only new ids, so loads are idempotent and late-arriving events land in their event date's
    partition. The last ingestion date is always reloaded, since more events may have arrived in the meantime.
    """
    table = (
        resolve_output_folder(spark, output, "event_table_load") / "flow_events.parquet"
    )
    events = _read_events(spark, data_dir)
    daily_id_ranges = sorted(
        events.groupBy(utc_date("created_at")).agg(F.min("id"), F.max("id")).collect()
    )
    for day, min_id, max_id in daily_id_ranges + daily_id_ranges[-1:]:
        # Ids increase with ingestion time, so predicate pushdown on the id range skips the other days.
        append_new_events(
            events.where(
                col("id").between(min_id, max_id) & (utc_date("created_at") == day)
            ),
            table,
        )
    return (
        table.read(f"{TABLE_SCHEMAS['flow_events']}, event_date date")
        .groupBy("event_date")
        .agg(
            count("*").alias("events"),
            count_if("is_anomaly").alias("anomalies"),
            count_if(utc_date("created_at") > col("event_date")).alias("late_events"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )
    )


def source_history(
    spark: SparkSession, data_dir: DataLocation, *, src_ip: str | None = None
) -> DataFrame:
    """List events per source IP, newest first. Filtering by `src_ip` avoids a full scan of a compacted table."""
    events = _read_events(spark, data_dir)
    return rank_events_per_source(
        events if src_ip is None else events.where(col("src_ip") == src_ip)
    )


def compact_event_table(
    spark: SparkSession, data_dir: DataLocation, *, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Compact the small files that streams have written to the event table into files of about `file_bytes`.

    Each date partition is sorted by source, so `source_history` can skip row groups using Parquet statistics.
    Compaction runs in place and is safe while the writer and readers are active. It is a no-op for a table that was
    not written by a stream. Returns the number of active files and events per event date.
    """
    compact_table(spark, data_dir, "flow_events", file_bytes)
    events = _read_events(spark, data_dir).select(
        "event_time", input_file_name().alias("file")
    )
    events_by_date = events.groupBy(utc_date("event_time").alias("event_date"))
    return events_by_date.agg(
        count_distinct("file").alias("files"), count("*").alias("events")
    )


def rescore_stored_events(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    output: str | None = None,
    model: ModelReference = ModelReference(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Publish a rescored copy of the event table after a model change.

    Each event is updated as it is copied, so the merge needs no shuffle. Events whose features overflow float32
    keep their previous scores. `rescored` flags updated events, and `was_anomaly` holds the previous verdict.
    """
    bundle = model.load(spark, data_dir)
    rescored = rescore_events(
        ensure_min_partitions(_read_events(spark, data_dir), "id"), bundle, thresholds
    )
    target = VersionedOutput(
        resolve_output_folder(spark, output, "rescore_stored_events")
    ).following()
    with target.publishing() as staging_dir:
        rescored.write.parquet(staging_dir.path)
    return target.read(rescored.schema).select(
        "id", *VERDICT_COLUMNS, "rescored", "was_anomaly"
    )


def explain_anomalies(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    model: ModelReference = ModelReference(),
    features: int = 3,
) -> DataFrame:
    """Return the features that increase the classifier's output the most for each stored anomaly.

    Events whose features overflow float32 cannot be scored and get no explanation.
    """
    bundle = model.load(spark, data_dir)
    anomalies = ensure_min_partitions(
        _read_events(spark, data_dir).where("is_anomaly").select("id", "features_json"),
        "id",
    )
    return get_top_features(
        with_stored_features(anomalies).withColumnRenamed("id", "event_id"),
        bundle,
        features,
    )


def feature_drift(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    model: ModelReference = ModelReference(),
) -> DataFrame:
    """Compare each sensor's stored features with the training statistics to detect drift and unpopulated features."""
    events = with_stored_features(
        ensure_min_partitions(_read_events(spark, data_dir), "id")
    )
    return compute_feature_drift(events, model.load(spark, data_dir).scaler)


def verdict_audit(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Find stored events whose flags or verdict are inconsistent with their scores."""
    return find_inconsistent_verdicts(_read_events(spark, data_dir), thresholds)


def top_anomalous_sources(
    spark: SparkSession, data_dir: DataLocation, *, limit: int = 10
) -> DataFrame:
    """Return the top sources by anomaly count for each day."""
    return get_top_sources(_read_events(spark, data_dir), limit)


def anomaly_incidents(
    spark: SparkSession, data_dir: DataLocation, *, gap_s: float = 300.0
) -> DataFrame:
    """Sessionize each source's anomalies into incidents, so analysts can review bursts instead of single flows."""
    return sessionize_incidents(_read_events(spark, data_dir), seconds_to_micros(gap_s))


def sensor_daily_health(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Report event volume, anomaly rate, missing data and delivery latency per sensor and day."""
    return compute_daily_health(_read_events(spark, data_dir))


def anomaly_host_groups(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Find the connected components of hosts linked by anomalous flows, to show the extent of each campaign."""
    return find_connected_components(get_anomalous_edges(_read_events(spark, data_dir)))


def anomaly_spread_hops(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Trace possible lateral movement between hosts by following anomalous flows forward in time."""
    return compute_temporal_reachability(
        get_anomalous_edges(_read_events(spark, data_dir))
    )
