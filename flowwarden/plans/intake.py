"""Ingestion jobs for raw flow records: parsing posts and logs, and extracting features."""

from pyspark.sql import DataFrame, SparkSession

from flowwarden.features import FLOW_METADATA
from flowwarden.functions.vectors import expand_features
from flowwarden.operators import posts
from flowwarden.operators.csv_files import extract_headers
from flowwarden.operators.flow_logs import parse_log_records
from flowwarden.sources.folders import VersionedOutput, resolve_output_folder
from flowwarden.sources.tables import DataLocation, read_table


def _read_posted_flows(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    return posts.extract_flows(
        posts.parse_post_items(read_table(spark, data_dir, "flow_posts"))
    )


def post_receipts(
    spark: SparkSession, data_dir: DataLocation, *, output: str | None = None
) -> DataFrame:
    """Count the accepted and dropped flows per post, and write rejected items to `quarantine`."""
    items = posts.materialize_decoded(
        posts.parse_post_structure(read_table(spark, data_dir, "flow_posts"))
    )
    with VersionedOutput(
        resolve_output_folder(spark, output, "post_receipts")
    ).following().publishing() as staging_dir:
        posts.get_rejected_items(items).write.parquet((staging_dir / "quarantine").path)
    return posts.build_receipts(items).select("post_id", "shape", "accepted", "dropped")


def post_flow_features(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Normalize each posted flow to exactly 34 finite features, regardless of its keys, aliases and values."""
    return expand_features(
        _read_posted_flows(spark, data_dir).select("post_id", "item_no", "features")
    )


def post_flow_metadata(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Extract the timestamp, addresses, ports and protocol from each posted flow, resolving field aliases."""
    return _read_posted_flows(spark, data_dir).select(
        "post_id", "item_no", *FLOW_METADATA
    )


def feature_parse_quality(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Report per sensor and feature how often a missing or unparseable value is passed to the model as 0."""
    return posts.compute_parse_quality(read_table(spark, data_dir, "flow_posts"))


def unknown_flow_keys(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """List unrecognized keys in posted flows to detect schema drift and missing aliases."""
    return posts.summarize_unknown_keys(read_table(spark, data_dir, "flow_posts"))


def flow_log_records(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Parse rotated CSV logs using each file's own header, padding short rows and truncating long ones."""
    lines = read_table(spark, data_dir, "flow_log_lines")
    return parse_log_records(lines, extract_headers(lines))
