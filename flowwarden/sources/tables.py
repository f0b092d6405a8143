"""Access to the input tables of a data folder. Table NAME is the Parquet file or folder `NAME.parquet`."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from flowwarden.features import FEATURE_COLUMNS
from flowwarden.operators.labeled import build_labeled_samples
from flowwarden.sources.change_tables import ChangeTable, TableLayout
from flowwarden.sources.file_streams import stream_changes, stream_files
from flowwarden.sources.folders import Location
from flowwarden.sources.schemas import TABLE_SCHEMAS

# Tables that one streaming job writes, and may later revise, for a downstream job to read.
TABLE_LAYOUTS = {
    "flow_posts": TableLayout(TABLE_SCHEMAS["flow_posts"], ("post_id",), "received_at"),
    "event_requests": TableLayout(
        TABLE_SCHEMAS["event_requests"], ("request_id",), "received_at"
    ),
    "flow_events": TableLayout(
        TABLE_SCHEMAS["flow_events"], ("id",), "event_time", sorted_by="src_ip"
    ),
    "firewall_actions": TableLayout(
        TABLE_SCHEMAS["firewall_actions"], ("id",), "created_at", sorted_by="src_ip"
    ),
}

_BATCH_FOLDER_PATTERN = re.compile("batch=[0-9]+")


@dataclass(frozen=True)
class DataFolder:
    """A data folder with path overrides. `elsewhere` maps table names to paths, such as another job's output."""

    path: str
    elsewhere: Mapping[str, str]


DataLocation = str | DataFolder


def get_table_path(data_dir: DataLocation, table: str) -> str:
    """Return a table's path, applying any override."""
    if isinstance(data_dir, DataFolder):
        return data_dir.elsewhere.get(table) or get_table_path(data_dir.path, table)
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def _list_stream_folders(folder: Location) -> list[Location]:
    """List a table's folders that contain streaming batches: the table root or its channel partitions."""
    candidates = (
        [folder, *folder.matching("channel=*")]
        if folder.exists() and not folder.is_file()
        else []
    )
    return [candidate for candidate in candidates if candidate.numbers("batch")]


def read_table(spark: SparkSession, data_dir: DataLocation, table: str) -> DataFrame:
    """Read a table with its declared schema, including subfolders such as daily or batch partitions.

    For streaming output, retracted rows are excluded and compacted files are read in place of the originals.
    """
    folder = Location(spark, get_table_path(data_dir, table))
    reader = spark.read.schema(TABLE_SCHEMAS[table]).option("recursiveFileLookup", True)
    if not (table in TABLE_LAYOUTS and (stream_dirs := _list_stream_folders(folder))):
        return reader.parquet(folder.path)
    other_entries = [
        entry
        for entry in folder.matching("[!_.]*")
        if entry not in stream_dirs and not _BATCH_FOLDER_PATTERN.fullmatch(entry.name)
    ]
    df = reduce(
        DataFrame.union,
        (
            ChangeTable(stream_dir, TABLE_LAYOUTS[table]).read()
            for stream_dir in stream_dirs
        ),
    )
    return (
        df.union(reader.parquet(*(entry.path for entry in other_entries)))
        if other_entries
        else df
    )


def compact_table(
    spark: SparkSession, data_dir: DataLocation, table: str, target_file_bytes: int
) -> None:
    """Compact the streaming output of a table in `TABLE_LAYOUTS`, preserving any extra columns its writers added."""
    for stream_dir in _list_stream_folders(
        Location(spark, get_table_path(data_dir, table))
    ):
        ChangeTable(stream_dir, TABLE_LAYOUTS[table]).compact(target_file_bytes)


def read_labeled_flows(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Read the labeled flows. Raises ValueError on a missing column, which would otherwise be treated as all zeros."""
    flows = spark.read.parquet(get_table_path(data_dir, "labeled_flows"))
    required_columns = ("sample_id", "label", *FEATURE_COLUMNS)
    actual_columns = {column.lower() for column in flows.columns}
    missing_columns = [
        column for column in required_columns if column not in actual_columns
    ]
    if missing_columns:
        raise ValueError(
            f"the labelled flows lack these columns: {', '.join(missing_columns)}"
        )
    return flows


def read_samples(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Read the flows that have a label and clean them for training and testing."""
    return build_labeled_samples(read_labeled_flows(spark, data_dir))


def stream_table(
    spark: SparkSession,
    data_dir: DataLocation,
    table: str,
    rate_limits: Mapping[str, int],
) -> DataFrame:
    """Stream a table's files with its declared schema. `rate_limits` holds the option that caps micro-batch size.

    For tables that an upstream job may revise, the stream also includes retractions, flagged by `is_retraction`.
    """
    folder = Location(spark, get_table_path(data_dir, table))
    return (stream_changes if table in TABLE_LAYOUTS else stream_files)(
        folder, TABLE_SCHEMAS[table], rate_limits
    )
