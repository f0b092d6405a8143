"""Streaming file sources for Parquet tables, including change streams with retractions."""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from flowwarden.operators.joins import broadcast_if_small
from flowwarden.session import materialize
from flowwarden.sources.change_tables import RETRACTED
from flowwarden.sources.folders import Location

# By default Spark skips files that are a week older than the newest one it has seen.
_UNLIMITED_FILE_AGE = "36500d"


class Changes(NamedTuple):
    """Net changes of a micro-batch: `inserted` rows, and rows `retracted` from earlier batches, if any."""

    inserted: DataFrame
    retracted: DataFrame | None


def stream_files(
    table: Location,
    schema: str,
    admission: Mapping[str, int],
    hidden: Sequence[str] = (),
) -> DataFrame:
    """Stream a Parquet file or folder, including hidden subfolders that match the glob patterns in `hidden`."""
    if not (table.exists() or re.search(r"[*?\[{]", table.path)):
        raise FileNotFoundError(f"there is no table at {table.path}")
    # The file source requires a folder or a glob, and this glob also matches a single file.
    parent, slash, name = table.path.rstrip("/").rpartition("/")
    pattern = (
        parent
        + slash
        + "{"
        + ",".join([name, *(f"{name}/{folder}" for folder in hidden)])
        + "}"
    )
    reader = table.spark.readStream.schema(schema).options(
        maxFileAge=_UNLIMITED_FILE_AGE, **admission
    )
    return reader.parquet(pattern, recursiveFileLookup=True)


def stream_changes(
    table: Location, schema: str, admission: Mapping[str, int]
) -> DataFrame:
    """Stream a table's inserts and retractions, distinguished by the `is_retraction` column.

    Both come from a single source that reads files in write order, so a retraction never arrives before its insert.
    """
    df = stream_files(
        table,
        schema,
        admission,
        [f"batch=*/{RETRACTED}", f"channel=*/batch=*/{RETRACTED}"],
    )
    return df.withColumn(
        "is_retraction", col("_metadata.file_path").contains(f"/{RETRACTED}/")
    )


def compute_net_changes(batch_df: DataFrame, keys: Sequence[str]) -> Changes:
    """Compute the net changes of a `stream_changes` micro-batch. Matching inserts and retractions cancel out."""
    retractions = batch_df.where("is_retraction")
    records = batch_df.drop("is_retraction")
    if not retractions.count():
        return Changes(records, None)
    retracted_keys = broadcast_if_small(retractions.select(*keys).distinct())
    net_count = expr("sum(if(is_retraction, -1, 1)) AS balance")
    net_df = materialize(
        batch_df.join(retracted_keys, list(keys), "left_semi")
        .groupBy(records.columns)
        .agg(net_count)
    )
    inserted = records.join(retracted_keys, list(keys), "left_anti").unionByName(
        net_df.where("balance > 0").drop("balance")
    )
    return Changes(inserted, net_df.where("balance < 0").drop("balance"))
