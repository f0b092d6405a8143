"""Idempotent Parquet sinks: retrying a write after a crash does not create duplicate rows."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, max_by

from flowwarden.functions.times import utc_date
from flowwarden.operators.joins import broadcast_if_small
from flowwarden.session import materialize_with_aggregates
from flowwarden.sources.folders import Location

BATCHES_PER_SNAPSHOT = 100
IDS_PER_BATCH = 1 << 34

# Push down up to this many values as Parquet filters. Larger sets use a join, as they would hit most row groups anyway.
_MAX_PUSHDOWN_VALUES = 64


def get_batch_id_offset(batch_id: int) -> int:
    """Return the base offset for a batch's row ids, so that ids increase across batches without a lookup."""
    return batch_id * IDS_PER_BATCH


def write_by_event_date(events: DataFrame, table: Location) -> None:
    """Append events to a table partitioned by the UTC date of `event_time`.

    The rebalance hint evens out file sizes: small partitions are coalesced and large ones are split.
    """
    rebalanced_df = events.withColumn("event_date", utc_date("event_time")).hint(
        "rebalance", "event_date"
    )
    rebalanced_df.write.mode("append").partitionBy("event_date").parquet(table.path)


def exclude_existing_rows(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose `keys` are not in `existing_df`.

    Keys must be numbers or dates. `existing_df` is filtered to the key ranges of `df`, so with increasing ids
    Parquet min/max statistics skip nearly all historical data.
    """
    key_ranges = df.agg(*(array(F.min(key), F.max(key)) for key in keys)).first()
    for key, (min_value, max_value) in zip(keys, key_ranges):
        existing_df = existing_df.where(col(key).between(min_value, max_value))
    return df.join(
        broadcast_if_small(existing_df.select(*keys)), list(keys), "left_anti"
    ).select(df.columns)


def filter_by_matching_values(
    df: DataFrame, lookup_df: DataFrame, column: str
) -> DataFrame:
    """Return the rows of `df` whose `column` value is in `lookup_df`. Small value sets use predicate pushdown."""
    values, count = materialize_with_aggregates(
        lookup_df.select(column).distinct(), F.count("*")
    )
    if count > _MAX_PUSHDOWN_VALUES:
        return df.join(broadcast_if_small(values), column, "left_semi").select(
            df.columns
        )
    return df.where(
        reduce(or_, (col(column) == value for (value,) in values.collect()), lit(False))
    )


def append_new_events(events: DataFrame, table: Location) -> None:
    """Append the events whose id is not yet in the table, so that a retry writes only the missing rows."""
    if table.exists():
        dated_events = events.withColumn("event_date", utc_date("event_time"))
        events = exclude_existing_rows(
            dated_events, table.read("id bigint, event_date date"), ["id", "event_date"]
        )
    write_by_event_date(events, table)


@dataclass(frozen=True)
class BatchTable:
    """A streaming output table with one `batch=N` partition per micro-batch, each written exactly once."""

    folder: Location
    schema: str

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return (self.folder / f"batch={batch_id}").exists()

    def next_batch(self) -> int:
        """Return the id after the last committed batch, for loads that do not get a batch id from a stream."""
        return max(self.folder.numbers("batch"), default=-1) + 1

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, unless an earlier attempt already committed it."""
        if self.has_batch(batch_id):
            return
        with (self.folder / f"batch={batch_id}").publishing() as staging:
            df.write.parquet(staging.path)

    def read(self) -> DataFrame:
        """Read all batches."""
        return self.folder.read(self.schema)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return (self.folder / f"batch={batch_id}").read(self.schema)

    def read_numbered(self) -> DataFrame:
        """Read all batches, including the `batch` column."""
        return self.folder.read(f"{self.schema}, batch bigint")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given committed batches, including the `batch` column, without listing other partitions."""
        reader = self.folder.spark.read.schema(f"{self.schema}, batch bigint")
        reader = reader.option("basePath", self.folder.path) if batch_ids else reader
        return reader.parquet(
            *((self.folder / f"batch={batch_id}").path for batch_id in batch_ids)
        )

    def read_after(self, batch_id: int) -> DataFrame:
        """Read all batches after `batch_id`, including the `batch` column."""
        return self.read_batches(
            [
                stored_id
                for stored_id in self.folder.numbers("batch")
                if stored_id > batch_id
            ]
        )


class UpsertTable:
    """A merge-on-read table, stored as batches of `changes` and resolved to the latest row per key.

    The current rows are periodically saved as a snapshot, so reads never replay a long change history.
    """

    def __init__(
        self,
        folder: Location,
        schema: str,
        keys: Sequence[str],
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ) -> None:
        self.changes = BatchTable(folder / "changes", schema)
        self.snapshots = BatchTable(folder / "snapshots", schema)
        self._keys = keys
        self._batches_per_snapshot = batches_per_snapshot

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch of changed rows, unless an earlier attempt already committed it."""
        if self.changes.has_batch(batch_id):
            # A stateful stream commits its state only if the replayed batch is evaluated.
            df.write.format("noop").mode("append").save()
        self.changes.append(df, batch_id)
        if batch_id - self.snapshots.next_batch() >= self._batches_per_snapshot:
            self.snapshots.append(self.read().orderBy(self._keys[-1]), batch_id)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self._since_snapshot())

    def look_up(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows that match `lookup_df` on the last key column.

        Snapshots are sorted by that column, so small lookups read only the matching Parquet row groups.
        """
        return self._latest(
            filter_by_matching_values(self._since_snapshot(), lookup_df, self._keys[-1])
        )

    def _since_snapshot(self) -> DataFrame:
        snapshot_id = self.snapshots.next_batch() - 1
        changes = self.changes.read_after(snapshot_id)
        return (
            changes.union(self.snapshots.read_batches([snapshot_id]))
            if snapshot_id >= 0
            else changes
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        columns = df.drop("batch").columns
        latest_values = [
            max_by(column, "batch").alias(column)
            for column in columns
            if column not in self._keys
        ]
        return df.groupBy(*self._keys).agg(*latest_values).select(columns)
