"""Streaming output stored as a changelog of inserts and retractions in date-partitioned Parquet, with compaction.

    batch=N/event_date=D/                 rows inserted by micro-batch N
    batch=N/_retracted/event_date=D/      copies of the earlier rows retracted by micro-batch N
    _compacted/through=N/event_date=D/    rows active as of batch N, in a few sorted files
    _compacted/through=N/_in_force.json   manifest of the new and reused partitions that replace all batches up to N

Each batch or compaction is committed with one atomic rename and never modifies existing files. Readers and writers
therefore need no locks, and interrupted writes are never visible. Downstream streams also consume the batches.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    regexp_extract,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from flowwarden.functions.common import floor_divide
from flowwarden.functions.times import MICROS_PER_DAY, utc_date
from flowwarden.operators.joins import broadcast_if_small, bloom_filter_join
from flowwarden.session import materialize, materialize_with_aggregates
from flowwarden.sources.folders import Location

RETRACTED = "_retracted"

# Number of batches between compactions of a stream's tables. Affects only the file layout, never the data.
COMPACTION_SETTING = "spark.flowwarden.batchesPerCompaction"
_DEFAULT_BATCHES_PER_COMPACTION = 32

FILE_BYTES = 128 << 20
_ROW_GROUPS_PER_FILE = 16

_DATE_COLUMN = "event_date"
_MANIFEST_FILE = "_in_force.json"

# Inclusive (start, end) range in epoch microseconds.
TimeRange = tuple[int, int]


@dataclass(frozen=True)
class TableLayout:
    """A table's `schema`, its primary key columns (`keys`), and the `time` column whose UTC date partitions it.

    Compaction sorts each partition by `sorted_by`, then by time. If `rebalanced` is set, batches are shuffled into
    evenly sized files. Tables that only copy an input can skip the shuffle and keep the input's partitioning.
    """

    schema: str
    keys: tuple[str, ...]
    time: str
    sorted_by: str | None = None
    rebalanced: bool = True


def get_covering_time_ranges(
    df: DataFrame, start_us: Column, end_us: Column
) -> list[TimeRange]:
    """Return one time range per start date, covering the ranges of all rows that start on that date."""
    by_start_date = df.where(start_us.isNotNull()).groupBy(
        floor_divide(start_us, MICROS_PER_DAY)
    )
    return [
        (start, end)
        for _, start, end in by_start_date.agg(F.min(start_us), F.max(end_us)).collect()
    ]


def end_of_day(time_us: Column) -> Column:
    """Return the last microsecond of the UTC day containing `time_us`."""
    return (floor_divide(time_us, MICROS_PER_DAY) + 1) * MICROS_PER_DAY - 1


class ChangeTable:
    """A table that supports retractions. Reading `before` a batch gives a retried micro-batch its original snapshot.

    Set `keeps_batches` to retain batches for downstream streams. Otherwise, folders written by this instance are
    deleted one compaction after they are superseded. Folders written by earlier runs are never deleted.
    """

    def __init__(
        self, folder: Location, layout: TableLayout, keeps_batches: bool = True
    ) -> None:
        self.folder = folder
        self.layout = layout
        self._keeps_batches = keeps_batches
        self._spark = folder.spark
        self._compacted = folder / "_compacted"
        self._written: list[Location] = []

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.layout.schema).names

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._batch(batch_id).exists()

    def is_new(self, batch_id: int) -> bool:
        """Return whether the table has no batches before `batch_id`."""
        return min(self.folder.numbers("batch"), default=batch_id) >= batch_id

    def append(
        self, df: DataFrame, batch_id: int, retracted: DataFrame | None = None
    ) -> None:
        """Write a batch's inserts and retractions, unless an earlier attempt has already committed it."""
        if self.has_batch(batch_id):
            return
        compaction_interval = int(
            self._spark.conf.get(
                COMPACTION_SETTING, str(_DEFAULT_BATCHES_PER_COMPACTION)
            )
        )
        if (
            batch_id >= compaction_interval
            and len(self._parts(batch_id)[1]) >= compaction_interval
        ):
            self.compact()
        with self._publishing(self._batch(batch_id)) as staging_dir:
            self._write(df, staging_dir)
            if retracted is not None:
                self._write(retracted, staging_dir / RETRACTED)

    def revise(
        self,
        df: DataFrame,
        batch_id: int,
        replaced: DataFrame | None,
        compare_cols: Sequence[str] = (),
    ) -> None:
        """Insert `df` and retract `replaced`, skipping rows unchanged in `compare_cols` (default: all columns)."""
        if replaced is not None and not self.has_batch(batch_id):
            content = struct(*(compare_cols or self.columns)).alias("content")
            old, new = (
                materialize(side.select(*self.columns, content))
                for side in (replaced, df)
            )
            df, replaced = new.join(old, "content", "left_anti"), old.join(
                new, "content", "left_anti"
            )
        self.append(df, batch_id, replaced)

    def inserted_in(self, batch_id: int) -> DataFrame:
        """Return the rows inserted by a batch."""
        return self._batch(batch_id).read(self.layout.schema)

    def retracted_in(self, batch_id: int) -> DataFrame | None:
        """Return the rows retracted by a batch, or None if there are none."""
        partitions = self._batch(batch_id).matching(f"{RETRACTED}/{_DATE_COLUMN}=*")
        return self._scan(partitions) if partitions else None

    def read(
        self, before: int | None = None, time_ranges: Sequence[TimeRange] | None = None
    ) -> DataFrame:
        """Return the active rows. Partitions outside `time_ranges`, if given, are pruned before file listing."""
        compacted, batch_ids = self._parts(before)
        compacted_dirs = _prune_date_partitions(
            (self._compacted / name for name in compacted), time_ranges
        )
        df = self._in_force(compacted_dirs, batch_ids, time_ranges)
        if not time_ranges:
            return df
        start, end = (
            timestamp_micros(lit(agg(bounds)))
            for agg, bounds in zip((min, max), zip(*time_ranges))
        )
        return df.where(col(self.layout.time).between(start, end))

    def matching(
        self, lookup_df: DataFrame, before: int | None = None, on: Sequence[str] = ()
    ) -> DataFrame:
        """Semi-join the active rows in `lookup_df`'s time ranges to `lookup_df`. `on` defaults to the primary key."""
        time_us = unix_micros(self.layout.time)
        join_key = struct(*(on or self.layout.keys))
        if (
            before is not None
            and self.is_new(before)
            or not (
                time_ranges := get_covering_time_ranges(lookup_df, time_us, time_us)
            )
        ):
            return self._scan([]).limit(0)
        return bloom_filter_join(
            self.read(before, time_ranges),
            join_key,
            lookup_df.select(join_key.alias("key")).distinct(),
            "left_semi",
        )

    def within(
        self, ranges_df: DataFrame, join_key: Column, before: int | None = None
    ) -> DataFrame:
        """Range-join the active rows to `ranges_df`, which has one inclusive `since_us`/`until_us` range per `key`."""
        start_us = col("since_us")
        end_us = col("until_us")
        df = self.read(
            before, get_covering_time_ranges(ranges_df, start_us, end_us)
        ).withColumn("key", join_key)
        return df.join(ranges_df, "key").where(
            unix_micros(self.layout.time).between(start_us, end_us)
        )

    def reached_from(
        self, ranges_df: DataFrame, join_key: Column, max_gap_us: int, before: int
    ) -> tuple[DataFrame, DataFrame]:
        """Find the rows a change in `ranges_df` can affect if it propagates between rows up to `max_gap_us` apart.

        Each `until_us` is repeatedly extended to the end of a day until it is at least `max_gap_us` after every row
        in its range. Returns the rows and the extended ranges.
        """
        required_end_us = end_of_day(unix_micros(self.layout.time) + max_gap_us)
        while True:
            ranges_df = broadcast_if_small(ranges_df)
            df, needs_extension = materialize_with_aggregates(
                self.within(ranges_df, join_key, before),
                F.max(required_end_us > col("until_us")),
            )
            if not needs_extension:
                return df, ranges_df
            extended = (
                df.groupBy("key")
                .agg(F.max(required_end_us).alias("needed"))
                .join(materialize(ranges_df), "key", "right")
            )
            ranges_df = extended.withColumn(
                "until_us", greatest("until_us", "needed")
            ).drop("needed")

    def compact(self, file_bytes: int = FILE_BYTES) -> None:
        """Merge the batches since the last compaction into sorted files of about `file_bytes`.

        A previously compacted partition is rewritten only if its date has retractions, or if its date has inserts
        and the partition is smaller than `file_bytes`.
        """
        if file_bytes < 1:
            raise ValueError("the size of a file must be positive")
        compacted, batch_ids = self._parts()
        if not batch_ids:
            return
        insert_dirs = self._dates(batch_ids)
        retraction_dirs = self._dates(batch_ids, RETRACTED)
        insert_dates, retraction_dates = (
            {partition.name for partition in dirs}
            for dirs in (insert_dirs, retraction_dirs)
        )

        def needs_rewrite(partition: Location) -> bool:
            return (
                partition.name in retraction_dates
                or partition.name in insert_dates
                and partition.size().bytes < file_bytes
            )

        retained = [
            name for name in compacted if not needs_rewrite(self._compacted / name)
        ]
        stale_dirs = [
            self._compacted / name for name in compacted if name not in retained
        ]
        num_files = math.ceil(
            sum(
                folder.size().bytes
                for folder in (*stale_dirs, *map(self._batch, batch_ids))
            )
            / file_bytes
        )
        full_schema_table = self._as_written([*insert_dirs, *stale_dirs])
        sort_cols = list(
            dict.fromkeys(
                filter(
                    None,
                    (
                        _DATE_COLUMN,
                        self.layout.sorted_by,
                        self.layout.time,
                        *self.layout.keys,
                    ),
                )
            )
        )
        merged = full_schema_table._dated(
            full_schema_table._in_force(stale_dirs, batch_ids)
        ).repartitionByRange(max(num_files, 1), *sort_cols)
        writer = merged.sortWithinPartitions(sort_cols).write.partitionBy(_DATE_COLUMN)

        target = self._compacted / f"through={batch_ids[-1]}"
        with self._publishing(target) as staging_dir:
            writer.option(
                "parquet.block.size", max(file_bytes // _ROW_GROUPS_PER_FILE, 1)
            ).parquet(staging_dir.path)
            written = [
                f"{target.name}/{partition.name}"
                for partition in staging_dir.matching(f"{_DATE_COLUMN}=*")
            ]
            (staging_dir / _MANIFEST_FILE).write_json(retained + written)
        if not self._keeps_batches:
            previous_compactions = {name.partition("/")[0] for name in compacted}
            self._release_all_but(
                {
                    target.name,
                    *previous_compactions,
                    *(self._batch(batch_id).name for batch_id in batch_ids),
                }
            )

    def _as_written(self, partitions: Sequence[Location]) -> "ChangeTable":
        """Return a view of this table with the full writer schema, read from the first of `partitions`, if any."""
        schema = (
            partitions[0].read().schema.toDDL() if partitions else self.layout.schema
        )
        return ChangeTable(self.folder, replace(self.layout, schema=schema))

    def _batch(self, batch_id: int) -> Location:
        return self.folder / f"batch={batch_id}"

    def _parts(self, before: int | None = None) -> tuple[list[str], list[int]]:
        """Return the names of the active compacted partitions and the ids of the batches committed after them."""
        upper_bound = math.inf if before is None else before
        last_compacted_id = max(
            (
                batch_id
                for batch_id in self._compacted.numbers("through")
                if batch_id < upper_bound
            ),
            default=-1,
        )
        compacted = (
            (
                self._compacted / f"through={last_compacted_id}" / _MANIFEST_FILE
            ).read_json()
            if last_compacted_id >= 0
            else []
        )
        return compacted, [
            batch_id
            for batch_id in self.folder.numbers("batch")
            if last_compacted_id < batch_id < upper_bound
        ]

    def _dates(self, batch_ids: Sequence[int], *subdirs: str) -> list[Location]:
        pattern = "/".join(
            [
                "batch={" + ",".join(map(str, batch_ids)) + "}",
                *subdirs,
                f"{_DATE_COLUMN}=*",
            ]
        )
        return self.folder.matching(pattern) if batch_ids else []

    def _scan(self, folders: Iterable[Location]) -> DataFrame:
        reader = self._spark.read.schema(self.layout.schema)
        return reader.parquet(
            *(folder.path for folder in folders), recursiveFileLookup=True
        )

    def _in_force(
        self,
        compacted_dirs: Sequence[Location],
        batch_ids: Sequence[int],
        time_ranges: Sequence[TimeRange] | None = None,
    ) -> DataFrame:
        insert_dirs = (
            list(map(self._batch, batch_ids))
            if time_ranges is None
            else _prune_date_partitions(self._dates(batch_ids), time_ranges)
        )
        if not (
            retraction_dirs := _prune_date_partitions(
                self._dates(batch_ids, RETRACTED), time_ranges
            )
        ):
            return self._scan([*compacted_dirs, *insert_dirs])
        df = self._scan(compacted_dirs).withColumn("batch", lit(-1).cast("bigint"))
        if insert_dirs:
            reader = self._spark.read.schema(
                f"{self.layout.schema}, batch bigint, {_DATE_COLUMN} string"
            )
            inserts = reader.option("basePath", self.folder.path).parquet(
                *(folder.path for folder in insert_dirs)
            )
            df = df.unionByName(inserts.drop(_DATE_COLUMN))
        key = struct(*self.layout.keys)
        batch_id = regexp_extract(
            "_metadata.file_path", f"/batch=([0-9]+)/{RETRACTED}/", 1
        ).cast("bigint")
        tombstones = broadcast_if_small(
            self._scan(retraction_dirs).select(
                key.alias("gone"), batch_id.alias("gone_in")
            )
        )
        return df.join(
            tombstones,
            (key == col("gone")) & (col("batch") < col("gone_in")),
            "left_anti",
        ).drop("batch")

    def _dated(self, df: DataFrame) -> DataFrame:
        return df.select(*self.columns, utc_date(self.layout.time).alias(_DATE_COLUMN))

    def _write(self, df: DataFrame, folder: Location) -> None:
        output_df = (
            self._dated(df).hint("rebalance", _DATE_COLUMN)
            if self.layout.rebalanced
            else self._dated(df)
        )
        output_df.write.partitionBy(_DATE_COLUMN).parquet(folder.path)

    @contextmanager
    def _publishing(self, location: Location) -> Iterator[Location]:
        with location.publishing() as staging_dir:
            yield staging_dir
        if not self._keeps_batches:
            self._written.append(location)

    def _release_all_but(self, retained_names: set[str]) -> None:
        for location in self._written:
            if location.name not in retained_names:
                location.discard()
        self._written = [
            location for location in self._written if location.name in retained_names
        ]


def _prune_date_partitions(
    partitions: Iterable[Location], time_ranges: Sequence[TimeRange] | None
) -> list[Location]:
    """Return the date partitions that overlap any time range, or all partitions if `time_ranges` is None."""

    def overlaps_any_range(partition: Location) -> bool:
        epoch_day = np.datetime64(
            partition.name.removeprefix(f"{_DATE_COLUMN}="), "D"
        ).astype(int)
        return any(
            start // MICROS_PER_DAY <= epoch_day <= end // MICROS_PER_DAY
            for start, end in time_ranges
        )

    return [
        partition
        for partition in partitions
        if time_ranges is None or overlaps_any_range(partition)
    ]
