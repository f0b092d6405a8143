"""Split each key's rows into periods bounded by an idle timeout and a maximum duration.

A period starts at a key's first row. The next one starts at the first row that follows a gap longer
than `idle_us`, or that occurs at least `span_us` after the period started. Flows (idle and active
timeout) and nonce claims (TTL) both follow this rule. Each boundary depends on the previous one, so a
window function cannot express it. Spark partitions and sorts the rows, and NumPy finds the boundaries.

A regular key fits in one task, and `map_periods` processes it with a single shuffle. A hot key must be
spread across tasks, which takes two steps:

1. `map_partial_periods` range-partitions its rows by *phase*, the timestamp modulo the span, so each partition
   holds the same phase range of every span-long cycle. A period that starts at a given phase expires at that
   phase of the next cycle, so the next boundary is either in the same partition or the first row of a phase
   range. Each task can therefore mark all candidate boundaries independently. The rows between two candidates
   form a partial period.
2. `link_pieces` takes one row per partial period and resolves the actual boundaries, one time block at a time.

Input rows require the columns `key` (a struct), `at_us` and `row_id`, and are ordered by the last two. Rows
are deduplicated by `row_id`.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, pmod, xxhash64

from flowwarden.operators.joins import broadcast_if_small
from flowwarden.operators.period_chains import Batches, link_pieces
from flowwarden.session import materialize, materialize_with_aggregates

NO_DEADLINE = (1 << 63) - 1

# Approximate row count at which a key is treated as hot. Affects the query plan, never the result.
HOT_KEY_SETTING = "spark.flowwarden.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000
_HOT_KEY_SAMPLE_ROWS = 50


@dataclass(frozen=True)
class Timeouts:
    """Timeouts that end a period: `span_us` after it started, or after a gap longer than `idle_us`."""

    span_us: int = NO_DEADLINE
    idle_us: int = NO_DEADLINE

    def __post_init__(self) -> None:
        if self.span_us <= 0 or self.idle_us < 0:
            raise ValueError(
                "the span must be positive and the idle timeout must not be negative"
            )


class SegmentBatch(NamedTuple):
    """Complete or partial periods: sorted rows, start offsets, and the key's next timestamp after each, if known."""

    rows: pa.RecordBatch
    starts: np.ndarray
    next_us: pa.Array

    def values(self, column: str) -> np.ndarray:
        return _to_numpy(self.rows[column])

    def sizes(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.rows))


SegmentMapper = Callable[[SegmentBatch], pa.RecordBatch]


def _to_numpy(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


class _DeadlineTracker:
    """Tracks deadlines across a partition's batches. The first row at or after a deadline sets the next one."""

    def __init__(self, span_us: int) -> None:
        self._span = span_us
        self._pending = np.empty(0, np.int64)

    def reach(
        self, gaps: np.ndarray, is_reset: np.ndarray, is_chain_start: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the chain starts and all rows reached through their deadlines. Chains stop at a reset."""
        if self._span == NO_DEADLINE:
            return is_chain_start
        elapsed_us = np.cumsum(
            np.where(is_reset, self._span, np.minimum(gaps, self._span))
        )
        is_boundary = is_chain_start.copy()
        deadlines = np.concatenate(
            [self._pending, elapsed_us[is_boundary] + self._span]
        )
        pending = [deadlines[:0]]
        while deadlines.size:
            pending.append(deadlines[deadlines > elapsed_us[-1]] - elapsed_us[-1])
            indices = np.unique(
                np.searchsorted(elapsed_us, deadlines[deadlines <= elapsed_us[-1]])
            )
            indices = indices[~is_boundary[indices]]
            is_boundary[indices] = True
            deadlines = elapsed_us[indices] + self._span
        self._pending = np.concatenate(pending)
        return is_boundary


def _with_previous_rows(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch, np.ndarray]]:
    """Yield each non-empty batch, its rows lagged by one, and a mask of key changes."""
    last_row = None
    for batch in filter(len, batches):
        previous = pa.concat_batches(
            [batch[:1] if last_row is None else last_row, batch[:-1]]
        )
        is_new_key = np.zeros(len(batch), bool)
        is_new_key[0] = last_row is None
        for curr, prev in zip(batch["key"].flatten(), previous["key"].flatten()):
            is_new_key |= _to_numpy(
                pc.coalesce(
                    pc.not_equal(curr, prev), pc.xor(curr.is_null(), prev.is_null())
                )
            )
        yield batch, previous, is_new_key
        last_row = batch[-1:]


def _mark_boundaries(
    batches: Batches, timeouts: Timeouts, in_stretches: bool
) -> Batches:
    """Deduplicate rows, and flag key changes (`new_key`) and starts of complete or partial periods (`opens`)."""
    tracker = _DeadlineTracker(timeouts.span_us)
    for batch, previous, is_new_key in _with_previous_rows(batches):
        current_us = _to_numpy(batch["at_us"])
        previous_us = _to_numpy(previous["at_us"])
        is_new_cycle = in_stretches & (
            current_us // timeouts.span_us != previous_us // timeouts.span_us
        )
        is_reset = is_new_key | (
            ~is_new_cycle & (current_us - previous_us > timeouts.idle_us)
        )
        is_boundary = tracker.reach(
            current_us - previous_us, is_reset, is_reset | is_new_cycle
        )
        is_new_row = is_new_key | (
            _to_numpy(batch["row_id"]) != _to_numpy(previous["row_id"])
        )
        if is_new_row.any():
            yield batch.append_column("new_key", is_new_key).append_column(
                "opens", is_boundary
            ).filter(is_new_row)


def _iter_periods(batches: Batches, timeouts: Timeouts) -> Iterator[SegmentBatch]:
    open_period = []
    for batch in _mark_boundaries(batches, timeouts, in_stretches=False):
        rows = pa.concat_batches([*open_period, batch])
        starts = np.flatnonzero(_to_numpy(rows["opens"]))
        if len(starts) > 1:
            next_us = pa.array(
                _to_numpy(rows["at_us"])[starts[1:]],
                mask=_to_numpy(rows["new_key"])[starts[1:]],
            )
            yield SegmentBatch(rows[: starts[-1]], starts[:-1], next_us)
        open_period = [rows[starts[-1] :]]
    for rows in open_period:
        yield SegmentBatch(rows, np.array([0]), pa.nulls(1, pa.int64()))


def _pieces(batches: Batches, timeouts: Timeouts) -> Iterator[SegmentBatch]:
    for rows in _mark_boundaries(batches, timeouts, in_stretches=True):
        starts = np.union1d(0, np.flatnonzero(_to_numpy(rows["opens"])))
        yield SegmentBatch(rows, starts, pa.nulls(len(starts), pa.int64()))


def _find_frequent_values(df: DataFrame, column: str) -> DataFrame:
    """Return the values whose frequency, estimated from a sample, reaches the hot key threshold."""
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    sample = df.select(column).sample(
        min(1.0, _HOT_KEY_SAMPLE_ROWS / threshold), seed=0
    )
    return (
        sample.groupBy(column)
        .count()
        .where(col("count") >= min(threshold, _HOT_KEY_SAMPLE_ROWS))
        .drop("count")
    )


def split_off_hot_keys(df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into regular keys for `map_periods` and hot keys (None if absent) for `map_partial_periods`."""
    hashed = df.withColumn("key_hash", xxhash64("key"))
    hot_keys, hot_key_count = materialize_with_aggregates(
        _find_frequent_values(hashed, "key_hash"), count("*")
    )
    if not hot_key_count:
        return hashed, None
    hot_keys = broadcast_if_small(hot_keys)
    regular_df, hot_df = (
        hashed.join(hot_keys, "key_hash", join_type)
        for join_type in ("left_anti", "left_semi")
    )
    # Range partitioning cannot split duplicates of one row, so deduplicate map-side first if there are many.
    return regular_df, (
        hot_df if _find_frequent_values(df, "row_id").isEmpty() else hot_df.distinct()
    )


def _sort_within_partitions(partitioned: DataFrame) -> DataFrame:
    return partitioned.sortWithinPartitions("key_hash", "key", "at_us", "row_id").drop(
        "key_hash"
    )


def map_periods(
    df: DataFrame, timeouts: Timeouts, mapper: SegmentMapper, schema: str
) -> DataFrame:
    """Apply `mapper` to the periods of regular keys."""
    sorted_df = _sort_within_partitions(df.repartition("key_hash"))
    return sorted_df.mapInArrow(
        lambda batches: map(mapper, _iter_periods(batches, timeouts)), schema
    )


def map_partial_periods(
    df: DataFrame, timeouts: Timeouts, mapper: SegmentMapper, schema: str
) -> DataFrame:
    """Apply `mapper` to the partial periods of hot keys. The result depends on sampling; materialize it before reuse."""
    phase = pmod("at_us", lit(timeouts.span_us))
    sorted_df = _sort_within_partitions(
        df.repartitionByRange("key_hash", phase, "at_us", "row_id")
    )
    return sorted_df.mapInArrow(
        lambda batches: map(mapper, _pieces(batches, timeouts)), schema
    )


def get_period_window() -> WindowSpec:
    """Return a time-ordered window over the linked partial periods that make up one period."""
    return Window.partitionBy("key", "opener").orderBy("first_us", "first_id")


def get_column_type(df: DataFrame, column: str) -> str:
    """Return a column's data type for use in a schema string."""
    return df.schema[column].dataType.simpleString()


def _assign_row_positions(runs: SegmentBatch) -> pa.RecordBatch:
    """Number the rows within each segment. The first row also carries the segment summary in `run`."""
    indices = np.arange(len(runs.rows))
    start_indices = np.repeat(runs.starts, runs.sizes())
    timestamps_us = runs.values("at_us")
    rows = runs.rows.select(["row_id", "at_us", "tag"])
    last_us = np.maximum.reduceat(timestamps_us, runs.starts)
    summary = pa.record_batch(
        {
            "key": runs.rows["key"].take(runs.starts),
            "last_us": last_us,
            "size": runs.sizes(),
        }
    )
    return pa.record_batch(
        {
            **dict(zip(rows.schema.names, rows.columns)),
            **dict(
                zip(
                    ("first_id", "first_us", "first_tag"),
                    rows.take(start_indices).columns,
                )
            ),
            "seq_no": indices - start_indices + 1,
            "gap_us": pa.array(
                np.diff(timestamps_us, prepend=0), mask=indices == start_indices
            ),
            "run": summary.to_struct_array().take(
                pa.array(
                    np.cumsum(indices == start_indices) - 1,
                    mask=indices != start_indices,
                )
            ),
        }
    )


def assign_periods(df: DataFrame, timeouts: Timeouts) -> DataFrame:
    """Assign each distinct row to its period, keeping `row_id`, `at_us` and one passthrough column, `tag`.

    Adds `first_id`, `first_us` and `first_tag` from the period's first row, a 1-based `seq_no`, and `gap_us`,
    the time since the previous row in the period.
    """
    tag_type = get_column_type(df, "tag")
    schema = f"""
        row_id bigint, at_us bigint, tag {tag_type}, first_id bigint, first_us bigint, first_tag {tag_type}, seq_no bigint,
        gap_us bigint, run struct<key: {get_column_type(df, "key")}, last_us: bigint, size: bigint>"""
    regular_df, hot_df = split_off_hot_keys(df)
    regular_assigned = map_periods(
        regular_df, timeouts, _assign_row_positions, schema
    ).drop("run")
    if hot_df is None:
        return regular_assigned

    hot_assigned = materialize(
        map_partial_periods(hot_df, timeouts, _assign_row_positions, schema)
    )
    partial_periods = hot_assigned.where("seq_no = 1").select(
        "first_id", "first_us", "first_tag", "run.*"
    )
    linked = link_pieces(
        partial_periods,
        timeouts.span_us,
        timeouts.idle_us,
        "first_id",
        "first_us",
        "first_tag",
    ).select(
        *("first_id", "opener"),
        (F.sum("size").over(get_period_window()) - col("size")).alias("rows_before"),
        lag("last_us").over(get_period_window()).alias("previous_us"),
    )
    return regular_assigned.union(
        hot_assigned.join(linked, "first_id").selectExpr(
            "row_id",
            "at_us",
            "tag",
            "opener.*",
            "rows_before + seq_no",
            "nvl(gap_us, at_us - previous_us)",
        )
    )
