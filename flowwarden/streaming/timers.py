"""Per-key event-time timers that fire a fixed delay after each row, built on Spark's state store timeouts.

Every row sets a timer and is stored in the date-partitioned `seen` table. When the watermark passes a timer, the job
receives the expired time range of its key and computes that range from the table, using the same skew-resistant
operators as the batch jobs. A late row's timer fires immediately, so revisions use the same code path as first results.

A watermark never reaches the end of a bounded input, so a marker file in a second source fires all remaining timers.
"""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming.state import GroupState

from flowwarden.functions.times import FAR_FUTURE
from flowwarden.sources.change_tables import ChangeTable, TableLayout
from flowwarden.sources.file_streams import Changes, compute_net_changes
from flowwarden.sources.folders import Location
from flowwarden.streaming.runner import IngestConfig, drain_stream, run_stream
from flowwarden.streaming.state import (
    KeyedState,
    update_state_with_timeout,
    split_rows_and_state_updates,
)

_TIMER_COLUMNS = ["key", "first_us", "last_us"]
_MAX_DURATION_S = 1e12


@dataclass(frozen=True)
class TimerState(KeyedState):
    """Pending timers, each covering a key's rows from `first_us` to `last_us`, which are at most `wait_us` apart."""

    wait_us: int

    summary_schema = "key bigint, first_us bigint, last_us bigint, is_end boolean"
    state_schema = "timers binary"
    news_schema = "key bigint, first_us bigint, last_us bigint, passed_us bigint"

    def summarise(self, table: pa.Table) -> pa.Table:
        windowed = table.append_column(
            "slot", pa.array(table["at_us"].to_numpy() // (self.wait_us + 1))
        )
        time_ranges = windowed.group_by(["key", "slot"], use_threads=False).aggregate(
            [("at_us", "min"), ("at_us", "max")]
        )
        timers = time_ranges.select(["key", "at_us_min", "at_us_max"]).rename_columns(
            _TIMER_COLUMNS
        )
        return timers.append_column("is_end", pa.repeat(False, len(timers)))

    def update(
        self, summaries: pd.DataFrame, state: GroupState, watermark_us: int
    ) -> pd.DataFrame:
        is_end = summaries["is_end"].to_numpy(bool)
        new_timers = np.column_stack(
            [summaries[column].to_numpy(np.int64) for column in _TIMER_COLUMNS]
        )[~is_end]
        timers = np.vstack(
            (
                np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(
                    -1, 3
                ),
                new_timers,
            )
        )
        cutoff_us = FAR_FUTURE if is_end.any() else watermark_us - self.wait_us - 1
        has_expired = timers[:, -1] <= cutoff_us
        if len(pending_timers := timers[~has_expired]):
            update_state_with_timeout(
                state,
                (pending_timers.tobytes(),),
                int(pending_timers[:, -1].min()) + self.wait_us,
            )
        else:
            state.remove()
        return pd.DataFrame(
            np.insert(timers[has_expired], len(_TIMER_COLUMNS), cutoff_us, axis=1),
            columns=[*_TIMER_COLUMNS, "passed_us"],
        )


class TimedRows:
    """Stores the rows of a stream and fires a timer `wait_us` after each row's event time.

    `key` is a 64-bit hash of the grouping key, or null for a row that only advances the watermark.
    """

    def __init__(
        self, folder: Location, layout: TableLayout, key: Column, wait_us: int
    ) -> None:
        self._folder = folder
        self._layout = layout
        self._key = key
        self._timers = TimerState(wait_us)
        self._seen = ChangeTable(folder / "seen", layout, keeps_batches=False)

    def within(self, time_ranges: DataFrame) -> DataFrame:
        """Return the stored rows from `since_us` to `until_us` for each `key` in `time_ranges`, with its columns."""
        return self._seen.within(time_ranges, self._key)

    def follow(
        self,
        stream: DataFrame,
        inputs: Sequence[Location],
        intake: IngestConfig,
        on_timeout: Callable[[DataFrame, int], None],
    ) -> None:
        """Run a stream that reads the tables at `inputs`, and call `on_timeout` for each batch in which timers fire.

        The callback receives one row per `key`: `first_us` and `last_us` bound the rows that just timed out, and
        `passed_us` is the time up to which all rows have timed out.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            input_rows, expired_timers = split_rows_and_state_updates(batch_df)
            if input_rows is not None:
                is_change_feed = "is_retraction" in input_rows.columns
                changes = (
                    compute_net_changes(input_rows, self._layout.keys)
                    if is_change_feed
                    else Changes(input_rows, None)
                )
                self._seen.append(changes.inserted, batch_id, changes.retracted)
            if expired_timers is not None:
                agg_exprs = (
                    "min(first_us) AS first_us",
                    "max(last_us) AS last_us",
                    "max(passed_us) AS passed_us",
                )
                on_timeout(
                    expired_timers.groupBy("key").agg(*map(expr, agg_exprs)), batch_id
                )

        is_complete = intake.is_complete()
        marker_folder = self._folder / "input_ends"
        marker_folder.make_folder()
        end_markers = marker_folder.spark.readStream.text(
            marker_folder.path
        ).selectExpr(
            *(f"0L AS {column}" for column in _TIMER_COLUMNS), "true AS is_end"
        )
        state_input = stream.select(
            self._key.alias("key"), col(self._layout.time).alias("time")
        )
        # If the first batch also contains the end marker, advancing the watermark would only add an empty batch.
        is_single_batch = is_complete and all(map(intake.admits_at_once, inputs))
        lateness_s = _MAX_DURATION_S if is_single_batch else intake.lateness_s or 0
        stream_with_timers = self._timers.attach(
            stream.where(self._key.isNotNull()), state_input, lateness_s, end_markers
        )
        if is_complete:
            if not (
                is_single_batch
                or drain_stream(stream_with_timers, self._folder, process_batch)
            ):
                return
            (marker_folder / f"{uuid.uuid4().hex}.txt").write_text(["end of input\n"])
        run_stream(stream_with_timers, self._folder, intake, process_batch)
