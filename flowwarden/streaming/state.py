"""Keyed state in Spark's state store, for streams that must keep late rows and avoid skew from hot keys.

Input rows bypass the stateful operator. Each Arrow batch is pre-aggregated into a summary per key, so a key with a
third of all rows shuffles as little data as any other. Keys are then hashed into buckets with one state each, since
the overhead of a Python call per key would far exceed the actual work. State updates are emitted in the `news`
column, in the same micro-batch as the input rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, pmod, struct, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Checkpointed state depends on this value, so it must never change.
NUM_BUCKETS = 256


class KeyedState(ABC):
    """Base class for per-key streaming state that is evicted by event-time timeouts."""

    summary_schema: str
    state_schema: str
    news_schema: str

    @abstractmethod
    def summarise(self, table: pa.Table) -> pa.Table:
        """Pre-aggregate rows with a `key` and an event time `at_us` into summaries that retain the key."""

    @abstractmethod
    def update(
        self, summaries: pd.DataFrame, state: GroupState, watermark_us: int
    ) -> pd.DataFrame:
        """Apply a bucket's summaries (empty on a timeout) to its state, and return the updates to emit."""

    def attach(
        self,
        df: DataFrame,
        state_input: DataFrame,
        lateness_s: float,
        control_messages: DataFrame | None = None,
    ) -> DataFrame:
        """Return the union of the stream `df` and this state's updates, which are in the `news` column.

        `state_input` has the `key`, `time` and other columns to summarise. A row with a null key only advances the
        watermark. `control_messages` are summaries that are sent to every bucket.
        """

        def summarise_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keyed_rows = pa.Table.from_batches(
                    [batch.filter(batch["key"].is_valid())]
                )
                yield from self.summarise(
                    keyed_rows.append_column(
                        "at_us", keyed_rows["time"].cast(pa.int64())
                    )
                ).to_batches()

        def update_bucket(
            _: tuple, frames: Iterator[pd.DataFrame], state: GroupState
        ) -> Iterator[pd.DataFrame]:
            yield self.update(
                pd.concat(frames), state, 1000 * state.getCurrentWatermarkMs()
            )

        watermarked = state_input.withWatermark(
            "time", f"{round(1000 * lateness_s)} milliseconds"
        )
        summaries = watermarked.mapInArrow(summarise_batches, self.summary_schema)
        summaries = summaries.withColumn(
            "bucket", pmod(xxhash64("key"), lit(NUM_BUCKETS))
        )
        if control_messages is not None:
            replicated_messages = control_messages.selectExpr(
                "*", f"explode(sequence(0L, {NUM_BUCKETS - 1})) AS bucket"
            )
            summaries = summaries.unionByName(replicated_messages)
        # Spark drops rows older than the watermark. A null event time is never late, and still allows timeouts.
        null_event_time = (
            lit(None)
            .cast("timestamp")
            .alias("time", metadata=watermarked.schema["time"].metadata)
        )
        state_updates = (
            summaries.select("*", null_event_time)
            .groupBy("bucket")
            .applyInPandasWithState(
                update_bucket,
                self.news_schema,
                self.state_schema,
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
        )
        return df.unionByName(
            state_updates.select(struct("*").alias("news")), allowMissingColumns=True
        )


def update_state_with_timeout(
    state: GroupState, value: tuple, timeout_at_us: int
) -> None:
    """Update the state and set its event-time timeout. The watermark must not have passed `timeout_at_us` yet."""
    state.update(value)
    state.setTimeoutTimestamp(max(timeout_at_us // 1000, 1))


def split_rows_and_state_updates(
    batch_df: DataFrame,
) -> tuple[DataFrame | None, DataFrame | None]:
    """Split a micro-batch from `KeyedState.attach` into input rows and state updates. Each is None if empty."""
    total_count, update_count = batch_df.agg(count("*"), count("news")).first()
    return (
        (
            batch_df.where("news IS NULL").drop("news")
            if total_count > update_count
            else None
        ),
        batch_df.where("news IS NOT NULL").select("news.*") if update_count else None,
    )
