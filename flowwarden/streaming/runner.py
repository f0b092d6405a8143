"""Run file streams, either until the available input is processed or continuously."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from flowwarden.session import run_concurrently
from flowwarden.sources.folders import Location

# Takes a micro-batch and its batch ID. Must be idempotent, because the last batch is reprocessed after a crash.
BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class IngestConfig:
    """File ingestion settings for a streaming job.

    A micro-batch reads up to `bytes_per_batch` from each table, or a single larger file. If `files_per_batch` is set,
    it reads up to that many files of any size instead. Any remaining backlog is deferred, never dropped. With `poll_s`
    the job polls for new files at that interval; otherwise it stops after processing the available files.

    `lateness_s` is the allowed lateness for jobs whose results depend on time order. Setting it means that more files
    are expected, and determines how long to wait for out-of-order rows. Without it the input is treated as complete,
    and any open state is finalized when it ends. Rows that arrive even later revise the results already written.
    """

    bytes_per_batch: int = 8 << 30
    files_per_batch: int | None = None
    poll_s: float | None = None
    lateness_s: float | None = None

    @property
    def admission(self) -> dict[str, int]:
        """The file source option that limits micro-batch size. Spark accepts a file or a byte limit, but not both."""
        return (
            self.byte_bound
            if self.files_per_batch is None
            else {"maxFilesPerTrigger": self.files_per_batch}
        )

    @property
    def byte_bound(self) -> dict[str, int]:
        """The byte limit option, for a job's own output, where the file count only reflects the number of tasks."""
        return {"maxBytesPerTrigger": self.bytes_per_batch}

    def admits_at_once(self, table: Location) -> bool:
        """Return whether the whole table is known to fit in one micro-batch."""
        if not table.exists():
            return False
        file_count, total_bytes = table.size()
        return (
            total_bytes <= self.bytes_per_batch
            if self.files_per_batch is None
            else file_count <= self.files_per_batch
        )

    def is_complete(self) -> bool:
        """Return whether the input is complete, meaning no more files are expected."""
        if self.lateness_s is None and self.poll_s is not None:
            raise ValueError(
                "a job that keeps polling needs a lateness to know when its results are final"
            )
        return self.lateness_s is None


@contextmanager
def _managed_query(
    stream: DataFrame,
    folder: Location,
    handle: BatchHandler,
    mode: str,
    **trigger: bool | str,
) -> Iterator[StreamingQuery]:
    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The union rebinds the batch to the job's session, as a stateful stream's session has no adaptive skew joins.
        batch_df = (
            folder.spark.read.schema(batch_df.schema)
            .parquet()
            .limit(0)
            .union(batch_df)
            .persist()
        )
        try:
            handle(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", (folder / "checkpoint").path
    )
    query = (
        writer.queryName(folder.path)
        .trigger(**trigger)
        .foreachBatch(process_cached_batch)
        .start()
    )
    try:
        yield query
    finally:
        query.stop()


def run_stream(
    stream: DataFrame,
    folder: Location,
    intake: IngestConfig,
    handle: BatchHandler,
    mode: str = "append",
) -> None:
    """Pass each micro-batch to `handle`, resuming from the checkpoint in `folder`."""
    trigger = (
        {"availableNow": True}
        if intake.poll_s is None
        else {"processingTime": f"{intake.poll_s} seconds"}
    )
    with _managed_query(stream, folder, handle, mode, **trigger) as query:
        query.awaitTermination()


def drain_stream(stream: DataFrame, folder: Location, handle: BatchHandler) -> bool:
    """Run a stream until all available files are processed. Returns False if it was stopped externally first."""
    with _managed_query(
        stream, folder, handle, "append", processingTime="0 seconds"
    ) as query:
        query.processAllAvailable()
        return query.isActive


def run_chained_streams(
    folder: Location, intake: IngestConfig, *stages: Callable[[IngestConfig], None]
) -> None:
    """Run chained streams under `folder`: sequentially over the backlog, then concurrently if polling is enabled."""
    for run_stage in stages:
        run_stage(replace(intake, poll_s=None))
    if intake.poll_s is not None:
        run_concurrently(
            folder.spark,
            *(partial(run_stage, intake) for run_stage in stages),
            cancel=partial(stop_streams, folder),
        )


def run_polling_loop[T](
    intake: IngestConfig,
    process_backlog: Callable[[IngestConfig], T],
    stop_event: Event | None = None,
) -> T:
    """Run `process_backlog` on the available input once or, with `poll_s`, repeatedly until `stop_event` is set."""
    while True:
        result = process_backlog(replace(intake, poll_s=None))
        if intake.poll_s is None or (stop_event or Event()).wait(intake.poll_s):
            return result


def stop_streams(folder: Location) -> None:
    """Stop the active streaming queries that run in subfolders of `folder`."""
    for query in folder.spark.streams.active:
        if (query.name or "").startswith(f"{folder.path}/"):
            query.stop()
