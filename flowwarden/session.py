"""Spark session utilities, and the shared folder for checkpoints and other intermediate results."""

import os
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor, as_completed, wait
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
LOCAL_FOLDER_VARIABLE = "FLOWWARDEN_LOCAL_FOLDER"
ARROW_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # With isolation enabled, every stream gets its own class loader and recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; `settings` overrides them."""
    builder = SparkSession.builder.appName("flowwarden").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and use it as the checkpoint directory if none is set.

    It must be configured except in local mode, which falls back to `FLOWWARDEN_LOCAL_FOLDER` and then to a folder
    in the warehouse directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = (
            os.environ.get(LOCAL_FOLDER_VARIABLE)
            or f"{spark.conf.get('spark.sql.warehouse.dir')}/flowwarden"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder to truncate its lineage. The result survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_aggregates(df: DataFrame, *aggregates: Column) -> tuple[Any, ...]:
    """Checkpoint `df` and compute `aggregates` in the same pass. Return the DataFrame followed by their values."""
    observation = Observation()
    checkpointed = materialize(
        df.observe(
            observation, *(agg.alias(f"total_{i}") for i, agg in enumerate(aggregates))
        )
    )
    return checkpointed, *(
        observation.get.get(f"total_{i}") for i in range(len(aggregates))
    )


@contextmanager
def arrow_batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Limit Arrow batches to about `size` bytes for actions in this block, unless the session already sets a limit.

    By default a batch of wide rows grows to 64 MB, and every Python worker holds two at once.
    """
    if spark.conf.get(ARROW_BYTES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(ARROW_BYTES_SETTING, size)
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BYTES_SETTING)


def ensure_min_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` to the default parallelism if it has at most half that many partitions.

    Use before expensive parsing. Large inputs already have enough partitions and are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *keys)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    cancel: Callable[[], Any] | None = None,
) -> None:
    """Run independent Spark actions concurrently, so that a small one does not leave the cluster idle.

    If one fails, wait for the others. `cancel` is called repeatedly until they finish, as they might run indefinitely.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        try:
            for future in as_completed(futures):
                future.result()
        finally:
            while cancel and wait(futures, timeout=0.5).not_done:
                cancel()


def broadcast_value[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast a value of bounded size with its class definitions, and return a getter for tasks to call."""
    pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: cloudpickle.loads(pickled.value)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    pa_schema = arrow_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )
