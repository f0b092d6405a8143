"""Tail CSV logs, handling appends, rotation, truncation and reused file names.

Each log has a saved position: the byte offset read so far, plus checksums of its first bytes and of the bytes just
before that offset. A changed file that matches both checksums is the same log, regardless of its name, and is read
from the offset. Any other file is a new log with its own header. Files with an unchanged length and modification time
are not opened, so a poll reads little more than the appended data.
"""

import math
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    make_valid_utf8,
    row_number,
    rtrim,
    size,
)

from flowwarden.operators.csv_files import parse_data_lines, extract_headers
from flowwarden.operators.joins import broadcast_if_small
from flowwarden.operators.ordering import number_rows, get_top_n_per_group
from flowwarden.session import (
    materialize,
    materialize_with_aggregates,
    run_concurrently,
)
from flowwarden.sources.folders import Location, resolve_output_folder
from flowwarden.sources.log_files import (
    compute_prefix_checksums,
    read_line_range,
    map_files,
    compute_tail_checksum,
)
from flowwarden.sources.schemas import TABLE_SCHEMAS
from flowwarden.sources.sinks import BatchTable, get_batch_id_offset
from flowwarden.sources.tables import DataLocation, DataFolder
from flowwarden.sources.text_files import list_files
from flowwarden.streaming.runner import IngestConfig, run_polling_loop

LOG_FILE_GLOB = "*.csv{,.[0-9],.[0-9][0-9]}"

# Appended data is read in chunks of this size, which are distributed across tasks.
CHUNK_BYTES = 4 << 20
_CHUNKS_PER_TASK = 32

_POSITIONS_PATH = "_positions/logs"
_FILE_COLUMNS = ["path", "length", "modified_at"]
_FOLDER_EXPR = "regexp_replace(path, '[^/]*$', '') AS folder"
_POSITION_SCHEMA = """
    path string, length bigint, modified_at timestamp, file_id bigint, is_rotated boolean, lines bigint,
    reached struct<offset: bigint, head: binary, tail: binary>"""


class LogFollower:
    """Ingests each line of the logs under `log_folder` exactly once into the `flow_log_lines` table in `folder`.

    An unterminated last line is deferred until its newline arrives, or until its file has been rotated and then stayed
    unchanged for one poll. If the logs are `finished`, as in an archive, such lines are ingested immediately.
    """

    def __init__(
        self,
        folder: Location,
        log_folder: str,
        sensor_name: str | None,
        pattern: str = LOG_FILE_GLOB,
        finished: bool = False,
    ) -> None:
        self._spark = folder.spark
        self._log_folder = log_folder
        self._pattern = pattern
        self._sensor_name = sensor_name
        self._finished = finished
        self.lines = BatchTable(
            folder / "flow_log_lines.parquet",
            f"{TABLE_SCHEMAS['flow_log_lines']}, path string",
        )

    def poll(self, intake: IngestConfig) -> None:
        """Ingest the lines appended since the last poll as one batch. Continuous polling skips idle batches.

        If a file is rotated or truncated during the poll, its folder is deferred to the next poll.
        """
        batch_id = self.lines.next_batch()
        saved_positions = (
            (self.lines.folder / f"batch={batch_id - 1}" / _POSITIONS_PATH)
            .read(_POSITION_SCHEMA)
            .selectExpr("*", _FOLDER_EXPR)
        )
        files = list_files(self._spark, self._log_folder, self._pattern).where(
            "length > 0"
        )
        is_caught_up = expr("reached.offset <=> length") | ~(
            col("is_rotated") | lit(self._finished)
        )
        up_to_date_files = (
            saved_positions.where(is_caught_up)
            .join(files, _FILE_COLUMNS, "left_semi")
            .select(_FILE_COLUMNS)
        )
        changed_files = map_files(
            files.join(up_to_date_files, _FILE_COLUMNS, "left_anti"),
            _read_prefix_checksums,
            "heads array<binary>",
        )
        changed_files, changed_count = materialize_with_aggregates(
            changed_files.selectExpr("*", _FOLDER_EXPR), count("*")
        )
        stale_positions = saved_positions.join(
            up_to_date_files, _FILE_COLUMNS, "left_anti"
        )
        if (
            batch_id
            and intake.poll_s is not None
            and not changed_count
            and stale_positions.isEmpty()
        ):
            return

        logs = self._identify(changed_files, stale_positions, batch_id)
        chunks = _read_new_chunks(logs.where("NOT is_torn"))
        deferred_folders = (
            logs.where("is_torn")
            .select("folder")
            .union(chunks.where("is_torn").selectExpr(_FOLDER_EXPR))
        )
        logs = logs.join(deferred_folders, "folder", "left_anti")
        unchanged_positions = saved_positions.join(
            stale_positions.join(deferred_folders, "folder", "left_anti"),
            "file_id",
            "left_anti",
        ).drop("folder")
        read_progress = chunks.groupBy("file_id").agg(
            F.sum(size("texts")).alias("gained"), F.max("reached").alias("now")
        )
        updated_positions = logs.join(read_progress, "file_id", "left").selectExpr(
            *_FILE_COLUMNS,
            "file_id",
            "is_rotated",
            "lines + nvl(gained, 0) AS lines",
            "nvl(now, reached) AS reached",
        )
        lines = _assign_line_numbers(chunks, logs).withColumn(
            "sensor_name", lit(self._sensor_name).cast("string")
        )
        # Write the positions to a hidden subfolder of the batch, so one rename commits them atomically with the lines.
        with (self.lines.folder / f"batch={batch_id}").publishing() as staging_folder:
            run_concurrently(
                self._spark,
                lambda: lines.write.parquet(staging_folder.path, mode="append"),
                lambda: updated_positions.unionByName(
                    unchanged_positions
                ).write.parquet((staging_folder / _POSITIONS_PATH).path),
            )

    def _identify(
        self, changed_files: DataFrame, known: DataFrame, batch_id: int
    ) -> DataFrame:
        """Match each changed file to the saved position of a known log in its folder, or treat it as a new log.

        If several files match one log, prefer the one renamed without modification, then the one at the log's path.
        """
        logs = known.selectExpr("folder", "reached.head", "struct(*) AS log")
        prefix_matches = changed_files.select(
            *_FILE_COLUMNS, "folder", explode("heads").alias("head")
        ).join(logs, ["folder", "head"])
        candidates = materialize(
            map_files(prefix_matches, _read_tail_checksum, "tail binary")
        )
        matches = candidates.where("is_torn OR tail = log.reached.tail").where(
            "length >= log.reached.offset"
        )
        match_order = [
            expr("modified_at <> log.modified_at"),
            expr("path <> log.path"),
            desc("log.reached.offset"),
        ]
        for group_key, tiebreaker in (("log.file_id", "path"), ("path", "log.file_id")):
            matches = get_top_n_per_group(
                matches, [group_key], [*match_order, tiebreaker], 1
            )
        files_with_positions = changed_files.join(
            matches.selectExpr("path", "log", "is_torn AS tore_since"), "path", "left"
        )
        numbered, _ = number_rows(files_with_positions, ["modified_at", "path"])
        return numbered.selectExpr(
            *(
                *_FILE_COLUMNS,
                "folder",
                "heads",
                "is_torn OR tore_since IS TRUE AS is_torn",
            ),
            f"nvl(log.file_id, {get_batch_id_offset(batch_id)} + row_no) AS file_id",
            "nvl(log.is_rotated OR path <> log.path, path RLIKE '[.][0-9]+$') AS is_rotated",
            *("nvl(log.lines, 0) AS lines", "log.reached"),
            f"{self._finished} OR is_rotated AND length <=> log.length AS is_final",
        )


def _read_prefix_checksums(file: BinaryIO, listed: dict) -> dict:
    return {"heads": compute_prefix_checksums(file, listed["length"])}


def _read_tail_checksum(file: BinaryIO, pair: dict) -> dict:
    return {
        "tail": compute_tail_checksum(
            file, min(pair["log"]["reached"]["offset"], pair["length"])
        )
    }


def _read_chunk(file: BinaryIO, chunk: dict) -> dict | None:
    if compute_prefix_checksums(file, chunk["length"]) != chunk["heads"]:
        return None
    lines, offset = read_line_range(
        file, chunk["start"], chunk["stop"], chunk["length"], chunk["is_final"]
    )
    return {
        "texts": lines,
        "reached": (
            (
                offset,
                compute_prefix_checksums(file, offset)[-1],
                compute_tail_checksum(file, offset),
            )
            if lines
            else None
        ),
    }


def _read_new_chunks(logs: DataFrame) -> DataFrame:
    """Read appended data as one row per chunk, with its `start` offset, lines (`texts`) and end position (`reached`)."""
    pending_logs = logs.withColumn("offset", expr("nvl(reached.offset, 0)")).where(
        "offset < length"
    )
    chunks = pending_logs.withColumn(
        "start", expr(f"explode(sequence(offset, length - 1, {CHUNK_BYTES}))")
    ).selectExpr(
        "file_id",
        "path",
        "length",
        "heads",
        "is_final",
        "start",
        f"least(start + {CHUNK_BYTES}, length) AS stop",
    )
    chunk_count = chunks.count()
    parallelism = logs.sparkSession.sparkContext.defaultParallelism
    repartitioned = chunks.repartition(
        max(
            math.ceil(chunk_count / _CHUNKS_PER_TASK), min(chunk_count, parallelism), 1
        ),
        "file_id",
        "start",
    )
    result_schema = "texts array<binary>, reached struct<offset: bigint, head: binary, tail: binary>"
    return materialize(map_files(repartitioned, _read_chunk, result_schema))


def _assign_line_numbers(chunks: DataFrame, logs: DataFrame) -> DataFrame:
    """Explode the chunks of `logs` into numbered lines. Only chunk sizes are sorted, to avoid shuffling the lines."""
    chunk_sizes = chunks.select("file_id", "start", size("texts").alias("size"))
    preceding_lines = (
        F.sum("size").over(Window.partitionBy("file_id").orderBy("start"))
        - col("size")
        + col("lines")
    )
    line_offsets = chunk_sizes.join(logs, "file_id").select(
        "file_id", "start", "modified_at", preceding_lines.alias("earlier")
    )
    lines = chunks.join(
        broadcast_if_small(line_offsets), ["file_id", "start"]
    ).selectExpr("*", "posexplode(texts)")
    return lines.select(
        "file_id",
        expr("earlier + pos + 1 AS line_no"),
        col("modified_at").alias("read_at"),
        rtrim(make_valid_utf8(col("col").cast("string")), lit("\r")).alias("line"),
        "path",
    )


def read_ingested_lines(follower: LogFollower) -> DataFrame:
    """Return each ingested data line with its header, its log's original path and `generation`, and its `poll_no`."""
    lines = follower.lines.read_numbered()
    generation = row_number().over(Window.partitionBy("path").orderBy("file_id"))
    logs = lines.where("line_no = 1").select(
        "file_id", "path", generation.alias("generation")
    )
    return parse_data_lines(
        lines.drop("path"), extract_headers(lines).join(logs, "file_id")
    ).selectExpr(
        "path", "generation", "line_no", "int(batch + 1) AS poll_no", "header", "line"
    )


def collect_rotating_logs(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    pattern: str = LOG_FILE_GLOB,
    sensor_name: str | None = None,
    finished: bool = False,
    output: str | None = None,
    intake: IngestConfig = IngestConfig(),
) -> DataFrame:
    """Tail the CSV logs under the data folder, and append each line exactly once to a `flow_log_lines` table.

    The folder need not exist yet. `output` can serve as the data folder of `score_flow_log`. An unterminated last
    line is deferred until it is complete, unless the logs are `finished`.
    """
    log_folder = data_dir.path if isinstance(data_dir, DataFolder) else str(data_dir)
    folder = resolve_output_folder(spark, output, "collect_rotating_logs")
    follower = LogFollower(folder, log_folder, sensor_name, pattern, finished)
    run_polling_loop(intake, lambda _: follower.poll(intake))
    return read_ingested_lines(follower)
