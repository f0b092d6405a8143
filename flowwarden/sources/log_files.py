"""Read text files from a byte offset inside Spark tasks. Spark's built-in readers always start at the beginning.

Files are opened through Arrow, which supports local and mounted folders, HDFS, S3, GCS and Azure.
"""

import hashlib
import io
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from flowwarden.session import arrow_schema

# A file is fingerprinted using up to this many bytes at its start, and as many before the last read offset.
WINDOW_BYTES = 4096

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def _checksum(file: BinaryIO, start: int, stop: int) -> bytes:
    file.seek(start)
    return hashlib.blake2b(file.read(stop - start), digest_size=16).digest()


def compute_prefix_checksums(file: BinaryIO, length: int) -> list[bytes]:
    """Checksum the first 1, 2, 4, ... bytes, up to `length` or `WINDOW_BYTES`. Appends preserve existing checksums."""
    return [
        _checksum(file, 0, 1 << power)
        for power in range(min(length, WINDOW_BYTES).bit_length())
    ]


def compute_tail_checksum(file: BinaryIO, offset: int) -> bytes:
    """Checksum up to `WINDOW_BYTES` bytes immediately before `offset`."""
    return _checksum(file, max(offset - WINDOW_BYTES, 0), offset)


def read_line_range(
    file: BinaryIO, start: int, stop: int, length: int, is_final: bool
) -> tuple[list[bytes], int]:
    """Return the lines that begin in the byte range [start, stop), without newlines, and the offset after the last.

    A line that is unterminated within `length` bytes may be partially written, so it is skipped unless `is_final`.
    """
    file.seek(max(start - 1, 0))
    if start:
        file.readline(stop - start + 1)
    first_offset = file.tell()
    data = file.read(stop - first_offset)
    if data and not data.endswith(b"\n"):
        data += file.readline(length - stop)
    *lines, partial_line = (
        data if first_offset else data.removeprefix(_BYTE_ORDER_MARK)
    ).split(b"\n")
    if partial_line and is_final:
        return [*lines, partial_line], first_offset + len(data)
    return lines, first_offset + len(data) - len(partial_line)


def map_files(
    files_df: DataFrame, read_fn: Callable[[BinaryIO, dict], dict | None], schema: str
) -> DataFrame:
    """Apply `read_fn` to the file at each row's `path` and append the result as the columns of `schema`.

    If the file was deleted or truncated below its `length` after listing, or `read_fn` returns None, those columns
    are null and `is_torn` is true.
    """
    result_schema = arrow_schema(f"{schema}, is_torn boolean")

    def read_file(row: dict) -> dict | None:
        fs, path = FileSystem.from_uri(row["path"])
        try:
            with fs.open_input_file(path) as file:
                return (
                    read_fn(io.BufferedReader(file, WINDOW_BYTES), row)
                    if file.size() >= row["length"]
                    else None
                )
        except FileNotFoundError:
            return None

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_row in (
            batch[i : i + 1] for batch in batches for i in range(len(batch))
        ):
            result = read_file(input_row.to_pylist()[0])
            result_row = pa.RecordBatch.from_pylist(
                [{**(result or {}), "is_torn": result is None}], result_schema
            )
            yield pa.record_batch(
                input_row.columns + result_row.columns,
                input_row.column_names + result_row.column_names,
            )

    return files_df.mapInArrow(
        read_partition, f"{files_df.schema.toDDL()}, {schema}, is_torn boolean"
    )
