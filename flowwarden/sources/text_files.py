"""Read folders of CSV files as tables of numbered lines, so that each file can have its own header."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    decode,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    rtrim,
    xxhash64,
)

from flowwarden.operators.joins import broadcast_if_small
from flowwarden.session import materialize
from flowwarden.sources.folders import Location

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """List each file's `path`, `length` and `modified_at` without opening it. A missing folder yields no rows."""
    reader = spark.read.format("binaryFile").schema(_FILE_SCHEMA)
    paths = [folder] if Location(spark, folder).exists() else []
    return reader.load(paths, pathGlobFilter=pattern, recursiveFileLookup=True).select(
        _file_columns()
    )


def _file_columns() -> list[Column]:
    fields = {
        "path": "file_path",
        "length": "file_size",
        "modified_at": "file_modification_time",
    }
    return [col(f"_metadata.{field}").alias(name) for name, field in fields.items()]


def read_lines(
    spark: SparkSession, paths: Sequence[str], encoding: str, pattern: str = "*.csv"
) -> DataFrame:
    """Read the files at `paths` into `file_id`, a 1-based `line_no`, `line`, and the columns of `list_files`.

    Large files are read in splits. Lines are numbered within each split, then offset by the line count of
    the preceding splits. `file_id` is a hash of the path.
    """
    text_df = spark.read.text(list(paths), lineSep="\n", pathGlobFilter=pattern)
    # Materialize so that both sides of the join see the same ids: monotonically_increasing_id is nondeterministic.
    lines = materialize(
        text_df.select(
            xxhash64("_metadata.file_path").alias("file_id"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("serial"),
            rtrim(_decode_line(encoding), lit("\r")).alias("line"),
            *_file_columns(),
        )
    )
    split_stats = lines.groupBy("file_id", "split").agg(
        F.max("serial").alias("last"), count("*").alias("lines")
    )
    line_offset = F.sum("lines").over(
        Window.partitionBy("file_id").orderBy("split")
    ) - col("last")
    split_offsets = broadcast_if_small(
        split_stats.select("file_id", "split", line_offset.alias("shift"))
    )
    return lines.join(split_offsets, ["file_id", "split"]).selectExpr(
        "file_id", "serial + shift AS line_no", "line", "path", "length", "modified_at"
    )


def _decode_line(encoding: str) -> Column:
    """Decode a line. Invalid UTF-8 sequences are replaced with U+FFFD instead of failing the job."""
    if encoding.upper() == "UTF-8":
        return make_valid_utf8("value")
    return decode(col("value").cast("binary"), encoding)
