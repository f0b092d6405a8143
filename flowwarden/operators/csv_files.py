"""Parse CSV files represented as `(file_id, line_no, line)` rows, where each file has its own header.

Lines are never grouped by file. Each header is found by a map-side aggregate, resolved to field
positions once, and joined back, so a large file is still read with one task per input split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, struct, transform, when

from flowwarden.functions.text import clean_name, is_not_blank, split_csv
from flowwarden.operators.joins import broadcast_if_small


def extract_headers(lines: DataFrame) -> DataFrame:
    """Extract each file's first non-blank line as `header_no`, the `header` text and the cleaned `field_names`.

    `filled_lines` is the file's non-blank line count. `field_names` is empty if all lines are blank.
    """
    non_blank_line = when(is_not_blank(col("line")), struct("line_no", "line"))
    first_lines = (
        lines.select("file_id", non_blank_line.alias("filled"))
        .groupBy("file_id")
        .agg(F.min("filled").alias("first"), count("filled").alias("filled_lines"))
    )
    field_names = transform(split_csv(col("first.line")), clean_name)
    return first_lines.select(
        "file_id",
        "filled_lines",
        col("first.line_no").alias("header_no"),
        col("first.line").alias("header"),
        coalesce(field_names, array()).alias("field_names"),
    )


def parse_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Join each header to the non-blank lines that follow it and split those lines into `fields`."""
    data_lines = lines.join(broadcast_if_small(headers), "file_id").where(
        col("line_no") > col("header_no")
    )
    return data_lines.where(is_not_blank(col("line"))).withColumn(
        "fields", split_csv(col("line"))
    )
