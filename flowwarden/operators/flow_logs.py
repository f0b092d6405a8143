"""Rotated CSV flow logs, whose lines are raw flow records under their file's header."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, col, get, lit, transform, when

from flowwarden.functions.common import let
from flowwarden.functions.text import trim
from flowwarden.operators.csv_files import parse_data_lines
from flowwarden.operators.raw_records import parse_texts, resolve_text_positions

# As Python objects, headers take many times the room of their text, so only so many are resolved at once.
_HEADERS_PER_CHUNK = 100


def parse_log_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Each distinct data line as `field_values`, padded or cut to its `field_names`; `fit` tells which."""
    records = parse_data_lines(
        lines.select("file_id", "line_no", "line").distinct(),
        headers.select("file_id", "header_no", "field_names"),
    )
    lacking = "size(field_names) - size(fields)"
    return records.selectExpr(
        "file_id",
        "line_no",
        "field_names",
        f"slice(concat(fields, array_repeat('', {lacking})), 1, size(field_names)) AS field_values",
        f"CASE sign({lacking}) WHEN 0 THEN 'exact' WHEN 1 THEN 'padded' ELSE 'cut' END AS fit",
    )


def _resolve_header_positions(field_names: pa.Array) -> pa.Array:
    def resolve(start: int) -> pa.Array:
        headers = field_names.slice(start, _HEADERS_PER_CHUNK).to_pylist()
        return pa.array(
            [resolve_text_positions(names) for names in headers],
            pa.list_(pa.list_(pa.int32())),
        )

    return pa.concat_arrays(
        [
            resolve(start)
            for start in range(0, len(field_names) or 1, _HEADERS_PER_CHUNK)
        ]
    )


def _extract_texts(fields: Column) -> Column:
    """For each list of `positions`, the first field there that is not blank."""

    def keep_or_try(found: Column, position: Column) -> Column:
        return when(found != "", found).otherwise(trim(get(fields, position)))

    def first_filled(positions: Column) -> Column:
        return aggregate(
            positions, lit(""), keep_or_try, lambda found: when(found != "", found)
        )

    return transform("positions", first_filled)


def logged_flows(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Each distinct data line as a flow with `features` and metadata."""
    positions = arrow_udf(_resolve_header_positions, "array<array<int>>")("field_names")
    records = parse_data_lines(
        lines.distinct(),
        headers.select("file_id", "header_no", positions.alias("positions")),
    )
    # Unbound, `fields` would be inlined into the inner lambda, and the line split anew for every position.
    texts = records.withColumn("texts", let(col("fields"), _extract_texts))
    return parse_texts(texts, "read_at").drop("header_no", "positions", "fields")
