"""Parse labelled CSV captures. Column names must match exactly; duplicates resolve to the first occurrence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_position,
    col,
    explode,
    expr,
    get,
    greatest,
    lit,
    map_from_arrays,
    size,
    transform,
    when,
)

from flowwarden.features import FEATURE_NAMES
from flowwarden.functions.common import constant_array
from flowwarden.functions.labels import BENIGN, clean_label
from flowwarden.functions.numbers import parse_decimals_or_zero
from flowwarden.functions.text import trim
from flowwarden.operators.csv_files import parse_data_lines, extract_headers

LABEL_FIELD = "Label"


def _get_field_index(name: Column | str) -> Column:
    """Return the 0-based index of `name` in `field_names`, or -1 if it is absent."""
    return array_position("field_names", name).cast("int") - 1


def validate_headers(lines: DataFrame) -> DataFrame:
    """Extract each file's header and check that it contains the label and all feature columns."""
    missing_features = array_except(
        constant_array(FEATURE_NAMES, "string"), "field_names"
    )
    has_label = array_contains("field_names", LABEL_FIELD)
    return extract_headers(lines).withColumns(
        {
            "header_fields": size("field_names"),
            "repeated_names": size("field_names") - size(array_distinct("field_names")),
            "data_lines": greatest(col("filled_lines") - 1, lit(0)),
            "has_label": has_label,
            "missing_features": array_join(missing_features, ", "),
            "usable": has_label & (size(missing_features) == 0),
        }
    )


def parse_capture_rows(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse the given files' data lines into a cleaned `label`, `features` and an `other_columns` map keyed by name.

    `dataset` is `benign`, `attack`, or `unlabelled` if the label is blank or missing.
    """
    other_names = array_except(
        "field_names", constant_array((*FEATURE_NAMES, LABEL_FIELD), "string")
    )
    layouts = headers.select(
        "file_id",
        "header_no",
        _get_field_index(LABEL_FIELD).alias("label_at"),
        transform(constant_array(FEATURE_NAMES, "string"), _get_field_index).alias(
            "features_at"
        ),
        other_names.alias("other_names"),
        transform(other_names, _get_field_index).alias("others_at"),
    )

    def get_fields_at(indices_column: str) -> Column:
        return transform(indices_column, lambda index: get("fields", index))

    rows = parse_data_lines(lines, layouts).withColumn(
        "raw_label", trim(get("fields", "label_at"))
    )
    raw_label = col("raw_label")
    return rows.select(
        "file_id",
        "line_no",
        "line",
        clean_label(raw_label).alias("label"),
        when(raw_label == BENIGN, "benign")
        .when(raw_label != "", "attack")
        .otherwise("unlabelled")
        .alias("dataset"),
        parse_decimals_or_zero(get_fields_at("features_at"), padded=True).alias(
            "features"
        ),
        map_from_arrays(
            "other_names", transform(get_fields_at("others_at"), trim)
        ).alias("other_columns"),
    )


def count_rows_per_file(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Count benign, attack and unlabelled rows for each of `files`, plus a grand total with a null `file_id`."""
    datasets = ("benign", "attack", "unlabelled")
    counts = (
        rows.groupBy("file_id", "dataset")
        .count()
        .unionByName(files.select("file_id"), allowMissingColumns=True)
    )
    rollup_rows = counts.withColumn("file_id", explode(array("file_id", lit(None))))
    total_placeholder = rows.sparkSession.range(1).selectExpr("bigint(NULL) AS file_id")
    return (
        rollup_rows.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            expr("sum(nvl(count, 0)) AS data_lines"),
            *(
                expr(f"sum(if(dataset = '{name}', count, 0)) AS {name}")
                for name in datasets
            ),
        )
    )
