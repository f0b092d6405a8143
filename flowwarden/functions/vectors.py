"""Convert the 34 features between their three representations: columns, a JSON string and a single array.

Operators pass features as an `array<double>` column named `features`, which keeps query plans small.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from flowwarden.features import FEATURE_COLUMNS, FEATURE_NAMES, SENSOR_COLUMNS
from flowwarden.functions.json_limits import fit_to_parser_limits
from flowwarden.functions.json_text import member_texts
from flowwarden.functions.numbers import parse_decimals_or_zero


def feature_vector(exprs: Mapping[str, str]) -> Column:
    """Build the `features` array from SQL expressions keyed by feature column. Missing features default to 0."""
    elements = ", ".join(
        f"double({exprs.get(column, 0)})" for column in FEATURE_COLUMNS
    )
    return expr(f"array({elements})").alias("features")


def cleaned_features() -> Column:
    """Build the `features` array from the 34 feature columns, replacing null, NaN and infinite values with 0."""
    return feature_vector(
        {
            name: f"if(abs({name}) < double('inf'), {name}, 0)"
            for name in FEATURE_COLUMNS
        }
    )


def mask_non_sensor_features() -> Column:
    """Zero out all elements of `features` except the ten that a basic sensor measures."""
    return feature_vector(
        {name: f"features[{FEATURE_COLUMNS.index(name)}]" for name in SENSOR_COLUMNS}
    )


def expand_features(df: DataFrame, names: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Replace `features` with one column per feature, at the same position in the schema."""
    position = df.columns.index("features")
    columns = [f"`{column}`" for column in df.columns]
    columns[position : position + 1] = [
        f"features[{index}] AS `{name}`" for index, name in enumerate(names)
    ]
    return df.selectExpr(*columns)


def features_as_struct(field_order: Sequence[str] = FEATURE_NAMES) -> Column:
    """Convert `features` to a struct with fields named after the features, in the given order."""
    fields = ", ".join(
        f"features[{FEATURE_NAMES.index(name)}] AS `{name}`" for name in field_order
    )
    return expr(f"struct({fields})")


def with_stored_features(events_df: DataFrame) -> DataFrame:
    """Add `features`, parsed from `features_json` by exact name. Missing and non-numeric values default to 0."""
    raw_values = expr(
        "array(" + ", ".join(f"features.`{name}`" for name in FEATURE_NAMES) + ")"
    )
    parsed_df = events_df.withColumn(
        "features", fit_to_parser_limits(col("features_json"))
    )
    parsed_df = parsed_df.withColumn(
        "features", member_texts(col("features"), FEATURE_NAMES)
    )
    return parsed_df.withColumn("features", parse_decimals_or_zero(raw_values))
