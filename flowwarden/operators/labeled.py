"""Clean and profile labelled flows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    percentile_approx,
    posexplode,
    posexplode_outer,
)

from flowwarden.features import FEATURE_NAMES
from flowwarden.functions.common import constant_array
from flowwarden.functions.labels import (
    HELD_OUT_LABELS,
    binary_class,
    clean_label,
    training_role,
)
from flowwarden.functions.text import is_not_blank
from flowwarden.functions.vectors import cleaned_features
from flowwarden.operators.ordering import number_rows

# Accuracy for `percentile_approx`; the maximum relative rank error is 1 / accuracy.
_QUANTILE_ACCURACY = 5_000


def build_labeled_samples(flows: DataFrame, *extra_columns: str) -> DataFrame:
    """Return labelled flows with `sample_id`, the cleaned `label`, its class `y`, finite `features` and `extra_columns`."""
    labeled = flows.where(is_not_blank(col("label")))
    cleaned = labeled.select(
        "sample_id",
        clean_label(col("label")).alias("label"),
        cleaned_features(),
        *extra_columns,
    )
    return cleaned.withColumn("y", binary_class(col("label")))


def filter_unlabeled_flows(flows: DataFrame) -> DataFrame:
    """Return flows whose label is null or blank."""
    return flows.where(~is_not_blank(col("label")))


def summarize_raw_labels(
    flows: DataFrame, held_out: Sequence[str] = HELD_OUT_LABELS
) -> DataFrame:
    """Return the cleaned label, class, training role and flow count for each non-blank raw label."""
    counts = flows.groupBy(col("label").alias("raw_label")).agg(
        count("*").alias("flows")
    )
    cleaned = counts.where(is_not_blank(col("raw_label"))).withColumn(
        "label", clean_label(col("raw_label"))
    )
    label = col("label")
    return cleaned.select(
        "raw_label",
        label,
        binary_class(label).alias("y"),
        training_role(label, held_out).alias("role"),
        "flows",
    )


def count_attacks_by_label(flows: DataFrame) -> DataFrame:
    """Count `flows` per cleaned attack label, with their `share` of all attacks, numbered in code point order."""
    counts = (
        summarize_raw_labels(flows)
        .where("y = 1")
        .groupBy("label")
        .agg(F.sum("flows").alias("flows"))
    )
    numbered, _ = number_rows(counts, ["label"])
    share = col("flows") / numbered.agg(F.sum("flows")).scalar()
    return numbered.select(
        "label", col("row_no").cast("int"), "flows", share.alias("share")
    )


def estimate_feature_quantiles(
    samples: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles per class and feature. Each `estimate` is an observed value of the feature."""
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = (
        samples.select("y", posexplode_outer("features").alias("place", "value"))
        .groupBy("y", "place")
        .agg(
            count("*").alias("flows"),
            percentile_approx("value", quantiles, _QUANTILE_ACCURACY).alias("values"),
        )
    )
    return estimates.select("*", posexplode("values").alias("rank", "estimate")).select(
        "y",
        constant_array(FEATURE_NAMES, "string")[col("place")].alias("feature"),
        constant_array(percentiles, "int")[col("rank")].alias("pct"),
        "flows",
        "estimate",
    )
