"""Derive anomaly flags and verdicts from model scores."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, when

MLP_THRESHOLD = 0.5
ISO_THRESHOLD = -0.1

VERDICT_COLUMNS = (
    "mlp_score",
    "mlp_anom",
    "iso_score",
    "iso_anom",
    "is_anomaly",
    "verdict",
)


@dataclass(frozen=True)
class Thresholds:
    """The classifier flags scores >= `mlp_threshold`; the isolation forest flags scores < `iso_threshold`."""

    mlp_threshold: float = MLP_THRESHOLD
    iso_threshold: float = ISO_THRESHOLD


def get_verdict_label(is_anomaly: Column) -> Column:
    """Map the anomaly flag to `anomaly` or `normal`."""
    return when(is_anomaly, "anomaly").otherwise("normal")


def _build_verdict_columns(thresholds: Thresholds) -> dict[str, Column]:
    mlp_anom = (
        (col("mlp_score") >= thresholds.mlp_threshold) & ~isnan("mlp_score")
    ).eqNullSafe(True)
    iso_anom = col("iso_score") < thresholds.iso_threshold
    is_anomaly = mlp_anom | iso_anom.eqNullSafe(True)
    return {
        "mlp_anom": mlp_anom,
        "iso_anom": iso_anom,
        "is_anomaly": is_anomaly,
        "verdict": get_verdict_label(is_anomaly),
    }


def with_verdict(scored: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add the flags and verdict. A row is anomalous if either model flags it; `iso_anom` is null without a forest."""
    return scored.withColumns(_build_verdict_columns(thresholds))


def find_inconsistent_verdicts(events: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Return events whose stored flags or verdict differ from those recomputed from their scores."""
    expected = _build_verdict_columns(thresholds)
    prefixes = {
        "mlp_anom": "mlp",
        "iso_anom": "iso",
        "is_anomaly": "anomaly",
        "verdict": "verdict",
    }
    audit = events.select(
        "id",
        "sensor_name",
        expected["is_anomaly"].alias("expected_anomaly"),
        *(
            (~expected[column].eqNullSafe(col(column))).alias(f"{prefix}_differs")
            for column, prefix in prefixes.items()
        ),
    )
    return audit.where(" OR ".join(f"{prefix}_differs" for prefix in prefixes.values()))
