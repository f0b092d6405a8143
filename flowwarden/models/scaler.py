"""Standard scaler based on each feature's mean and population standard deviation."""

from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, posexplode_outer, stddev_pop

from flowwarden.features import FEATURE_COUNT, FEATURE_NAMES
from flowwarden.functions.common import constant_array

SCALER_FILE = "scaler_params.json"

# Values more than this many standard deviations from the training mean are outliers.
OUTLIER_DEVIATIONS = 3

# Features with magnitudes above this limit are scaled down by `_LARGE_UNIT` to avoid overflow when squared.
_LARGEST_PLAIN_VALUE = 2.0**400
_LARGE_UNIT = 2.0**600


@dataclass(frozen=True)
class Scaler:
    """Standardizes features as `(value - mean) / scale`."""

    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def of(cls, mean: Any, scale: Any) -> "Scaler":
        """Build a scaler from stored parameters, replacing any scale of 0 with 1."""
        mean = np.asarray(mean, float)
        scale = np.asarray(scale, float)
        if not (
            mean.shape == scale.shape == (FEATURE_COUNT,)
            and np.isfinite([mean, scale]).all()
        ):
            raise ValueError(f"a scaler needs {FEATURE_COUNT} finite means and scales")
        return cls(mean, np.where(scale == 0, 1.0, scale))

    @classmethod
    def from_document(cls, document: Any) -> "Scaler":
        """Deserialize a scaler from a dict. Raises `ValueError` if it was fitted on different features."""
        if not isinstance(document, dict) or document.get("feature_names") != list(
            FEATURE_NAMES
        ):
            raise ValueError(
                f"the scaler does not list the {FEATURE_COUNT} features in order"
            )
        return cls.of(document.get("mean_"), document.get("scale_"))

    def to_document(self) -> dict[str, list]:
        """Serialize the scaler to a JSON-compatible dict."""
        return {
            "feature_names": list(FEATURE_NAMES),
            "mean_": self.mean.tolist(),
            "scale_": self.scale.tolist(),
        }

    def transform(self, features: np.ndarray) -> np.ndarray:
        """Standardize a matrix with one row per flow."""
        return (features - self.mean) / self.scale

    def standardized(self, value: Column, feature_idx: Column) -> Column:
        """Standardize a value of the feature at the 0-based `feature_idx`."""
        mean, scale = (
            constant_array(param.tolist(), "double")[feature_idx]
            for param in (self.mean, self.scale)
        )
        return (value - mean) / scale

    def scaled_features(self) -> Column:
        """Return the standardized `features` column."""
        return F.transform("features", self.standardized).alias("features")


@dataclass(frozen=True)
class GroupMoments:
    """Per-feature statistics for a small number of groups, as arrays of shape (groups, features)."""

    rows: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray
    least: np.ndarray
    greatest: np.ndarray

    @classmethod
    def measure(
        cls, samples: DataFrame, group_col: Column, num_groups: int
    ) -> "GroupMoments":
        """Aggregate `features` in one pass. `group_col` holds group ids from 0 to `num_groups - 1`."""
        exploded = samples.select(
            group_col.alias("group"),
            posexplode_outer("features").alias("place", "value"),
        )
        moments = [
            agg_fn(col("value") / scale) * scale
            for scale in (1.0, _LARGE_UNIT)
            for agg_fn in (avg, stddev_pop)
        ]
        stats_df = exploded.groupBy("group", "place").agg(
            F.count("value"), F.min("value"), F.max("value"), *moments
        )
        stats = np.zeros((5, num_groups, FEATURE_COUNT))
        for (
            group_id,
            feature_idx,
            count,
            min_value,
            max_value,
            *estimates,
        ) in stats_df.collect():
            mean, stddev = (
                estimates[:2]
                if max(-min_value, max_value) <= _LARGEST_PLAIN_VALUE
                else estimates[2:]
            )
            stats[:, group_id, feature_idx] = count, mean, stddev, min_value, max_value
        return cls(*stats)

    def scaler(self, exclude_group: int | None = None) -> tuple[Scaler, int]:
        """Return the pooled scaler and row count, optionally excluding one group. Constant features get scale 1."""
        included = (self.rows[:, 0] > 0) & (np.arange(len(self.rows)) != exclude_group)
        if not included.any():
            return Scaler(np.zeros(FEATURE_COUNT), np.ones(FEATURE_COUNT)), 0
        weights = self.rows[included] / self.rows[included].sum(axis=0)
        mean = (weights * self.mean[included]).sum(axis=0)
        stddev = np.hypot.reduce(
            np.sqrt(weights)
            * np.hypot(self.deviation[included], self.mean[included] - mean)
        )
        is_constant = self.least[included].min(axis=0) == self.greatest[included].max(
            axis=0
        )
        return Scaler.of(mean, np.where(is_constant, 1.0, stddev)), int(
            self.rows[included, 0].sum()
        )


def fit_scaler(samples: DataFrame) -> tuple[Scaler, int]:
    """Fit a scaler on `features` and return it with the row count.

    Uses the population standard deviation, whereas Spark ML's scaler uses the sample standard deviation.
    """
    return GroupMoments.measure(samples, lit(0), 1).scaler()


def compute_feature_drift(events: DataFrame, scaler: Scaler) -> DataFrame:
    """Compute the fraction of zeros and the drift from the scaler's training data, per sensor and feature."""
    feature_idx = col("place")
    value = col("value")
    stats_df = (
        events.select(
            "sensor_name", posexplode_outer("features").alias("place", "value")
        )
        .groupBy("sensor_name", "place")
        .agg(
            F.count("*").alias("events"),
            (count_if(value == 0) / F.count("*")).alias("zero_share"),
            avg(value).alias("mean"),
            count_if(
                F.abs(scaler.standardized(value, feature_idx)) > OUTLIER_DEVIATIONS
            ).alias("outliers"),
        )
    )
    return stats_df.select(
        "sensor_name",
        constant_array(FEATURE_NAMES, "string")[feature_idx].alias("feature"),
        *("events", "zero_share", "mean"),
        scaler.standardized(col("mean"), feature_idx).alias("mean_shift"),
        "outliers",
    )
