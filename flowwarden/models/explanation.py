"""Occlusion-based feature attribution for classifier scores: each feature in turn is set to its training mean."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from flowwarden.features import FEATURE_COUNT, FEATURE_NAMES
from flowwarden.models.bundle import ModelBundle
from flowwarden.models.network import compute_logits, sigmoid
from flowwarden.models.scoring import SCORE_DECIMALS, prepare_model_inputs
from flowwarden.session import arrow_schema, broadcast_value

_EXPLANATION_SCHEMA = (
    "event_id bigint, row_no int, feature string, effect double, score double"
)

# Number of flows per chunk. Each flow expands to 35 rows of network input.
_CHUNK_ROWS = 64


def compute_feature_effects(
    weights: np.ndarray, inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's logit, and the decrease in that logit when each scaled feature is individually set to 0.

    Each row's masked copies form a separate matrix, so other rows cannot affect its result, even through rounding.
    """
    masks = np.vstack((np.ones(FEATURE_COUNT), 1 - np.eye(FEATURE_COUNT)))
    chunks = np.array_split(inputs, len(inputs) // _CHUNK_ROWS + 1)
    logits = np.concatenate(
        [compute_logits(weights, chunk[:, None, :] * masks) for chunk in chunks]
    )
    return logits[:, 0], logits[:, :1] - logits[:, 1:]


def get_top_features(flows: DataFrame, bundle: ModelBundle, top_k: int) -> DataFrame:
    """Return the `top_k` features with the largest effects for each `event_id`, along with its score.

    Features are cast to float32 as in live scoring, and flows that overflow are dropped. Effects are ranked after
    rounding to `SCORE_DECIMALS`, with ties broken by feature order. No shuffle is required.
    """
    if not 1 <= top_k <= FEATURE_COUNT:
        raise ValueError(
            f"from 1 to {FEATURE_COUNT} features can be named, not {top_k}"
        )
    get_model = broadcast_value(flows.sparkSession, (bundle.scaler, bundle.weights))
    schema = arrow_schema(_EXPLANATION_SCHEMA)

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (scaler, weights), feature_names = get_model(), pa.array(FEATURE_NAMES)
        for batch in batches:
            matrix = batch["features"].flatten().to_numpy().reshape(-1, FEATURE_COUNT)
            valid_idx = np.flatnonzero(np.isfinite(matrix).all(axis=1))
            with np.errstate(over="ignore"):
                logits, effects = compute_feature_effects(
                    weights, prepare_model_inputs(scaler, matrix[valid_idx])
                )
                top_idx = np.argsort(-effects.round(SCORE_DECIMALS), kind="stable")[
                    :, :top_k
                ]
            columns = (
                batch["event_id"].take(valid_idx.repeat(top_k)),
                np.tile(np.arange(1, top_k + 1), len(valid_idx)),
                feature_names.take(top_idx.ravel()),
                np.take_along_axis(effects, top_idx, axis=1).ravel(),
                sigmoid(logits).round(SCORE_DECIMALS).repeat(top_k),
            )
            yield pa.record_batch(list(columns), schema)

    return flows.select("event_id", col("features").cast("array<float>")).mapInArrow(
        explain, _EXPLANATION_SCHEMA
    )
