"""Score flows with a model bundle. Matrix multiplication runs in NumPy on Arrow batches, with no shuffle."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, get, lit, struct

from flowwarden.features import FEATURE_COUNT
from flowwarden.functions.vectors import with_stored_features
from flowwarden.models.bundle import ModelBundle
from flowwarden.models.forest import Forest
from flowwarden.models.network import predict
from flowwarden.models.scaler import Scaler
from flowwarden.operators.verdicts import VERDICT_COLUMNS, Thresholds, with_verdict
from flowwarden.session import broadcast_value

SCORE_DECIMALS = 6

# Rows scored per chunk, sized so that intermediate results fit in the CPU cache.
_CHUNK_ROWS = 256

# Clipping bound that prevents overflow in the network, so extreme values score 0 or 1 instead of NaN.
_MAX_INPUT_VALUE = 1e290

# A scaler paired with a function that scores the scaled rows.
Model = tuple[Scaler, Callable[[np.ndarray], np.ndarray]]


def prepare_model_inputs(scaler: Scaler, features: np.ndarray) -> np.ndarray:
    """Scale and clip a feature matrix for use as model input."""
    return scaler.transform(features).clip(-_MAX_INPUT_VALUE, _MAX_INPUT_VALUE)


def _score_batch(vectors: pa.Array, models: Sequence[Model]) -> pa.Array:
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, FEATURE_COUNT)
    scores = np.empty((len(matrix), len(models)))
    with np.errstate(over="ignore", invalid="ignore"):
        for start in range(0, len(matrix), _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            for model_index, (scaler, score_fn) in enumerate(models):
                scores[chunk, model_index] = score_fn(
                    prepare_model_inputs(scaler, matrix[chunk])
                )
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * len(models)
    null_mask = pa.array(~np.isfinite(matrix).all(axis=1))
    return pa.ListArray.from_arrays(
        offsets, scores.round(SCORE_DECIMALS).ravel(), mask=null_mask
    )


def _scores(features: Column, models: Sequence[Model]) -> Column:
    """Return an array of rounded scores, one per model, or null if any feature is non-finite.

    The models are broadcast. Each comes from a single bundle row, so their size is independent of the flow count.
    """
    get_models = broadcast_value(SparkSession.active(), models)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(partial(_score_batch, models=get_models()), batches)

    return arrow_udf(score, "array<double>")(features)


def _build_classifier_model(bundle: ModelBundle) -> Model:
    return bundle.scaler, partial(predict, bundle.weights)


def _build_forest_model(bundle: ModelBundle) -> Model:
    return bundle.scaler, Forest.from_nodes(bundle.forest).score


def score_with_classifiers(bundles: Sequence[ModelBundle], features: Column) -> Column:
    """Return an array of classifier scores, one per bundle. The features are sent to Python only once."""
    return _scores(features, [_build_classifier_model(bundle) for bundle in bundles])


def score_with_classifier(bundle: ModelBundle, features: Column) -> Column:
    """Score unscaled features with the classifier, from 0 (benign) to 1 (attack)."""
    return score_with_classifiers([bundle], features)[0]


def score_with_forest(bundle: ModelBundle, features: Column) -> Column:
    """Score unscaled features with the isolation forest (lower is more anomalous); null if the bundle has no forest."""
    return (
        _scores(features, [_build_forest_model(bundle)])[0]
        if bundle.forest
        else lit(None).cast("double")
    )


def classify(samples: DataFrame, bundle: ModelBundle, threshold: float) -> DataFrame:
    """Add the classifier `score` for `features`, and `predicted`: 1 if the score is at least `threshold`, else 0."""
    scored = samples.withColumn("score", score_with_classifier(bundle, col("features")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def score_and_classify_flows(
    flows: DataFrame,
    bundle: ModelBundle,
    thresholds: Thresholds,
    single_precision: bool,
) -> DataFrame:
    """Add the classifier and forest scores for `features`, their flags and the verdict.

    The live path first casts features to 32-bit floats (`single_precision`). A flow that overflows
    in this cast cannot be scored and gets a null `mlp_score`.
    """
    features = (
        col("features").cast("array<float>") if single_precision else col("features")
    )
    models = (
        [_build_classifier_model(bundle), _build_forest_model(bundle)]
        if bundle.forest
        else [_build_classifier_model(bundle)]
    )
    scored = flows.withColumn("scores", _scores(features, models))
    scored = scored.withColumns(
        {"mlp_score": get("scores", 0), "iso_score": get("scores", 1)}
    )
    return with_verdict(scored.drop("scores"), thresholds)


def rescore_events(
    events: DataFrame, bundle: ModelBundle, thresholds: Thresholds
) -> DataFrame:
    """Recompute scores and verdicts where possible, adding a `rescored` flag and the previous verdict as `was_anomaly`."""
    with_previous = with_stored_features(events).withColumn(
        "old", struct(*VERDICT_COLUMNS)
    )
    rescored = score_and_classify_flows(
        with_previous, bundle, thresholds, single_precision=True
    )
    return rescored.selectExpr(
        *(
            (
                f"if(mlp_score IS NULL, old.{column}, {column}) AS {column}"
                if column in VERDICT_COLUMNS
                else column
            )
            for column in events.columns
        ),
        "mlp_score IS NOT NULL AS rescored",
        "old.is_anomaly AS was_anomaly",
    )
