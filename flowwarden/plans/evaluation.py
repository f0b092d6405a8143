"""Jobs that score labeled flows with a stored model bundle and evaluate its attack detection."""

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from flowwarden.functions.labels import HELD_OUT_LABELS
from flowwarden.functions.vectors import (
    cleaned_features,
    mask_non_sensor_features,
    expand_features,
)
from flowwarden.models.bundle import CANDIDATE, ModelReference, validate_bundles
from flowwarden.models.scoring import (
    score_and_classify_flows,
    score_with_classifier,
    score_with_classifiers,
    classify,
    score_with_forest,
)
from flowwarden.operators import metrics
from flowwarden.operators.verdicts import ISO_THRESHOLD, MLP_THRESHOLD, Thresholds
from flowwarden.sources.folders import Location, VersionedOutput, resolve_output_folder
from flowwarden.sources.tables import (
    DataLocation,
    read_labeled_flows,
    read_samples,
    read_table,
)

METRICS_FILE = "metrics.json"
HISTOGRAM_BINS = 100


def model_bundle_check(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Validate every stored bundle against the feature list to catch invalid exports before scoring."""
    return validate_bundles(read_table(spark, data_dir, "model_bundles")).select(
        "model_name",
        "names_ok",
        "scaler_ok",
        "network_ok",
        "has_forest",
        "forest_ok",
        "usable",
    )


def scaler_transform(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    model: ModelReference = ModelReference(),
) -> DataFrame:
    """Standardize all flows with a bundle's scaler, reproducing the exact model inputs."""
    scaler = model.load(spark, data_dir).scaler
    flows = read_labeled_flows(spark, data_dir).select("sample_id", cleaned_features())
    return expand_features(flows.select("sample_id", scaler.scaled_features()))


def classifier_scores(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    model: ModelReference = ModelReference(),
    threshold: float = MLP_THRESHOLD,
) -> DataFrame:
    """Score labeled flows with a bundle's classifier and apply the threshold."""
    scored = classify(
        read_samples(spark, data_dir), model.load(spark, data_dir), threshold
    )
    return scored.select("sample_id", "label", "y", "score", "predicted")


def forest_scores(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    model: ModelReference = ModelReference(),
    threshold: float = ISO_THRESHOLD,
) -> DataFrame:
    """Score all flows with a bundle's isolation forest and apply the threshold. Results are null without a forest."""
    score = score_with_forest(model.load(spark, data_dir), col("features"))
    flows = read_labeled_flows(spark, data_dir).select("sample_id", cleaned_features())
    return flows.select("sample_id", score.alias("iso_score")).withColumn(
        "iso_anom", col("iso_score") < threshold
    )


def _compute_score_counts(
    spark: SparkSession, data_dir: DataLocation, model: ModelReference, *keys: str
) -> DataFrame:
    return metrics.count_by_score(
        classifier_scores(spark, data_dir, model=model), *keys
    )


def write_evaluation(scored: DataFrame, target: Location, threshold: float) -> None:
    """Write the metrics JSON file and the `overall`, `per_label`, `roc_curve` and `score_histogram` tables."""
    counts = metrics.count_by_score(scored, "label")
    points = metrics.compute_operating_points(counts)
    tables = {
        "overall": metrics.compute_overall_metrics(points, threshold),
        "per_label": metrics.compute_label_accuracy(counts, threshold),
        "roc_curve": metrics.compute_roc_curve(points),
        "score_histogram": metrics.compute_score_density(points, HISTOGRAM_BINS),
    }
    target.write_tables(tables)

    overall, per_label = (
        (target / name).read(tables[name].schema) for name in ("overall", "per_label")
    )
    (target / METRICS_FILE).write_text(
        _iter_metrics_json(
            overall.first(), per_label.orderBy("label").toLocalIterator()
        )
    )


def _iter_metrics_json(overall: Row, labels: Iterator[Row]) -> Iterator[str]:
    """Yield the metrics JSON in chunks, one per label, so the number of labels is not limited by memory."""
    confusion_matrix = {cell: overall[cell] for cell in ("tn", "fp", "fn", "tp")}
    summary = {
        "TPR": overall.tpr,
        "FPR": overall.fpr,
        "ROC_AUC": overall.roc_auc,
        "confusion_matrix": confusion_matrix,
    }
    yield f'{{\n  "overall": {json.dumps(summary)},\n  "per_label": {{'
    for index, label_metrics in enumerate(map(Row.asDict, labels)):
        label = json.dumps(label_metrics.pop("label"), ensure_ascii=False)
        yield f"{',' if index else ''}\n    {label}: {json.dumps(label_metrics)}"
    yield "\n  }\n}\n"


def evaluate_classifier(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    output: str | None = None,
    model: ModelReference = ModelReference(),
    threshold: float = MLP_THRESHOLD,
) -> DataFrame:
    """Evaluate a classifier on all labeled flows, write its metrics and chart data, and return the overall metrics."""
    scored = classifier_scores(spark, data_dir, model=model)
    target = VersionedOutput(
        resolve_output_folder(spark, output, "evaluate_classifier")
    ).following()
    with target.publishing() as staging:
        write_evaluation(scored, staging, threshold)
    return (target / "overall").read()


def per_label_detection(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    model: ModelReference = ModelReference(),
    threshold: float = MLP_THRESHOLD,
) -> DataFrame:
    """Compute the classifier's accuracy per label."""
    return metrics.compute_label_accuracy(
        _compute_score_counts(spark, data_dir, model, "label"), threshold
    )


def known_vs_heldout_recall(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    model: ModelReference = ModelReference(),
    threshold: float = MLP_THRESHOLD,
    held_out: tuple[str, ...] = HELD_OUT_LABELS,
) -> DataFrame:
    """Compare recall on attack types seen in training with recall on held-out types."""
    return metrics.compute_recall_by_role(
        _compute_score_counts(spark, data_dir, model, "label"), threshold, held_out
    )


def roc_curve_points(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    model: ModelReference = ModelReference(),
) -> DataFrame:
    """Compute the classifier's exact ROC curve, without redundant points."""
    return metrics.compute_roc_curve(
        metrics.compute_operating_points(_compute_score_counts(spark, data_dir, model))
    )


def score_histogram(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    model: ModelReference = ModelReference(),
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute the score density histogram for benign and attack flows."""
    return metrics.compute_score_density(
        _compute_score_counts(spark, data_dir, model), bins
    )


def threshold_sweep(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    model: ModelReference = ModelReference(),
) -> DataFrame:
    """Compute the confusion matrix and detection rates at every threshold from 0 to 1 in steps of 0.01."""
    return metrics.sweep_thresholds(_compute_score_counts(spark, data_dir, model))


def threshold_for_alarm_budget(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    model: ModelReference = ModelReference(),
    budgets_per_10000: tuple[int, ...] = (1, 10, 100, 500),
) -> DataFrame:
    """Find the lowest threshold within each false positive budget, for use before enabling automated blocking."""
    points = metrics.compute_operating_points(
        _compute_score_counts(spark, data_dir, model)
    )
    return metrics.find_thresholds_within_budget(points, budgets_per_10000)


def per_attack_auc(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    model: ModelReference = ModelReference(),
) -> DataFrame:
    """Compute the ROC AUC of each attack type against benign traffic."""
    return metrics.compute_auc_per_attack(
        _compute_score_counts(spark, data_dir, model, "label")
    )


def _score_live_and_candidate(
    spark: SparkSession,
    data_dir: DataLocation,
    model: ModelReference,
    candidate: ModelReference,
) -> DataFrame:
    scores = score_with_classifiers(
        [model_ref.load(spark, data_dir) for model_ref in (model, candidate)],
        col("features"),
    )
    scored = read_samples(spark, data_dir).withColumn("scores", scores)
    return scored.selectExpr(
        "label", "y", "scores[0] AS live_score", "scores[1] AS candidate_score"
    )


def approx_roc_auc(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    model: ModelReference = ModelReference(),
    candidate: str = CANDIDATE,
    candidate_models: str | None = None,
) -> DataFrame:
    """Compute the ROC AUC of two classifiers in a single pass over the flows.

    Uses a histogram with one bin per rounded score, so the cost is bounded and there is no approximation error.
    """
    scored = _score_live_and_candidate(
        spark, data_dir, model, ModelReference(candidate, candidate_models)
    )
    stacked = scored.selectExpr(
        "y", "stack(2, 0L, live_score, 1L, candidate_score) AS (id, score)"
    )
    auc_by_model = (
        metrics.compute_operating_points(metrics.count_by_score(stacked, "id"), "id")
        .groupBy("id")
        .agg(
            F.sum("benign").alias("benign_flows"),
            F.sum("attacks").alias("attack_flows"),
            metrics.roc_auc(),
        )
    )
    all_models = (
        spark.range(2)
        .join(auc_by_model, "id", "left")
        .fillna(0, ["benign_flows", "attack_flows"])
    )
    model_name = when(col("id") == 0, model.bundle).otherwise(candidate)
    return all_models.select(model_name.alias("model_name"), *auc_by_model.columns[1:])


def compare_models(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    model: ModelReference = ModelReference(),
    candidate: str = CANDIDATE,
    candidate_models: str | None = None,
    threshold: float = MLP_THRESHOLD,
) -> DataFrame:
    """Compare the deployed classifier with a candidate per label on the same flows, before promoting the candidate."""
    scored = _score_live_and_candidate(
        spark, data_dir, model, ModelReference(candidate, candidate_models)
    )
    live_correct, candidate_correct = (
        (col(score_col) >= threshold) == (col("y") == 1)
        for score_col in ("live_score", "candidate_score")
    )
    return scored.groupBy("label").agg(
        count("*").alias("flows"),
        count_if(live_correct).alias("live_correct"),
        count_if(candidate_correct).alias("candidate_correct"),
        count_if(candidate_correct & ~live_correct).alias("improved"),
        count_if(live_correct & ~candidate_correct).alias("worsened"),
    )


def sensor_feature_gap(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    model: ModelReference = ModelReference(),
    threshold: float = MLP_THRESHOLD,
) -> DataFrame:
    """Measure the detections lost per label because live sensors populate only ten of the 34 features."""
    bundle = model.load(spark, data_dir)
    predictions = read_samples(spark, data_dir).select(
        "label",
        (score_with_classifier(bundle, col("features")) >= threshold).alias("with_all"),
        (score_with_classifier(bundle, mask_non_sensor_features()) >= threshold).alias(
            "with_ten"
        ),
    )
    flagged_full = col("with_all")
    flagged_sensor = col("with_ten")
    return predictions.groupBy("label").agg(
        count("*").alias("flows"),
        count_if(flagged_full).alias("flagged_full"),
        count_if(flagged_sensor).alias("flagged_sensor"),
        count_if(flagged_full & ~flagged_sensor).alias("lost"),
        count_if(flagged_sensor & ~flagged_full).alias("gained"),
    )


def fused_detection_by_label(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    model: ModelReference = ModelReference(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Compare classifier and isolation forest detections per label. A flow is anomalous if either model flags it."""
    bundle = model.load(spark, data_dir)
    classified = score_and_classify_flows(
        read_samples(spark, data_dir), bundle, thresholds, single_precision=False
    )
    classifier_flagged = col("mlp_anom")
    forest_flagged = col("iso_anom").eqNullSafe(True)
    return classified.groupBy("label").agg(
        count("*").alias("flows"),
        count_if(classifier_flagged & ~forest_flagged).alias("mlp_only"),
        count_if(forest_flagged & ~classifier_flagged).alias("iso_only"),
        count_if(classifier_flagged & forest_flagged).alias("both_flag"),
        count_if(~col("is_anomaly")).alias("neither"),
        (count_if("is_anomaly") / count("*")).alias("fused_rate"),
    )
