"""Detection metrics for scored flows with `label`, `y` and a `score` rounded to six decimal places.

All metrics derive from `count_by_score`, which is aggregated map-side and has at most 1,000,001 rows per
label, so even the exact ROC curve and AUC never sort the flows. Scores are stored as integer `millionths`,
which makes comparisons with decimal boundaries exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    bround,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    rint,
    struct,
    try_divide,
    when,
)

from flowwarden.functions.common import constant_array, ratio_or_zero
from flowwarden.functions.labels import training_role
from flowwarden.operators.ordering import with_running_aggregates
from flowwarden.session import materialize

_MILLION = 1_000_000


def count_by_score(scored_flows: DataFrame, *keys: str) -> DataFrame:
    """Count `benign` flows and `attacks` by `keys` and score. Materialized because scoring is expensive."""
    millionths = rint(col("score") * _MILLION).cast("bigint").alias("millionths")
    benign, attacks = (count_if(col("y") == y) for y in (0, 1))
    return materialize(
        scored_flows.groupBy(*keys, millionths).agg(
            benign.alias("benign"), attacks.alias("attacks")
        )
    )


def _score() -> Column:
    return col("millionths") / _MILLION


def _sum_or_zero(column: Column | str, condition: Column | None = None) -> Column:
    values = col(column) if isinstance(column, str) else column
    return coalesce(
        F.sum(values if condition is None else when(condition, values)), lit(0)
    )


def _build_confusion_columns(is_flagged: Column) -> list[Column]:
    return [
        _sum_or_zero("benign", ~is_flagged).alias("tn"),
        _sum_or_zero("benign", is_flagged).alias("fp"),
        _sum_or_zero("attacks", ~is_flagged).alias("fn"),
        _sum_or_zero("attacks", is_flagged).alias("tp"),
    ]


def _rate(count_col: str, complement_col: str) -> Column:
    return ratio_or_zero(col(count_col), col(count_col) + col(complement_col))


def compute_operating_points(counts: DataFrame, *keys: str) -> DataFrame:
    """Count the benign flows (`fp`) and attacks (`tp`) at or above each score, grouped by `keys`."""
    totals = counts.groupBy(*keys, "millionths").agg(
        *(F.sum(name).alias(name) for name in ("benign", "attacks"))
    )
    return materialize(
        with_running_aggregates(
            totals,
            keys,
            [desc("millionths")],
            fp=(F.sum, col("benign")),
            tp=(F.sum, col("attacks")),
        )
    )


def roc_auc() -> Column:
    """Aggregate operating points into the exact ROC AUC, or null if a class is absent. Ties get half weight."""
    concordant_pairs = F.sum(col("benign") * (col("tp") - col("attacks") / 2))
    return try_divide(
        concordant_pairs, F.sum("benign").cast("double") * F.sum("attacks")
    ).alias("roc_auc")


def compute_overall_metrics(points: DataFrame, threshold: float) -> DataFrame:
    """Return one row with the confusion matrix, true and false positive rates, and ROC AUC."""
    confusion_matrix = points.agg(
        roc_auc(), *_build_confusion_columns(_score() >= threshold)
    )
    return confusion_matrix.select(
        expr("tn + fp + fn + tp AS samples"),
        *("tn", "fp", "fn", "tp"),
        _rate("tp", "fn").alias("tpr"),
        _rate("fp", "tn").alias("fpr"),
        "roc_auc",
    )


def compute_label_accuracy(counts: DataFrame, threshold: float) -> DataFrame:
    """Return the flow count, correct count and accuracy per label, rounded half-even to four decimal places."""
    correct_count = when(_score() >= threshold, col("attacks")).otherwise(col("benign"))
    totals = counts.groupBy("label").agg(
        expr("sum(benign + attacks) AS total_samples"),
        F.sum(correct_count).alias("correct_detected"),
    )
    accuracy = col("correct_detected").cast("decimal(18, 0)") / col(
        "total_samples"
    ).cast("decimal(18, 0)")
    return totals.withColumn("accuracy", bround(accuracy, 4).cast("double"))


def compute_recall_by_role(
    counts: DataFrame, threshold: float, held_out_labels: Sequence[str]
) -> DataFrame:
    """Return overall recall, macro recall and the lowest-recall label for known and held-out attacks."""
    label_metrics = compute_label_accuracy(counts.where("attacks > 0"), threshold)
    recall = col("correct_detected") / col("total_samples")
    return label_metrics.groupBy(
        training_role(col("label"), held_out_labels).alias("role")
    ).agg(
        count("*").alias("label_count"),
        F.sum("total_samples").alias("flows"),
        F.sum("correct_detected").alias("detected"),
        (F.sum("correct_detected") / F.sum("total_samples")).alias("recall"),
        avg(recall).alias("macro_recall"),
        F.min(struct(recall, "label"))["label"].alias("worst_label"),
    )


def _get_class_counts(points: DataFrame) -> tuple[int, int]:
    return tuple(points.agg(_sum_or_zero("benign"), _sum_or_zero("attacks")).first())


def compute_roc_curve(points: DataFrame) -> DataFrame:
    """Return the ROC curve, dropping intermediate points whose incoming and outgoing steps are equal."""
    benign_count, attack_count = _get_class_counts(points)
    join_keys = ["benign", "attacks", "flagged"]
    outgoing_steps = points.selectExpr(
        "benign", "attacks", "fp + tp - benign - attacks AS flagged"
    )
    intermediate_steps = outgoing_steps.where("flagged <> benign + attacks")
    vertices = points.withColumn("flagged", expr("fp + tp")).join(
        intermediate_steps, join_keys, "left_anti"
    )
    origin = points.sparkSession.range(1).selectExpr(
        "double(NULL) AS threshold", "0L AS fp", "0L AS tp"
    )
    return origin.union(vertices.select(_score(), "fp", "tp")).withColumns(
        {
            "fpr": try_divide("fp", lit(benign_count)),
            "tpr": try_divide("tp", lit(attack_count)),
        }
    )


def find_thresholds_within_budget(
    points: DataFrame, budgets_per_10000: Sequence[int]
) -> DataFrame:
    """Return the lowest observed score that meets each false positive budget, with its detection metrics."""
    benign_count, attack_count = _get_class_counts(points)
    origin = points.sparkSession.range(1).selectExpr(
        "bigint(NULL) AS millionths", "0L AS fp", "0L AS tp"
    )
    budget = explode(constant_array(budgets_per_10000, "int")).alias("budget_per_10000")
    return (
        origin.union(points.select("millionths", "fp", "tp"))
        .select("*", budget)
        .where(
            col("fp") * 10_000 <= col("budget_per_10000").cast("bigint") * benign_count
        )
        .groupBy("budget_per_10000")
        .agg(
            F.min(_score()).alias("threshold"),
            F.max("fp").alias("fp"),
            F.max("tp").alias("tp"),
        )
        .withColumn("tpr", ratio_or_zero(col("tp"), lit(attack_count)))
    )


def compute_auc_per_attack(counts: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of each attack label against all benign flows."""
    points = compute_operating_points(counts)
    benign_count, _ = _get_class_counts(points)
    benign_below = points.select(
        "millionths", (benign_count - col("fp") + col("benign") / 2).alias("outscored")
    )
    concordant_pairs = F.sum(col("attacks") * col("outscored"))
    return (
        counts.where("attacks > 0")
        .join(benign_below, "millionths")
        .groupBy("label")
        .agg(
            F.sum("attacks").alias("flows"),
            lit(benign_count).cast("bigint").alias("benign_flows"),
            try_divide(concordant_pairs, F.sum("attacks") * float(benign_count)).alias(
                "roc_auc"
            ),
        )
    )


def sweep_thresholds(counts: DataFrame) -> DataFrame:
    """Compute the confusion matrix and rates at each threshold from 0 to 100 percent."""
    empty_input_fallback = counts.sparkSession.range(1).selectExpr(
        "0L AS millionths", "0L AS benign", "0L AS attacks"
    )
    counts_by_percent = (
        empty_input_fallback.union(counts.select("millionths", "benign", "attacks"))
        .groupBy(expr("millionths DIV 10000").alias("percent"))
        .agg(F.sum("benign").alias("benign"), F.sum("attacks").alias("attacks"))
    )
    return (
        counts_by_percent.withColumn("threshold_pct", expr("explode(sequence(0, 100))"))
        .groupBy("threshold_pct")
        .agg(*_build_confusion_columns(col("percent") >= col("threshold_pct")))
        .withColumns(
            {
                "tpr": _rate("tp", "fn"),
                "fpr": _rate("fp", "tn"),
                "ppv": _rate("tp", "fp"),
            }
        )
    )


def compute_score_density(counts: DataFrame, bins: int) -> DataFrame:
    """Compute a unit-area histogram over each class's own score range. A zero-width range is widened to 1."""
    by_class = counts.selectExpr(
        "millionths", "stack(2, 0, benign, 1, attacks) AS (y, flows)"
    ).where("flows > 0")
    padding_sql = f"if(min(millionths) = max(millionths), {_MILLION // 2}, 0)"
    ranges = by_class.groupBy("y").agg(
        expr(f"min(millionths) - {padding_sql} AS low"),
        expr(f"max(millionths) - min(millionths) + 2 * {padding_sql} AS extent"),
        F.sum("flows").alias("class_flows"),
    )
    # Safe to broadcast: `ranges` has one row per class, so at most two rows.
    binned = by_class.join(broadcast(ranges), "y").selectExpr(
        *ranges.columns,
        f"int(least((millionths - low) * {bins} DIV extent + 1, {bins})) AS bin_no",
        "flows",
    )
    all_bins = ranges.selectExpr(
        "*", f"explode(sequence(1, {bins})) AS bin_no", "0L AS flows"
    )
    histogram = (
        binned.union(all_bins)
        .groupBy(*ranges.columns, "bin_no")
        .agg(F.sum("flows").alias("flows"))
    )
    return histogram.selectExpr(
        "y",
        "bin_no",
        f"(low * {bins} + extent * (bin_no - 1)) / {bins * _MILLION} AS bin_low",
        f"(low * {bins} + extent * bin_no) / {bins * _MILLION} AS bin_high",
        "flows",
        f"flows / (class_flows * (extent / {bins * _MILLION})) AS density",
    )
