"""An independent baseline for validating training: Spark ML's multilayer perceptron, fitted on the same rows.

It has the same layers, but uses sigmoid activations and L-BFGS on exact gradients, and shares no code with the trainer.
Bundles require ReLU activations, so the baseline is used only for comparison and is never deployed.
"""

from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from flowwarden.features import FEATURE_COUNT
from flowwarden.models.bundle import ModelBundle
from flowwarden.models.network import PARAMETER_SHAPES
from flowwarden.models.scoring import SCORE_DECIMALS, score_with_classifier
from flowwarden.models.training import TrainingSettings
from flowwarden.operators.metrics import (
    compute_operating_points,
    roc_auc,
    count_by_score,
)
from flowwarden.operators.splits import SplitSettings
from flowwarden.session import materialize, ensure_min_partitions

_LAYER_SIZES = [FEATURE_COUNT, *PARAMETER_SHAPES["b1"], *PARAMETER_SHAPES["b2"], 2]


def compare_with_baseline(
    samples: DataFrame,
    bundle: ModelBundle,
    split: SplitSettings,
    training: TrainingSettings,
) -> dict[str, dict[str, float | None]]:
    """Return the test-set ROC AUC of a trained bundle (`adam`) and of the baseline (`lbfgs`).

    AUC is reported for `known_attacks` (seen in training) and for `all_attacks`. L-BFGS gets one iteration per pass.
    """
    inputs = samples.withColumn(
        "inputs", array_to_vector(bundle.scaler.scaled_features())
    )
    perceptron = MultilayerPerceptronClassifier(
        featuresCol="inputs",
        labelCol="y",
        layers=_LAYER_SIZES,
        solver="l-bfgs",
        maxIter=training.passes,
        seed=training.seed,
    )
    train_samples = ensure_min_partitions(
        inputs.where("split = 'train'"), "sample_id"
    ).select("inputs", "y")
    model = perceptron.fit(materialize(train_samples))
    scores = {
        "adam": score_with_classifier(bundle, col("features")),
        "lbfgs": F.round(vector_to_array("probability")[1], SCORE_DECIMALS),
    }
    predictions = model.transform(inputs.where("split = 'test'")).withColumns(scores)
    groups = array(
        lit("all_attacks"), when(~col("label").isin(*split.held_out), "known_attacks")
    )
    scored = predictions.withColumn("tested_on", explode(array_compact(groups)))
    scored = scored.unpivot(["tested_on", "y"], list(scores), "trainer", "score")
    keys, report = ("tested_on", "trainer"), {}
    operating_points = compute_operating_points(count_by_score(scored, *keys), *keys)
    for group, trainer, auc in operating_points.groupBy(*keys).agg(roc_auc()).collect():
        report.setdefault(group, {})[trainer] = auc
    return report
