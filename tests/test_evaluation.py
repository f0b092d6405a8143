"""Model bundle validation, batch scoring and detection metrics."""

import json
from collections import Counter
from fractions import Fraction
from functools import cache
from statistics import fmean

import pytest

from flowwarden.features import FEATURE_COLUMNS
from flowwarden.models.bundle import BUNDLE_CHECKS, ModelReference
from flowwarden.models.forest import Forest
from flowwarden.operators import metrics
from flowwarden.plans import evaluation
from flowwarden.session import create_local_dataframe
from tests.support import brute_force, made_up
from tests.support.brute_force import Model, group_by, pairwise_auc
from tests.support.tables import assert_rows_equal, write_table

scored_samples = cache(brute_force.scored_samples)


def confusion_metrics(rows: list[dict], threshold: float) -> dict:
    confusion_matrix = Counter((row["y"], row["score"] >= threshold) for row in rows)
    tn, fp, fn, tp = (
        confusion_matrix[y, flagged] for y in (0, 1) for flagged in (False, True)
    )
    rates = {
        "tpr": tp / (tp + fn or 1),
        "fpr": fp / (fp + tn or 1),
        "ppv": tp / (tp + fp or 1),
    }
    return {"tn": tn, "fp": fp, "fn": fn, "tp": tp, **rates}


def operating_points(rows: list[dict]) -> list[dict]:
    points = []
    cumulative = Counter()
    class_counts = Counter(row["y"] for row in rows)
    for score, tied_rows in sorted(group_by(rows, "score").items(), reverse=True):
        increment = Counter(row["y"] for row in tied_rows)
        cumulative += increment
        rates = {
            "fpr": cumulative[0] / class_counts[0],
            "tpr": cumulative[1] / class_counts[1],
        }
        points.append(
            {
                "threshold": score,
                "fp": cumulative[0],
                "tp": cumulative[1],
                "rise": increment,
                **rates,
            }
        )
    return points


def per_label(rows: list[dict]) -> list[dict]:
    results = []
    for label, group in group_by(rows, "label").items():
        correct = sum(row["predicted"] == row["y"] for row in group)
        accuracy = float(round(Fraction(correct, len(group)), 4))
        results.append(
            {
                "label": label,
                "total_samples": len(group),
                "correct_detected": correct,
                "accuracy": accuracy,
            }
        )
    return results


def counts_per_label(rows: list[dict], **predicates) -> list[dict]:
    return [
        {
            "label": label,
            "flows": len(group),
            **{
                name: sum(map(predicate, group))
                for name, predicate in predicates.items()
            },
        }
        for label, group in group_by(rows, "label").items()
    ]


def test_bundle_checks(spark, tmp_path):
    valid_bundle = made_up.bundle("good", 1, trees=2)
    root = valid_bundle["forest"][-1]
    other_nodes = valid_bundle["forest"][:-1]
    cases = [
        ("names_ok", {"feature_names": [None, *valid_bundle["feature_names"][1:]]}),
        ("names_ok", {"feature_names": valid_bundle["feature_names"][:33]}),
        ("scaler_ok", {"scaler_mean": [None] * 34}),
        ("scaler_ok", {"scaler_scale": [1.0] * 35}),
        ("network_ok", {"w1": [None, *valid_bundle["w1"][1:]]}),
        ("network_ok", {"w2": [weights[1:] for weights in valid_bundle["w2"]]}),
        ("network_ok", {"b3": made_up.NAN}),
        ("forest_ok", {"forest": other_nodes}),
        ("forest_ok", {"forest": [*other_nodes, root, other_nodes[0]]}),
        *(
            ("forest_ok", {"forest": [*other_nodes, root | overrides]})
            for overrides in ({"feature": 35}, {"threshold": None})
        ),
        *(
            ("forest_ok", {"forest": [*other_nodes, root | overrides]})
            for overrides in ({"left_node": None}, {"right_node": 99})
        ),
        (None, {"forest": []}),
        (None, {"forest": None}),
        (None, {}),
    ]
    bundles = [
        valid_bundle | overrides | {"model_name": str(index)}
        for index, (_, overrides) in enumerate(cases)
    ]
    write_table(tmp_path, "model_bundles", bundles)
    expected = [
        row
        | {check: check != failed_check for check in BUNDLE_CHECKS}
        | {"has_forest": bool(row["forest"]), "usable": not failed_check}
        for row, (failed_check, _) in zip(bundles, cases)
    ]
    assert_rows_equal(evaluation.model_bundle_check(spark, tmp_path), expected)


@pytest.mark.parametrize(
    "name, message", [("swapped", "names_ok"), ("absent", "found 0")]
)
def test_scoring_rejects_invalid_or_missing_bundle(spark, made_up_data, name, message):
    with pytest.raises(ValueError, match=message):
        evaluation.classifier_scores(spark, made_up_data, model=ModelReference(name))


def test_scaled_inputs(spark, data):
    model = Model.named(data)
    expected = [
        row | dict(zip(FEATURE_COLUMNS, model.scaled(row)))
        for row in brute_force.cleaned_flows(data)
    ]
    assert_rows_equal(evaluation.scaler_transform(spark, data), expected)


def test_classifier_scores(spark, data):
    assert_rows_equal(evaluation.classifier_scores(spark, data), scored_samples(data))


def test_extreme_feature_values_score_0_or_1(spark, tmp_path):
    flows = [
        {
            "sample_id": sign,
            "label": "x",
            **dict.fromkeys(FEATURE_COLUMNS, sign * 1.7e308),
        }
        for sign in (1, -1)
    ]
    write_table(tmp_path, "labeled_flows", flows)
    write_table(tmp_path, "model_bundles", [made_up.bundle("live", 1)])
    assert {
        row.score for row in evaluation.classifier_scores(spark, tmp_path).collect()
    } <= {0.0, 1.0}


@pytest.mark.parametrize("name", ["live", "candidate"])
def test_forest_scores(spark, data, name):
    model = Model.named(data, name)
    expected = [row | model.verdict(row) for row in brute_force.cleaned_flows(data)]
    assert_rows_equal(
        evaluation.forest_scores(spark, data, model=ModelReference(name)), expected
    )


def test_classifier_evaluation_and_metrics_json(spark, data, tmp_path):
    rows = scored_samples(data)
    overall = confusion_metrics(rows, 0.5) | {
        "samples": len(rows),
        "roc_auc": pairwise_auc(rows),
    }
    assert_rows_equal(
        evaluation.evaluate_classifier(spark, data, output=tmp_path), [overall]
    )

    report = json.loads((tmp_path / "version=1" / "metrics.json").read_text())
    assert report["overall"].pop("confusion_matrix") == {
        cell: overall[cell] for cell in ("tn", "fp", "fn", "tp")
    }
    assert report["overall"] == pytest.approx(
        {name.upper(): overall[name] for name in ("tpr", "fpr", "roc_auc")}
    )
    assert_rows_equal(
        [{"label": label, **entry} for label, entry in report["per_label"].items()],
        per_label(rows),
    )
    assert spark.read.parquet(f"{tmp_path}/version=1/score_histogram").count() == 200


def test_detection_per_label(spark, data):
    assert_rows_equal(
        evaluation.per_label_detection(spark, data), per_label(scored_samples(data))
    )


def test_accuracy_rounds_half_to_even(spark):
    rows = [
        ("a", 900_000, 0, 1),
        ("a", 0, 0, 31),
        ("b", 900_000, 0, 3),
        ("b", 0, 0, 29),
    ]
    counts_df = create_local_dataframe(
        spark, rows, "label string, millionths bigint, benign bigint, attacks bigint"
    )
    assert {
        row.label: row.accuracy
        for row in metrics.compute_label_accuracy(counts_df, 0.5).collect()
    } == {"a": 0.0312, "b": 0.0938}


def test_known_vs_held_out_recall(spark, data):
    label_metrics = per_label([row for row in scored_samples(data) if row["y"]])
    expected = []
    for role, group in group_by(
        label_metrics,
        lambda row: (
            "held_out" if row["label"] in brute_force.HELD_OUT_LABELS else "known"
        ),
    ).items():
        flows, detected = (
            sum(row[name] for row in group)
            for name in ("total_samples", "correct_detected")
        )
        recalls = {
            row["label"]: row["correct_detected"] / row["total_samples"]
            for row in group
        }
        totals = {
            "role": role,
            "label_count": len(group),
            "flows": flows,
            "detected": detected,
            "recall": detected / flows,
        }
        expected.append(
            totals
            | {
                "macro_recall": fmean(recalls.values()),
                "worst_label": min(sorted(recalls), key=recalls.get),
            }
        )
    assert_rows_equal(evaluation.known_vs_heldout_recall(spark, data), expected)


def test_roc_curve(spark, data):
    points = operating_points(scored_samples(data))
    interior_points = [
        point
        for point, next_point in zip(points[1:], points[2:])
        if point["rise"] != next_point["rise"]
    ]
    origin = {"threshold": None, "fp": 0, "tp": 0, "fpr": 0, "tpr": 0}
    assert_rows_equal(
        evaluation.roc_curve_points(spark, data),
        [origin, points[0], *interior_points, points[-1]],
    )


def test_histogram(spark, data):
    expected = []
    for y, rows in group_by(scored_samples(data), "y").items():
        scores = [Fraction(str(row["score"])) for row in rows]
        min_score, width = min(scores), (max(scores) - min(scores)) / 100
        bin_counts = Counter(min((score - min_score) // width, 99) for score in scores)
        for index in range(100):
            edges = {
                "bin_low": float(min_score + index * width),
                "bin_high": float(min_score + (index + 1) * width),
            }
            density = float(bin_counts[index] / (len(scores) * width))
            expected.append(
                {
                    "y": y,
                    "bin_no": index + 1,
                    "flows": bin_counts[index],
                    "density": density,
                    **edges,
                }
            )
    assert_rows_equal(evaluation.score_histogram(spark, data), expected)


def test_metrics_for_single_class_with_constant_score(spark):
    scored_df = create_local_dataframe(
        spark, [("BENIGN", 0, 0.25)] * 3, "label string, y int, score double"
    )
    points_df = metrics.compute_operating_points(metrics.count_by_score(scored_df))
    assert tuple(metrics.compute_overall_metrics(points_df, 0.5).first()) == (
        3,
        3,
        0,
        0,
        0,
        0.0,
        0.0,
        None,
    )
    assert set(map(tuple, metrics.compute_roc_curve(points_df).collect())) == {
        (None, 0, 0, 0.0, None),
        (0.25, 3, 0, 1.0, None),
    }
    assert tuple(metrics.find_thresholds_within_budget(points_df, [500]).first()) == (
        500,
        None,
        0,
        0,
        0.0,
    )
    assert tuple(
        metrics.compute_score_density(points_df, 100).where("flows > 0").first()
    ) == pytest.approx((0, 51, 0.25, 0.26, 3, 100))


def test_threshold_sweep(spark, data):
    expected = [
        {"threshold_pct": percent}
        | confusion_metrics(scored_samples(data), percent / 100)
        for percent in range(101)
    ]
    assert_rows_equal(evaluation.threshold_sweep(spark, data), expected)


def test_alarm_budgets(spark, data):
    points = operating_points(scored_samples(data))
    points.insert(0, {"threshold": None, "fp": 0, "tp": 0, "tpr": 0})
    expected = [
        {"budget_per_10000": budget}
        | [
            point
            for point in points
            if point["fp"] * 10_000 <= budget * points[-1]["fp"]
        ][-1]
        for budget in (1, 10, 100, 500)
    ]
    assert_rows_equal(evaluation.threshold_for_alarm_budget(spark, data), expected)


def test_auc_per_attack(spark, data):
    rows_by_label = group_by(scored_samples(data), "label")
    benign = rows_by_label.pop("BENIGN")
    expected = [
        {
            "label": label,
            "flows": len(rows),
            "benign_flows": len(benign),
            "roc_auc": pairwise_auc(rows + benign),
        }
        for label, rows in rows_by_label.items()
    ]
    assert_rows_equal(evaluation.per_attack_auc(spark, data), expected)


def test_auc_of_live_and_candidate_models(spark, data):
    class_counts = Counter(row["y"] for row in scored_samples(data))
    expected = [
        {
            "model_name": name,
            "benign_flows": class_counts[0],
            "attack_flows": class_counts[1],
            "roc_auc": pairwise_auc(scored_samples(data, name)),
        }
        for name in ("live", "candidate")
    ]
    assert_rows_equal(evaluation.approx_roc_auc(spark, data), expected)


def test_model_comparison(spark, data):
    rows = [
        live
        | {
            "old": live["predicted"] == live["y"],
            "new": candidate["predicted"] == candidate["y"],
        }
        for live, candidate in zip(
            scored_samples(data), scored_samples(data, "candidate")
        )
    ]
    expected = counts_per_label(
        rows,
        live_correct=lambda row: row["old"],
        candidate_correct=lambda row: row["new"],
        improved=lambda row: row["new"] > row["old"],
        worsened=lambda row: row["new"] < row["old"],
    )
    assert_rows_equal(evaluation.compare_models(spark, data), expected)


def test_sensor_feature_gap(spark, data):
    model = Model.named(data)
    expected = counts_per_label(
        [
            row
            | {"ten": model.classify(brute_force.zero_non_sensor_features(row)) >= 0.5}
            for row in scored_samples(data)
        ],
        flagged_full=lambda row: row["predicted"],
        flagged_sensor=lambda row: row["ten"],
        lost=lambda row: row["predicted"] > row["ten"],
        gained=lambda row: row["predicted"] < row["ten"],
    )
    assert_rows_equal(evaluation.sensor_feature_gap(spark, data), expected)


def test_fused_detection(spark, data):
    model = Model.named(data)
    counts = counts_per_label(
        [row | model.verdict(row) for row in scored_samples(data)],
        mlp_only=lambda row: row["mlp_anom"] and not row["iso_anom"],
        iso_only=lambda row: row["iso_anom"] and not row["mlp_anom"],
        both_flag=lambda row: row["mlp_anom"] and row["iso_anom"],
        neither=lambda row: not row["is_anomaly"],
    )
    expected = [
        row | {"fused_rate": 1 - row["neither"] / row["flows"]} for row in counts
    ]
    assert_rows_equal(evaluation.fused_detection_by_label(spark, data), expected)


def test_metrics_json_includes_every_label(spark, made_up_data, tmp_path):
    labels = [f'attack "{index}"' for index in range(10_001)]
    write_table(
        tmp_path,
        "labeled_flows",
        [{"sample_id": n, "label": label} for n, label in enumerate(labels)],
    )
    model = ModelReference(models=f"{made_up_data}/model_bundles.parquet")
    evaluation.evaluate_classifier(
        spark, tmp_path, output=tmp_path / "out", model=model
    )
    report = json.loads(
        (tmp_path / "out" / "version=1" / evaluation.METRICS_FILE).read_text()
    )
    assert list(report["per_label"]) == sorted(labels)


def test_rejects_forest_with_cycle():
    node = {
        "tree": 0,
        "node": 0,
        "feature": 1,
        "threshold": 0.0,
        "left_node": 0,
        "right_node": 0,
        "samples": 9,
    }
    with pytest.raises(ValueError, match="cycle"):
        Forest.from_nodes([node])
