"""Stored-event jobs with no SQL equivalent, including their rerun behavior."""

import random
from statistics import fmean

import pytest

from flowwarden.features import FEATURE_COLUMNS, FEATURE_NAMES
from flowwarden.operators import host_graph
from flowwarden.operators.verdicts import VERDICT_COLUMNS
from flowwarden.plans import events
from flowwarden.statements import sql_statements
from tests.support import brute_force, made_up
from tests.support.tables import (
    assert_rows_equal,
    load,
    collect_rows,
    run_sql,
    write_table,
)


@pytest.mark.parametrize("limit", [0, 2001])
def test_rejects_out_of_range_page_size(spark, made_up_data, limit):
    with pytest.raises(ValueError, match="from 1 to 2000"):
        events.latest_events(spark, made_up_data, limit=limit)


def test_smaller_page_is_prefix_of_larger_page(spark, made_up_data):
    small_page, large_page = (
        collect_rows(
            events.latest_events(spark, made_up_data, limit=size, only_anomaly=True)
        )
        for size in (7, 50)
    )
    assert_rows_equal(small_page, [row for row in large_page if row["row_no"] <= 7])


def test_rerun_completes_partial_load_without_duplicates(spark, made_up_data, tmp_path):
    rows = load(made_up_data, "flow_events")
    write_table(tmp_path / "some", "flow_events", rows[::3])
    events.event_table_load(spark, tmp_path / "some", output=tmp_path / "out")
    events.event_table_load(spark, made_up_data, output=tmp_path / "out")
    loaded_df = spark.read.parquet(f"{tmp_path}/out/flow_events.parquet")
    assert_rows_equal(
        loaded_df, [row | {"event_date": row["event_time"].date()} for row in rows]
    )


def test_rescoring_updates_only_score_columns(spark, data, tmp_path):
    model = brute_force.Model.named(data)
    stored_events = load(data, "flow_events")
    expected = []
    for row in stored_events:
        verdict = model.live_verdict(
            brute_force.parse_stored_features(row["features_json"])
        )
        expected.append(
            row
            | (verdict or {})
            | {"rescored": bool(verdict), "was_anomaly": row["is_anomaly"]}
        )
    assert_rows_equal(
        events.rescore_stored_events(spark, data, output=tmp_path), expected
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/version=1").drop(
            *VERDICT_COLUMNS, "rescored", "was_anomaly"
        ),
        stored_events,
    )


def test_anomaly_explanations_match_leave_one_out_feature_ablation(spark, data):
    model = brute_force.Model.named(data)
    expected = []
    for row in load(data, "flow_events"):
        if row["is_anomaly"] and (
            flow := brute_force.to_float32_features(
                brute_force.parse_stored_features(row["features_json"])
            )
        ):
            values, effects = model.scaled(flow), {}
            for index, name in enumerate(FEATURE_NAMES):
                effects[name] = model.logit(values) - model.logit(
                    [*values[:index], 0.0, *values[index + 1 :]]
                )
            top_features = sorted(effects, key=lambda name: -round(effects[name], 6))[
                :3
            ]
            event = {"event_id": row["id"], "score": model.classify(flow)}
            for row_no, name in enumerate(top_features, 1):
                expected.append(
                    event | {"row_no": row_no, "feature": name, "effect": effects[name]}
                )
    assert_rows_equal(events.explain_anomalies(spark, data), expected)


def test_feature_drift(spark, data):
    model = brute_force.Model.named(data)
    expected = []
    for sensor, rows in brute_force.group_by(
        load(data, "flow_events"), "sensor_name"
    ).items():
        features = [
            brute_force.parse_stored_features(row["features_json"]) for row in rows
        ]
        for name, column, mean, scale in zip(
            FEATURE_NAMES, FEATURE_COLUMNS, model.mean.tolist(), model.scale.tolist()
        ):
            values = [row[column] for row in features]
            expected.append(
                {
                    "sensor_name": sensor,
                    "feature": name,
                    "events": len(values),
                    "zero_share": values.count(0) / len(values),
                    "mean": fmean(values),
                    "mean_shift": (fmean(values) - mean) / scale,
                    "outliers": sum(
                        abs((value - mean) / scale) > 3 for value in values
                    ),
                }
            )
    assert_rows_equal(events.feature_drift(spark, data), expected)


def test_paths_spanning_many_time_slices(spark, data, monkeypatch):
    monkeypatch.setattr(host_graph, "SLICE_LINKS", 40)
    assert_rows_equal(
        events.anomaly_spread_hops(spark, data),
        run_sql(data, sql_statements()["anomaly_spread_hops"]),
    )


def test_hop_counts_and_connected_components_on_long_host_chain(
    spark, tmp_path, session_setting
):
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    hosts = [f"h{host_id}" for host_id in random.Random(0).sample(range(3001), 3001)]
    write_table(
        tmp_path,
        "flow_events",
        [made_up.make_event(hop, hop, *hosts[hop : hop + 2]) for hop in range(3000)],
        files=3,
    )
    hops = dict(
        events.anomaly_spread_hops(spark, tmp_path).select("ip", "hops").collect()
    )
    assert hops == {host: hop for hop, host in enumerate(hosts) if hop}
    assert {
        tuple(row)[1:] for row in events.anomaly_host_groups(spark, tmp_path).collect()
    } == {("h0", 3001, 3000)}


def test_long_chain_traversal_processes_each_edge_once(spark, tmp_path, monkeypatch):
    def follow_slice_spy(links, entries):
        edge_counter.add(len(links))
        return original_follow_slice(links, entries)

    edge_counter = spark.sparkContext.accumulator(0)
    original_follow_slice = host_graph._follow_slice
    monkeypatch.setattr(host_graph, "SLICE_LINKS", 100)
    monkeypatch.setattr(host_graph, "_follow_slice", follow_slice_spy)
    write_table(
        tmp_path,
        "flow_events",
        [made_up.make_event(hop, hop, f"h{hop}", f"h{hop + 1}") for hop in range(800)],
    )
    hops = dict(
        events.anomaly_spread_hops(spark, tmp_path).select("ip", "hops").collect()
    )
    assert (
        hops == {f"h{hop}": hop for hop in range(1, 801)} and edge_counter.value == 800
    )


def test_shortest_path_can_differ_from_earliest_arrival_path(spark, tmp_path):
    edges = [
        ("a", "b", 1),
        ("b", "c", 2),
        ("a", "c", 9),
        ("c", "d", 5),
        ("d", "e", 5),
        ("x", "y", 1),
        ("y", "x", 2),
    ]
    write_table(
        tmp_path,
        "flow_events",
        [
            made_up.make_event(n, time, src, dst)
            for n, (src, dst, time) in enumerate(edges)
        ],
    )
    reachable_hosts = {
        row["ip"]: (row["hops"], row["first_reached_at"].second)
        for row in collect_rows(events.anomaly_spread_hops(spark, tmp_path))
    }
    assert reachable_hosts == {"b": (1, 1), "c": (1, 2), "d": (3, 5)}
