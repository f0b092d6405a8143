"""Ingestion of raw flow records from POST bodies and log files."""

import json
from collections import Counter
from datetime import datetime

from flowwarden.features import FEATURE_ALIASES, FEATURE_NAMES, METADATA_KEYS
from flowwarden.operators.raw_records import TIME_FORMATS_SETTING
from flowwarden.plans import intake
from tests.support import brute_force
from tests.support.tables import assert_rows_equal, at, collect_rows, write_table


def test_receipts_and_quarantine(spark, data, tmp_path):
    receipts, quarantined = [], []
    for post, shape, elements in brute_force.post_elements(data):
        invalid_positions = [
            item_no
            for item_no, item in enumerate(elements, 1)
            if not isinstance(item, brute_force.JsonObjectPairs)
        ]
        receipts.append(
            post
            | {
                "shape": shape,
                "accepted": len(elements) - len(invalid_positions),
                "dropped": len(invalid_positions),
            }
        )
        quarantined += [
            post | {"item_no": item_no, "reason": "not_an_object", "invalid_body": None}
            for item_no in invalid_positions
        ]
        if shape == "invalid":
            quarantined.append(
                post
                | {
                    "item_no": None,
                    "reason": "invalid_body",
                    "invalid_body": post["body"],
                }
            )
    assert_rows_equal(intake.post_receipts(spark, data, output=tmp_path), receipts)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/version=1/quarantine"), quarantined
    )


def test_posted_features_and_metadata(spark, data):
    expected = brute_force.posted_flows(data)
    assert_rows_equal(intake.post_flow_features(spark, data), expected)
    assert_rows_equal(intake.post_flow_metadata(spark, data), expected)


def test_additional_timestamp_formats_are_configurable(
    spark, as_if_large, session_setting, tmp_path
):
    session_setting(
        TIME_FORMATS_SETTING,
        "d/M/yyyy H:mm; MMM d yyyy h:mm a 'UTC zone' ;dd/MMM/yyyy:HH:mm:ss Z",
    )
    expected_times = {
        "5/7/2017 8:42": datetime(2017, 7, 5, 8, 42),
        "Jul 5 2017 8:42 PM UTC zone": datetime(2017, 7, 5, 20, 42),
        "05/Jul/2017:08:42:09 +0200": datetime(2017, 7, 5, 6, 42, 9),
        "7/15/2017 8:42": datetime(2017, 7, 15, 8, 42),
        "2017-07-05T08:42:00Z": datetime(2017, 7, 5, 8, 42),
        "Feb 30 2017 8:42 PM UTC zone": at(0),
    }
    posts = [
        {
            "post_id": post_id,
            "received_at": at(0),
            "body": json.dumps({"Timestamp": text}),
            "event_time": event_time,
        }
        for post_id, (text, event_time) in enumerate(expected_times.items())
    ]
    write_table(tmp_path, "flow_posts", posts)
    assert_rows_equal(
        intake.post_flow_metadata(spark, tmp_path).select("post_id", "event_time"),
        posts,
    )


def test_key_precedence(spark, tmp_path):
    # A synthetic record with colliding keys and an unpaired surrogate.
    body = r"""{"Flow Duration": 1, " Flow  Duration": 2, "FLOW DURATION": 3, "Destination Port": " ",
        "dst port": "80.9", "Flow Bytes/s": true, "FlowBytes/s": 5, "Protocol": [6], "proto": 1.50,
        "src": "a\ud800", "time": "13/4/2025 7:05"}"""
    write_table(
        tmp_path, "flow_posts", [{"post_id": 1, "received_at": at(0), "body": body}]
    )
    (features,), (metadata,) = (
        collect_rows(job(spark, tmp_path))
        for job in (intake.post_flow_features, intake.post_flow_metadata)
    )
    assert (
        features["flow_duration"],
        features["destination_port"],
        features["flow_bytes_s"],
    ) == (2, 80.9, 0)
    assert [metadata[name] for name in ("src_ip", "dst_ip", "dst_port", "proto")] == [
        "a?",
        "0.0.0.0",
        80,
        "1.50",
    ]
    assert metadata["event_time"].isoformat() == "2025-04-13T07:05:00"


def test_parse_quality(spark, data):
    def classify_value(raw_values: list) -> str:
        return (
            {None: "unreadable", 0: "true_zero"}.get(
                brute_force.parse_number(raw_values[0]), "non_zero"
            )
            if raw_values
            else "absent"
        )

    expected = []
    for sensor, flows in brute_force.group_by(
        brute_force.posted_flows(data), "sensor_name"
    ).items():
        for index, name in enumerate(FEATURE_NAMES):
            row = Counter(classify_value(flow["taken"][index]) for flow in flows)
            row["sensor_name"], row["feature"], row["flows"] = sensor, name, len(flows)
            expected.append(row)
    assert_rows_equal(intake.feature_parse_quality(spark, data), expected)


def test_unknown_keys(spark, data):
    known_keys = {
        key.lower()
        for keys in (FEATURE_NAMES, *FEATURE_ALIASES.values(), *METADATA_KEYS.values())
        for key in keys
    }
    occurrences = [
        flow | {"key": key}
        for flow in brute_force.posted_flows(data)
        for key in flow["keys"] - known_keys
    ]
    expected = [
        {
            "key_name": key,
            "flows": len(flows),
            "posts": len({flow["post_id"] for flow in flows}),
            "sensors": len({flow["sensor_name"] for flow in flows} - {None}),
            "first_seen": min(flow["received_at"] for flow in flows),
            "last_seen": max(flow["received_at"] for flow in flows),
        }
        for key, flows in brute_force.group_by(occurrences, "key").items()
    ]
    assert_rows_equal(intake.unknown_flow_keys(spark, data), expected)


def test_log_records(spark, data):
    assert_rows_equal(
        intake.flow_log_records(spark, data), brute_force.log_records(data)
    )
