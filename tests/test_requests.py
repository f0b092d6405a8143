"""Validation, signatures and replay protection. All secrets and requests are synthetic test data."""

import json
import math
import random
import re
from collections import Counter
from datetime import timezone

import pytest

from flowwarden.features import FEATURE_NAMES
from flowwarden.plans import requests
from flowwarden.sources.schemas import EVENT_FIELDS
from tests.support import brute_force, made_up
from tests.support.tables import assert_rows_equal, load, collect_rows, write_table


def body_statuses(data_dir) -> list[dict]:
    return [
        row | {"status": brute_force.parse_event_body(row["body"])[0]}
        for row in load(data_dir, "event_requests")
    ]


def test_body_validation(spark, data):
    assert_rows_equal(requests.event_body_validation(spark, data), body_statuses(data))


def test_validation_of_randomly_corrupted_bodies(spark, tmp_path):
    rng = random.Random(3)
    fuzz_tokens = [
        *"\"\\{}[],:.-+e0 \t\n\x00\x0c/'",
        "",
        "NaN",
        "null",
        "\\u00e9",
        "\\u12",
        '"stamp":"1"}]}',
        "/**/",
        "\ufeff",
    ]

    def corrupt_body(body: str) -> str:
        for _ in range(rng.randrange(3)):
            offset = rng.randrange(len(body) + 1)
            body = (
                body[:offset]
                + rng.choice(fuzz_tokens)
                + body[offset + rng.randrange(2) :]
            )
        return body

    bodies = [corrupt_body(made_up.generate_event_body(rng, 0.1)) for _ in range(6000)]
    write_table(
        tmp_path,
        "event_requests",
        [made_up.make_signed_request(n, 0, "n", body) for n, body in enumerate(bodies)],
        4,
    )
    expected = body_statuses(tmp_path)
    assert min(Counter(row["status"] for row in expected).values()) > 100
    assert_rows_equal(requests.event_body_validation(spark, tmp_path), expected)


def test_signature_check(spark, data):
    expected = []
    for row in load(data, "event_requests"):
        if brute_force.header_status(row) == "missing_header":
            expected.append(
                row | {"status": "missing_header", "expected_signature": None}
            )
        else:
            signature = brute_force.compute_signature(row)
            status = (
                "ok"
                if brute_force.trim(row["x_signature"]) == signature
                else "bad_signature"
            )
            expected.append(row | {"status": status, "expected_signature": signature})
    assert_rows_equal(requests.request_signature_check(spark, data), expected)


@pytest.mark.parametrize(
    "job", [requests.request_signature_check, requests.sign_outgoing_events]
)
def test_rejects_empty_secret(spark, made_up_data, job):
    with pytest.raises(ValueError, match="secret is empty"):
        job(spark, made_up_data, secret="")


def test_replay_detection(spark, data):
    expected = brute_force.replay_decisions(
        load(data, "event_requests"), load(data, "request_nonces")
    )
    assert_rows_equal(requests.nonce_replay_check(spark, data), expected)


def test_replay_does_not_extend_nonce_ttl(spark, tmp_path):
    seconds = [100, 200, 400, 401, 650]
    write_table(
        tmp_path,
        "event_requests",
        [made_up.make_signed_request(second, second, "n", "{}") for second in seconds],
    )
    write_table(tmp_path, "request_nonces", [])
    decisions = (
        requests.nonce_replay_check(spark, tmp_path).orderBy("request_id").collect()
    )
    assert [row.is_replay for row in decisions] == [False, True, True, False, True]


def test_nonce_store_merge(spark, data, tmp_path):
    incoming_requests = load(data, "event_requests")
    stored_nonces = load(data, "request_nonces")
    claims = [
        row | {"origin": "stored", "nonce_key": brute_force.trim(row["nonce"]).lower()}
        for row in stored_nonces
    ]
    claims += [
        row
        | {
            "origin": "request",
            "scope": "ingest",
            "created_at": row["received_at"],
            "expires_at": row["held_until"],
        }
        for row in brute_force.replay_decisions(incoming_requests, stored_nonces)
        if not row["is_replay"]
    ]
    claims.sort(key=lambda row: (row["expires_at"], row["created_at"]))
    now = max(row["received_at"] for row in incoming_requests)
    expected = [
        row | {"purged": row["expires_at"] < now}
        for row in brute_force.distinct(claims, "scope", "nonce_key")
    ]
    assert_rows_equal(
        requests.nonce_store_merge(spark, data, output=tmp_path), expected
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/version=1/nonces"),
        [row for row in expected if not row["purged"]],
    )


def test_outcome_report(spark, data):
    expected = []
    requests_by_client_and_date = brute_force.group_by(
        brute_force.request_outcomes(data),
        lambda row: (row["remote_addr"], row["received_at"].date()),
    )
    for (_, date), daily_requests in requests_by_client_and_date.items():
        for rows in brute_force.group_by(daily_requests, "outcome").values():
            times = sorted(row["received_at"] for row in rows)
            counts = {"requests": len(rows), "share": len(rows) / len(daily_requests)}
            expected.append(
                rows[0]
                | counts
                | {"request_date": date, "first_at": times[0], "last_at": times[-1]}
            )
    assert_rows_equal(requests.request_outcome_report(spark, data), expected)


def test_outgoing_events_are_canonical_and_signed(spark, data):
    events_by_id = {row["id"]: row for row in load(data, "flow_events")}
    signed_requests = collect_rows(requests.sign_outgoing_events(spark, data))
    assert (
        len({row["x_nonce"] for row in signed_requests})
        == len(signed_requests)
        == len(events_by_id)
    )
    for row in signed_requests:
        event, body = events_by_id[row["id"]], json.loads(row["body"])
        expected = {
            name: (
                None
                if isinstance(event[name], float) and not math.isfinite(event[name])
                else event[name]
            )
            for name in EVENT_FIELDS
        }
        expected["event_time"] = (
            event["event_time"].replace(tzinfo=timezone.utc).isoformat()
        )
        expected["features_json"] = dict(
            zip(
                FEATURE_NAMES,
                brute_force.parse_stored_features(event["features_json"]).values(),
            )
        )
        assert body == expected
        assert list(body) == sorted(body) and list(body["features_json"]) == sorted(
            FEATURE_NAMES
        )
        assert (
            " " not in re.sub(r'"(\\.|[^"])*"', "", row["body"])
            and "\\u" not in row["body"]
        )
        assert row["x_timestamp"] == str(
            math.floor(event["created_at"].replace(tzinfo=timezone.utc).timestamp())
        )
        assert re.fullmatch("[0-9a-f]{32}", row["x_nonce"]) and row[
            "x_signature"
        ] == brute_force.compute_signature(row)
