"""Edge-case tests that check each job's output schema and compare its rows with hand-computed results."""

from datetime import date, timezone

import pytest
from pyspark.sql.types import StructType

from flowwarden.cli import JOBS
from tests.support.made_up import NAN, make_event, make_signed_request
from tests.support.tables import START_TIME, at, collect_rows, write_table

MICROS_PER_SECOND = 1_000_000
START_DATE = date(2025, 3, 14)
BENIGN_EVENT_FIELDS = {"is_anomaly": False, "mlp_anom": False, "verdict": "normal"}


def actions(*entries: tuple) -> list[dict]:
    """Build firewall action rows from (src_ip, action_type, seconds) tuples, with sequential IDs starting at 1."""
    return [
        {
            "id": action_id,
            "src_ip": src_ip,
            "action_type": action_type,
            "created_at": at(seconds),
        }
        for action_id, (src_ip, action_type, seconds) in enumerate(entries, 1)
    ]


def make_rule_listing(
    gateway: str, seconds: float, *src_ips: str | None, chain: str = "FORWARD"
) -> list[dict]:
    common_fields = {
        "gateway": gateway,
        "listed_at": at(seconds),
        "chain_name": chain,
        "jump": "DROP",
    }
    return [common_fields | {"src_ip": src_ip} for src_ip in src_ips]


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(
        job_name: str, schema: str, expected: list[tuple], **tables: list[dict]
    ) -> None:
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        result_df = JOBS[job_name](spark, str(tmp_path))
        assert (
            result_df.schema.simpleString() == StructType.fromDDL(schema).simpleString()
        )
        assert sorted(
            (tuple(row.values()) for row in collect_rows(result_df)), key=repr
        ) == sorted(expected, key=repr)

    return assert_job_output


def test_gap_of_exactly_five_minutes_does_not_split_incident(check):
    events = [
        make_event(2, 0, "a", "x", dst_port=22),
        make_event(1, 0, "a", "y"),
        make_event(3, 300, "a", "x", sensor_name="s"),
    ]
    events += [
        make_event(4, 450, "a", "x", **BENIGN_EVENT_FIELDS),
        make_event(5, 600.000001, "a", "x"),
        make_event(6, 0, "", "x"),
    ]
    schema = """first_id long, src_ip string, started_at timestamp, ended_at timestamp, anomalies long, victims long,
        ports long, sensors long"""
    expected = [
        (1, "a", at(0), at(300), 3, 2, 1, 1),
        (5, "a", at(600.000001), at(600.000001), 1, 1, 0, 0),
    ]
    check("anomaly_incidents", schema, expected, flow_events=events)


def test_delay_is_measured_to_first_block_at_or_after_anomaly(check):
    events = [
        make_event(1, 10, "a", "x"),
        make_event(2, 15, "a", "x"),
        make_event(3, 16, "a", "x"),
        make_event(4, 10, "b", "x"),
    ]
    action_log = actions(
        ("a", "BLOCK", 9),
        ("a", "BLOCK", 20),
        ("a", "block", 15),
        ("a", "BLOCK", 15),
        ("b", "BLOCK ", 11),
    )
    schema = "src_ip string, first_anomaly_at timestamp, action_id long, delay_us long, anomalies_before long"
    expected = [
        ("a", at(10), 3, 5 * MICROS_PER_SECOND, 2),
        ("b", at(10), None, None, 1),
    ]
    check(
        "anomaly_to_block_delay",
        schema,
        expected,
        flow_events=events,
        firewall_actions=action_log,
    )


def test_block_periods_order_actions_by_id_not_timestamp(check):
    action_log = actions(
        ("a", "UNBLOCK", 0),
        ("a", "BLOCK", 9),
        ("a", "block", 10),
        ("a", "UNBLOCK", 5),
        ("a", "BLOCK", 1),
    )
    schema = "start_id long, src_ip string, started_at timestamp, end_id long, ended_at timestamp, block_actions long"
    check(
        "block_periods",
        schema,
        [(2, "a", at(9), 4, at(5), 2), (5, "a", at(1), None, None, 1)],
        firewall_actions=action_log,
    )


def test_evidence_returns_latest_three_anomalies_or_placeholder_row(check):
    events = [
        make_event(event_id, seconds, "a", "x")
        for event_id, seconds in ((1, 7), (2, 5), (3, 5), (4, 5))
    ]
    action_log = actions(
        ("a", "BLOCK", 0), ("b", "BLOCK", 0), ("c", "BLOCK", 0), ("c", "UNBLOCK", 0)
    )
    schema = """src_ip string, row_no int, anomalies long, event_id long, event_time timestamp, dst_ip string,
        dst_port int, mlp_score double"""
    expected = [
        ("a", *row, "x", None, None)
        for row in ((1, 4, 1, at(7)), (2, 4, 4, at(5)), (3, 4, 3, at(5)))
    ]
    expected.append(("b", 1, 0, *[None] * 5))
    check(
        "blocked_source_evidence",
        schema,
        expected,
        flow_events=events,
        firewall_actions=action_log,
    )


def test_backdated_action_takes_precedence_by_id(check):
    action_log = actions(
        ("a", "BLOCK", 10),
        ("b", "BLOCK", 10),
        ("b", "UNBLOCK", 5),
        ("a", "UNBLOCK", 30),
    )
    event_times = [("a", 9.999999), ("a", 10), ("a", 29), ("a", 30), ("b", 20)]
    events = [
        make_event(event_id, seconds, src_ip, "x")
        for event_id, (src_ip, seconds) in enumerate(event_times)
    ]
    schema = """event_id long, src_ip string, event_time timestamp, is_anomaly boolean, action_id long,
        since_block_us long"""
    expected = [
        (1, "a", at(10), True, 1, 0),
        (2, "a", at(29), True, 1, 19 * MICROS_PER_SECOND),
    ]
    check(
        "events_from_blocked_sources",
        schema,
        expected,
        flow_events=events,
        firewall_actions=action_log,
    )


def test_label_spellings_are_normalized(check):
    expected = [
        (" BENIGN\xa0", "BENIGN", 0, "benign", 1),
        ("benign", "benign", 1, "known", 1),
        ("Bot\t", "Bot", 1, "held_out", 1),
        ("web attack \x85 xss or XSS!", "Web Attack - XSS!", 1, "known", 1),
        ("Web Attack\nXSS", "Web Attack\nXSS", 1, "known", 1),
    ]
    flows = [
        {"sample_id": n, "label": label}
        for n, label in enumerate([None, " ", *(row[0] for row in expected)])
    ]
    schema = "raw_label string, label string, y int, role string, flows long"
    check("label_spellings", schema, expected, labeled_flows=flows)


def test_request_with_clock_skew_of_exactly_two_minutes_is_fresh(check):
    now = int(START_TIME.replace(tzinfo=timezone.utc).timestamp())
    cases = [
        *(
            (str(now - skew), "fresh" if abs(skew) == 120 else "stale", skew)
            for skew in (120, -120, 121, -121)
        ),
        *[
            (f" +{now}", "fresh", 0),
            ("9" * 30, "stale", None),
            (f"{now}.0", "bad_timestamp", None),
        ],
        *[(" ", "bad_timestamp", None), ("", "missing_header", None)],
    ]
    requests = [
        make_signed_request(request_id, 0.9, "n", "{}", case[0])
        for request_id, case in enumerate(cases)
    ]
    expected = [(request_id, *case[1:]) for request_id, case in enumerate(cases)]
    check(
        "request_freshness",
        "request_id long, status string, skew_s long",
        expected,
        event_requests=requests,
    )


def test_rule_drift_uses_latest_listing_even_without_block_rules(check):
    action_log = actions(
        ("a", "BLOCK", 0), ("b", "BLOCK", 99), ("c", "BLOCK", 0), ("c", "UNBLOCK", 0)
    )
    rules = (
        make_rule_listing("g", 5, "a", "a", "b", "c", None)
        + make_rule_listing("h", 1, "a", "b")
        + make_rule_listing("h", 2, "a", chain="INPUT")
    )
    expected = [
        ("g", "a", "duplicate", 2),
        ("g", "c", "stale", 1),
        ("h", "a", "missing", 0),
        ("h", "b", "missing", 0),
    ]
    schema = "gateway string, src_ip string, status string, rule_count long"
    check(
        "rule_drift",
        schema,
        expected,
        firewall_rules=rules,
        firewall_actions=action_log,
    )


def test_delay_percentiles_are_not_interpolated(check):
    events = [
        make_event(
            n, 0, "a", "x", created_at=at(n - 2), mlp_score=0.1, is_anomaly=n < 5
        )
        for n in range(20)
    ]
    schema = """sensor_name string, event_date date, events long, anomaly_rate double, unscored long, no_address long,
        median_delay_us long, p95_delay_us long"""
    expected = [
        (
            None,
            START_DATE,
            20,
            0.25,
            0,
            0,
            7 * MICROS_PER_SECOND,
            16 * MICROS_PER_SECOND,
        ),
        (None, date(2025, 3, 13), 1, 1.0, 1, 1, 0, 0),
    ]
    check(
        "sensor_daily_health",
        schema,
        expected,
        flow_events=[*events, make_event(99, -0.000001, "a", "0.0.0.0")],
    )


def test_top_sources_break_ties_by_code_point(check):
    events = [
        make_event(event_id, 0, src_ip, "x")
        for event_id, src_ip in enumerate("jihgfedcbaZ")
    ]
    events += [
        make_event(20, 0, "j", "y", dst_port=1),
        make_event(21, 0, "j", "z", **BENIGN_EVENT_FIELDS),
        make_event(22, 0, "", "x"),
    ]
    expected = [
        (START_DATE, 1, "j", 3, 2, 2, 1),
        *(
            (START_DATE, rank, src_ip, 1, 1, 1, 0)
            for rank, src_ip in enumerate("Zabcdefgh", 2)
        ),
    ]
    schema = "event_date date, row_no int, src_ip string, events long, anomalies long, victims long, ports long"
    check("top_anomalous_sources", schema, expected, flow_events=events)


def test_verdict_audit_at_score_thresholds(check):
    events = [
        make_event(1, 0, "a", "x", mlp_score=0.5),
        make_event(
            2,
            0,
            "a",
            "x",
            mlp_score=NAN,
            iso_score=-0.1,
            iso_anom=False,
            **BENIGN_EVENT_FIELDS,
        ),
        make_event(3, 0, "a", "x", iso_score=NAN, **BENIGN_EVENT_FIELDS),
        make_event(4, 0, "a", "x", mlp_score=0.5, verdict="Anomaly"),
        make_event(5, 0, "a", "x", mlp_score=0.499),
    ]
    schema = """id long, sensor_name string, expected_anomaly boolean, mlp_differs boolean, iso_differs boolean,
        anomaly_differs boolean, verdict_differs boolean"""
    expected = [
        (3, None, False, False, True, False, False),
        (4, None, True, False, False, False, True),
        (5, None, False, True, False, True, True),
    ]
    check("verdict_audit", schema, expected, flow_events=events)


def test_backdated_unblock_still_removes_block(check):
    action_log = actions(
        ("a", "BLOCK", 9),
        ("a", "unblock", 1),
        ("b", "UNBLOCK", 0),
        ("b", "BLOCK", 0),
        ("c", " BLOCK", 0),
    )
    schema = "src_ip string, blocked boolean, action_id long, updated_at timestamp, blocks long, unblocks long"
    expected = [("a", False, 2, at(1), 1, 1), ("b", True, 4, at(0), 1, 1)]
    check("stream_blocklist", schema, expected, firewall_actions=action_log)


def test_window_start_is_inclusive_and_end_is_exclusive(check):
    events = [
        make_event(1, 0, "a", "x", created_at=at(120)),
        make_event(2, 1, "a", "x", created_at=at(121.000001)),
    ]
    events += [
        make_event(3, 2, "", "x"),
        make_event(4, 299.999999, "b", "x", **BENIGN_EVENT_FIELDS),
        make_event(5, 300, "a", "x"),
    ]
    schema = """window_start timestamp, sensor_name string, events long, anomalies long, anomalous_sources long,
        late_events long"""
    expected = [(at(0), None, 4, 3, 1, 1), (at(300), None, 1, 1, 1, 0)]
    check("stream_anomaly_windows", schema, expected, flow_events=events)


def test_anomaly_matches_block_within_next_thirty_seconds_inclusive(check):
    events = [
        make_event(event_id, seconds, "a", "x")
        for event_id, seconds in enumerate((69.999999, 70, 100, 100.000001))
    ]
    action_log = actions(("a", "block", 100), ("a", "UNBLOCK", 101))
    expected = [(0, "a", None, at(69.999999)), (3, "a", None, at(100.000001))]
    schema = "event_id long, src_ip string, sensor_name string, created_at timestamp"
    check(
        "stream_unanswered_anomalies",
        schema,
        expected,
        flow_events=events,
        firewall_actions=action_log,
    )
