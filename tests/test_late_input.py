"""Late data that arrives after results were written, and idle input streams."""

import pytest

from flowwarden.cli import JOBS
from flowwarden.sources.tables import read_table
from flowwarden.streaming.runner import IngestConfig
from tests.support import made_up
from tests.support.made_up import make_event, make_packet, make_signed_request
from tests.support.tables import at, write_table


@pytest.fixture
def after(spark, tmp_path):
    """Return a helper that appends rows to tables, restarts a job, and collects the selected output columns."""

    def append_and_run(
        job_name: str, columns: str, tables: dict[str, list[dict]], **job_kwargs
    ) -> list[tuple]:
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        result_df = JOBS[job_name](
            spark, str(tmp_path), output=str(tmp_path / "out"), **job_kwargs
        )
        return sorted(map(tuple, result_df.select(columns.split()).collect()))

    return append_and_run


def test_late_request_is_matched_to_nonce_claim_active_at_its_timestamp(after):
    def run_replay_guard(*nonce_uses: tuple) -> list[tuple]:
        requests = [
            make_signed_request(seconds, seconds, nonce, "{}")
            for nonce, seconds in nonce_uses
        ]
        return after(
            "stream_replay_guard", "request_id claim_id", {"event_requests": requests}
        )

    assert run_replay_guard(("n", 0), ("other", 400)) == [(0, 0), (400, 400)]
    assert run_replay_guard(("n", 200)) == [(0, 0), (200, 0), (400, 400)]
    assert run_replay_guard(("n", -150)) == [
        (-150, -150),
        (0, -150),
        (200, 200),
        (400, 400),
    ]


def test_reclassifying_request_as_replay_retracts_its_event_and_block(
    spark, after, tmp_path
):
    def ingest_and_verify(seconds: int) -> list[tuple]:
        body = f'{{"event_time": "2025-03-14T00:00:00", "src_ip": "{seconds}", "dst_ip": "b", "is_anomaly": true}}'
        tables = {
            "event_requests": [make_signed_request(seconds, seconds, "n", body)],
            "request_nonces": [],
        }
        outcomes = after("ingest_signed_events", "request_id outcome", tables)
        accepted_ids = [
            request_id for request_id, outcome in outcomes if outcome == "accepted"
        ]
        events_df, actions_df = (
            read_table(spark, store_path, table)
            for table in ("flow_events", "firewall_actions")
        )
        blocked_df = JOBS["stream_blocklist"](
            spark, store_path, output=str(tmp_path / "follower")
        ).where("blocked")
        for df in (events_df, actions_df.where("action_type = 'BLOCK'"), blocked_df):
            assert sorted(int(row.src_ip) for row in df.collect()) == accepted_ids
        return outcomes

    store_path = str(tmp_path / "out")
    assert ingest_and_verify(400) == [(400, "accepted")]
    assert ingest_and_verify(200) == [(200, "accepted"), (400, "replay")]
    assert ingest_and_verify(0) == [(0, "accepted"), (200, "replay"), (400, "accepted")]


def test_late_packets_extend_and_merge_closed_flows(after):
    def ingest_packets(*seconds: int) -> list[tuple]:
        return after(
            "stream_packet_flows",
            "first_packet_id packets",
            {"packets": [make_packet(n, n) for n in seconds]},
        )

    assert ingest_packets(0, 1) == [(0, 2)]
    assert ingest_packets(2, 20, 900) == [(0, 3), (20, 1), (900, 1)]
    assert ingest_packets(11, 1) == [(0, 5), (900, 1)]


def test_controller_applies_late_actions_created_before_startup(spark, after, tmp_path):
    def run_controller(*actions: tuple, **tables: list[dict]) -> list[tuple]:
        rows = [
            {
                "id": action_id,
                "action_type": action_type,
                "src_ip": src_ip,
                "created_at": at(seconds),
            }
            for action_id, action_type, src_ip, seconds in actions
        ]
        return after(
            "firewall_controller_run",
            "src_ip rules_after blocked",
            {"firewall_actions": rows, **tables},
        )

    snapshot_rule = {
        "gateway": "g",
        "listed_at": at(100),
        "chain_name": "FORWARD",
        "src_ip": "a",
        "jump": "DROP",
    }
    initial_actions = [
        (10, "UNBLOCK", "a", 10),
        (20, "BLOCK", "b", 20),
        (40, "BLOCK", "c", 200),
    ]
    assert run_controller(*initial_actions, firewall_rules=[snapshot_rule] * 2) == [
        ("a", 2, False),
        ("b", 1, True),
        ("c", 1, True),
    ]
    assert run_controller((30, "UNBLOCK", "b", 30), (2, "BLOCK", "d", 2)) == [
        ("a", 2, False),
        ("c", 1, True),
        ("d", 1, True),
    ]
    # Action 5 was created after the rule snapshot, so action 10 now counts as new and removes the snapshot's rules.
    assert run_controller((5, "NOTE", "e", 150)) == [
        ("a", 0, False),
        ("c", 1, True),
        ("d", 1, True),
    ]
    commands_df = (
        spark.read.parquet(f"{tmp_path}/out/commands")
        .where("batch > 1")
        .orderBy("batch", "src_ip")
    )
    corrections = [("b", "remove", 1), ("d", "add", 1), ("a", "remove", 2)]
    assert commands_df.select("src_ip", "command", "times").collect() == corrections


def test_source_is_unblocked_when_its_only_anomalous_flow_is_retracted(
    spark, after, tmp_path
):
    tables = {
        "model_bundles": [made_up.make_single_packet_detector()],
        "packets": [make_packet(0, 0)],
    }
    columns = "flows anomalies block_actions blocked"
    assert after("packets_to_blocklist", columns, tables) == [(1, 1, 1, True)]
    assert after("packets_to_blocklist", columns, {"packets": [make_packet(1, 1)]}) == [
        (1, 0, 0, False)
    ]
    assert [
        row.is_anomaly
        for row in read_table(spark, str(tmp_path / "out"), "flow_events").collect()
    ] == [False]


def test_alerts_are_emitted_while_action_stream_is_idle(after):
    def run_alert_job(**tables: list[dict]) -> list[tuple]:
        return after(
            "stream_unanswered_anomalies",
            "event_id",
            tables,
            intake=IngestConfig(lateness_s=60),
        )

    events = [
        make_event(event_id, 600 * event_id, "a", "x", is_anomaly=event_id < 3)
        for event_id in range(4)
    ]
    assert run_alert_job(flow_events=events, firewall_actions=[]) == [(0,), (1,), (2,)]
    block_action = {
        "id": 1,
        "src_ip": "a",
        "action_type": "BLOCK",
        "created_at": at(610),
    }
    assert run_alert_job(firewall_actions=[block_action]) == [(0,), (2,)]
