"""Tests for jobs that build on a stored action log: tamper checks and revision of automatic blocks."""

import random
from collections import Counter

import pytest

from flowwarden.operators.blocklist import get_blocked_addresses
from flowwarden.operators.verdicts import Thresholds
from flowwarden.plans.firewall import current_blocklist, revise_auto_blocks
from flowwarden.statements import sql_statements
from tests.support import brute_force
from tests.support.tables import (
    assert_rows_equal,
    at,
    load,
    collect_rows,
    run_sql,
    write_table,
)


def expected_revision_rows(folder) -> list[dict]:
    model, rows = brute_force.Model.named(folder), []
    staff_blocked_ips = {
        row["src_ip"] for row in run_sql(folder, sql_statements()["current_blocklist"])
    }
    for src_ip, events in brute_force.group_by(
        load(folder, "flow_events"), "src_ip"
    ).items():
        verdicts = (
            model.live_verdict(brute_force.parse_stored_features(row["features_json"]))
            or row
            for row in events
        )
        transitions = Counter(
            (row["is_anomaly"], verdict["is_anomaly"])
            for row, verdict in zip(events, verdicts)
        )
        counts = {
            "confirmed": transitions[True, True],
            "withdrawn": transitions[True, False],
            "raised": transitions[False, True],
        }
        was_flagged, is_flagged = (
            counts["confirmed"] + counts[key] > 0 for key in ("withdrawn", "raised")
        )
        if src_ip and (was_flagged or is_flagged):
            state = {
                "staff_blocked": src_ip in staff_blocked_ips,
                "blocked": is_flagged or src_ip in staff_blocked_ips,
            }
            correction = (
                "BLOCK" if not was_flagged else None if state["blocked"] else "UNBLOCK"
            )
            rows.append({"src_ip": src_ip, **counts, **state, "correction": correction})
    return rows


def test_revises_blocks_from_rescored_events(spark, data):
    assert_rows_equal(revise_auto_blocks(spark, data), expected_revision_rows(data))


def test_corrections_are_appended_idempotently_and_reverted_by_later_model(
    spark, sample_data, tmp_path
):
    def revise_and_read_log(**settings) -> list[dict]:
        revise_auto_blocks(spark, sample_data, output=tmp_path, **settings)
        return collect_rows(
            spark.read.parquet(f"{tmp_path}/firewall_actions.parquet").orderBy(
                "batch", "id"
            )
        )

    def get_blocked_ips(folder) -> set[str]:
        return {row.src_ip for row in current_blocklist(spark, str(folder)).collect()}

    unreachable_thresholds = Thresholds(mlp_threshold=2.0, iso_threshold=-2.0)
    initial_log = revise_and_read_log(thresholds=unreachable_thresholds)
    assert get_blocked_ips(tmp_path) == get_blocked_ips(sample_data)
    assert revise_and_read_log(thresholds=unreachable_thresholds) == initial_log
    updated_log = revise_and_read_log()
    assert updated_log[: len(initial_log)] == initial_log and [
        row["id"] for row in updated_log
    ] == sorted({row["id"] for row in updated_log})
    expected_blocked_ips = {
        row["src_ip"] for row in expected_revision_rows(sample_data) if row["blocked"]
    }
    blocklist_df = spark.read.parquet(f"{tmp_path}/blocklist/version=3/blocklist")
    assert (
        {row.src_ip for row in blocklist_df.collect()}
        == get_blocked_ips(tmp_path)
        == expected_blocked_ips | get_blocked_ips(sample_data)
    )
