"""Tests for the side outputs of the streaming jobs and the integration between them."""

import hashlib
import json
import os
import struct
import threading
import time
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowwarden.features import FEATURE_COLUMNS, FEATURE_NAMES
from flowwarden.models.bundle import ModelReference, publish_bundle
from flowwarden.operators.nonces import AuthConfig
from flowwarden.plans.firewall import auto_block_actions, current_blocklist
from flowwarden.plans.requests import sign_outgoing_events
from flowwarden.sources.folders import Location
from flowwarden.sources.schemas import EVENT_COLUMNS, EVENT_FIELDS
from flowwarden.streaming import controller, event_store, forwarding, scoring, sensor
from flowwarden.streaming.replay_guard import ReplayGuard
from flowwarden.streaming.runner import IngestConfig
from tests.support import brute_force
from tests.support.brute_force import Model
from tests.support.made_up import make_packet
from tests.support.tables import (
    START_TIME,
    assert_rows_equal,
    at,
    load,
    collect_rows,
    write_table,
)


def test_sensor_export_is_valid_scoring_input(spark, made_up_data, tmp_path):
    sensor.sensor_flow_export(spark, made_up_data, output=tmp_path, records_per_body=3)
    bodies = [
        json.loads(row.body)
        for row in spark.read.parquet(f"{tmp_path}/flow_posts.parquet").collect()
    ]
    assert {len(body) for body in bodies if isinstance(body, list)} == {2, 3}
    single_record = next(body for body in bodies if isinstance(body, dict))
    assert list(single_record) == [
        "Timestamp",
        "Source IP",
        "Destination IP",
        "Source Port",
        "Protocol",
        *FEATURE_NAMES,
    ]

    model = ModelReference(models=f"{made_up_data}/model_bundles.parquet")
    events_df = scoring.score_posted_flows(spark, tmp_path, model=model).select(
        "event_time", "sensor_name", "mlp_score"
    )
    assert_rows_equal(
        events_df,
        Model.named(made_up_data).live_events(brute_force.sensor_rows(made_up_data)),
    )


def test_flows_expire_as_watermark_advances(spark, tmp_path):
    def ingest_packets(packets: list[dict], **ingest_options) -> dict:
        write_table(tmp_path, "packets", packets)
        flows_df = sensor.stream_packet_flows(
            spark,
            tmp_path,
            output=tmp_path / "out",
            intake=IngestConfig(**ingest_options),
        )
        return dict(flows_df.select("first_packet_id", "packets").collect())

    assert ingest_packets(
        [
            make_packet(1, 0),
            make_packet(2, 5),
            make_packet(3, 100),
            make_packet(5, 108),
        ],
        lateness_s=5,
    ) == {1: 2}
    state_df = (
        spark.read.format("statestore")
        .load(f"{tmp_path}/out/checkpoint")
        .select("value.groupState.timers")
    )
    timers = struct.iter_unpack(
        "<3q", b"".join(row.timers for row in state_df.collect())
    )
    pending_deadlines = {at_us for _, *deadlines in timers for at_us in deadlines}
    assert sorted(at_us - min(pending_deadlines) for at_us in pending_deadlines) == [
        0,
        8_000_000,
    ]
    late_duplicate = make_packet(2, 5)
    within_watermark = make_packet(4, 104)
    behind_watermark = make_packet(0, 50)
    assert ingest_packets(
        [late_duplicate, within_watermark, behind_watermark, make_packet(6, 200)],
        lateness_s=5,
    ) == {1: 2, 3: 3, 0: 1}
    assert ingest_packets([]) == {1: 2, 3: 3, 0: 1, 6: 1}


def test_time_ordered_backlog_is_processed_incrementally(spark, tmp_path):
    for i in range(3):
        write_table(tmp_path, "packets", [make_packet(i, 100 * i)])
        os.utime(tmp_path / "packets.parquet" / f"part-{i:03}.parquet", (i + 1, i + 1))
    sensor.stream_packet_flows(
        spark, tmp_path, output=tmp_path / "out", intake=IngestConfig(files_per_batch=1)
    )
    emitted_df = spark.read.parquet(f"{tmp_path}/out/flows").select(
        "first_packet_id", "batch"
    )
    # Each file advances the watermark for the next micro-batch, and end of input counts as a micro-batch too.
    assert dict(emitted_df.collect()) == {0: 2, 1: 3, 2: 4}


def test_file_with_older_mtime_is_fully_processed(spark, tmp_path):
    for i, mtime in enumerate((2000, 1000)):
        write_table(tmp_path, "packets", [make_packet(i, 100 * i)])
        os.utime(tmp_path / "packets.parquet" / f"part-{i:03}.parquet", (mtime, mtime))
        flows_df = sensor.stream_packet_flows(
            spark,
            tmp_path,
            output=tmp_path / "out",
            intake=IngestConfig(files_per_batch=1),
        )
        assert flows_df.count() == i + 1


def test_closing_without_new_input_flushes_once(spark, tmp_path):
    write_table(tmp_path, "packets", [make_packet(1, 0)])
    configs = [IngestConfig(lateness_s=5), IngestConfig(), IngestConfig()]
    assert [
        sensor.stream_packet_flows(
            spark, tmp_path, output=tmp_path / "out", intake=config
        ).count()
        for config in configs
    ] == [0, 1, 1]


def test_stopping_mid_backlog_does_not_flush_open_flows(spark, tmp_path, monkeypatch):
    def stop_after_one_batch(query):
        while query.isActive and not query.lastProgress:
            time.sleep(0.1)
        query.stop()

    def run_and_get_packet_counts() -> list[int]:
        flows_df = sensor.stream_packet_flows(
            spark,
            tmp_path,
            output=tmp_path / "out",
            intake=IngestConfig(files_per_batch=1),
        )
        return [row.packets for row in flows_df.collect()]

    write_table(tmp_path, "packets", [make_packet(1, 0), make_packet(2, 5)], files=2)
    with monkeypatch.context() as patch:
        original_trigger = DataStreamWriter.trigger
        patch.setattr(
            DataStreamWriter,
            "trigger",
            lambda writer, **_: original_trigger(writer, processingTime="1000 days"),
        )
        patch.setattr(StreamingQuery, "processAllAvailable", stop_after_one_batch)
        assert run_and_get_packet_counts() == []
    assert run_and_get_packet_counts() == [2]


def test_polling_job_picks_up_new_files(spark, tmp_path):
    def wait_for_output(pattern: str) -> None:
        deadline = time.monotonic() + 90
        while not any(tmp_path.glob(f"out/{pattern}")):
            assert time.monotonic() < deadline and job_thread.is_alive()
            time.sleep(0.1)

    write_table(tmp_path, "packets", [make_packet(1, 0)])
    job_kwargs = {
        "output": tmp_path / "out",
        "intake": IngestConfig(poll_s=0.2, lateness_s=1),
    }
    job_thread = threading.Thread(
        target=sensor.stream_packet_flows, args=(spark, tmp_path), kwargs=job_kwargs
    )
    job_thread.start()
    try:
        wait_for_output("checkpoint/commits/0")
        write_table(tmp_path, "packets", [make_packet(2, 60)])
        wait_for_output("flows/batch=*")
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join()
    assert [
        row.first_packet_id
        for row in spark.read.parquet(f"{tmp_path}/out/flows").collect()
    ] == [1]


def test_scoring_preserves_all_fields_and_quarantines_invalid_records(
    spark, made_up_data, tmp_path
):
    events_df = scoring.score_flows(spark, made_up_data, mode="both", output=tmp_path)
    assert set(EVENT_FIELDS) <= set(events_df.columns)
    posted = brute_force.posted_flows(made_up_data)
    logged = brute_force.logged_flows(made_up_data)
    flows_by_key = {("url", row["post_id"], row["item_no"]): row for row in posted}
    flows_by_key |= {("csv", row["file_id"], row["line_no"]): row for row in logged}
    for event in collect_rows(events_df):
        flow = flows_by_key.pop(
            (event["channel"], event["source_id"], event["item_no"])
        )
        assert json.loads(event["features_json"]) == {
            name: flow[column] for name, column in zip(FEATURE_NAMES, FEATURE_COLUMNS)
        }

    quarantined_by_reason = brute_force.group_by(
        collect_rows(spark.read.parquet(f"{tmp_path}/quarantine")), "reason"
    )
    assert quarantined_by_reason.keys() == {
        "feature_overflow",
        "invalid_body",
        "not_an_object",
    }
    assert {
        (row["channel"], row["source_id"], row["item_no"])
        for row in quarantined_by_reason["feature_overflow"]
    } == flows_by_key.keys()


def test_scored_events_feed_firewall_jobs(spark, made_up_data, tmp_path):
    scored_df = scoring.score_flows(
        spark,
        made_up_data,
        mode="both",
        output=tmp_path,
        intake=IngestConfig(files_per_batch=2),
    )
    events = scored_df.select("id", "src_ip", "is_anomaly").collect()
    assert len({event.id for event in events}) == len(events)
    auto_block_actions(spark, tmp_path, output=tmp_path)
    blocked_ips = {row.src_ip for row in current_blocklist(spark, tmp_path).collect()}
    assert blocked_ips == {event.src_ip for event in events if event.is_anomaly}


def test_channel_failure_stops_all_queries(spark, made_up_data, monkeypatch):
    def fail(*args):
        raise InterruptedError

    monkeypatch.setattr(scoring, "logged_flows", fail)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        scoring.score_flows(
            spark, made_up_data, mode="both", intake=IngestConfig(poll_s=0.2)
        )
    assert not spark.streams.active


def test_scores_directory_of_rotated_logs(spark, made_up_data, tmp_path):
    log_dir = tmp_path / "flow logs"
    log_dir.mkdir()

    def write_and_score_log(filename: str, content: bytes) -> Counter:
        (log_dir / filename).write_bytes(content)
        events_df = scoring.score_flow_log(
            spark,
            made_up_data,
            output=tmp_path / "out",
            log_folder=str(log_dir),
            sensor_name="s",
        )
        return Counter(
            map(
                tuple,
                events_df.select(
                    "line_no", "sensor_name", "src_ip", "dst_port"
                ).collect(),
            )
        )

    initial_events = write_and_score_log(
        "1.csv", "\nSrc IP,Dst Port\nbüro,80\n10.0.0.2\n".encode()
    )
    assert initial_events == {(3, "s", "büro", 80): 1, (4, "s", "10.0.0.2", None): 1}
    (log_dir / "1.csv").rename(log_dir / "2.csv")
    # The invalid UTF-8 byte is synthetic test data.
    assert write_and_score_log("1.csv", b"dest_port,src\r\n22,\xff,surplus\r\n") == {
        **initial_events,
        (2, "s", "�", 22): 1,
    }


def test_deployment_switches_models_without_rescoring(spark, data, tmp_path):
    flows_by_model = brute_force.group_by(
        brute_force.posted_flows(data),
        lambda row: "live" if row["received_at"] < START_TIME else "candidate",
    )
    expected = [
        row | {"model_name": name}
        for name in flows_by_model
        for row in Model.named(data, name).live_events(flows_by_model[name])
    ]
    for _ in range(2):
        assert_rows_equal(
            scoring.deploy_model_and_resume(spark, data, output=tmp_path), expected
        )


def test_invalid_or_tampered_models_are_rejected_before_writing_output(
    spark, made_up_data, tmp_path
):
    pinned_model = publish_bundle(
        ModelReference().load(spark, made_up_data),
        Location(spark, f"{tmp_path}/models"),
    )
    (bundle_file,) = tmp_path.glob("models/live/version=1/*.parquet")
    assert pinned_model.sha256 == hashlib.sha256(bundle_file.read_bytes()).hexdigest()
    for model, message in (
        (replace(pinned_model, sha256="0" * 64), "SHA-256"),
        (ModelReference("swapped"), "names_ok"),
    ):
        with pytest.raises(ValueError, match=message):
            scoring.score_posted_flows(
                spark, made_up_data, output=tmp_path / "out", model=model
            )
    assert not (tmp_path / "out").exists()


def test_deployment_verifies_configured_checksums_and_scores_new_posts(
    spark, made_up_data, tmp_path
):
    def post_and_deploy(post_id: int, **job_kwargs) -> dict:
        write_table(
            tmp_path,
            "flow_posts",
            [{"post_id": post_id, "received_at": at(-1), "body": "{}"}],
        )
        events_df = scoring.deploy_model_and_resume(
            spark, tmp_path, output=tmp_path / "out", **job_kwargs
        )
        return dict(events_df.select("post_id", "model_name").collect())

    write_table(tmp_path, "model_bundles", load(made_up_data, "model_bundles"))
    digest = hashlib.sha256(
        (tmp_path / "model_bundles.parquet" / "part-000.parquet").read_bytes()
    ).hexdigest()
    with pytest.raises(ValueError, match="SHA-256"):
        post_and_deploy(1, before_sha256=digest, after_sha256="0" * 64)
    assert not (tmp_path / "out").exists()
    assert post_and_deploy(2, before_sha256=digest, after_sha256=digest) == {
        1: "live",
        2: "live",
    }
    assert post_and_deploy(3) == {1: "live", 2: "live", 3: "candidate"}


def test_scored_events_are_forwarded_once_and_validated_by_event_store(
    spark, made_up_data, tmp_path
):
    posts, signed_requests = load(made_up_data, "flow_posts"), []
    posts.append(
        {
            "post_id": 999,
            "received_at": at(0),
            "body": json.dumps({"Protocol": "x" * 17}),
        }
    )
    write_table(tmp_path, "model_bundles", load(made_up_data, "model_bundles"))
    for batch in (posts[::2], posts[1::2]):
        write_table(tmp_path, "flow_posts", batch)
        previous_requests, signed_requests = signed_requests, collect_rows(
            forwarding.forward_scored_events(spark, tmp_path, output=tmp_path / "out")
        )
        assert all(row in signed_requests for row in previous_requests)

    flows = Model.named(tmp_path).live_events(brute_force.posted_flows(tmp_path))
    assert (
        len({row["x_nonce"] for row in signed_requests})
        == len(signed_requests)
        == len(flows)
    )
    for row, flow in zip(
        *(
            sorted(rows, key=lambda row: (row["post_id"], row["item_no"]))
            for rows in (signed_requests, flows)
        )
    ):
        body = json.loads(row["body"])
        assert (
            row["x_signature"] == brute_force.compute_signature(row)
            and body["mlp_score"] == flow["mlp_score"]
        )
        assert body["features_json"] == {
            name: flow[column] for name, column in zip(FEATURE_NAMES, FEATURE_COLUMNS)
        }
        accepted = ("accepted", flow["verdict"], flow["is_anomaly"])
        expected = ("bad_value", None, False) if row["post_id"] == 999 else accepted
        assert (row["outcome"], row["verdict"], row["block_written"]) == expected


def test_signed_ingest_writes_all_output_tables(spark, made_up_data, tmp_path):
    event_store.ingest_signed_events(spark, made_up_data, output=tmp_path)
    outcomes = brute_force.request_outcomes(made_up_data)
    tables = ("flow_events.parquet", "firewall_actions.parquet", "quarantine")
    events_df, actions_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in tables
    )
    assert events_df.columns[:17] == list(EVENT_COLUMNS)
    assert list(json.loads(events_df.first().features_json)) == list(FEATURE_NAMES)
    triggering_request_ids = sorted(
        row["request_id"] for row in outcomes if row["block_written"]
    )
    assert sorted(map(tuple, actions_df.select("id", "event_id").collect())) == list(
        enumerate(triggering_request_ids, 1)
    )
    assert_rows_equal(
        quarantine_df.drop("batch", "event_date"),
        [row for row in outcomes if row["outcome"] != "accepted"],
    )
    active_claims = collect_rows(
        ReplayGuard(
            Location(spark, str(tmp_path)), AuthConfig.nonce_lifetime_s
        ).live_claims()
    )
    assert min(row["held_until"] for row in active_claims) >= max(
        row["received_at"] for row in outcomes
    ).replace(microsecond=0)


def test_signed_ingest_requires_secret(spark, made_up_data):
    with pytest.raises(ValueError, match="secret is empty"):
        event_store.ingest_signed_events(
            spark, made_up_data, authentication=AuthConfig(secret="")
        )


def test_downstream_store_accepts_all_forwarded_events(spark, sample_data, tmp_path):
    # Dummy secret that exceeds the hash block size.
    secret = "ü" * 50
    signed_df = sign_outgoing_events(spark, sample_data, secret=secret)
    requests_df = signed_df.selectExpr(
        "*", "id AS request_id", "timestamp_seconds(bigint(x_timestamp)) AS received_at"
    )
    requests_df.write.parquet(f"{tmp_path}/event_requests.parquet")
    write_table(tmp_path, "request_nonces", [])
    result_df = event_store.ingest_signed_events(
        spark, tmp_path, authentication=AuthConfig(secret), auto_block=False
    )
    accepted = {"outcome": "accepted", "block_written": False}
    assert_rows_equal(
        result_df,
        [
            row | accepted | {"request_id": row["id"]}
            for row in load(sample_data, "flow_events")
        ],
    )


def test_replaying_commands_on_listed_rules_yields_final_rules(
    spark, made_up_data, tmp_path
):
    rules = controller.firewall_controller_run(
        spark, made_up_data, output=tmp_path, intake=IngestConfig(files_per_batch=2)
    ).collect()
    rule_counts = Counter(
        {(row.gateway, row.src_ip): row.rules_before for row in rules}
    )
    for command in (
        spark.read.parquet(f"{tmp_path}/commands").orderBy("batch").collect()
    ):
        rule_counts[command.gateway, command.src_ip] += (
            command.times if command.command == "add" else -command.times
        )
        assert rule_counts[command.gateway, command.src_ip] >= 0
    assert rule_counts == Counter(
        {(row.gateway, row.src_ip): row.rules_after for row in rules}
    )
    last_ids = spark.read.parquet(f"{tmp_path}/last_id").orderBy("batch").collect()
    assert last_ids[-1].id == max(
        row["id"] for row in load(made_up_data, "firewall_actions")
    )
