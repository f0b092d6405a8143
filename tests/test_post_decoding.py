"""Per-task batch size limits for decoding POST bodies. All bodies are synthetic test data."""

import json

import pytest

from flowwarden.operators import posts
from flowwarden.plans import intake
from flowwarden.session import ARROW_BYTES_SETTING, arrow_batches_of
from flowwarden.streaming import forwarding, scoring
from tests.support.tables import at, load, write_table

POST_COUNT, BODY_BYTES = 40, 100_000


@pytest.fixture
def large_posts(tmp_path, monkeypatch, session_setting):
    """Return a data directory whose 4 MB of posts reach one task in one batch. Decoding half at once fails the job."""
    original_read_texts = posts._read_texts
    post_limit = POST_COUNT // 2

    def read_texts_with_limit(layouts, layout_numbers, values):
        if len(layout_numbers) >= post_limit:
            raise MemoryError(f"{len(layout_numbers)} large posts were decoded at once")
        return original_read_texts(layouts, layout_numbers, values)

    monkeypatch.setattr(posts, "_read_texts", read_texts_with_limit)
    session_setting("spark.sql.shuffle.partitions", "1")
    bodies = [
        json.dumps({"Destination Port": port, "note": "x" * BODY_BYTES})
        for port in range(POST_COUNT)
    ]
    write_table(
        tmp_path,
        "flow_posts",
        [{"post_id": n, "received_at": at(n), "body": b} for n, b in enumerate(bodies)],
    )
    return tmp_path


@pytest.fixture
def small_workers(monkeypatch):
    """Fail the job if a Python worker receives at least half of the large posts in one batch."""
    original_split_batch = posts._pieces
    post_limit = POST_COUNT // 2

    def split_batch_with_limit(batch):
        if len(batch) >= post_limit:
            raise MemoryError(f"{len(batch)} large posts were sent at once")
        return original_split_batch(batch)

    monkeypatch.setattr(posts, "_pieces", split_batch_with_limit)


def test_no_posts_are_dropped_at_chunk_boundaries(
    spark, tmp_path, monkeypatch, session_setting
):
    monkeypatch.setattr(posts, "_PIECE_BYTES", 4)
    session_setting("spark.sql.shuffle.partitions", "1")
    bodies = [None, "{}", "", "[{}]", json.dumps([{}] * 50), None, "[]", "{}"]
    write_table(
        tmp_path,
        "flow_posts",
        [{"post_id": n, "received_at": at(0), "body": b} for n, b in enumerate(bodies)],
    )
    receipts = intake.post_receipts(spark, tmp_path).orderBy("post_id").collect()
    assert [row.accepted for row in receipts] == [0, 1, 0, 1, 50, 0, 0, 1]


def test_parse_quality_decodes_posts_in_chunks(spark, large_posts):
    row = (
        intake.feature_parse_quality(spark, large_posts)
        .where("feature = 'Destination Port'")
        .first()
    )
    assert (row.flows, row.true_zero, row.non_zero) == (POST_COUNT, 1, POST_COUNT - 1)


def test_forwarding_decodes_posts_in_chunks(spark, made_up_data, large_posts):
    write_table(large_posts, "model_bundles", load(made_up_data, "model_bundles"))
    requests_df = forwarding.forward_scored_events(spark, large_posts).select(
        "post_id", "outcome"
    )
    assert sorted(requests_df.collect()) == [
        (post_id, "accepted") for post_id in range(POST_COUNT)
    ]


def test_scoring_both_sources_decodes_posts_in_chunks(spark, made_up_data, large_posts):
    write_table(large_posts, "model_bundles", load(made_up_data, "model_bundles"))
    lines = [
        {"file_id": 1, "line_no": n, "read_at": at(0), "line": line}
        for n, line in enumerate(["Dst Port", "80"])
    ]
    write_table(large_posts, "flow_log_lines", lines)
    events_df = scoring.score_both_sources(spark, large_posts).select(
        "channel", "dst_port"
    )
    assert sorted(events_df.collect()) == [
        ("csv", 80),
        *(("url", port) for port in range(POST_COUNT)),
    ]


def test_forwarding_limits_arrow_batch_size(
    spark, made_up_data, large_posts, small_workers
):
    write_table(large_posts, "model_bundles", load(made_up_data, "model_bundles"))
    requests_df = forwarding.forward_scored_events(spark, large_posts).select(
        "post_id", "outcome"
    )
    assert sorted(requests_df.collect()) == [
        (post_id, "accepted") for post_id in range(POST_COUNT)
    ]


def test_arrow_batch_limit_is_unset_after_failure(spark):
    with pytest.raises(InterruptedError), arrow_batches_of(spark, 1000):
        assert spark.conf.get(ARROW_BYTES_SETTING) == "1000"
        raise InterruptedError
    assert spark.conf.get(ARROW_BYTES_SETTING, None) is None


def test_session_arrow_batch_limit_is_not_overridden(spark, session_setting):
    session_setting(ARROW_BYTES_SETTING, "8m")
    with arrow_batches_of(spark, 1000):
        assert spark.conf.get(ARROW_BYTES_SETTING) == "8m"
    assert spark.conf.get(ARROW_BYTES_SETTING) == "8m"


def test_scoring_both_sources_limits_arrow_batch_size(
    spark, made_up_data, large_posts, small_workers
):
    write_table(large_posts, "model_bundles", load(made_up_data, "model_bundles"))
    lines = [
        {"file_id": 1, "line_no": n, "read_at": at(0), "line": line}
        for n, line in enumerate(["Dst Port", "80"])
    ]
    write_table(large_posts, "flow_log_lines", lines)
    events_df = scoring.score_both_sources(spark, large_posts).select(
        "channel", "dst_port"
    )
    assert sorted(events_df.collect()) == [
        ("csv", 80),
        *(("url", port) for port in range(POST_COUNT)),
    ]
