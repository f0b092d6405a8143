"""Change tables with inserts and retractions: current rows, partition pruning, and compaction."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from flowwarden.functions.times import MICROS_PER_DAY
from flowwarden.plans.events import compact_event_table, source_history
from flowwarden.session import arrow_schema, create_local_dataframe
from flowwarden.sources.change_tables import (
    COMPACTION_SETTING,
    ChangeTable,
    TableLayout,
)
from flowwarden.sources.folders import Location
from flowwarden.sources.schemas import TABLE_SCHEMAS
from flowwarden.sources.tables import read_table
from flowwarden.streaming.scoring import score_flows
from tests.support.made_up import make_event
from tests.support.tables import assert_rows_equal, at, load, collect_rows, write_table
from tests.support.tasks import rows_read_by_tasks

SECONDS_PER_DAY = 86_400
NOTES_LAYOUT = TableLayout(
    "name string, noted_at timestamp, value int", ("name",), "noted_at"
)


def make_notes_df(spark, *rows: tuple):
    return create_local_dataframe(
        spark,
        [(name, at(seconds), value) for name, seconds, value in rows],
        NOTES_LAYOUT.schema,
    )


def values(df) -> dict:
    rows = df.select("name", "value").collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def add_event_batch(data_dir: Path, batch_id: int, events: list[dict]) -> None:
    """Write a batch of events from a single date using the event store's partition layout."""
    partition_dir = (
        data_dir
        / "flow_events.parquet"
        / f"batch={batch_id}"
        / f"event_date={events[0]['event_time'].date()}"
    )
    partition_dir.mkdir(parents=True)
    pq.write_table(
        pa.Table.from_pylist(events, arrow_schema(TABLE_SCHEMAS["flow_events"])),
        partition_dir / "part.parquet",
    )


def test_reads_are_correct_across_retractions_and_compactions(
    spark, session_setting, tmp_path
):
    session_setting(COMPACTION_SETTING, "2")
    table = ChangeTable(
        Location(spark, str(tmp_path)), NOTES_LAYOUT, keeps_batches=False
    )
    steps = [
        (
            [("a", 0, 1), (None, 0, 1), ("b", SECONDS_PER_DAY, 1)],
            [],
            {"a": 1, None: 1, "b": 1},
        ),
        ([("a", 0, 2)], [("a", 0, 1)], {"a": 2, None: 1, "b": 1}),
        ([], [(None, 0, 1), ("b", SECONDS_PER_DAY, 1)], {"a": 2}),
        ([(None, 0, 1)], [], {"a": 2, None: 1}),
        ([("c", -SECONDS_PER_DAY, 5)], [("a", 0, 2)], {None: 1, "c": 5}),
    ]
    for batch_id, (inserted, retracted, expected) in enumerate(steps):
        table.append(
            make_notes_df(spark, *inserted), batch_id, make_notes_df(spark, *retracted)
        )
        table.append(make_notes_df(spark, ("repeated", 0, 0)), batch_id)
        assert values(table.read()) == expected
    assert values(table.read(before=4)) == steps[3][-1]
    assert values(table.retracted_in(4)) == {"a": 2} and table.retracted_in(3) is None
    assert sorted(batch_dir.name for batch_dir in tmp_path.glob("batch=*")) == [
        "batch=2",
        "batch=3",
        "batch=4",
    ]


def test_late_row_lookup_scans_only_partitions_of_the_row_and_its_session(
    spark, tmp_path
):
    table = ChangeTable(Location(spark, str(tmp_path)), NOTES_LAYOUT)
    long_key_rows = [
        ("long", seconds, 0)
        for seconds in (
            SECONDS_PER_DAY + 9,
            2 * SECONDS_PER_DAY - 5,
            2 * SECONDS_PER_DAY + 3,
            4 * SECONDS_PER_DAY,
        )
    ]
    table.append(
        make_notes_df(
            spark,
            ("short", 0, 0),
            ("short", SECONDS_PER_DAY + 9, 0),
            ("short", 2 * SECONDS_PER_DAY + 3, 0),
            *long_key_rows,
        ),
        0,
    )
    # Deliberately corrupt these date partitions so that any scan of them fails.
    for day in (0, 4):
        next(
            tmp_path.glob(
                f"batch=0/event_date={at(day * SECONDS_PER_DAY).date()}/part*"
            )
        ).write_text("junk")
    late_df = make_notes_df(
        spark, ("short", SECONDS_PER_DAY, 0), ("long", SECONDS_PER_DAY, 0)
    )
    day_range_exprs = (
        "unix_micros(noted_at) AS since_us",
        f"since_us + {MICROS_PER_DAY - 1} AS until_us",
    )
    ranges_df = late_df.selectExpr("name AS key", *day_range_exprs)
    affected_df, _ = table.reached_from(ranges_df, col("name"), 10_000_000, before=1)
    assert dict(affected_df.groupBy("name").count().collect()) == {
        "short": 1,
        "long": 3,
    }
    assert (
        table.matching(
            make_notes_df(spark, ("short", SECONDS_PER_DAY + 9, 7)), before=1
        ).count()
        == 1
    )


def test_compaction_merges_small_files_and_enables_row_group_pruning_by_source(
    spark, tmp_path
):
    rng, events = random.Random(0), []
    for batch_id in range(200):
        for _ in range(99):
            src_ip = rng.choice(
                ["busy", f"10.0.0.{rng.randrange(250)}", f"10.0.1.{rng.randrange(250)}"]
            )
            seconds = batch_id // 100 * SECONDS_PER_DAY + rng.randrange(SECONDS_PER_DAY)
            events.append(
                make_event(
                    len(events),
                    seconds,
                    src_ip,
                    "b",
                    features_json=rng.randbytes(60).hex(),
                )
            )
        add_event_batch(tmp_path, batch_id, events[-99:])
    partition_stats = compact_event_table(
        spark, str(tmp_path), file_bytes=1 << 20
    ).collect()
    assert [row.events for row in partition_stats] == [9900] * 2 and sum(
        row.files for row in partition_stats
    ) <= 6

    compacted_df = read_table(spark, str(tmp_path), "flow_events")
    target_ip = "10.0.1.7"
    with rows_read_by_tasks(spark) as rows_per_task:
        matched_rows = collect_rows(
            compacted_df.where(col("src_ip") == target_ip).select(*events[0])
        )
    assert_rows_equal(
        matched_rows, [row for row in events if row["src_ip"] == target_ip]
    )
    assert 0 < len(matched_rows) <= sum(rows_per_task) < len(events) / 8
    assert source_history(spark, str(tmp_path), src_ip="unknown").isEmpty()

    add_event_batch(tmp_path, 200, [make_event(-1, SECONDS_PER_DAY, target_ip, "late")])
    compact_event_table(spark, str(tmp_path))
    recompacted_df = read_table(spark, str(tmp_path), "flow_events")
    unchanged_files = {
        file for file in compacted_df.inputFiles() if str(at(0).date()) in file
    }
    assert len(
        set(recompacted_df.inputFiles()) - unchanged_files
    ) == 1 and unchanged_files < set(recompacted_df.inputFiles())
    assert sorted(row.id for row in recompacted_df.select("id").collect()) == list(
        range(-1, len(events))
    )


def test_compaction_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    events = [make_event(event_id, event_id, "", "b") for event_id in range(3)]
    for row in events:
        add_event_batch(tmp_path, row["id"], [row])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "write_json", raise_interrupted)
        compact_event_table(spark, str(tmp_path))
    for expected_file_count in (3, 1, 1):
        events_df = read_table(spark, str(tmp_path), "flow_events")
        assert (
            sorted(row.id for row in events_df.collect()) == [0, 1, 2]
            and len(events_df.inputFiles()) == expected_file_count
        )
        compact_event_table(spark, str(tmp_path))


def test_compacted_table_preserves_writer_columns_and_accepts_appends(
    spark, made_up_data, tmp_path
):
    def append_post_and_score(post_id: int) -> list[dict]:
        write_table(
            tmp_path,
            "flow_posts",
            [{"post_id": post_id, "received_at": at(post_id), "body": "[{}, {}]"}],
        )
        return collect_rows(
            score_flows(spark, tmp_path, output=tmp_path / "out").orderBy("id")
        )

    write_table(tmp_path, "model_bundles", load(made_up_data, "model_bundles"))
    rows_before = append_post_and_score(1)
    assert compact_event_table(spark, str(tmp_path / "out")).first().events == 2
    rows_after = append_post_and_score(2)
    assert rows_after[:2] == rows_before and [
        row["source_id"] for row in rows_after
    ] == [1, 1, 2, 2]
