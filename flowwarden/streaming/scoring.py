"""Streaming scoring service that converts posted and logged flows into events with a verdict.

Each channel is a stream with its own checkpoint. All channels append to the `flow_events` and
`quarantine` tables in one output folder, partitioned by channel. Jobs that read stored events can use
that folder as their data folder.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json

from flowwarden.features import FLOW_METADATA
from flowwarden.functions.times import timestamp_literal
from flowwarden.functions.vectors import features_as_struct
from flowwarden.models.bundle import (
    CANDIDATE,
    LIVE,
    ModelBundle,
    ModelReference,
    publish_bundle,
)
from flowwarden.models.scoring import score_and_classify_flows
from flowwarden.operators.csv_files import extract_headers
from flowwarden.operators.flow_logs import logged_flows
from flowwarden.operators.joins import broadcast_if_small
from flowwarden.operators.ordering import number_rows
from flowwarden.operators.posts import (
    materialize_decoded,
    parse_post_items,
    extract_flows,
    get_rejected_items,
)
from flowwarden.operators.verdicts import VERDICT_COLUMNS, Thresholds
from flowwarden.session import run_concurrently
from flowwarden.sources.change_tables import ChangeTable, TableLayout
from flowwarden.sources.file_streams import compute_net_changes
from flowwarden.sources.folders import Location, resolve_output_folder
from flowwarden.sources.schemas import EVENT_FIELDS, TABLE_SCHEMAS
from flowwarden.sources.sinks import (
    BatchTable,
    get_batch_id_offset,
    exclude_existing_rows,
)
from flowwarden.sources.tables import (
    TABLE_LAYOUTS,
    DataLocation,
    read_table,
    stream_table,
)
from flowwarden.streaming.log_follower import LogFollower
from flowwarden.streaming.runner import (
    IngestConfig,
    run_polling_loop,
    run_stream,
    stop_streams,
)

POSTS, LOGS = "url", "csv"
_CHANNELS = (POSTS, LOGS)
MODES = {POSTS: (POSTS,), LOGS: (LOGS,), "both": _CHANNELS}

# Default time at which a simulated deployment switches model bundles.
CUTOVER_TIME = "2025-03-14T00:00:00Z"

_EVENTS_TABLE = "flow_events.parquet"

# `source_id` and `item_no` identify an item within a post, or a line within a log file.
_EVENT_SCHEMA = f"source_id bigint, item_no bigint, model_name string, {TABLE_SCHEMAS['flow_events']}"
_ORIGIN = ("source_id", "item_no")
_ORIGIN_SCHEMA = "source_id bigint, item_no bigint, created_at timestamp"
_QUARANTINE_LAYOUT = TableLayout(
    f"{_ORIGIN_SCHEMA}, sensor_name string, reason string, content string",
    _ORIGIN,
    "created_at",
)
_HEADER_SCHEMA = "file_id bigint, header_no bigint, field_names array<string>"

# Maps each channel's input column names to those of `_ORIGIN_SCHEMA`.
_ORIGIN_COLUMN_RENAMES = {
    POSTS: {"post_id": "source_id", "received_at": "created_at"},
    LOGS: {"file_id": "source_id", "line_no": "item_no", "read_at": "created_at"},
}


class _ChannelScorer:
    """Scores the flows of one channel and writes each to the event or quarantine table."""

    def __init__(
        self,
        output: Location,
        name: str,
        bundle: ModelBundle,
        thresholds: Thresholds,
        stop_event: Event,
    ) -> None:
        self.name = name
        self.folder = output / name
        self.stopping = stop_event
        self._bundle = bundle
        self._thresholds = thresholds
        self._names = _ORIGIN_COLUMN_RENAMES[name]
        layout = replace(TABLE_LAYOUTS["flow_events"], schema=_EVENT_SCHEMA)
        self.events = ChangeTable(output / _EVENTS_TABLE / f"channel={name}", layout)
        self._quarantine = ChangeTable(
            output / "quarantine" / f"channel={name}", _QUARANTINE_LAYOUT
        )
        self._seen = ChangeTable(
            self.folder / "seen",
            replace(_QUARANTINE_LAYOUT, schema=_ORIGIN_SCHEMA),
            keeps_batches=False,
        )

    def unseen(self, df: DataFrame, keys: Sequence[str], batch_id: int) -> DataFrame:
        """Deduplicate the input against earlier batches. Only the matching date partitions of `seen` are read."""
        if self._seen.is_new(batch_id):
            return df
        stored_keys = [self._names[key] for key in keys]
        seen = self._seen.matching(
            df.withColumnsRenamed(self._names), batch_id, on=stored_keys
        )
        return df.join(
            broadcast_if_small(seen.select(stored_keys).distinct().toDF(*keys)),
            list(keys),
            "left_anti",
        )

    def store(
        self,
        flows: DataFrame,
        batch_id: int,
        rejected: DataFrame | None = None,
        withdrawn: DataFrame | None = None,
    ) -> None:
        """Score the flows and append them as events. Quarantine unscorable flows along with the `rejected` rows.

        Rows that earlier batches wrote for the posts in `withdrawn` are retracted.
        """

        def write_changes(table: ChangeTable, df: DataFrame) -> None:
            if withdrawn is None or table.has_batch(batch_id):
                table.append(df, batch_id)
            else:
                table.append(
                    df,
                    batch_id,
                    table.matching(
                        withdrawn.withColumnsRenamed(self._names), batch_id, _ORIGIN[:1]
                    ),
                )

        flows = flows.withColumnsRenamed(self._names)
        classified = score_and_classify_flows(
            flows, self._bundle, self._thresholds, single_precision=True
        ).withColumns(
            {
                "item_no": col("item_no").cast("bigint"),
                "model_name": lit(self._bundle.name),
                "flow_id": lit(None).cast("bigint"),
                "features_json": to_json(features_as_struct()),
            }
        )
        lineage_columns = ("source_id", "item_no", "model_name")
        events, _ = number_rows(
            classified.select(*lineage_columns, "created_at", *EVENT_FIELDS), order=[]
        )
        # One channel uses even IDs and the other odd IDs, so they need no coordination.
        event_id = (
            get_batch_id_offset(batch_id)
            + len(_CHANNELS) * col("row_no")
            + _CHANNELS.index(self.name)
        )
        scored = events.where("mlp_score IS NOT NULL").withColumn("id", event_id)
        quarantined = events.where("mlp_score IS NULL").selectExpr(
            *_ORIGIN,
            "created_at",
            "sensor_name",
            "'feature_overflow' AS reason",
            "features_json AS content",
        )
        quarantined = (
            quarantined
            if rejected is None
            else quarantined.unionByName(rejected.withColumnsRenamed(self._names))
        )
        seen = scored.select(self._seen.columns).union(
            quarantined.select(self._seen.columns)
        )
        writes = {self.events: scored, self._quarantine: quarantined, self._seen: seen}
        run_concurrently(
            self.folder.spark,
            *(partial(write_changes, table, df) for table, df in writes.items()),
        )


def _stream_posts(
    channel: _ChannelScorer, data_dir: DataLocation, intake: IngestConfig
) -> None:
    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        posts, retracted = compute_net_changes(batch_df, ["post_id"])
        items = materialize_decoded(
            parse_post_items(channel.unseen(posts, ["post_id"], batch_id))
        )
        rejected = get_rejected_items(items).selectExpr(
            "post_id",
            "item_no",
            "received_at",
            "sensor_name",
            "reason",
            "invalid_body AS content",
        )
        if retracted is not None:
            # Events are partitioned by event time, which is only available in the post bodies.
            event_times = extract_flows(parse_post_items(retracted)).select(
                "post_id", "event_time"
            )
            retracted = materialize_decoded(
                retracted.select("post_id", "received_at").join(
                    event_times, "post_id", "left"
                )
            )
        channel.store(extract_flows(items), batch_id, rejected, retracted)

    posts = stream_table(channel.folder.spark, data_dir, "flow_posts", intake.admission)
    run_stream(posts, channel.folder, intake, score_batch)


def _stream_log_lines(
    channel: _ChannelScorer, data_dir: DataLocation, intake: IngestConfig
) -> None:
    """Stream a table of log lines, in which one log may be spread over many batches, in any order.

    A look-ahead stream first scans the backlog and records only each log's first line. This way every
    header is known before its lines are scored, and no lines need to be buffered.
    """
    lines = stream_table(
        channel.folder.spark, data_dir, "flow_log_lines", intake.admission
    )
    look_ahead_folder = channel.folder / "look_ahead"
    prefetched_headers, seen_headers = (
        BatchTable(folder / "first_lines", _HEADER_SCHEMA)
        for folder in (look_ahead_folder, channel.folder)
    )

    def write_headers(table: BatchTable, batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            extract_headers(batch_df).select("file_id", "header_no", "field_names"),
            batch_id,
        )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_headers(seen_headers, batch_df, batch_id)
        candidates = (
            prefetched_headers.read()
            .union(seen_headers.read())
            .join(seen_headers.read_batch(batch_id), "file_id", "left_semi")
        )
        headers = candidates.groupBy("file_id").agg(
            F.min(struct("header_no", "field_names")).alias("first")
        )
        new_lines = channel.unseen(batch_df, ["file_id", "line_no"], batch_id)
        channel.store(
            logged_flows(new_lines, headers.select("file_id", "first.*")), batch_id
        )

    run_stream(
        lines,
        look_ahead_folder,
        replace(intake, poll_s=None),
        partial(write_headers, prefetched_headers),
    )
    if not channel.stopping.is_set():
        run_stream(lines, channel.folder, intake, score_batch)


def _stream_log_folder(
    channel: _ChannelScorer,
    log_folder: str,
    sensor_name: str | None,
    intake: IngestConfig,
) -> None:
    """Tail growing and rotating CSV logs into a staging table, and stream that table."""
    staging_folder = channel.folder / "collected"
    follower = LogFollower(staging_folder, log_folder, sensor_name)

    def poll_and_score(run_once_config: IngestConfig) -> None:
        follower.poll(intake)
        _stream_log_lines(channel, staging_folder.path, run_once_config)

    run_polling_loop(intake, poll_and_score, channel.stopping)


def score_flows(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    mode: str = POSTS,
    output: str | None = None,
    log_folder: str | None = None,
    sensor_name: str | None = None,
    model: ModelReference = ModelReference(),
    thresholds: Thresholds = Thresholds(),
    intake: IngestConfig = IngestConfig(),
) -> DataFrame:
    """Run the scoring service on posts (mode `url`), on CSV logs (`csv`) or on `both`, and return its event table.

    Logs come from the `flow_log_lines` table, or from the files in `log_folder`, which belong to `sensor_name`.
    The model bundle is validated before any input is read.
    """
    if mode not in MODES:
        raise ValueError(f"the mode must be one of {', '.join(MODES)}, not {mode!r}")
    bundle = model.load(spark, data_dir)
    folder = resolve_output_folder(spark, output, "score_flows")
    stop_event = Event()
    channels = [
        _ChannelScorer(folder, name, bundle, thresholds, stop_event)
        for name in MODES[mode]
    ]

    def stop_channels() -> None:
        stop_event.set()
        stop_streams(folder)

    def run_channel(channel: _ChannelScorer) -> None:
        if channel.name == POSTS:
            _stream_posts(channel, data_dir, intake)
        elif log_folder:
            _stream_log_folder(channel, log_folder, sensor_name, intake)
        else:
            _stream_log_lines(channel, data_dir, intake)

    run_concurrently(
        spark,
        *(partial(run_channel, channel) for channel in channels),
        cancel=stop_channels,
    )
    event_dfs = (
        channel.events.read().select(lit(channel.name).alias("channel"), "*")
        for channel in channels
    )
    return reduce(DataFrame.union, event_dfs)


def score_posted_flows(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    output: str | None = None,
    model: ModelReference = ModelReference(),
    thresholds: Thresholds = Thresholds(),
    intake: IngestConfig = IngestConfig(),
) -> DataFrame:
    """Convert a stream of posted JSON flow records into scored events, quarantining invalid records."""
    events = score_flows(
        spark,
        data_dir,
        mode=POSTS,
        output=output,
        model=model,
        thresholds=thresholds,
        intake=intake,
    )
    return events.selectExpr(
        "source_id AS post_id",
        "int(item_no) AS item_no",
        *FLOW_METADATA,
        *VERDICT_COLUMNS,
    )


def score_flow_log(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    output: str | None = None,
    log_folder: str | None = None,
    sensor_name: str | None = None,
    model: ModelReference = ModelReference(),
    thresholds: Thresholds = Thresholds(),
    intake: IngestConfig = IngestConfig(),
) -> DataFrame:
    """Stream rotated CSV flow logs, each with its own header, and convert every line into a scored event."""
    events = score_flows(
        spark,
        data_dir,
        mode=LOGS,
        output=output,
        log_folder=log_folder,
        sensor_name=sensor_name,
        model=model,
        thresholds=thresholds,
        intake=intake,
    )
    return events.selectExpr(
        "source_id AS file_id", "item_no AS line_no", *FLOW_METADATA, *VERDICT_COLUMNS
    )


def score_both_sources(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    output: str | None = None,
    model: ModelReference = ModelReference(),
    thresholds: Thresholds = Thresholds(),
    intake: IngestConfig = IngestConfig(),
) -> DataFrame:
    """Score posted flows and logged flows concurrently into one event table."""
    events = score_flows(
        spark,
        data_dir,
        mode="both",
        output=output,
        model=model,
        thresholds=thresholds,
        intake=intake,
    )
    return events.select(
        "channel", "source_id", "item_no", *FLOW_METADATA, *VERDICT_COLUMNS
    )


def deploy_model_and_resume(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    output: str | None = None,
    before: str = LIVE,
    after: str = CANDIDATE,
    after_models: str | None = None,
    before_sha256: str | None = None,
    after_sha256: str | None = None,
    switch_at: str = CUTOVER_TIME,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Score recorded posts across a deployment: with bundle `before` until `switch_at`, and then with `after`.

    The bundles come from the `model_bundles` table, or the second from `after_models`. Each is validated, verified
    against its file's configured SHA-256, and published to `models`. The stream stops for the cutover and resumes from
    its checkpoint, so no flow is lost or scored twice; a rerun scores new posts with the second bundle. A live
    service is switched the same way: stop `score_flows`, and restart it on the same output folder with the new model.
    """
    model_refs = ModelReference(before, None, before_sha256), ModelReference(
        after, after_models, after_sha256
    )
    bundles = [model_ref.load(spark, data_dir) for model_ref in model_refs]
    folder = resolve_output_folder(spark, output, "deploy_model_and_resume")
    staging_folder = folder / "inbox"
    cutover_marker = folder / "switched"
    staged_posts = BatchTable(
        staging_folder / "flow_posts.parquet", TABLE_SCHEMAS["flow_posts"]
    )

    def stage_and_score(posts: DataFrame, bundle: ModelBundle) -> DataFrame:
        staged_posts.append(
            exclude_existing_rows(posts, staged_posts.read(), ["post_id"]),
            staged_posts.next_batch(),
        )
        model = publish_bundle(bundle, folder / "models")
        return score_flows(
            spark,
            staging_folder.path,
            output=folder.path,
            model=model,
            thresholds=thresholds,
        )

    recorded_posts = read_table(spark, data_dir, "flow_posts")
    if not cutover_marker.exists():
        stage_and_score(
            recorded_posts.where(col("received_at") < timestamp_literal(switch_at)),
            bundles[0],
        )
        cutover_marker.make_folder()
    return stage_and_score(recorded_posts, bundles[1]).selectExpr(
        "source_id AS post_id",
        "int(item_no) AS item_no",
        *("model_name", "mlp_score", "iso_score", "is_anomaly", "verdict"),
    )
