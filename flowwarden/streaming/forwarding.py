"""Forward events from the scoring service to the event store as signed requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flowwarden.functions.signing import require_secret
from flowwarden.models.bundle import ModelReference
from flowwarden.operators.nonces import AuthConfig
from flowwarden.operators.requests import sign_events
from flowwarden.operators.verdicts import Thresholds
from flowwarden.sources.change_tables import ChangeTable
from flowwarden.sources.file_streams import compute_net_changes
from flowwarden.sources.folders import resolve_output_folder
from flowwarden.sources.tables import TABLE_LAYOUTS, DataLocation, stream_table
from flowwarden.streaming.event_store import ingest_signed_events
from flowwarden.streaming.runner import IngestConfig, run_polling_loop, run_stream
from flowwarden.streaming.scoring import score_flows


def forward_scored_events(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    output: str | None = None,
    model: ModelReference = ModelReference(),
    thresholds: Thresholds = Thresholds(),
    authentication: AuthConfig = AuthConfig(),
    auto_block: bool = True,
    intake: IngestConfig = IngestConfig(),
) -> DataFrame:
    """Score posted flows, forward each new event as a signed request, and authenticate and store it.

    Three streams are chained through tables: events and their `event_requests` are written to the `scorer` folder,
    and the event store in `store` ingests them like any other requests. Retractions propagate through every stage.
    Returns each request with its outcome.
    """
    secret = require_secret(authentication.secret)
    folder = resolve_output_folder(spark, output, "forward_scored_events")
    scorer_folder = folder / "scorer"
    store_folder = folder / "store"
    requests_table = ChangeTable(
        scorer_folder / "event_requests.parquet", TABLE_LAYOUTS["event_requests"]
    )

    def build_signed_requests(events: DataFrame) -> DataFrame:
        return sign_events(events, secret).withColumn(
            "remote_addr", lit(None).cast("string")
        )

    def sign_batch(batch_df: DataFrame, batch_id: int) -> None:
        inserted, retracted = compute_net_changes(batch_df, ["id"])
        requests_table.append(
            build_signed_requests(inserted),
            batch_id,
            None if retracted is None else build_signed_requests(retracted),
        )

    def process_backlog(config: IngestConfig) -> DataFrame:
        events = score_flows(
            spark,
            data_dir,
            output=scorer_folder.path,
            model=model,
            thresholds=thresholds,
            intake=config,
        )
        for table_name in ("flow_events", "event_requests", "request_nonces"):
            (scorer_folder / f"{table_name}.parquet").make_folder()
        run_stream(
            stream_table(spark, scorer_folder.path, "flow_events", config.byte_bound),
            scorer_folder / "signer",
            config,
            sign_batch,
        )
        outcomes = ingest_signed_events(
            spark,
            scorer_folder.path,
            output=store_folder.path,
            authentication=authentication,
            auto_block=auto_block,
            intake=config,
        )
        lineage = events.selectExpr(
            "id AS request_id", "source_id AS post_id", "int(item_no) AS item_no"
        )
        return lineage.join(requests_table.read(), "request_id").join(
            outcomes, "request_id"
        )

    return run_polling_loop(intake, process_backlog).select(
        "post_id",
        "item_no",
        "x_timestamp",
        "x_nonce",
        "x_signature",
        "body",
        "outcome",
        "verdict",
        "block_written",
    )
