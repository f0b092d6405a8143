"""Jobs that audit requests to the event store and sign outgoing requests."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from flowwarden.functions.signing import require_secret
from flowwarden.functions.times import utc_date
from flowwarden.operators import nonces
from flowwarden.operators.nonces import NONCE_LIFETIME_S, AuthConfig
from flowwarden.operators.requests import (
    MAX_AGE_S,
    check_freshness,
    check_signatures,
    sign_events,
    validate_bodies,
)
from flowwarden.session import (
    create_local_dataframe,
    materialize,
    ensure_min_partitions,
)
from flowwarden.sources.folders import VersionedOutput, resolve_output_folder
from flowwarden.sources.tables import DataLocation, read_table


def _read_requests(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    return read_table(spark, data_dir, "event_requests")


def _read_stored_nonces(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    return nonces.convert_request_nonces(read_table(spark, data_dir, "request_nonces"))


def event_body_validation(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Validate each request body against the strict event schema, and report the rejection reason, if any."""
    requests = ensure_min_partitions(_read_requests(spark, data_dir), "request_id")
    return validate_bodies(requests).selectExpr("request_id", "body_status AS status")


def request_freshness(
    spark: SparkSession, data_dir: DataLocation, *, max_age_s: int = MAX_AGE_S
) -> DataFrame:
    """Check that each request has all three signing headers and a timestamp within `max_age_s` of its arrival."""
    checked = check_freshness(_read_requests(spark, data_dir), max_age_s)
    return checked.selectExpr("request_id", "header_status AS status", "skew_s")


def request_signature_check(
    spark: SparkSession, data_dir: DataLocation, *, secret: str | None = None
) -> DataFrame:
    """Verify the signature of every logged request, to find forged or altered events."""
    checked = check_signatures(_read_requests(spark, data_dir), require_secret(secret))
    return checked.selectExpr(
        "request_id", "signature_status AS status", "expected_signature"
    )


def _compute_replay_decisions(
    spark: SparkSession,
    data_dir: DataLocation,
    max_age_s: int,
    lifetime_s: float,
    collation: str | None,
) -> DataFrame:
    fresh_requests = check_freshness(_read_requests(spark, data_dir), max_age_s).where(
        "header_status = 'fresh'"
    )
    attempts = fresh_requests.select("*", nonces.nonce_key("x_nonce"))
    return nonces.detect_replays(
        attempts, _read_stored_nonces(spark, data_dir), lifetime_s, collation
    )


def nonce_replay_check(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    max_age_s: int = MAX_AGE_S,
    nonce_lifetime_s: float = NONCE_LIFETIME_S,
    nonce_collation: str | None = None,
) -> DataFrame:
    """Flag fresh requests that reuse a nonce before an earlier claim on it has expired."""
    decisions = _compute_replay_decisions(
        spark, data_dir, max_age_s, nonce_lifetime_s, nonce_collation
    )
    return decisions.select("request_id", "nonce_key", "is_replay", "held_until")


def nonce_store_merge(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    output: str | None = None,
    max_age_s: int = MAX_AGE_S,
    nonce_lifetime_s: float = NONCE_LIFETIME_S,
    nonce_collation: str | None = None,
) -> DataFrame:
    """Upsert the nonce claims from all requests, and publish active rows to `nonces` and expired rows to `purged`."""
    decisions = _compute_replay_decisions(
        spark, data_dir, max_age_s, nonce_lifetime_s, nonce_collation
    )
    claims = _read_stored_nonces(spark, data_dir).unionByName(
        nonces.extract_claims(decisions)
    )
    max_received_at = _read_requests(spark, data_dir).agg(F.max("received_at")).scalar()
    merged = materialize(
        nonces.get_latest_claims(claims, nonce_collation).select(
            "scope",
            "nonce_key",
            expr("if(claim_id IS NULL, 'stored', 'request') AS origin"),
            "created_at",
            "expires_at",
            (col("expires_at") < max_received_at).eqNullSafe(True).alias("purged"),
        )
    )
    target = VersionedOutput(
        resolve_output_folder(spark, output, "nonce_store_merge")
    ).following()
    with target.publishing() as staging_dir:
        staging_dir.write_tables(
            {"nonces": merged.where("NOT purged"), "purged": merged.where("purged")}
        )
    return (
        (target / "nonces")
        .read(merged.schema)
        .union((target / "purged").read(merged.schema))
    )


def request_outcome_report(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    authentication: AuthConfig = AuthConfig(),
) -> DataFrame:
    """Summarize request outcomes per sender and day, to distinguish clock skew and nonce reuse from forgery."""
    requests = ensure_min_partitions(_read_requests(spark, data_dir), "request_id")
    checked = nonces.validate_requests(
        requests, _read_stored_nonces(spark, data_dir), authentication
    )
    checked = materialize(
        checked.select(
            "request_id", "received_at", "remote_addr", "nonce_key", "outcome"
        )
    )
    attempts = checked.where("nonce_key IS NOT NULL")
    empty_claims = create_local_dataframe(spark, [], nonces.NONCE_SCHEMA)
    lifetime_s = authentication.nonce_lifetime_s
    collation = authentication.nonce_collation
    decisions = nonces.detect_replays(attempts, empty_claims, lifetime_s, collation)
    report = (
        nonces.with_replay_outcomes(checked, decisions)
        .groupBy(
            "remote_addr", utc_date("received_at").alias("request_date"), "outcome"
        )
        .agg(
            count("*").alias("requests"),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
    )
    share = col("requests") / F.sum("requests").over(
        Window.partitionBy("remote_addr", "request_date")
    )
    return report.select(
        "remote_addr",
        "request_date",
        "outcome",
        "requests",
        share.alias("share"),
        "first_at",
        "last_at",
    )


def sign_outgoing_events(
    spark: SparkSession, data_dir: DataLocation, *, secret: str | None = None
) -> DataFrame:
    """Prepare stored events for another event store: canonical JSON bodies with timestamp, nonce and signature."""
    signed = sign_events(
        ensure_min_partitions(read_table(spark, data_dir, "flow_events"), "id"),
        require_secret(secret),
    )
    return signed.selectExpr(
        "request_id AS id", "x_timestamp", "x_nonce", "x_signature", "body"
    )
