"""Replay protection. A request claims its nonce for a fixed TTL; a replay neither creates nor extends a claim.

Nonces are trimmed and lowercased before comparison. An optional Spark collation is applied as well:
under `UNICODE_CI_AI`, as in an accent-insensitive database, `café` is a replay of `cafe`.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, expr, lit, lower, struct

from flowwarden.functions.signing import require_secret
from flowwarden.functions.text import trim
from flowwarden.functions.times import seconds_to_micros
from flowwarden.operators.joins import broadcast_if_small
from flowwarden.operators.requests import (
    MAX_AGE_S,
    check_freshness,
    check_signatures,
    validate_bodies,
)
from flowwarden.operators.timeouts import Timeouts, assign_periods

NONCE_LIFETIME_S = 300.0
INGEST_SCOPE = "ingest"

# Schema of the nonce table maintained by the jobs. `claim_id` is the ID of the claiming request, if known.
NONCE_SCHEMA = "scope string, nonce_key string, created_at timestamp, expires_at timestamp, claim_id bigint"


@dataclass(frozen=True)
class AuthConfig:
    """Settings for validating signed requests. If `secret` is not set, it is read from the environment."""

    secret: str | None = field(default=None, repr=False)
    max_age_s: int = MAX_AGE_S
    nonce_lifetime_s: float = NONCE_LIFETIME_S
    nonce_collation: str | None = None


def nonce_key(nonce_col: str) -> Column:
    """Trim and lowercase a nonce column, aliased as `nonce_key`."""
    return lower(trim(col(nonce_col))).alias("nonce_key")


def collate_nonce_key(collation: str | None) -> Column:
    """Return `nonce_key` with the optional collation applied, for use as a grouping or join key."""
    return collate("nonce_key", collation) if collation else col("nonce_key")


def convert_request_nonces(request_nonces: DataFrame) -> DataFrame:
    """Convert rows of the `request_nonces` table to `NONCE_SCHEMA`."""
    return request_nonces.select(
        "scope",
        nonce_key("nonce"),
        "created_at",
        "expires_at",
        lit(None).cast("bigint").alias("claim_id"),
    )


def get_latest_claims(nonces: DataFrame, collation: str | None = None) -> DataFrame:
    """Return the claim with the latest expiry for each scope and nonce key."""
    latest_claim = F.max(
        struct("expires_at", "created_at", "claim_id", "nonce_key")
    ).alias("claim")
    return (
        nonces.groupBy("scope", collate_nonce_key(collation))
        .agg(latest_claim)
        .select("scope", "claim.*")
    )


def _with_existing_claims(
    requests: DataFrame, nonces: DataFrame, collation: str | None
) -> DataFrame:
    """Look up each request's claim in `nonces`, adding `claim_id`, `expires_at` and `is_held` (not yet expired)."""
    claims = get_latest_claims(nonces.where(col("scope") == INGEST_SCOPE), collation)
    claims = broadcast_if_small(
        claims.select(
            collate_nonce_key(collation).alias("held_key"), "expires_at", "claim_id"
        )
    )
    joined = requests.join(
        claims, collate_nonce_key(collation) == col("held_key"), "left"
    ).drop("held_key")
    return joined.withColumn("is_held", expr("(received_at <= expires_at) IS TRUE"))


def _with_canonical_nonce(attempts: DataFrame, collation: str | None) -> DataFrame:
    """Add `spelling`, a canonical form that is byte-identical for all nonces that compare equal."""
    if not collation:
        return attempts.withColumn("spelling", col("nonce_key"))
    canonical = attempts.groupBy(collate_nonce_key(collation).alias("equal_key")).agg(
        F.min("nonce_key").alias("spelling")
    )
    return attempts.join(
        broadcast_if_small(canonical), collate_nonce_key(collation) == col("equal_key")
    )


def detect_replays(
    requests: DataFrame,
    nonces: DataFrame,
    lifetime_s: float = NONCE_LIFETIME_S,
    collation: str | None = None,
) -> DataFrame:
    """Detect replays per `nonce_key` in `received_at`, `request_id` order, starting from the claims in `nonces`.

    Returns these three columns, `is_replay`, and the claim active after each request as `claim_id` and `held_until`.
    """
    attempts = _with_existing_claims(
        requests.select("request_id", "received_at", "nonce_key"), nonces, collation
    )
    known_replays = attempts.where("is_held").selectExpr(
        "request_id",
        "received_at",
        "nonce_key",
        "true AS is_replay",
        "claim_id",
        "expires_at AS held_until",
    )

    # A claim is still active at its expiry time, so the next claim can start one microsecond later.
    timeouts = Timeouts(span_us=seconds_to_micros(lifetime_s) + 1)
    timeline = _with_canonical_nonce(
        attempts.where("NOT is_held"), collation
    ).selectExpr(
        "struct(spelling) AS key",
        "unix_micros(received_at) AS at_us",
        "request_id AS row_id",
        "nonce_key AS tag",
    )
    in_batch_decisions = assign_periods(timeline, timeouts).selectExpr(
        "row_id AS request_id",
        "timestamp_micros(at_us) AS received_at",
        "tag AS nonce_key",
        "seq_no > 1 AS is_replay",
        "first_id AS claim_id",
        f"timestamp_micros(first_us + {seconds_to_micros(lifetime_s)}) AS held_until",
    )
    return known_replays.unionByName(in_batch_decisions)


def extract_claims(decisions: DataFrame) -> DataFrame:
    """Return the claims made by non-replay requests as `NONCE_SCHEMA` rows."""
    return decisions.where(~col("is_replay")).selectExpr(
        f"'{INGEST_SCOPE}' AS scope",
        "nonce_key",
        "received_at AS created_at",
        "held_until AS expires_at",
        "claim_id",
    )


def validate_requests(
    requests: DataFrame, nonces: DataFrame, config: AuthConfig
) -> DataFrame:
    """Add each request's parsed body and preliminary `outcome`, without checking for replays within the batch.

    The outcome is the first failed check (body, headers, stored `nonces`, signature), or `accepted`. Requests that
    pass the first three keep their `nonce_key`, because the nonce is claimed before the signature is verified.
    """
    with_claims = _with_existing_claims(
        requests.select("*", nonce_key("x_nonce")), nonces, config.nonce_collation
    )
    checked = check_freshness(validate_bodies(with_claims), config.max_age_s)
    failure_sql = """CASE WHEN body_status <> 'ok' THEN body_status WHEN header_status <> 'fresh' THEN header_status
        WHEN is_held THEN 'replay' END"""
    outcome_columns = {
        "outcome": expr(
            f"coalesce({failure_sql}, nullif(signature_status, 'ok'), 'accepted')"
        ),
        "nonce_key": expr(f"if({failure_sql} IS NULL, nonce_key, NULL)"),
    }
    return (
        check_signatures(checked, require_secret(config.secret))
        .withColumns(outcome_columns)
        .drop("expected_signature")
    )


def with_replay_outcomes(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """Set `outcome` to `replay` for requests marked as replays in `decisions`."""
    replays = broadcast_if_small(
        decisions.where("is_replay").select("request_id", "is_replay")
    )
    return requests.join(replays, "request_id", "left").withColumn(
        "outcome", expr("if(is_replay, 'replay', outcome)")
    )
