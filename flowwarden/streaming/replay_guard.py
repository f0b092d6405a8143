"""Streaming replay protection. Active nonce claims are kept in Spark's state store and expire after their lifetime.

The stateful operator resolves every nonce whose uses in a micro-batch fall under a single claim, which is nearly all
of them. The rest are flagged `is_referred`: nonces that arrive late or out of order, and nonces still in use after a
claim expires, such as a stuck nonce. These fall back to the batch operator, which spreads a hot key across tasks and
evaluates them together with their stored decisions for the same dates. Incorrect decisions are retracted.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, unix_micros
from pyspark.sql.streaming.state import GroupState

from flowwarden.functions.times import seconds_to_micros
from flowwarden.operators import nonces
from flowwarden.operators.joins import broadcast_if_small
from flowwarden.session import create_local_dataframe
from flowwarden.sources.change_tables import ChangeTable, TableLayout, end_of_day
from flowwarden.sources.file_streams import Changes, compute_net_changes
from flowwarden.sources.folders import Location
from flowwarden.streaming.runner import IngestConfig, run_stream
from flowwarden.streaming.state import (
    KeyedState,
    update_state_with_timeout,
    split_rows_and_state_updates,
)

_ATTEMPT_COLUMNS = ["request_id", "received_at", "nonce_key"]
_DECISION_SCHEMA = """
    request_id bigint, received_at timestamp, nonce_key string, is_replay boolean, claim_id bigint,
    held_until timestamp"""


class Uses(NamedTuple):
    """Summary of the requests that share a nonce. `in_doubt` means resolving them requires the stored decisions."""

    first_us: int
    first_id: int
    last_us: int
    requests: int
    in_doubt: bool

    def joined(self, other: "Uses") -> "Uses":
        first_use = min(self[:2], other[:2])
        last_us = max(self.last_us, other.last_us)
        return Uses(
            *first_use,
            last_us,
            self.requests + other.requests,
            self.in_doubt or other.in_doubt,
        )


class NonceClaim(NamedTuple):
    """A request's claim on a nonce. A null `request_id` marks a batch fallback, which may hold it up to `until_us`."""

    request_id: int | None
    until_us: int


@dataclass(frozen=True)
class NonceClaimState(KeyedState):
    """Tracks nonce claims. Each emitted update gives a replayed nonce's claim, or flags a nonce as `is_referred`."""

    lifetime_us: int

    summary_schema = "key string, first_us bigint, first_id bigint, last_us bigint, requests bigint, in_doubt boolean"
    state_schema = (
        "nonce_key array<string>, claim_id array<bigint>, until_us array<bigint>"
    )
    news_schema = (
        "nonce_key string, is_referred boolean, claim_id bigint, until_us bigint"
    )

    def summarise(self, rows: pa.Table) -> pa.Table:
        aggregations = [
            ("at_us", "min"),
            ("request_id", "first"),
            ("at_us", "max"),
            ("at_us", "count"),
            ("in_doubt", "any"),
        ]
        sorted_rows = rows.sort_by(
            [("at_us", "ascending"), ("request_id", "ascending")]
        )
        uses = sorted_rows.group_by("key", use_threads=False).aggregate(aggregations)
        return uses.select(["key", *map("_".join, aggregations)]).rename_columns(
            ["key", *Uses._fields]
        )

    def update(
        self, summaries: pd.DataFrame, state: GroupState, watermark_us: int
    ) -> pd.DataFrame:
        uses_by_nonce: dict[str, Uses] = {}
        for nonce, *aggregates in zip(
            *(summaries[column].tolist() for column in ("key", *Uses._fields))
        ):
            uses_by_nonce[nonce] = (
                uses_by_nonce[nonce].joined(Uses(*aggregates))
                if nonce in uses_by_nonce
                else Uses(*aggregates)
            )
        claims = {
            nonce: NonceClaim(*claim) for nonce, *claim in zip(*(state.getOption or ()))
        }
        state_updates = []
        for nonce, uses in uses_by_nonce.items():
            claim = claims[nonce] = self.claim_after(
                claims.get(nonce), uses, watermark_us
            )
            if uses.requests > 1 or claim.request_id != uses.first_id:
                state_updates.append(
                    (
                        nonce,
                        claim.request_id is None,
                        claim.request_id or 0,
                        claim.until_us,
                    )
                )
        if active_claims := [
            (nonce, *claim)
            for nonce, claim in claims.items()
            if claim.until_us >= watermark_us
        ]:
            update_state_with_timeout(
                state,
                tuple(map(list, zip(*active_claims))),
                min(until_us for *_, until_us in active_claims),
            )
        else:
            state.remove()
        return pd.DataFrame(
            state_updates, columns=["nonce_key", "is_referred", "claim_id", "until_us"]
        )

    def claim_after(
        self, current_claim: NonceClaim | None, uses: Uses, watermark_us: int
    ) -> NonceClaim:
        """Return the single claim covering all `uses`, or a fallback marker that outlasts any claim they create."""
        if current_claim is None or uses.first_us > current_claim.until_us:
            # Claims that expired before the watermark have been evicted, and one of them may have covered these uses.
            claim = NonceClaim(uses.first_id, uses.first_us + self.lifetime_us)
            is_certain = uses.first_us >= watermark_us
        else:
            claim_sort_key = (
                current_claim.until_us - self.lifetime_us,
                current_claim.request_id,
            )
            claim = current_claim
            is_certain = (
                current_claim.request_id is not None and claim_sort_key < uses[:2]
            )
        if is_certain and not uses.in_doubt and uses.last_us <= claim.until_us:
            return claim
        # Any use so far may become a claim. No use is later than the expiry of a known claim, evicted or active.
        latest_use_us = max(uses.last_us, watermark_us)
        if current_claim is not None:
            latest_use_us = max(
                latest_use_us,
                current_claim.until_us
                - self.lifetime_us * (current_claim.request_id is None),
            )
        return NonceClaim(None, latest_use_us + self.lifetime_us)


class ReplayGuard:
    """Stores one row in `decisions` for each request that attempts to claim a nonce.

    The state store only compares keys byte by byte, so with a `collation` all nonces fall back to the batch operator.
    """

    def __init__(
        self, folder: Location, lifetime_s: float, collation: str | None = None
    ) -> None:
        self._folder = folder / "guard"
        self._lifetime_s = lifetime_s
        self._collation = collation
        self._state = NonceClaimState(seconds_to_micros(lifetime_s))
        self.decisions = ChangeTable(
            folder / "decisions",
            TableLayout(_DECISION_SCHEMA, ("request_id",), "received_at"),
        )

    def follow(
        self,
        requests: DataFrame,
        intake: IngestConfig,
        on_batch: Callable[[Changes, int], None] | None = None,
    ) -> None:
        """Detect replays among a change stream's requests with a `nonce_key`, then pass each full batch to `on_batch`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            change_rows, state_updates = split_rows_and_state_updates(batch_df)
            if change_rows is not None:
                changes = compute_net_changes(change_rows, ["request_id"])
                if not self.decisions.has_batch(batch_id):
                    self._decide(change_rows, changes, state_updates, batch_id)
                if on_batch:
                    on_batch(changes, batch_id)

        needs_fallback_expr = f"is_retraction OR {bool(self._collation)} AS in_doubt"
        state_input = requests.selectExpr(
            "nonce_key AS key", "received_at AS time", "request_id", needs_fallback_expr
        )
        run_stream(
            self._state.attach(requests, state_input, intake.lateness_s or 0),
            self._folder,
            intake,
            process_batch,
        )

    def live_claims(self) -> DataFrame:
        """Read each `nonce_key` in the state store with its `claim_id` (null for a batch fallback) and `held_until`."""
        states = self._folder.spark.read.format("statestore").load(
            (self._folder / "checkpoint").path
        )
        claims = states.select("value.groupState.*").select(
            inline(arrays_zip("nonce_key", "claim_id", "until_us"))
        )
        return claims.selectExpr(
            "nonce_key", "claim_id", "timestamp_micros(until_us) AS held_until"
        )

    def _decide(
        self,
        change_rows: DataFrame,
        changes: Changes,
        state_updates: DataFrame | None,
        batch_id: int,
    ) -> None:
        spark = self._folder.spark
        lifetime_us = self._state.lifetime_us
        state_updates = (
            create_local_dataframe(spark, [], self._state.news_schema)
            if state_updates is None
            else broadcast_if_small(state_updates)
        )
        attempts = (
            changes.inserted.select(_ATTEMPT_COLUMNS)
            .where("nonce_key IS NOT NULL")
            .join(state_updates, "nonce_key", "left")
        )
        decisions = attempts.where("is_referred IS NOT TRUE").selectExpr(
            *_ATTEMPT_COLUMNS,
            "(claim_id <> request_id) IS TRUE AS is_replay",
            "nvl(claim_id, request_id) AS claim_id",
            f"timestamp_micros(nvl(until_us, unix_micros(received_at) + {lifetime_us})) AS held_until",
        )
        if state_updates.where("is_referred").isEmpty():
            self.decisions.append(decisions, batch_id)
            return

        fallback_attempts = attempts.where("is_referred").select(_ATTEMPT_COLUMNS)
        stale_decisions = None
        claims = create_local_dataframe(spark, [], nonces.NONCE_SCHEMA)
        if not self.decisions.is_new(batch_id):
            stored_decisions = self._around(
                change_rows.join(
                    state_updates.where("is_referred"), "nonce_key", "left_semi"
                ),
                batch_id,
            )
            needs_recompute = unix_micros("received_at") >= col("first_us")
            claims = nonces.extract_claims(stored_decisions.where(~needs_recompute))
            stale_decisions = stored_decisions.where(needs_recompute)
            fallback_attempts = fallback_attempts.union(
                stale_decisions.select(_ATTEMPT_COLUMNS)
            )
        if changes.retracted is not None:
            fallback_attempts = fallback_attempts.join(
                changes.retracted.select("request_id"), "request_id", "left_anti"
            )
        fallback_decisions = nonces.detect_replays(
            fallback_attempts, claims, self._lifetime_s, self._collation
        )
        self.decisions.revise(
            decisions.unionByName(fallback_decisions), batch_id, stale_decisions
        )

    def _around(self, requests: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored decisions that affect or depend on `requests`, with each nonce's `first_us` in `requests`."""
        nonce_key = nonces.collate_nonce_key(self._collation)
        received_us = unix_micros("received_at")
        lifetime_us = self._state.lifetime_us
        time_ranges = requests.groupBy(nonce_key.alias("key")).agg(
            F.min(received_us).alias("first_us"),
            (F.min(received_us) - lifetime_us).alias("since_us"),
            end_of_day(F.max(received_us) + lifetime_us).alias("until_us"),
        )
        return self.decisions.reached_from(
            time_ranges, nonce_key, lifetime_us, batch_id
        )[0]
