"""The firewall controller. It computes and records the commands for each gateway but never executes them on a host."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from flowwarden.operators import gateways
from flowwarden.operators.blocklist import (
    NO_WATERMARK,
    aggregate_address_states,
    get_max_action_id,
    merge_address_states,
)
from flowwarden.operators.gateways import COMMAND_SCHEMA, RULE_STATE_SCHEMA, RuleShape
from flowwarden.operators.joins import broadcast_if_small
from flowwarden.session import materialize_with_aggregates
from flowwarden.sources.folders import Location, resolve_output_folder
from flowwarden.sources.sinks import BatchTable, UpsertTable, exclude_existing_rows
from flowwarden.sources.tables import DataLocation, read_table
from flowwarden.streaming.action_log import Progress, StoredBlocklist, stream_actions
from flowwarden.streaming.runner import IngestConfig, run_stream

_WATERMARK_SCHEMA = "gateway string, listed_at timestamp, start_id bigint, mark bigint"


def _apply_corrections(states: DataFrame, corrections: DataFrame) -> DataFrame:
    """Merge corrections into address states and flag the corrected addresses with `is_revised`."""
    combined = states.unionByName(corrections.withColumn("is_revised", lit(True)))
    return merge_address_states(combined).join(
        combined.groupBy("src_ip").agg(F.max("is_revised").alias("is_revised")),
        "src_ip",
    )


class _Controller:
    """Maintains the controller's output tables. In each, batch 0 is the bootstrap and micro-batch N is batch N + 1."""

    def __init__(
        self, folder: Location, data_dir: DataLocation, shape: RuleShape, dry_run: bool
    ) -> None:
        self._read = partial(read_table, folder.spark, data_dir)
        self._shape, self._dry_run = shape, dry_run
        self._blocklist = StoredBlocklist(folder)
        self._marks = UpsertTable(folder / "marks", _WATERMARK_SCHEMA, ["gateway"])
        self._rules = UpsertTable(
            folder / "rules", RULE_STATE_SCHEMA, ["gateway", "src_ip"]
        )
        self._commands = BatchTable(folder / "commands", COMMAND_SCHEMA)
        self._progress = Progress(folder)
        self._known_ids = BatchTable(folder / "ids_at_start", "id bigint")
        self._start_id = self._shared_mark = NO_WATERMARK

    def start(self) -> None:
        """Bootstrap a rule for every existing block, unless the bootstrap has already completed."""
        listed_rules = self._read("firewall_rules")
        actions = self._read("firewall_actions")
        if self._known_ids.has_batch(0):
            # Resume an interrupted bootstrap from the same snapshot of the log. The stream delivers later actions.
            actions = actions.join(self._known_ids.read(), "id", "left_semi")
        self._known_ids.append(actions.select("id"), 0)
        if not self._marks.changes.has_batch(0):
            start_id = lit(get_max_action_id(actions)).cast("bigint")
            listings = gateways.latest_listings(listed_rules).withColumn(
                "start_id", start_id
            )
            self._marks.upsert(gateways.with_marks(listings, actions), 0)
        watermarks = self._marks.changes.read_batch(0)
        min_id_exprs = (
            f"nvl(min({id_expr}), {NO_WATERMARK})"
            for id_expr in ("start_id", "least(mark, start_id)")
        )
        self._start_id, self._shared_mark = watermarks.selectExpr(*min_id_exprs).first()
        if not self._progress.table.has_batch(0):
            initial_actions = actions.where(col("id") <= self._shared_mark)
            self._blocklist.apply(initial_actions, 0)
            self._record(
                initial_actions,
                gateways.starting_rules(listed_rules, actions, watermarks, self._shape),
                0,
            )

    def follow(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        """Apply the actions in a micro-batch that were not already applied during the bootstrap."""
        batch_id = micro_batch_id + 1
        is_new = col("id") > self._shared_mark
        unseen_df = exclude_existing_rows(batch_df, self._known_ids.read(), ["id"])
        unseen_df, min_id, max_created_us = materialize_with_aggregates(
            unseen_df, F.min("id"), F.max(unix_micros("created_at"))
        )
        actions = batch_df.where(is_new).union(unseen_df.where(~is_new))
        states = self._blocklist.apply(actions, batch_id).withColumn(
            "is_revised", lit(False)
        )
        if min_id is not None:
            if (
                watermark := self._lower_marks(min_id, max_created_us, batch_id)
            ) is not None:
                states = _apply_corrections(
                    states,
                    self._blocklist.table.read().where(
                        col("last_unblock_id") > watermark
                    ),
                )
            if min_id <= self._start_id:
                predates_start = col("id") <= self._start_id
                addresses = broadcast_if_small(
                    unseen_df.where(predates_start).select("src_ip").distinct()
                )
                history = (
                    self._read("firewall_actions")
                    .where(predates_start)
                    .join(addresses, "src_ip", "left_semi")
                )
                states = _apply_corrections(
                    states,
                    aggregate_address_states(history).join(
                        states, "src_ip", "left_semi"
                    ),
                )
        self._record(
            actions,
            gateways.rule_changes(
                self._rules.look_up(states), states, self._marks.read()
            ),
            batch_id,
        )

    def _lower_marks(
        self, min_id: int, max_created_us: int | None, batch_id: int
    ) -> int | None:
        """Lower the watermarks invalidated by late-arriving actions, and return the lowest updated one, if any."""
        candidates = self._marks.read().where(
            (col("mark") >= min_id) & (unix_micros("listed_at") < max_created_us)
        )
        if not candidates.isEmpty():
            watermarks = gateways.with_marks(
                candidates.withColumnRenamed("mark", "earlier"),
                self._read("firewall_actions"),
            )
            self._marks.upsert(
                watermarks.where("mark < earlier").drop("earlier"), batch_id
            )
        if not self._marks.changes.has_batch(batch_id):
            return None
        return self._marks.changes.read_batch(batch_id).agg(F.min("mark")).first()[0]

    def _record(
        self, processed_actions: DataFrame, changes: DataFrame, batch_id: int
    ) -> None:
        self._rules.upsert(changes, batch_id)
        commands = gateways.gateway_commands(
            self._rules.changes.read_batch(batch_id), self._shape, self._dry_run
        )
        self._commands.append(commands, batch_id)
        self._progress.note(processed_actions, batch_id)

    def rules(self) -> DataFrame:
        """Return each rule's listed and current counts, and whether its address is blocked."""
        rules = self._rules.read().where("listed > 0 OR copies > 0")
        return rules.join(self._blocklist.table.read(), "src_ip", "left").selectExpr(
            "gateway",
            "src_ip",
            "listed AS rules_before",
            "copies AS rules_after",
            "blocked IS TRUE AS blocked",
        )


def firewall_controller_run(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    output: str | None = None,
    shape: RuleShape = RuleShape(),
    dry_run: bool = False,
    intake: IngestConfig = IngestConfig(),
) -> DataFrame:
    """Reconcile each gateway's latest rule listing with the action log, then process new actions as they arrive.

    Writes the `commands` for each gateway, the `blocklist` and the `last_id` seen. With `dry_run`, commands
    are flagged as not to be executed. Returns each rule's listed and final counts.

    An out-of-order action, even one that predates the bootstrap, produces corrective commands for its address.
    Use `firewall_enforce_and_repair` to also process later listings.
    """
    folder = resolve_output_folder(spark, output, "firewall_controller_run")
    controller = _Controller(folder, data_dir, shape, dry_run)
    controller.start()
    run_stream(
        stream_actions(spark, data_dir, intake), folder, intake, controller.follow
    )
    return controller.rules()


def stream_blocklist(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    output: str | None = None,
    intake: IngestConfig = IngestConfig(),
) -> DataFrame:
    """Maintain the current state of each address from the action stream, regardless of arrival order."""
    folder = resolve_output_folder(spark, output, "stream_blocklist")
    table = StoredBlocklist(folder).table
    states = aggregate_address_states(stream_actions(spark, data_dir, intake))
    run_stream(states, folder, intake, table.upsert, mode="update")
    return table.read().drop("last_unblock_id")
