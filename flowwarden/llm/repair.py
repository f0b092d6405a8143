"""Detect faults in conversations and repair their structure with minimum-cost edits.

Spark detects the faults and applies the edits. The edit search, in `turn_edits`, receives one character per turn and
never the texts. A short conversation takes one shuffle. A long one is split into parts that are solved in parallel.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import batched, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    right,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    substr,
    transform,
    upper,
    when,
)

from flowwarden.llm.tables import read_corpus
from flowwarden.llm.turn_edits import (
    FORCED_DELETE,
    END,
    START,
    PartTransition,
    EditCosts,
    TurnEditor,
)
from flowwarden.operators.joins import broadcast_if_small, with_group_aggregates
from flowwarden.operators.ordering import with_running_aggregates
from flowwarden.session import arrow_schema, materialize
from flowwarden.sources.tables import DataLocation

FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_WHITE_SPACE = " \t\n\v\f\r"
_ROW_BYTES = 64
_REPORT_SCHEMA = f"conv_id long, {', '.join(f'{name} long' for name in COUNT_COLUMNS)}, audit string, repaired_sha256 string"
_BOUNDARY_STATE_SCHEMA = "key struct<conv_id: long>, part long, entry int, exit int"
# Most conversations match one of a few short symbol patterns, so each task caches this many solutions.
_KNOWN_PATTERNS, _PATTERN_TURNS = 4096, 64


@dataclass(frozen=True)
class SplitConfig:
    """Conversations over roughly `part_bytes` are split at turn boundaries. Splitting never changes the repair."""

    part_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if self.part_bytes < 1:
            raise ValueError("part_bytes must be positive")


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    parting: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Repair each conversation in `turns` (conv_id, turn, role, text) to match `(system? (user assistant)+)?`.

    Roles are identified by their first character. A turn's fault is the first match among `blank` (only ASCII
    whitespace), `duplicate` (same role and text as an earlier turn) and `truncated` (does not end in `.`, `!` or `?`).
    Blank and duplicate turns are deleted; others are kept, deleted or assigned a new role; empty turns are inserted.

    Returns conv_id, part and is_whole; the counts of `gaps` in the turn numbers, of each fault and of `illegal` role
    transitions; the `cost`; an `audit` string with one letter per edit; and the repaired `turns` (turn, role, text,
    edit), where inserted turns have a null turn number. A short conversation produces a single row. A long one
    produces one row per part, and combining them in `part` order gives exactly the same result. Cost ties are broken
    by the smallest audit string in ASCII order.

    Rows are ordered by turn (nulls first), then role and text. Duplicate rows are separate turns. A null role or text
    is treated as empty, long texts are not truncated, and rows with a null conv_id form one conversation. Gap counts
    that overflow 64 bits are null. Empty input returns no rows, and other columns are ignored.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    key = struct(col("conv_id").cast("long").alias("conv_id")).alias("key")
    df = turns.select(key, col("turn").cast("long").alias("turn"), role, text)
    size = octet_length("role").cast("long") + octet_length("text") + _ROW_BYTES
    sizes = df.groupBy("key").agg(F.sum(size).alias("size"))
    long_keys = broadcast_if_small(
        sizes.where(col("size") > parting.part_bytes).select("key")
    )
    if long_keys.isEmpty():
        return _apply_edits(_group_short_conversations(df), costs)
    parts = _split_long_conversations(
        df.join(long_keys, "key", "left_semi").withColumn("size", size), parting
    )
    return _apply_edits(
        _group_short_conversations(df.join(long_keys, "key", "left_anti")).unionByName(
            _with_boundary_states(parts, costs)
        ),
        costs,
    )


def _collect_diagnosed_turns() -> Column:
    """Return an aggregate that collects turns in order, each with its `fault`. Requires an `is_repeat` column."""
    last_char = right(rtrim("text", lit(_WHITE_SPACE)), lit(1))
    fault = (
        when(last_char == "", "blank")
        .when(col("is_repeat"), "duplicate")
        .when(~last_char.isin(*".!?"), "truncated")
    )
    return sort_array(
        collect_list(struct("turn", "role", "text", "is_repeat", fault.alias("fault")))
    )


def _encode_turn_symbols() -> Column:
    def encode_turn(turn: Column) -> Column:
        initial = turn["role"].substr(1, 1)
        role_code = when(initial.isin(*"sua"), initial).otherwise("x")
        return when(turn["fault"].isNull(), role_code).when(
            turn["fault"] == "truncated", upper(role_code)
        )

    return array_join(transform("turns", encode_turn), "", FORCED_DELETE)


def _group_short_conversations(df: DataFrame) -> DataFrame:
    """Group each short conversation into a single part. The window and the aggregation share a shuffle."""
    is_repeat = (
        row_number().over(Window.partitionBy("key", "role", "text").orderBy("turn")) > 1
    )
    grouped = df.repartition("key").withColumn("is_repeat", is_repeat).groupBy("key")
    return grouped.agg(_collect_diagnosed_turns().alias("turns")).selectExpr(
        *("*", "0L AS part", "true AS is_whole", f"{START} AS entry", f"{END} AS exit"),
        "CAST(NULL AS struct<turn: long, role: string>) AS before",
    )


def _split_long_conversations(df: DataFrame, parting: SplitConfig) -> DataFrame:
    """Split long conversations into parts of diagnosed turns.

    To avoid skew, no task has to hold a whole conversation or all duplicates of a turn.
    """
    with_ids = materialize(df.withColumn("copy", monotonically_increasing_id()))
    with_offsets = with_running_aggregates(
        with_ids,
        ["key"],
        ["turn", "role", "text", "copy"],
        reached=(F.sum, col("size")),
    )
    with_offsets = materialize(
        with_offsets.withColumn("saying", struct("key", "role", sha2("text", 256)))
    )
    with_first_offset = with_group_aggregates(
        with_offsets, "saying", "reached", first_said=(F.min, "reached")
    )
    part = expr(f"(reached - size) DIV {parting.part_bytes} AS part")
    grouped = with_first_offset.withColumn(
        "is_repeat", col("reached") > col("first_said")
    ).groupBy("key", part)
    return materialize(grouped.agg(_collect_diagnosed_turns().alias("turns")))


def _with_boundary_states(parts: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each part's `entry` and `exit` state and its preceding turn (`before`). Only part summaries are sorted."""
    schema = arrow_schema(_BOUNDARY_STATE_SCHEMA)

    @arrow_udf("array<struct<entry: int, exit: int, cost: long>>")
    def compute_transitions(symbols: pa.Array, is_last: pa.Array) -> pa.Array:
        transitions = map(
            TurnEditor(costs).crossings, symbols.to_pylist(), is_last.to_pylist()
        )
        return pa.array(
            transitions,
            pa.list_(
                pa.struct({"entry": pa.int32(), "exit": pa.int32(), "cost": pa.int64()})
            ),
        )

    def resolve_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        editor = TurnEditor(costs)
        for key, rows in groupby(_iter_rows(batches), itemgetter("key")):
            best_path = editor.route(
                (
                    row["part"],
                    [PartTransition(**transition) for transition in row["crossings"]],
                )
                for row in rows
            )
            yield from _to_record_batches(
                (
                    {"key": key, "part": part, **transition._asdict()}
                    for part, transition in best_path
                ),
                schema,
            )

    window = Window.partitionBy("key").orderBy("part")
    last_turn = element_at("turns", -1)
    last_turns = parts.select(
        "key",
        "part",
        struct(last_turn["turn"], last_turn["role"].substr(1, 1).alias("role")).alias(
            "last"
        ),
    )
    boundaries = {
        "before": lag("last").over(window),
        "is_last": lead("part").over(window).isNull(),
    }
    boundaries = broadcast_if_small(last_turns.withColumns(boundaries).drop("last"))
    summaries = parts.select(
        "key", "part", _encode_turn_symbols().alias("symbols")
    ).join(boundaries, ["key", "part"])
    summaries = materialize(
        summaries.select(
            "key", "part", compute_transitions("symbols", "is_last").alias("crossings")
        )
    )
    states = (
        summaries.repartition("key")
        .sortWithinPartitions("key", "part")
        .mapInArrow(resolve_states, _BOUNDARY_STATE_SCHEMA)
    )
    states = broadcast_if_small(
        states.join(boundaries.drop("is_last"), ["key", "part"])
    )
    return parts.join(states, ["key", "part"]).withColumn("is_whole", lit(False))


def _compute_edits(costs: EditCosts) -> Column:
    """Compute a part's `audit`, `cost` and edit `plan`, which gives each repaired turn's `source` index and new role."""
    return_type = "audit string, cost long, plan array<struct<source: int, role: string, edit: string>>"
    arrow_type = pa.struct(arrow_schema(return_type))

    @arrow_udf(return_type)
    def search_edits(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        editor = TurnEditor(costs)

        def solve(symbols: str, entry_state: int, exit_state: int) -> tuple:
            edits = list(editor.cheapest_edits(symbols, entry_state, exit_state))
            source_indices = count()
            plan = [
                (
                    None if edit.kind == "I" else next(source_indices),
                    edit.role,
                    edit.kind,
                )
                for edit in edits
            ]
            audit = "".join(edit.kind for edit in edits)
            cost = sum(edit.cost for edit in edits)
            return audit, cost, [turn for turn in plan if turn[-1] != "D"]

        solve_cached = lru_cache(_KNOWN_PATTERNS)(solve)
        for columns in batches:
            parts = zip(*(column.to_pylist() for column in columns))
            yield pa.array(
                [
                    (solve_cached if len(part[0]) <= _PATTERN_TURNS else solve)(*part)
                    for part in parts
                ],
                arrow_type,
            )

    return search_edits(_encode_turn_symbols(), "entry", "exit")


def _apply_edits(parts: DataFrame, costs: EditCosts) -> DataFrame:
    def zip_with_previous(field: str, expression: str) -> str:
        previous = (
            f"slice(array_prepend(turns.{field}, before.{field}), 1, size(turns))"
        )
        return f"zip_with({previous}, turns.{field}, (earlier, later) -> {expression})"

    gaps_expr = zip_with_previous(
        "turn", "if(earlier < later, try_subtract(later - 1, earlier), 0L)"
    )
    illegal_expr = zip_with_previous(
        "role", "left(earlier, 1) || left(later, 1) NOT IN ('su', 'ua', 'au')"
    )
    return parts.withColumn("edits", _compute_edits(costs)).selectExpr(
        *("key.conv_id", "part", "is_whole"),
        f"aggregate({gaps_expr}, 0L, (total, gap) -> try_add(total, gap)) AS gaps",
        *(
            f"bigint(size(filter(turns.fault, fault -> fault = '{fault}'))) AS {fault}"
            for fault in FAULTS
        ),
        f"bigint(size(filter({illegal_expr}, is_illegal -> is_illegal))) AS illegal",
        *("edits.cost", "edits.audit"),
        """transform(edits.plan, planned -> named_struct(
            'turn', get(turns, planned.source).turn, 'role', nvl(planned.role, get(turns, planned.source).role),
            'text', nvl(get(turns, planned.source).text, ''), 'edit', planned.edit)) AS turns""",
    )


def explode_turns(repaired: DataFrame) -> DataFrame:
    """Explode the output of `repair_conversations` into rows of conv_id, turn, role, text, edit and original_turn.

    Turns are renumbered consecutively from 0, so the result can be passed directly to `format_conversations`.
    """
    repaired = materialize(
        repaired.select(struct("conv_id", "part").alias("key"), "is_whole", "turns")
    )
    sizes = repaired.where("NOT is_whole").select("key", F.size("turns").alias("size"))
    turn_offset = F.sum("size").over(
        Window.partitionBy("key.conv_id").orderBy("key.part")
    ) - col("size")
    with_offsets = repaired.join(
        broadcast_if_small(sizes.select("key", turn_offset.alias("earlier"))),
        "key",
        "left",
    )
    return with_offsets.select(
        "key.conv_id", "earlier", posexplode("turns").alias("place", "said")
    ).selectExpr(
        *("conv_id", "nvl(earlier, 0) + place AS turn"),
        *("said.role", "said.text", "said.edit", "said.turn AS original_turn"),
    )


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Aggregate the output of `repair_conversations` to one row per conversation, replacing its turns with a hash.

    `repaired_sha256` covers the `role:text` of each turn, joined by newlines. Hashing is sequential, so the parts of
    a long conversation are streamed through a single task in order.
    """
    schema = arrow_schema(_REPORT_SCHEMA)

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, parts in groupby(_iter_rows(batches), itemgetter("conv_id")):
            yield from _to_record_batches(
                [{"conv_id": conv_id, **_merge_part_reports(parts)}], schema
            )

    # Prefix each turn with a newline so parts can be concatenated directly. The leading newline is not hashed.
    lines = array_join(
        transform(
            "turns", lambda turn: concat(lit("\n"), turn.role, lit(":"), turn.text)
        ),
        "",
    )
    digest = sha2(substr(lines, lit(2)), 256).alias("repaired_sha256")
    unsplit_reports = repaired.where("is_whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", digest
    )
    part_reports = repaired.where("NOT is_whole").select(
        "conv_id", "part", *COUNT_COLUMNS, "audit", lines.alias("lines")
    )
    return unsplit_reports.union(
        part_reports.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(merge_parts, _REPORT_SCHEMA)
    )


def _merge_part_reports(parts: Iterable[dict]) -> dict:
    totals, audits, digest, has_content = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        False,
    )
    for part in parts:
        totals = {
            name: total + (1 << 63 if part[name] is None else part[name])
            for name, total in totals.items()
        }
        audits.append(part["audit"])
        digest.update(part["lines"][0 if has_content else 1 :].encode())
        has_content = has_content or bool(part["lines"])
    totals = {
        name: total if total < 1 << 63 else None for name, total in totals.items()
    }
    return totals | {"audit": "".join(audits), "repaired_sha256": digest.hexdigest()}


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(list(chunk), schema) for chunk in batched(rows, 4096)
    )


def repaired_conversations(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    costs: EditCosts = EditCosts(),
    parting: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Repair every conversation and return its turns as a new `conversations` table."""
    return explode_turns(
        repair_conversations(
            read_corpus(spark, data_dir, "conversations"), costs, parting
        )
    )


def conversation_faults(
    spark: SparkSession,
    data_dir: DataLocation,
    *,
    costs: EditCosts = EditCosts(),
    parting: SplitConfig = SplitConfig(),
) -> DataFrame:
    """Report each conversation's fault counts and the edits that would repair it."""
    return build_repair_report(
        repair_conversations(
            read_corpus(spark, data_dir, "conversations"), costs, parting
        )
    )
