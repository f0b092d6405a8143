"""Test conversation repair against a reference search over full edit sequences. All chat turns are synthetic."""

import random
from itertools import count, cycle, islice, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from flowwarden.llm.repair import (
    SplitConfig,
    explode_turns,
    conversation_faults,
    repair_conversations,
    build_repair_report,
)
from flowwarden.llm.tables import CORPUS_TABLES
from flowwarden.llm.turn_edits import EditCosts, TurnEditor
from flowwarden.llm.viterbi import Transition, SurvivorPaths
from flowwarden.session import create_local_dataframe
from tests.llm.corpus import to_sorted_tuples, with_conflicting_columns
from tests.llm.plain_repair import find_best_repair, reference_repair_report

ROLES = {"s": "system", "u": "user", "a": "assistant", "x": "tool", "-": "user"}
COSTS = [
    EditCosts(),
    EditCosts(1, 1, 1, 1),
    EditCosts(9, 2, 1, 0),
    EditCosts(0, 0, 5, 7),
]


def make_turns_df(spark, rows):
    return create_local_dataframe(
        spark, rows, CORPUS_TABLES["conversations"]
    ).repartition(3)


def reference_audit(symbols: str, costs: EditCosts = EditCosts()) -> tuple[int, str]:
    faults = [
        "blank" if symbol == "-" else "truncated" if symbol.isupper() else None
        for symbol in symbols
    ]
    return find_best_repair(
        [(ROLES[symbol.lower()], "", fault) for symbol, fault in zip(symbols, faults)],
        costs,
    )[:2]


def summarize_edits(edits) -> tuple[int, str]:
    edits = list(edits)
    return sum(edit.cost for edit in edits), "".join(edit.kind for edit in edits)


def generate_messy_turns(
    rng: random.Random, conv_id: int | None, num_turns: int
) -> list[tuple]:
    roles = [
        "user",
        "user",
        "assistant",
        "assistant",
        "system",
        "tool",
        "admin",
        "User",
        "",
        None,
    ]
    texts = [None, "", " \t\x0b", "\xa0", "Same.", "Same.", "Why? \n", "Cut of", "é!"]
    return [
        (
            conv_id,
            rng.choice([None, *[turn] * 8, turn - 1, turn + 3]),
            rng.choice(roles),
            text,
        )
        for turn in range(num_turns)
        for text in [rng.choice(texts) if rng.random() < 0.3 else f"Turn {turn}."]
        * rng.choice([1] * 9 + [2])
    ]


def test_short_conversations_get_min_cost_edits_with_lexicographic_tie_break():
    editor = TurnEditor(EditCosts())
    for symbols in (
        "".join(pattern)
        for length in range(5)
        for pattern in product("suaxSUA-", repeat=length)
    ):
        assert summarize_edits(editor.cheapest_edits(symbols)) == reference_audit(
            symbols
        ), symbols


@pytest.mark.parametrize("costs", COSTS)
def test_split_and_unsplit_conversations_get_same_edits(costs):
    editor, rng = TurnEditor(costs), random.Random(4)
    for _ in range(300):
        symbols = "".join(
            rng.choices(
                rng.choice(["suaxSUAX-", "ua", "uuu-", "sx"]), k=rng.randrange(1, 40)
            )
        )
        chunk_size = rng.randrange(1, 9)
        chunks = [
            symbols[start : start + chunk_size]
            for start in range(0, len(symbols), chunk_size)
        ]
        best_path = editor.route(
            (i, editor.crossings(chunk, i == len(chunks) - 1))
            for i, chunk in enumerate(chunks)
        )
        chunked_edits = [
            edit
            for i, transition in best_path
            for edit in editor.cheapest_edits(
                chunks[i], transition.entry, transition.exit
            )
        ]
        assert (
            summarize_edits(editor.cheapest_edits(symbols))
            == summarize_edits(chunked_edits)
            == reference_audit(symbols, costs)
        ), symbols


@pytest.mark.parametrize("ending", ["", "u", "a", "ua"])
def test_last_turn_can_break_tie_from_first_turn(ending):
    symbols = "x" * 301 + ending
    assert summarize_edits(
        TurnEditor(EditCosts()).cheapest_edits(symbols)
    ) == reference_audit(symbols)


def test_streams_edits_from_unbounded_input_with_small_lookahead():
    read_counter = count()
    symbols = (symbol for symbol, _ in zip(cycle("uaua-uaUauuaxa"), read_counter))
    edits = list(islice(TurnEditor(EditCosts()).cheapest_edits(symbols), 50_000))
    assert next(read_counter) - sum(edit.kind != "I" for edit in edits) < 14


def test_survivor_tree_retains_only_unresolved_paths():
    survivors = SurvivorPaths("start")
    assert (
        survivors.advance(
            {"start": [Transition("left", 0, "L"), Transition("right", 0, "R")]}
        )
        == []
    )
    for _ in range(100):
        assert (
            survivors.advance(
                {state: [Transition(state, 1, state[0])] for state in ("left", "right")}
            )
            == []
        )
    assert survivors.nodes == 1 + 2 * 101
    assert survivors.advance(
        {state: [Transition("end", 0, ".")] for state in ("right", "left")}
    ) == ["L", *"l" * 100, "."]
    assert survivors.nodes == 1


def test_example_conversation_produces_expected_report_and_turns(spark):
    rows = [
        (7, 0, "system", "Be brief."),
        (7, 1, "user", "Hello?"),
        (7, 1, "user", "Hello?"),
        (7, 2, "user", "Hi there."),
        (7, 5, "user", " "),
        (7, 6, "user", "And then?"),
    ]
    repaired_df = repair_conversations(make_turns_df(spark, rows))
    # KKDRDKI also costs 14, but loses the tie-break because it sorts later in ASCII order.
    assert build_repair_report(repaired_df).first()[:8] == (
        7,
        2,
        1,
        1,
        0,
        4,
        14,
        "KKDIKDR",
    )
    assert [
        row[1:] for row in explode_turns(repaired_df).orderBy("turn").collect()
    ] == [
        (0, "system", "Be brief.", "K", 0),
        (1, "user", "Hello?", "K", 1),
        (2, "assistant", "", "I", None),
        (3, "user", "Hi there.", "K", 2),
        (4, "assistant", "And then?", "R", 6),
    ]


@pytest.mark.parametrize("part_bytes", [1, 700, 1 << 22])
def test_edge_case_report_is_independent_of_chunk_size(spark, as_if_large, part_bytes):
    rng = random.Random(part_bytes)
    rows = [
        row
        for conv_id in (None, *range(60))
        for row in generate_messy_turns(rng, conv_id, rng.choice([1, 2, 5, 9, 60]))
    ]
    rows += [
        (100, 0, "user", "long " * 300_000 + "."),
        (101, None, None, None),
        *[(102, 1, "user", "Again.")] * 200,
    ]
    rows += [
        (103, -(1 << 63), "user", "Far."),
        (103, (1 << 63) - 1, "assistant", "Apart."),
    ]
    turns_df = with_conflicting_columns(make_turns_df(spark, rows)).withColumns(
        {"turns": lit(1), "audit": lit(1)}
    )
    assert to_sorted_tuples(
        build_repair_report(
            repair_conversations(turns_df, parting=SplitConfig(part_bytes))
        )
    ) == to_sorted_tuples(reference_repair_report(rows))


def test_skewed_conversation_is_repaired_in_bounded_chunks(spark, as_if_large):
    rng = random.Random(9)
    turns_df = make_turns_df(
        spark, [*generate_messy_turns(rng, 1, 3000), *generate_messy_turns(rng, 2, 6)]
    )
    chunked_df = repair_conversations(turns_df, parting=SplitConfig(5000))
    assert chunked_df.selectExpr("max(size(turns)) < 150 AND count(*) > 40").first()[0]
    assert to_sorted_tuples(explode_turns(chunked_df)) == to_sorted_tuples(
        explode_turns(repair_conversations(turns_df))
    )


def test_sample_matches_reference_and_empty_input_returns_no_rows(spark, sample_data):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_data}/conversations.parquet").to_pylist()
    ]
    assert to_sorted_tuples(
        conversation_faults(spark, sample_data)
    ) == to_sorted_tuples(reference_repair_report(rows))
    empty_df = repair_conversations(make_turns_df(spark, []))
    assert (
        build_repair_report(empty_df).collect()
        == explode_turns(empty_df).collect()
        == []
    )
