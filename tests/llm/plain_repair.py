"""Pure-Python reference implementation of the repair operator that processes one whole conversation at a time."""

import hashlib
import heapq
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

from flowwarden.llm.turn_edits import EditCosts

_COMPLETE = re.compile("(s?(ua)+)?")
_UNDER_WAY = re.compile("s?(ua)*u?")


def find_best_repair(
    turns: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Repair (role, text, fault) turns by uniform-cost search, and return the cost, edit script and (role, text) rows."""
    heap, visited = [(0, "", 0, ())], set()
    while True:
        cost, edit_script, position, rows = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in rows)
        if (
            not _UNDER_WAY.fullmatch(role_initials)
            or (position, role_initials[-1:]) in visited
        ):
            continue
        visited.add((position, role_initials[-1:]))
        if position == len(turns) and _COMPLETE.fullmatch(role_initials):
            return cost, edit_script, rows
        edits = [(costs.insert, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        for role, text, fault in turns[position : position + 1]:
            edits.append((costs.delete, "D", 1, []))
            if fault in (None, "truncated"):
                penalty = costs.truncated if fault else 0
                edits.append((penalty, "K", 1, [(role, text)]))
                edits += [
                    (penalty + costs.rerole, "R", 1, [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit_code, num_consumed, new_rows in edits:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    edit_script + edit_code,
                    position + num_consumed,
                    (*rows, *new_rows),
                ),
            )


def reference_repair_report(rows: Iterable[tuple]) -> list[tuple]:
    """Return the expected output of `build_repair_report` for rows of (conv_id, turn, role, text)."""
    conversations, report = defaultdict(list), []
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_rows in conversations.items():
        turns, seen_messages = [], set()
        for _, _, role, text in sorted(conv_rows):
            non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
            fault = (
                "duplicate"
                if (role, text) in seen_messages
                else None if "".join(non_whitespace[-1:]) in ".!?" else "truncated"
            )
            turns.append((role, text, fault if non_whitespace else "blank"))
            seen_messages.add((role, text))
        turn_numbers = {turn for is_numbered, turn, _, _ in conv_rows if is_numbered}
        num_missing_turns = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [
            sum(fault == kind for _, _, fault in turns)
            for kind in ("blank", "duplicate", "truncated")
        ]
        num_illegal_transitions = sum(
            previous[0][:1] + current[0][:1] not in ("su", "ua", "au")
            for previous, current in pairwise(turns)
        )
        cost, edit_script, repaired = find_best_repair(turns)
        digest = hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in repaired).encode()
        ).hexdigest()
        report.append(
            (
                conv_id,
                num_missing_turns if num_missing_turns < 1 << 63 else None,
                *fault_counts,
                num_illegal_transitions,
                cost,
                edit_script,
                digest,
            )
        )
    return report
