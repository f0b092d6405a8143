"""Minimum-cost edits that normalise a conversation to an optional system turn followed by user/assistant pairs.

Each turn is encoded as a symbol: the initial of its role if that is `s`, `u` or `a`, and `x` otherwise. Truncated turns
are upper case, and turns that must be deleted are `-`. Edits are encoded by initial: Delete, Insert, Keep, Rerole.

Long conversations are solved in parts. `crossings` computes each part's cost between every pair of states, `route`
uses only those costs to choose the boundary states, and `cheapest_edits` then solves each part between its entry and
exit states. All three use the same Viterbi search, and the result is identical to solving the conversation in one pass.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import astuple, dataclass
from itertools import chain
from typing import NamedTuple

from flowwarden.llm.viterbi import Transition, Step, SurvivorPaths

# The state is the role of the previous turn, with `START` before the first turn and `END` after the last.
START, SYSTEM, USER, ASSISTANT, END = range(5)
FORCED_DELETE = "-"

# Maps each state to the expected next role and the resulting state.
_TRANSITIONS = {
    START: ("user", USER),
    SYSTEM: ("user", USER),
    USER: ("assistant", ASSISTANT),
    ASSISTANT: ("user", USER),
}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type. Keeping a turn is free; `truncated` is added for each truncated turn not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "costs must not be negative, and inserting must cost something"
            )


class Edit(NamedTuple):
    """An edit's one-letter code, its cost, and the role it assigns to the turn, if any."""

    kind: str
    cost: int
    role: str | None = None


class PartTransition(NamedTuple):
    """The minimum edit cost of a conversation part for a given entry and exit state."""

    entry: int
    exit: int
    cost: int


class TurnEditor:
    """Finds the minimum-cost edit sequence, breaking ties by the ASCII order of the edit codes."""

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._steps = {
            symbol: self._step(symbol) for symbol in (*"suaxSUAX", FORCED_DELETE, None)
        }

    def survivors(self, entry_state: int = START) -> SurvivorPaths:
        """Start a new Viterbi search from `entry_state`."""
        return SurvivorPaths(entry_state, self._hopeless)

    def cheapest_edits(
        self, symbols: Iterable[str], entry_state: int = START, exit_state: int = END
    ) -> Iterator[Edit]:
        """Yield the minimum-cost edits between two states, each as soon as no later turn can change it."""
        survivors = self.survivors(entry_state)
        final_step = (
            self._steps[None]
            if exit_state == END
            else {exit_state: [Transition(END, 0, ())]}
        )
        for step in chain(map(self._steps.get, symbols), [final_step]):
            yield from chain.from_iterable(survivors.advance(step))

    def crossings(self, symbols: str, is_last: bool) -> list[PartTransition]:
        """Return a part's candidate transitions, in tie-breaking order for each entry state."""
        transitions = []
        for entry_state in _TRANSITIONS:
            survivors = self.survivors(entry_state)
            for symbol in chain(symbols, [None] * is_last):
                survivors.advance(self._steps[symbol])
            transitions += [
                PartTransition(entry_state, state, cost)
                for state, cost in survivors.costs.items()
            ]
        return transitions

    def route(
        self, parts: Iterable[tuple[int, Iterable[PartTransition]]]
    ) -> Iterator[tuple[int, PartTransition]]:
        """Yield each part's number and its transition on the minimum-cost path through the conversation."""
        survivors = self.survivors()
        for part, transitions in parts:
            step: dict[int, list[Transition]] = {}
            for transition in transitions:
                step.setdefault(transition.entry, []).append(
                    Transition(transition.exit, transition.cost, (part, transition))
                )
            yield from survivors.advance(step)

    def _hopeless(self, costs: Mapping[int, int]) -> list[int]:
        """Return the states to prune: START or SYSTEM, once it costs more than ASSISTANT plus one deletion.

        Apart from a system turn, which can be deleted, anything that can follow them can also follow a complete pair.
        """
        max_cost = costs.get(ASSISTANT, float("inf")) + self._costs.delete
        return [state for state in (START, SYSTEM) if costs.get(state, 0) > max_cost]

    def _step(self, symbol: str | None) -> Step:
        """Build the transitions for one turn or the end of input: up to two insertions, then the turn's own edit.

        Three consecutive insertions would contain a redundant user/assistant pair.
        """
        step = {}
        for source in _TRANSITIONS:
            state, insertions, candidates = source, (), []
            for _ in range(3):
                candidates += [
                    ((*insertions, *edits), target)
                    for edits, target in self._edits_of(symbol, state)
                ]
                role, state = _TRANSITIONS[state]
                insertions += (Edit("I", self._costs.insert, role),)
            step[source] = [
                Transition(target, sum(edit.cost for edit in edits), edits)
                for edits, target in sorted(candidates)
            ]
        return step

    def _edits_of(
        self, symbol: str | None, state: int
    ) -> Iterator[tuple[list[Edit], int]]:
        if symbol is None:
            yield from [([], END)] * (state in (START, ASSISTANT))
            return
        yield [Edit("D", self._costs.delete)], state
        if symbol != FORCED_DELETE:
            (role, next_state), truncation_cost = (
                _TRANSITIONS[state],
                self._costs.truncated * symbol.isupper(),
            )
            if symbol.lower() == "s" and state == START:
                yield [Edit("K", truncation_cost)], SYSTEM
            role_matches = symbol.lower() == role[0]
            yield [
                (
                    Edit("K", truncation_cost)
                    if role_matches
                    else Edit("R", self._costs.rerole + truncation_cost, role)
                )
            ], next_state
