"""Online Viterbi algorithm for unbounded input, which emits each decision as soon as it is final.

The minimum-cost path to each state (its survivor path) ends at a node in a shared backpointer tree. Nodes are
reference-counted, so a branch is freed when its last survivor is dropped. Once all survivors share an ancestor, the
path to it can no longer change: it is emitted, and the ancestor becomes the root (Šrámek, Brejová and Vinař 2007).
Memory use therefore scales with the unresolved suffix rather than the input length.

Ties are broken by the lexicographic order of the paths' transitions. Tied paths may have diverged arbitrarily far
back, so a fixed-depth traceback cannot resolve them. Instead, survivors are kept ordered by their complete unresolved
suffixes, which breaks every tie without traversing the paths.
"""

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from typing import Any, NamedTuple


class Transition(NamedTuple):
    """A transition to the `target` state, with the `label` to emit if it is chosen."""

    target: Hashable
    cost: int
    label: Any


# The transitions available from each state in one step, in tie-breaking order.
Step = Mapping[Hashable, Sequence[Transition]]


class _Node:
    """A backpointer tree node, referenced by its `children` and by the survivor path that ends at it, if any."""

    __slots__ = ("parent", "label", "children", "references")

    def __init__(self, parent: "_Node | None", label: Any) -> None:
        self.parent = parent
        self.label = label
        self.children = []
        self.references = 1
        if parent:
            parent.children.append(self)
            parent.references += 1


class SurvivorPaths:
    """Tracks the minimum-cost paths from `start`. `costs` maps each state to its cost, in lexicographic path order.

    `find_dominated` takes the costs and returns the states that cannot be optimal for any remaining input. These are
    pruned because their paths might never merge with the others. `nodes` is the size of the backpointer tree.
    """

    def __init__(
        self,
        start: Hashable,
        find_dominated: Callable[[Mapping], Iterable[Hashable]] = lambda costs: (),
    ) -> None:
        self._root = _Node(None, None)
        self._hopeless = find_dominated
        self._tips = {start: self._root}
        self.costs = {start: 0}
        self.nodes = 1

    def advance(self, step: Step) -> list:
        """Advance by one step and return the newly finalised labels."""
        best: dict[Hashable, tuple[int, _Node, Any]] = {}
        for state, leaf in self._tips.items():
            for target, cost, label in step.get(state, ()):
                path_cost = self.costs[state] + cost
                # Candidates arrive in lexicographic order, so keep the first on a tie and reinsert a cheaper one last.
                if target not in best or path_cost < best[target][0]:
                    best.pop(target, None)
                    best[target] = path_cost, leaf, label
        self.costs = {state: path_cost for state, (path_cost, _, _) in best.items()}
        for state in list(self._hopeless(self.costs)):
            del best[state], self.costs[state]

        previous_leaves, self._tips = self._tips, {
            state: _Node(leaf, label) for state, (_, leaf, label) in best.items()
        }
        self.nodes += len(best)
        for leaf in previous_leaves.values():
            self._release(leaf)
        return self._coalesced()

    def _release(self, node: _Node) -> None:
        node.references -= 1
        while not node.references and node.parent:
            node.parent.children.remove(node)
            node = node.parent
            node.references -= 1
            self.nodes -= 1

    def _coalesced(self) -> list:
        finalised_labels = []
        while self._root.references == len(self._root.children) == 1:
            self._root = self._root.children.pop()
            self._root.parent = None
            finalised_labels.append(self._root.label)
        self.nodes -= len(finalised_labels)
        return finalised_labels
