"""Online Viterbi decoding: find the minimum-cost trellis path without a final traceback."""

from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple


class Transition(NamedTuple):
    """A trellis edge: its label, target state and cost."""

    label: object
    state: Hashable
    cost: int


# The outgoing transitions of each state, in tie-break order.
Step = Mapping[Hashable, Sequence[Transition]]


class _Node:
    """A node in the backpointer tree. Its children and its survivor path each hold a reference."""

    __slots__ = ("parent", "label", "children", "references")

    def __init__(self, parent: "_Node | None", label: object):
        self.parent = parent
        self.label = label
        self.children = []
        self.references = 1
        if parent is not None:
            parent.children.append(self)
            parent.references += 1

    def release(self) -> None:
        """Release the survivor path's reference and prune any nodes left unreferenced."""
        node = self
        node.references -= 1
        while node.references == 0 and node.parent is not None:
            node.parent.children.remove(node)
            node = node.parent
            node.references -= 1


class SurvivorPaths:
    """The current best path to each state, stored as the leaves of a backpointer tree.

    The root is the last transition shared by all survivors. Earlier transitions have been emitted
    and freed, so the tree holds only the unresolved suffixes.

    Ties go to the path with the preferred transition at the first point of divergence, however far
    back that is. To compare full suffixes without traversing them, survivors are stored in suffix
    order, so extending them in sequence visits all candidate paths in that order too.

    `margin` bounds the difference in minimum remaining cost between any two states. Survivors that
    trail by more are pruned: they cannot win or tie, and would only stop the root from advancing.
    """

    def __init__(self, start: Hashable, margin: float = float("inf")):
        self._root = _Node(None, None)
        self._margin = margin
        self._leaves = {start: (0, self._root)}

    @property
    def costs(self) -> dict:
        """The path cost of each state that has a survivor, in tie-break order."""
        return {state: cost for state, (cost, _) in self._leaves.items()}

    def advance(self, step: Step) -> list:
        """Advance one step and return the labels of transitions newly shared by all survivors."""
        best_by_state = {}
        for state, (path_cost, node) in self._leaves.items():
            for label, target, cost in step.get(state, ()):
                if (
                    target not in best_by_state
                    or path_cost + cost < best_by_state[target][0]
                ):
                    best_by_state.pop(target, None)
                    best_by_state[target] = path_cost + cost, node, label
        prune_threshold = (
            min(cost for cost, _, _ in best_by_state.values()) + self._margin
        )
        previous_leaves = self._leaves
        self._leaves = {
            state: (cost, _Node(parent, label))
            for state, (cost, parent, label) in best_by_state.items()
            if cost <= prune_threshold
        }
        for _, node in previous_leaves.values():
            node.release()

        resolved_labels = []
        while self._root.references == len(self._root.children) == 1:
            (self._root,) = self._root.children
            self._root.parent = None
            resolved_labels.append(self._root.label)
        return resolved_labels


def find_min_cost_path(
    start: Hashable, steps: Iterable[Step], margin: float = float("inf")
) -> Iterator:
    """Yield the best path's labels as they resolve. The last step must have one target state."""
    survivors = SurvivorPaths(start, margin)
    for step in steps:
        yield from survivors.advance(step)
