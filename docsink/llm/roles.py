"""A finite-state automaton for valid chat role sequences and their minimum-cost repair.

A state is the kind of the last turn after repair. Each turn has a matrix of state transition costs,
so the cost of a sequence of turns is the min-plus product of their matrices. The product is
associative, so very long conversations can be processed in chunks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np


class TurnKind(NamedTuple):
    """A turn's role and whether it has text. Merging only needs a separator between texts."""

    role: str | None
    has_text: bool


# Maps each role to the roles that may follow it. Key order is used to break ties.
ALLOWED_NEXT_ROLES = {
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "system": ("user",),
    "tool": ("assistant",),
    None: ("user", "system"),
}
STATES = tuple(
    TurnKind(role, has_text)
    for role in ALLOWED_NEXT_ROLES
    for has_text in (True, False)
)
START = STATES.index(TurnKind(None, False))
# Alternative role names used in chat datasets.
ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
    "developer": "system",
    "function": "tool",
}


@dataclass(frozen=True)
class RepairCosts:
    """The cost of each repair operation. ``label`` fills in a missing or unknown role."""

    merge: int = 1
    label: int = 1
    insert: int = 2
    relabel: int = 3


@dataclass(frozen=True)
class Transition:
    """A step that appends a turn after any inserted empty turns, or merges it into the last one."""

    cost: int
    role: str
    inserted: tuple[str, ...]
    merged: bool


class Automaton:
    """Minimum-cost :class:`Transition` table by input :class:`TurnKind`, state and next state."""

    def __init__(self, costs: RepairCosts, final_role: str):
        if final_role not in ("user", "assistant"):
            raise ValueError(
                "a conversation must end with the user or with the assistant"
            )
        self.moves = {
            turn: [
                [_min_cost_transition(turn, src, dst, costs) for dst in STATES]
                for src in STATES
            ]
            for turn in STATES
        }
        self.matrices = {
            turn: np.array(
                [[t.cost if t else np.inf for t in row] for row in transitions]
            )
            for turn, transitions in self.moves.items()
        }
        self.closings = [
            () if role == final_role else _shortest_role_path(role, final_role)
            for role, _ in STATES
        ]
        self.closing_costs = np.array(
            [costs.insert * len(roles) for roles in self.closings]
        )

    def cheapest_states(
        self, matrices: Sequence[np.ndarray], start_state: int, end_state: int | None
    ) -> list[int]:
        """Return the minimum-cost state path through ``matrices`` using the Viterbi algorithm.

        The path includes both endpoints. If ``end_state`` is None, it is chosen to minimize the
        total cost, including any closing turns.
        """
        costs = np.where(np.arange(len(STATES)) == start_state, 0, np.inf)
        backpointers = []
        for matrix in matrices:
            path_costs = costs[:, None] + matrix
            backpointers.append(path_costs.argmin(axis=0))
            costs = path_costs.min(axis=0)
        states = [
            (
                int((costs + self.closing_costs).argmin())
                if end_state is None
                else end_state
            )
        ]
        for predecessors in reversed(backpointers):
            states.append(int(predecessors[states[-1]]))
        return states[::-1]


def classify_turn(label: str | None, has_text: bool) -> TurnKind:
    """Classify a turn by its label, ignoring case and padding. Unknown labels get role None."""
    name = (label or "").strip().lower()
    return TurnKind(name if name in ALLOWED_NEXT_ROLES else ALIASES.get(name), has_text)


def combine_cost_matrices(matrices: Sequence[np.ndarray]) -> np.ndarray:
    """Return the min-plus product of consecutive cost matrices."""
    return reduce(lambda acc, matrix: (acc[:, :, None] + matrix).min(axis=1), matrices)


def _shortest_role_path(
    start_role: str | None, target_role: str | None
) -> tuple[str, ...] | None:
    """Return the shortest non-empty path after ``start_role`` to ``target_role``, or None."""
    paths = [(role,) for role in ALLOWED_NEXT_ROLES[start_role]]
    for path in paths:
        if path[-1] == target_role:
            return path
        paths += [
            (*path, role) for role in ALLOWED_NEXT_ROLES[path[-1]] if role not in path
        ]
    return None


def _min_cost_transition(
    turn: TurnKind, src: TurnKind, dst: TurnKind, costs: RepairCosts
) -> Transition | None:
    role = dst.role
    label_cost = (
        0 if turn.role == role else costs.label if turn.role is None else costs.relabel
    )
    candidates = []
    if role is not None and dst == TurnKind(src.role, src.has_text or turn.has_text):
        candidates.append(Transition(label_cost + costs.merge, role, (), True))
    if dst.has_text == turn.has_text and (path := _shortest_role_path(src.role, role)):
        candidates.append(
            Transition(
                label_cost + costs.insert * (len(path) - 1), role, path[:-1], False
            )
        )
    return min(candidates, key=lambda transition: transition.cost, default=None)
