"""Find the minimum-cost edits that turn a list of rows into a well-formed conversation.

A well-formed conversation is either empty or an optional system row followed by user/assistant
exchanges. A four-state automaton accepts exactly these sequences. A backward dynamic programming
pass computes a vector of the remaining cost from each state, checkpointed only every sqrt(n) rows.
The forward pass recomputes each block's vectors from the checkpoint at its end and, at each step,
picks the alphabetically first edit that keeps the total cost minimal.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# Indexed by state: the next state for each allowed role initial, and the role an edit assigns.
_TRANSITIONS = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
_EXPECTED_ROLES = ("user", "user", "assistant", "user")
_STATE_AFTER_EXPECTED_ROLE = tuple(
    transitions[role[0]] for transitions, role in zip(_TRANSITIONS, _EXPECTED_ROLES)
)
_ACCEPTING_STATES = (START, AFTER_ASSISTANT)

# A row's role initial and its defect, if any.
type Row = tuple[str, str | None]
type Vector = tuple[float, ...]


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit type. ``truncated`` is an extra penalty for retaining a truncated row."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("an edit costs at least 1, and a truncated row at least 0")


class Edit(NamedTuple):
    """A delete (D), insert (I), keep (K) or rerole (R), with its cost, next state and any new role."""

    letter: str
    cost: int
    state: int
    role: str | None = None


def find_min_cost_edits(
    rows: Sequence[Row],
    costs: EditCosts,
    first_state: int = START,
    last_state: int | None = None,
) -> list[Edit] | None:
    """Return the minimum-cost edit sequence, breaking ties lexicographically by edit letter.

    If ``last_state`` is given, the rows are a segment of a longer conversation. The edits must then
    end at the last row and in that state. Returns ``None`` if the state is unreachable.
    """
    end_states = _ACCEPTING_STATES if last_state is None else (last_state,)
    cost_vector = tuple(0 if state in end_states else math.inf for state in STATES)
    if last_state is None:
        cost_vector = _with_inserts(cost_vector, costs)

    block_size = math.isqrt(len(rows)) + 1
    checkpoints = []
    for start in reversed(range(0, len(rows), block_size)):
        checkpoints.append((start, cost_vector))
        cost_vector = _vectors(rows[start : start + block_size], cost_vector, costs)[0]
    if cost_vector[first_state] == math.inf:
        return None

    edits, state = [], first_state
    for start, checkpoint in reversed(checkpoints):
        edits += _walk(rows[start : start + block_size], checkpoint, state, costs)
        state = edits[-1].state
    while state not in end_states:
        edits.append(_make_insert_edit(state, costs))
        state = edits[-1].state
    return edits


def _vectors(
    block: Sequence[Row], checkpoint: Vector, costs: EditCosts
) -> list[Vector]:
    """Return the cost vector before each row of the block, followed by its end checkpoint."""
    vectors = [checkpoint]
    for row in reversed(block):
        costs_after, candidates = vectors[-1], _get_candidate_edits(row, costs)
        base_costs = [
            min([edit.cost + costs_after[edit.state] for edit in edits])
            for edits in candidates
        ]
        vectors.append(_with_inserts(base_costs, costs))
    return vectors[::-1]


def _walk(
    block: Sequence[Row], checkpoint: Vector, state: int, costs: EditCosts
) -> Iterator[Edit]:
    vectors = _vectors(block, checkpoint, costs)
    for row, costs_before, costs_after in zip(block, vectors, vectors[1:]):
        while True:
            insert = _make_insert_edit(state, costs)
            totals = {
                edit: edit.cost + costs_after[edit.state]
                for edit in _get_candidate_edits(row, costs)[state]
            }
            totals[insert] = insert.cost + costs_before[insert.state]
            edit = min(
                edit for edit, total in totals.items() if total == costs_before[state]
            )
            yield edit
            state = edit.state
            if edit.letter != "I":
                break


def _with_inserts(base_costs: Sequence[float], costs: EditCosts) -> Vector:
    """Minimize costs over up to two leading inserts. A third only revisits the state after the first."""
    relaxed = [
        min(cost, costs.insert + base_costs[dst])
        for cost, dst in zip(base_costs, _STATE_AFTER_EXPECTED_ROLE)
    ]
    return tuple(
        [
            min(cost, costs.insert + relaxed[dst])
            for cost, dst in zip(base_costs, _STATE_AFTER_EXPECTED_ROLE)
        ]
    )


def _make_insert_edit(state: int, costs: EditCosts) -> Edit:
    return Edit(
        "I", costs.insert, _STATE_AFTER_EXPECTED_ROLE[state], _EXPECTED_ROLES[state]
    )


@cache
def _get_candidate_edits(row: Row, costs: EditCosts) -> list[list[Edit]]:
    """Return the edits that can consume the row, indexed by state."""
    role_initial, defect = row
    candidates = [[Edit("D", costs.delete, state)] for state in STATES]
    if defect in ("blank", "duplicate"):
        return candidates
    penalty = costs.truncated if defect == "truncated" else 0
    for state, edits in enumerate(candidates):
        if role_initial in _TRANSITIONS[state]:
            edits.append(Edit("K", penalty, _TRANSITIONS[state][role_initial]))
        edits.append(
            Edit(
                "R",
                costs.rerole + penalty,
                _STATE_AFTER_EXPECTED_ROLE[state],
                _EXPECTED_ROLES[state],
            )
        )
    return candidates
