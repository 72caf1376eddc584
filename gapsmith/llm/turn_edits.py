"""Finds the minimum-cost edits that make a conversation's roles match ``(system? (user assistant)+)?``.

A cost vector holds the minimum remaining cost after a row for each state of that automaton. Vectors are
computed in a backward pass but edits are chosen in a forward pass, so only every sqrt(n)-th vector is
stored as a checkpoint. The traceback then recomputes one block of vectors at a time and picks an edit
on a minimum-cost path, breaking ties in ASCII order.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
DELETE, INSERT, KEEP, REROLE = "DIKR"

# Indexed by state: the next state for each role initial, and the role assigned by an insert or role change.
_TRANSITIONS = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
_EXPECTED_ROLES = ("user", "user", "assistant", "user")
_STATE_AFTER_EXPECTED_ROLE = tuple(
    _TRANSITIONS[state][role[0]] for state, role in enumerate(_EXPECTED_ROLES)
)

# A row is a (role initial, optional defect) pair. END is the sentinel after a conversation's last row.
Row = tuple[str, str | None]
Vector = Sequence[float]
END: Row = ("", "end")
ZERO_COSTS: Vector = (0,) * len(STATES)


class Edit(NamedTuple):
    """An edit's operation code (``letter``), resulting ``state``, ``cost`` and assigned ``role``, if any."""

    letter: str
    state: int
    cost: int
    role: str | None = None


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation, and the penalty for retaining a truncated row. Keeping a row is free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError("Every edit must cost more than keeping a row.")


class Editor:
    """Finds minimum-cost edit sequences for the given ``costs``."""

    def __init__(self, costs: EditCosts):
        self.costs = costs
        self._inserts = [
            Edit(
                INSERT,
                _STATE_AFTER_EXPECTED_ROLE[state],
                costs.insert,
                _EXPECTED_ROLES[state],
            )
            for state in STATES
        ]
        self._known: dict[Row, list[list[Edit]]] = {}

    def _uses(self, row: Row, state: int) -> Iterator[Edit]:
        """Yield the edits that consume ``row``. The edit for ``END`` has an empty letter, so it sorts first."""
        role_initial, defect = row
        if row == END:
            if state in (START, AFTER_ASSISTANT):
                yield Edit("", state, 0)
            return
        yield Edit(DELETE, state, self.costs.delete)
        if defect in (None, "truncated"):
            penalty = self.costs.truncated if defect else 0
            if role_initial in _TRANSITIONS[state]:
                yield Edit(KEEP, _TRANSITIONS[state][role_initial], penalty)
            yield Edit(
                REROLE,
                _STATE_AFTER_EXPECTED_ROLE[state],
                self.costs.rerole + penalty,
                _EXPECTED_ROLES[state],
            )

    def _choices(self, row: Row) -> list[list[Edit]]:
        if row not in self._known:
            self._known[row] = [list(self._uses(row, state)) for state in STATES]
        return self._known[row]

    def _vectors(self, block: Sequence[Row], exit_costs: Vector) -> list[Vector]:
        """Return the cost vector before each row of ``block``, followed by ``exit_costs``."""
        vectors = [exit_costs]
        for row in reversed(block):
            entry_costs = [math.inf] * len(STATES)
            for state, edits in enumerate(self._choices(row)):
                for _, next_state, cost, _ in edits:
                    if cost + exit_costs[next_state] < entry_costs[state]:
                        entry_costs[state] = cost + exit_costs[next_state]
            for state in (AFTER_USER, AFTER_ASSISTANT, AFTER_SYSTEM, START):
                entry_costs[state] = min(
                    entry_costs[state],
                    self.costs.insert + entry_costs[_STATE_AFTER_EXPECTED_ROLE[state]],
                )
            vectors.append(exit_costs := entry_costs)
        return vectors[::-1]

    def _walk(
        self, block: Sequence[Row], vectors: Sequence[Vector], state: int
    ) -> Iterator[Edit]:
        for row, entry_costs, exit_costs in zip(block, vectors, vectors[1:]):
            while True:
                optimal_edits = [
                    edit
                    for edit in self._choices(row)[state]
                    if edit.cost + exit_costs[edit.state] == entry_costs[state]
                ]
                if (
                    self.costs.insert + entry_costs[_STATE_AFTER_EXPECTED_ROLE[state]]
                    == entry_costs[state]
                ):
                    optimal_edits.append(self._inserts[state])
                edit = min(optimal_edits)
                yield edit
                state = edit.state
                if edit.letter != INSERT:
                    break

    def edits(
        self, rows: Sequence[Row], state: int = START, exit_costs: Vector = ZERO_COSTS
    ) -> Iterator[Edit]:
        """Yield the optimal edits for ``rows``, given the initial ``state`` and the ``exit_costs`` after them."""
        block_size = math.isqrt(len(rows)) + 1
        starts = range(0, len(rows), block_size)
        checkpoints = [exit_costs]
        for start in starts[:0:-1]:
            checkpoints.append(
                self._vectors(rows[start : start + block_size], checkpoints[-1])[0]
            )
        for start in starts:
            block = rows[start : start + block_size]
            for edit in self._walk(
                block, self._vectors(block, checkpoints.pop()), state
            ):
                state = edit.state
                if edit.letter:
                    yield edit

    def crossings(self, block: Sequence[Row]) -> list[tuple[int, int, int]]:
        """Summarize ``block`` as the (entry state, exit state, cost) transitions needed to link it to other blocks.

        Transitions are sorted by edit sequence in ASCII order. Sequences with different exit states diverge
        before the end of the block, so this order also holds for whole conversations.
        """
        transitions = []
        for exit_state in STATES:
            vectors = self._vectors(
                block, [0 if state == exit_state else math.inf for state in STATES]
            )
            for entry_state, cost in enumerate(vectors[0]):
                if cost < math.inf:
                    edit_script = "".join(
                        edit.letter for edit in self._walk(block, vectors, entry_state)
                    )
                    transitions.append((edit_script, entry_state, exit_state, cost))
        return [transition[1:] for transition in sorted(transitions)]


def link_blocks(
    blocks: Sequence[Sequence[Sequence[int]]],
) -> Iterator[tuple[int, Vector]]:
    """Yield each block's entry state and exit cost vector, given the ``crossings`` of a conversation's blocks."""
    checkpoints = [ZERO_COSTS]
    for transitions in reversed(blocks):
        entry_costs = [math.inf] * len(STATES)
        for src, dst, cost in transitions:
            entry_costs[src] = min(entry_costs[src], cost + checkpoints[-1][dst])
        checkpoints.append(entry_costs)
    state = START
    for transitions in blocks:
        entry_costs, exit_costs = checkpoints.pop(), checkpoints[-1]
        yield state, exit_costs
        state = next(
            dst
            for src, dst, cost in transitions
            if src == state and cost + exit_costs[dst] == entry_costs[state]
        )
