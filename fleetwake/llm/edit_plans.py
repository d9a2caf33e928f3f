"""Minimum-cost edits that make a conversation's roles alternate, using dynamic programming over run-length encoded rows.

A valid conversation is empty, or an optional system turn followed by pairs of user and assistant turns. A four-state
automaton recognises this grammar. Each row has a matrix of state transition costs, and matrices compose by the min-plus
product, so a run of n identical rows takes log n cached matrix powers instead of n steps.

A plan is an *edit script* with one letter per edit: ``K`` keeps a row, ``D`` deletes it, ``U`` and ``A`` change its
role to user or assistant, and ``u`` and ``a`` insert an empty user or assistant turn.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import groupby
from operator import add

SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"

_STATES = _START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
_TRANSITIONS = {
    (_START, "s"): _AFTER_SYSTEM,
    (_START, "u"): _AFTER_USER,
    (_AFTER_SYSTEM, "u"): _AFTER_USER,
    (_AFTER_USER, "a"): _AFTER_ASSISTANT,
    (_AFTER_ASSISTANT, "u"): _AFTER_USER,
}
# Indexed by state: the next role an edit can produce, and the insertions needed to complete the conversation.
_EXPECTED_ROLE = "uuau"
_CLOSING_ROLES = ("", "ua", "a", "")

# A Symbol is one row's (role initial, fault code). A Section encodes many rows as two parallel strings.
Symbol = Section = tuple[str, str]
Vector = tuple[float, ...]
Matrix = tuple[Vector, ...]


@dataclass(frozen=True)
class EditCosts:
    """Integer cost of each edit, plus the penalty for a ``truncated`` row that is not deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise ValueError(
                "costs must not be negative, and an insertion must cost something"
            )


class EditPlanner:
    """Computes edit plans, caching matrix powers and partial results across conversations."""

    def __init__(self, costs: EditCosts = EditCosts()) -> None:
        self._costs = costs
        self._powers: dict[Symbol, list[Matrix]] = {}
        self._advanced: dict[tuple, tuple[int, Vector]] = {}
        self._unrolled: dict[tuple, tuple[str, int]] = {}

    def plan(self, sections: Sequence[Section]) -> tuple[int, list[str]]:
        """Return the minimum cost for a conversation of one or more sections, and each section's edit script.

        Ties are broken at the first differing edit, preferring delete, then insert, then keep. The backward pass
        stores only the cost-to-go at each section boundary, so only one section's runs are in memory at a time.
        """
        checkpoints = [
            tuple(self._costs.insert * len(roles) for roles in _CLOSING_ROLES)
        ]
        for section in reversed(sections[1:]):
            checkpoints.append(self._go_back(section, checkpoints[-1])[1])
        total, state, scripts = 0, _START, []
        for section in sections:
            cost, cost_to_go, chunks = self._go_back(section, checkpoints.pop())
            total = total + cost + (0 if scripts else cost_to_go[_START])
            fragments = []
            for chunk in reversed(chunks):
                fragment, state = self._unroll(*chunk, state)
                fragments.append(fragment)
            scripts.append("".join(fragments))
        scripts[-1] += _CLOSING_ROLES[state]
        return total, scripts

    def _go_back(
        self, section: Section, cost_to_go: Vector
    ) -> tuple[int, Vector, list[tuple]]:
        """Apply :meth:`_advance` backwards over a section. Also return its runs as power-of-two chunks, in reverse order."""
        runs = [(symbol, len(list(rows))) for symbol, rows in groupby(zip(*section))]
        total = 0
        chunks = []
        for symbol, length in reversed(runs):
            for exponent in range(length.bit_length()):
                if length >> exponent & 1:
                    chunks.append((symbol, exponent, cost_to_go))
                    cost, cost_to_go = self._advance(symbol, exponent, cost_to_go)
                    total += cost
        return total, cost_to_go, chunks

    def _advance(
        self, symbol: Symbol, exponent: int, cost_to_go: Vector
    ) -> tuple[int, Vector]:
        """Propagate the per-state ``cost_to_go`` backwards across ``2 ** exponent`` rows.

        Return the minimum cost and each state's offset from it. Offsets take few distinct values, so they cache well.
        """
        if (key := (symbol, exponent, cost_to_go)) not in self._advanced:
            entry_costs = [
                min(map(add, row, cost_to_go)) for row in self._power(symbol, exponent)
            ]
            self._advanced[key] = min(entry_costs), tuple(
                cost - min(entry_costs) for cost in entry_costs
            )
        return self._advanced[key]

    def _unroll(
        self, symbol: Symbol, exponent: int, cost_to_go: Vector, state: int
    ) -> tuple[str, int]:
        """Return the edit script and end state for ``2 ** exponent`` rows, starting from ``state``."""
        if (key := (symbol, exponent, cost_to_go, state)) not in self._unrolled:
            if exponent == 0:
                script, state, _ = min(
                    self._choices(symbol, state),
                    key=lambda choice: choice[2] + cost_to_go[choice[1]],
                )
            else:
                script, state = self._unroll(
                    symbol,
                    exponent - 1,
                    self._advance(symbol, exponent - 1, cost_to_go)[1],
                    state,
                )
                second_half, state = self._unroll(
                    symbol, exponent - 1, cost_to_go, state
                )
                script += second_half
            self._unrolled[key] = script, state
        return self._unrolled[key]

    def _power(self, symbol: Symbol, exponent: int) -> Matrix:
        if symbol not in self._powers:
            self._powers[symbol] = [
                tuple(self._least_costs(symbol, state) for state in _STATES)
            ]
        powers = self._powers[symbol]
        while len(powers) <= exponent:
            previous = powers[-1]
            powers.append(
                tuple(
                    tuple(min(map(add, row, column)) for column in zip(*previous))
                    for row in previous
                )
            )
        return powers[exponent]

    def _least_costs(self, symbol: Symbol, state: int) -> Vector:
        choices = list(self._choices(symbol, state))
        return tuple(
            min(
                (cost for _, end_state, cost in choices if end_state == target),
                default=math.inf,
            )
            for target in _STATES
        )

    def _choices(
        self, symbol: Symbol, state: int, max_insertions: int = 2
    ) -> Iterator[tuple[str, int, int]]:
        """Yield ``(script, end state, cost)`` for each way to edit one row, in tie-break order.

        Any state reachable by insertions is reachable within two, so a third is never optimal.
        """
        (role, fault), expected_role, costs = symbol, _EXPECTED_ROLE[state], self._costs
        yield "D", state, costs.delete
        if max_insertions:
            for script, end_state, cost in self._choices(
                symbol, _TRANSITIONS[state, expected_role], max_insertions - 1
            ):
                yield expected_role + script, end_state, costs.insert + cost
        if fault not in (BLANK, DUPLICATE):
            penalty = costs.truncated if fault == TRUNCATED else 0
            if (state, role) in _TRANSITIONS:
                yield "K", _TRANSITIONS[state, role], penalty
            yield expected_role.upper(), _TRANSITIONS[
                state, expected_role
            ], costs.rerole + penalty
