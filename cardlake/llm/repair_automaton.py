"""Minimum-cost repair of conversation turn sequences, using an automaton of shared suffixes.

Each turn is encoded as one symbol: its role (``s``, ``u``, ``a``, or ``o`` for any other), in upper case if its text is
truncated, or ``x`` if it must be dropped. The optimal edits from a given turn depend only on the remaining symbols and
the state of the grammar ``(s?(ua)+)?``. Signatures are therefore merged by suffix into a directed acyclic word graph,
in which equal suffixes share a node, and each node is solved once per grammar state.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

DROPPED, END = "x", "$"
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
FINISHED = 4
# State -> (role that is always valid next, resulting state).
_EXPECTED_TRANSITIONS = {
    START: ("u", AFTER_USER),
    AFTER_SYSTEM: ("u", AFTER_USER),
    AFTER_USER: ("a", AFTER_ASSISTANT),
    AFTER_ASSISTANT: ("u", AFTER_USER),
}


class EditCosts(NamedTuple):
    """Cost of each edit. Keeping a turn is free; ``truncated`` is a penalty per truncated turn that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Route(NamedTuple):
    """An edit sequence: its cost, edit codes (Delete, Insert, Keep, Rerole) and resulting roles. Lower sorts better."""

    cost: int
    audit: str
    roles: str

    def then(self, other: Route) -> Route:
        return Route(
            self.cost + other.cost, self.audit + other.audit, self.roles + other.roles
        )


# The best route through a node's suffix, indexed by entry state and then by exit state.
Solution = list[dict[int, Route]]


def _moves(symbol: str, state: int, costs: EditCosts) -> Iterator[tuple[Route, int]]:
    """Yield each transition that consumes ``symbol`` after up to two insertions. A third would only revisit a state."""
    insertions = Route(0, "", "")
    for _ in range(3):
        expected_role, next_state = _EXPECTED_TRANSITIONS[state]
        if symbol == END:
            if state in (START, AFTER_ASSISTANT):
                yield insertions, FINISHED
        else:
            yield insertions.then(Route(costs.delete, "D", "-")), state
        if symbol not in (END, DROPPED):
            penalty = costs.truncated if symbol.isupper() else 0
            role = symbol.lower()
            edit = (
                Route(penalty, "K", expected_role)
                if role == expected_role
                else Route(penalty + costs.rerole, "R", expected_role)
            )
            yield insertions.then(edit), next_state
            if role == "s" and state == START:
                yield insertions.then(Route(penalty, "K", role)), AFTER_SYSTEM
        insertions = insertions.then(Route(costs.insert, "I", expected_role))
        state = next_state


class SuffixAutomaton:
    """Solves reversed signatures. When they arrive in sorted order, each distinct suffix becomes one node.

    In sorted order, a node that is not on the next signature's path is never reached again. Only the path of the last
    signature is therefore kept in memory, regardless of the number of signatures.
    """

    def __init__(self, costs: EditCosts):
        if min(costs) < 0 or costs.insert == 0:
            raise ValueError(
                "No edit may have a negative cost, and insertions must not be free."
            )
        symbols = f"suaoSUAO{DROPPED}{END}"
        self._moves = {
            symbol: [list(_moves(symbol, state, costs)) for state in STATES]
            for symbol in symbols
        }
        sink: Solution = [{state: Route(0, "", "")} for state in (*STATES, FINISHED)]
        self._suffix, self._path = "", [sink]
        self.nodes = 1

    def _node(self, symbol: str, successor: Solution) -> Solution:
        solution: Solution = []
        for moves in self._moves[symbol]:
            best: dict[int, tuple[int, Route, Route]] = {}
            for move, next_state in moves:
                for exit_state, suffix_route in successor[next_state].items():
                    cost = move.cost + suffix_route.cost
                    if exit_state not in best or (cost, move.audit) < (
                        best[exit_state][0],
                        best[exit_state][1].audit,
                    ):
                        best[exit_state] = cost, move, suffix_route
            solution.append(
                {
                    exit_state: move.then(suffix_route)
                    for exit_state, (_, move, suffix_route) in best.items()
                }
            )
        return solution

    def solve(self, reversed_signature: str) -> Solution:
        shared_length = len(commonprefix([self._suffix, reversed_signature]))
        del self._path[shared_length + 1 :]
        for symbol in reversed_signature[shared_length:]:
            self._path.append(self._node(symbol, self._path[-1]))
        self._suffix, self.nodes = (
            reversed_signature,
            self.nodes + len(reversed_signature) - shared_length,
        )
        return self._path[-1]

    def routes(self, reversed_signature: str) -> list[tuple[int, int, int, str, str]]:
        """Return the best routes as (entry state, exit state, cost, audit, roles), sorted by entry state and audit."""
        return [
            (entry_state, exit_state, *route)
            for entry_state, best in enumerate(self.solve(reversed_signature))
            for exit_state, route in sorted(
                best.items(), key=lambda item: item[1].audit
            )
        ]


def choose_routes(blocks: list[list[tuple[int, int, int]]]) -> list[int]:
    """Return the index of the route that the cheapest repair takes in each consecutive block of a conversation.

    A route is (entry state, exit state, cost). Ties go to the first route listed, which has the smallest audit string.
    """
    cost_to_go, choices = {FINISHED: 0}, []
    for routes in reversed(blocks):
        best: dict[int, tuple[int, int]] = {}
        for index, (entry_state, exit_state, cost) in enumerate(routes):
            candidate = cost + cost_to_go[exit_state], index
            best[entry_state] = min(best.get(entry_state, candidate), candidate)
        cost_to_go = {state: cost for state, (cost, _) in best.items()}
        choices.append([best[state][1] for state in STATES])
    state, route_indices = START, []
    for routes, choice in zip(blocks, reversed(choices), strict=True):
        route_indices.append(choice[state])
        state = routes[route_indices[-1]][1]
    return route_indices
