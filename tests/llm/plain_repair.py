"""Reference implementation of conversation repair (uniform-cost search over edit scripts) for testing the automaton."""

from __future__ import annotations

import heapq
import re
from itertools import pairwise

GRAMMAR = re.compile(r"(s?(ua)+)?")
VIABLE = re.compile(r"s?(ua)*u?")


def find_violations(rows: list[tuple]) -> list[str | None]:
    violations, seen = [], set()
    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        duplicate = "duplicate" if (role, text) in seen else None
        violations.append(
            "blank"
            if not last_char
            else duplicate or (None if last_char in ".!?" else "truncated")
        )
        seen.add((role, text))
    return violations


def find_min_cost_repair(
    rows: list[tuple], violations: list[str | None]
) -> tuple[int, str, list[tuple[str, str]]]:
    """Return the cost, audit string and turns of the cheapest repair. Each search state is expanded at most once."""
    queue, visited = [(0, "", 0, "", [])], set()
    while True:
        cost, audit, pos, role_codes, turns = heapq.heappop(queue)
        if (
            not VIABLE.fullmatch(role_codes)
            or len(role_codes) != len(turns)
            or (pos, role_codes[-1:]) in visited
        ):
            continue
        if pos == len(rows) and GRAMMAR.fullmatch(role_codes):
            return cost, audit, turns
        visited.add((pos, role_codes[-1:]))
        edits = [(5, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if pos < len(rows):
            edits.append((2, "D", 1, []))
            if violations[pos] not in ("blank", "duplicate"):
                penalty, (_, original_role, text) = (
                    5 * (violations[pos] == "truncated"),
                    rows[pos],
                )
                edits.append((penalty, "K", 1, [(original_role, text)]))
                edits += [
                    (penalty + 1, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, op, step, new_turns in edits:
            new_codes = "".join(role[:1] for role, _ in new_turns)
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + op,
                    pos + step,
                    role_codes + new_codes,
                    turns + new_turns,
                ),
            )


def repaired(rows: list[tuple]) -> tuple[tuple, list[tuple[str, str]]]:
    """Return the repair report and repaired turns for one conversation's ``(turn, role, text)`` rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    violations = find_violations(rows)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    illegal_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    cost, audit, turns = find_min_cost_repair(rows, violations)
    return (
        gaps,
        *map(violations.count, ("blank", "duplicate", "truncated")),
        illegal_transitions,
        cost,
        audit,
    ), turns
