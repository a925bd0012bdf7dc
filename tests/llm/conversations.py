"""Synthetic conversations and a brute-force reference implementation of conversation repair."""

import hashlib
import heapq
import random
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import pairwise

SCHEMA = "conv_id long, turn long, role string, text string"
WELL_FORMED_PATTERN = re.compile("(s?(ua)+)?")
_VALID_PREFIX_PATTERN = re.compile("s?(ua)*u?")

# Synthetic chat turns with nulls, ties, duplicates, gaps and a very long text.
EDGE_CASE_TURNS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hello?"),
    (1, 2, "assistant", "Hello! \t\n"),
    (2, None, None, None),
    (2, None, "user", "No number."),
    (3, 5, "assistant", "Out of turn"),
    (3, 9, "assistant", "Out of turn"),
    (3, 9, "user", "Out of turn"),
    (4, 0, "user", "Twice."),
    (4, 0, "user", "Twice."),
    (4, 1, "", " \x0b\x0c "),
    (5, -3, "tool", "\N{NO-BREAK SPACE}"),
    (5, 4, "agent", "é" * 300_000 + "."),
    (6, 0, "system", "Alone."),
    (None, 0, "User", "Whose is this?"),
    (None, 1, "assistant", "Nobody's."),
]


def make_random_turns(conv_id: int, num_turns: int) -> list[tuple]:
    """Generate mostly alternating turns with all violation types and tied or null turn numbers."""
    rng = random.Random(conv_id)
    rows = []
    for turn in range(num_turns):
        role = rng.choice(
            [("user", "assistant")[turn % 2]] * 5 + ["user", "system", "tool"]
        )
        text = rng.choice(["", f"Cut {turn}", "Again.", *[f"Line {turn}."] * 5])
        rows.append(
            (conv_id, rng.choice([None, turn // 9 * 9, *[turn] * 20]), role, text)
        )
    return rows


def find_violations(rows: Sequence[tuple[str, str]]) -> list[str | None]:
    violations, seen = [], set()
    for role, text in rows:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            violations.append("blank")
        elif (role, text) in seen:
            violations.append("duplicate")
        else:
            violations.append(None if non_whitespace[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return violations


def find_best_repair(rows: Sequence[tuple[str, str]]) -> tuple[int, str, tuple]:
    """Return the optimal repair's cost, audit string and rows, using best-first search."""
    violations = find_violations(rows)
    queue = [(0, "", 0, "", ())]
    visited = set()
    while True:
        cost, audit, consumed, initials, repaired = heapq.heappop(queue)
        if consumed == len(rows) and WELL_FORMED_PATTERN.fullmatch(initials):
            return cost, audit, repaired
        if (consumed, initials[-1:]) in visited:
            continue
        visited.add((consumed, initials[-1:]))
        edits = [("I", 3, (role, "")) for role in ("user", "assistant")]
        if consumed < len(rows):
            heapq.heappush(
                queue, (cost + 4, audit + "D", consumed + 1, initials, repaired)
            )
            if violations[consumed] in (None, "truncated"):
                penalty, (_, text) = (
                    3 * (violations[consumed] == "truncated"),
                    rows[consumed],
                )
                edits += [
                    ("R", 3 + penalty, (role, text)) for role in ("user", "assistant")
                ]
                edits.append(("K", penalty, rows[consumed]))
        for op, edit_cost, row in edits:
            if row[0] and _VALID_PREFIX_PATTERN.fullmatch(
                next_initials := initials + row[0][0]
            ):
                entry = (
                    cost + edit_cost,
                    audit + op,
                    consumed + (op != "I"),
                    next_initials,
                )
                heapq.heappush(queue, (*entry, (*repaired, row)))


def group_by_conversation(turns: Iterable[tuple]) -> dict[int | None, list[tuple]]:
    """Group turns by ``conv_id`` into sorted lists of ``(turn, role, text)``."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in turns:
        grouped[conv_id].append((turn, role or "", text or ""))
    for rows in grouped.values():
        rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    return grouped


def summarize_conversation(conv_id: int | None, turns: Sequence[tuple]) -> tuple:
    rows = [turn[1:] for turn in turns]
    turn_numbers = {turn[0] for turn in turns} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    violation_counts = map(
        find_violations(rows).count, ("blank", "duplicate", "truncated")
    )
    invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    cost, audit, repaired = find_best_repair(rows)
    digest = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return conv_id, gaps, *violation_counts, invalid_transitions, cost, audit, digest
