"""Conversation repair against an exhaustive search. All chat turns are made up for the tests."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from strata.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
SPACE = " \t\n\x0b\f\r"


def _search(rows):
    """Least (cost, letters) over all edits; each row is (role initial, must go, truncated)."""
    best = (2 * len(rows), "D" * len(rows))

    def go(at, cost, audit, roles, inserted):
        nonlocal best
        if cost > best[0]:
            return
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, audit))
        if inserted < 2:
            for role in "ua":
                go(at, cost + 5, audit + "I", roles + role, inserted + 1)
        if at < len(rows):
            initial, must_go, truncated = rows[at]
            go(at + 1, cost + 2, audit + "D", roles, 0)
            if not must_go:
                extra = 5 * truncated
                go(at + 1, cost + extra, audit + "K", roles + initial, 0)
                for role in "ua":
                    go(at + 1, cost + 1 + extra, audit + "R", roles + role, 0)

    go(0, 0, "", "", 0)
    return best


def test_every_short_conversation():
    kinds = {"s": ("s", 0, 0), "u": ("u", 0, 0), "a": ("a", 0, 0), "o": ("t", 0, 0), "U": ("u", 0, 1), "x": ("u", 1, 0)}
    for n in range(4):
        for code in itertools.product(kinds, repeat=n):
            assert repair.cheapest_edits("".join(code)) == _search([kinds[c] for c in code]), code


def test_inserts_win_when_deleting_is_dear():
    dear = repair.Costs(rerole=9, delete=50, insert=1)
    assert repair.cheapest_edits("s", dear) == (2, "KII")
    assert repair.cheapest_edits("uu", dear) == (2, "KIKI")


def _expected(rows):
    """Plan and repaired lines of one conversation from its (turn, role, text) rows."""
    rows = sorted(((t is not None, t or 0, r, x if x is not None else " ") for t, r, x in rows))
    seen, judged, counts = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, _, role, text in rows:
        body = text.strip(SPACE)
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
        if fault:
            counts[fault] += 1
        seen.add((role, text))
        judged.append((role[:1] or "?", fault in ("blank", "duplicate"), fault == "truncated"))
    turns = {t for known, t, _, _ in rows if known}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    cost, audit = _search(judged)
    lines, left = [], iter(rows)
    for letter in audit:
        _, _, role, text = (0, 0, None, "") if letter == "I" else next(left)
        if letter in "RI":
            role = "assistant" if lines and lines[-1].startswith("u") else "user"
        if letter != "D":
            lines.append(f"{role}:{text}")
    return (gaps, *counts.values(), illegal, cost, audit), lines


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(3)
    texts = ["Yes.", "No!\n", "and then", "", " \t", None, "Why?", "Été.", "x" * 9000 + "."]
    rows = [(conv, rng.choice([None, 0, 1, 2, 3, 7]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
             rng.choice(texts), "clash") for conv in range(60) for _ in range(rng.randrange(1, 7))]
    return rows + [(None, 1, "user", "Made up?", None), (None, 2, "assistant", "Yes.", None)]


def test_plans_and_messages_equal_brute_force(spark, conversations):
    groups = defaultdict(list)
    for conv, turn, role, text, _ in conversations:
        groups[conv].append((turn, role if role is not None else " ", text))
    want = {conv: _expected(rows) for conv, rows in groups.items()}
    rows = spark.createDataFrame(conversations, SCHEMA)
    plans = repair.plan_repairs(rows).cache()
    assert {r[0]: tuple(r[1:]) for r in plans.collect()} == {c: plan for c, (plan, _) in want.items()}
    messages = repair.apply_repairs(rows, plans).cache()
    got = defaultdict(list)
    for r in messages.orderBy("conv_id", "position").collect():
        got[r.conv_id].append(f"{r.role}:{r.text}")
    assert dict(got) == {c: lines for c, (_, lines) in want.items() if lines}
    digests = {r.conv_id: r.sha256 for r in repair.digest_messages(messages).collect()}
    assert digests == {c: hashlib.sha256("\n".join(lines).encode()).hexdigest() for c, lines in got.items()}


def test_no_rows(spark):
    rows = spark.createDataFrame([], SCHEMA)
    plans = repair.plan_repairs(rows)
    assert plans.count() == 0 and repair.apply_repairs(rows, plans).count() == 0
