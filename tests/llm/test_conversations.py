"""Conversation repair against a plain search for the cheapest edits. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from functools import cache

import pytest

from wifiprint.llm.conversations import Repairs, conversation_digests

NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
FULL = {"u": "user", "a": "assistant"}
WHITE = " \t\n\x0b\f\r"


def plain_repair(rows):
    """Faults, cost, audit and repaired turns of one conversation's (turn, role, text) rows."""
    rows = sorted(((t is not None, t or 0, r or " ", " " if x is None else x) for t, r, x in rows))
    seen, faults = set(), []
    for _, _, role, text in rows:
        core = text.strip(WHITE)
        faults.append("b" if not core else "d" if (role, text) in seen else "" if core[-1] in ".!?" else "t")
        seen.add((role, text))

    @cache
    def best(i, state, inserted=0):
        found = [(0, "", ())] if i == len(rows) and state in (0, 3) else []
        if inserted < 2:
            for who in "ua":
                if (state, who) in NEXT:
                    cost, audit, out = best(i, NEXT[state, who], inserted + 1)
                    found.append((cost + 3, "I" + audit, ((FULL[who], ""), *out)))
        if i < len(rows):
            role, text = rows[i][2:]
            cost, audit, out = best(i + 1, state)
            found.append((cost + 4, "D" + audit, out))
            if faults[i] in ("", "t"):
                extra = 3 * (faults[i] == "t")
                for who, edit in [(role[:1], "K"), ("u", "R"), ("a", "R")]:
                    if (state, who) in NEXT:
                        cost, audit, out = best(i + 1, NEXT[state, who])
                        new = role if edit == "K" else FULL[who]
                        found.append((cost + extra + 3 * (edit == "R"), edit + audit, ((new, text), *out)))
        return min(found, default=(10**9, "", ()))

    turns = [t for known, t, *_ in rows if known]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    starts = [r[2][:1] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(starts, starts[1:], strict=False))
    return (gaps, *(faults.count(f) for f in "bdt"), illegal, *best(0, 0))


def made_rows(seed, conversations, most):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "cut off", "", " \n", None, " ", "Well. "]
    roles = ["user"] * 5 + ["assistant"] * 5 + ["system", "tool", "", None, "User"]
    rows = []
    for conv in range(conversations):
        for i in range(rng.randint(1, most)):
            turn = rng.choice([i, i, i, i + 1, None])
            fits = ["user", "assistant"][i % 2]
            rows.append((conv, turn, rng.choice([fits, fits, rng.choice(roles)]), rng.choice([f"Turn {i}.", rng.choice(texts)])))
            rows += rows[-1:] * (rng.random() < 0.1)
    return rows


@pytest.mark.parametrize(("seed", "conversations", "most"), [(1, 400, 8), (2, 3, 300)])
def test_equals_plain_search(spark, seed, conversations, most):
    rows = made_rows(seed, conversations, most) + [(None, 1, "user", "Hi."), (None, None, None, None)]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, place string")
    repairs = Repairs(turns.repartition(5))
    found = {r.conv_id: tuple(r)[1:] for r in repairs.report().collect()}
    repaired = defaultdict(list)
    for r in repairs.repaired().orderBy("place").collect():
        repaired[r.conv_id].append((r.role, r.text))
    by_conversation = defaultdict(list)
    for conv, *row in rows:
        by_conversation[conv].append(tuple(row))
    assert set(found) == set(by_conversation)
    for conv, own in by_conversation.items():
        *numbers, audit, out = plain_repair(own)
        assert found[conv] == (*numbers, audit), conv
        assert repaired[conv] == list(out)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repairs.repaired()).collect()}
    assert digests == {
        conv: hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest() for conv, out in repaired.items() if out
    }


def test_no_turns(spark):
    repairs = Repairs(spark.createDataFrame([], "conv_id string, turn int, role string, text string"))
    assert repairs.report().count() == repairs.repaired().count() == conversation_digests(repairs.repaired()).count() == 0
