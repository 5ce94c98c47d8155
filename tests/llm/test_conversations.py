"""Repair of conversations against a search through all edits."""

from __future__ import annotations

import hashlib
import random

from nutriscope.llm import conversations

FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def _best(rows: list[tuple[str, str, str | None]]) -> tuple[int, str, str]:
    """Cost, edits and repaired text, from every sequence of edits that can still be the best."""
    found = {("", "", ""): 0}

    def with_inserts(states: dict) -> dict:
        for _ in range(2):
            more = dict(states)
            for (last, edits, out), cost in states.items():
                for role in set(FOLLOW[last]) & set(NAMES):
                    key = (role, edits + "I", f"{out}{NAMES[role]}:\n")
                    more[key] = min(cost + 3, more.get(key, cost + 3))
            states = more
        return states

    for role, text, fault in rows:
        after = {}
        for (last, edits, out), cost in with_inserts(found).items():
            after[last, edits + "D", out] = cost + 4
            if fault in ("blank", "duplicate"):
                continue
            cost += 3 * (fault == "truncated")
            if role[0] in FOLLOW[last]:
                after[role[0], edits + "K", f"{out}{role}:{text}\n"] = cost
            for new in set(FOLLOW[last]) & set(NAMES):
                after[new, edits + "R", f"{out}{NAMES[new]}:{text}\n"] = cost + 3
        limit = min(after.values()) + 12
        found = {key: cost for key, cost in after.items() if cost <= limit}
    return min((cost, edits, out[:-1]) for (last, edits, out), cost in with_inserts(found).items() if last in ("", "a"))


def _rows(rng: random.Random) -> list[tuple[str, str, str | None]]:
    """A made-up conversation with every kind of fault."""
    out, seen = [], set()
    for _ in range(rng.randrange(1, 7)):
        role = rng.choice(["system", "user", "user", "assistant", "assistant", "tool"])
        text = rng.choice([" \n", "Yes.", "Why?\n ", "no end", "é!", "Well. and", *map(str, range(5))])
        text = text if rng.random() < 0.5 else f"{rng.random()} {text}"
        if not text.strip():
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        else:
            fault = None if text.strip()[-1] in ".!?" else "truncated"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def test_edits_are_the_cheapest(spark):
    rng = random.Random(4)
    talks = {i: _rows(rng) for i in range(150)}
    turns = [(i, 2 * k, role, text, "x", "y") for i, rows in talks.items() for k, (role, text, _) in enumerate(rows)]
    rng.shuffle(turns)
    table = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string, edit string, whole string")
    edits = conversations.repair(table.repartition(5))
    got = {r.conv_id: r for r in conversations.summaries(edits).collect()}
    assert set(got) == set(talks)
    for i, rows in talks.items():
        cost, audit, text = _best(rows)
        assert (got[i].cost, got[i].audit) == (cost, audit), rows
        assert got[i].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        faults = [fault for _, _, fault in rows]
        assert [got[i].blank, got[i].duplicate, got[i].truncated] == [
            faults.count(f) for f in ("blank", "duplicate", "truncated")
        ]
        assert got[i].gaps == len(rows) - 1


def test_null_values_and_repeated_rows(spark):
    # Made up: a NULL role and text, a NULL conversation, turns without a number.
    rows = [
        ("a", None, None, None), ("a", None, "user", "Who?"), ("a", 4, "assistant", "I."), ("a", 4, "assistant", "I."),
        (None, 1, "", "Hello."), ("b", None, "user", "x"),
    ]
    table = spark.createDataFrame(rows, "conv_id string, turn long, role string, text string")
    edits = conversations.repair(table)
    got = {r.conv_id: r for r in conversations.summaries(edits).collect()}
    assert (got["a"].audit, got["a"].gaps, got["a"].blank, got["a"].duplicate, got["a"].illegal) == ("DKKD", 0, 1, 1, 2)
    assert (got[None].audit, got[None].cost) == ("D", 4)
    assert (got["b"].audit, got["b"].cost, got["b"].gaps) == ("D", 4, 0)
    assert conversations.summaries(conversations.repair(table.limit(0))).count() == 0


def test_a_long_conversation_takes_time_in_proportion():
    moves, closing = conversations.cheapest_edits("u" * 200_001)
    edits = "".join(conversations._ALL[move].edits for move in moves) + closing
    assert edits.count("R") == 100_000 and len(edits) == 200_002
