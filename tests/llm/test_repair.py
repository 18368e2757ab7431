"""Conversation repair against a search over all edits, on small made-up conversations."""

import itertools
import random
import re

import pytest

from txrisk.llm import repair

SOUND = re.compile("(s?(ua)+)?")


def cheapest_edits(rows):
    """Cost and initials of the best repair, from trying everything: at most two turns inserted per gap."""
    best = None
    choices = []
    for role, fault in rows:
        own = [("D", 2, "")]
        if fault not in ("blank", "duplicate"):
            late = 5 if fault == "truncated" else 0
            own += [("K", late, role[:1] or "-"), ("R", late + 1, "u"), ("R", late + 1, "a")]
        choices.append(own)
    gaps = [("", 0, ""), ("I", 5, "u"), ("I", 5, "a"), ("II", 10, "ua"), ("II", 10, "au")]
    parts = [gaps]
    for own in choices:
        parts += [own, gaps]
    for chosen in itertools.product(*parts):
        if SOUND.fullmatch("".join(c[2] for c in chosen)):
            found = (sum(c[1] for c in chosen), "".join(c[0] for c in chosen))
            best = found if best is None else min(best, found)
    return best


def test_repair_equals_trying_all_edits():
    rng = random.Random(3)
    for _ in range(150):
        rows = [(rng.choice(["user", "assistant", "system", " "]), rng.choice([None, None, "truncated", "blank"]))
                for _ in range(rng.randrange(1, 5))]
        search, edits = repair.Repairer(), []
        for role, fault in rows:
            edits += search.take((0, role, "x", fault))
        edits += search.finish()
        assert (sum(e.cost for e in edits), "".join(e.letter for e in edits)) == cheapest_edits(rows), rows


def test_memory_follows_the_undecided_part():
    search, written, longest = repair.Repairer(), 0, 0
    for i in range(5000):
        written += len(search.take((i, ("user", "assistant")[i % 2], "x.", None)))
        longest = max(longest, i + 1 - written)
    assert longest < 20 and written + len(search.finish()) == 5000


@pytest.fixture(scope="module")
def turns(spark):
    # Made-up turns with nulls, repeated rows and a clashing column.
    return spark.createDataFrame([
        (1, 0, "system", "Be kind.", 0), (1, 1, "user", "Hello?", 0), (1, 2, "assistant", "Hi.", 0),
        (2, 1, "user", "One.", 0), (2, 1, "user", "One.", 0), (2, 4, "assistant", "cut of", 0),
        (3, None, None, None, 0), (4, 2, "assistant", "Alone.", 0), (None, 1, "user", "Who?", 0),
    ], "conv_id long, turn long, role string, text string, step long")


def test_report(spark, turns):
    made = repair.repair_report(repair.repair_conversations(turns), turns.unionByName(
        spark.createDataFrame([(9, 0, "user", "gone", 0)], turns.schema)))
    rows = {r["conv_id"]: tuple(r)[1:8] for r in made.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, audit
    assert rows == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 1, 1, 6, "DDD"), 3: (0, 1, 0, 0, 0, 2, "D"), 4: (0, 0, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 2, "D"), 9: (0, 0, 0, 0, 0, 0, "")}


def test_edits_hold_the_repaired_turns(turns):
    rows = repair.repair_conversations(turns.where("conv_id = 1")).orderBy("step").collect()
    assert [(r["role"], r["text"]) for r in rows] == [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi.")]
    assert repair.repair_conversations(turns.limit(0)).count() == 0
