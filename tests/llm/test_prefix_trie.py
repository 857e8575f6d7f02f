"""The trie of conversation beginnings against a plain recount of every node."""

import hashlib
import random
from collections import defaultdict

import pytest

from tagstream.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, path string, key string, depth int"


def frame(spark, turns):
    """Turns, with extra columns whose names the trie uses itself."""
    return spark.createDataFrame([(*t, "x", "y", 1) for t in turns], SCHEMA)


def recount(turns, conv_ids=()):
    """Every node from all its members, one node at a time."""
    told = {c: [] for c in conv_ids}
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            told.setdefault(conv_id, []).append(((turn is not None, turn or 0), (role or "", text or "")))
    told = {c: tuple(t for _, t in sorted(own, key=lambda x: x[0])) for c, own in told.items()}
    members = defaultdict(list)
    for conv_id in sorted(told):
        for depth in range(len(told[conv_id]) + 1):
            members[told[conv_id][:depth]].append(conv_id)
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        childless = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in own if len(told[c]) == len(node))
        rows.add((
            own[0], len(node), members[node[:-1]][0] if node else None, len(own), sum(len(n) == len(node) + 1 for n in below),
            len(childless), saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return rows


@pytest.mark.parametrize("limit", [3, 40, 50_000])
def test_equals_a_recount_whatever_a_task_holds(spark, limit):
    # Made-up chats over few different turns, so that many beginnings are shared; one is long, and one is told often.
    choose = random.Random(4)
    turns = [(c, t, choose.choice(["user", "assistant"]), choose.choice(["yes", "no then", ""])) for c in range(60) for t in range(choose.randrange(6))]
    turns += [(c, t, "user", "one two three") for c in range(100, 130) for t in range(4)]
    turns += [(c, t, "user", "on and on") for c in (200, 201) for t in range(30 + c % 2)]
    found = prefix_trie(frame(spark, turns), limit=limit).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == recount(turns)


def test_nulls_repeats_and_conversations_without_turns(spark):
    turns = [
        (1, None, None, "first"), (1, 0, "user", None), (2, 0, "", "first"), (2, 5, "user", ""), (3, 0, "user", "a b"), (3, 1, "user", "a b"),
        (4, 7, "user", "a b"), (4, 7, "user", "a b"), (None, 0, "user", "nobody's"),
    ]
    without = spark.createDataFrame([(8,), (9,), (3,), (None,)], "conv_id long")
    found = prefix_trie(frame(spark, turns), without).collect()
    assert {tuple(r) for r in found} == recount(turns, [8, 9])


def test_very_long_texts_and_ids(spark):
    turns = [(2**60 + i, 0, "user", "word " * 100_000) for i in range(3)]
    assert {tuple(r) for r in prefix_trie(frame(spark, turns)).collect()} == recount(turns)


def test_empty_table(spark):
    assert prefix_trie(frame(spark, [])).collect() == []
