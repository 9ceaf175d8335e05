"""The prefix trie against a plain dictionary of openings; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from castgraph.llm.prefixes import trie_nodes

SCHEMA = "conv_id long, turn long, role string, text string, depth int, block int"


def plain_trie(rows, ids):
    turns = defaultdict(list)
    for c, t, role, text in rows:
        turns[c].append((t is not None, t or 0, role or "", text or ""))
    turns = {c: [turn[2:] for turn in sorted(turns[c])] for c in ids}
    members, children, below = defaultdict(list), defaultdict(list), {}
    for c, own in turns.items():
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    out = []
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        below[node] = sum(below[n][0] for n in children[node]) or 1, saved + sum(below[n][1] for n in children[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(turns[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def found(spark, rows, ids=None):
    turns = spark.createDataFrame([(*row, 1, 2) for row in rows], SCHEMA)
    listed = None if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return sorted(map(tuple, trie_nodes(turns, listed).collect()), key=str)


@pytest.mark.parametrize("seed", range(3))
def test_trie_matches_plain_openings(spark, seed):
    rng = random.Random(seed)
    rows, scripts = [], [[(rng.choice(["user", None]), rng.choice(["é", "", None, "yes", "no"])) for _ in range(40)] for _ in range(3)]
    for c in range(150):
        script = list(rng.choice(scripts)[: rng.choice([0, 1, 7, 8, 9, 16, 20, 40])])
        for _ in range(rng.randrange(3)):
            script[rng.randrange(len(script) + 1) :] = [("user", rng.choice("ab"))] * rng.randrange(1, 4)
        rows += [(7 * c, t or None, role, text) for t, (role, text) in enumerate(script)]
    rng.shuffle(rows)
    ids = range(0, 7 * 155, 7)
    assert found(spark, rows, [*ids, None, 7]) == plain_trie(rows, ids)


def test_many_copies_are_one_path(spark):
    rows = [(c, t, "user", f"turn {t}") for c in range(2500) for t in range(10)]
    got = found(spark, rows)
    assert got == plain_trie(rows, range(2500))
    assert len(got) == 11


def test_repeated_rows_are_turns_of_their_own_and_rows_without_id_are_none(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a"), (None, 0, "user", "b")]
    assert found(spark, rows) == plain_trie(rows[:3], [1, 2])


def test_no_conversations_have_no_trie(spark):
    assert found(spark, []) == []
    assert [row[:6] for row in found(spark, [], [4, 3])] == [(3, 0, None, 2, 0, 1)]
