"""Neighbour search and hard negatives against brute force, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from castgraph.llm import neighbours
from castgraph.llm.neighbours import Slots, nearest_neighbours

SCHEMA = "vec_id long, vector array<float>, label int, table string, block int, score double"
INF = float("inf")
ODD = [(900, None, 1), (1000, [0.0] * 8, 1), (901, [None] + [1.0] * 7, 2), (902, [INF] * 8, 0), (903, [float("nan")] * 8, 1), (904, [], 1), (905, [1.0] * 9, 2)]


def table(spark, rows):
    """Rows with columns whose names the operators use inside."""
    return spark.createDataFrame([(i, v, label, "x", 1, 0.5) for i, v, label in rows], SCHEMA)


def crowd(seed, n, dims=8):
    """Scattered vectors, a crowd of near copies and a crowd of equal ones."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(n, dims)).astype(np.float32)
    vectors[n // 2 : 3 * n // 4] = vectors[0] + 0.01 * vectors[n // 2 : 3 * n // 4]
    vectors[3 * n // 4 :] = vectors[1]
    return [(int(i), v.tolist(), int(label)) for i, v, label in zip(rng.permutation(n), vectors, rng.integers(0, 3, n))]


def by_distance(rows, query, k):
    others = [(float(np.sqrt(((np.array(v) - np.array(query[1])) ** 2).sum())), i) for i, v, _ in rows if i != query[0]]
    return sorted(others)[:k]


def test_small_tables_give_the_exact_neighbours(spark):
    rows = crowd(1, 300)
    known = table(spark, rows + ODD + rows[:5])
    found = nearest_neighbours(known, known.where("vec_id % 10 = 0"), 7).collect()
    asked = [r for r in rows if r[0] % 10 == 0]
    assert len(found) == 7 * len(asked)
    for query in asked:
        got = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query[0])
        scores, ids = zip(*by_distance(rows, query, 7))
        assert tuple(r[1] for r in got) == ids
        assert tuple(r[2] for r in got) == pytest.approx(scores)


def test_probed_buckets_hold_most_neighbours(spark, monkeypatch):
    for name, value in {"BUCKET": 100, "COMMON": 50, "PART": 60, "BATCH": 7}.items():
        monkeypatch.setattr(neighbours, name, value)
    rows = crowd(2, 3000)
    known = table(spark, rows)
    found = nearest_neighbours(known, known.where("vec_id % 20 = 0"), 10).collect()
    asked = [r for r in rows if r[0] % 20 == 0]
    assert len(found) == 10 * len(asked)
    pairs = {(r.query_id, r.vec_id) for r in found}
    hits = [(q[0], i) in pairs for q in asked for _, i in by_distance(rows, q, 10)]
    assert np.mean(hits) > 0.95


def test_visits_start_at_home_and_reach_the_wanted_chance():
    rng = np.random.default_rng(3)
    slots = Slots(rng.normal(size=(500, 16)), 8 * neighbours.BUCKET)
    near, far, caught = [], [], 0
    for _ in range(400):
        query, step = rng.normal(size=(2, 16))
        other = query + step / np.linalg.norm(step)
        places = slots.places(np.stack([query, other]))
        buckets = slots.buckets(places)
        visits = slots.visits(places[0, 0], 1.0, 0.8)
        caught += buckets[1, 0] in visits
        near.append(len(slots.visits(places[0, 0], 1e-6, 0.8)))
        far.append(len(visits))
        assert len(set(visits)) == len(visits)
    assert caught / 400 > 0.75
    assert np.mean(near) < 1.1 < np.mean(far)


def mined(rows, anchors, k, percent):
    """Brute force over fixed-point vectors: (anchor, positive, rank, negative, scores)."""
    points = {i: (np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label in rows}
    out = []
    for a in anchors:
        vector, label = points[a]
        order = sorted((-int(v @ vector), i, of) for i, (v, of) in points.items() if i != a)
        for s, p, _ in [x for x in order if x[2] == label][:k]:
            fits = [x for x in order if x[2] != label and percent * -s <= 100 * -x[0] <= 100 * -s][:k]
            out += [(a, p, rank, n, -s, -t) for rank, (t, n, _) in enumerate(fits, 1)]
    return sorted(out)
