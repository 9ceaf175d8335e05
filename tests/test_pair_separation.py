"""Batched separation against plain breadth-first search on sparse random graphs.

Casts of two or three make long chains, so distances run past the bound and
some pairs lie in different connected parts.  With a heavy-cast threshold of
2, every three-person cast counts as heavy, so chains through heavy movies
are exercised as well.  Requests include a person
with themself, people without credits, unknown ids and repeated pairs.
"""

from __future__ import annotations

import random
from collections import defaultdict, deque

import pytest

from castgraph.operators import separation
from castgraph.plans.graph import build_graph
from castgraph.sources.tables import MOVIES_SCHEMA, PEOPLE_SCHEMA, STARS_SCHEMA, Tables


def sparse_case(spark, seed):
    rng = random.Random(seed)
    people = [(i, f"p{i}", None) for i in range(1, 81)]
    movies = [(m, f"m{m}", 2000) for m in range(1, 61)]
    stars = []
    for m in range(1, 61):
        # People 1-40 and 41-70 never share a movie; 71-80 have no credit.
        pool = range(1, 41) if m <= 35 else range(41, 71)
        stars += [(p, m) for p in rng.sample(pool, rng.choice([2, 2, 3]))]
    stars += [(3, 5), (3, 5), (99, 4)]  # a repeated credit and an unknown person
    tables = Tables(
        people=spark.createDataFrame(people, PEOPLE_SCHEMA),
        movies=spark.createDataFrame(movies, MOVIES_SCHEMA),
        stars=spark.createDataFrame(stars, STARS_SCHEMA),
    )
    return tables, stars


def distances(stars, source):
    films, cast = defaultdict(set), defaultdict(set)
    for p, m in stars:
        if 1 <= p <= 80 and 1 <= m <= 60:
            films[p].add(m)
            cast[m].add(p)
    if source not in films:
        return {}
    seen, queue = {source: 0}, deque([source])
    while queue:
        p = queue.popleft()
        for m in films[p]:
            for q in cast[m]:
                if q not in seen:
                    seen[q] = seen[p] + 1
                    queue.append(q)
    return seen


@pytest.mark.parametrize("heavy_cast", [2, 500])
@pytest.mark.parametrize("seed", [3, 4])
@pytest.mark.parametrize("bound", [1, 3, 4, 6])
def test_pair_separation_matches_bfs(spark, seed, bound, heavy_cast):
    tables, stars = sparse_case(spark, seed)
    graph = build_graph(tables, partitions=4)
    rng = random.Random(seed * 10 + bound)
    pairs = [(rng.randint(1, 70), rng.randint(1, 70)) for _ in range(40)]
    pairs += [(5, 5), (75, 75), (75, 3), (3, 99), (1, 2), (2, 1), (1, 2), (1, 50)]
    requests = spark.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate(pairs)], "request_id long, source_id long, target_id long"
    )
    got = {r["request_id"]: r["degree"] for r in separation.pair_separation(graph, requests, bound, heavy_cast).collect()}
    assert len(got) == len(pairs)
    for i, (a, b) in enumerate(pairs):
        d = distances(stars, a).get(b)
        assert got[i] == (d if d is not None and d <= bound else None), (a, b)


def test_pairs_close_once_only_longer_chains_are_left(spark, monkeypatch):
    tables, _ = sparse_case(spark, 3)
    stars = [(p, 1) for p in range(1, 6)] + [(1, 2), (6, 2), (6, 3), (2, 3)]  # 1 and 2 share a long cast, and both know 6
    graph = build_graph(Tables(people=tables.people, movies=tables.movies, stars=spark.createDataFrame(stars, STARS_SCHEMA)), partitions=2)
    grown, cut = [], separation._cut

    def counted(df):
        kept = cut(df)
        if "depth" in kept.columns:
            grown.append(kept.count())
        return kept

    monkeypatch.setattr(separation, "_cut", counted)
    requests = spark.createDataFrame([(1, 1, 2)], "request_id long, source_id long, target_id long")
    assert [tuple(r) for r in separation.pair_separation(graph, requests, 6, heavy_cast=4).collect()] == [(1, 1, 2, 1)]
    assert sum(grown) == 0, "no search is needed for a pair at degree 1"
