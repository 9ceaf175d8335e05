"""Skew-aware co-star analytics against brute force on random graphs.

Each graph has one huge production, a few mid-sized ones, parallel credits
and credits naming unknown ids.  The heavy-cast threshold is varied so that
the light-only path, the heavy-only path and their mix are all exercised.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from castgraph.operators import components, separation
from castgraph.plans.graph import build_graph
from castgraph.sources.tables import MOVIES_SCHEMA, PEOPLE_SCHEMA, STARS_SCHEMA, Tables


def random_tables(spark, seed: int):
    rng = random.Random(seed)
    people = [(i, f"p{i % 17}", None) for i in range(1, 61)]
    movies = [(m, f"m{m}", 1990 + m % 7) for m in range(1, 41)]
    stars = []
    hub_cast = rng.sample(range(1, 61), 25)
    stars += [(p, 7) for p in hub_cast]
    for m in (3, 11):
        stars += [(p, m) for p in rng.sample(range(1, 61), 9)]
    for _ in range(70):
        stars.append((rng.randint(1, 60), rng.randint(1, 40)))
    stars += rng.sample(stars, 6)  # parallel credits
    stars += [(99, 3), (5, 98)]  # unknown person, unknown movie
    return Tables(
        people=spark.createDataFrame(people, PEOPLE_SCHEMA),
        movies=spark.createDataFrame(movies, MOVIES_SCHEMA),
        stars=spark.createDataFrame(stars, STARS_SCHEMA),
    ), people, movies, stars


def brute(people, movies, stars):
    pids = {p[0] for p in people}
    mids = {m[0] for m in movies}
    edges = [(p, m) for p, m in stars if p in pids and m in mids]
    cast = defaultdict(set)
    films = defaultdict(set)
    for p, m in edges:
        cast[m].add(p)
        films[p].add(m)
    n1 = {p: set().union(*(cast[m] for m in films[p])) - {p} for p in films}
    n2 = {}
    for p in films:
        reach = set(n1[p])
        for x in n1[p]:
            reach |= n1[x]
        n2[p] = reach - {p}
    shared = {}
    for a in films:
        for b in n1[a]:
            shared[(a, b)] = len(films[a] & films[b])
    return films, n1, n2, shared


@pytest.fixture(scope="module", params=[1, 2])
def case(request, spark):
    tables, people, movies, stars = random_tables(spark, request.param)
    return build_graph(tables, partitions=4), brute(people, movies, stars), tables


def test_components_match_union_find(case):
    graph, (films, n1, _, _), _ = case
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a in films:
        for b in n1[a]:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    got = {r[0]: r[1] for r in components.connected_components(graph).collect()}
    for p in range(1, 61):
        members = [q for q in range(1, 61) if q in films and p in films and find(q) == find(p)]
        assert got[p] == (min(members) if p in films else p)


def test_pair_bridge_counts(spark, case):
    graph, (films, n1, _, _), tables = case
    requests = spark.createDataFrame(
        [(i, a, b) for i, (a, b) in enumerate([(1, 2), (2, 1), (5, 5), (3, 99), (7, 11), (12, 40)])],
        "request_id long, source_id long, target_id long",
    )
    got = {r[0]: r[1] for r in separation.pair_bridge_counts(graph, requests).collect()}
    edges = [tuple(r) for r in graph.edges.collect()]
    for rid, (s, t) in enumerate([(1, 2), (2, 1), (5, 5), (3, 99), (7, 11), (12, 40)]):
        bridges = set()
        if s != t:
            numbered = list(enumerate(edges))
            for i1, (p1, m1) in numbered:
                if p1 != s:
                    continue
                for i2, (b, m) in numbered:
                    if m != m1 or b in (s, t):
                        continue
                    for i3, (b2, m2) in numbered:
                        if b2 != b or i3 == i2:
                            continue
                        if any(p4 == t and mm == m2 and i4 != i1 for i4, (p4, mm) in numbered):
                            bridges.add(b)
        assert got[rid] == len(bridges)


@pytest.mark.parametrize("heavy_cast", [0, 5, 15])
def test_bridges_through_long_casts_are_counted_once(spark, heavy_cast):
    tables, people, movies, stars = random_tables(spark, 8)
    films, *_ = brute(people, movies, stars)
    copies = Counter(stars)
    pairs = [(a, b) for a in range(1, 61) for b in range(1, 61)]
    requests = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "request_id long, source_id long, target_id long")
    got = dict(map(tuple, separation.pair_bridge_counts(build_graph(tables, partitions=2), requests, heavy_cast).collect()))

    def links(b, s, t):
        near, far = films[b] & films.get(s, set()), films[b] & films.get(t, set())
        return any(m1 != m2 or copies[b, m1] > 1 for m1 in near for m2 in far)

    for i, (s, t) in enumerate(pairs):
        assert got[i] == (0 if s == t else sum(links(b, s, t) for b in films if b not in (s, t))), (s, t)


def test_edges_are_numbered_in_order_and_read_without_a_join(spark):
    tables, people, movies, stars = random_tables(spark, 9)
    graph = build_graph(tables, partitions=5)
    known = sorted((p, m) for p, m in stars if p <= 60 and m <= 40)
    rows = graph.acted_in.select("edge_no", "person_id", "movie_id").collect()
    assert sorted(map(tuple, rows)) == [(i, p, m) for i, (p, m) in enumerate(known, 1)]
    assert "Join" not in graph.edges._jdf.queryExecution().toString()
