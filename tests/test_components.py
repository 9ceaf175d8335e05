"""Connected parts against union-find on graphs with long chains.

A chain of people linked movie by movie, with the smallest id at the far end,
makes the smallest label travel the whole chain, so many rounds run and most
people are lowered more than once.  The graph also has parallel credits, a
big shared movie, people without credits, movies without cast and credits
naming unknown ids.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from castgraph.operators import components
from castgraph.plans.graph import build_graph
from castgraph.sources.tables import MOVIES_SCHEMA, PEOPLE_SCHEMA, STARS_SCHEMA, Tables


def chain_tables(seed: int):
    rng = random.Random(seed)
    people = [(i, f"p{i}", None) for i in range(1, 81)]
    movies = [(m, f"m{m}", 2000) for m in range(1, 81)]
    stars = []
    # Chain one: 40 down to 1, so label 1 starts at the far end.
    chain = list(range(40, 0, -1))
    for i, (a, b) in enumerate(zip(chain, chain[1:]), 1):
        stars += [(a, i), (b, i)]
    # Chain two: shuffled ids 41..70 linked through movies 41..69.
    second = rng.sample(range(41, 71), 30)
    for i, (a, b) in enumerate(zip(second, second[1:]), 41):
        stars += [(a, i), (b, i)]
    # A big movie joining the middle of chain two with people 71..75.
    stars += [(p, 70) for p in [second[15], 71, 72, 73, 74, 75]]
    stars += rng.sample(stars, 8)  # parallel credits
    stars += [(99, 1), (3, 98)]  # unknown person, unknown movie
    # People 76..80 have no credits; movies 40 and 71..80 have no cast.
    return people, movies, stars


def union_find(people, movies, stars):
    pids = {p[0] for p in people}
    mids = {m[0] for m in movies}
    edges = [(p, m) for p, m in stars if p in pids and m in mids]
    parent = {p: p for p in pids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    cast = defaultdict(list)
    for p, m in edges:
        cast[m].append(p)
    for members in cast.values():
        for q in members[1:]:
            ra, rb = find(members[0]), find(q)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    label = {p: find(p) for p in pids}
    sizes = defaultdict(lambda: [0, set()])
    for p in pids:
        sizes[label[p]][0] += 1
    for p, m in edges:
        sizes[label[p]][1].add(m)
    return label, {c: (n, len(ms)) for c, (n, ms) in sizes.items()}


@pytest.fixture(scope="module", params=[3, 4])
def chain_case(request, spark):
    people, movies, stars = chain_tables(request.param)
    tables = Tables(
        people=spark.createDataFrame(people, PEOPLE_SCHEMA),
        movies=spark.createDataFrame(movies, MOVIES_SCHEMA),
        stars=spark.createDataFrame(stars, STARS_SCHEMA),
    )
    return build_graph(tables, partitions=4), union_find(people, movies, stars)


def test_chain_labels_match_union_find(chain_case):
    graph, (label, _) = chain_case
    got = {r[0]: r[1] for r in components.connected_components(graph).collect()}
    assert got == label
    assert got[40] == 1
    assert {got[p] for p in range(41, 76)} == {41}


def test_chain_sizes_match_union_find(chain_case):
    graph, (_, sizes) = chain_case
    got = {r[0]: (r[1], r[2]) for r in components.component_sizes(graph).collect()}
    assert got == sizes
    assert got[1] == (40, 39)
    assert got[41] == (35, 30)
    assert got[76] == (1, 0)


@pytest.mark.parametrize("length", [800, 5000])
def test_long_shuffled_chain_is_one_part(spark, length):
    ids = random.Random(length).sample(range(1, 10 * length), length)
    links = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    found = components.smallest_reachable(links).collect()
    assert len(found) == length
    assert {row.component for row in found} == {min(ids)}
