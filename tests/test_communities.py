"""Communities against networks whose best split is known."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from castgraph.operators.communities import collaboration_communities
from castgraph.plans.graph import build_graph
from castgraph.sources.tables import MOVIES_SCHEMA, PEOPLE_SCHEMA, STARS_SCHEMA, Tables


def split(spark, credits):
    """Each vertex's community; persons and movies may have equal ids."""
    graph = build_graph(
        Tables(
            people=spark.createDataFrame([(p, "x", None) for p in sorted({c[0] for c in credits} | {9999})], PEOPLE_SCHEMA),
            movies=spark.createDataFrame([(m, "x", None) for m in sorted({c[1] for c in credits} | {9999})], MOVIES_SCHEMA),
            stars=spark.createDataFrame([*credits, (10001, 1)], STARS_SCHEMA),
        )
    )
    found = collaboration_communities(graph).collect()
    assert len(found) == len({(r.label, r.id) for r in found})
    return {(r.label, r.id): r.community for r in found}


def quality(credits, community):
    ends = Counter(community["Person", p] for p, _ in credits) + Counter(community["Movie", m] for _, m in credits)
    inside = sum(community["Person", p] == community["Movie", m] for p, m in credits)
    return inside / len(credits) - sum((n / 2 / len(credits)) ** 2 for n in ends.values())


@pytest.mark.parametrize("seed", range(2))
def test_planted_groups_are_found(spark, seed):
    rng = random.Random(seed)
    credits, planted = [], {}
    for group in range(12):
        people, movies = range(20 * group, 20 * group + 12), range(20 * group, 20 * group + 8)
        planted |= {("Person", p): group for p in people} | {("Movie", m): group for m in movies}
        credits += [(p, m) for p in people for m in movies if rng.random() < 0.5] + [(p, movies[0]) for p in people]
    credits += [(20 * rng.randrange(12) + 1, 20 * rng.randrange(12) + 2) for _ in range(40)]
    found = split(spark, credits)
    assert set(found) == set(planted)
    assert quality(credits, found) > 0.95 * quality(credits, planted)


def test_unlinked_groups_never_share_a_community(spark):
    chains = [[(100 * g + i, 100 * g + i + d) for i in range(g + 1) for d in (0, 1)] for g in range(6)]
    found = split(spark, [credit for chain in chains for credit in chain])
    for community in set(found.values()):
        assert len({i // 100 for (_, i), c in found.items() if c == community}) == 1


def test_one_movie_is_one_community_and_no_edges_give_none(spark):
    assert len(set(split(spark, [(p, 5) for p in range(30)] + [(1, 5)]).values())) == 1
    assert split(spark, []) == {}
