"""Hand-checked answers on an eleven-person graph.

The graph has namesakes (3 and 4, 6 and 7), a repeated title, a repeated
credit, null years, an uncredited person (9), a movie without cast (7), an
unknown person (99), an unknown movie (98) and keys shared between labels.
"""

from __future__ import annotations

from collections import Counter

import pytest

from castgraph.operators import paths, profiles, separation, tabular
from castgraph.plans.graph import build_graph, load_counts, next_ids, orphan_credits
from castgraph.sources.tables import MOVIES_SCHEMA, PEOPLE_SCHEMA, STARS_SCHEMA, Tables

PEOPLE = [
    (1, "Ada", 1958), (2, "Ben", 1936), (3, "Cy", 1930), (4, "Cy", None), (5, "Dee", 1970),
    (6, "Eli", 1975), (7, "Eli", None), (8, 'Fay "Ace", Jr.', 1980), (9, "Gus", 1990),
    (10, "Émile", 1965), (11, "abe", 2001),
]
MOVIES = [(1, "Alpha", 1990), (2, "Beta", None), (3, "Gamma", 1985), (4, "Delta", 2000),
          (5, "Alpha", 2005), (6, "Solo", 2010), (7, "Empty", 2020)]
STARS = [(1, 1), (5, 1), (5, 1), (6, 1), (1, 2), (5, 2), (2, 3), (3, 3), (5, 3), (6, 3), (3, 4), (4, 4),
         (7, 4), (4, 5), (8, 5), (11, 5), (10, 6), (99, 2), (99, 6), (1, 98), (2, 98), (99, 98)]


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(
        people=spark.createDataFrame(PEOPLE, PEOPLE_SCHEMA),
        movies=spark.createDataFrame(MOVIES, MOVIES_SCHEMA),
        stars=spark.createDataFrame(STARS, STARS_SCHEMA),
    )


@pytest.fixture(scope="module")
def graph(tables):
    return build_graph(tables, partitions=3)


def collect(df):
    return [tuple(r) for r in df.collect()]


def test_edges_numbered_in_person_movie_order(graph):
    edges = sorted(collect(graph.acted_in.select("edge_no", "person_id", "movie_id")))
    assert len(edges) == 17
    assert [e[0] for e in edges] == list(range(1, 18))
    assert edges[0][1:] == (1, 1)
    assert edges[7][1:] == (5, 1) and edges[8][1:] == (5, 1)
    assert edges[16][1:] == (11, 5)


def test_next_ids_counts_and_orphans(tables, graph):
    assert dict(collect(next_ids(graph))) == {"Person": 12, "Movie": 8, "ACTED_IN": 18}
    assert collect(load_counts(tables, graph)) == [(11, 7, 22, 11, 7, 17)]
    orphans = Counter((r[2], r[3]) for r in collect(orphan_credits(tables)))
    assert orphans == Counter({(True, False): 2, (False, True): 2, (True, True): 1})


def test_filmography(graph):
    assert collect(tabular.filmography(graph, 5)) == [("Gamma", 1985), ("Alpha", 1990), ("Alpha", 1990), ("Beta", None)]
    assert collect(tabular.filmography(graph, 9)) == []
    assert collect(tabular.filmography(graph, 99)) == []


def test_costars(graph):
    assert [r[0] for r in collect(tabular.costars_by_name(graph, "Cy"))] == ["Ben", "Dee", "Eli", 'Fay "Ace", Jr.', "abe"]
    assert [r[0] for r in collect(tabular.costars_by_id(graph, 3))] == ["Ben", "Cy", "Dee", "Eli"]


def test_bridges_use_each_edge_once(tables, graph):
    rows = Counter(collect(tabular.bridges(graph, 2, 1)))
    assert rows == Counter({("Dee", "Gamma", "Alpha"): 2, ("Dee", "Gamma", "Beta"): 1, ("Eli", "Gamma", "Alpha"): 1})
    assert len(collect(tabular.bridges(graph, 6, 1, None))) == 7
    assert len(collect(separation.bridge_evidence(tables, 6, 1, None))) == 9
    assert len(collect(tabular.bridges(graph, 2, 3, None))) == 0
    assert len(collect(separation.bridge_evidence(tables, 2, 3, None))) == 2


def test_largest_cast_breaks_ties_by_title(graph):
    assert collect(tabular.largest_cast(graph)) == [("Alpha", 1990, 4)]


def _edge_numbers(df):
    return sorted(tuple(e["edge_no"] for e in r["path"]["edges"]) for r in df.collect())


def test_paths(graph):
    assert _edge_numbers(paths.ego_paths(graph, 1)) == [(1,), (2,)]
    first = paths.first_credit_paths(graph, 3).collect()
    assert _edge_numbers(paths.first_credit_paths(graph, 3)) == [(1,), (2,), (3,)]
    assert sum(1 for r in first if r["path"]["vertices"][0]["id"] == 1) == 2
    assert len(paths.costar_paths_by_name(graph, "Cy").collect()) == 7
    assert _edge_numbers(paths.bridge_paths(graph, 2, 1)) == [(3, 11, 8, 1), (3, 11, 9, 1), (3, 11, 10, 2), (3, 13, 12, 1)]
    for row in paths.bridge_paths(graph, 2, 1).collect():
        assert [v["label"] for v in row["path"]["vertices"]] == ["Person", "Movie", "Person", "Movie", "Person"]
        assert row["path"]["vertices"][0]["id"] == 2
    assert _edge_numbers(paths.largest_cast_paths(graph)) == [(1,), (8,), (9,), (12,)]
    assert len(paths.costar_paths_by_id(graph, 3).collect()) == 5


def test_properties_keep_nulls(graph):
    row = paths.ego_paths(graph, 1).collect()[0]
    assert '"birth":1958' in row["path"]["vertices"][0]["properties"]
    beta = [r for r in paths.ego_paths(graph, 1).collect() if r["path"]["vertices"][1]["id"] == 2][0]
    assert '"year":null' in beta["path"]["vertices"][1]["properties"]


@pytest.mark.parametrize(
    "pair, expected",
    [((2, 1), (True, True)), ((10, 1), (False, True)), ((1, 1), (True, True)), ((9, 9), (False, False)), ((4, 1), (False, False))],
)
def test_raw_degree_checks(tables, pair, expected):
    a, b = pair
    d1 = collect(separation.degree_1(tables.stars, a, b))[0][0]
    d2 = collect(separation.degree_2_or_less(tables.stars, a, b))[0][0]
    assert (d1, d2) == expected
    assert collect(separation.degree_1(tables.stars, b, a))[0][0] == d1


def test_separation_degrees(graph):
    got = dict(collect(separation.separation_degrees(graph, 1, 6)))
    assert got == {1: 0, 5: 1, 6: 1, 2: 2, 3: 2, 4: 3, 7: 3, 8: 4, 11: 4}
    hist = dict(collect(separation.separation_histogram(graph, 1, 6)))
    assert hist == {0: 1, 1: 2, 2: 2, 3: 2, 4: 2, None: 2}


def test_shortest_chain(graph):
    chain = sorted(collect(separation.shortest_chain(graph, 1, 8, 6)))
    assert [r[0] for r in chain] == [0, 1, 2, 3, 4]
    assert chain[0][1] == 1 and chain[0][3] is None and chain[-1][1] == 8
    assert collect(separation.shortest_chain(graph, 1, 10, 6)) == []


def test_profiles(graph, tables):
    counts = {r[0]: (r[1], r[2]) for r in collect(profiles.credit_counts(graph))}
    assert counts[5] == (4, 3) and counts[9] == (0, 0)
    assert sorted(r[0] for r in collect(profiles.uncredited_people(graph))) == [9]
    assert sorted(r[0] for r in collect(profiles.empty_movies(graph))) == [7]
    assert collect(profiles.repeated_credits(tables.stars)) == [(5, 1, 2)]
