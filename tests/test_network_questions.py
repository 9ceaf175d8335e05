"""Average separation, centres, movie chains, birth estimates and name lookup against plain counts."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

import pytest

from castgraph.operators import separation, tabular
from castgraph.plans.graph import build_graph
from castgraph.sources.tables import MOVIES_SCHEMA, PEOPLE_SCHEMA, STARS_SCHEMA, Tables

from .conftest import rows


def distances(stars, known_people, known_movies):
    """Steps between all linked people, by one plain search from each."""
    cast, films = defaultdict(set), defaultdict(set)
    for p, m in stars:
        if p in known_people and m in known_movies:
            cast[m].add(p)
            films[p].add(m)
    found = {}
    for root in films:
        seen, level, step = {root: 0}, {root}, 0
        while level:
            step += 1
            level = {q for p in level for m in films[p] for q in cast[m]} - seen.keys()
            seen |= dict.fromkeys(level, step)
        found[root] = seen
    return found, cast


def test_names_match_apart_from_case_space_and_unicode_form(spark):
    names = ["José Straße", " josé \tSTRASSE\n", "Jose Strasse", "José Straße, Jr.", "JoséStraße", "Ｊosé Straße", "", " 　", "\x1c"]
    people = spark.createDataFrame([(i, n, None) for i, n in enumerate(names)], "id long, name string, birth int")
    for name in ("José Straße", unicodedata.normalize("NFD", "JOSÉ  strasse ")):
        assert sorted(r[0] for r in rows(tabular.name_lookup_normalized(people, name))) == [0, 1]
    assert sorted(r[0] for r in rows(tabular.name_lookup_normalized(people, " "))) == [6, 7]


def around_a_large_cast(spark, members, partners):
    """Members 1, 2, ... of one cast, each in another movie with as many others as ``partners`` says."""
    credits = [(i, 0) for i in range(1, members + 1)]
    credits += [(i + 1000 * n, i) for i in range(1, members + 1) for n in range(partners(i) + 1)]
    people = sorted({p for p, _ in credits})
    tables = Tables(
        people=spark.createDataFrame([(p, "p", None) for p in people], PEOPLE_SCHEMA),
        movies=spark.createDataFrame([(i, "m", None) for i in range(members + 1)], MOVIES_SCHEMA),
        stars=spark.createDataFrame(credits, STARS_SCHEMA),
    )
    return build_graph(tables), distances(credits, set(people), set(range(members + 1)))[0]
