"""Deliveries merged into a store, against plain dictionaries; all records are made up for the tests."""

from __future__ import annotations

import pytest

from castgraph.plans import merge
from castgraph.sources.tables import MOVIES_SCHEMA, PEOPLE_SCHEMA, STARS_SCHEMA, Tables

PEOPLE = [(1, "a", 1950), (2, "b", None), (3, "c", 1970)]
MOVIES = [(10, "x", 2000), (11, "y", None)]
STARS = [(1, 10), (2, 10), (2, 10), (3, 11), (9, 10), (9, 10), (1, 99), (8, 98)]

FIRST = {
    "people.csv": ["id,name,birth", "1,a,1950", "2,b,1960", '3,"C, Jr.",', "9,new,", "5,x", "6,twice,", "6,twice,", ",none,"],
    "movies.csv": ["id,title,year", "10,x,2000", "12,z,2001", "99,late,1999", "abc,q,"],
    "stars.csv": ["person_id,movie_id", "1,10", "3,12", "3,12", "77,10", "1,", "2,11"],
}


def delivery(spark, files):
    rows = [(i, file, record) for i, (file, record) in enumerate((f, r) for f, records in files.items() for r in records)]
    return spark.createDataFrame(rows, "record_no long, file string, record string")


@pytest.fixture
def store(spark, tmp_path):
    tables = Tables(
        people=spark.createDataFrame(PEOPLE, PEOPLE_SCHEMA),
        movies=spark.createDataFrame(MOVIES, MOVIES_SCHEMA),
        stars=spark.createDataFrame(STARS, STARS_SCHEMA),
    )
    merge.create_store(tables, str(tmp_path / "store"))
    return str(tmp_path / "store")


def content(spark, store):
    held = merge.open_store(spark, store)
    tables = {name: sorted(map(tuple, df.collect()), key=str) for name, df in held.tables.as_dict().items()}
    edges = sorted(map(tuple, held.graph.acted_in.select("edge_no", "person_id", "movie_id").collect()))
    vertices = [sorted(r.id for r in df.collect()) for df in (held.graph.person, held.graph.movie)]
    return tables, edges, vertices, {r.label: r.next_id for r in held.next_ids.collect()}


def test_merge_updates_inserts_and_keeps_edge_numbers(spark, store):
    before = content(spark, store)[1]
    assert before == [(1, 1, 10), (2, 2, 10), (3, 2, 10), (4, 3, 11)]
    summary = sorted(map(tuple, merge.merge_delivery(delivery(spark, FIRST), store).collect()))
    assert summary == [("movies.csv", 4, 1, 2, 0, 4, 4), ("people.csv", 8, 4, 1, 2, 4, 4), ("stars.csv", 6, 1, 3, 0, 11, 9)]
    tables, edges, vertices, next_ids = content(spark, store)
    assert tables["people"] == [(1, "a", 1950), (2, "b", 1960), (3, "C, Jr.", None), (9, "new", None)]
    assert tables["movies"] == [(10, "x", 2000), (11, "y", None), (12, "z", 2001), (99, "late", 1999)]
    assert tables["stars"] == sorted([*STARS, (3, 12), (77, 10), (2, 11)], key=str)
    # Older credits whose person 9 or movie 99 has arrived become edges too, repeats included.
    assert edges[:4] == before
    assert edges[4:] == [(5, 1, 99), (6, 2, 11), (7, 3, 12), (8, 9, 10), (9, 9, 10)]
    assert vertices == [[1, 2, 3, 9], [10, 11, 12, 99]]
    assert next_ids == {"Person": 10, "Movie": 100, "ACTED_IN": 10}


def test_bad_records_are_set_aside_with_their_rule(spark, store):
    merge.merge_delivery(delivery(spark, FIRST), store)
    found = sorted((r.record, r.rule) for r in merge.open_store(spark, store).quarantine.collect())
    assert found == [
        (",none,", "null_required"), ("1,", "null_required"), ("5,x", "field_count"),
        ("6,twice,", "duplicate_key"), ("6,twice,", "duplicate_key"), ("abc,q,", "not_integer"),
    ]


def test_merging_again_changes_nothing(spark, store):
    merge.merge_delivery(delivery(spark, FIRST), store)
    once = content(spark, store)
    again = merge.merge_delivery(delivery(spark, FIRST), store).collect()
    assert [(r.inserted, r.updated) for r in again] == [(0, 0)] * 3
    assert content(spark, store) == once


@pytest.mark.parametrize("stop_at", ["people", "Person", "next_ids"])
def test_restart_after_a_stop_ends_in_the_same_store(spark, store, tmp_path, monkeypatch, stop_at):
    before = content(spark, store)
    add = merge._add_version

    def stopped(spark, store, version, datasets):
        written = dict(list(datasets.items())[: list(datasets).index(stop_at)])
        for name, data in written.items():
            data.write.parquet(f"{store}/{version}-unfinished/{name}")
        raise RuntimeError("stopped")

    monkeypatch.setattr(merge, "_add_version", stopped)
    with pytest.raises(RuntimeError):
        merge.merge_delivery(delivery(spark, FIRST), store)
    assert content(spark, store) == before
    monkeypatch.setattr(merge, "_add_version", add)
    merge.merge_delivery(delivery(spark, FIRST), store)
    after = content(spark, store)
    assert len(after[0]["stars"]) == 11 and after[1][:4] == before[1]


def test_empty_delivery(spark, store):
    before = content(spark, store)
    assert [r[1:5] for r in merge.merge_delivery(delivery(spark, {}), store).collect()] == [(0, 0, 0, 0)] * 3
    assert content(spark, store) == before
