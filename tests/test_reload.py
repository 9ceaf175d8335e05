"""Jobs on tables that change, and on tables that are folders of part files."""

from __future__ import annotations

import os

import pytest

from castgraph import jobs
from castgraph.operators import separation
from castgraph.sources.tables import MOVIES_SCHEMA, PEOPLE_SCHEMA, STARS_SCHEMA

from .conftest import rows

PEOPLE = [(1, "a", 1950), (2, "b", None), (3, "c", 1970)]
MOVIES = [(10, "x", 2000), (11, "y", None)]
STARS = [(1, 10), (2, 10), (2, 10), (3, 11), (9, 10), (1, 99)]


def write_tables(spark, folder, people, stars, parts=3):
    spark.createDataFrame(people, PEOPLE_SCHEMA).write.mode("overwrite").parquet(f"{folder}/people.parquet")
    spark.createDataFrame(MOVIES, MOVIES_SCHEMA).write.mode("overwrite").parquet(f"{folder}/movies.parquet")
    spark.createDataFrame(stars, STARS_SCHEMA).repartition(parts).write.mode("overwrite").parquet(f"{folder}/stars.parquet")


def test_graph_follows_reloaded_tables(spark, tmp_path):
    folder = str(tmp_path)
    write_tables(spark, folder, PEOPLE, STARS)
    assert rows(jobs.load_counts(spark, folder)) == [(3, 2, 6, 3, 2, 4)]
    write_tables(spark, folder, [*PEOPLE, (9, "d", None)], STARS[:5])
    assert rows(jobs.load_counts(spark, folder)) == [(4, 2, 5, 4, 2, 5)]
    assert {r[0]: r[1] for r in rows(jobs.next_ids(spark, folder))} == {"Person": 10, "Movie": 12, "ACTED_IN": 6}


def test_rebuilding_replaces_the_stored_graph(spark, tmp_path):
    folder, store = str(tmp_path / "tables"), str(tmp_path / "store")
    found = lambda: {r[0]: r[1:] for r in rows(jobs.rebuild_graph(spark, folder, store))}
    write_tables(spark, folder, PEOPLE, STARS)
    assert found() == found() == {"Person": (3, 4), "Movie": (2, 12), "ACTED_IN": (4, 5)}
    write_tables(spark, folder, PEOPLE[:2], STARS[:2])
    assert found() == {"Person": (2, 3), "Movie": (2, 12), "ACTED_IN": (2, 3)}


@pytest.mark.parametrize("layout", ["file", "folder", "empty"])
def test_streaming_jobs_read_files_and_folders(spark, tmp_path, layout):
    folder, stars = str(tmp_path), [] if layout == "empty" else STARS
    write_tables(spark, folder, PEOPLE, stars)
    if layout == "file":
        spark.createDataFrame(stars, STARS_SCHEMA).coalesce(1).write.parquet(f"{folder}/one")
        part = next(name for name in os.listdir(f"{folder}/one") if name.endswith(".parquet"))
        os.rename(f"{folder}/stars.parquet", f"{folder}/parts")
        os.rename(f"{folder}/one/{part}", f"{folder}/stars.parquet")
    edges = [] if layout == "empty" else [(1, 10), (2, 10), (2, 10), (3, 11)]
    assert sorted(rows(jobs.streaming_acted_in_edges(spark, folder))) == edges
    assert sorted(r[:2] for r in rows(jobs.streaming_orphan_credits(spark, folder))) == ([(1, 99), (9, 10)] if stars else [])
    assert rows(jobs.streaming_load_counts(spark, folder)) == [(len(stars), len(edges), len(stars) - len(edges))]
    sizes = {r[0]: r[3] for r in rows(jobs.streaming_cast_sizes(spark, folder))}
    assert sizes == ({10: 3, 11: 1} if stars else {})


@pytest.mark.parametrize("pair", [(1, 2), (1, 3), (2, 9), (1, 9)])
def test_degree_1_matches_plain_sets(spark, tmp_path, pair):
    write_tables(spark, str(tmp_path), PEOPLE, STARS)
    movies = [{m for p, m in STARS if p == person} for person in pair]
    found = separation.degree_1(jobs.session_tables(spark, str(tmp_path)).stars, *pair)
    assert rows(found)[0][-1] == bool(movies[0] & movies[1])
