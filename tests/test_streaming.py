"""Streaming credit jobs: several micro-batches, restarts, and exactly-once output.

The credits of the odd-rows table set (repeats, unknown ids) are split into files that land in a
folder one after another; every run must agree with the batch answer over
the files landed so far, and a rerun on the same checkpoint must not repeat
output.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from castgraph.plans.graph import credit_edges, orphan_credits
from castgraph.sources.tables import Tables, read_tables
from castgraph.streaming import credits

from .conftest import data_dir

PIECES = 3


@pytest.fixture(scope="module")
def tables(spark):
    return read_tables(spark, data_dir("odd"))


@pytest.fixture(scope="module")
def pieces(tables):
    numbered = tables.stars.withColumn("__piece", F.pmod(F.xxhash64("person_id", "movie_id"), F.lit(PIECES)))
    return [numbered.where(F.col("__piece") == i).drop("__piece") for i in range(PIECES)]


def land(piece, folder, i):
    piece.coalesce(1).write.mode("overwrite").parquet(f"{folder}/landed-{i}")


def run_twice(spark, tables, pieces, tmp_path, run):
    """Run after two files landed, after the third, and once more with nothing new."""
    landing = str(tmp_path / "landing")
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    for i in range(PIECES - 1):
        land(pieces[i], landing, i)
    first = run(landed_stream(spark, landing), tables.people, tables.movies, sink, checkpoint).collect()
    land(pieces[PIECES - 1], landing, PIECES - 1)
    second = run(landed_stream(spark, landing), tables.people, tables.movies, sink, checkpoint).collect()
    third = run(landed_stream(spark, landing), tables.people, tables.movies, sink, checkpoint).collect()
    return first, second, third


def landed_stream(spark, landing):
    return credits.credit_stream(spark, landing, "*.parquet", max_files_per_batch=1, recursive=True)


def batch_tables(tables, pieces, n):
    stars = pieces[0]
    for piece in pieces[1:n]:
        stars = stars.unionByName(piece)
    return Tables(people=tables.people, movies=tables.movies, stars=stars)


def bag(rows):
    return Counter(tuple(r) for r in rows)


def test_edges_exactly_once(spark, tables, pieces, tmp_path):
    first, second, third = run_twice(spark, tables, pieces, tmp_path, credits.run_acted_in_edges)
    assert bag(first) == bag(credit_edges(batch_tables(tables, pieces, PIECES - 1)).collect())
    assert bag(second) == bag(credit_edges(batch_tables(tables, pieces, PIECES)).collect())
    assert bag(third) == bag(second)


def test_orphans_exactly_once(spark, tables, pieces, tmp_path):
    first, second, third = run_twice(spark, tables, pieces, tmp_path, credits.run_orphan_credits)
    assert bag(first) == bag(orphan_credits(batch_tables(tables, pieces, PIECES - 1)).collect())
    assert bag(second) == bag(orphan_credits(batch_tables(tables, pieces, PIECES)).collect())
    assert bag(third) == bag(second)


def test_cast_sizes_stay_current(spark, tables, pieces, tmp_path):
    first, second, third = run_twice(spark, tables, pieces, tmp_path, credits.run_cast_sizes)
    for rows, n in ((first, PIECES - 1), (second, PIECES)):
        edges = credit_edges(batch_tables(tables, pieces, n))
        want = (
            edges.groupBy("movie_id").agg(F.count(F.lit(1)).alias("cast_size"))
            .join(tables.movies.select(F.col("id").alias("movie_id"), "title", "year"), "movie_id")
            .select("movie_id", "title", "year", "cast_size")
        )
        assert bag(rows) == bag(want.collect())
    assert bag(third) == bag(second)


def test_load_counts_running_totals(spark, tables, pieces, tmp_path):
    first, second, third = run_twice(spark, tables, pieces, tmp_path, credits.run_load_counts)
    for rows, n in ((first, PIECES - 1), (second, PIECES)):
        t = batch_tables(tables, pieces, n)
        stars, edges = t.stars.count(), credit_edges(t).count()
        assert [tuple(r) for r in rows] == [(stars, edges, stars - edges)]
    assert [tuple(r) for r in third] == [tuple(r) for r in second]
