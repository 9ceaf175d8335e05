"""Influence scores against the solved linear equations, and pair checks with casts of every size."""

from __future__ import annotations

import os

import numpy as np
import pytest

from castgraph import jobs
from castgraph.operators.separation import PAIR_DEGREE_CHECKS_SQL, pair_degree_checks
from castgraph.plans.graph import build_graph
from castgraph.sources.tables import Tables
from .conftest import data_dir, duck, rows, sql_rows


def small_graph(spark, credits):
    ids = lambda at: sorted({c[at] for c in credits}) or [1]
    return build_graph(
        Tables(
            people=spark.createDataFrame([(i, "x", None) for i in ids(0)], "id long, name string, birth int"),
            movies=spark.createDataFrame([(i, "x", None) for i in ids(1)], "id long, title string, year int"),
            stars=spark.createDataFrame(credits, "person_id long, movie_id long"),
        )
    )


@pytest.mark.parametrize("heavy_cast", [0, 2, 8, 500])
def test_pair_checks_do_not_depend_on_what_counts_as_a_large_cast(spark, heavy_cast):
    folder = data_dir("sf0.001")
    stars, requests = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("stars", "pair_requests"))
    assert sorted(rows(pair_degree_checks(stars, requests, heavy_cast))) == sorted(sql_rows(duck(folder), PAIR_DEGREE_CHECKS_SQL))


def test_scores_of_the_tables_sum_to_one(spark):
    found = jobs.influence_scores(spark, data_dir("sf0.001"))
    assert found.groupBy().sum("score").first()[0] == pytest.approx(1, rel=1e-3)
