"""Scripted query sets: several graph queries run as one job.

Each set runs its queries with fixed example parameters and returns one
combined table, (query, result): one row per result row, with the row
encoded as JSON text so that differently shaped results share a column.
The queries stay lazy until the combined table is read, so
Spark plans and runs them together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.operators import paths, separation, tabular
from castgraph.plans.graph import Graph
from castgraph.sources.tables import Tables


def combine(results: dict[str, DataFrame]) -> DataFrame:
    """Stack named results into (query, result) with each row as JSON text."""
    parts = [
        df.select(F.lit(name).alias("query"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("result"))
        for name, df in results.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def tabular_query_set(graph: Graph, person_id: int = 102, name: str = "Kestrel Ondavy",
                      source_id: int = 602, target_id: int = 102, costar_person: int = 142) -> DataFrame:
    """The five table-returning graph queries as one job."""
    return combine(
        {
            "filmography": tabular.filmography(graph, person_id, 50),
            "costars_by_name": tabular.costars_by_name(graph, name, 100),
            "bridges": tabular.bridges(graph, source_id, target_id, 10),
            "largest_cast": tabular.largest_cast(graph),
            "costars_by_id": tabular.costars_by_id(graph, costar_person),
        }
    )


def path_query_set(graph: Graph, person_id: int = 102, name: str = "Kestrel Ondavy",
                   source_id: int = 602, target_id: int = 102, costar_person: int = 142) -> DataFrame:
    """The six path-returning graph queries as one job for renderers."""
    return combine(
        {
            "ego_paths": paths.ego_paths(graph, person_id, 50),
            "first_credit_paths": paths.first_credit_paths(graph, 50),
            "costar_paths_by_name": paths.costar_paths_by_name(graph, name, 100),
            "bridge_paths": paths.bridge_paths(graph, source_id, target_id, 10),
            "largest_cast_paths": paths.largest_cast_paths(graph, 200),
            "costar_paths_by_id": paths.costar_paths_by_id(graph, costar_person, 100),
        }
    )


def degree_check_set(tables: Tables, graph: Graph, person_id: int = 102, name: str = "Kestrel Ondavy",
                     source_id: int = 602, target_id: int = 102) -> DataFrame:
    """The scripted degree session for one pair: filmography, co-stars, checks, one bridge."""
    return combine(
        {
            "filmography": tabular.filmography(graph, person_id, 50),
            "costars_by_name": tabular.costars_by_name(graph, name, 100),
            "degree_1": separation.degree_1(tables.stars, source_id, target_id),
            "degree_2_or_less": separation.degree_2_or_less(tables.stars, source_id, target_id),
            "bridge_evidence": separation.bridge_evidence(tables, source_id, target_id, 1),
        }
    )


def query_suite(tables: Tables, graph: Graph) -> DataFrame:
    """Every table and path query set in one job, as run after a load."""
    return (
        tabular_query_set(graph)
        .withColumn("query_set", F.lit("tabular"))
        .unionByName(path_query_set(graph).withColumn("query_set", F.lit("paths")))
        .unionByName(degree_check_set(tables, graph).withColumn("query_set", F.lit("degrees")))
        .select("query_set", "query", "result")
    )
