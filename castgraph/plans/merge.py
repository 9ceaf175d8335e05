"""A store of tables and graph that grows by deliveries instead of being replaced.

Every merge writes new folders and then appends one file to the store's list of
versions.  A merge that stops before that leaves the store as it was, and the
folders of earlier versions stay readable while a new one is made.  People and
movies can change, so each version holds them whole; credits, edges and
quarantined records are only added to, so a version holds the new ones and
reading takes all of them.  Run one merge at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.plans.graph import Graph, acted_in_edges, build_graph, movie_vertices, next_ids, person_vertices
from castgraph.session import checkpoint_dir
from castgraph.sources import records as rec
from castgraph.sources.tables import SCHEMAS, Tables, conform

#: Datasets to which a version only adds.
GROWING = ("stars", "ACTED_IN", "quarantine")


@dataclass(frozen=True)
class Store:
    """The newest complete version: tables, graph, next free ids and all quarantined records."""

    version: int
    tables: Tables
    graph: Graph
    next_ids: DataFrame
    quarantine: DataFrame


def open_store(spark: SparkSession, store: str) -> Store:
    """Read the newest complete version of ``store``."""
    pieces = spark.read.parquet(f"{store}/versions").orderBy("version").collect()  # a few rows for each merge
    paths: dict[str, list[str]] = {}
    for piece in pieces:
        paths[piece.name] = [*(paths.get(piece.name, []) if piece.name in GROWING else []), f"{store}/{piece.folder}/{piece.name}"]
    data = {name: spark.read.parquet(*found) for name, found in paths.items()}
    tables = Tables(**{name: conform(data[name], schema) for name, schema in SCHEMAS.items()})
    return Store(pieces[-1].version, tables, Graph(data["Person"], data["Movie"], data["ACTED_IN"]), data["next_ids"], data["quarantine"])


def _add_version(spark: SparkSession, store: str, version: int, datasets: dict[str, DataFrame]) -> None:
    folder = f"{version}-{uuid.uuid4().hex[:12]}"
    for name, data in datasets.items():
        data.write.parquet(f"{store}/{folder}/{name}")
    rows = [(version, name, folder) for name in datasets]
    spark.createDataFrame(rows, "version int, name string, folder string").coalesce(1).write.mode("append").parquet(f"{store}/versions")


def create_store(tables: Tables, store: str, graph: Graph | None = None) -> None:
    """Make a new store of ``tables`` and their graph, which is built unless given."""
    spark = tables.people.sparkSession
    graph = graph or build_graph(tables)
    labels = {"Person": graph.person, "Movie": graph.movie, "ACTED_IN": graph.acted_in}
    nothing = spark.createDataFrame([], "record_no long, file string, record string, rule string")
    _add_version(spark, store, 0, tables.as_dict() | labels | {"next_ids": next_ids(graph), "quarantine": nothing})


def _replaced(table: DataFrame, delivered: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """``table`` with the delivered rows in place of those of equal id, the new ids, and how many rows changed."""
    values = [name for name in table.columns if name != "id"]
    same = F.lit(True)
    for name in values:
        same = same & F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
    changed = table.alias("old").join(delivered.alias("new"), "id").where(~same).count()
    arrived = delivered.join(table, "id", "left_anti").select("id").checkpoint()
    return table.join(delivered, "id", "left_anti").unionByName(delivered), arrived, changed


def merge_delivery(records: DataFrame, store: str) -> DataFrame:
    """Add the accepted records of a delivery to ``store`` and set the others aside.

    A person or movie whose id is known takes the delivered values, a new id
    adds a row, and a credit is added once if the store lacks it.  Edges keep
    their numbers.  New ones, also those of older credits whose person or movie
    has only now arrived, continue from the next free number.  Merging the same
    delivery again changes nothing.

    Returns for each file: records, rejected, inserted, updated, table_rows and
    elements, the number of its graph label's vertices or edges.
    """
    spark = records.sparkSession
    checkpoint_dir(spark)
    held = open_store(spark, store)
    judged = {file: rec.judged_file(records, file).checkpoint() for file in rec.LAYOUTS}
    accepted = {
        file: conform(rows.where("rule is null"), SCHEMAS[rec.TABLE_OF_FILE[file]]).checkpoint() for file, rows in judged.items()
    }

    people, new_people, changed_people = _replaced(held.tables.people, accepted["people.csv"])
    movies, new_movies, changed_movies = _replaced(held.tables.movies, accepted["movies.csv"])
    pair = ["person_id", "movie_id"]
    credits = accepted["stars.csv"].distinct().join(held.tables.stars, pair, "left_anti").checkpoint()

    by_person, by_movie = new_people.withColumnRenamed("id", "person_id"), new_movies.withColumnRenamed("id", "movie_id")
    stars = held.tables.stars
    waiting = stars.join(by_person, "person_id", "left_semi").unionByName(
        stars.join(by_movie, "movie_id", "left_semi").join(by_person, "person_id", "left_anti")
    )
    linkable = Tables(people, movies, conform(waiting.unionByName(credits), SCHEMAS["stars"]))
    first_no = held.next_ids.where("label = 'ACTED_IN'").first().next_id
    edges = acted_in_edges(linkable, first_no=first_no).checkpoint()

    rejected = judged["people.csv"].select("record_no", "file", "rule")
    for file in ("movies.csv", "stars.csv"):
        rejected = rejected.union(judged[file].select("record_no", "file", "rule"))
    quarantine = records.join(rejected.where("rule is not null"), ["record_no", "file"]).select("record_no", "file", "record", "rule")
    graph = Graph(person_vertices(people), movie_vertices(movies), held.graph.acted_in.unionByName(edges))
    changes = {"people": people, "movies": movies, "stars": credits, "Person": graph.person, "Movie": graph.movie, "ACTED_IN": edges}
    _add_version(spark, store, held.version + 1, changes | {"next_ids": next_ids(graph), "quarantine": quarantine})

    merged = open_store(spark, store)
    updated = {"people.csv": changed_people, "movies.csv": changed_movies, "stars.csv": 0}
    inserted = {"people.csv": new_people, "movies.csv": new_movies, "stars.csv": credits}
    labels = {"people.csv": merged.graph.person, "movies.csv": merged.graph.movie, "stars.csv": merged.graph.acted_in}
    rows = []
    for file, table in rec.TABLE_OF_FILE.items():
        total, bad = judged[file].agg(F.count("*"), F.count("rule")).first()
        rows.append((file, total, bad, inserted[file].count(), updated[file], merged.tables.as_dict()[table].count(), labels[file].count()))
    return spark.createDataFrame(rows, "file string, records long, rejected long, inserted long, updated long, table_rows long, elements long")
