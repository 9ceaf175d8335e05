"""The person-movie property graph, built from the three tables.

A graph has three labels, each one DataFrame (and one Parquet dataset when
saved):

* ``person``   -- gid, id, name, birth: one vertex per people row;
* ``movie``    -- gid, id, title, year: one vertex per movies row;
* ``acted_in`` -- edge_no, gid, start_id, end_id, person_id, movie_id: one
  edge per credit whose person and movie both exist, repeats kept as parallel
  edges, numbered 1..N in (person_id, movie_id) order.

Edges carry the raw keys next to the graph ids so that a filter on a person's
or movie's id reaches the edge scan as a pushed-down Parquet filter.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.functions.graph_values import graph_id, next_id, properties_json
from castgraph.session import shuffle_partitions, stored
from castgraph.sources.tables import Tables

LABELS = ("Person", "Movie", "ACTED_IN")


@dataclass(frozen=True)
class Graph:
    """Vertices and edges of the collaboration graph."""

    person: DataFrame
    movie: DataFrame
    acted_in: DataFrame

    @property
    def edges(self) -> DataFrame:
        """The edge multiset as (person_id, movie_id), parallel edges kept."""
        return self.acted_in.select("person_id", "movie_id")


def person_vertices(people: DataFrame) -> DataFrame:
    """One Person vertex per people row; a narrow projection, no shuffle."""
    return people.select(graph_id("Person", F.col("id")).alias("gid"), "id", "name", "birth")


def movie_vertices(movies: DataFrame) -> DataFrame:
    """One Movie vertex per movies row; a narrow projection, no shuffle."""
    return movies.select(graph_id("Movie", F.col("id")).alias("gid"), "id", "title", "year")


def with_properties(vertices: DataFrame, label: str) -> DataFrame:
    """Add the JSON property map of a vertex as ``properties``."""
    cols = ["id", "name", "birth"] if label == "Person" else ["id", "title", "year"]
    return vertices.withColumn("properties", properties_json(*cols))


def credit_edges(tables: Tables) -> DataFrame:
    """Credits whose person and movie both exist, repeats kept.

    Two semi-joins on the unique keys; a credit naming an unknown person or
    movie makes no edge.  The hot movie key is split by adaptive skew handling.
    """
    people_ids = tables.people.select(F.col("id").alias("person_id"))
    movie_ids = tables.movies.select(F.col("id").alias("movie_id"))
    return (
        tables.stars.join(people_ids, "person_id", "left_semi")
        .join(movie_ids, "movie_id", "left_semi")
        .select("person_id", "movie_id")
    )


def number_rows(df: DataFrame, order_cols: list[str], name: str = "row_no",
                partitions: int | None = None) -> DataFrame:
    """Number all rows 1..N in ``order_cols`` order, densely, in parallel.

    A single unpartitioned window would send every row to one task.  Instead
    the rows are range-partitioned on the full sort key (sampled boundaries,
    so one hot key value is still spread across partitions when the later
    columns differ), sorted within partitions and stored with their partition
    and their place in it.  One small aggregate counts rows per partition;
    the running sum of those counts is the offset of each partition, and a
    row's number is its partition's offset plus its place.  The offsets are a
    constant of the returned plan, so reading the rows needs no join.
    Rows that tie on every key are alike and may take either number.
    """
    n = partitions or shuffle_partitions(df.sparkSession)
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    part, position = F.spark_partition_id(), F.monotonically_increasing_id()
    placed = stored(
        ranged.select("*", part.alias("__part"), (position - F.shiftleft(part.cast("long"), 33)).alias("__place")), name
    )
    sizes = {row["__part"]: row["count"] for row in placed.groupBy("__part").count().collect()}
    offsets = [0, *itertools.accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0)))]
    offset = F.split(F.lit(",".join(map(str, offsets))), ",").cast("array<long>")[F.col("__part")]
    return placed.select(*df.columns, (offset + F.col("__place") + F.lit(1)).cast("long").alias(name))


def acted_in_edges(tables: Tables, partitions: int | None = None, first_no: int = 1) -> DataFrame:
    """ACTED_IN edges numbered from ``first_no``: edge_no, gid, start_id, end_id, person_id, movie_id.

    Unless given, the numbering uses at least as many range partitions as the
    credits scan has splits (sized by ``spark.sql.files.maxPartitionBytes``
    from the files, with no job run), so each sorted partition stays about one
    input split large however big the table grows.
    """
    if partitions is None:
        spark = tables.stars.sparkSession
        partitions = max(shuffle_partitions(spark), tables.stars.rdd.getNumPartitions())
    numbered = number_rows(credit_edges(tables), ["person_id", "movie_id"], "edge_no", partitions)
    numbered = numbered.withColumn("edge_no", F.col("edge_no") + (first_no - 1))
    return numbered.select(
        "edge_no",
        graph_id("ACTED_IN", F.col("edge_no")).alias("gid"),
        graph_id("Person", F.col("person_id")).alias("start_id"),
        graph_id("Movie", F.col("movie_id")).alias("end_id"),
        "person_id",
        "movie_id",
    )


def build_graph(tables: Tables, partitions: int | None = None) -> Graph:
    """Build all three labels from the tables."""
    return Graph(
        person=person_vertices(tables.people),
        movie=movie_vertices(tables.movies),
        acted_in=acted_in_edges(tables, partitions),
    )


def next_ids(graph: Graph) -> DataFrame:
    """Next free id per label: max key + 1 for vertices, edges + 1 for edges."""
    person = graph.person.agg(next_id(F.max("id")).alias("next_id")).select(F.lit("Person").alias("label"), "next_id")
    movie = graph.movie.agg(next_id(F.max("id")).alias("next_id")).select(F.lit("Movie").alias("label"), "next_id")
    edge = graph.acted_in.agg(next_id(F.count(F.lit(1))).alias("next_id")).select(
        F.lit("ACTED_IN").alias("label"), "next_id"
    )
    return person.unionByName(movie).unionByName(edge)


def load_counts(tables: Tables, graph: Graph) -> DataFrame:
    """Table and graph counts in one row, for reconciliation after a load."""
    spark = tables.people.sparkSession
    counts = [
        ("people_rows", tables.people),
        ("movie_rows", tables.movies),
        ("star_rows", tables.stars),
        ("person_vertices", graph.person),
        ("movie_vertices", graph.movie),
        ("acted_in_edges", graph.acted_in),
    ]
    return spark.range(1).select(
        *[df.select(F.count(F.lit(1))).scalar().cast("long").alias(name) for name, df in counts]
    )


def orphan_credits(tables: Tables) -> DataFrame:
    """Credits the graph build drops, with which end is unknown."""
    people_ids = tables.people.select(F.col("id").alias("person_id"), F.lit(True).alias("__p"))
    movie_ids = tables.movies.select(F.col("id").alias("movie_id"), F.lit(True).alias("__m"))
    joined = tables.stars.join(people_ids, "person_id", "left").join(movie_ids, "movie_id", "left")
    return joined.where(F.col("__p").isNull() | F.col("__m").isNull()).select(
        "person_id",
        "movie_id",
        F.col("__p").isNull().alias("missing_person"),
        F.col("__m").isNull().alias("missing_movie"),
    )


def save_graph(graph: Graph, path: str) -> None:
    """Replace the stored graph: one overwritten Parquet dataset per label."""
    base = path.rstrip("/")
    graph.person.write.mode("overwrite").parquet(f"{base}/Person")
    graph.movie.write.mode("overwrite").parquet(f"{base}/Movie")
    graph.acted_in.write.mode("overwrite").parquet(f"{base}/ACTED_IN")


def load_graph(spark: SparkSession, path: str) -> Graph:
    """Read a graph written by ``save_graph``."""
    base = path.rstrip("/")
    return Graph(
        person=spark.read.parquet(f"{base}/Person"),
        movie=spark.read.parquet(f"{base}/Movie"),
        acted_in=spark.read.parquet(f"{base}/ACTED_IN"),
    )


def rebuild_graph(tables: Tables, path: str, partitions: int | None = None) -> DataFrame:
    """Rebuild the stored graph from the tables and record next free ids.

    Every label is overwritten, so a rerun, or a rerun after a stop part way
    through, ends with the same graph rather than an accumulated one.  Returns
    (label, elements, next_id) read back from the store.
    """
    spark = tables.people.sparkSession
    save_graph(build_graph(tables, partitions), path)
    stored = load_graph(spark, path)
    ids = next_ids(stored)
    ids.write.mode("overwrite").parquet(f"{path.rstrip('/')}/next_ids")
    elements = (
        stored.person.agg(F.count(F.lit(1)).alias("elements")).select(F.lit("Person").alias("label"), "elements")
        .unionByName(stored.movie.agg(F.count(F.lit(1)).alias("elements")).select(F.lit("Movie").alias("label"), "elements"))
        .unionByName(
            stored.acted_in.agg(F.count(F.lit(1)).alias("elements")).select(F.lit("ACTED_IN").alias("label"), "elements")
        )
    )
    recorded = spark.read.parquet(f"{path.rstrip('/')}/next_ids")
    return elements.join(recorded, "label").select("label", F.col("elements").cast("long"), "next_id")
