"""Connected parts of the collaboration graph.

People and movies are vertices and edges link them, direction ignored.  A part
is labelled with the smallest person id in it.  Each movie links its cast to
the cast's smallest id, so a huge cast makes one link per member and never a
pair.  The links are then contracted: every round hangs the neighbours of each
person under the smallest of them, which also halves long chains.  Rounds go
on until no link moves, and each is kept in the shared checkpoint folder, so a
lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.plans.graph import Graph
from castgraph.session import checkpoint_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id that links lead to.

    The rounds needed grow with the logarithm of the longest chain.  Links of
    an id to itself are left out.
    """
    checkpoint_dir(links.sparkSession)
    a, b = F.col("a"), F.col("b")
    edges = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        above = both.join(lowest, "a").where(b > a).select(b.alias("a"), F.col("low").alias("b")).distinct()
        lowest = above.groupBy("a").agg(F.min("b").alias("low"))
        below = above.join(lowest, "a").select(F.when(b == F.col("low"), a).otherwise(b).alias("a"), F.col("low").alias("b"))
        edges = below.where(a != b).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    return edges.groupBy(a.alias("id")).agg(F.min("b").alias("component")).union(edges.select("b", "b").distinct())


def credited_components(graph: Graph) -> DataFrame:
    """(person_id, component) for every person with an edge."""
    smallest = graph.edges.groupBy("movie_id").agg(F.min("person_id").alias("b"))
    links = graph.edges.join(smallest, "movie_id").select(F.col("person_id").alias("a"), "b")
    found = smallest_reachable(links).withColumnRenamed("id", "person_id")
    return graph.edges.select("person_id").distinct().join(found, "person_id", "left").select(
        "person_id", F.coalesce("component", "person_id").alias("component")
    )


def connected_components(graph: Graph) -> DataFrame:
    """(person_id, component) for every people row; the uncredited are alone."""
    comps = credited_components(graph)
    return graph.person.select(F.col("id").alias("person_id")).join(comps, "person_id", "left").select(
        "person_id", F.coalesce("component", "person_id").alias("component")
    )


def component_sizes(graph: Graph, components: DataFrame | None = None) -> DataFrame:
    """(component, people, movies) for every part holding a person."""
    comps = components if components is not None else connected_components(graph)
    people = comps.groupBy("component").agg(F.count(F.lit(1)).alias("people"))
    movie_part = (
        graph.edges.select("person_id", "movie_id").distinct()
        .join(comps, "person_id")
        .select("movie_id", "component")
        .distinct()
    )
    movies = movie_part.groupBy("component").agg(F.count(F.lit(1)).alias("movies"))
    return people.join(movies, "component", "left").select(
        "component", F.col("people").cast("long"), F.coalesce("movies", F.lit(0)).cast("long").alias("movies")
    )
