"""Communities of people and movies that mostly belong together.

A split of the network is good when many edges lie inside its communities and
few would by chance; modularity measures this.  Vertices move to the community
of a neighbour where they add most to it, many at a time.  Each community then
becomes one vertex, and the moves start again between these, until merging no
longer helps.  At the end, single people and movies move once more.

Someone whose credits are all for one movie always belongs with it, so these
people join at once and only the connected middle of the network is searched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.plans.graph import Graph
from castgraph.session import stored

#: Rounds of moves before communities are merged.
ROUNDS = 4
#: Least gain in modularity for which merging goes on.
LEAST_GAIN = 1e-4


def _moved(links: DataFrame, members: DataFrame, edges: int, turn: int) -> DataFrame:
    """``members`` (id, degree, community) after one round of moves along ``links`` (a, b, weight).

    Half of the vertices may move in a round, so that neighbours don't swap places forever.
    """
    ends = links.where("a <> b").select("a", "b", "weight").union(links.where("a <> b").select("b", "a", "weight"))
    to = members.select(F.col("id").alias("b"), "community")
    near = ends.join(to, "b").select(F.col("a").alias("id"), "community", "weight")
    near = near.union(members.select("id", "community", F.lit(0).cast("long"))).groupBy("id", "community").agg(F.sum("weight").alias("weight"))
    sizes = members.groupBy("community").agg(F.sum("degree").alias("size"))
    own = members.select("id", "degree", F.col("community").alias("own"))
    choices = near.join(own, "id").join(sizes, "community")
    stays = F.col("community") == F.col("own")
    others = F.col("size") - F.when(stays, F.col("degree")).otherwise(0)
    gain = F.col("weight") - F.col("degree") * others / (2.0 * edges)
    # A vertex stays unless another community is better; of equal ones the smallest is taken.
    best = choices.groupBy("id", "degree", "own").agg(F.max(F.struct(F.round(gain, 9), stays, -F.col("community"))).alias("best"))
    awake = F.xxhash64("id", F.lit(turn)) % 2 == 0
    return best.select("id", "degree", F.when(awake, -F.col("best.col3")).otherwise(F.col("own")).alias("community"))


def _merged(links: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links between communities and their degrees, as links and members of their own."""
    for end in ("a", "b"):
        links = links.join(members.select(F.col("id").alias(end), F.col("community").alias(f"new_{end}")), end)
    pair = [F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")]
    degrees = members.groupBy(F.col("community").alias("id")).agg(F.sum("degree").alias("degree"))
    return stored(links.groupBy(*pair).agg(F.sum("weight").alias("weight")), "links"), degrees.withColumn("community", F.col("id"))


def modularity(links: DataFrame, members: DataFrame, edges: int) -> float:
    """Modularity of a split in which every vertex of ``links`` and ``members`` is a community."""
    inside = links.where("a = b").agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    chance = members.agg(F.coalesce(F.sum((F.col("degree") / (2.0 * edges)) ** 2), F.lit(0.0))).first()[0]
    return inside / edges - chance


def collaboration_communities(graph: Graph) -> DataFrame:
    """(label, id, community) for every person and movie with an edge.

    Parallel edges count as often as they occur.  Vertices that no chain of edges
    links never share a community.  The values of ``community`` only tell
    communities apart.
    """
    links = stored(graph.acted_in.groupBy(F.col("start_id").alias("a"), F.col("end_id").alias("b")).agg(F.count("*").alias("weight")), "links")
    edges = links.agg(F.sum("weight")).first()[0] or 1
    people = links.groupBy(F.col("a").alias("id")).agg(F.sum("weight").alias("degree"), F.min("b").alias("movie"), F.count("*").alias("movies"))
    movies = links.groupBy(F.col("b").alias("id")).agg(F.sum("weight").alias("degree")).withColumn("community", F.col("id"))
    single = F.when(F.col("movies") == 1, F.col("movie")).otherwise(F.col("id"))
    everyone = stored(people.select("id", "degree", single.alias("community")).union(movies), "members")

    found, turn, reached = everyone, 0, None
    level, members = _merged(links, everyone)
    while True:
        for _ in range(ROUNDS):
            turn += 1
            members = stored(_moved(level, members, edges, turn), "members")
        steps = members.select(F.col("id").alias("community"), F.col("community").alias("next"))
        level, members = _merged(level, members)
        now = modularity(level, members, edges)
        if reached is not None and now < reached + LEAST_GAIN:
            break
        reached = now
        found = stored(found.join(steps, "community").select("id", "degree", F.col("next").alias("community")), "members")
    for _ in range(ROUNDS):
        turn += 1
        found = stored(_moved(links, found, edges, turn), "members")

    named = graph.acted_in.select(F.lit("Person").alias("label"), F.col("person_id").alias("id"), F.col("start_id").alias("gid")).union(
        graph.acted_in.select(F.lit("Movie"), "movie_id", "end_id")
    )
    return named.distinct().join(found.select(F.col("id").alias("gid"), "community"), "gid").select("label", "id", "community")
