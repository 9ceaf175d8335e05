"""Degrees of separation: raw-credit checks, breadth-first search, batches.

Two people are one degree apart when both are credited in the same movie.

* ``degree_1``, ``degree_2_or_less`` and ``bridge_evidence`` read the raw
  credits, so unknown people and movies still link and a credit may be reused.
* The search-based queries run on graph edges.  A breadth-first search keeps
  visited people and visited movies, expands every movie at most once (so the
  largest production is expanded once, not once per cast member), stops on an
  empty frontier and checkpoints its state every level to cut lineage.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from castgraph.operators.costars import DEFAULT_HEAVY_CAST
from castgraph.operators.tabular import EDGES_CTE
from castgraph.plans.graph import Graph
from castgraph.session import checkpoint_dir
from castgraph.sources.tables import Tables


def _one_row(df: DataFrame, name: str, predicate) -> DataFrame:
    return df.sparkSession.range(1).select(predicate.alias(name))


def _movies_of(stars: DataFrame, person_id: int) -> DataFrame:
    return stars.where(F.col("person_id") == F.lit(person_id)).select("movie_id").distinct()


def degree_1(stars: DataFrame, a: int, b: int) -> DataFrame:
    """One row: whether some credit of ``a`` and some credit of ``b`` share a movie."""
    shared = _movies_of(stars, a).join(_movies_of(stars, b), "movie_id", "left_semi")
    return _one_row(stars, "degree_1", shared.exists())


def _cast_of(stars: DataFrame, movies: DataFrame) -> DataFrame:
    return stars.join(movies, "movie_id", "left_semi").select("person_id").distinct()


def degree_2_or_less(stars: DataFrame, a: int, b: int) -> DataFrame:
    """One row: whether some person shares a movie with ``a`` and one with ``b``.

    That person may be ``a`` or ``b`` themself, so degree 1 implies this.
    The two cast sets are semi-joined; paths are never enumerated.
    """
    left = _cast_of(stars, _movies_of(stars, a))
    right = _cast_of(stars, _movies_of(stars, b))
    return _one_row(stars, "degree_2_or_less", left.join(right, "person_id", "left_semi").exists())


DEGREE_2_OR_LESS_SQL = """SELECT EXISTS (
    SELECT 1
    FROM (SELECT DISTINCT s1.person_id FROM stars s0 JOIN stars s1 ON s1.movie_id = s0.movie_id
          WHERE s0.person_id = 602) x
    JOIN (SELECT DISTINCT s2.person_id FROM stars s3 JOIN stars s2 ON s2.movie_id = s3.movie_id
          WHERE s3.person_id = 102) y ON y.person_id = x.person_id
) AS degree_2_or_less"""


def bridge_evidence(tables: Tables, a: int, b: int, limit: int | None = 1) -> DataFrame:
    """Concrete bridges x between two people, read from the raw credits.

    Chains of credits a-m1, x-m1, x-m2, b-m2 with x neither a nor b, and x, m1
    and m2 known; credits may repeat and be reused.  Taken in (x, m1, m2)
    order before the limit so the answer is repeatable.
    """
    stars = tables.stars
    middle = stars.where((F.col("person_id") != F.lit(a)) & (F.col("person_id") != F.lit(b)))
    middle = middle.join(tables.people.select(F.col("id").alias("person_id")), "person_id", "left_semi")
    known = tables.movies.select(F.col("id").alias("movie_id"))
    a_side = (
        stars.where(F.col("person_id") == F.lit(a)).select("movie_id").join(known, "movie_id", "left_semi")
        .join(middle, "movie_id").select(F.col("person_id").alias("x"), F.col("movie_id").alias("m1"))
    )
    b_side = (
        stars.where(F.col("person_id") == F.lit(b)).select("movie_id").join(known, "movie_id", "left_semi")
        .join(middle, "movie_id").select(F.col("person_id").alias("x"), F.col("movie_id").alias("m2"))
    )
    chains = a_side.join(b_side, "x").orderBy("x", "m1", "m2")
    if limit is not None:
        chains = chains.limit(limit)
    movies = tables.movies.select("id", "title")
    return (
        chains.join(tables.people.select(F.col("id").alias("x"), "name"), "x")
        .join(movies.select(F.col("id").alias("m1"), F.col("title").alias("source_movie")), "m1")
        .join(movies.select(F.col("id").alias("m2"), F.col("title").alias("target_movie")), "m2")
        .select(F.col("name").alias("bridge_actor"), "source_movie", "target_movie")
    )


BRIDGE_EVIDENCE_SQL = """WITH a_side AS (
    SELECT s1.person_id AS x, s0.movie_id AS m1
    FROM stars s0 JOIN stars s1 ON s1.movie_id = s0.movie_id
    WHERE s0.person_id = 602 AND s1.person_id NOT IN (602, 102)
),
b_side AS (
    SELECT s2.person_id AS x, s3.movie_id AS m2
    FROM stars s3 JOIN stars s2 ON s2.movie_id = s3.movie_id
    WHERE s3.person_id = 102 AND s2.person_id NOT IN (602, 102)
),
chains AS (
    SELECT a.x, a.m1, b.m2 FROM a_side a JOIN b_side b ON b.x = a.x
    WHERE a.x IN (SELECT id FROM people)
      AND a.m1 IN (SELECT id FROM movies) AND b.m2 IN (SELECT id FROM movies)
    ORDER BY a.x, a.m1, b.m2
    LIMIT 1
)
SELECT p.name AS bridge_actor, a.title AS source_movie, b.title AS target_movie
FROM chains c JOIN people p ON p.id = c.x JOIN movies a ON a.id = c.m1 JOIN movies b ON b.id = c.m2"""


# Breadth-first search ------------------------------------------------------

def memberships(graph: Graph) -> DataFrame:
    """Distinct (person_id, movie_id) pairs: who is in which cast."""
    return graph.edges.distinct()


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def multi_source_bfs(graph: Graph, roots: DataFrame | None, max_degree: int | None,
                     targets: DataFrame | None = None, seeds: DataFrame | None = None) -> DataFrame:
    """Breadth-first search from many roots at once over shared movies.

    ``roots`` has one column ``root`` (person ids).  Returns (root, person_id,
    degree, via_movie_id, parent_id): the smallest degree of every person
    reached within ``max_degree`` (None: at all), with one movie and one previous person on
    a shortest chain (null for the root).  Roots without an edge reach nobody.
    When ``targets`` (root, target) is given, a root stops expanding once all
    of its targets are reached.  ``seeds`` (root, person_id), when given,
    replaces ``roots``: each search then starts from a set of people at
    degree 0, such as the cast of one movie.
    """
    mem = _cut(memberships(graph))
    if seeds is None:
        seeds = roots.distinct().select("root", F.col("root").alias("person_id"))
    start = seeds.distinct().join(mem.select("person_id").distinct(), "person_id", "left_semi")
    if targets is not None:
        # A target without an edge can never be reached; it must not keep its
        # root expanding to the bound.
        targets = _cut(
            targets.join(mem.select(F.col("person_id").alias("target")).distinct(), "target", "left_semi")
        )
    first = _cut(
        start.select(
            "root",
            "person_id",
            F.lit(0).alias("degree"),
            F.lit(None).cast("long").alias("via_movie_id"),
            F.lit(None).cast("long").alias("parent_id"),
        )
    )
    # Visited people and movies are unions of per-level checkpointed pieces:
    # each level is written once and never rewritten.
    visited_parts = [first]
    movie_parts: list[DataFrame] = []
    frontier = first.select("root", "person_id")
    for degree in itertools.count(1) if max_degree is None else range(1, max_degree + 1):
        visited = _union(visited_parts)
        if targets is not None:
            open_targets = targets.join(
                visited.select("root", F.col("person_id").alias("target")), ["root", "target"], "left_anti"
            )
            frontier = frontier.join(open_targets.select("root").distinct(), "root", "left_semi")
        # Movies first reached at this level, with one person who reached them.
        new_movies = (
            frontier.join(mem, "person_id")
            .groupBy("root", "movie_id")
            .agg(F.min("person_id").alias("parent_id"))
        )
        if movie_parts:
            new_movies = new_movies.join(_union(movie_parts), ["root", "movie_id"], "left_anti")
        new_movies = _cut(new_movies)
        if new_movies.isEmpty():
            break
        movie_parts.append(new_movies.select("root", "movie_id"))
        # People first reached at this level; each keeps one movie and parent.
        reached = (
            new_movies.join(mem, "movie_id")
            .join(visited.select("root", "person_id"), ["root", "person_id"], "left_anti")
            .groupBy("root", "person_id")
            .agg(F.min(F.struct("movie_id", "parent_id")).alias("via"))
            .select(
                "root",
                "person_id",
                F.lit(degree).alias("degree"),
                F.col("via.movie_id").alias("via_movie_id"),
                F.col("via.parent_id").alias("parent_id"),
            )
        )
        reached = _cut(reached)
        if reached.isEmpty():
            break
        visited_parts.append(reached)
        frontier = reached.select("root", "person_id")
    return _union(visited_parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _single_root(graph: Graph, source_id: int) -> DataFrame:
    spark = graph.person.sparkSession
    return spark.createDataFrame([(source_id,)], T.StructType([T.StructField("root", T.LongType())]))


def separation_degrees(graph: Graph, source_id: int, max_degree: int = 6) -> DataFrame:
    """Smallest degree from one person to everyone reached within the bound."""
    visited = multi_source_bfs(graph, _single_root(graph, source_id), max_degree)
    return visited.select("person_id", F.col("degree").cast("int"))


def separation_histogram(graph: Graph, source_id: int, max_degree: int = 6) -> DataFrame:
    """People per degree from one person, plus a null-degree row for the rest."""
    reached = separation_degrees(graph, source_id, max_degree)
    per_degree = reached.groupBy("degree").agg(F.count(F.lit(1)).alias("people"))
    total = graph.person.agg(F.count(F.lit(1)).alias("n"))
    rest = total.select(
        F.lit(None).cast("int").alias("degree"),
        (F.col("n") - reached.select(F.count(F.lit(1))).scalar()).alias("people"),
    )
    return per_degree.unionByName(rest.where(F.col("people") > 0))


def shortest_chain(graph: Graph, source_id: int, target_id: int, max_degree: int = 6) -> DataFrame:
    """One shortest chain from source to target: (step, person_id, name, via_movie_id, via_title).

    The search stops expanding once the target is reached; the chain is then
    walked back from the target through the recorded parents, one join a step.
    """
    spark = graph.person.sparkSession
    targets = spark.createDataFrame([(source_id, target_id)], "root long, target long")
    visited = multi_source_bfs(graph, _single_root(graph, source_id), max_degree, targets)
    visited = visited.select("person_id", "degree", "via_movie_id", "parent_id")
    hop = visited.where(F.col("person_id") == F.lit(target_id))
    chain = hop
    for _ in range(max_degree):
        hop = visited.join(
            hop.where(F.col("parent_id").isNotNull()).select(F.col("parent_id").alias("person_id")), "person_id"
        )
        chain = chain.unionByName(hop)
    names = graph.person.select(F.col("id").alias("person_id"), "name")
    titles = graph.movie.select(F.col("id").alias("via_movie_id"), F.col("title").alias("via_title"))
    return (
        chain.join(names, "person_id")
        .join(titles, "via_movie_id", "left")
        .select(F.col("degree").cast("int").alias("step"), "person_id", "name", "via_movie_id", "via_title")
    )


def movie_separation(graph: Graph, source_id: int, target_id: int) -> DataFrame:
    """One shortest chain of movies, each sharing a person with the one before.

    Returns (step, movie_id, title, via_person_id, via_name) from the source at
    step 0 to the target; no rows if nothing links them or either has no cast.
    The search starts from the source's whole cast and ends once the target's
    is reached; only the chain's own rows come to the driver.
    """
    spark = graph.person.sparkSession
    cast = lambda movie: graph.edges.where(F.col("movie_id") == movie).select("person_id").distinct()
    steps: list[tuple[int, int | None]] = []
    if source_id == target_id:
        steps = [(source_id, None)] if not cast(source_id).isEmpty() else []
    else:
        root = F.lit(source_id).cast("long").alias("root")
        visited = multi_source_bfs(
            graph, None, None, cast(target_id).select(root, F.col("person_id").alias("target")), cast(source_id).select(root, "person_id")
        )
        person = visited.join(cast(target_id), "person_id", "left_semi").orderBy("degree", "person_id").first()
        movie = target_id
        while person is not None:
            steps.append((movie, person.person_id))
            movie, before = person.via_movie_id, person.parent_id
            person = None if before is None else visited.where(F.col("person_id") == before).first()
        steps = [*steps, (source_id, None)][::-1] if steps else []
    rows = [(i, movie, person) for i, (movie, person) in enumerate(steps)]
    chain = spark.createDataFrame(rows, "step int, movie_id long, via_person_id long")
    titles = graph.movie.select(F.col("id").alias("movie_id"), "title")
    names = graph.person.select(F.col("id").alias("via_person_id"), F.col("name").alias("via_name"))
    return chain.join(titles, "movie_id").join(names, "via_person_id", "left").select("step", "movie_id", "title", "via_person_id", "via_name")


def pair_separation(graph: Graph, requests: DataFrame, max_degree: int = 6,
                    heavy_cast: int = DEFAULT_HEAVY_CAST) -> DataFrame:
    """Degree between each requested pair, null beyond the bound or without edges.

    Movies with more than ``heavy_cast`` people are *heavy*.  A shortest chain
    either avoids heavy movies or passes through one, h, so

        d(s, t) = min(d without heavy movies, min over h of d_h(s) + 1 + d_h(t))

    where d_h is the hop distance to the nearest member of h.  One search per
    heavy movie, seeded with its whole cast, gives d_h for everyone; a heavy
    cast is read once, never copied into the search of every pair near it.

    Chains without heavy movies are found by searches that meet in the
    middle.  Every distinct end of an open pair owns one ball of people,
    shared by all of its pairs, and all balls grow one level per round over
    light movies.  After round r every distance up to 2r is exact, because a
    shortest chain of that length has a middle person within r of both ends;
    so a pair is answered at the first round its balls meet, with the
    smallest depth sum over the people they share.  A pair also closes when
    one of its balls stops growing, or when only chains longer than its best
    one through a heavy movie are left.  No ball grows beyond
    ceil(max_degree / 2) levels.
    """
    s, t = "source_id", "target_id"
    mem = _cut(memberships(graph))
    credited = mem.select("person_id").distinct()
    live = (
        requests.select(s, t).distinct()
        .join(credited.select(F.col("person_id").alias(s)), s, "left_semi")
        .join(credited.select(F.col("person_id").alias(t)), t, "left_semi")
    )
    found_parts = [live.where(F.col(s) == F.col(t)).select(s, t, F.lit(0).alias("degree"))]
    pairs = _cut(live.where(F.col(s) != F.col(t)))
    heavy = (
        mem.groupBy("movie_id").agg(F.count(F.lit(1)).alias("cast_n"))
        .where(F.col("cast_n") > F.lit(heavy_cast)).select("movie_id")
    )
    light_mem = _cut(mem.join(heavy, "movie_id", "left_anti"))

    # Through a heavy movie: d_h(s) + 1 + d_h(t), from one seeded search per h.
    open_pairs = pairs.withColumn("longest", F.lit(max_degree))
    if max_degree >= 1:
        seeds = mem.join(heavy, "movie_id", "left_semi").select(F.col("movie_id").alias("root"), "person_id")
        to_heavy = multi_source_bfs(graph, None, max_degree - 1, seeds=seeds).select("root", "person_id", "degree")
        through = (
            pairs.join(to_heavy.select("root", F.col("person_id").alias(s), F.col("degree").alias("ds")), s)
            .join(to_heavy.select("root", F.col("person_id").alias(t), F.col("degree").alias("dt")), ["root", t])
            .select(s, t, (F.col("ds") + F.col("dt") + F.lit(1)).alias("degree"))
            .where(F.col("degree") <= F.lit(max_degree))
        )
        through = _cut(through.groupBy(s, t).agg(F.min("degree").alias("degree")))
        found_parts.append(through)
        # Other chains only count if they are shorter.
        open_pairs = pairs.join(through, [s, t], "left").select(s, t, F.coalesce(F.col("degree") - 1, F.lit(max_degree)).alias("longest"))
        open_pairs = _cut(open_pairs.where("longest > 0"))

    # Avoiding heavy movies: balls that meet in the middle.
    def ends(df: DataFrame) -> DataFrame:
        return df.select(F.col(s).alias("owner")).union(df.select(F.col(t).alias("owner"))).distinct()

    frontier = _cut(ends(open_pairs).select("owner", F.col("owner").alias("person_id"), F.lit(0).alias("depth")))
    ball_parts, movie_parts = [frontier], []
    for depth in range(1, (max_degree + 1) // 2 + 1):
        if open_pairs.isEmpty():
            break
        active = ends(open_pairs)
        new_movies = (
            frontier.join(active, "owner", "left_semi")
            .join(light_mem, "person_id")
            .select("owner", "movie_id")
            .distinct()
        )
        if movie_parts:
            new_movies = new_movies.join(_union(movie_parts), ["owner", "movie_id"], "left_anti")
        new_movies = _cut(new_movies)
        movie_parts.append(new_movies)
        new_people = _cut(
            new_movies.join(light_mem, "movie_id")
            .select("owner", "person_id")
            .distinct()
            .join(_union(ball_parts).select("owner", "person_id"), ["owner", "person_id"], "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        ball_parts.append(new_people)
        ball = _union(ball_parts)
        # Meetings that involve this round's level on either side.
        meets = None
        for near, far in ((s, t), (t, s)):
            side = (
                open_pairs.join(new_people.select(F.col("owner").alias(near), "person_id"), near)
                .join(ball.select(F.col("owner").alias(far), "person_id", F.col("depth").alias("far_depth")),
                      [far, "person_id"])
                .select(s, t, (F.lit(depth) + F.col("far_depth")).alias("degree"))
            )
            meets = side if meets is None else meets.unionByName(side)
        met = _cut(
            meets.groupBy(s, t).agg(F.min("degree").alias("degree")).where(F.col("degree") <= F.lit(max_degree))
        )
        found_parts.append(met)
        stuck = active.join(new_people.select("owner").distinct(), "owner", "left_anti")
        open_pairs = _cut(
            open_pairs.where(F.col("longest") > 2 * depth).join(met.select(s, t), [s, t], "left_anti")
            .join(stuck.select(F.col("owner").alias(s)), s, "left_anti")
            .join(stuck.select(F.col("owner").alias(t)), t, "left_anti")
        )
        frontier = new_people
    found = _union(found_parts).groupBy(s, t).agg(F.min("degree").alias("degree"))
    return requests.join(found, [s, t], "left").select(
        "request_id", s, t, F.col("degree").cast("int")
    )


def pair_degree_checks(stars: DataFrame, requests: DataFrame, heavy_cast: int = DEFAULT_HEAVY_CAST) -> DataFrame:
    """Raw-credit degree 1 and degree 2-or-less for every request.

    Two people are within degree 2 when their circles, the casts of all their
    movies, overlap.  Each distinct person asked about gets one circle from
    movies of up to ``heavy_cast`` people; a pair looks up the smaller of its
    two circles in the other.  Casts beyond that size are never listed: for
    every circle it is enough to know which of these movies it touches.
    """
    s, t = "source_id", "target_id"
    pairs = requests.select(s, t).distinct()
    credits = _cut(stars.select("person_id", "movie_id").distinct())
    sizes = credits.groupBy("movie_id").agg(F.count(F.lit(1)).alias("cast_n"))
    large = sizes.where(F.col("cast_n") > heavy_cast).select("movie_id")
    in_large = _cut(credits.join(large, "movie_id", "left_semi"))
    ends = pairs.select(F.col(s).alias("end")).union(pairs.select(t)).distinct()
    movies = _cut(ends.join(credits, F.col("end") == F.col("person_id")).select("end", "movie_id"))
    own_large = movies.join(large, "movie_id", "left_semi")
    circle = _cut(
        movies.join(large, "movie_id", "left_anti").join(credits, "movie_id").select("end", "person_id").distinct()
    )
    # The large movies that share a member with one of the end's own movies, itself included.
    other = in_large.select("person_id", F.col("movie_id").alias("other_id"))
    linked = in_large.join(other, "person_id").select("movie_id", "other_id").distinct()
    touched = _cut(
        circle.join(in_large, "person_id").select("end", "movie_id")
        .union(own_large.join(linked, "movie_id").select("end", F.col("other_id").alias("movie_id")))
        .distinct()
    )

    def shared(a: DataFrame, b: DataFrame, near: str, far: str, key: str, among: DataFrame = pairs) -> DataFrame:
        listed = among.join(a.withColumnRenamed("end", near), near)
        return listed.join(b.withColumnRenamed("end", far), [far, key], "left_semi").select(s, t)

    people = circle.groupBy("end").agg(F.count(F.lit(1)).alias("n"))
    sized = pairs.join(people.select(F.col("end").alias(s), F.col("n").alias("sn")), s).join(
        people.select(F.col("end").alias(t), F.col("n").alias("tn")), t
    )
    d1 = shared(movies, movies, s, t, "movie_id").distinct()
    d2 = (
        shared(circle, circle, s, t, "person_id", sized.where("sn <= tn"))
        .union(shared(circle, circle, t, s, "person_id", sized.where("sn > tn")))
        .union(shared(own_large, touched, s, t, "movie_id"))
        .union(shared(own_large, touched, t, s, "movie_id"))
        .distinct()
    )
    flagged = (
        pairs.join(d1.withColumn("d1", F.lit(True)), [s, t], "left")
        .join(d2.withColumn("d2", F.lit(True)), [s, t], "left")
        .select(s, t, F.coalesce("d1", F.lit(False)).alias("degree_1"), F.coalesce("d2", F.lit(False)).alias("degree_2_or_less"))
    )
    return requests.join(flagged, [s, t]).select("request_id", "degree_1", "degree_2_or_less")


PAIR_DEGREE_CHECKS_SQL = """WITH pairs AS (SELECT DISTINCT source_id, target_id FROM pair_requests),
credits AS (SELECT DISTINCT person_id, movie_id FROM stars),
a_movies AS (SELECT p.source_id, p.target_id, c.movie_id FROM pairs p JOIN credits c ON c.person_id = p.source_id),
b_movies AS (SELECT p.source_id, p.target_id, c.movie_id FROM pairs p JOIN credits c ON c.person_id = p.target_id),
d1 AS (SELECT DISTINCT a.source_id, a.target_id FROM a_movies a JOIN b_movies b
       ON b.source_id = a.source_id AND b.target_id = a.target_id AND b.movie_id = a.movie_id),
a_cast AS (SELECT DISTINCT a.source_id, a.target_id, c.person_id FROM a_movies a JOIN credits c ON c.movie_id = a.movie_id),
b_cast AS (SELECT DISTINCT b.source_id, b.target_id, c.person_id FROM b_movies b JOIN credits c ON c.movie_id = b.movie_id),
d2 AS (SELECT DISTINCT a.source_id, a.target_id FROM a_cast a JOIN b_cast b
       ON b.source_id = a.source_id AND b.target_id = a.target_id AND b.person_id = a.person_id)
SELECT r.request_id, d1.source_id IS NOT NULL AS degree_1, d2.source_id IS NOT NULL AS degree_2_or_less
FROM pair_requests r
LEFT JOIN d1 ON d1.source_id = r.source_id AND d1.target_id = r.target_id
LEFT JOIN d2 ON d2.source_id = r.source_id AND d2.target_id = r.target_id"""


def pair_bridge_counts(graph: Graph, requests: DataFrame, heavy_cast: int = DEFAULT_HEAVY_CAST) -> DataFrame:
    """Distinct bridges per request over four distinct edges.

    A bridge b of (s, t) shares a movie m1 with s and a movie m2 with t; when
    m1 equals m2, b needs two parallel edges to it.  Each distinct person asked
    about gets one circle, the casts of their movies of up to ``heavy_cast``
    people, and a pair looks up the smaller of its two circles in the other.
    Larger casts are never listed.  Bridges that need only these are counted
    once for all pairs with the same large movies, from how many people are
    in which of them; listed people add those who are not among them.
    """
    s, t = "source_id", "target_id"
    none = F.array().cast("array<long>")
    mem = _cut(graph.edges.groupBy("person_id", "movie_id").agg(F.count(F.lit(1)).alias("copies")))
    sizes = mem.groupBy("movie_id").agg(F.count(F.lit(1)).alias("cast_n"))
    large = sizes.where(F.col("cast_n") > heavy_cast).select("movie_id")
    repeated = F.when(F.col("copies") > 1, F.col("movie_id"))
    in_large = _cut(
        mem.join(large, "movie_id", "left_semi").groupBy("person_id")
        .agg(F.sort_array(F.collect_list("movie_id")).alias("large"), F.sort_array(F.collect_list(repeated)).alias("large_twice"))
    )

    def links(near: Column, far: Column, twice: Column) -> Column:
        """Whether movies shared with one end and with the other make a path of four edges."""
        return (F.size(near) > 0) & (F.size(far) > 0) & ((F.size(F.array_union(near, far)) > 1) | F.arrays_overlap(near, twice))

    # Bridges are the same in both directions.
    pairs = requests.where(F.col(s) != F.col(t)).select(F.least(s, t).alias("a"), F.greatest(s, t).alias("b")).distinct()
    ends = pairs.select(F.col("a").alias("end")).union(pairs.select("b")).distinct()
    circle = _cut(
        ends.join(mem.select(F.col("person_id").alias("end"), "movie_id"), "end")
        .join(large, "movie_id", "left_anti").join(mem, "movie_id").where(F.col("end") != F.col("person_id"))
        .groupBy("end", "person_id").agg(F.collect_list("movie_id").alias("light"), F.collect_list(repeated).alias("light_twice"))
        .join(in_large, "person_id", "left")
        .withColumns({name: F.coalesce(name, none) for name in ("large", "large_twice")})
    )
    known = ends.join(circle.groupBy("end").agg(F.count(F.lit(1)).alias("n")), "end", "left").join(
        in_large.withColumnRenamed("person_id", "end"), "end", "left"
    ).select("end", F.coalesce("n", F.lit(0)).alias("n"), *[F.coalesce(name, none).alias(name) for name in ("large", "large_twice")])
    of = lambda end: known.select(*[F.col(name).alias(end if name == "end" else f"{end}_{name}") for name in known.columns])
    pairs = _cut(pairs.join(of("a"), "a").join(of("b"), "b"))

    # Listed people, who share a smaller movie with one end or both.
    a_first = pairs.select(F.col("a").alias("near"), F.col("b").alias("far"), F.col("a_n").alias("near_n"), F.col("b_n").alias("far_n"),
                           F.col("a_large").alias("near_large"), F.col("b_large").alias("far_large"))
    b_first = pairs.select("b", "a", "b_n", "a_n", "b_large", "a_large")
    both_ways = a_first.union(b_first)
    smaller = (F.col("near_n") < F.col("far_n")) | ((F.col("near_n") == F.col("far_n")) & (F.col("near") < F.col("far")))
    listed = circle.withColumnRenamed("end", "near")
    in_both = both_ways.where(smaller).join(listed, "near").join(
        circle.select(F.col("end").alias("far"), "person_id", F.col("light").alias("far_light")), ["far", "person_id"]
    )
    in_one = both_ways.where(F.size("far_large") > 0).join(listed.where(F.size("large") > 0), "near").withColumn("far_light", none)
    candidates = in_both.unionByName(in_one).where(F.col("person_id") != F.col("far"))
    near_large, far_large = F.array_intersect("large", "near_large"), F.array_intersect("large", "far_large")
    found = links(F.concat("light", near_large), F.concat("far_light", far_large), F.concat("light_twice", "large_twice"))
    added = (
        candidates.where(found & ~links(near_large, far_large, F.col("large_twice")))
        .select(F.least("near", "far").alias("a"), F.greatest("near", "far").alias("b"), "person_id")
        .distinct().groupBy("a", "b").agg(F.count(F.lit(1)).alias("added"))
    )

    # Everyone who links the two ends by large movies alone, the ends themselves left out.
    asked = pairs.where((F.size("a_large") > 0) & (F.size("b_large") > 0)).select("a_large", "b_large").distinct()
    alike = in_large.groupBy("large", "large_twice").agg(F.count(F.lit(1)).alias("people"))
    reached = (
        asked.withColumn("movie_id", F.explode("a_large")).join(alike.withColumn("movie_id", F.explode("large")), "movie_id")
        .drop("movie_id").distinct()
        .where(links(F.array_intersect("large", "a_large"), F.array_intersect("large", "b_large"), F.col("large_twice")))
        .groupBy("a_large", "b_large").agg(F.sum("people").alias("people"))
    )
    common = F.array_intersect("a_large", "b_large")
    own = links(F.col("a_large"), common, F.col("a_large_twice")).cast("long") + links(common, F.col("b_large"), F.col("b_large_twice")).cast("long")
    counts = pairs.join(reached, ["a_large", "b_large"], "left").join(added, ["a", "b"], "left").select(
        "a", "b", (F.coalesce(F.col("people") - own, F.lit(0)) + F.coalesce("added", F.lit(0))).alias("bridges")
    )
    return requests.withColumns({"a": F.least(s, t), "b": F.greatest(s, t)}).join(counts, ["a", "b"], "left").select(
        "request_id", F.coalesce("bridges", F.lit(0)).cast("long").alias("bridges")
    )


PAIR_BRIDGE_COUNTS_SQL = f"""WITH {EDGES_CTE},
mem AS (SELECT person_id, movie_id, count(*) AS copies FROM edges GROUP BY person_id, movie_id),
pairs AS (SELECT DISTINCT source_id, target_id FROM pair_requests WHERE source_id <> target_id),
good AS (
    SELECT p.source_id, p.target_id, count(DISTINCT b1.person_id) AS bridges
    FROM pairs p
    JOIN mem s ON s.person_id = p.source_id
    JOIN mem b1 ON b1.movie_id = s.movie_id
    JOIN mem b2 ON b2.person_id = b1.person_id
    JOIN mem t ON t.movie_id = b2.movie_id AND t.person_id = p.target_id
    WHERE b1.person_id NOT IN (p.source_id, p.target_id)
      AND (b1.movie_id <> b2.movie_id OR b1.copies >= 2)
    GROUP BY p.source_id, p.target_id
)
SELECT r.request_id, coalesce(g.bridges, 0) AS bridges
FROM pair_requests r LEFT JOIN good g ON g.source_id = r.source_id AND g.target_id = r.target_id"""


def _bfs_levels_sql(root_select: str, max_degree: int) -> str:
    """Unrolled level-by-level search as SQL CTEs; v<d> holds (root, person_id, degree)."""
    parts = [
        f"{EDGES_CTE}",
        "mem AS (SELECT DISTINCT person_id, movie_id FROM edges)",
        f"l0 AS (SELECT r.root, r.root AS person_id, 0 AS degree FROM ({root_select}) r "
        "WHERE r.root IN (SELECT person_id FROM mem))",
        "v0 AS (SELECT * FROM l0)",
        "s0 AS (SELECT NULL::BIGINT AS root, NULL::BIGINT AS movie_id WHERE false)",
    ]
    for d in range(1, max_degree + 1):
        parts.append(
            f"m{d} AS (SELECT DISTINCT f.root, a.movie_id FROM l{d - 1} f JOIN mem a ON a.person_id = f.person_id "
            f"WHERE NOT EXISTS (SELECT 1 FROM s{d - 1} s WHERE s.root = f.root AND s.movie_id = a.movie_id))"
        )
        parts.append(f"s{d} AS (SELECT * FROM s{d - 1} UNION ALL SELECT * FROM m{d})")
        parts.append(
            f"l{d} AS (SELECT DISTINCT f.root, b.person_id, {d} AS degree FROM m{d} f "
            f"JOIN mem b ON b.movie_id = f.movie_id "
            f"WHERE NOT EXISTS (SELECT 1 FROM v{d - 1} v WHERE v.root = f.root AND v.person_id = b.person_id))"
        )
        parts.append(f"v{d} AS (SELECT * FROM v{d - 1} UNION ALL SELECT * FROM l{d})")
    return "WITH " + ",\n".join(parts)


SEPARATION_DEGREES_SQL = (
    _bfs_levels_sql("SELECT 102::BIGINT AS root", 6) + "\nSELECT person_id, degree::INTEGER AS degree FROM v6"
)

SEPARATION_HISTOGRAM_SQL = (
    _bfs_levels_sql("SELECT 102::BIGINT AS root", 6)
    + """,
hist AS (SELECT degree::INTEGER AS degree, count(*) AS people FROM v6 GROUP BY degree)
SELECT * FROM hist
UNION ALL
SELECT NULL::INTEGER, (SELECT count(*) FROM people) - (SELECT coalesce(sum(people), 0) FROM hist)
WHERE (SELECT count(*) FROM people) > (SELECT coalesce(sum(people), 0) FROM hist)"""
)

PAIR_SEPARATION_SQL = (
    _bfs_levels_sql("SELECT DISTINCT source_id AS root FROM pair_requests", 6)
    + """
SELECT r.request_id, r.source_id, r.target_id, v.degree::INTEGER AS degree
FROM pair_requests r LEFT JOIN v6 v ON v.root = r.source_id AND v.person_id = r.target_id"""
)
