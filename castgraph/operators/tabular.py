"""Graph queries that return tables: filmography, co-stars, bridges, casts.

Each function takes a ``Graph`` and plain parameters and returns a lazy
DataFrame.  Anchors are filters on raw key columns, so they reach the Parquet
scan of the stored edges as pushed filters.  Text compares and sorts by
Unicode code point (Spark's binary string order).
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.plans.graph import Graph

# An edge is a credit whose person and movie both exist; repeats stay parallel.
EDGES_CTE = """edges AS (
    SELECT s.person_id, s.movie_id
    FROM stars s
    WHERE s.person_id IN (SELECT id FROM people) AND s.movie_id IN (SELECT id FROM movies)
)"""


def _movies(graph: Graph) -> DataFrame:
    return graph.movie.select(F.col("id").alias("movie_id"), "title", "year")


def _people(graph: Graph) -> DataFrame:
    return graph.person.select(F.col("id").alias("person_id"), "name", "birth")


def filmography(graph: Graph, person_id: int, limit: int | None = 50) -> DataFrame:
    """A person's movies by year (nulls last), then title; one row per edge."""
    edges = graph.acted_in.where(F.col("person_id") == F.lit(person_id)).select("movie_id")
    rows = edges.join(_movies(graph), "movie_id").orderBy(F.asc_nulls_last("year"), F.asc("title"))
    if limit is not None:
        rows = rows.limit(limit)
    return rows.select("title", "year")


FILMOGRAPHY_SQL = f"""WITH {EDGES_CTE}
SELECT m.title, m.year
FROM edges e JOIN movies m ON m.id = e.movie_id
WHERE e.person_id = 102
ORDER BY m.year ASC NULLS LAST, m.title
LIMIT 50"""


def costars_by_name(graph: Graph, name: str, limit: int | None = 100) -> DataFrame:
    """Sorted distinct names of everyone sharing a movie with anyone named ``name``.

    Every person carrying the name is an anchor, and all of them are left out
    of the result; their edges are found with one semi-join on the name.
    """
    anchors = graph.person.where(F.col("name") == F.lit(name)).select(F.col("id").alias("person_id"))
    anchor_movies = graph.edges.join(anchors, "person_id", "left_semi").select("movie_id").distinct()
    others = graph.person.where(F.col("name") != F.lit(name)).select(F.col("id").alias("person_id"), "name")
    names = (
        graph.edges.join(anchor_movies, "movie_id", "left_semi")
        .join(others, "person_id")
        .select(F.col("name").alias("co_star"))
        .distinct()
        .orderBy("co_star")
    )
    return names.limit(limit) if limit is not None else names


COSTARS_BY_NAME_SQL = f"""WITH {EDGES_CTE}
SELECT DISTINCT co.name AS co_star
FROM people a
JOIN edges e1 ON e1.person_id = a.id
JOIN edges e2 ON e2.movie_id = e1.movie_id
JOIN people co ON co.id = e2.person_id
WHERE a.name = 'Kestrel Ondavy' AND co.name <> 'Kestrel Ondavy'
ORDER BY co_star
LIMIT 100"""


def costars_by_id(graph: Graph, person_id: int) -> DataFrame:
    """All sorted distinct names of people with another id sharing a movie."""
    anchor_movies = (
        graph.edges.where(F.col("person_id") == F.lit(person_id)).select("movie_id").distinct()
    )
    return (
        graph.edges.where(F.col("person_id") != F.lit(person_id))
        .join(anchor_movies, "movie_id", "left_semi")
        .select("person_id")
        .distinct()
        .join(_people(graph), "person_id")
        .select(F.col("name").alias("co_star"))
        .distinct()
        .orderBy("co_star")
    )


COSTARS_BY_ID_SQL = f"""WITH {EDGES_CTE}
SELECT DISTINCT co.name AS co_star
FROM edges e1
JOIN edges e2 ON e2.movie_id = e1.movie_id
JOIN people co ON co.id = e2.person_id
WHERE e1.person_id = 142 AND co.id <> 142
ORDER BY co_star"""


def bridge_edge_paths(graph: Graph, source_id: int, target_id: int) -> DataFrame:
    """All four-edge paths source-m1-bridge-m2-target, as edge numbers.

    Columns e1, e2, e3, e4 (edge numbers), m1, m2, bridge_id.  The two ends are
    expanded separately and joined on the bridge (meet in the middle), so the
    work follows the anchors' neighbourhoods, never the whole graph squared.
    Within one path an edge is used at most once; the two movies may be equal.
    """
    edges = graph.acted_in.select("edge_no", "person_id", "movie_id")
    not_anchor = (F.col("person_id") != F.lit(source_id)) & (F.col("person_id") != F.lit(target_id))
    middle = edges.where(not_anchor)
    source_side = (
        edges.where(F.col("person_id") == F.lit(source_id))
        .select(F.col("edge_no").alias("e1"), F.col("movie_id").alias("m1"))
        .join(middle.select(F.col("edge_no").alias("e2"), F.col("movie_id").alias("m1"),
                            F.col("person_id").alias("bridge_id")), "m1")
    )
    target_side = (
        edges.where(F.col("person_id") == F.lit(target_id))
        .select(F.col("edge_no").alias("e4"), F.col("movie_id").alias("m2"))
        .join(middle.select(F.col("edge_no").alias("e3"), F.col("movie_id").alias("m2"),
                            F.col("person_id").alias("bridge_id")), "m2")
    )
    return (
        source_side.join(target_side, "bridge_id")
        .where((F.col("e2") != F.col("e3")) & (F.col("e1") != F.col("e4")))
        .select("e1", "e2", "e3", "e4", "m1", "m2", "bridge_id")
    )


def bridges(graph: Graph, source_id: int, target_id: int, limit: int | None = 10) -> DataFrame:
    """People linking two others through one shared movie with each.

    One row per path (bridge_actor, source_movie, target_movie).  Paths are
    taken in edge-number order before the limit so the answer is repeatable.
    """
    paths = bridge_edge_paths(graph, source_id, target_id).orderBy("e1", "e2", "e3", "e4")
    if limit is not None:
        paths = paths.limit(limit)
    movies = graph.movie.select("id", "title")
    return (
        paths.join(_people(graph).select(F.col("person_id").alias("bridge_id"), "name"), "bridge_id")
        .join(movies.select(F.col("id").alias("m1"), F.col("title").alias("source_movie")), "m1")
        .join(movies.select(F.col("id").alias("m2"), F.col("title").alias("target_movie")), "m2")
        .select(F.col("name").alias("bridge_actor"), "source_movie", "target_movie")
    )


NUMBERED_EDGES_CTE = f"""{EDGES_CTE},
numbered AS (
    SELECT row_number() OVER (ORDER BY person_id, movie_id) AS edge_no, person_id, movie_id FROM edges
)"""

BRIDGES_SQL = f"""WITH {NUMBERED_EDGES_CTE},
paths AS (
    SELECT e1.edge_no AS n1, e2.edge_no AS n2, e3.edge_no AS n3, e4.edge_no AS n4,
           e2.person_id AS bridge_id, e1.movie_id AS m1, e4.movie_id AS m2
    FROM numbered e1
    JOIN numbered e2 ON e2.movie_id = e1.movie_id
    JOIN numbered e3 ON e3.person_id = e2.person_id
    JOIN numbered e4 ON e4.movie_id = e3.movie_id
    WHERE e1.person_id = 602 AND e4.person_id = 102
      AND e2.person_id NOT IN (602, 102)
      AND e2.edge_no <> e3.edge_no AND e1.edge_no <> e4.edge_no
    ORDER BY n1, n2, n3, n4
    LIMIT 10
)
SELECT b.name AS bridge_actor, x.title AS source_movie, y.title AS target_movie
FROM paths p
JOIN people b ON b.id = p.bridge_id
JOIN movies x ON x.id = p.m1
JOIN movies y ON y.id = p.m2"""


def cast_sizes(graph: Graph) -> DataFrame:
    """Edges per movie with a cast, parallel edges counted.

    Counted before joining titles, so the hot movie is pre-aggregated map-side.
    """
    sizes = graph.edges.groupBy("movie_id").agg(F.count(F.lit(1)).alias("cast_size"))
    return sizes.join(_movies(graph), "movie_id").select("movie_id", "title", "year", "cast_size")


CAST_SIZES_SQL = f"""WITH {EDGES_CTE}
SELECT e.movie_id, m.title, m.year, count(*) AS cast_size
FROM edges e JOIN movies m ON m.id = e.movie_id
GROUP BY e.movie_id, m.title, m.year"""


def largest_cast(graph: Graph) -> DataFrame:
    """The movie with the most edges; ties go to the smallest title, then id."""
    return (
        cast_sizes(graph)
        .orderBy(F.desc("cast_size"), F.asc("title"), F.asc("movie_id"))
        .limit(1)
        .select("title", "year", "cast_size")
    )


LARGEST_CAST_SQL = f"""WITH {EDGES_CTE}
SELECT m.title, m.year, count(*) AS cast_size
FROM edges e JOIN movies m ON m.id = e.movie_id
GROUP BY e.movie_id, m.title, m.year
ORDER BY cast_size DESC, m.title, e.movie_id
LIMIT 1"""


def movie_cast(graph: Graph, movie_id: int) -> DataFrame:
    """One row per edge into one movie, with the person's id, name and birth."""
    return (
        graph.edges.where(F.col("movie_id") == F.lit(movie_id))
        .join(_people(graph), "person_id")
        .select("person_id", "name", "birth")
    )


MOVIE_CAST_SQL = f"""WITH {EDGES_CTE}
SELECT p.id AS person_id, p.name, p.birth
FROM edges e JOIN people p ON p.id = e.person_id
WHERE e.movie_id = 7"""


def common_movies(graph: Graph, person_a: int, person_b: int) -> DataFrame:
    """Distinct movies that both people have edges to."""
    a = graph.edges.where(F.col("person_id") == F.lit(person_a)).select("movie_id").distinct()
    b = graph.edges.where(F.col("person_id") == F.lit(person_b)).select("movie_id").distinct()
    return a.join(b, "movie_id", "left_semi").join(_movies(graph), "movie_id").select("movie_id", "title", "year")


COMMON_MOVIES_SQL = f"""WITH {EDGES_CTE}
SELECT m.id AS movie_id, m.title, m.year
FROM movies m
WHERE m.id IN (SELECT movie_id FROM edges WHERE person_id = 602)
  AND m.id IN (SELECT movie_id FROM edges WHERE person_id = 102)"""


def namesakes(people: DataFrame) -> DataFrame:
    """Names carried by two or more people, with how many."""
    return (
        people.groupBy("name").agg(F.count(F.lit(1)).alias("people")).where(F.col("people") > 1)
    )


NAMESAKES_SQL = """SELECT name, count(*) AS people FROM people GROUP BY name HAVING count(*) > 1"""


def repeated_titles(movies: DataFrame) -> DataFrame:
    """Titles carried by two or more movies, with their year range."""
    return (
        movies.groupBy("title")
        .agg(F.count(F.lit(1)).alias("movies"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
        .where(F.col("movies") > 1)
    )


REPEATED_TITLES_SQL = """SELECT title, count(*) AS movies, min(year) AS first_year, max(year) AS last_year
FROM movies GROUP BY title HAVING count(*) > 1"""


# The characters with the Unicode property White_Space.
_WHITE_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def normalized_name(name: str) -> str:
    """A form that names share if they differ only in case, white space or composed accents."""
    folded = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold())
    return _WHITE_SPACE.sub(" ", folded).strip(" ")


def name_lookup_normalized(people: DataFrame, name: str) -> DataFrame:
    """People whose names match ``name`` apart from case, white space and Unicode form: (id, name, birth).

    Accents, punctuation and suffixes count.  A blank name finds blank names.
    Spark has no Unicode normalisation, so names are compared in Arrow batches.
    """
    wanted = normalized_name(name)

    @F.pandas_udf("boolean")
    def matches(names: pd.Series) -> pd.Series:
        return names.map(lambda n: normalized_name(n) == wanted)

    return people.where(matches("name")).select("id", "name", "birth")
