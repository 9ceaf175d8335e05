"""Profiles of the tables and the graph: credits, careers, distributions, gaps.

All are aggregations.  Counting happens before joining names or years, so
partial (map-side) aggregation collapses the hot movie and the hot person
before any shuffle, and distinct counts are done as two grouped passes
rather than one wide distinct aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.operators.tabular import EDGES_CTE
from castgraph.plans.graph import Graph
from castgraph.sources.tables import Tables


def _pairs(graph: Graph) -> DataFrame:
    """(person_id, movie_id, copies): distinct memberships with edge counts."""
    return graph.edges.groupBy("person_id", "movie_id").agg(F.count(F.lit(1)).alias("copies"))


def credit_counts(graph: Graph) -> DataFrame:
    """Edges and distinct movies of every person, zeros for the uncredited."""
    per_person = _pairs(graph).groupBy("person_id").agg(
        F.sum("copies").alias("credits"), F.count(F.lit(1)).alias("movies")
    )
    return graph.person.select(F.col("id").alias("person_id")).join(per_person, "person_id", "left").select(
        "person_id",
        F.coalesce("credits", F.lit(0)).cast("long").alias("credits"),
        F.coalesce("movies", F.lit(0)).cast("long").alias("movies"),
    )


CREDIT_COUNTS_SQL = f"""WITH {EDGES_CTE}
SELECT p.id AS person_id, count(e.movie_id) AS credits, count(DISTINCT e.movie_id) AS movies
FROM people p LEFT JOIN edges e ON e.person_id = p.id
GROUP BY p.id"""


def career_spans(graph: Graph) -> DataFrame:
    """First and last release year and edge count of every credited person."""
    years = graph.movie.select(F.col("id").alias("movie_id"), "year")
    return (
        _pairs(graph)
        .join(years, "movie_id")
        .groupBy("person_id")
        .agg(F.sum("copies").cast("long").alias("credits"), F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    )


CAREER_SPANS_SQL = f"""WITH {EDGES_CTE}
SELECT e.person_id, count(*) AS credits, min(m.year) AS first_year, max(m.year) AS last_year
FROM edges e JOIN movies m ON m.id = e.movie_id
GROUP BY e.person_id"""


def degree_distribution(graph: Graph) -> DataFrame:
    """How many people have each edge count, and how many movies, zeros included."""
    per_person = graph.edges.groupBy("person_id").agg(F.count(F.lit(1)).alias("n"))
    per_movie = graph.edges.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    people = graph.person.select(F.col("id").alias("person_id")).join(per_person, "person_id", "left")
    movies = graph.movie.select(F.col("id").alias("movie_id")).join(per_movie, "movie_id", "left")

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(F.coalesce("n", F.lit(0)).cast("long").alias("edges")).agg(
            F.count(F.lit(1)).alias("vertices")
        ).select(F.lit(name).alias("side"), "edges", "vertices")

    return side(people, "person").unionByName(side(movies, "movie"))


DEGREE_DISTRIBUTION_SQL = f"""WITH {EDGES_CTE},
pc AS (SELECT p.id, count(e.person_id) AS n FROM people p LEFT JOIN edges e ON e.person_id = p.id GROUP BY p.id),
mc AS (SELECT m.id, count(e.movie_id) AS n FROM movies m LEFT JOIN edges e ON e.movie_id = m.id GROUP BY m.id)
SELECT 'person' AS side, n AS edges, count(*) AS vertices FROM pc GROUP BY n
UNION ALL
SELECT 'movie' AS side, n AS edges, count(*) AS vertices FROM mc GROUP BY n"""


def credits_by_year(graph: Graph) -> DataFrame:
    """Edges, movies and distinct people per release year (null year kept)."""
    years = graph.movie.select(F.col("id").alias("movie_id"), "year")
    pairs = _pairs(graph).join(years, "movie_id")
    by_movie = pairs.groupBy("year").agg(
        F.sum("copies").cast("long").alias("credits"), F.count_distinct("movie_id").alias("movies")
    )
    by_person = pairs.select("year", "person_id").distinct().groupBy("year").agg(F.count(F.lit(1)).alias("people"))
    return by_movie.join(by_person, by_movie["year"].eqNullSafe(by_person["year"])).select(
        by_movie["year"], "credits", F.col("movies").cast("long"), F.col("people").cast("long")
    )


CREDITS_BY_YEAR_SQL = f"""WITH {EDGES_CTE}
SELECT m.year, count(*) AS credits, count(DISTINCT e.movie_id) AS movies, count(DISTINCT e.person_id) AS people
FROM edges e JOIN movies m ON m.id = e.movie_id
GROUP BY m.year"""


def dangling_ids(tables: Tables) -> DataFrame:
    """Unknown person and movie ids named by credits, with credit counts.

    Credits are counted per id first, so the anti-join sees one row per id.
    """
    persons = (
        tables.stars.groupBy(F.col("person_id").alias("id")).agg(F.count(F.lit(1)).alias("credits"))
        .join(tables.people.select("id"), "id", "left_anti")
        .select(F.lit("person").alias("kind"), "id", "credits")
    )
    movies = (
        tables.stars.groupBy(F.col("movie_id").alias("id")).agg(F.count(F.lit(1)).alias("credits"))
        .join(tables.movies.select("id"), "id", "left_anti")
        .select(F.lit("movie").alias("kind"), "id", "credits")
    )
    return persons.unionByName(movies)


DANGLING_IDS_SQL = """SELECT 'person' AS kind, person_id AS id, count(*) AS credits FROM stars
WHERE person_id NOT IN (SELECT id FROM people) GROUP BY person_id
UNION ALL
SELECT 'movie' AS kind, movie_id AS id, count(*) AS credits FROM stars
WHERE movie_id NOT IN (SELECT id FROM movies) GROUP BY movie_id"""


def repeated_credits(stars: DataFrame) -> DataFrame:
    """(person_id, movie_id) pairs credited two or more times."""
    return (
        stars.groupBy("person_id", "movie_id").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    )


REPEATED_CREDITS_SQL = """SELECT person_id, movie_id, count(*) AS copies FROM stars
GROUP BY person_id, movie_id HAVING count(*) >= 2"""


def uncredited_people(graph: Graph) -> DataFrame:
    """People rows with no edge."""
    return graph.person.join(graph.edges.select(F.col("person_id").alias("id")), "id", "left_anti").select(
        "id", "name", "birth"
    )


UNCREDITED_PEOPLE_SQL = f"""WITH {EDGES_CTE}
SELECT id, name, birth FROM people WHERE id NOT IN (SELECT person_id FROM edges)"""


def empty_movies(graph: Graph) -> DataFrame:
    """Movies rows with no edge."""
    return graph.movie.join(graph.edges.select(F.col("movie_id").alias("id")), "id", "left_anti").select(
        "id", "title", "year"
    )


EMPTY_MOVIES_SQL = f"""WITH {EDGES_CTE}
SELECT id, title, year FROM movies WHERE id NOT IN (SELECT movie_id FROM edges)"""


TABLE_NULL_COUNTS_SQL = """SELECT 'people' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) - count(id) AS nulls FROM people
UNION ALL SELECT 'people', 'name', count(*), count(*) - count(name) FROM people
UNION ALL SELECT 'people', 'birth', count(*), count(*) - count(birth) FROM people
UNION ALL SELECT 'movies', 'id', count(*), count(*) - count(id) FROM movies
UNION ALL SELECT 'movies', 'title', count(*), count(*) - count(title) FROM movies
UNION ALL SELECT 'movies', 'year', count(*), count(*) - count(year) FROM movies
UNION ALL SELECT 'stars', 'person_id', count(*), count(*) - count(person_id) FROM stars
UNION ALL SELECT 'stars', 'movie_id', count(*), count(*) - count(movie_id) FROM stars"""

LOAD_COUNTS_SQL = f"""WITH {EDGES_CTE}
SELECT (SELECT count(*) FROM people) AS people_rows, (SELECT count(*) FROM movies) AS movie_rows,
       (SELECT count(*) FROM stars) AS star_rows, (SELECT count(*) FROM people) AS person_vertices,
       (SELECT count(*) FROM movies) AS movie_vertices, (SELECT count(*) FROM edges) AS acted_in_edges"""

ORPHAN_CREDITS_SQL = """SELECT person_id, movie_id,
       person_id NOT IN (SELECT id FROM people) AS missing_person,
       movie_id NOT IN (SELECT id FROM movies) AS missing_movie
FROM stars
WHERE person_id NOT IN (SELECT id FROM people) OR movie_id NOT IN (SELECT id FROM movies)"""

NEXT_IDS_SQL = f"""WITH {EDGES_CTE}
SELECT 'Person' AS label, coalesce(max(id), 0) + 1 AS next_id FROM people
UNION ALL SELECT 'Movie', coalesce(max(id), 0) + 1 FROM movies
UNION ALL SELECT 'ACTED_IN', count(*) + 1 FROM edges"""

REBUILD_GRAPH_SQL = f"""WITH {EDGES_CTE}
SELECT 'Person' AS label, count(*) AS elements, coalesce(max(id), 0) + 1 AS next_id FROM people
UNION ALL SELECT 'Movie', count(*), coalesce(max(id), 0) + 1 FROM movies
UNION ALL SELECT 'ACTED_IN', count(*), count(*) + 1 FROM edges"""

ACTED_IN_EDGES_SQL = f"""WITH {EDGES_CTE}
SELECT row_number() OVER (ORDER BY person_id, movie_id) AS edge_no, person_id, movie_id FROM edges"""

PERSON_VERTICES_SQL = """SELECT (1::BIGINT << 48) | id AS gid, id, name, birth,
       json_object('id', id, 'name', name, 'birth', birth)::VARCHAR AS properties
FROM people"""

MOVIE_VERTICES_SQL = """SELECT (2::BIGINT << 48) | id AS gid, id, title, year,
       json_object('id', id, 'title', title, 'year', year)::VARCHAR AS properties
FROM movies"""

EDGE_BUCKETING_SQL = """SELECT person_id, movie_id FROM stars"""
