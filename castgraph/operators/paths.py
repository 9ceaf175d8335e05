"""Graph queries that return whole paths, for graph renderers.

Every query returns one column, ``path``: a struct of ``vertices`` (label, id,
JSON properties) and ``edges`` (label, edge_no, person_id, movie_id) in
pattern order, one row per match.  Edges keep their person-to-movie direction
on backward hops.  Matches are found on edge numbers alone; vertex properties
are joined and encoded only for the rows that survive the limit, so the JSON
work is proportional to the answer, not to the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.functions.graph_values import acted_in_edge, movie_vertex, path_value, person_vertex
from castgraph.operators.tabular import NUMBERED_EDGES_CTE, bridge_edge_paths
from castgraph.plans.graph import Graph


def _person_cols(graph: Graph, prefix: str) -> DataFrame:
    return graph.person.select(
        F.col("id").alias(f"{prefix}_id"), F.col("name").alias(f"{prefix}_name"), F.col("birth").alias(f"{prefix}_birth")
    )


def _movie_cols(graph: Graph, prefix: str) -> DataFrame:
    return graph.movie.select(
        F.col("id").alias(f"{prefix}_id"), F.col("title").alias(f"{prefix}_title"), F.col("year").alias(f"{prefix}_year")
    )


def _pv(prefix: str):
    return person_vertex(F.col(f"{prefix}_id"), F.col(f"{prefix}_name"), F.col(f"{prefix}_birth"))


def _mv(prefix: str):
    return movie_vertex(F.col(f"{prefix}_id"), F.col(f"{prefix}_title"), F.col(f"{prefix}_year"))


def _edge(n: str, p: str, m: str):
    return acted_in_edge(F.col(n), F.col(p), F.col(m))


def _limit(df: DataFrame, order: list[str], limit: int | None) -> DataFrame:
    ordered = df.orderBy(*order)
    return ordered.limit(limit) if limit is not None else ordered


def _one_hop(graph: Graph, edges: DataFrame) -> DataFrame:
    """person-edge-movie paths for the given (edge_no, person_id, movie_id) rows."""
    return (
        edges.join(_person_cols(graph, "p"), F.col("person_id") == F.col("p_id"))
        .join(_movie_cols(graph, "m"), F.col("movie_id") == F.col("m_id"))
        .select(path_value([_pv("p"), _mv("m")], [_edge("edge_no", "person_id", "movie_id")]).alias("path"))
    )


def ego_paths(graph: Graph, person_id: int, limit: int | None = 50) -> DataFrame:
    """One-hop paths from a person to each movie they have an edge to."""
    edges = graph.acted_in.where(F.col("person_id") == F.lit(person_id)).select("edge_no", "person_id", "movie_id")
    return _one_hop(graph, _limit(edges, ["edge_no"], limit))


def first_credit_paths(graph: Graph, limit: int = 50) -> DataFrame:
    """The first ``limit`` one-hop paths of the graph by person id.

    Edge numbers follow (person_id, movie_id) order, so the smallest edge
    numbers are the smallest person ids; a top-k on the stored edges keeps
    only ``limit`` rows per task before a single small merge.
    """
    edges = graph.acted_in.select("edge_no", "person_id", "movie_id")
    return _one_hop(graph, _limit(edges, ["edge_no"], limit))


def costar_edge_pairs(graph: Graph, anchors: DataFrame, costar_filter) -> DataFrame:
    """(e1, anchor_id, movie_id, e2, costar_id) for two different edges into one movie."""
    edges = graph.acted_in.select("edge_no", "person_id", "movie_id")
    first = edges.join(anchors, "person_id", "left_semi").select(
        F.col("edge_no").alias("e1"), F.col("person_id").alias("anchor_id"), "movie_id"
    )
    second = edges.select(F.col("edge_no").alias("e2"), F.col("person_id").alias("costar_id"), "movie_id")
    return first.join(second, "movie_id").where((F.col("e1") != F.col("e2")) & costar_filter).select(
        "e1", "anchor_id", "movie_id", "e2", "costar_id"
    )


def _two_hop(graph: Graph, pairs: DataFrame) -> DataFrame:
    return (
        pairs.join(_person_cols(graph, "a"), F.col("anchor_id") == F.col("a_id"))
        .join(_movie_cols(graph, "m"), F.col("movie_id") == F.col("m_id"))
        .join(_person_cols(graph, "c"), F.col("costar_id") == F.col("c_id"))
        .select(
            path_value(
                [_pv("a"), _mv("m"), _pv("c")],
                [_edge("e1", "anchor_id", "movie_id"), _edge("e2", "costar_id", "movie_id")],
            ).alias("path")
        )
    )


def costar_paths_by_name(graph: Graph, name: str, limit: int | None = 100) -> DataFrame:
    """Two-hop co-star paths from everyone named ``name`` to differently named people."""
    anchors = graph.person.where(F.col("name") == F.lit(name)).select(F.col("id").alias("person_id"))
    others = graph.person.where(F.col("name") != F.lit(name)).select(F.col("id").alias("costar_id"))
    pairs = costar_edge_pairs(graph, anchors, F.lit(True)).join(others, "costar_id", "left_semi")
    return _two_hop(graph, _limit(pairs, ["e1", "e2"], limit))


def costar_paths_by_id(graph: Graph, person_id: int, limit: int | None = 100) -> DataFrame:
    """Two-hop co-star paths from one person to people with another id."""
    anchors = graph.person.where(F.col("id") == F.lit(person_id)).select(F.col("id").alias("person_id"))
    pairs = costar_edge_pairs(graph, anchors, F.col("costar_id") != F.lit(person_id))
    return _two_hop(graph, _limit(pairs, ["e1", "e2"], limit))


def bridge_paths(graph: Graph, source_id: int, target_id: int, limit: int | None = 10) -> DataFrame:
    """Four-hop paths source-m1-bridge-m2-target over four distinct edges."""
    paths = _limit(bridge_edge_paths(graph, source_id, target_id), ["e1", "e2", "e3", "e4"], limit)
    return (
        paths.withColumn("s_key", F.lit(source_id).cast("long"))
        .withColumn("t_key", F.lit(target_id).cast("long"))
        .join(_person_cols(graph, "s"), F.col("s_key") == F.col("s_id"))
        .join(_movie_cols(graph, "x"), F.col("m1") == F.col("x_id"))
        .join(_person_cols(graph, "b"), F.col("bridge_id") == F.col("b_id"))
        .join(_movie_cols(graph, "y"), F.col("m2") == F.col("y_id"))
        .join(_person_cols(graph, "t"), F.col("t_key") == F.col("t_id"))
        .select(
            path_value(
                [_pv("s"), _mv("x"), _pv("b"), _mv("y"), _pv("t")],
                [
                    _edge("e1", "s_id", "m1"),
                    _edge("e2", "b_id", "m1"),
                    _edge("e3", "b_id", "m2"),
                    _edge("e4", "t_id", "m2"),
                ],
            ).alias("path")
        )
    )


def largest_cast_paths(graph: Graph, limit: int | None = 200) -> DataFrame:
    """Person-to-movie paths into the movie with the largest cast.

    The winning movie is one row, so it is broadcast into the edge scan.
    """
    sizes = graph.edges.groupBy("movie_id").agg(F.count(F.lit(1)).alias("cast_size"))
    top = (
        sizes.join(graph.movie.select(F.col("id").alias("movie_id"), "title"), "movie_id")
        .orderBy(F.desc("cast_size"), F.asc("title"), F.asc("movie_id"))
        .limit(1)
        .select("movie_id")
    )
    edges = graph.acted_in.select("edge_no", "person_id", "movie_id").join(F.broadcast(top), "movie_id")
    return _one_hop(graph, _limit(edges.select("edge_no", "person_id", "movie_id"), ["edge_no"], limit))


def path_elements(paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flatten paths into the distinct node and edge lists a renderer loads."""
    nodes = paths.select(F.inline(F.col("path.vertices"))).distinct()
    edges = paths.select(F.inline(F.col("path.edges"))).select("edge_no", "person_id", "movie_id").distinct()
    return nodes, edges


def export_path_elements(paths: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the node and edge lists as JSON files and return them read back."""
    nodes, edges = path_elements(paths)
    base = path.rstrip("/")
    nodes.write.mode("overwrite").json(f"{base}/nodes")
    edges.write.mode("overwrite").json(f"{base}/edges")
    spark = paths.sparkSession
    node_back = spark.read.schema(nodes.schema).json(f"{base}/nodes")
    edge_back = spark.read.schema(edges.schema).json(f"{base}/edges")
    return node_back, edge_back


# DuckDB statements building the same path values, for checking the queries.
_PERSON_V = "{{'label': 'Person', 'id': {p}.id, 'properties': json_object('id', {p}.id, 'name', {p}.name, 'birth', {p}.birth)::VARCHAR}}"
_MOVIE_V = "{{'label': 'Movie', 'id': {m}.id, 'properties': json_object('id', {m}.id, 'title', {m}.title, 'year', {m}.year)::VARCHAR}}"
_EDGE_V = "{{'label': 'ACTED_IN', 'edge_no': {e}.edge_no, 'person_id': {e}.person_id, 'movie_id': {e}.movie_id}}"


def _pv_sql(p: str) -> str:
    return _PERSON_V.format(p=p)


def _mv_sql(m: str) -> str:
    return _MOVIE_V.format(m=m)


def _e_sql(e: str) -> str:
    return _EDGE_V.format(e=e)


EGO_PATHS_SQL = f"""WITH {NUMBERED_EDGES_CTE},
chosen AS (SELECT * FROM numbered WHERE person_id = 102 ORDER BY edge_no LIMIT 50)
SELECT {{'vertices': [{_pv_sql('p')}, {_mv_sql('m')}], 'edges': [{_e_sql('e')}]}} AS path
FROM chosen e JOIN people p ON p.id = e.person_id JOIN movies m ON m.id = e.movie_id"""

FIRST_CREDIT_PATHS_SQL = f"""WITH {NUMBERED_EDGES_CTE},
chosen AS (SELECT * FROM numbered ORDER BY edge_no LIMIT 50)
SELECT {{'vertices': [{_pv_sql('p')}, {_mv_sql('m')}], 'edges': [{_e_sql('e')}]}} AS path
FROM chosen e JOIN people p ON p.id = e.person_id JOIN movies m ON m.id = e.movie_id"""

LARGEST_CAST_PATHS_SQL = f"""WITH {NUMBERED_EDGES_CTE},
top AS (
    SELECT e.movie_id FROM numbered e JOIN movies m ON m.id = e.movie_id
    GROUP BY e.movie_id, m.title ORDER BY count(*) DESC, m.title, e.movie_id LIMIT 1
),
chosen AS (SELECT * FROM numbered WHERE movie_id IN (SELECT movie_id FROM top) ORDER BY edge_no LIMIT 200)
SELECT {{'vertices': [{_pv_sql('p')}, {_mv_sql('m')}], 'edges': [{_e_sql('e')}]}} AS path
FROM chosen e JOIN people p ON p.id = e.person_id JOIN movies m ON m.id = e.movie_id"""

COSTAR_PATHS_BY_ID_SQL = f"""WITH {NUMBERED_EDGES_CTE},
chosen AS (
    SELECT e1.edge_no AS n1, e1.person_id AS a_id, e1.movie_id AS m_id, e2.edge_no AS n2, e2.person_id AS c_id
    FROM numbered e1 JOIN numbered e2 ON e2.movie_id = e1.movie_id AND e2.edge_no <> e1.edge_no
    WHERE e1.person_id = 142 AND e2.person_id <> 142
    ORDER BY n1, n2 LIMIT 100
)
SELECT {{'vertices': [{_pv_sql('a')}, {_mv_sql('m')}, {_pv_sql('c')}],
         'edges': [{{'label': 'ACTED_IN', 'edge_no': x.n1, 'person_id': x.a_id, 'movie_id': x.m_id}},
                   {{'label': 'ACTED_IN', 'edge_no': x.n2, 'person_id': x.c_id, 'movie_id': x.m_id}}]}} AS path
FROM chosen x JOIN people a ON a.id = x.a_id JOIN movies m ON m.id = x.m_id JOIN people c ON c.id = x.c_id"""

COSTAR_PATHS_BY_NAME_SQL = f"""WITH {NUMBERED_EDGES_CTE},
chosen AS (
    SELECT e1.edge_no AS n1, e1.person_id AS a_id, e1.movie_id AS m_id, e2.edge_no AS n2, e2.person_id AS c_id
    FROM numbered e1 JOIN numbered e2 ON e2.movie_id = e1.movie_id AND e2.edge_no <> e1.edge_no
    JOIN people pa ON pa.id = e1.person_id JOIN people pc ON pc.id = e2.person_id
    WHERE pa.name = 'Kestrel Ondavy' AND pc.name <> 'Kestrel Ondavy'
    ORDER BY n1, n2 LIMIT 100
)
SELECT {{'vertices': [{_pv_sql('a')}, {_mv_sql('m')}, {_pv_sql('c')}],
         'edges': [{{'label': 'ACTED_IN', 'edge_no': x.n1, 'person_id': x.a_id, 'movie_id': x.m_id}},
                   {{'label': 'ACTED_IN', 'edge_no': x.n2, 'person_id': x.c_id, 'movie_id': x.m_id}}]}} AS path
FROM chosen x JOIN people a ON a.id = x.a_id JOIN movies m ON m.id = x.m_id JOIN people c ON c.id = x.c_id"""

BRIDGE_PATHS_SQL = f"""WITH {NUMBERED_EDGES_CTE},
chosen AS (
    SELECT e1.edge_no AS n1, e2.edge_no AS n2, e3.edge_no AS n3, e4.edge_no AS n4,
           e1.person_id AS s_id, e2.person_id AS b_id, e4.person_id AS t_id, e1.movie_id AS x_id, e4.movie_id AS y_id
    FROM numbered e1
    JOIN numbered e2 ON e2.movie_id = e1.movie_id
    JOIN numbered e3 ON e3.person_id = e2.person_id
    JOIN numbered e4 ON e4.movie_id = e3.movie_id
    WHERE e1.person_id = 602 AND e4.person_id = 102 AND e2.person_id NOT IN (602, 102)
      AND e2.edge_no <> e3.edge_no AND e1.edge_no <> e4.edge_no
    ORDER BY n1, n2, n3, n4 LIMIT 10
)
SELECT {{'vertices': [{_pv_sql('s')}, {_mv_sql('x')}, {_pv_sql('b')}, {_mv_sql('y')}, {_pv_sql('t')}],
         'edges': [{{'label': 'ACTED_IN', 'edge_no': c.n1, 'person_id': c.s_id, 'movie_id': c.x_id}},
                   {{'label': 'ACTED_IN', 'edge_no': c.n2, 'person_id': c.b_id, 'movie_id': c.x_id}},
                   {{'label': 'ACTED_IN', 'edge_no': c.n3, 'person_id': c.b_id, 'movie_id': c.y_id}},
                   {{'label': 'ACTED_IN', 'edge_no': c.n4, 'person_id': c.t_id, 'movie_id': c.y_id}}]}} AS path
FROM chosen c JOIN people s ON s.id = c.s_id JOIN movies x ON x.id = c.x_id JOIN people b ON b.id = c.b_id
JOIN movies y ON y.id = c.y_id JOIN people t ON t.id = c.t_id"""

PATH_EXPORT_NODES_SQL = f"""WITH {NUMBERED_EDGES_CTE},
pairs AS (
    SELECT e1.person_id AS a_id, e1.movie_id AS m_id, e2.person_id AS c_id
    FROM numbered e1 JOIN numbered e2 ON e2.movie_id = e1.movie_id AND e2.edge_no <> e1.edge_no
    WHERE e1.person_id = 142 AND e2.person_id <> 142
)
SELECT 'Person' AS label, p.id, json_object('id', p.id, 'name', p.name, 'birth', p.birth)::VARCHAR AS properties
FROM people p WHERE p.id IN (SELECT a_id FROM pairs UNION SELECT c_id FROM pairs)
UNION ALL
SELECT 'Movie' AS label, m.id, json_object('id', m.id, 'title', m.title, 'year', m.year)::VARCHAR AS properties
FROM movies m WHERE m.id IN (SELECT m_id FROM pairs)"""

PATH_EXPORT_EDGES_SQL = f"""WITH {NUMBERED_EDGES_CTE},
pairs AS (
    SELECT e1.edge_no AS n1, e1.person_id AS a_id, e1.movie_id AS m_id, e2.edge_no AS n2, e2.person_id AS c_id
    FROM numbered e1 JOIN numbered e2 ON e2.movie_id = e1.movie_id AND e2.edge_no <> e1.edge_no
    WHERE e1.person_id = 142 AND e2.person_id <> 142
)
SELECT DISTINCT n1 AS edge_no, a_id AS person_id, m_id AS movie_id FROM pairs
UNION
SELECT DISTINCT n2, c_id, m_id FROM pairs"""
