"""Column functions for graph values: ids, property maps and paths.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label codes placed above the key bits of a graph id.
LABEL_CODES = {"Person": 1, "Movie": 2, "ACTED_IN": 3}
KEY_BITS = 48
KEY_LIMIT = 1 << KEY_BITS


def graph_id(label: str, key: Column) -> Column:
    """A long id unique across labels: the label code above a 48-bit key.

    The same (label, key) always gives the same id, so rebuilds are stable.
    Keys outside 0..2^48-1 raise instead of wrapping silently.
    """
    key = key.cast("long")
    checked = F.when(
        (key >= 0) & (key < F.lit(KEY_LIMIT)), key
    ).otherwise(F.raise_error(F.concat(F.lit(f"{label} key out of range: "), key.cast("string"))).cast("long"))
    return F.shiftleft(F.lit(LABEL_CODES[label]).cast("long"), KEY_BITS).bitwiseOR(checked)


def properties_json(*cols: str) -> Column:
    """JSON object text of the named columns, keeping nulls as JSON null."""
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def person_vertex(id_col: Column, name: Column, birth: Column) -> Column:
    """A Person vertex value of a path: label, id and properties."""
    props = F.to_json(
        F.struct(id_col.alias("id"), name.alias("name"), birth.alias("birth")), {"ignoreNullFields": "false"}
    )
    return F.struct(F.lit("Person").alias("label"), id_col.alias("id"), props.alias("properties"))


def movie_vertex(id_col: Column, title: Column, year: Column) -> Column:
    """A Movie vertex value of a path: label, id and properties."""
    props = F.to_json(
        F.struct(id_col.alias("id"), title.alias("title"), year.alias("year")), {"ignoreNullFields": "false"}
    )
    return F.struct(F.lit("Movie").alias("label"), id_col.alias("id"), props.alias("properties"))


def acted_in_edge(edge_no: Column, person_id: Column, movie_id: Column) -> Column:
    """An ACTED_IN edge value of a path, always pointing person to movie."""
    return F.struct(
        F.lit("ACTED_IN").alias("label"),
        edge_no.alias("edge_no"),
        person_id.alias("person_id"),
        movie_id.alias("movie_id"),
    )


def path_value(vertices: list[Column], edges: list[Column]) -> Column:
    """A whole match as one value: vertices and edges in pattern order."""
    return F.struct(F.array(*vertices).alias("vertices"), F.array(*edges).alias("edges"))


def next_id(value: Column) -> Column:
    """One past a maximum or a count, and 1 when there is none."""
    return F.coalesce(value.cast("long"), F.lit(0).cast("long")) + F.lit(1)
