"""The three relational tables: declared schemas, readers, checks and sinks.

people(id, name, birth), movies(id, title, year) and stars(person_id,
movie_id) are the relational input of the graph build.  Schemas are declared,
never inferred.  Loaded snapshots are Parquet; deliveries are headed CSV files.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PEOPLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("birth", T.IntegerType(), True),
    ]
)
MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("title", T.StringType(), False),
        T.StructField("year", T.IntegerType(), True),
    ]
)
STARS_SCHEMA = T.StructType(
    [
        T.StructField("person_id", T.LongType(), False),
        T.StructField("movie_id", T.LongType(), False),
    ]
)

SCHEMAS = {"people": PEOPLE_SCHEMA, "movies": MOVIES_SCHEMA, "stars": STARS_SCHEMA}


@dataclass(frozen=True)
class Tables:
    """The loaded people, movies and stars tables."""

    people: DataFrame
    movies: DataFrame
    stars: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"people": self.people, "movies": self.movies, "stars": self.stars}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the declared columns in declared order."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table named ``name`` from ``data_dir``."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df


def read_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Read the people, movies and stars snapshot from ``data_dir``."""
    return Tables(
        people=read_table(spark, data_dir, "people"),
        movies=read_table(spark, data_dir, "movies"),
        stars=read_table(spark, data_dir, "stars"),
    )


def save_tables(tables: Tables, path: str) -> None:
    """Replace the stored tables under ``path``: one Parquet dataset per table.

    Overwrite mode makes reruns idempotent: rows never accumulate.
    """
    for name, df in tables.as_dict().items():
        df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{name}")


def load_tables(spark: SparkSession, path: str) -> Tables:
    """Read tables written by ``save_tables``."""
    base = path.rstrip("/")
    return Tables(
        people=conform(spark.read.parquet(f"{base}/people"), PEOPLE_SCHEMA),
        movies=conform(spark.read.parquet(f"{base}/movies"), MOVIES_SCHEMA),
        stars=conform(spark.read.parquet(f"{base}/stars"), STARS_SCHEMA),
    )


def table_null_counts(tables: Tables) -> DataFrame:
    """Rows and nulls per column of the three tables, one pass per table."""
    parts = []
    for name, df in tables.as_dict().items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            agg.unpivot(["__rows"], cols, "column_name", "nulls").select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.col("__rows").cast("long").alias("rows"),
                F.col("nulls").cast("long").alias("nulls"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def save_bucketed(df: DataFrame, table: str, key: str, buckets: int, path: str) -> None:
    """Store ``df`` as a table bucketed and sorted by ``key``, replacing it.

    Lookups and joins on ``key`` then read one bucket and need no shuffle.
    """
    (
        df.write.mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(table)
    )



def bucketed_credit_layouts(stars: DataFrame, path: str, buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Store credits twice, bucketed by person_id and by movie_id; read both back.

    Each layout replaces any earlier copy.  A lookup of one person (or movie)
    reads a single bucket of the matching layout, and joins on that key need
    no shuffle.  Returns (by_person, by_movie) as read from storage.
    """
    spark = stars.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    base = path.rstrip("/")
    suffix = zlib.crc32(base.encode("utf-8"))
    person_table = f"credits_by_person_{suffix}"
    movie_table = f"credits_by_movie_{suffix}"
    save_bucketed(stars.select("person_id", "movie_id"), person_table, "person_id", n, f"{base}/by_person")
    save_bucketed(stars.select("person_id", "movie_id"), movie_table, "movie_id", n, f"{base}/by_movie")
    return spark.table(person_table), spark.table(movie_table)
