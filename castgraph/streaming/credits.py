"""Credits arriving as a stream, turned into graph results as they land.

Credits are read with Structured Streaming from a folder of Parquet files
(new deliveries land as new files).  People and movies are fixed tables
joined to each micro-batch.  No watermark is set: a late credit for an early
movie still counts, so state is kept per movie for the life of the query.

Exactly once across restarts:

* appended outputs (edges, quarantined credits) use the file sink, whose
  commit log lets readers see each micro-batch's files exactly once;
* running counts are written by ``foreachBatch`` into a folder named by the
  batch id, overwritten on replay, so a batch re-run after a stop replaces
  its own output instead of adding to it.  The latest batch holds the totals.

Each ``run_*`` function processes everything available (``availableNow``),
stops, and returns the final result read back from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from castgraph.sources.tables import STARS_SCHEMA

STARS_DDL = "person_id bigint, movie_id bigint"


def credit_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                  max_files_per_batch: int | None = None, recursive: bool = False) -> DataFrame:
    """A stream of (person_id, movie_id) credits from Parquet files in ``folder``.

    With ``recursive``, files in sub-folders count too, so a delivery may land
    as a folder of part files.
    """
    reader = spark.readStream.schema(STARS_SCHEMA).option("pathGlobFilter", pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder).select("person_id", "movie_id")


def _known(people: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    return people.select(F.col("id").alias("person_id")), movies.select(F.col("id").alias("movie_id"))


def stream_edges(credits: DataFrame, people: DataFrame, movies: DataFrame) -> DataFrame:
    """Credits whose person and movie exist: stream-static semi-joins."""
    person_ids, movie_ids = _known(people, movies)
    return credits.join(person_ids, "person_id", "left_semi").join(movie_ids, "movie_id", "left_semi")


def stream_orphans(credits: DataFrame, people: DataFrame, movies: DataFrame) -> DataFrame:
    """Credits naming an unknown person or movie, with which end is unknown."""
    person_ids, movie_ids = _known(people, movies)
    flagged = (
        credits.join(person_ids.withColumn("__p", F.lit(True)), "person_id", "left")
        .join(movie_ids.withColumn("__m", F.lit(True)), "movie_id", "left")
    )
    return flagged.where(F.col("__p").isNull() | F.col("__m").isNull()).select(
        "person_id",
        "movie_id",
        F.col("__p").isNull().alias("missing_person"),
        F.col("__m").isNull().alias("missing_movie"),
    )


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def _append(df: DataFrame, sink: str, checkpoint: str) -> None:
    query = (
        df.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def _by_batch(df: DataFrame, sink: str, checkpoint: str, mode: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(
            f"{sink}/batch_id={batch_id}"
        )

    # A stream without credits has no batches; this empty one gives readers the columns.
    df.sparkSession.createDataFrame([], df.schema).write.mode("overwrite").parquet(f"{sink}/batch_id=-1")
    query = (
        df.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def run_acted_in_edges(credits: DataFrame, people: DataFrame, movies: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Append edges to ``sink`` as credits arrive; return the stored edges."""
    _append(stream_edges(credits, people, movies), sink, checkpoint)
    return credits.sparkSession.read.schema(STARS_SCHEMA).parquet(sink).select("person_id", "movie_id")


def run_orphan_credits(credits: DataFrame, people: DataFrame, movies: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Divert credits with an unknown end into the quarantine table ``sink``."""
    _append(stream_orphans(credits, people, movies), sink, checkpoint)
    schema = f"{STARS_DDL}, missing_person boolean, missing_movie boolean"
    return credits.sparkSession.read.schema(schema).parquet(sink)


def run_cast_sizes(credits: DataFrame, people: DataFrame, movies: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Keep each movie's cast size current; return the final sizes with titles.

    The per-movie count is a stateful streaming aggregate (update mode): each
    micro-batch writes the movies whose count changed.  The final size of a
    movie is its row from the latest batch that touched it.
    """
    counts = stream_edges(credits, people, movies).groupBy("movie_id").agg(F.count(F.lit(1)).alias("cast_size"))
    _by_batch(counts, sink, checkpoint, "update")
    spark = credits.sparkSession
    latest = (
        spark.read.parquet(sink)
        .groupBy("movie_id")
        .agg(F.max_by("cast_size", "batch_id").alias("cast_size"))
    )
    titles = movies.select(F.col("id").alias("movie_id"), "title", "year")
    return latest.join(titles, "movie_id").select("movie_id", "title", "year", F.col("cast_size").cast("long"))


def run_load_counts(credits: DataFrame, people: DataFrame, movies: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Running credits read against edges made; one row after the stream."""
    person_ids, movie_ids = _known(people, movies)
    flagged = (
        credits.join(person_ids.withColumn("__p", F.lit(1)), "person_id", "left")
        .join(movie_ids.withColumn("__m", F.lit(1)), "movie_id", "left")
        .select((F.col("__p").isNotNull() & F.col("__m").isNotNull()).cast("long").alias("is_edge"))
    )
    totals = flagged.agg(F.count(F.lit(1)).alias("star_rows"), F.sum("is_edge").alias("acted_in_edges"))
    _by_batch(totals, sink, checkpoint, "complete")
    spark = credits.sparkSession
    latest = [F.max_by(name, "batch_id").alias(name) for name in ("star_rows", "acted_in_edges")]
    last = spark.read.parquet(sink).agg(*latest).select(F.coalesce("star_rows", F.lit(0)).alias("star_rows"), "acted_in_edges")
    return last.select(
        F.col("star_rows").cast("long"),
        F.coalesce(F.col("acted_in_edges"), F.lit(0)).cast("long").alias("acted_in_edges"),
        (F.col("star_rows") - F.coalesce(F.col("acted_in_edges"), F.lit(0))).cast("long").alias("orphan_credits"),
    )


STREAMING_CAST_SIZES_SQL = """WITH edges AS (
    SELECT s.person_id, s.movie_id FROM stars s
    WHERE s.person_id IN (SELECT id FROM people) AND s.movie_id IN (SELECT id FROM movies)
)
SELECT e.movie_id, m.title, m.year, count(*) AS cast_size
FROM edges e JOIN movies m ON m.id = e.movie_id
GROUP BY e.movie_id, m.title, m.year"""

STREAMING_ACTED_IN_EDGES_SQL = """SELECT s.person_id, s.movie_id FROM stars s
WHERE s.person_id IN (SELECT id FROM people) AND s.movie_id IN (SELECT id FROM movies)"""

STREAMING_LOAD_COUNTS_SQL = """SELECT count(*) AS star_rows,
       count(*) FILTER (WHERE person_id IN (SELECT id FROM people) AND movie_id IN (SELECT id FROM movies)) AS acted_in_edges,
       count(*) FILTER (WHERE person_id NOT IN (SELECT id FROM people) OR movie_id NOT IN (SELECT id FROM movies)) AS orphan_credits
FROM stars"""

STREAMING_ORPHAN_CREDITS_SQL = """SELECT person_id, movie_id,
       person_id NOT IN (SELECT id FROM people) AS missing_person,
       movie_id NOT IN (SELECT id FROM movies) AS missing_movie
FROM stars
WHERE person_id NOT IN (SELECT id FROM people) OR movie_id NOT IN (SELECT id FROM movies)"""
