"""Approximate nearest neighbours by multiprobe p-stable hashing.

A hash function cuts a random line into slots of equal width; the slots that a
vector falls into on several lines name its bucket.  There are few tables of
buckets.  Instead of more tables, a query visits more buckets: its own one and
those around it, in falling order of the chance that they hold a vector at a
given distance, until the chances add up to the wanted success.

That distance is known for each query.  A first visit, to its own bucket and to
a common sample, finds as many vectors as are asked for, and the last of them
bounds how far away the true neighbours can be.  Close neighbours so take few
buckets and scattered vectors many, whatever the table's size.  All candidates
are compared by their exact distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castgraph.llm.vectors import comparable, finite, matrix
from castgraph.session import checkpoint_dir

#: Tables of buckets, and how many vectors a bucket should hold on average.
TABLES = 2
BUCKET = 8192
#: Vectors that every query is compared with; the slots' width is fitted on them.
COMMON = 4096
#: Chance of finding a neighbour that is as far away as the first visit allows.
SUCCESS = 0.97
#: A bucket with more vectors or queries is compared in parts of this size.
PART = 16384
#: Queries whose distances to a part are held in memory at once.
BATCH = 128

_erf = np.vectorize(math.erf, otypes=[float])


class Slots:
    """Hash functions for vectors that look like ``sample``, a table of ``size`` vectors."""

    def __init__(self, sample: np.ndarray, size: int) -> None:
        rng = np.random.default_rng(7)
        # A slot as wide as two standard deviations tells about one bit.
        self.functions = max(0, math.ceil(math.log2(max(size, 1) / BUCKET)))
        self.width = 2 * math.sqrt(sample.var(axis=0).sum()) or 1.0
        self.lines = rng.normal(size=(sample.shape[1], TABLES * self.functions))
        self.shift = rng.random(TABLES * self.functions)
        self.salt = rng.integers(1, 2**62, self.functions, dtype=np.uint64)

    def places(self, vectors: np.ndarray) -> np.ndarray:
        """Where each vector lies on the lines of each table, in slots."""
        return (vectors @ self.lines / self.width + self.shift).reshape(len(vectors), TABLES, self.functions)

    def buckets(self, places: np.ndarray) -> np.ndarray:
        """The number of the bucket around each place."""
        return (np.floor(places).astype(np.int64).view(np.uint64) * self.salt).sum(axis=-1, dtype=np.uint64).view(np.int64)

    def visits(self, place: np.ndarray, distance: float, success: float) -> np.ndarray:
        """Buckets of one table around ``place``, likeliest first, that hold a vector at ``distance`` with chance ``success``."""
        # On a random line, two vectors lie apart by their distance times a normal variable.
        distance = max(distance, 1e-9 * self.width)
        reach = math.ceil(5 * distance / self.width)
        steps = np.arange(-reach, reach + 2)
        edges = (np.floor(place)[:, None] + steps - place[:, None]) * (self.width / distance / math.sqrt(2))
        chances = np.diff(_erf(edges) / 2, axis=1)
        slots = (np.floor(place).astype(np.int64)[:, None] + steps[:-1]).view(np.uint64) * self.salt[:, None]
        least = 0.01
        while True:
            chance, bucket = np.ones(1), np.zeros(1, np.uint64)
            for p, slot in zip(chances, slots):
                chance, bucket = np.multiply.outer(chance, p).ravel(), np.add.outer(bucket, slot).ravel()
                likely = chance >= least
                chance, bucket = chance[likely], bucket[likely]
            if chance.sum() >= success:
                turn = np.argsort(-chance, kind="stable")
                return bucket[turn[: np.searchsorted(np.cumsum(chance[turn]), success) + 1]].view(np.int64)
            least /= 4


def _nearest(k: int):
    """A function that compares the vectors of a bucket with its visitors."""

    def compare(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(rows) and len(queries):
            ids, vectors = rows["vec_id"].to_numpy(), matrix(rows["vector"])
            names, asked, within = queries["query_id"].to_numpy(), matrix(queries["vector"]), queries["distance"].to_numpy()
            squares = (vectors**2).sum(axis=1)
            for start in range(0, len(names), BATCH):
                some = asked[start : start + BATCH]
                rough = squares - 2 * some @ vectors.T + (some**2).sum(axis=1)[:, None]
                for i, line in enumerate(rough, start):
                    best, score = _first(k, ids, vectors, line, names[i], asked[i], within[i])
                    found.append((np.full(len(best), names[i]), best, score))
        return pa.table([np.concatenate(x) for x in zip(*found)], names=["query_id", "vec_id", "score"])

    return compare


def _first(k: int, ids: np.ndarray, vectors: np.ndarray, rough: np.ndarray, name: int, query: np.ndarray, within: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest other ids within a distance, ties to the smaller id, given rough squared distances."""
    blur = 1e-12 * (float(query @ query) + np.abs(rough).max()) * len(query)
    many = k + 1
    while True:
        limit = np.partition(rough, many - 1)[many - 1] if many < len(rough) else np.inf
        near = np.flatnonzero(rough <= min(limit, within**2) + blur)
        near = near[ids[near] != name]
        score = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
        near, score = near[score <= within], score[score <= within]
        turn = np.lexsort((ids[near], score))
        _, first = np.unique(ids[near][turn], return_index=True)
        first = turn[np.sort(first)[:k]]
        if len(first) == k or limit >= within**2:
            return ids[near][first], score[first]
        many *= 4  # repeated ids took the places


def _compared(rows: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, vec_id, score: the ``k`` nearest rows to each query in each bucket that it visits."""
    keys = ["table", "bucket"]

    def parts(of: DataFrame, name: str) -> DataFrame:
        # One row for each PART rows at most, so it can be broadcast.
        return F.broadcast(of.groupBy(keys).agg(F.count("*").alias("n")).where(F.col("n") > PART).select(*keys, F.ceil(F.col("n") / PART).alias(name)))

    row_parts, query_parts = parts(rows, "row_parts"), parts(queries, "query_parts")

    def dealt(of: DataFrame, name: str, own: str, other: str) -> DataFrame:
        among, every = F.coalesce(own, F.lit(1)), F.coalesce(other, F.lit(1))
        sized = of.join(row_parts, keys, "left").join(query_parts, keys, "left")
        part = F.pmod(F.xxhash64(name), among).alias(own.replace("parts", "part"))
        return sized.select(*of.columns, part, F.explode(F.sequence(F.lit(0).cast("long"), every - 1)).alias(other.replace("parts", "part")))

    keys_of_part = [*keys, "row_part", "query_part"]
    left = dealt(rows, "vec_id", "row_parts", "query_parts").groupBy(keys_of_part)
    right = dealt(queries, "query_id", "query_parts", "row_parts").groupBy(keys_of_part)
    return left.cogroup(right).applyInArrow(_nearest(k), "query_id long, vec_id long, score double")


def _ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of all that was found for each query, with their rank."""
    once = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest ``vectors`` to each of ``queries``, by Euclidean distance: query_id, rank, vec_id, score.

    Both tables have vec_id and vector; a query never finds its own id.  Ties go
    to the smaller id.  Rows without an id and vectors that are null, zero, not
    finite or of another length than most take no part.  Vectors that repeat an
    id count as one item, as near as the nearest of them.  Every query finds
    ``k`` rows, or all if there are fewer.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    nonzero = F.exists("vector", lambda x: x != 0)
    known, size, length = comparable(vectors.select("vec_id", "vector").where(nonzero))
    if not size:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # About twice as many rows as wanted pass the hash, so that few are sorted.
    passing = F.pmod(F.xxhash64("vec_id"), F.lit(2**30)) < int(min(1.0, 2 * COMMON / size) * 2**30)
    common = known.where(passing).orderBy(F.xxhash64("vec_id"), "vec_id").limit(COMMON).checkpoint()
    slots = Slots(matrix(common.toArrow()["vector"]).reshape(-1, length), size)
    vector_type = known.schema["vector"].dataType.simpleString()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = slots.buckets(slots.places(matrix(batch.column("vector"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(buckets), pa.list_(pa.int64()))], ["vec_id", "vector", "buckets"])

    def look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = slots.places(matrix(batch.column("vector")))
            rows, tables, buckets = [], [], []
            for i, distance in enumerate(batch.column("distance").to_numpy()):
                for table in range(TABLES):
                    found = slots.visits(places[i, table], distance, 1 - (1 - SUCCESS) ** (1 / TABLES))
                    rows.append(np.full(len(found), i))
                    tables.append(np.full(len(found), table, np.int32))
                    buckets.append(found)
            if rows:
                visits = batch.take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays(
                    [*visits.columns, pa.array(np.concatenate(tables)), pa.array(np.concatenate(buckets))], [*visits.schema.names, "table", "bucket"]
                )

    index = known.mapInArrow(place, f"vec_id long, vector {vector_type}, buckets array<long>").checkpoint()
    placed = index.select("vec_id", "vector", F.posexplode("buckets").alias("table", "bucket"))
    everywhere = [F.lit(-1).alias("table"), F.lit(0).cast("long").alias("bucket")]
    rows = placed.union(common.select("vec_id", "vector", *everywhere))

    asked = queries.where(F.col("vec_id").isNotNull() & finite(F.col("vector")) & nonzero & (F.size("vector") == length))
    asked = asked.select("vec_id", F.col("vector").cast(vector_type))
    home = asked.mapInArrow(place, f"query_id long, vector {vector_type}, buckets array<long>")
    start = home.select("query_id", "vector", F.lit(float("inf")).alias("distance"), F.posexplode(F.array(F.lit(0), F.col("buckets")[0])).alias("table", "bucket"))
    first = _compared(rows.where("table < 1"), start.withColumn("table", F.col("table") - 1), k)
    bound = _ranked(first, k).where(F.col("rank") == k).select("query_id", F.col("score").alias("distance"))
    # Queries that have fewer neighbours than asked for look as far as the sample reaches.
    bounded = asked.withColumnRenamed("vec_id", "query_id").join(bound, "query_id", "left").fillna({"distance": 4 * slots.width}).checkpoint()
    around = bounded.mapInArrow(look_around, f"query_id long, vector {vector_type}, distance double, table int, bucket long")
    found = _compared(rows, around.union(bounded.select("*", *everywhere)), k)
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors to each of the ``embeddings`` whose vec_id is divisible by 100."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
