"""Find benchmark items inside training texts by MinHash containment search.

An item is short and a text may be long, so the two cannot be compared by the
similarity of whole signatures.  Each item is therefore known by its smallest
shingle hashes: as many as its size class needs so that a text holding enough
of the item must hold one of them.  Texts probe that small index, and exact
shingle containment settles every pair found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
#: The index goes to every executor as long as it has no more rows than this; a larger one is joined by shuffle.
BROADCAST_ROWS = 500_000


def text_words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1))


def shingles(words: Column, size: int) -> Column:
    """Distinct hashes of all runs of ``size`` words; empty for fewer words."""
    hashed = lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size)))
    return F.when(F.size(words) >= size, F.array_distinct(F.transform(F.sequence(F.lit(0), F.size(words) - size), hashed))).otherwise(
        F.array().cast("array<bigint>")
    )


def _text_shingles(text: Column, lengths: list[int]) -> Column:
    """The text's shingles of all ``lengths``; the one-element array has its words found only once."""
    return F.flatten(F.flatten(F.transform(F.array(text_words(text)), lambda words: F.array(*(shingles(words, n) for n in lengths)))))


def item_shingles(items: DataFrame) -> DataFrame:
    """item_id, the words per shingle and the shingle set of each item.

    An item of fewer than five words is one shingle of all its words; one
    without words (or null) cannot be found and has no row.  Items that
    repeat count once.
    """
    words = items.select("item_id", text_words(F.col("text")).alias("words")).where("size(words) > 0").dropDuplicates(["item_id", "words"])
    length = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    sets = F.coalesce(*(F.when(length == n, shingles(F.col("words"), n)) for n in range(1, SHINGLE_WORDS + 1)))
    return words.select("item_id", length.alias("length"), sets.alias("item_set"))


def signature_index(items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The smallest hashes of each item: one more than a text may miss of an item of that size."""
    size = F.size("item_set")
    spare = size - F.ceil(size * F.lit(containment) - 1e-9).cast("int")
    return items.select("item_id", F.explode(F.slice(F.array_sort("item_set"), 1, spare + 1)).alias("shingle"))


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of doc_id and item_id where the text holds at least ``containment`` of the item's shingles.

    Every text is searched whole.  Null or empty texts hold nothing.  A pair
    appears once, with its ``containment`` (the highest, if ids repeat).
    """
    known = item_shingles(items)
    lengths = [row.length for row in known.select("length").distinct().collect()]  # at most five numbers
    index = signature_index(known, containment)
    small = index.count() <= BROADCAST_ROWS
    lengths = sorted(lengths) or [SHINGLE_WORDS]
    held = _text_shingles(F.col("text"), lengths)
    probes = docs.select("doc_id", F.explode(held).alias("shingle"))
    found = probes.join(F.broadcast(index) if small else index, "shingle").select("doc_id", "item_id").distinct()
    pairs = found.join(F.broadcast(known) if small else known, "item_id")
    shared = F.size(F.array_intersect(held, "item_set")) / F.size("item_set")
    exact = docs.select("doc_id", "text").join(pairs, "doc_id").select("doc_id", "item_id", shared.alias("containment")).where(F.col("containment") >= containment - 1e-9)
    return exact.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items inside the ``documents`` table in ``data_dir``."""
    return contained_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
