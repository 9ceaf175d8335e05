"""Exact token totals for every context limit, from a histogram of encoded lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castgraph.llm.bpe import _codec, read_vocabulary
from castgraph.llm.words import slices
from castgraph.session import checkpoint_dir

#: Lengths whose sums are taken together before those of longer ones are added.
BLOCK = 1024


def encoded_lengths(docs: DataFrame, path: str | None = None) -> DataFrame:
    """The token count of every row's whole text, as ``n_tokens``; null and empty texts have 0."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary.value)
        for batch in batches:
            for part in slices(batch):
                lengths = [len(ids) // 4 for ids in codec.encode(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["n_tokens"])

    return docs.select("text").mapInArrow(count, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per length that occurs, with sums over all longer documents.

    ``docs`` have exactly ``n_tokens``; ``docs_longer`` and ``tokens_longer``
    sum up the longer ones.  ``truncated_total`` is what remains of the corpus
    when every document is cut to ``n_tokens``, and ``share_within`` the part
    of documents that fit whole: the length is the quantile of that share.
    An empty table gives no rows.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count("*").alias("docs")).withColumn("block", F.expr(f"n_tokens div {BLOCK}"))
    checkpoint_dir(lengths.sparkSession)
    # Read twice below; without this, every text would be encoded twice.
    counts = counts.withColumn("tokens", F.col("n_tokens") * F.col("docs")).checkpoint()
    blocks = counts.groupBy("block").agg(F.sum("docs").alias("d"), F.sum("tokens").alias("t"))
    # One row per thousand lengths: as many as the longest text needs, whatever the number of texts.
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_docs"),
        F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
        F.sum("d").over(everything).alias("all_docs"),
        F.sum("t").over(everything).alias("all_tokens"),
    )
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    sums = counts.join(blocks, "block").select(
        "n_tokens",
        "docs",
        (F.coalesce(F.sum("docs").over(longer), F.lit(0)) + F.col("later_docs")).alias("docs_longer"),
        (F.coalesce(F.sum("tokens").over(longer), F.lit(0)) + F.col("later_tokens")).alias("tokens_longer"),
        "all_docs",
        "all_tokens",
    )
    return sums.select(
        "n_tokens",
        "docs",
        "docs_longer",
        "tokens_longer",
        (F.col("all_tokens") - F.col("tokens_longer") + F.col("n_tokens") * F.col("docs_longer")).alias("truncated_total"),
        (1 - F.col("docs_longer") / F.col("all_docs")).alias("share_within"),
    )


def truncated_totals(histogram: DataFrame, limits: DataFrame) -> DataFrame:
    """Tokens left at each context limit of ``limits`` (column ``max_tokens``), occurring length or not.

    ``limits`` is a short list of limits that a user asks about.
    """
    part = F.least("n_tokens", "max_tokens") * F.col("docs")
    return F.broadcast(limits.distinct()).join(histogram).groupBy("max_tokens").agg(F.sum(part).alias("tokens"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length histogram of the ``documents`` table in ``data_dir`` with its suffix sums."""
    return length_histogram(encoded_lengths(spark.read.parquet(f"{data_dir}/documents.parquet")))
