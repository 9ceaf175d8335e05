"""From raw documents to token ids, in stages that are each written and read again.

Every stage takes (spark, docs, data_dir) and returns the documents it keeps,
with the columns of ``documents``; the last one adds their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.llm.bpe import encode_texts
from castgraph.llm.decontamination import contained_items
from castgraph.llm.passages import remove_repeats
from castgraph.llm.quality import quality_scores
from castgraph.llm.similar import similar_documents
from castgraph.session import scratch_path


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    accepted = quality_scores(docs, spark.read.parquet(f"{data_dir}/labels.parquet")).where("predicted = 1")
    return docs.join(accepted.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every group of similar ones."""
    first = similar_documents(docs).where("doc_id = component_id")
    return docs.join(first.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that an earlier one holds; those left without words go.

    A null text comes back empty.  Rows with one doc_id hold one text, which is
    cleaned once for all of them; rows without doc_id go.
    """
    cleaned = remove_repeats(docs, keep_layout=True).where("n_removed = 0 or n_removed < n_words").dropDuplicates(["doc_id"])
    joined = docs.drop("text", "n_chars").join(cleaned.select("doc_id", F.col("kept").alias("text")), "doc_id")
    return joined.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = contained_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def add_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return encode_texts(docs)


STAGES = [
    ("quality", keep_quality),
    ("similar", keep_one_of_similar),
    ("passages", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("tokens", add_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
