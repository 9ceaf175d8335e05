"""Labelled training rows and the fold that is held out from training."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows whose crc32(doc_id as text) mod 4 has this value never train a model.
HELD_OUT = 2


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the held-out fold."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == HELD_OUT


def training_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[DataFrame, np.ndarray]:
    """Texts with labels for training: ``text`` and ``label`` of up to ``per_class`` documents of each class.

    Also returns how many labelled documents a sampled one of class 0 and of
    class 1 stands for, since the sample alone does not show how common they are.
    Rows are taken in the order of a hash of doc_id, so any table gives the
    same sample again.  Repeated ids count once; held-out rows never enter.
    """
    known = labels.where(~held_out(F.col("doc_id"))).select("doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
    sizes = {row.label: row["count"] for row in known.where("label in (0, 1)").groupBy("label").count().collect()}
    taken = [
        known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)
    ]
    chosen = F.broadcast(taken[0].unionByName(taken[1]))  # at most 2 * per_class rows of two numbers
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").dropDuplicates(["doc_id"]).select("text", "label")
    return sample, np.array([max(sizes.get(value, 0) / per_class, 1.0) for value in (0, 1)])
