"""Score texts by how much better a target language model predicts them than a background one.

Both are word-pair models over every word of both corpora with the same
smoothing, so their losses on a token can be compared: the score is the mean of
target loss minus background loss.  Lower means closer to the target texts.

The counts of the most frequent words are sent to all tasks, and the pairs that
end with such a word are dealt out by pair.  All others are dealt out by their
second word, so that a shard counts its words itself, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castgraph.llm import shards
from castgraph.llm.words import Words, mix, slices

#: At most so many words have their counts sent to all tasks; any other word is rarer than one in so many.
FREQUENT = 65_000
#: Weight of the single-word estimate against the counts of a pair.
SMOOTHING = 100.0
_TARGET = -(2**62)
#: Stands before the first word of a text.
_START = np.uint64(0)
#: Set in a packed context if the word ends its text, so that none follows it.
_LAST = np.uint64(1)
_PAIR = np.dtype([("before", "<u8"), ("word", "<u8")])


@dataclass
class WordCounts:
    """Word counts in the background (0) and the target (1).

    ``frequent`` has the hashes of the most frequent words, ascending, and
    ``counts`` a row for each corpus with their counts.  ``total``, ``distinct``
    and ``texts`` are over all words and all texts that have any.
    """

    frequent: np.ndarray
    counts: np.ndarray
    total: np.ndarray
    distinct: np.ndarray
    texts: np.ndarray

    def share(self, counts: np.ndarray) -> np.ndarray:
        """The single-word estimates of both models for words with such ``counts``.

        Each corpus leaves as much room for words it lacks as it has different
        ones, and fills it by the shares of both corpora together.
        """
        room = (self.distinct + 1)[:, None]
        return (counts + room * (counts.sum(axis=0) / self.total.sum())) / (self.total[:, None] + room)


def count_words(texts: DataFrame) -> WordCounts:
    """Count the words of ``texts`` (text, target); only the most frequent ones and the totals reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=8_000_000):
                words = Words(part.column("text"), lower=True)
                hashes, at = np.unique(np.append(words.hashes(), np.full((words.count > 0).sum(), _START)), return_inverse=True)
                target = part.column("target").to_numpy(zero_copy_only=False)
                target = np.append(target[words.text_of], target[words.count > 0])
                counts = [np.bincount(at[flags], minlength=len(hashes)) for flags in (~target, target)]
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), *map(pa.array, counts)], ["word", "background", "target"])

    counted = texts.mapInArrow(count, "word long, background long, target long").groupBy("word")
    counted = counted.agg(F.sum("background").alias("background"), F.sum("target").alias("target")).persist()
    words, kinds = F.col("word") != int(_START), ("background", "target")
    sums = [F.sum(F.when(words, F.col(k))) for k in kinds] + [F.count_if(words & (F.col(k) > 0)) for k in kinds] + [F.sum(F.when(~words, F.col(k))) for k in kinds]
    total, distinct, n_texts = np.array([n or 0 for n in counted.agg(*sums).first()], float).reshape(3, 2)
    # Words go by steps of frequency, 2 % each, so that the driver gets one row for each step and then the frequent words alone.
    step = F.floor(50 * F.log(F.col("background") + F.col("target")))
    lowest, size = 1 << 30, 0
    for row in sorted(counted.where(words).groupBy(step.alias("step")).count().collect(), reverse=True):
        size += row["count"]
        if size > FREQUENT:
            break
        lowest = row.step
    rows = counted.where(words & (step >= lowest)).collect()
    counted.unpersist()
    hashes = np.array([row.word for row in rows], np.int64).view(np.uint64)
    turn = np.argsort(hashes)
    counts = np.array([(row.background, row.target) for row in rows], float).reshape(-1, 2)[turn].T
    return WordCounts(hashes[turn], counts, total, distinct, n_texts)


def entropy_difference(docs: DataFrame, target: DataFrame) -> DataFrame:
    """doc_id, n_tokens and ``score`` of every row of ``docs``; ``target`` needs a column ``text``.

    All of ``docs`` train the background model and all of ``target`` the other,
    but a text is scored without its own word pairs in the background.
    A null or empty text has 0 tokens and a null score.  Rows without doc_id
    are left out; a doc_id should name one text, and repeated rows score alike.
    """
    n_shards = shards.shard_count(docs.sparkSession)
    n_results = n_shards // 2  # the sums of texts take far less room than their pairs
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    texts = docs.withColumn("target", F.lit(False)).union(target.select(F.lit(_TARGET), "text", F.lit(True)))
    known = count_words(texts)
    model = docs.sparkSession.sparkContext.broadcast(known)
    width = np.uint64(max(len(known.frequent), 1).bit_length() + 1)  # bits for the number of a frequent word and _LAST
    low = (np.uint64(1) << width) - np.uint64(1)
    first_context = np.subtract(*np.log(known.texts + SMOOTHING)[::-1])

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = model.value.frequent
        for batch in batches:
            for part in slices(batch):
                words = Words(part.column("text"), lower=True)
                hashes = words.hashes()
                if not len(hashes):
                    continue
                ids = part.column("doc_id").to_numpy()
                before = np.append(_START, hashes[:-1])
                before[words.first[:-1][words.count > 0]] = _START
                last = np.zeros(len(hashes), np.uint64)
                last[words.first[1:][words.count > 0] - 1] = _LAST
                at = np.searchsorted(frequent, hashes)
                often = np.append(frequent, _START)[at] == hashes
                often &= at < len(frequent)
                # A frequent word's number and its context fit one value: the low bits of the context's hash give way.
                pairs = (before & ~low | at.astype(np.uint64) << _LAST)[often]
                if len(pairs):
                    yield shards.pack((mix(pairs) % np.uint64(n_shards)).astype(np.int64), words.text_of[often], ids, pairs | last[often])
                rare = np.empty(len(hashes) - len(pairs), _PAIR)
                rare["before"], rare["word"] = (before & ~_LAST | last)[~often], hashes[~often]
                if len(rare):
                    shard = (mix(rare["word"]) % np.uint64(n_shards)).astype(np.int64) + n_shards
                    yield shards.pack(shard, words.text_of[~often], ids, rare)

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        if key[0].as_py() < n_shards:
            ids, packed = shards.unpack(table, np.uint64)
            follows, pairs = packed & _LAST == 0, packed & ~_LAST
            word, counts = (packed & low) >> _LAST, model.value.counts
        else:
            ids, packed = shards.unpack(table, _PAIR)
            follows, pairs = packed["before"] & _LAST == 0, mix(packed["word"] + mix(packed["before"] & ~_LAST))
            names, word = np.unique(packed["word"], return_inverse=True)
            counts = np.stack([np.bincount(word[own], minlength=len(names)) for own in (ids != _TARGET, ids == _TARGET)])
        own = ids != _TARGET
        names, at = np.unique(pairs, return_inverse=True)
        seen = [np.bincount(at[flags], minlength=len(names)) for flags in (own, ~own)]
        ids, at, word, follows = ids[own], at[own], word[own].astype(np.int64), follows[own]
        # A text must not vouch for itself, so its own pairs don't count in the background.
        _, owner = np.unique(ids, return_inverse=True)
        _, alike, times = np.unique(owner * len(names) + at, return_inverse=True, return_counts=True)
        others = seen[0][at] - times[alike]
        single = SMOOTHING * model.value.share(counts)
        # A token's loss has a part for its pair, and one for its context that the context's own shard adds.
        context = np.subtract(*np.log(counts + SMOOTHING)[::-1])
        loss = np.log((others + single[0][word]) / (seen[1][at] + single[1][word])) + context[word] * follows
        ids = np.unique(ids)
        sums = np.bincount(owner, weights=loss, minlength=len(ids))
        values = np.stack((sums.astype("<f4").view("<u4"), np.bincount(owner, minlength=len(ids)).astype("<u4")), 1)
        return pa.Table.from_batches([shards.pack(ids % n_results, np.arange(len(ids)), ids, values.view(np.uint64).ravel())])

    def total(table: pa.Table) -> pa.Table:
        ids, values = shards.unpack(table, np.uint64)
        ids, owner = np.unique(ids, return_inverse=True)
        difference, n = values.view("<u4").reshape(-1, 2).T
        n_tokens = np.bincount(owner, weights=n).astype(np.int64)
        difference = np.bincount(owner, weights=np.ascontiguousarray(difference).view("<f4"))
        return pa.table({"doc_id": ids, "n_tokens": n_tokens, "difference": difference})

    sent = texts.select("doc_id", "text").mapInArrow(scatter, shards.SCHEMA)
    sums = sent.groupBy("shard").applyInArrow(compare, shards.SCHEMA)
    scores = sums.groupBy("shard").applyInArrow(total, "doc_id long, n_tokens long, difference double")
    # Repeated rows were summed up together.
    rows = docs.select("doc_id", F.count("*").over(Window.partitionBy("doc_id")).alias("copies")).join(scores, "doc_id", "left")
    n_tokens = F.coalesce((F.col("n_tokens") / F.col("copies")).cast("long"), F.lit(0))
    score = (F.col("difference") / F.col("copies") + float(first_context)) / n_tokens
    return rows.select("doc_id", n_tokens.alias("n_tokens"), F.when(n_tokens > 0, score).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close each text of ``documents`` in ``data_dir`` is to the texts of ``conversations``."""
    return entropy_difference(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/conversations.parquet"))
