"""Similarity join of texts on word shingles, by signature trees.

Two texts are linked when the Jaccard similarity of their shingle sets reaches
a threshold.  Texts with equal sets form one class and are compared once.

A prefix filter brings together the classes that may be linked: each is known
by the rarest of its smallest shingle hashes, and classes that share one of
them meet in a block.  Within a block, the shingles that several members hold
get a bit each.  Tree nodes carry the united bits and the size range of their
members; pairs of nodes are followed down only while their common bits allow a
link and their members are not connected already.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.llm import shards
from castgraph.llm.words import Words, mix, slices
from castgraph.operators.components import smallest_reachable
from castgraph.session import checkpoint_dir

SHINGLE_WORDS = 5
PERCENT = 80
#: A larger block is compared in chunks of about this many members.
CHUNK = 1000
FAN_OUT = 16


class ShingleSets:
    """The distinct shingle hashes of each text, ascending, with ``first`` for where a text's begin."""

    def __init__(self, texts: pa.Array, size: int) -> None:
        words = Words(texts, lower=True)
        starts, hashes = words.windows(size, short=True)
        owner = words.text_of[starts]
        turn = np.lexsort((hashes, owner))
        owner, hashes = owner[turn], hashes[turn]
        new = np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1]))[: len(owner)]
        self.owner, self.hashes = owner[new], hashes[new]
        self.first = np.searchsorted(self.owner, np.arange(len(texts) + 1))
        self.size = np.diff(self.first)

    def classes(self) -> np.ndarray:
        """A number for each text's set."""
        sums = np.append(np.uint64(0), np.cumsum(mix(self.hashes), dtype=np.uint64))
        return mix(sums[self.first[1:]] - sums[self.first[:-1]] + mix(self.size.astype(np.uint64))).view(np.int64)


def spare(size: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles of a set may be missing from a set linked with it."""
    return size - -(-percent * size // 100)


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = ShingleSets(part.column("text"), size)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets.size), pa.array(sets.classes())], ["doc_id", "n_shingles", "class"])

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, class long")


def _shared_shingles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """class, n_classes, shingle: the smallest shingle hashes of each class that other classes hold among theirs too."""
    n_shards = shards.shard_count(docs.sparkSession)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = ShingleSets(part.column("text"), size)
                use = np.arange(len(sets.hashes)) - sets.first[sets.owner] < (2 * spare(sets.size, percent) + 1)[sets.owner]
                hashes, owner = sets.hashes[use], sets.owner[use]
                if len(hashes):
                    yield shards.pack((mix(hashes) % np.uint64(n_shards)).astype(np.int64), owner, sets.classes(), hashes)

    def confirm(table: pa.Table) -> pa.Table:
        classes, hashes = shards.unpack(table, np.uint64)
        turn = np.lexsort((classes, hashes))
        classes, hashes = classes[turn], hashes[turn]
        new = np.append(True, (classes[1:] != classes[:-1]) | (hashes[1:] != hashes[:-1]))
        classes, hashes = classes[new], hashes[new]
        _, at, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        count = counts[at]
        some = count > 1
        return pa.table({"class": classes[some], "n_classes": count[some], "shingle": hashes[some].view(np.int64)})

    return docs.mapInArrow(scatter, shards.SCHEMA).groupBy("shard").applyInArrow(confirm, "class long, n_classes long, shingle long")


class SignatureTree:
    """Members of a block with a bit for each shared shingle, under nodes of united bits and size ranges."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> None:
        every = np.concatenate(sets)
        names, at, counts = np.unique(every, return_inverse=True, return_counts=True)
        shared = counts > 1
        bit = (np.cumsum(shared) - 1)[at][shared[at]]
        member = np.repeat(np.arange(len(sets)), [len(s) for s in sets])[shared[at]]
        flags = np.zeros((len(sets), -(-max(int(shared.sum()), 1) // 64) * 8), np.uint8)
        np.bitwise_or.at(flags, (member, bit >> 3), (1 << (bit & 7)).astype(np.uint8))
        self.bits, self.sizes, self.percent = flags.view(np.uint64), sizes, percent
        self.root = np.arange(len(sets))

    def linked(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each member of ``a`` is linked with each of ``b``."""
        common = np.stack([np.bitwise_count(self.bits[i] & self.bits[b]).sum(axis=1, dtype=np.int64) for i in a])
        return (100 + self.percent) * common >= self.percent * (self.sizes[a][:, None] + self.sizes[b])

    def join(self, a: int, b: int) -> None:
        """Put two members' components together, under the smaller root."""
        low, high = sorted((self.root[a], self.root[b]))
        if low != high:
            self.root[self.root == high] = low

    def _levels(self, members: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]]:
        """From leaves up: the nodes' united bits, smallest and largest sizes, and members."""
        groups = [members[i : i + FAN_OUT] for i in range(0, len(members), FAN_OUT)]
        levels = []
        while True:
            bits = np.stack([np.bitwise_or.reduce(self.bits[g], axis=0) for g in groups])
            levels.append((bits, np.array([self.sizes[g].min() for g in groups]), np.array([self.sizes[g].max() for g in groups]), groups))
            if len(groups) == 1:
                return levels
            groups = [np.concatenate(groups[i : i + FAN_OUT]) for i in range(0, len(groups), FAN_OUT)]

    def connect(self, left: np.ndarray, right: np.ndarray) -> None:
        """Find the components that links between ``left`` and ``right`` members make."""
        order = lambda members: members[np.argsort(self.sizes[members], kind="stable")]
        mine, other = self._levels(order(left)), self._levels(order(right))
        pairs = [(len(mine) - 1, 0, len(other) - 1, 0)]
        while pairs:
            i, a, j, b = pairs.pop()
            (bits_a, low_a, high_a, groups_a), (bits_b, low_b, high_b, groups_b) = mine[i], other[j]
            if 100 * min(high_a[a], high_b[b]) < self.percent * max(low_a[a], low_b[b]):
                continue
            most = int(np.bitwise_count(bits_a[a] & bits_b[b]).sum())
            if (100 + self.percent) * most < self.percent * (low_a[a] + low_b[b]):
                continue
            roots = np.unique(self.root[np.concatenate((groups_a[a], groups_b[b]))])
            if len(roots) == 1:
                continue
            if i == 0 and j == 0:
                for x, y in np.argwhere(self.linked(groups_a[a], groups_b[b])):
                    self.join(groups_a[a][x], groups_b[b][y])
            elif i >= j:
                pairs += [(i - 1, k, j, b) for k in range(a * FAN_OUT, min((a + 1) * FAN_OUT, len(mine[i - 1][3])))]
            else:
                pairs += [(i, a, j - 1, k) for k in range(b * FAN_OUT, min((b + 1) * FAN_OUT, len(other[j - 1][3])))]


def _compare(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links within each chunk: a, b, and whether ``a`` is ``loose``, not connected with the block's pivot there.

    ``members`` has doc_id, pivot, chunk and ``guest``; guests are compared with all
    others.  Without guests, every member is.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = ShingleSets(part.column("text"), size)
                packed = [found.hashes[a:b].tobytes() for a, b in zip(found.first[:-1], found.first[1:])]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("blocks"), pa.array(packed, pa.binary())], ["doc_id", "blocks", "packed"])

    def link(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids, guest = table["doc_id"].to_numpy(), table["guest"].to_numpy()
        held = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["packed"]]
        tree = SignatureTree(held, np.array([len(h) for h in held]), percent)
        everyone = np.arange(len(ids))
        pivot = np.flatnonzero(ids == key[0].as_py())[:1]
        if len(pivot):
            for i in np.flatnonzero(tree.linked(pivot, everyone)[0]):
                tree.join(int(pivot[0]), int(i))
        tree.connect(everyone[guest] if guest.any() else everyone, everyone)
        loose = tree.root != (tree.root[pivot[0]] if len(pivot) else -1)
        return pa.table({"a": ids, "b": ids[tree.root], "loose": loose, "pivot": np.full(len(ids), key[0].as_py())})

    wanted = members.groupBy("doc_id").agg(F.collect_list(F.struct("pivot", "chunk", "guest")).alias("blocks"))
    schema = "doc_id long, blocks array<struct<pivot:long,chunk:int,guest:boolean>>, packed binary"
    held = docs.join(wanted, "doc_id").select("doc_id", "text", "blocks").mapInArrow(sets, schema)
    rows = held.select("doc_id", "packed", F.inline("blocks"))
    return rows.groupBy("pivot", "chunk").applyInArrow(link, "a long, b long, loose boolean, pivot long")


def similar_documents(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of each row: the smallest doc_id that links lead to.

    Shingles are runs of ``size`` words, A-Z lower-cased; a text with fewer
    words is one shingle.  Null and empty texts have no shingles and no links.
    Rows without doc_id are left out; a doc_id should name one text.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    sets = _sets(docs, size).checkpoint()
    classes = sets.where("n_shingles > 0").groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    shared = _shared_shingles(docs, size, percent)
    listed = shared.groupBy("class").agg(F.sort_array(F.collect_list(F.struct("n_classes", "shingle"))).alias("shared"))
    # Linked classes share more of these shingles than the smaller of them may miss, so some of the most common can go.
    least = F.expr(f"ceil({percent} * n / 100)")
    needed = (least - F.ceil(F.lit(percent) * least / 100) + 1).cast("int")
    keys = (
        listed.join(classes, "class")
        .where(F.size("shared") >= needed)
        .select("doc_id", F.explode(F.slice("shared", 1, F.size("shared") - needed + 1)).alias("key"))
        .select("doc_id", F.col("key.shingle").alias("shingle"))
        .checkpoint()
    )
    pivots = keys.groupBy("shingle").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("n")).where("n > 1")
    members = keys.join(pivots, "shingle").select("doc_id", "pivot").distinct().checkpoint()
    chunks = members.groupBy("pivot").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    every = F.sequence(F.lit(0), F.col("chunks") - 1)
    own = F.pmod(F.xxhash64("doc_id"), F.col("chunks")).cast("int")
    placed = members.join(chunks, "pivot")
    first = placed.select("doc_id", "pivot", F.explode(F.when(F.col("doc_id") == F.col("pivot"), every).otherwise(F.array(own))).alias("chunk"), F.lit(False).alias("guest"))
    links = _compare(docs, first, size, percent).checkpoint()
    # In a block of several chunks, whoever is not connected with the pivot has yet to meet the other chunks.
    loose = links.where("loose").select(F.col("a").alias("doc_id"), "pivot").join(chunks.where("chunks > 1"), "pivot")
    if not loose.isEmpty():
        guests = loose.select("doc_id", "pivot", F.explode(every).alias("chunk"), F.lit(True).alias("guest"))
        hosts = first.join(guests.select("pivot").distinct(), "pivot").select("doc_id", "pivot", "chunk", "guest")
        together = hosts.union(guests).groupBy("doc_id", "pivot", "chunk").agg(F.max("guest").alias("guest"))
        links = links.union(_compare(docs, together, size, percent))
    components = smallest_reachable(links.select("a", "b"))
    found = classes.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    found = found.select("class", F.coalesce("component", "doc_id").alias("component_id"))
    with_words = sets.where("n_shingles > 0").join(found, "class").select("doc_id", "n_shingles", "component_id")
    return with_words.union(sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked groups in the ``documents`` table in ``data_dir``: four-word shingles, similarity 0.85 or more."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), size=4, percent=85)
