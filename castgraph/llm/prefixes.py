"""Prefix trie of conversations: which openings they share, and what storing those once would save.

A node stands for all conversations that begin with the same turns.  Every turn
gets a digest of the whole conversation up to it, so equal openings have equal
digests wherever they occur.  Conversations are first grouped by blocks of a
fixed number of turns: those that agree on a whole block pass through it as one
row, however many they are.  Only where the blocks that follow the same opening
differ are their single turns compared.

Sums over a node's subtree need no walk through the trie.  Each node belongs to
its smallest conversation, so a subtree holds what its members own, and a sum
over members gives both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castgraph.session import checkpoint_dir

#: Turns of a block.
BLOCK = 8
#: Ids in a row when the members of a node are listed.
LISTED = 1000
#: Depth and digest name a node.
KEY = ["depth", "first_half", "second_half"]


@dataclass(frozen=True)
class Trie:
    """Nodes with their figures, and for each conversation the node at which it ends."""

    nodes: DataFrame
    ends: DataFrame


def _digested(turns: DataFrame) -> DataFrame:
    """Each turn's depth, digests and bytes up to it and before it, with its conversation's length and bytes."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    own = [F.xxhash64(F.lit(half), role, text).alias(f"own_{half}") for half in (1, 2)]
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("turn", "own_1", "own_2")
    until = order.rowsBetween(Window.unboundedPreceding, 0)
    light = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", *own, F.octet_length(text).cast("long").alias("bytes"))
    numbered = light.withColumn("depth", F.row_number().over(order))
    # The exclusive or of hashed turns and their places changes with any turn and with their order.
    digest = lambda half: F.bit_xor(F.xxhash64("depth", f"own_{half}")).over(until)
    return numbered.select(
        "conv_id", "depth", "bytes",
        digest(1).alias("first_half"), digest(2).alias("second_half"),
        F.xxhash64("depth", "own_1").alias("own_1"), F.xxhash64("depth", "own_2").alias("own_2"),
        F.sum("bytes").over(until).alias("bytes_until"),
        F.count("*").over(whole).alias("n_turns"), F.sum("bytes").over(whole).alias("total_bytes"),
    )


def _blocks(turns: DataFrame) -> DataFrame:
    """A row for each block of a conversation, with its turns and the digest before it."""
    before = [F.col(half).bitwiseXOR(F.col(own)).alias(f"{half}_before") for half, own in (("first_half", "own_1"), ("second_half", "own_2"))]
    turn = F.struct(*KEY, *before, "bytes", (F.col("bytes_until") - F.col("bytes")).alias("bytes_before"))
    block = F.floor((F.col("depth") - 1) / BLOCK).alias("block")
    grouped = turns.groupBy("conv_id", "n_turns", "total_bytes", block).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    opening, end = F.col("turns")[0], F.element_at("turns", -1)
    return grouped.select(
        "*", F.struct(opening["first_half_before"], opening["second_half_before"]).alias("start"), F.struct(*[end[name] for name in KEY]).alias("end")
    )


def _nodes(blocks: DataFrame, **totals: tuple[str, Column]) -> DataFrame:
    """Every node below the root with ``totals`` over its conversations: a function (sum, min or max) and a value each."""
    place = ["block", "start"]
    alike = blocks.groupBy(*place, "end").agg(
        F.any_value("turns").alias("turns"), *[getattr(F, how)(value).alias(name) for name, (how, value) in totals.items()]
    )
    siblings = alike.where("block > 0").groupBy(*place).agg(F.count("*").alias("siblings"))
    # All first blocks follow the root; they are taken as different without a look.
    later = alike.where("block > 0").join(siblings, place)
    same = later.where("siblings = 1").select(F.inline("turns"), *totals)
    split = later.where("siblings > 1").drop("siblings").unionByName(alike.where("block = 0")).select(F.inline("turns"), *totals)
    turn = [name for name in split.columns if name not in totals]
    return same.union(split.groupBy(*turn).agg(*[getattr(F, how)(name).alias(name) for name, (how, _) in totals.items()]))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of conversations (conv_id, turn, role, text), ordered by turn with null first.

    ``conversations`` (conv_id) adds conversations that may have no turn; they end
    at the root.  Null roles and texts count as empty, and rows without conv_id
    take no part.  Turns of one number stand in an order that depends on their
    content alone.  Without conversations there is no node.

    Nodes have depth, digest, conv_id (their smallest conversation), parent_conv_id,
    n_convs, n_children, n_leaves (childless nodes in the subtree) and saved_bytes:
    for each node of the subtree, the bytes of its last text times the
    conversations that need not store it again.
    """
    checkpoint_dir(turns.sparkSession)
    blocks = _blocks(_digested(turns)).checkpoint()
    named = F.struct("conv_id", "n_turns", "total_bytes")
    nodes = _nodes(
        blocks, n_convs=("sum", F.lit(1)), smallest=("min", named), longest=("max", F.col("n_turns")), total=("sum", F.col("total_bytes"))
    ).select("*", "smallest.*").drop("smallest").checkpoint()

    top = F.struct("depth", "first_half_before", "second_half_before")
    owners = nodes.groupBy("conv_id").agg(
        F.min(top).alias("top"), F.sum("bytes").alias("own_bytes"), F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf")
    ).checkpoint()
    above = [(F.col("top.depth") - 1).alias("depth"), F.col("top.first_half_before").alias("first_half"), F.col("top.second_half_before").alias("second_half")]
    forks = owners.select("conv_id", *above)
    parents = nodes.select(*KEY, F.col("conv_id").alias("parent_conv_id"))
    hung = owners.join(forks.join(parents, KEY).select("conv_id", "parent_conv_id"), "conv_id", "left").drop("leaf")
    below = _nodes(blocks.join(owners, "conv_id"), owned=("sum", F.col("own_bytes")), n_leaves=("sum", F.col("leaf"))).select(*KEY, "owned", "n_leaves")

    listed = blocks.select("conv_id", "total_bytes").where(F.col("block") == 0)
    if conversations is not None:
        listed = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct().join(listed, "conv_id", "full")
    everyone = listed.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.coalesce(F.sum("total_bytes"), F.lit(0)).alias("total"))
    owned = owners.agg(F.count_if(F.col("top.depth") == 1).alias("n_children"), F.coalesce(F.sum("own_bytes"), F.lit(0)).alias("owned"), F.greatest(F.sum("leaf"), F.lit(1)).alias("n_leaves"))
    root = everyone.crossJoin(owned).where("n_convs > 0").select(
        F.lit(0).alias("depth"), F.lit(0).cast("long").alias("first_half"), F.lit(0).cast("long").alias("second_half"),
        "conv_id", F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", (F.col("total") - F.col("owned")).alias("saved_bytes"),
    )

    smallest = everyone.select(F.col("conv_id").alias("root_conv_id"))
    full = nodes.join(below, KEY).join(hung, "conv_id").join(forks.groupBy(KEY).agg(F.count("*").alias("forks")), KEY, "left").crossJoin(smallest)
    parent = F.when(F.col("depth") > F.col("top.depth"), F.col("conv_id")).when(F.col("depth") == 1, F.col("root_conv_id")).otherwise(F.col("parent_conv_id"))
    stored = F.col("total") - F.col("n_convs") * F.col("bytes_before")
    needed = F.col("owned") - F.col("own_bytes") + F.col("total_bytes") - F.col("bytes_before")
    children = F.coalesce("forks", F.lit(0)) + (F.col("n_turns") > F.col("depth")).cast("long")
    inner = full.select(
        *KEY, "conv_id", parent.alias("parent_conv_id"), "n_convs", children.alias("n_children"), "n_leaves", (stored - needed).alias("saved_bytes")
    )
    ends = blocks.where("end.depth = n_turns").select("conv_id", "end.*")
    if conversations is not None:
        turnless = conversations.where(F.col("conv_id").isNotNull()).select("conv_id").distinct().join(ends, "conv_id", "left_anti")
        ends = ends.union(turnless.select("conv_id", *[F.lit(0).alias(name) for name in KEY]))
    return Trie(root.union(inner), ends)


def member_digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the ids, ascending and joined by commas, of the conversations that end at each node.

    Ids are joined in short lists before the shuffle, and the lists of a node
    run through its digest one after the other, so no task holds them all.
    """
    piece = (F.col("conv_id") - F.pmod("conv_id", F.lit(LISTED))).alias("piece")
    ids = F.transform(F.sort_array(F.collect_set("conv_id")), lambda x: x.cast("string"))
    pieces = ends.groupBy(*KEY, piece).agg(F.array_join(ids, ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, key, state = [], None, None
        for batch in batches:
            for *now, ids in zip(*(batch.column(name).to_pylist() for name in [*KEY, "ids"])):
                if now == key:
                    state.update(b"," + ids.encode())
                    continue
                if key:
                    done.append([*key, state.hexdigest()])
                key, state = now, hashlib.sha256(ids.encode())
            yield batch_of(done)
            done = []
        if key:
            yield batch_of([[*key, state.hexdigest()]])

    def batch_of(rows: list) -> pa.RecordBatch:
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], [*KEY, "ends_sha256"])

    return pieces.repartition(*KEY).sortWithinPartitions(*KEY, "piece").mapInArrow(digest, "depth int, first_half long, second_half long, ends_sha256 string")


def trie_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie, each with a digest of the conversations that end there (of nothing, where none does)."""
    trie = prefix_trie(turns, conversations)
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return trie.nodes.join(member_digests(trie.ends), KEY, "left").select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"), F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
    )
