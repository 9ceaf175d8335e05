"""Remove passages that an earlier document already holds.

Window hashes, shuffled by shards of the hash space, confirm which windows of
a document start in an earlier one.  Runs of such windows are the recurring
passages.  They are compiled into Aho-Corasick automata, one for each slice of
documents, which then locate every occurrence in the slice's texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.llm import shards
from castgraph.llm.words import Words, covered, slices

WINDOW = 13
#: Bytes of text whose passages share one automaton.
AUTOMATON_BYTES = 1_000_000


def _places(owner: np.ndarray, shard: np.ndarray, n_shards: int) -> np.ndarray:
    """For each window, how many windows of its text fell into the same shard before it."""
    key = owner * n_shards + shard
    turn = np.argsort(key, kind="stable")
    heads = np.append(True, np.diff(key[turn]) != 0)[: len(key)]
    place = np.empty(len(key), np.int64)
    place[turn] = np.arange(len(key)) - np.flatnonzero(heads)[np.cumsum(heads) - 1] if len(key) else 0
    return place


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Packed rows by ``block`` of documents: which windows also start in a document with a smaller doc_id."""
    n_shards = shards.shard_count(docs.sparkSession)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = Words(part.column("text"))
                starts, hashes = words.windows(window)
                if len(hashes):
                    yield shards.pack((hashes % np.uint64(n_shards)).astype(np.int64), words.text_of[starts], part.column("doc_id").to_numpy(), hashes)

    def confirm(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        ids, hashes = shards.unpack(table, np.uint64)
        runs = np.append(True, np.diff(ids) != 0)
        place = np.arange(len(ids)) - np.flatnonzero(runs)[np.cumsum(runs) - 1]
        turn = np.argsort(hashes, kind="stable")
        heads = np.append(True, np.diff(hashes[turn]) != 0)
        first = np.minimum.reduceat(ids[turn], np.flatnonzero(heads))[np.cumsum(heads) - 1]
        late = np.sort(turn[ids[turn] > first])
        ids, place = ids[late], place[late]
        # The shard's number goes along above the place, so that one number names a window of a document.
        value = place * n_shards + key[0].as_py()
        turn = np.argsort(ids, kind="stable")
        distinct, owner = np.unique(ids[turn], return_inverse=True)
        if not len(distinct):
            return pa.Table.from_pylist([], pa.schema([("shard", pa.int32()), ("ids", pa.binary()), ("counts", pa.binary()), ("packed", pa.binary())]))
        return pa.Table.from_batches([shards.pack((distinct % (n_shards // 2))[owner], owner, distinct, value[turn].astype(np.uint32))])

    sent = docs.mapInArrow(scatter, shards.SCHEMA)
    return sent.groupBy("shard").applyInArrow(confirm, shards.SCHEMA).withColumnRenamed("shard", "block")


def _passages(texts: list[list[str]], late: np.ndarray, first: np.ndarray, window: int) -> ahocorasick.Automaton | None:
    """An automaton of the runs of repeated windows, each with a space on both sides."""
    automaton = ahocorasick.Automaton()
    for i, words in enumerate(texts):
        flags = late[first[i] : first[i + 1]]
        edges = np.flatnonzero(np.diff(np.concatenate(([False], flags, [False])).astype(np.int8)))
        for begin, end in edges.reshape(-1, 2).tolist():
            passage = f" {' '.join(words[begin : end + window - 1])} "
            automaton.add_word(passage, len(passage))
    if not len(automaton):
        return None
    automaton.make_automaton()
    return automaton


def _located(automaton: ahocorasick.Automaton, words: list[str]) -> np.ndarray:
    """Which words lie in an occurrence of a passage."""
    text = f" {' '.join(words)} "
    spans = np.array([(end - length + 1, end) for end, length in automaton.iter(text)], np.int64).reshape(-1, 2)
    begins = np.cumsum([0, *(len(w) + 1 for w in words)])
    return covered(len(words), np.searchsorted(begins, spans[:, 0]), np.searchsorted(begins, spans[:, 1]))


def remove_repeats(docs: DataFrame, window: int = WINDOW, keep_layout: bool = False) -> DataFrame:
    """doc_id, n_words, n_removed and ``kept`` (words left, joined by one space) of each row.

    A word goes if a window of ``window`` words over it also starts in a
    document with a smaller doc_id; windows are judged on the input.  Null,
    empty and shorter texts lose nothing.  With ``keep_layout``, a text that
    loses nothing comes back with its own white space.  Rows without doc_id are left out.
    A doc_id names one text; exact repeats of a row are treated alike.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    n_shards = shards.shard_count(docs.sparkSession)
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])

    def clean(texts: pa.Table, repeats: pa.Table) -> pa.Table:
        ids, windows = shards.unpack(repeats, np.uint32)
        turn = np.argsort(ids, kind="stable")
        ids, windows, out = ids[turn], windows[turn].astype(np.int64), []
        for batch in texts.to_batches():
            for part in slices(batch, size=AUTOMATON_BYTES):
                words = Words(part.column("text"))
                starts, hashes = words.windows(window)
                owner, shard = words.text_of[starts], (hashes % np.uint64(n_shards)).astype(np.int64)
                value = _places(owner, shard, n_shards) * n_shards + shard
                doc_ids = part.column("doc_id").to_numpy()
                low, high = np.searchsorted(ids, doc_ids), np.searchsorted(ids, doc_ids, "right")
                late = np.zeros(len(words.start), bool)
                at = np.searchsorted(owner, np.arange(len(doc_ids) + 1))
                for i in np.flatnonzero(high > low).tolist():
                    late[starts[at[i] : at[i + 1]]] = np.isin(value[at[i] : at[i + 1]], windows[low[i] : high[i]])
                raw = words.data.tobytes()
                split = [raw[a:b].translate(_SPACES).decode().split(" ") for a, b in zip(words.text_at[:-1].tolist(), words.text_at[1:].tolist())]
                split = [[w for w in ws if w] for ws in split]
                automaton = _passages(split, late, words.first, window)
                begins = np.flatnonzero(late)
                repeated = covered(len(late), begins, begins + window)
                kept, removed = [], []
                for i, ws in enumerate(split):
                    # A passage may have its first home in this very document: only repeated windows count.
                    gone = _located(automaton, ws) & repeated[words.first[i] : words.first[i + 1]] if automaton and ws else np.zeros(len(ws), bool)
                    removed.append(int(gone.sum()))
                    if removed[-1] or not keep_layout:
                        kept.append(" ".join(w for w, g in zip(ws, gone.tolist()) if not g))
                    else:
                        kept.append(raw[words.text_at[i] : words.text_at[i + 1]].decode())
                out.append(pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(words.count), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], schema=schema))
        return pa.Table.from_batches(out, schema)

    blocks = docs.withColumn("block", F.expr(f"cast(pmod(doc_id, {n_shards // 2}) as int)"))
    return (
        blocks.groupBy("block")
        .cogroup(repeated_windows(docs, window).groupBy("block"))
        .applyInArrow(clean, "doc_id long, n_words long, n_removed long, kept string")
    )


_SPACES = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the ``documents`` table in ``data_dir`` left after removing repeated passages, as digests."""
    cleaned = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
