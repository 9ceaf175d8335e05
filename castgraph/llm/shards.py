"""Moving many small values between documents and shards of a hash space.

A row carries all values of one text slice for one shard as packed arrays, so
a shuffle of hundreds of values per document costs a few bytes for each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

SCHEMA = "shard int, ids binary, counts binary, packed binary"


def shard_count(spark: SparkSession) -> int:
    """Two shards for each shuffle partition, so that a shard's size follows from that setting."""
    return 2 * int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def _blobs(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def pack(shard: np.ndarray, owner: np.ndarray, ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    """A row per shard with its ``values`` in the given order; ``owner`` holds the index into ``ids`` of each, ascending."""
    turn = np.argsort(shard, kind="stable")
    shard, owner, values = shard[turn], owner[turn], values[turn]
    rows = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])[: len(shard)])
    runs = np.flatnonzero(np.append(True, (shard[1:] != shard[:-1]) | (owner[1:] != owner[:-1]))[: len(shard)])
    counts = np.diff(np.append(runs, len(shard))).astype(np.uint32)
    run_ids = ids[owner[runs]]
    steps = np.diff(run_ids, prepend=0)  # ids of a slice lie close together, so the steps compress well
    first = np.searchsorted(runs, rows)
    steps[first] = run_ids[first]
    columns = [pa.array(shard[rows].astype(np.int32)), _blobs(steps, first), _blobs(counts, first), _blobs(values, rows)]
    return pa.RecordBatch.from_arrays(columns, ["shard", "ids", "counts", "packed"])


def unpack(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The id and the value of every entry of some packed rows."""
    ids, values = [np.zeros(0, np.int64)], [np.zeros(0, kind)]
    for batch in table.to_batches():
        for steps, counts, packed in zip(*(batch.column(c) for c in ("ids", "counts", "packed"))):
            runs = np.cumsum(np.frombuffer(steps.as_buffer(), np.int64))
            ids.append(np.repeat(runs, np.frombuffer(counts.as_buffer(), np.uint32)))
            values.append(np.frombuffer(packed.as_buffer(), kind))
    return np.concatenate(ids), np.concatenate(values)
