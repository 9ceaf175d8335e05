"""A text quality classifier by attention over passages.

Each text is a bag of passages with one label.  Every passage is encoded from
its character classes and word statistics; a gated attention network learns
which passages tell, and the weighted passage representation gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.llm.labels import held_out, training_sample
from castgraph.llm.words import Words, mix, slices

PASSAGE_WORDS = 64
#: The model is fitted on all passages of up to this many labelled texts of either class.
TRAINING_TEXTS = 3000
THRESHOLD = 0.7

#: Byte classes: other punctuation 0, lower case 1, upper case 2, digit 3, space 4, line break 5, symbol 6, beyond ASCII 7.
_CLASS = np.zeros(256, np.int64)
_CLASS[0x61:0x7B], _CLASS[0x41:0x5B], _CLASS[0x30:0x3A], _CLASS[0x80:] = 1, 2, 3, 7
_CLASS[[0x20, 0x09, 0x0B, 0x0C, 0x0D]], _CLASS[0x0A], _CLASS[[ord(c) for c in "#*$%&|<>@\\^_~{}=+"]] = 4, 5, 6
_PAIRS, _STATS = 64, 5


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row for each passage, and each text's first row with a last entry; a text without words has one passage."""
    words = Words(texts)
    n = len(words.count)
    passages = np.maximum(1, -(-words.count // PASSAGE_WORDS))
    first = np.append(0, np.cumsum(passages))
    total = int(first[-1])
    place = np.arange(len(words.start)) - words.first[:-1][words.text_of]
    of_word = first[:-1][words.text_of] + place // PASSAGE_WORDS
    heads = place % PASSAGE_WORDS == 0
    begins = np.where(place[heads] == 0, words.text_at[:-1][words.text_of[heads]], words.start[heads])
    steps = np.zeros(len(words.data) + 1, np.int64)
    np.add.at(steps, begins, np.diff(np.append(0, of_word[heads])))
    of_byte = np.cumsum(steps[:-1])
    empty = np.repeat(words.count == 0, np.diff(words.text_at))
    of_byte[empty] = np.repeat(first[:-1], np.diff(words.text_at))[empty]
    kind = _CLASS[words.data]
    pairs = of_byte[1:] * _PAIRS + kind[:-1] * 8 + kind[1:]
    pairs = np.bincount(pairs[of_byte[1:] == of_byte[:-1]], minlength=total * _PAIRS).reshape(total, _PAIRS)
    size = np.bincount(of_byte, minlength=total)
    count = np.bincount(of_word, minlength=total)
    hashes = words.hashes()
    _, at = np.unique(mix(hashes + mix(of_word.astype(np.uint64))), return_index=True)
    distinct = np.bincount(of_word[at], minlength=total)
    _, at = np.unique(mix(hashes + mix(words.text_of.astype(np.uint64))), return_index=True)
    new = np.bincount(of_word[at], minlength=total)
    same = np.append(False, (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1]))[: len(hashes)]
    many = np.maximum(count, 1)
    stats = [np.log1p(count), size / many / 8, distinct / many, new / many, np.bincount(of_word[same], minlength=total) / many]
    assert len(stats) == _STATS and n == len(first) - 1
    return np.hstack((np.sqrt(pairs / np.maximum(size, 1)[:, None]), np.stack(stats, 1))), first


class AttentionModel:
    """Gated attention over the passages of a text, trained from labels of whole texts."""

    def __init__(self, hidden: int = 16, seed: int = 1) -> None:
        self.hidden, self.random = hidden, np.random.default_rng(seed)
        self.mean = self.spread = np.zeros(0)
        self.weights: list[np.ndarray] = []

    def _forward(self, x: np.ndarray, first: np.ndarray) -> tuple:
        encode, gate_v, gate_u, attend, score, bias = self.weights
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        e = np.tanh(x @ encode)
        v, u = np.tanh(e @ gate_v), 1 / (1 + np.exp(-(e @ gate_u)))
        s = np.clip((v * u) @ attend, -30, 30)
        a = np.exp(s - np.maximum.reduceat(s, first[:-1])[owner])
        a /= np.add.reduceat(a, first[:-1])[owner]
        z = np.add.reduceat(a[:, None] * e, first[:-1])
        return owner, e, v, u, a, z, 1 / (1 + np.exp(-np.clip(z @ score + bias[0], -30, 30)))

    def _gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        encode, gate_v, gate_u, attend, score, _ = self.weights
        owner, e, v, u, a, z, p = self._forward(x, first)
        d = (p - label) * weight / len(label)
        dz = d[:, None] * score
        da = (dz[owner] * e).sum(axis=1)
        ds = a * (da - np.add.reduceat(a * da, first[:-1])[owner])
        dv, du = ds[:, None] * attend * u * (1 - v**2), ds[:, None] * attend * v * u * (1 - u)
        de = (a[:, None] * dz[owner] + dv @ gate_v.T + du @ gate_u.T) * (1 - e**2)
        return [x.T @ de, e.T @ dv, e.T @ du, (v * u).T @ ds, z.T @ d, np.array([d.sum()])]

    def fit(self, x: np.ndarray, first: np.ndarray, label: np.ndarray, weight: np.ndarray, epochs: int = 30, rate: float = 0.01) -> AttentionModel:
        """Train by Adam over batches of texts, each text with its weight."""
        weight = weight / weight.mean()
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 0.01
        x = (x - self.mean) / self.spread
        shapes = [(x.shape[1], 24), (24, self.hidden), (24, self.hidden), (self.hidden,), (24,), (1,)]
        self.weights = [self.random.normal(0, 1 / np.sqrt(s[0]), s) if s != (1,) else np.zeros(1) for s in shapes]
        m, s, step = [np.zeros(k) for k in shapes], [np.zeros(k) for k in shapes], 0
        for _ in range(epochs):
            turn = self.random.permutation(len(label))
            for texts in np.array_split(turn, max(1, len(turn) // 128)):
                counts = np.diff(first)[texts]
                at = np.append(0, np.cumsum(counts))
                rows = np.repeat(first[texts] - at[:-1], counts) + np.arange(at[-1])
                step += 1
                for k, g in enumerate(self._gradients(x[rows], at, label[texts], weight[texts])):
                    g = g + 1e-4 * self.weights[k]
                    m[k], s[k] = 0.9 * m[k] + 0.1 * g, 0.99 * s[k] + 0.01 * g * g
                    self.weights[k] -= rate * (m[k] / (1 - 0.9**step)) / (np.sqrt(s[k] / (1 - 0.99**step)) + 1e-8)
        return self

    def score(self, x: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each text."""
        return self._forward((x - self.mean) / self.spread, first)[-1]


def train(docs: DataFrame, labels: DataFrame, label: str = "quality") -> AttentionModel | None:
    """Fit the model on a bounded sample of labelled texts outside the held-out fold; None if a class is missing."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                x, first = passage_features(part.column("text"))
                for i, value in enumerate(part.column("label").to_pylist()):
                    yield pa.RecordBatch.from_pydict({"label": [value], "x": [x[first[i] : first[i + 1]].astype("<f4").tobytes()]})

    sample, weights = training_sample(docs, labels, label, TRAINING_TEXTS)
    rows = sample.mapInArrow(encode, "label long, x binary").collect()
    rows.sort(key=lambda row: (row.label, row.x))
    value = np.array([row.label for row in rows], float)
    if len(set(value)) < 2:
        return None
    bags = [np.frombuffer(row.x, "<f4").reshape(-1, _PAIRS + _STATS) for row in rows]
    first = np.append(0, np.cumsum([len(b) for b in bags]))
    return AttentionModel().fit(np.vstack(bags).astype(float), first, value, weights[value.astype(int)])


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every row's whole text: doc_id, held_out, score, predicted.

    Null and empty texts count as one passage without words.  If the labelled
    rows do not hold both classes there is nothing to learn, and every score is 1.
    """
    model = train(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                p = model.score(*passage_features(part.column("text"))) if model else np.ones(part.num_rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(p)], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the ``documents`` table in ``data_dir``, learned from its ``labels``."""
    return quality_scores(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
