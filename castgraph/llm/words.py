"""Whole texts as arrays of words, for vectorised work inside Spark tasks.

A word is a longest run of bytes other than space and ``\\t \\n \\v \\f \\r``.
Words and word windows get 64-bit hashes from running polynomial sums, so a
batch costs a few array passes however long its texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are taken in slices of about this many bytes; one longer text makes a slice alone.
SLICE_BYTES = 2_000_000

_BYTE_FACTOR, _WORD_FACTOR = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd factor and of its inverse modulo 2**64, grown as needed."""

    def __init__(self, factor: int) -> None:
        self.factor, self.inverse = factor, pow(factor, -1, 2**64)
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            steps = np.repeat(np.array([[self.factor], [self.inverse]], np.uint64), size, axis=1)
            steps[:, 0] = 1
            self.up, self.down = np.cumprod(steps, axis=1, dtype=np.uint64)
        return self.up[:n], self.down[:n]


_BYTE_POWERS, _WORD_POWERS = _Powers(_BYTE_FACTOR), _Powers(_WORD_FACTOR)


def _running(values: np.ndarray, powers: _Powers) -> tuple[np.ndarray, np.ndarray]:
    up, down = powers.get(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return sums, down


class Words:
    """The words of some texts.

    ``data`` holds the texts' bytes one after another and ``text_at`` where each
    begins (with a last entry for the end).  ``start`` and ``end`` are the byte
    positions of each word, ``first`` the index of each text's first word (with
    a last entry), and ``text_of`` the text of each word.
    """

    def __init__(self, texts: pa.Array, lower: bool = False) -> None:
        texts = texts.fill_null("").cast(pa.large_string())
        at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.text_at = at - at[0] if len(texts) else np.zeros(1, np.int64)
        raw = texts.buffers()[2]
        self.data = np.frombuffer(raw, np.uint8)[at[0] : at[-1]] if raw and len(texts) else np.zeros(0, np.uint8)
        if lower:
            self.data = _LOWER[self.data]
        inside = np.zeros(len(self.data) + 1, bool)
        inside[:-1] = ~_SPACE[self.data]
        begins = inside[:-1].copy()
        begins[1:] &= ~inside[:-2]
        ends = inside[:-1] & ~inside[1:]
        edges = self.text_at[1:-1]
        edges = edges[(edges > 0) & (edges < len(self.data))]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.text_at)
        self.count = np.diff(self.first)
        self.text_of = np.repeat(np.arange(len(self.count)), self.count)

    def hashes(self) -> np.ndarray:
        """A hash of each word."""
        return self.spans(self.start, self.end)

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of each byte span."""
        sums, down = _running(_BYTE_VALUES[self.data], _BYTE_POWERS)
        return mix((sums[end] - sums[start]) * down[start])

    def space(self) -> np.ndarray:
        """Which bytes separate words."""
        return _SPACE[self.data]

    def windows(self, size: int, word_hashes: np.ndarray | None = None, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every window of ``size`` words within one text.

        With ``short``, a text of fewer words (but at least one) gives one window of all it has.
        """
        hashes = self.hashes() if word_hashes is None else word_hashes
        sums, down = _running(hashes, _WORD_POWERS)
        starts = np.arange(len(hashes))
        left = self.first[1:][self.text_of] - starts
        length = np.minimum(size, left)
        use = left >= size
        if short:
            use |= (starts == self.first[:-1][self.text_of]) & (left < size)
        starts, length = starts[use], length[use]
        return starts, mix((sums[starts + length] - sums[starts]) * down[starts] + length.astype(np.uint64))


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``size`` bytes of ``column``, whole rows only."""
    lengths = batch.column(column).fill_null("").cast(pa.large_string())
    at = np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset : lengths.offset + len(lengths) + 1]
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + size, "right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def covered(n: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``n`` positions lie in at least one of the half-open spans."""
    steps = np.bincount(start, minlength=n + 1).astype(np.int64) - np.bincount(end, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0
