"""Quality rules on repetition, from a suffix array over each text's words.

The longest-common-prefix intervals of the suffix array are the maximal
repeated substrings.  The rules limit how much of a text their united spans
cover and how long the longest one is.  Any long text uses some phrases of a
few words again, so these count only where they recur nearby.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.llm.words import Words, covered, mix, slices

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_WORDS_PERCENT = 20
#: A repeat counts towards coverage from this many words on, or from MIN_NEARBY_REPEAT if it recurs within so many words.
MIN_REPEAT = 5
MIN_NEARBY_REPEAT = 2
STRETCH = 1000
#: Twice what any of 3,330 texts labelled as clean reaches, as a phrase used again makes up much of a very short text.
MAX_COVERED_FRACTION = 0.4
MAX_LONGEST_REPEAT = 100

_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = 1

_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, covered_fraction double, longest_repeat long"
)


def suffix_array(words: np.ndarray, text_of: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the suffixes of all texts, and how many words each shares with the one before it.

    Sorts the suffixes of all texts at once by prefix doubling: suffixes still
    tied after ``h`` words are ordered by the rank of the suffix ``h`` words on.
    The ranks kept from each doubling give the common prefixes of neighbours.
    """
    n = len(words)
    if n == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    end = first[1:][text_of]
    word_rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    key = text_of.astype(np.int64) * (int(word_rank.max()) + 1) + word_rank
    order = np.argsort(key, kind="stable")
    slots = np.arange(n)
    new = np.concatenate(([True], np.diff(key[order]) != 0))
    rank = np.empty(n, np.int64)
    levels: list[np.ndarray] = []
    h, members = 1, order
    while True:
        rank[members] = slots[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        levels.append(rank.copy())
        alone = new & np.concatenate((new[1:], [True]))
        slots, members = slots[~alone], members[~alone]
        if not len(slots):
            break
        after = np.where(members + h < end[members], rank[np.minimum(members + h, n - 1)], -1 - members)
        head = rank[members]
        turn = np.lexsort((after, head))
        members, head, after = members[turn], head[turn], after[turn]
        order[slots] = members
        new = np.concatenate(([True], (np.diff(head) != 0) | (np.diff(after) != 0)))
        h *= 2
    a, b = order[:-1], order[1:]
    shared = np.zeros(n, np.int64)
    same = np.flatnonzero(levels[0][a] == levels[0][b])
    a, b, part = a[same], b[same], np.zeros(len(same), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + part, b + part
        inside = (x < end[a]) & (y < end[b])
        x, y = np.minimum(x, n - 1), np.minimum(y, n - 1)
        part += np.where(inside & (levels[k][x] == levels[k][y]), 1 << k, 0)
    shared[same + 1] = part
    return order, shared


def longest_repeats(order: np.ndarray, shared: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest run starting there that occurs again in its text."""
    longest = np.zeros(len(order), np.int64)
    longest[order] = np.maximum(shared, np.append(shared[1:], 0)[: len(order)])
    return longest


def counted_repeats(order: np.ndarray, shared: np.ndarray, longest: np.ndarray) -> np.ndarray:
    """For each word, the length of the repeat starting there that counts towards coverage, or 0."""
    counted = np.where(longest >= MIN_REPEAT, longest, 0)
    for length in range(MIN_NEARBY_REPEAT, MIN_REPEAT):
        # Suffixes that share so many words form an interval; its members' neighbours in the text are their nearest repeats.
        interval = np.cumsum(shared < length)
        again = longest[order] >= length
        at, interval = order[again], interval[again]
        turn = np.lexsort((at, interval))
        at, interval = at[turn], interval[turn]
        near = np.flatnonzero((np.diff(interval) == 0) & (np.diff(at) <= STRETCH))
        both = np.concatenate((at[near], at[near + 1]))
        counted[both] = np.maximum(counted[both], length)
    return counted


def _repeated_lines(words: Words) -> np.ndarray:
    """How many lines with a word equal an earlier line of the same text."""
    n = len(words.text_at) - 1
    breaks = np.flatnonzero(words.data == 0x0A)
    starts = np.unique(np.concatenate((words.text_at[:-1][np.diff(words.text_at) > 0], breaks + 1)))
    starts = starts[starts < len(words.data)]
    if not len(starts):
        return np.zeros(n, np.int64)
    text = np.searchsorted(words.text_at, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(words.data)), words.text_at[text + 1])
    ends = ends - ((ends > starts) & (words.data[ends - 1] == 0x0A))
    full = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends, text = starts[full], ends[full], text[full]
    lines = mix(words.spans(starts, ends) + mix(text.astype(np.uint64)))
    _, at = np.unique(lines, return_index=True)
    return np.bincount(text, minlength=n) - np.bincount(text[at], minlength=n)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = Words(part.column("text"))
            n, n_words = part.num_rows, words.count
            per_text = lambda flags: np.add.reduceat(np.append(flags, 0), np.minimum(words.text_at[:-1], len(flags))) * (np.diff(words.text_at) > 0)
            in_word = ~words.space()
            word_chars = per_text((in_word & ((words.data & 0xC0) != 0x80)).astype(np.int64))
            n_symbols = per_text(_SYMBOLS[words.data])
            hashes = words.hashes()
            order, shared = suffix_array(hashes, words.text_of, words.first)
            longest = longest_repeats(order, shared)
            total = len(longest)
            again = np.flatnonzero(longest >= WINDOW)
            repeat_words = np.bincount(words.text_of[covered(total, again, again + WINDOW)], minlength=n)
            counted = counted_repeats(order, shared, longest)
            spans = np.flatnonzero(counted)
            covers = np.bincount(words.text_of[covered(total, spans, spans + counted[spans])], minlength=n)
            top = np.zeros(n, np.int64)
            np.maximum.at(top, words.text_of, longest)
            failed = (n_words < MIN_WORDS) | (100 * repeat_words > MAX_REPEAT_WORDS_PERCENT * n_words)
            fraction = covers / np.maximum(n_words, 1)
            kept = ~failed & (fraction <= MAX_COVERED_FRACTION) & (top <= MAX_LONGEST_REPEAT)
            columns = [part.column("doc_id"), n_words, word_chars, n_symbols, _repeated_lines(words), repeat_words, failed, kept, fraction, top]
            names = [field.split()[0] for field in _SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names)


def repetition_rules(docs: DataFrame) -> DataFrame:
    """Judge every text of ``docs`` (doc_id, text) by its repeated substrings.

    One row per input row.  A null or empty text has no words and fails the
    word minimum; other columns of ``docs`` are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_judge, _SCHEMA)


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition rules over the ``documents`` table in ``data_dir``."""
    return repetition_rules(spark.read.parquet(f"{data_dir}/documents.parquet"))
