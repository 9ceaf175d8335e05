"""Byte-level BPE encoding and decoding by speculation.

Greedy longest match proposes tokens for each distinct word.  A sequence of
tokens is what merging would give exactly when every token and every adjacent
pair of tokens, merged on its own, stays as it is; those checks are kept in
sorted arrays and made for all words at once.  Only words that fail them go
through the merges.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.llm.words import slices

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Encoded words kept for reuse in one Python worker; the store starts anew beyond it.
KEPT_WORDS = 400_000

NEVER = np.iinfo(np.int64).max

SPACES = r"\t-\r \x85\xa0  -     　"


@lru_cache
def word_pattern(top: int = 0x110000) -> re.Pattern[str]:
    """Pattern of byte-level BPE words, with the letter and number classes written out as ranges.

    It holds for texts whose characters all lie below ``top``; a class matches faster without the rest.
    """
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, top))))
    ranges = lambda kind: "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in _runs(regex.findall(kind, every)))
    letters, numbers = ranges(r"\p{L}"), ranges(r"\p{N}")
    return re.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{SPACES}{letters}{numbers}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
    )


def _runs(chars: list[str]) -> list[list[str]]:
    codes = np.array([ord(c) for c in chars])
    return [[chr(run[0]), chr(run[-1])] for run in np.split(codes, np.flatnonzero(np.diff(codes) != 1) + 1)]


def _byte_letters() -> dict[str, int]:
    """The vocabulary file's letter for each byte: printable Latin-1 stands for itself, others follow from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class Codec:
    """Encodes texts to token ids and back, for a vocabulary in the tokenizers library's JSON format."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        letters = _byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.ids = {to_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in added}
        self.size = 1 + max([*self.ids.values(), *added.values()])
        self.tokens = [b""] * self.size
        for token, i in [*self.ids.items(), *((t.encode(), i) for t, i in added.items())]:
            self.tokens[i] = token
        pairs = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        merges = [(to_bytes(a), to_bytes(b)) for a, b in pairs]
        self.merges = {(self.ids[a], self.ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.merged = np.array([self.ids[a + b] for a, b in merges])
        codes = np.array([a * self.size + b for a, b in self.merges])
        self.pair_ranks = np.argsort(codes)
        self.pair_codes = codes[self.pair_ranks]
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)])
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.added = {t: np.array([i], "<u4").tobytes() for t, i in added.items()}
        prefixes = {b"": 0}
        for token in self.ids:
            for end in range(1, len(token) + 1):
                prefixes.setdefault(token[:end], len(prefixes))
        edges = np.array([prefixes[p[:-1]] * 256 + p[-1] for p in prefixes if p])
        turn = np.argsort(edges)
        self.edges, self.children = edges[turn], turn + 1
        self.node_tokens = np.array([self.ids.get(p, -1) for p in prefixes])
        self.words: dict[str, bytes] = {}
        self.known, self.fits = np.zeros(0, np.int64), np.zeros(0, bool)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index into the sorted merges for each pair of tokens, combined with the merge's rank; ``NEVER`` if none."""
        codes = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_codes, codes), len(self.pair_codes) - 1)
        return np.where((self.pair_codes[at] == codes) & (left >= 0) & (right >= 0), self.pair_ranks[at], NEVER)

    def merge(self, words: list[bytes]) -> list[list[int]]:
        """Each word's tokens by the merges themselves: lowest rank first, then leftmost.

        Words of up to 32 bytes go through together, one merge of each at a time.
        """
        out: list[list[int]] = [[]] * len(words)
        lengths = np.array([len(w) for w in words])
        for low, high in ((0, 8), (8, 16), (16, 32)):
            some = np.flatnonzero((lengths > low) & (lengths <= high))
            if not len(some):
                continue
            raw = np.frombuffer(b"".join(words[i].ljust(high, b"\0") for i in some), np.uint8).reshape(-1, high)
            places = np.arange(high)
            ids = np.full((len(some), high + 2), -1)
            ids[:, :high] = np.where(places < lengths[some][:, None], self.byte_ids[raw], -1)
            ranks = np.full((len(some), high + 1), NEVER)
            ranks[:, :high] = self._rank(ids[:, :high], ids[:, 1 : high + 1])
            done = np.empty((len(some), high + 2), ids.dtype)
            rows = np.arange(len(some))
            while len(rows):
                at, lines = ranks.argmin(axis=1), np.arange(len(rows))
                best = ranks[lines, at]
                if (ended := best == NEVER).any():
                    done[rows[ended]] = ids[ended]
                    rows, ids, ranks, at, best = (x[~ended] for x in (rows, ids, ranks, at, best))
                    lines = lines[: len(rows)]
                    if not len(rows):
                        break
                shift = np.minimum(np.arange(high + 2) + (np.arange(high + 2) > at[:, None]), high + 1)
                ids = np.take_along_axis(ids, shift, 1)
                ranks = np.take_along_axis(ranks, np.minimum(shift[:, : high + 1], high), 1)
                ids[lines, at] = self.merged[best]
                ranks[lines, at] = self._rank(ids[lines, at], ids[lines, at + 1])
                before = np.maximum(at - 1, 0)
                ranks[lines, before] = np.where(at > 0, self._rank(ids[lines, before], ids[lines, at]), ranks[lines, before])
            for i, tokens, n in zip(some.tolist(), done.tolist(), (done >= 0).sum(axis=1).tolist()):
                out[i] = tokens[:n]
        for i in np.flatnonzero(lengths > 32).tolist():
            out[i] = self._merge_long(words[i])
        return out

    def _merge_long(self, word: bytes) -> list[int]:
        """The same for one word of any length, with a queue of the merges that are possible."""
        ids = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        queue = [(rank, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (rank := self.merges.get((a, b))) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i, a, b = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (rank := self.merges.get((ids[x], ids[y]))) is not None:
                    heapq.heappush(queue, (rank, x, ids[x], ids[y]))
        return [i for i in ids if i >= 0]

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all words by greedy longest match, one after another, and how many each word has.

        Every word steps through the vocabulary's trie at once, a byte at a time; where no
        longer token is possible, the longest one seen is taken and the walk starts after it.
        """
        ends = np.cumsum([len(w) for w in words])
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        at = np.append(0, ends[:-1])
        word, node = np.arange(len(words)), np.zeros(len(words), np.int64)
        stop, best, best_end = ends, np.zeros(len(words), np.int64), at
        found: list[np.ndarray] = []
        while len(word):
            codes = node * 256 + data[np.minimum(at, len(data) - 1)]
            edge = np.minimum(np.searchsorted(self.edges, codes), len(self.edges) - 1)
            goes = (self.edges[edge] == codes) & (at < stop)
            node = np.where(goes, self.children[edge], 0)
            at = at + goes
            token = self.node_tokens[node]
            full = goes & (token >= 0)
            best, best_end = np.where(full, token, best), np.where(full, at, best_end)
            if not goes.all():
                taken = ~goes
                found.append(np.stack((word[taken], best_end[taken], best[taken])))
                at = np.where(taken, best_end, at)
                left = goes | (at < stop)
                word, node, at, stop, best, best_end = (x[left] for x in (word, node, at, stop, best, best_end))
        word, end, token = np.concatenate(found, axis=1)
        return token[np.argsort(end)], np.bincount(word, minlength=len(words))

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging keeps each pair of tokens as it is; a right token of ``size`` stands for none."""
        codes, at = np.unique(left.astype(np.int64) * (self.size + 1) + right, return_inverse=True)
        new = codes[~np.isin(codes, self.known, assume_unique=True)]
        if len(new):
            pairs = [divmod(code, self.size + 1) for code in new.tolist()]
            merged = self.merge([self.tokens[a] + (self.tokens[b] if b < self.size else b"") for a, b in pairs])
            found = [tokens == ([a, b] if b < self.size else [a]) for tokens, (a, b) in zip(merged, pairs)]
            known = np.concatenate((self.known, new))
            turn = np.argsort(known)
            self.known, self.fits = known[turn], np.concatenate((self.fits, np.array(found, bool)))[turn]
        return self.fits[np.searchsorted(self.known, codes)][at]

    def learn(self, words: list[str]) -> None:
        """Encode words that are not in store."""
        raw = [w.encode() for w in words]
        ids, counts = self.propose(raw)
        ends = np.cumsum(counts)
        right = np.append(ids[1:], self.size)
        right[ends - 1] = self.size
        ok = np.logical_and.reduceat(self.compatible(ids, right), np.append(0, ends[:-1]))
        data, begin = ids.astype("<u4").tobytes(), 0
        for text, end in zip(words, (4 * ends).tolist()):
            self.words[text] = data[begin:end]
            begin = end
        failed = np.flatnonzero(~ok).tolist()
        for i, tokens in zip(failed, self.merge([raw[i] for i in failed])):
            self.words[words[i]] = np.array(tokens, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; a null text has none."""
        plain = self.added
        short, full = word_pattern(0x10000).findall, word_pattern().findall
        find = lambda t: (short if len(t.encode("utf-16-le")) == 2 * len(t) else full)(t)
        parts = [self.special.split(t) if self.special and t else [t or ""] for t in texts]
        split = [[w for p in ps for w in ([p] if p in plain else find(p))] for ps in parts]
        new = set().union(*split).difference(self.words, plain)
        if len(self.words) + len(new) > KEPT_WORDS:
            self.words.clear()
            new = set().union(*split).difference(plain)
        if new:
            self.learn(list(new))
        get = (self.words | plain if any(len(ps) > 1 for ps in parts) else self.words).__getitem__
        return [b"".join(map(get, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of ids stored as ``encode`` gives them; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(vocabulary: str) -> Codec:
    return Codec(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """The vocabulary file's content; by default the byte-level file in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Add ``token_ids`` (array of int) and ``n_tokens`` to ``docs``; a null or empty text gives no tokens.

    Columns of those names are replaced; all others stay as they are.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))
    docs = docs.drop("token_ids", "n_tokens")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary.value)
        for batch in batches:
            for part in slices(batch):
                ids = codec.encode(part.column("text").to_pylist())
                at = pa.array(np.cumsum([0, *(len(x) // 4 for x in ids)]), pa.int32())
                tokens = pa.ListArray.from_arrays(at, pa.array(np.frombuffer(b"".join(ids), np.int32)))
                counts = pa.array([len(x) // 4 for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([*part.columns, tokens, counts], [*part.schema.names, "token_ids", "n_tokens"])

    schema = docs.withColumns({"token_ids": F.expr("array(0)"), "n_tokens": F.lit(0).cast("long")}).schema
    return docs.mapInArrow(encode, schema)


def decode_tokens(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and the ``text`` of each row's ``token_ids``; null or no ids give an empty text."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(vocabulary.value)
        for batch in batches:
            texts = [codec.decode(np.array(ids or [], "<u4").tobytes()) for ids in batch.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "token_ids").mapInArrow(decode, f"doc_id {kind}, text string")


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the text decoded from them, per row."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, sha = _codec(vocabulary.value), lambda x: hashlib.sha256(x).hexdigest()
        for batch in batches:
            for part in slices(batch):
                ids = codec.encode(part.column("text").to_pylist())
                columns = [[len(x) // 4 for x in ids], [sha(x) for x in ids], [sha(codec.decode(x).encode()) for x in ids]]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, columns)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text of the ``documents`` table in ``data_dir``."""
    return token_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
