"""Toxicity scores from a lexicon that also catches misspelled terms.

Terms (whole words, or stems that begin a word) are learned from labelled
texts and joined with a short list of insults.  A stem counts only where a
text uses it repeatedly, since ordinary words may begin alike.  A Levenshtein
automaton of all terms, walked through their trie, accepts words one edit away.  The words
around each hit tell abuse from quotation, and a logistic regression turns
the weighted hits of a text into its score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Set

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.llm.labels import held_out, training_sample
from castgraph.llm.words import slices

#: Terms and weights are learned from up to this many labelled texts of either class.
TRAINING_TEXTS = 3000
#: Of the texts with a learned term, at least this part is toxic, and by chance that would be so in one of e**16 terms.
MIN_PRECISION = 0.9
MIN_EVIDENCE = 16.0
THRESHOLD = 0.3

#: Plain English insults, known without any labels.
INSULTS = "bastard clown creep disgusting dumbass fool idiot imbecile jerk loser moron pathetic scum stupid trash worthless".split()
#: Verbs and nouns by which a text speaks about a term instead of using it.
REPORTING = frozenset("said says saying called calls calling quote quoted quotes wrote writes word words term terms insult insults slur slurs".split())

#: A term that ends with this sign is a whole word; any other begins a word.
END = "$"
#: Whole words from this length on may differ by one edit.
MIN_FUZZY = 5
CONTEXT = 5
#: Letters of a stem, and how often a text has to use it: at least twice, and once in so many words.
STEM_LETTERS = range(4, 13)
STEM_GAP = 100
_WORD = re.compile(r"\w+")
_QUOTES = re.compile(r"[\"“”„«»]")


def repeated_stems(words: list[str], known: Set[str] | None = None, total: int | None = None) -> set[str]:
    """Beginnings of words, of the ``known`` ones if given, that a text of ``total`` words uses often enough to count."""
    total = len(words) if total is None else total
    counts: Counter[str] = Counter()
    for word, n in Counter(words).items():
        for stem in (word[:k] for k in STEM_LETTERS if k <= len(word)):
            if known is None or stem in known:
                counts[stem] += n
    return {stem for stem, n in counts.items() if n >= 2 and n * STEM_GAP >= total}


class TermAutomaton:
    """Accepts words that begin with a stem or lie within one edit of a whole-word term.

    The states are sets of (trie node, edits so far), built when first reached.
    """

    def __init__(self, terms: Iterable[str]) -> None:
        terms = set(terms)
        self.stems = {term for term in terms if not term.endswith(END)}
        self.children: list[dict[str, int]] = [{}]
        self.ends, self.fuzzy = [False], [False]
        for term in sorted(terms):
            whole, node = term.endswith(END), 0
            may = whole and len(term) - 1 >= MIN_FUZZY
            self.fuzzy[0] |= may
            for char in term:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    self.children.append({})
                    self.ends.append(False)
                    self.fuzzy.append(False)
                node = self.children[node][char]
                self.fuzzy[node] |= may
            self.ends[node] = True
        self.states: list[frozenset[tuple[int, int]]] = []
        self.numbers: dict[frozenset[tuple[int, int]], int] = {}
        self.steps: list[dict[str, int]] = []
        self.ordinary: set[str] = set()
        self.letters = {c for node in self.children for c in node}
        self.start = self._number({(0, 0)})

    def _number(self, state: set[tuple[int, int]]) -> int:
        full = set(state)
        for node, edits in state:  # a letter of the term may be missing
            if edits == 0 and self.fuzzy[node]:
                full |= {(child, 1) for c, child in self.children[node].items() if c != END and self.fuzzy[child]}
        key = frozenset(full)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
            self.steps.append({})
        return self.numbers[key]

    def _step(self, state: int, char: str) -> int:
        after = set()
        for node, edits in self.states[state]:
            children = self.children[node]
            if char in children and (edits == 0 or self.fuzzy[children[char]]):
                after.add((children[char], edits))
            if edits == 0 and char != END and self.fuzzy[node]:  # an extra letter, or another one
                after |= {(node, 1)} | {(child, 1) for c, child in children.items() if c not in (END, char) and self.fuzzy[child]}
        return self._number(after)

    def match(self, word: str) -> int | None:
        """The edits between ``word`` and the nearest term; None if it is too far from all or an ordinary word."""
        return None if word in self.ordinary else self._match(word)

    def _match(self, word: str) -> int | None:
        state, best = self.start, None
        for char in (*word, END):
            char = char if char in self.letters else "\0"
            steps = self.steps[state]
            state = steps[char] if char in steps else steps.setdefault(char, self._step(state, char))
            if not self.states[state]:
                break
            for node, edits in self.states[state]:
                if self.ends[node]:
                    if edits == 0:
                        return 0
                    if char == END:  # a stem has to stand as it is
                        best = edits
        return best


def context_features(text: str, hits: dict[str, int]) -> list[float]:
    """Sums over the hits in a lower-case text: used in abuse, quoted or talked about, misspelled, and their density."""
    words = [(m.group(), m.start(), m.end()) for m in _WORD.finditer(text)]
    marks = [m.start() for m in _QUOTES.finditer(text)]
    use = mention = misspelled = 0.0
    for i, (word, start, end) in enumerate(words):
        if word in hits:
            around = words[max(0, i - CONTEXT) : i + CONTEXT + 1]
            low, high = around[0][1], around[-1][2]
            k = int(np.searchsorted(marks, start)) if marks else 0
            quoted = bool(marks) and k > 0 and k < len(marks) and marks[k - 1] >= low - 1 and marks[k] <= high
            if quoted or any(w in REPORTING for w, _, _ in around):
                mention += 1
            elif hits[word]:
                misspelled += 1
            else:
                use += 1
    return [np.log1p(use), float(use > 0), np.log1p(100 * use / max(len(words), 1)), np.log1p(misspelled), np.log1p(mention)]


def text_features(automaton: TermAutomaton, texts: list[str | None]) -> np.ndarray:
    """A row of context features for each text; zeros without hits."""
    hits: dict[str, int | None] = {}
    rows = []
    for text in ((t or "").lower() for t in texts):
        words = _WORD.findall(text)
        different = set(words)
        hits.update({w: automaton.match(w) for w in different if w not in hits})
        found = {w: edits for w in different if (edits := hits[w]) is not None}
        begun = {w for w in found if any(w[:k] in automaton.stems for k in STEM_LETTERS)}
        if begun:
            rare = automaton.stems - repeated_stems([w for w in words if w in begun], automaton.stems, len(words))
            found = {w: edits for w, edits in found.items() if not any(w[:k] in rare for k in STEM_LETTERS)}
        rows.append(context_features(text, found) if found else [0.0] * 5)
    return np.array(rows).reshape(-1, 5)


def learn_terms(sample: DataFrame, weights: np.ndarray) -> list[str]:
    """Words and stems that tell toxic texts from others, from a bounded labelled sample (text, label).

    ``weights`` says how many texts a clean and a toxic one of the sample stand
    for.  A term's precision is that among all these; the evidence for it is
    what the sample itself shows.

    A stem gives way to a longer one that occurs in three quarters as many
    texts, so that terms are as specific as the labels allow.  Each term then has to
    explain toxic texts that no better term explains; otherwise any word of a
    toxic text with many near copies would do.
    """

    def stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: list[Counter[str]] = [Counter(), Counter()]
        for batch in batches:
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                words = [w for w in _WORD.findall((text or "").lower()) if not w.isdigit()]
                counts[label][""] += 1
                counts[label].update(repeated_stems(words) | {w + END for w in words if len(w) <= 24})
        if names := list(counts[0] | counts[1]):
            columns = [names, [counts[1][t] for t in names], [counts[0][t] for t in names]]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0]), *(pa.array(c, pa.int64()) for c in columns[1:])], ["term", "toxic", "clean"])

    texts = sample.dropDuplicates(["text"])
    counts = texts.mapInArrow(stems, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = counts.persist()
    every = counts.where("term = ''").first()
    if not every or not every.toxic or not every.clean:
        counts.unpersist()
        return []
    usual = every.toxic / (every.toxic + every.clean)
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    against = F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    evidence = F.when(F.col("toxic") > 0, F.col("toxic") * F.log(share / usual) + against)
    all_clean, all_toxic = (F.col(name) * float(weight) for name, weight in zip(("clean", "toxic"), weights))
    precise = (F.col("term") != "") & (all_toxic >= MIN_PRECISION * (all_toxic + all_clean))
    # Only terms of the sampled texts with enough evidence reach the driver.
    toxic = {row.term: row.toxic for row in counts.where(precise & (evidence >= MIN_EVIDENCE)).collect()}
    counts.unpersist()
    replaced = {t[:n] for t in toxic for n in range(4, len(t)) if toxic.get(t[:n], 0) * 0.75 <= toxic[t]}
    chosen: set[str] = set()
    for term in sorted(toxic.keys() - replaced, key=lambda t: (len(t), t)):
        if not any(term[:n] in chosen for n in range(4, len(term))):
            chosen.add(term)

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [_WORD.findall((t or "").lower()) for t in batch.column("text").to_pylist()]
            found = [sorted(repeated_stems(ws, chosen) | {w + END for w in ws} & chosen) for ws in words]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], ["terms"])

    left = [set(row.terms) for row in texts.where("label = 1").mapInArrow(present, "terms array<string>").collect()]
    terms: list[str] = []
    while True:
        term, n = min(Counter(t for ts in left for t in ts).items(), key=lambda x: (-x[1], x[0]), default=("", 0))
        if n == 0 or -n * np.log(usual) < MIN_EVIDENCE:
            break
        terms.append(term)
        left = [ts for ts in left if term not in ts]
    return terms


def ordinary_words(sample: DataFrame, automaton: TermAutomaton) -> set[str]:
    """Words of clean labelled texts that lie one edit from a term: they are no misspellings."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = set().union(*(_WORD.findall((t or "").lower()) for t in batch.column("text").to_pylist()))
            yield pa.RecordBatch.from_arrays([pa.array([w for w in words if automaton.match(w)], pa.string())], ["word"])

    clean = sample.where("label = 0").select("text").mapInArrow(near, "word string")
    return {row.word for row in clean.distinct().collect()}


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Coefficients of a logistic regression over weighted rows by Newton's method; the last one is the constant."""
    weight = weight / weight.sum()
    x = np.column_stack((x, np.ones(len(x))))
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + penalty * w
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), slope)
    return w


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Score every row's whole text: doc_id, held_out, score, predicted.

    Null and empty texts have no hits.  Without labels of both classes the
    insults alone decide, with fixed weights.
    """
    sample, classes = training_sample(docs, labels, "toxic", TRAINING_TEXTS)
    automaton = TermAutomaton([*learn_terms(sample, classes), *(w + END for w in INSULTS)])
    automaton.ordinary = ordinary_words(sample, automaton)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                x = text_features(automaton, part.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays([part.column("label").cast(pa.int64()), pa.array(x.tolist(), pa.list_(pa.float64()))], ["label", "x"])

    rows = sorted(map(tuple, sample.mapInArrow(features, "label long, x array<double>").collect()))
    y = np.array([label for label, _ in rows], float)
    both = 0 < y.sum() < len(y)
    weights = fit_logistic(np.array([x for _, x in rows]), y, classes[y.astype(int)]) if both else np.array([1.0, 2.0, 0.5, 1.0, 0.2, -2.0])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                x = text_features(automaton, part.column("text").to_pylist())
                p = 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(p)], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of the ``documents`` table in ``data_dir``, learned from its ``labels``."""
    return toxicity_scores(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
