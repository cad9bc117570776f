"""Toxicity scores from a learned lexicon, found also where terms are misspelled.

The lexicon comes from labelled documents: abusive words, and word beginnings
that abusive words share. Words are matched by a Levenshtein automaton run
against the lexicon's trie, so one pass over a word's letters finds every term
within its allowed number of edits. A hit counts less where the words around it
mark a quotation. A logistic curve over the weight of the hits, their share of
the text and their densest stretch gives the score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import Words, distinct, slices, split_words, stored
from contrail.session import ship_code

#: Labelled documents the model is fitted on at most, taken in hash order.
SAMPLE = 6000
#: Words on each side of a hit that are searched for quotation marks.
WINDOW = 12
#: What a quoted hit counts, against 1 for an unquoted one.
QUOTED = 0.2
#: Evidence, in nats, that a lexicon entry must bring to be kept.
ENTRY_COST = 12.0

_LETTERS = re.compile(r"[^\W\d_]+")
#: A word with the digits and symbols inside it, which may stand for letters.
_DISGUISED = re.compile(r"[^\W\d_][^\s,;:/()\"]*[^\W_]")
_OPEN, _CLOSE = "\"“«„‘", "\"”»“’"


def allowed_edits(term: str) -> int:
    """Edits at which a word still counts as this term."""
    return (len(term) >= 5) + (len(term) >= 9)


class Matcher:
    """Deterministic automaton of the lexicon with edits; its states are built as words need them.

    A state is a set of (trie node, edits, letter due) triples plus the heaviest
    word beginning passed. A letter is due where the text has it after its
    successor: two swapped letters are one edit. The first letter must be right,
    which keeps short unrelated words out.
    """

    def __init__(self, terms: dict[str, float], stems: dict[str, float]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[tuple[float, int] | None] = [None]
        self.stem: list[float] = [0.0]
        self.reach: list[int] = [0]  # most edits any term below allows
        for words, is_stem in ((terms, False), (stems, True)):
            for word, weight in words.items():
                edits = 0 if is_stem else allowed_edits(word)
                node = 0
                for c in word:
                    if c not in self.children[node]:
                        self.children[node][c] = len(self.children)
                        self.children.append({})
                        self.term.append(None)
                        self.stem.append(0.0)
                        self.reach.append(0)
                    node = self.children[node][c]
                    self.reach[node] = max(self.reach[node], edits)
                if is_stem:
                    self.stem[node] = weight
                else:
                    self.term[node] = (weight, edits)
        self.start = (frozenset({(0, 0, "")}), 0.0)
        self.steps: dict = {self.start: {}}

    def _step(self, state, c: str):
        positions, stem = state
        found: dict[int, int] = {}
        swapped: dict[tuple[int, str], int] = {}
        for node, edits, due in positions:
            if due:
                moves = [(node, edits)] if c == due else []
            elif node == 0:
                moves = [(self.children[0][c], 0)] if c in self.children[0] else []
            elif edits >= self.reach[node]:  # no edit is left
                moves = [(self.children[node][c], edits)] if c in self.children[node] else []
            else:
                moves = [(node, edits + 1)]  # an extra letter in the text
                moves += [(child, edits + (letter != c)) for letter, child in self.children[node].items()]
                for letter, child in self.children[node].items():
                    after = self.children[child].get(c)
                    if after and letter != c and edits < self.reach[after]:
                        swapped[after, letter] = min(edits + 1, swapped.get((after, letter), 99))
            while moves:
                at, e = moves.pop()
                if e <= self.reach[at] and e < found.get(at, 99):
                    found[at] = e
                    if e < self.reach[at]:
                        moves += [(child, e + 1) for child in self.children[at].values()]  # a letter the text lacks
                    if e == 0:
                        stem = max(stem, self.stem[at])
        places = [(node, e, "") for node, e in found.items()] + [(node, e, due) for (node, due), e in swapped.items()]
        to = (frozenset(places), stem)
        self.steps.setdefault(to, {})
        self.steps[state][c] = to
        return to

    def weight(self, word: str) -> float:
        """Weight of the heaviest entry this word matches; each edit halves a term's weight."""
        state, steps = self.start, self.steps
        for c in word:
            state = steps[state].get(c) or self._step(state, c)
            if not state[0]:
                return state[1]
        best = state[1]
        for node, edits, due in state[0]:
            if not due and (t := self.term[node]) and edits <= t[1]:
                best = max(best, t[0] * 0.5**edits)
        return best


def is_quoted(words: Words, i: int, low: int, high: int) -> bool:
    """Whether a quotation opens before word i and closes after it, within the window."""
    depth = any(words.text(i).startswith(c) for c in _OPEN)
    for k in range(i - 1, max(low, i - WINDOW) - 1, -1):
        if depth:
            break
        w = words.text(k).rstrip(".,;:!?")
        if w[-1:] and w[-1] in _CLOSE:
            return False
        depth = w[:1] != "" and w[0] in _OPEN
    if not depth:
        return False
    for k in range(i, min(high, i + WINDOW + 1)):
        w = words.text(k).rstrip(".,;:!?")
        if w[-1:] and w[-1] in _CLOSE:
            return True
    return False


def word_weight(word: str, matcher: Matcher) -> float:
    """Weight of the heaviest entry that a word between blanks matches, by its runs of letters or as a whole."""
    word = word.lower()
    parts = _LETTERS.findall(word)
    if len(parts) > 1:
        parts += _DISGUISED.findall(word)
    return max(map(matcher.weight, parts), default=0.0)


def features(texts: pa.Array, matcher: Matcher) -> np.ndarray:
    """For each text: log weight of its hits, their root share of the words, and their densest stretch."""
    words = split_words(texts)
    out = np.zeros((len(texts), 3))
    if not len(words.hash):
        return out
    first, codes = distinct(words.hash)
    weights = np.array([word_weight(words.text(i), matcher) for i in first.tolist()])[codes]
    hits = np.flatnonzero(weights)
    doc = np.searchsorted(words.bounds, hits, "right") - 1
    for k, d in zip(hits.tolist(), doc.tolist(), strict=True):
        if is_quoted(words, k, int(words.bounds[d]), int(words.bounds[d + 1])):
            weights[k] *= QUOTED
    sums = np.append(0, np.cumsum(weights))
    for d in np.unique(doc).tolist():
        a, b = int(words.bounds[d]), int(words.bounds[d + 1])
        total = sums[b] - sums[a]
        span = min(100, b - a)
        peak = (sums[a + span : b + 1] - sums[a : b + 1 - span]).max()
        out[d] = math.log1p(total), math.sqrt(total / (b - a + 5)), math.log1p(peak)
    return out


@dataclass
class ToxicityModel:
    terms: dict[str, float]
    stems: dict[str, float]
    curve: list[float]  # intercept, then one factor for each feature

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + x @ np.array(self.curve[1:]), -30, 30)))


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each batch: how many toxic and clean texts' distinct words begin with, or are, some letters."""
    for batch in batches:
        counts: dict[str, list[int]] = {"": [0, 0]}
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
            for word in set(_LETTERS.findall((text or "").lower())):
                for key in ("", *(word[:k] for k in range(3, min(len(word), 12) + 1)), word + "$"):
                    counts.setdefault(key, [0, 0])[toxic] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts)), pa.array([c[1] for c in counts.values()], pa.int64()), pa.array([c[0] for c in counts.values()], pa.int64())],
            ["entry", "toxic", "clean"],
        )


def choose_lexicon(counts: list[tuple[str, int, int]], toxic: int, clean: int) -> tuple[dict[str, float], dict[str, float]]:
    """Terms and stems that best explain the toxic words: a stem stands where its longer entries explain no more.

    Toxic words that begin with a stem stay terms beside it, as only terms are found when misspelled.
    """
    share = toxic / max(1, toxic + clean)

    def gain(a: int, b: int) -> float:
        rate = a / (a + b)
        if rate <= share:
            return 0.0
        return a * math.log(rate / share) + (b * math.log((1 - rate) / (1 - share)) if b else 0.0) - ENTRY_COST

    best: dict[str, tuple[float, list[tuple[str, int, int]]]] = {}
    for entry, a, b in sorted(counts, key=lambda r: -len(r[0])):
        own, (below, chosen) = gain(a, b), best.pop(entry, (0.0, []))
        kept = (own, [(entry, a, b)]) if own > below else (below, chosen)
        if kept[0] > 0 and len(entry) > 3:
            # a whole word hangs below its letters, a stem below one letter less
            parent = entry[:-1][:12]
            value, entries = best.get(parent, (0.0, []))
            best[parent] = value + kept[0], entries + kept[1]
        elif kept[0] > 0:
            best[entry + "^"] = kept

    def weight(a: int, b: int) -> float:
        return math.log((a + 0.5) / (toxic + 1)) - math.log((b + 0.5) / (clean + 1))

    stems = {entry: weight(a, b) for _, entries in best.values() for entry, a, b in entries if not entry.endswith("$")}
    terms = {
        entry[:-1]: weight(a, b) for entry, a, b in counts
        if entry.endswith("$") and (gain(a, b) > 0 or weight(a, b) > 0 and any(entry[:k] in stems for k in range(3, len(entry))))
    }
    return terms, stems


def _fit_curve(x: np.ndarray, y: np.ndarray) -> list[float]:
    """Logistic regression by Newton's method with a small ridge."""
    x = np.column_stack((np.ones(len(x)), x))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), slope)
        w += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-6:
            break
    return w.tolist()


def _features(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(model.terms, model.stems)
        for batch in batches:
            x = features(batch.column("text"), matcher)
            yield pa.RecordBatch.from_arrays([*(pa.array(c) for c in x.T), batch.column("toxic")], ["a", "b", "c", "toxic"])

    return run


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn the lexicon and the score's curve from at most `sample` labelled documents.

    docs holds doc_id and text, labels doc_id and toxic (0 or 1; rows with null
    are left out). Without any labelled document every score is 0.5.
    """
    ship_code()
    chosen = (
        labels.filter("toxic in (0, 1)").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    )
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    counts = rows.mapInArrow(_beginnings, "entry string, toxic long, clean long").groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # Only entries with enough toxic words can bring ENTRY_COST nats.
    found = [tuple(r) for r in counts.filter("entry = '' or toxic >= 4 and toxic > 0.2 * clean").collect()]
    toxic, clean = next(((a, b) for e, a, b in found if not e), (0, 0))
    terms, stems = choose_lexicon([r for r in found if r[0]], toxic, clean)
    model = ToxicityModel(terms, stems, [0.0] * 4)
    x = np.array([tuple(r) for r in rows.select("text", "toxic").mapInArrow(_features(model), "a double, b double, c double, toxic int").collect()]).reshape(-1, 4)
    if len(x):
        model.curve = _fit_curve(x[:, :3], x[:, 3])
    return model


def _scored(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(model.terms, model.stems)
        for batch in batches:
            for part in slices(batch):
                score = model.score(features(part.column("text"), matcher))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: doc_id and score from 0 to 1, higher for likelier toxic.

    docs holds doc_id and text; other columns are ignored. Null, empty and
    wordless texts get the score of a text without hits.
    """
    ship_code()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_scored(model), "doc_id long, score double")
