"""Language identification by cross-parsing.

For every language a suffix automaton holds a sample of labelled text. A text
is parsed by each automaton into the longest phrases that occur in the sample,
beginning anew at every word, so that each distinct word is parsed once. A
phrase costs as many bits as it takes to name a place in the sample, and a
letter that the sample lacks its own bits besides. Samples of any size can then
be compared: a larger one needs fewer phrases but more bits for each. The
language that needs the fewest bits wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import distinct, slices, split_words
from contrail.session import ship_code

#: Sample of each language: at most this many documents, and letters of them all.
SAMPLE_DOCS, SAMPLE_LETTERS = 64, 40_000
#: Bits of a letter that a sample lacks.
NEW_LETTER = 16.0
UNDETERMINED = "und"


class SuffixAutomaton:
    """Recognises every substring of one text."""

    def __init__(self, text: str):
        self.place = math.log2(len(text) + 1)
        self.next: list[dict[str, int]] = [{}]
        link, length, last = [-1], [0], 0
        for c in text:
            new = len(self.next)
            self.next.append({})
            link.append(0)
            length.append(length[last] + 1)
            p = last
            while p >= 0 and c not in self.next[p]:
                self.next[p][c] = new
                p = link[p]
            if p >= 0:
                q = self.next[p][c]
                if length[p] + 1 == length[q]:
                    link[new] = q
                else:
                    copy = len(self.next)
                    self.next.append(dict(self.next[q]))
                    link.append(link[q])
                    length.append(length[p] + 1)
                    while p >= 0 and self.next[p].get(c) == q:
                        self.next[p][c] = copy
                        p = link[p]
                    link[q] = link[new] = copy
            last = new

    def bits(self, text: str) -> float:
        """Bits of the greedy parse; a letter the sample lacks is a phrase of its own."""
        count, new, steps, start = 0, 0, self.next, self.next[0]
        state = start
        for c in text:
            to = state.get(c)
            if to is None:
                if state is not start:
                    count += 1
                to = start.get(c)
                if to is None:
                    new += 1
                    state = start
                    continue
            state = steps[to]
        return (count + new + (state is not start)) * self.place + new * NEW_LETTER


def letters(text: str) -> str:
    """The text's letters in lower case; anything else between them is one blank."""
    text = text.lower()
    return text if text.isalpha() else " ".join("".join(c if c.isalpha() else " " for c in text).split())


def learn_languages(docs: DataFrame, most_docs: int = SAMPLE_DOCS, most_letters: int = SAMPLE_LETTERS) -> dict[str, str]:
    """A text sample of each value of lang, from at most most_docs documents spread evenly by hash and most_letters of them.

    docs holds doc_id, text and lang; rows where text or lang is null are left
    out. A text gives its share of the letters, twice over, from a place that a
    hash chooses. No language's sample depends on another's.
    """
    docs = docs.filter("text is not null and lang is not null").select("doc_id", "text", "lang")
    place = F.xxhash64("doc_id")
    chosen = docs.groupBy("lang", F.pmod(place, F.lit(most_docs)).alias("part")).agg(F.min_by("doc_id", place).alias("doc_id")).select("doc_id")
    share = 2 * most_letters // most_docs
    begin = F.pmod(place, F.greatest(F.lit(1), F.length("text") - 4 * share + 1)) + 1
    # At most most_docs ids for each language are broadcast and read back.
    rows = docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "lang", F.substring("text", begin.cast("int"), F.lit(4 * share)).alias("text")).collect()
    samples: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        samples.setdefault(r.lang, []).append(letters(r.text))
    return {lang: f" {' '.join(texts)} "[:most_letters] for lang, texts in sorted(samples.items()) if any(texts)}


def _identified(samples: dict[str, str]):
    names = np.array([*samples, UNDETERMINED], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [SuffixAutomaton(text) for text in samples.values()]
        known: dict[int, tuple[int, ...]] = {}
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                n = part.num_rows
                totals = np.zeros((n, len(automata) + 1))
                if len(words.hash):
                    first, codes = distinct(words.hash)
                    counts = []
                    for h, i in zip(words.hash[first].tolist(), first.tolist(), strict=True):
                        c = known.get(h)
                        if c is None:
                            word = letters(words.text(i))
                            padded = f" {word} "
                            c = known[h] = (len(word), *(a.bits(padded) for a in automata)) if word else (0,) * (len(automata) + 1)
                        counts.append(c)
                    sums = np.zeros((len(codes) + 1, len(automata) + 1))
                    np.cumsum(np.array(counts)[codes], axis=0, out=sums[1:])
                    totals = sums[words.bounds[1:]] - sums[words.bounds[:-1]]
                best, score = np.full(n, len(automata)), np.zeros(n)
                if automata:
                    found = totals[:, 0] > 0
                    order = np.sort(totals[:, 1:], axis=1)
                    best = np.where(found, totals[:, 1:].argmin(axis=1), best)
                    rival = order[:, 1] if len(automata) > 1 else 2 * order[:, 0]
                    score = np.where(found, 1 - order[:, 0] / np.maximum(rival, 1), 0.0)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return run


def identify_languages(docs: DataFrame, samples: dict[str, str]) -> DataFrame:
    """Predict each whole text's language from samples by language.

    docs holds doc_id and text; other columns are ignored. Returns doc_id,
    lang_pred (`und` where the text is null or has no letter, or nothing was
    learned; the first language by name among equals) and score, the share of
    bits saved against the second-best language, from 0 to 1.
    """
    ship_code()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_identified(samples), "doc_id long, lang_pred string, score double")
