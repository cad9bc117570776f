"""Contexts of whole words: which words follow a common run of one or two words.

A run is counted if it makes up a least share of all text. A first pass names the
runs that come near this share in some part of the text, with how far they go
beyond. Those whose parts add up to too little cannot reach it in all text; a
second pass counts the others exactly. Their number stays bounded however many
parts there are. A context is kept if its next
words differ clearly from those of its shorter suffix. What its counts leave
over goes to the suffix, so the chances after every context sum to one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import Words, mix, slices, split_words, stored

#: Words in the longest context.
LONGEST = 2
#: Least count of a context with its next word.
LEAST_COUNT = 4
#: Taken off every count for next words not counted.
DISCOUNT = 0.75
#: Least number of words whose runs are counted together by the first pass; up to twice as many are.
_PART = 1 << 21
#: Part of the least share from which the first pass names a run.
_NEAR_SHARE = 0.75
_FACTOR = np.uint64(0x8CB92BA72F3D8DD7)
_NEAR_BITS = np.uint64(42)


class Table:
    """Numbers by 64-bit hash."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: float):
        order = np.argsort(keys)
        self.keys, self.values, self.missing = keys[order], values[order], missing

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the keys are in the table, and where."""
        if not hasattr(self, "near"):
            self.near = np.zeros(1 << 22, bool)
            self.near[self.keys >> _NEAR_BITS] = True
        at = np.flatnonzero(self.near[keys >> _NEAR_BITS])
        if not len(at):
            return at, at
        place = np.searchsorted(self.keys, keys[at])
        hit = self.keys[np.minimum(place, len(self.keys) - 1)] == keys[at]
        return at[hit], place[hit]

    def find(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), self.missing)
        at, place = self.places(keys)
        out[at] = self.values[place]
        return out

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "near"}


def word_runs(hashes: np.ndarray, bounds: np.ndarray, longest: int = LONGEST) -> list[np.ndarray]:
    """Hashes of the runs of 1, 2 and more words that end at each word, longest words before it at most; 0 where the text begins too late."""
    place = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
    runs = [hashes]
    for size in range(1, longest + 1):
        run = np.zeros_like(hashes)
        run[1:] = mix(runs[-1][:-1] * _FACTOR + hashes[1:])
        run[place < size] = 0
        runs.append(run)
    return runs


def _often(held: list[tuple[np.ndarray, np.ndarray]], size: int, rate: float) -> tuple[np.ndarray, np.ndarray]:
    """Runs of one size that make up the rate of the held words, in order, and their occurrences beyond it."""
    ordered = np.empty(sum(len(hashes) for hashes, _ in held), np.uint64)
    filled = 0
    for hashes, bounds in held:
        ordered[filled : filled + len(hashes)] = word_runs(hashes, bounds, size)[size]
        filled += len(hashes)
    ordered.sort()
    # A run that occurs so often is still there so many places after its first one.
    least = max(1, math.ceil(rate * len(ordered)))
    early = ordered[: max(0, len(ordered) - least + 1)]
    named = (early == ordered[least - 1 :]) & (early != 0)
    named[1:] &= early[1:] != early[:-1]
    starts = np.flatnonzero(named)
    often = ordered[starts]
    return often, np.searchsorted(ordered, often, "right") - starts - rate * len(ordered)


def _common_in_parts(rate: float):
    """Name the runs that make up the rate in some part of the text, with their contexts, shorter suffixes and occurrences beyond the rate."""

    def found(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for size in range(1, LONGEST + 1):
            often, beyond = _often(held, size, rate)
            if not len(often):
                continue
            table = Table(often, often, 0)
            context, shorter, word = np.zeros((3, len(often)), np.uint64)
            for hashes, bounds in held:
                runs = word_runs(hashes, bounds, size)
                at, place = table.places(runs[size])
                context[place], shorter[place], word[place] = runs[size - 1][at - 1], runs[size - 1][at], hashes[at]
            columns = often, context, shorter, word
            yield pa.RecordBatch.from_arrays([*[pa.array(c.view(np.int64)) for c in columns], pa.array(beyond)], ["run", "context", "shorter", "word", "beyond"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Only the words' own hashes are held; those of runs are made again when needed, as they take several times the memory.
        held, n = [], 0
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                if len(words.hash):
                    held.append((words.hash, words.bounds))
                    n += len(words.hash)
                if n >= 2 * _PART:
                    # Half stays for the last part: in a few words, every run is common.
                    half = (len(held) + 1) // 2
                    yield from found(held[:half])
                    held = held[half:]
                    n = sum(len(hashes) for hashes, _ in held)
        if held:
            yield from found(held)

    return run


def _counted(named: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, counts = Table(named, named, 0), np.zeros(len(named), np.int64)
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"))
                if len(words.hash):
                    for runs in word_runs(words.hash, words.bounds)[1:]:
                        counts += np.bincount(table.places(runs)[1], minlength=len(named))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(table.keys[seen].view(np.int64)), pa.array(counts[seen])], ["run", "n"])

    return run


def _near_common(docs: DataFrame, words: int, least: float) -> DataFrame:
    """Every run that occurs at least so often in all text, and few others."""
    # Parts of many words name few runs.
    parts = docs.coalesce(max(1, words // _PART))
    named = parts.mapInArrow(_common_in_parts(_NEAR_SHARE * least / max(1, words)), "run long, context long, shorter long, word long, beyond double")
    named = named.groupBy("run").agg(*[F.min(c).alias(c) for c in ("context", "shorter", "word")], F.sum("beyond").alias("beyond"))
    # Parts that don't name a run hold less of it than the rate, so they take nothing off this sum. The last factor keeps rounding from losing a run.
    return named.filter(F.col("beyond") >= (1 - _NEAR_SHARE) * least * (1 - 1e-6)).drop("beyond")


def common_runs(docs: DataFrame, words: int, share: float) -> pd.DataFrame:
    """Exact counts of all runs of two and more words that make up the share of all words: run, context, shorter, word, n."""
    least = max(LEAST_COUNT, share * words)
    named = stored(_near_common(docs, words, least), "runs")
    hashes = named.select("run").toArrow().column("run").to_numpy().view(np.uint64)
    counts = docs.mapInArrow(_counted(hashes), "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    return named.join(counts.filter(F.col("n") >= least), "run").toArrow().to_pandas()


@dataclass
class WordContexts:
    """Chances of next words after the kept contexts, and what each context leaves to its suffix."""

    seen: Table
    left: Table

    def apply(self, words: Words, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chances of all words in their contexts, from those without, and the part left for the end of each text."""
        runs, ends = word_runs(words.hash, words.bounds), np.ones(len(words.bounds) - 1)
        some = np.flatnonzero(np.diff(words.bounds))
        if not len(self.left.keys):
            return chance, ends
        for size in range(1, LONGEST + 1):
            left = self.left.find(runs[size - 1])
            ends[some] *= left[words.bounds[some + 1] - 1]
            before = np.append(1.0, left[:-1])
            before[runs[size] == 0] = 1.0
            chance = self.seen.find(runs[size]) + before * chance
        return chance, ends


def kept_word_contexts(runs: pd.DataFrame, counts: pd.Series, words: int, least_divergence: float) -> WordContexts:
    """Keep the contexts whose next words diverge from their suffix's; counts holds those of single common words by hash."""
    known = pd.concat([counts, runs.set_index("run")["n"]])
    rows = runs.assign(total=known.reindex(runs["context"]).to_numpy(), plain=known.reindex(runs["word"]).to_numpy() / max(1, words))
    share = (rows["n"] / rows["total"]).set_axis(rows["run"])
    below = share.reindex(rows["shorter"]).to_numpy()
    rows["below"] = np.where(np.isnan(below), rows["plain"], below)
    rows["gain"] = rows["n"] * np.log(rows["n"] / rows["total"] / rows["below"])
    rows["part"] = (rows["n"] - DISCOUNT) / rows["total"]
    sums = rows.groupby("context").agg(total=("total", "first"), n=("n", "sum"), below=("below", "sum"), gain=("gain", "sum"), part=("part", "sum"))
    rest = sums["total"] - sums["n"]
    sums["gain"] += rest * np.log(np.maximum(rest, 0.5) / sums["total"] / np.maximum(1 - sums["below"], 1e-9))
    kept = sums[sums["gain"] >= least_divergence]
    rows = rows[rows["context"].isin(kept.index)]

    def table(keys, values, missing: float) -> Table:
        return Table(keys.to_numpy(np.int64).view(np.uint64), values.to_numpy(np.float64), missing)

    return WordContexts(table(rows["run"], rows["part"], 0.0), table(kept.index, 1 - kept["part"], 1.0))
