"""Shared helpers of the text operators: written intermediate tables and vectorised word splitting."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import fresh_path

#: Bytes of text handled at once inside a task, so that working arrays stay small.
SLICE_BYTES = 2 << 20

#: Most rows of ids, or of short lists by id, that are broadcast; longer tables are joined by a shuffle.
BROADCAST_ROWS = 500_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: A fixed random 64-bit value for each byte; white space counts for nothing.
_VALUE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_VALUE[_SPACE] = 0
#: The same without ASCII punctuation, so that marks after a word leave its hash as it is.
_PLAIN_VALUE = np.where([b < 128 and not chr(b).isalnum() for b in range(256)], np.uint64(0), _VALUE)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back.

    Later steps then start from files every executor can read, not from the
    lineage of lost ones.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small(ids: DataFrame) -> DataFrame:
    """Mark a table of one row per document id for broadcast if it is small enough, by count."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about `size` bytes of text; a longer text is a run of its own."""
    texts = batch.column("text")
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else [0]
    row = 0
    while row < len(texts):
        until = max(row + 1, int(np.searchsorted(ends, int(ends[row]) + size, "right")) - 1)
        yield batch.slice(row, until - row)
        row = until


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the offset of each text; a null is empty."""
    texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def run_hashes(values: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Karp-Rabin hash of each run of values; a run lasts until the next one starts."""

    def powers(step: np.uint64) -> np.ndarray:
        out = np.full(len(values) - start[0], step, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out, out=out)

    # Weights count from the first run on; the step's inverse takes each run back to its own start.
    weighted = powers(_STEP)
    weighted *= values[start[0] :]
    sums = np.add.reduceat(weighted, start - start[0])
    del weighted
    return mix(sums * powers(_STEP_BACK)[start - start[0]])


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An index of one occurrence of each distinct value, and each value's place in that list."""
    codes, found = pd.factorize(hashes)
    first = np.empty(len(found), np.int64)
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    return first, codes


@dataclass
class Words:
    """The words of some texts, in order."""

    data: np.ndarray  # bytes of all texts, A-Z lower-cased
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    hash: np.ndarray  # 64-bit hash of each word
    bounds: np.ndarray  # word index at which each text begins; one more than texts

    def text(self, i: int) -> str:
        return self.data[self.start[i] : self.end[i]].tobytes().decode("utf-8", "replace")


def split_words(texts: pa.Array, letters_only: bool = False) -> Words:
    """Split texts at ASCII white space, lower-casing A-Z, and hash every word by a Karp-Rabin sum.

    With letters_only, ASCII punctuation is left out of the hashes, and words of nothing else are left out.
    """
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    begins[edge] = inside[edge + 1]
    ends[edge - 1] = inside[edge]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if not len(start):
        return Words(data, start, end, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64))
    hashes = run_hashes((_PLAIN_VALUE if letters_only else _VALUE)[data], start)
    bounds = np.searchsorted(start, offsets)
    if letters_only:
        kept = hashes != 0
        start, end, hashes, bounds = start[kept], end[kept], hashes[kept], np.append(0, np.cumsum(kept))[bounds]
    return Words(data, start, end, hashes, bounds)
