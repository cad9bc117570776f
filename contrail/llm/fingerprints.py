"""Document fingerprints by locally consistent parsing.

Neighbouring symbols toss coins: each takes the lowest bit in which it differs
from the one before, a few times over, until few labels are left. Local maxima
of the labels start a phrase, and a phrase's name depends on its symbols alone.
Parsing the names again gives longer phrases. Where a phrase starts is decided
by its close surroundings, so equal passages share their inner phrases wherever
they stand. A fingerprint keeps the smallest names of the longer phrases.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import SLICE_BYTES, mix, run_hashes, stored
from contrail.session import ship_code

#: Levels of parsing; names of the levels from FIRST on are kept, SIZE of them.
LEVELS, FIRST, SIZE = 3, 2, 48


def _toss(width: int) -> np.ndarray:
    """Label for every pair of labels (left, own): twice the lowest differing bit, plus its value."""
    left, own = np.meshgrid(np.arange(width), np.arange(width), indexing="ij")
    differ = left ^ own
    bit = np.log2(np.where(differ, differ & -differ, 1)).astype(int)
    return (2 * bit + (own >> bit & 1)).astype(np.uint8)


_TOSS = _toss(128)


def parse(names: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: the names of the phrases of all texts in a row, and where each text now starts.

    names holds one symbol a place; no text is empty.
    """
    edge = np.zeros(len(names), bool)
    edge[starts] = True
    new = edge.copy()
    new[1:] |= names[1:] != names[:-1]
    # A run of one symbol is a symbol of its own.
    first = np.flatnonzero(new)
    lengths = np.diff(first, append=len(names)).astype(np.uint64)
    names, edge = np.where(lengths > 1, mix(names[first] + lengths), names[first]), edge[first]
    differ = names ^ np.append(names[:1] + np.uint64(1), names[:-1])
    differ[edge] = 1
    low = differ & (~differ + np.uint64(1))
    bit = np.frexp(low.astype(np.float64))[1].astype(np.uint64) - np.uint64(1)
    label = (2 * bit + (names >> bit & np.uint64(1))).astype(np.uint8)
    label[edge] = 0
    for _ in range(3):
        label = _TOSS[np.append(label[:1], label[:-1]), label]
        label[edge] = 0
    peak = edge.copy()
    # The last symbol of a text starts no phrase, so that no text depends on the one behind it.
    peak[1:-1] |= (label[1:-1] > label[:-2]) & (label[1:-1] >= label[2:]) & ~edge[2:]
    phrase = np.flatnonzero(peak)
    return run_hashes(names, phrase), np.searchsorted(phrase, np.flatnonzero(edge))


def fingerprints(texts: list[str]) -> list[np.ndarray]:
    """For each text the smallest distinct names, as 32-bit numbers in order; none for an empty text."""
    out = [np.zeros(0, np.uint32)] * len(texts)
    filled = [i for i, t in enumerate(texts) if t]
    if not filled:
        return out
    names = mix(np.frombuffer("".join(texts[i] for i in filled).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64))
    lengths = np.array([len(texts[i]) for i in filled])
    starts = np.cumsum(lengths) - lengths
    kept: list[list[np.ndarray]] = [[] for _ in filled]
    for level in range(1, LEVELS + 1):
        names, starts = parse(names, starts)
        if level >= FIRST:
            short = (mix(names) >> np.uint64(32)).astype(np.uint32)
            for own, a, b in zip(kept, starts.tolist(), [*starts[1:].tolist(), len(names)], strict=True):
                own.append(short[a:b])
    for i, own in zip(filled, kept, strict=True):
        out[i] = np.unique(np.concatenate(own))[:SIZE]
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases; two empty texts are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    union = np.union1d(a, b)[:SIZE]
    return float((np.isin(union, a) & np.isin(union, b)).mean())


_RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, near_edited double, near_next double, text string, place int"


def _compared(docs: list[tuple[int, str]], prints: list[np.ndarray]) -> list[tuple]:
    """Compare each text but the last with its edited form and with the one after it."""
    edited = []
    for (_, text), (_, after) in zip(docs[:-1], docs[1:], strict=True):
        half = len(text) // 2
        edited.append(text[: len(text) - half] + after[:half])
    rows = []
    for k, (e, p) in enumerate(zip(edited, fingerprints(edited), strict=True)):
        own = prints[k]
        rows.append((docs[k][0], len(docs[k][1]), hashlib.sha256(e.encode()).hexdigest(), own.tobytes(), p.tobytes(), likeness(own, p), likeness(own, prints[k + 1]), None, 0))
    return rows


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64(), pa.string(), pa.int32()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [f.split()[0] for f in _RESULT.split(", ")])


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results of a sorted partition; its first and last text go on as they are.

    Their places are 1 and 2 more than twice the partition's number; those of results are 0.
    """
    border = 2 * TaskContext.get().partitionId()
    held: list[tuple[int, str]] = []
    before: list[np.ndarray] = []
    size, first = 0, None
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            held.append((doc_id, text.as_py() or ""))
            first = first or held[0]
            size += len(held[-1][1])
            if size >= SLICE_BYTES // 2:
                before += fingerprints([t for _, t in held[len(before) :]])
                yield _batch(_compared(held, before))
                held, before, size = held[-1:], before[-1:], 0
    if held:
        before += fingerprints([t for _, t in held[len(before) :]])
        rows = _compared(held, before)
        rows += [(d, None, None, None, None, None, None, t, place) for (d, t), place in ((first, border + 1), (held[-1], border + 2))]
        yield _batch(rows)


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results of the last text of each partition, beside the first one of the next partition."""
    for batch in batches:
        for doc_id, text, next_id, after in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "next_id", "after")), strict=True):
            pair = [(doc_id, text), (next_id, after)]
            yield _batch(_compared(pair, fingerprints([t for _, t in pair])))


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text and its edited form, whose last half comes from the next document.

    docs holds doc_id and text; a null text is empty, other columns are
    ignored. The last floor(n_chars / 2) characters give way to the first as
    many, or all, of the next document by doc_id (after the last: the first).
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited text and to the next one).
    """
    ship_code()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    rows = stored(docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(_in_order, _RESULT), "fingerprints")
    # Only the numbers of partitions are put in order here; the texts at their borders meet in a join.
    borders = rows.filter("place > 0").select("doc_id", "text", "place")
    parts = sorted((r.place - 1) // 2 for r in borders.filter("place % 2 = 1").select("place").collect())
    meets = docs.sparkSession.createDataFrame([(2 * a + 2, 2 * b + 1) for a, b in zip(parts, parts[1:] + parts[:1], strict=True)], "place int, next int")
    firsts = borders.select(F.col("doc_id").alias("next_id"), F.col("text").alias("after"), F.col("place").alias("next"))
    pairs = borders.join(F.broadcast(meets), "place").join(firsts, "next").select("doc_id", "text", "next_id", "after")
    out = rows.filter("place = 0").unionByName(pairs.mapInArrow(_across, _RESULT))
    text = {c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")}
    return out.withColumns(text).drop("text", "place")
