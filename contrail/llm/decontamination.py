"""Benchmark passages in documents, found by greedy string tiling.

Documents and benchmark items that share a run of words are tiled: the longest
common runs that overlap no earlier one are marked again and again, found by
running Karp-Rabin hashes, until none is long enough. The share of an item's
words under tiles tells contamination, also where its parts were reordered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import mix, slices, split_words, stored
from contrail.session import ship_code

#: Words of the shortest tile, and the covered share from which an item counts as leaked.
TILE, COVERAGE = 4, 0.5
#: Bits of the map that tells tasks which runs of words any benchmark item has (2 MB at any size of benchmark).
MAP_BITS = 24


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hash of every run of `size` words."""
    count = max(0, len(words) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = out * np.uint64(0x8CB92BA72F3D8DD7) + words[k : k + count]
    return mix(out)


def tiles(text: np.ndarray, item: np.ndarray, least: int = TILE) -> list[tuple[int, int, int]]:
    """Tiles as (place in text, place in item, length): longest first, none overlapping; 0 in text ends a run."""
    text_free, item_free = text != 0, np.ones(len(item), bool)
    places: dict[int, list[int]] = {}
    for j, h in enumerate(_runs(item, least).tolist()):
        places.setdefault(h, []).append(j)
    seeds = [(i, j) for i, h in enumerate(_runs(text, least).tolist()) for j in places.get(h, ())]
    out = []
    while seeds:
        longest, best, open_seeds = least, [], []
        for i, j in seeds:
            k = 0
            while i + k < len(text) and j + k < len(item) and text[i + k] == item[j + k] and text_free[i + k] and item_free[j + k]:
                k += 1
            if k >= least:
                open_seeds.append((i, j))
                if k > longest:
                    longest, best = k, []
                if k == longest:
                    best.append((i, j))
        for i, j in best:
            if text_free[i : i + longest].all() and item_free[j : j + longest].all():
                text_free[i : i + longest] = item_free[j : j + longest] = False
                out.append((i, j, longest))
        seeds = open_seeds
    return out


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = split_words(part.column("text"), letters_only=True)
            rows = [words.hash[a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
            runs = [np.unique(_runs(r, TILE), return_counts=True) for r in rows]
            lists = [r.view(np.int64) for r in rows], [r.view(np.int64) for r, _ in runs], [n for _, n in runs]
            yield pa.RecordBatch.from_arrays([part.column("item_id"), *(pa.array(x, pa.list_(pa.int64())) for x in lists)], ["item_id", "item", "runs", "times"])


def _shared(bits: bytes):
    """Of each text, the stretches of words that may occur in the benchmark, parted by 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_set = np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little").astype(bool)
        for batch in batches:
            for part in slices(batch):
                words = split_words(part.column("text"), letters_only=True)
                runs = _runs(words.hash, TILE)
                hits = np.flatnonzero(is_set[runs & np.uint64((1 << MAP_BITS) - 1)])
                doc = np.searchsorted(words.bounds, hits, "right") - 1
                inside = hits + TILE <= words.bounds[doc + 1]
                hits, doc = hits[inside], doc[inside]
                rows, texts, found = np.unique(doc), [], []
                for d in rows.tolist():
                    own = hits[doc == d]
                    covered = np.unique((own[:, None] + np.arange(TILE)).ravel())
                    texts.append(np.insert(words.hash[covered], np.flatnonzero(np.diff(covered) > 1) + 1, 0).view(np.int64))
                    found.append(np.unique(runs[own]).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows)), pa.array(texts, pa.list_(pa.int64())), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "words", "runs"]
                )

    return run


def _tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, covered = [], []
        for text, item in zip(batch.column("words"), batch.column("item"), strict=True):
            found = tiles(*(x.values.to_numpy().view(np.uint64) for x in (text, item)))
            counts.append(len(found))
            covered.append(sum(k for _, _, k in found))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("item_id"), pa.array(counts, pa.int64()), pa.array(covered, pa.int64()), batch.column("n_words")],
            ["doc_id", "item_id", "n_tiles", "n_covered", "n_words"],
        )


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: doc_id, item_id, n_tiles, n_covered, n_words, coverage.

    docs holds doc_id and text, benchmark item_id and text; other columns are
    ignored. Letters A-Z match in either case and punctuation is ignored. Null
    and empty texts, and items under four words, match nothing.
    """
    ship_code()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = stored(
        benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).dropDuplicates(["item_id", "text"])
        .mapInArrow(_item_words, "item_id long, item array<long>, runs array<long>, times array<long>"),
        "benchmark",
    )
    place = F.col("run").bitwiseAND(F.lit((1 << MAP_BITS) - 1)) + 1
    pieces = (
        items.select(F.explode("runs").alias("run")).select(place.alias("place"))
        .groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect()
    )
    bits = bytearray((1 << MAP_BITS) // 8)
    for p in pieces:
        bits[(p.bucket - 1) * len(p.bits) : p.bucket * len(p.bits)] = p.bits
    texts = stored(docs.mapInArrow(_shared(bytes(bits)), "doc_id long, words array<long>, runs array<long>"), "shared-runs")
    of_item = items.select("item_id", F.size("item").alias("n_words"), F.explode(F.arrays_zip("runs", "times")).alias("r")).select("item_id", "n_words", F.col("r.runs").alias("run"), "r.times")
    pairs = (
        texts.select("doc_id", F.explode("runs").alias("run")).join(of_item, "run").groupBy("doc_id", "item_id").agg(F.sum("times").alias("n"), F.first("n_words").cast("long").alias("n_words"))
        # Each place of a shared run in the item covers TILE words at most, so fewer cannot reach the threshold.
        .filter(F.col("n") * TILE >= coverage * F.col("n_words"))
    )
    found = pairs.join(texts.select("doc_id", "words"), "doc_id").join(items.select("item_id", "item"), "item_id")
    found = found.select("doc_id", "item_id", "words", "item", "n_words").mapInArrow(_tiled, "doc_id long, item_id long, n_tiles long, n_covered long, n_words long")
    return found.withColumn("coverage", F.col("n_covered") / F.col("n_words")).filter(F.col("coverage") >= coverage)
