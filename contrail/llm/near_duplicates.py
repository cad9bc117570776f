"""Near-duplicate documents by compressed MinHash sketches and confirmed word-shingle overlap.

Each register of a sketch keeps, for one hash function, the leading-zero count
and ten mantissa bits of the smallest shingle hash (16 bits). Four registers
make a band. Documents that agree in a band are compared with the band's
smallest document: first by the share of equal registers, corrected for
registers that agree by chance, then on their full shingle sets. Whatever a
band still leaves in different components is compared in bounded blocks, so no
link that could join two components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import mix, slices, small, split_words, stored
from contrail.llm.graph import components
from contrail.session import ship_code

BANDS, ROWS = 24, 4
#: Documents of one block when the rest of a band is compared.
BLOCK = 256

_SEEDS = np.random.default_rng(4).integers(1, 2**63, (2, BANDS * ROWS), dtype=np.uint64) | np.uint64(1)
_FACTORS = np.uint64(0x8CB92BA72F3D8DD7), np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's word shingles; a shorter text is one shingle."""
    words = split_words(texts)
    count = max(0, len(words.hash) - width + 1)
    rolled = np.zeros(count, np.uint64)
    for k in range(width):
        rolled = rolled * _FACTORS[0] + words.hash[k : k + count]
    rolled = mix(rolled)
    for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if b - a >= width:
            yield np.unique(rolled[a : b - width + 1])
        elif b > a:
            whole = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for h in words.hash[a:b]:
                    whole = whole * _FACTORS[1] + h
            yield mix(np.array([whole]))
        else:
            yield np.zeros(0, np.uint64)


def registers_of(shingles: np.ndarray) -> np.ndarray:
    """Leading-zero count (6 bits) and ten mantissa bits of the minimum under each hash function."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        part = shingles[None, at : at + 4096] ^ _SEEDS[0][:, None]
        part *= _SEEDS[1][:, None]
        part ^= part >> np.uint64(32)
        part *= _FACTORS[2]
        np.minimum(least, part.min(axis=1), out=least)
    # float64 keeps the leading one and 52 bits below it, enough for the count and the mantissa
    exponent = np.frexp(np.maximum(least, 1).astype(np.float64))[1]
    zeros = np.clip(64 - exponent, 0, 63).astype(np.uint64)
    mantissa = ((least << zeros) << np.uint64(1)) >> np.uint64(54)
    return ((zeros << np.uint64(10)) | mantissa).astype(np.uint16)


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sizes, marks, bands = [], [], []
                for s in shingle_sets(part.column("text"), width):
                    sizes.append(len(s))
                    marks.append(int(np.bitwise_xor.reduce(mix(s + _FACTORS[1]), initial=np.uint64(0)) ^ mix(s.sum(keepdims=True))[0]))
                    bands.append(registers_of(s).view(np.int64) if len(s) else None)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(sizes, pa.int64()),
                        pa.array(np.array(marks, np.uint64).view(np.int64)),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "mark", "bands"],
                )

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = [s.tobytes() for s in shingle_sets(part.column("text"), width)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])

    return run


def chance_agreement(n: np.ndarray) -> np.ndarray:
    """How often registers of two unrelated sets of n shingles agree.

    The minimum of n hashes lies in the octave of z leading zeros with
    probability exp(-n/2^(z+1)) - exp(-n/2^z), spread over 1,024 mantissas.
    """
    z = np.arange(64)
    p = np.exp(-n[:, None] * 0.5 ** (z + 1)) - np.exp(-n[:, None] * 0.5**z)
    return (p**2).sum(axis=1) / 1024


def _estimated(percent: int):
    """Keep pairs whose corrected estimate is not five standard errors below the threshold."""
    m = BANDS * ROWS
    aim = percent / 100
    least = aim - 5 * (aim * (1 - aim) / m) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (batch.column(c).flatten().to_numpy().view(np.uint16).reshape(-1, m) for c in ("bands", "pivot_bands"))
            n = np.maximum(*(batch.column(c).to_numpy() for c in ("n_shingles", "pivot_n"))).astype(float)
            chance = chance_agreement(n)
            share = ((a == b).mean(axis=1) - chance) / (1 - chance)
            yield batch.filter(pa.array(share >= least)).select(["doc_id", "pivot"])

    return run


def _overlap(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("shingles"), batch.column("pivot_shingles"), strict=True):
                a, b = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                both = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.filter(pa.array(keep, pa.bool_())).select(["doc_id", "pivot"])

    return run


def _block_links(percent: int):
    """Links between the rows of two blocks that lie in different components."""

    def incidence(sets: list[np.ndarray], vocabulary: np.ndarray) -> np.ndarray:
        out = np.zeros((len(sets), len(vocabulary)), np.float32)
        for i, s in enumerate(sets):
            at = np.searchsorted(vocabulary, s)
            at[at == len(vocabulary)] = 0
            out[i, at[vocabulary[at] == s]] = 1
        return out

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        a, b = ([np.frombuffer(s.as_buffer(), np.uint64) for s in t.column("shingles")] for t in (left, right))
        found_a, found_b = [], []
        if a and b:
            shared = np.intersect1d(np.concatenate(a), np.concatenate(b))
            both = np.zeros((len(a), len(b)), np.float64)
            for at in range(0, len(shared), 8192):
                both += incidence(a, shared[at : at + 8192]) @ incidence(b, shared[at : at + 8192]).T
            union = np.array([len(s) for s in a])[:, None] + np.array([len(s) for s in b])[None] - both
            apart = left.column("component").to_numpy()[:, None] != right.column("component").to_numpy()[None]
            found_a, found_b = np.nonzero((100 * both >= percent * union) & apart)
        return pa.table({
            "doc_id": left.column("doc_id").take(pa.array(found_a, pa.int64())),
            "pivot": right.column("doc_id").take(pa.array(found_b, pa.int64())),
        })

    return run


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose word-shingle sets overlap by at least `percent` of their union.

    docs holds doc_id and text; other columns are ignored. Words are split at
    ASCII white space with A-Z lower-cased, shingles are `width` words. A
    shorter text counts as one shingle; a null, empty or blank text has none
    and is linked with nothing. Returns one row per document: doc_id,
    n_shingles, component_id (the smallest doc_id reachable over links) and
    kept (whether the document is that smallest one).
    """
    ship_code()
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(
        docs.mapInArrow(_sketches(width), "doc_id long, n_shingles long, mark long, bands array<long>"), "sketches"
    )
    # Texts with equal sets are one class; only its smallest document goes on.
    classes = stored(
        sketches.filter("n_shingles > 0").groupBy("mark", "n_shingles").agg(F.min(F.struct("doc_id", "bands")).alias("first"))
        .select("mark", "n_shingles", F.col("first.doc_id").alias("doc_id"), F.col("first.bands").alias("bands")),
        "classes",
    )
    banded = classes.select("doc_id", F.posexplode("bands").alias("band", "key"))
    buckets = banded.groupBy("band", "key").agg(F.min("doc_id").alias("pivot"), F.count("*").alias("size")).filter("size > 1")
    members = stored(banded.join(buckets, ["band", "key"]), "members")

    of_doc = classes.select("doc_id", "n_shingles", "bands")
    of_pivot = classes.select(F.col("doc_id").alias("pivot"), F.col("n_shingles").alias("pivot_n"), F.col("bands").alias("pivot_bands"))
    pairs = stored(
        members.filter("doc_id != pivot").select("doc_id", "pivot").distinct().join(of_doc, "doc_id").join(of_pivot, "pivot")
        .mapInArrow(_estimated(percent), "doc_id long, pivot long"),
        "pairs",
    )

    # Full sets of every document that shares a bucket with another one.
    wanted = small(members.select("doc_id").distinct())
    sets = stored(docs.join(wanted, "doc_id", "left_semi").mapInArrow(_sets(width), "doc_id long, shingles binary"), "sets")
    pivot_sets = sets.select(F.col("doc_id").alias("pivot"), F.col("shingles").alias("pivot_shingles"))
    links = stored(
        pairs.join(sets, "doc_id").join(pivot_sets, "pivot").mapInArrow(_overlap(percent), "doc_id long, pivot long"), "links"
    )
    labels = components(links, "doc_id", "pivot")

    # Buckets of three or more that still hold several components: each document
    # outside the largest one meets all members, block by block.
    parts = (
        members.filter("size > 2").join(labels.select(F.col("node").alias("doc_id"), "component"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    main = (
        parts.groupBy("band", "key", "component").agg(F.count("*").alias("n"))
        .groupBy("band", "key").agg(F.max(F.struct("n", "component")).alias("most"), F.count("*").alias("parts"))
        .filter("parts > 1").select("band", "key", F.col("most.component").alias("main"), F.col("most.n").alias("n_main"))
    )
    open_rows = stored(
        parts.join(main, ["band", "key"])
        .withColumn("blocks", F.ceil(F.col("size") / BLOCK).cast("int"))
        .withColumn("outer_blocks", F.ceil((F.col("size") - F.col("n_main")) / BLOCK).cast("int"))
        .withColumn("outer", F.col("component") != F.col("main"))
        .select("band", "key", "doc_id", "component", "blocks", "outer_blocks", "outer"),
        "open",
    )
    with_sets = open_rows.join(sets, "doc_id")
    outer_block, block = (F.pmod(F.xxhash64("doc_id"), F.col(c)).cast("int") for c in ("outer_blocks", "blocks"))
    left = with_sets.filter("outer").withColumn("i", outer_block).withColumn("j", F.explode(F.expr("sequence(0, blocks - 1)")))
    right = with_sets.withColumn("j", block).withColumn("i", F.explode(F.expr("sequence(0, outer_blocks - 1)")))
    keep = ["band", "key", "i", "j", "doc_id", "component", "shingles"]
    keys = ["band", "key", "i", "j"]
    more = stored(
        left.select(keep).groupBy(keys).cogroup(right.select(keep).toDF(*keep).groupBy(keys)).applyInArrow(_block_links(percent), "doc_id long, pivot long").distinct(),
        "more-links",
    )
    labels = components(links.union(more), "doc_id", "pivot")

    component = F.coalesce("component", "first_id", "doc_id")
    return (
        sketches.select("doc_id", "n_shingles", "mark")
        .join(classes.select("mark", "n_shingles", F.col("doc_id").alias("first_id")), ["mark", "n_shingles"], "left")
        .join(labels.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )
