"""Groups of spelling variants: words that differ by one letter, and the form most texts use.

Every word has two pivots: disjoint bigrams, as rare as can be, of the three
that come first when its bigrams are sorted by rarity. One changed letter leaves
either everything up to the first pivot as it is, or everything from the second
one on. So the words near a given one are found among those that share such a
part, and two letters at the word's other end or beside the pivot, and have the
pivot among their own three rarest bigrams; an edit distance confirms them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import distinct, mix, run_hashes, slices, stored, text_bytes
from contrail.session import ship_code

_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUE = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
#: Weight of a position in the hash of a word's part.
_STEP = np.uint64(0xD1342543DE82EF95)


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of A-Z, a-z and U+00C0 to U+00FF: bytes of all texts with A-Z lower-cased,
    which of them belong to runs, and where each run starts and ends."""
    data, offsets = text_bytes(texts)
    # Those letters above ASCII are exactly the pairs of bytes that begin with C3.
    lead = data == 0xC3
    inside = _ASCII_LETTER[data] | lead
    inside[1:] |= lead[:-1]
    padded = np.concatenate([[False], inside, [False]])
    begins, ends = padded[1:-1] & ~padded[:-2], padded[1:-1] & ~padded[2:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    begins[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    return _LOWER[data], inside, np.flatnonzero(begins), np.flatnonzero(ends) + 1


def _counted(least_letters: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, inside, start, end = letter_runs(part.column("text"))
                if not len(start):
                    continue
                # A letter's second byte counts for nothing.
                letters = np.append(0, np.cumsum(inside & ((data & 0xC0) != 0x80)))
                long = letters[end] - letters[start] >= least_letters
                if not long.any():
                    continue
                hashes = run_hashes(np.where(inside, _VALUE[data], np.uint64(0)), start)[long]
                start, end = start[long], end[long]
                first, codes = distinct(hashes)
                words = [data[a:b].tobytes().decode() for a, b in zip(start[first].tolist(), end[first].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(np.bincount(codes))], ["word", "n"])

    return run


def count_words(docs: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """How often each word of some length occurs in all texts (word, n)."""
    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_counted(least_letters), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows and code points of the words of each length."""
    texts = words.to_pylist()
    lengths = np.array([len(t) for t in texts])
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        points = np.frombuffer("".join(texts[i] for i in rows.tolist()).encode("utf-32-le"), np.uint32)
        yield rows, points.reshape(len(rows), length).astype(np.int64)


def _bigrams(points: np.ndarray) -> np.ndarray:
    return (points[:, :-1] << 21) | points[:, 1:]


def _bigram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, points in _by_length(batch.column("word")) if batch.num_rows else ():
            grams, n = np.unique(_bigrams(points), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])


def pivots(counts: np.ndarray, prefix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of two disjoint bigrams of each row, of those in prefix, with the smallest sum of counts.

    Going from left to right, the best pair that ends at a place is its bigram
    and the best single one that ends before it.
    """
    cost = np.where(prefix, counts.astype(float), np.inf)
    single = np.minimum.accumulate(cost, axis=1)
    pair = np.full(cost.shape, np.inf)
    pair[:, 2:] = cost[:, 2:] + single[:, :-2]
    second = pair.argmin(axis=1)
    ahead = np.arange(cost.shape[1])[None] <= (second - 2)[:, None]
    return np.where(ahead, cost, np.inf).argmin(axis=1), second


def anchored(points: np.ndarray, powers: np.ndarray):
    """Hashes of parts of words of one length: all up to a bigram, or all from it on, each with two more letters.

    A change after a bigram leaves the word's last two letters as they are, or
    else, being in them, the two letters after the bigram. Near the end those
    overlap, but then the part before is long enough alone. The same holds from
    the other side. slack widens the choice for words that may be a letter
    shorter or longer than the asking one.
    """
    values, two = mix(points.astype(np.uint64)), mix(_bigrams(points).astype(np.uint64))
    upto = np.cumsum(values * powers, axis=1)[:, 1:]
    onward = np.cumsum((values * powers[::-1])[:, ::-1], axis=1)[:, ::-1][:, :-1]
    salts, length = np.arange(3, 15, 2, dtype=np.uint64), points.shape[1]

    def chosen(row: np.ndarray, at: np.ndarray, before: np.ndarray, beside: np.ndarray, kind: int) -> tuple[np.ndarray, np.ndarray]:
        return row[before], mix(mix(beside * salts[kind]) + (upto if kind < 3 else onward)[row[before], at[before]])

    def head(row: np.ndarray, at: np.ndarray, slack: int):
        every, inner, outer = at >= 0, at <= length - 6 + slack, at >= length - 5 - slack
        yield chosen(row, at, every, two[row, -1], 0)
        yield chosen(row, at, inner, two[row[inner], at[inner] + 2], 1)
        yield chosen(row, at, outer, np.zeros(1, np.uint64), 2)

    def tail(row: np.ndarray, at: np.ndarray, slack: int):
        every, inner, outer = at >= 0, at >= 4 - slack, at <= 3 + slack
        yield chosen(row, at, every, two[row, 0], 3)
        yield chosen(row, at, inner, two[row[inner], at[inner] - 2], 4)
        yield chosen(row, at, outer, np.zeros(1, np.uint64), 5)

    return head, tail


def _signed(grams: np.ndarray, counts: np.ndarray):
    """For every word, the parts that its pivots leave to others (asks) and those that it offers to them."""
    order = np.lexsort((grams, counts))
    ranks = np.empty(len(grams), np.int64)
    ranks[order] = np.arange(len(grams))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, points in _by_length(batch.column("word")) if batch.num_rows else ():
                n, length = points.shape
                known = np.searchsorted(grams, _bigrams(points))
                place = np.arange(length - 1)
                rank = (ranks[known] << 32) + place
                last = np.partition(rank, 2, axis=1)[:, 2]
                first, second = pivots(counts[known], rank <= last[:, None])
                # An added letter may move a repeated bigram by one place.
                offered = rank <= last[:, None] + 1
                head, tail = anchored(points, np.multiply.accumulate(np.full(length, _STEP)))
                words, every, offers = batch.column("word").take(pa.array(rows)), np.arange(n), np.nonzero(offered)
                asks = (*head(every, first, 0), *tail(every, second, 0))
                for ask, (row, part) in [(True, x) for x in asks] + [(False, x) for x in (*head(*offers, 1), *tail(*offers, 1))]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(row), ask)), pa.array(part.view(np.int64)), pa.array(last[row]), pa.array(np.full(len(row), length)), words.take(pa.array(row))],
                        ["ask", "part", "last", "letters", "word"],
                    )

    return run


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of the distinct words in words (column word, seven letters or more) that differ by one added, missing or other letter: a, b with a < b."""
    counts = words.select("word").mapInArrow(_bigram_counts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).orderBy("gram")
    # One row for each pair of letters: at most 8,100 for the letters of letter_runs.
    grams = counts.toPandas()
    if grams.empty:
        return words.select(F.col("word").alias("a"), F.col("word").alias("b")).limit(0)
    parts = stored(words.select("word").mapInArrow(_signed(grams["gram"].to_numpy(), grams["n"].to_numpy()), "ask boolean, part long, last long, letters long, word string"), "word-parts")
    asks = parts.filter("ask").select("part", F.col("last").alias("ask_last"), F.col("letters").alias("ask_letters"), F.col("word").alias("ask_word"))
    near = (
        (F.col("ask_last") <= F.col("last")) & (F.abs(F.col("letters") - F.col("ask_letters")) <= 1)
        & (F.col("word") != F.col("ask_word")) & (F.levenshtein("word", "ask_word", 1) == 1)
    )
    found = parts.filter("not ask").join(asks, "part").filter(near)
    return found.select(F.least("word", "ask_word").alias("a"), F.greatest("word", "ask_word").alias("b")).distinct()


def spelling_variants(docs: DataFrame, ratio: int = 10, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """Group the words of all texts by spelling.

    docs holds text; a null has no words, other columns are ignored. Words are
    runs of letters up to U+00FF with A-Z lower-cased, of at least_letters or
    more (seven at least), which occur at least_count times. A word's form is the
    most frequent word near it, the first in code-point order among equals, if it
    occurs `ratio` times as often. Returns word, form, root (the last word over
    forms; the word itself if it has none), n, n_near (words near it) and form_n.
    """
    ship_code()
    words = stored(count_words(docs, least_letters, least_count), "words")
    pairs = stored(near_words(words), "near-words")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    counted = both.join(words.select(F.col("word").alias("b"), F.col("n").alias("near_n")), "b")
    best = counted.groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("b").alias("form"))).alias("best"))
    common = -F.col("best.less") >= ratio * F.col("n")
    formed = stored(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    # Each form is `ratio` times as frequent, so the way to the last one is short; every round halves it.
    roots = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = stored(roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left").select("word", "root", "next"), "roots")
        roots = onward.select("word", F.coalesce("next", "root").alias("root"))
        if onward.filter("next is not null").isEmpty():
            break
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
