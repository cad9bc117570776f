"""Conversations rebuilt from messages that quote one another.

Every message is cut into passages: the paragraphs of its own words and of each
quote level (`>`, `>>`, ...), each level as a whole, and levels together with
the quotes inside them. A quoted passage comes from the latest earlier message
that holds it as its own words. Following the links gives each message's
conversation and place.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.common import small, slices, stored
from contrail.session import ship_code

#: A passage in more places than HOT is looked up in SPANS spans of message ids, each by a task of its own.
HOT, SPANS = 200, 64

_MARKS = re.compile(r"\s*((?:>\s?)*)", re.ASCII)
_PASSAGES = "array<struct<passage:binary,level:int,words:int>>"


def _digest(*parts: bytes) -> bytes:
    return hashlib.blake2b(b"\n>".join(parts), digest_size=16).digest()


def passages(text: str) -> tuple[str, list[tuple[bytes, int, int]]]:
    """A message's own text, and its passages as (digest, quote level, number of words); level 0 is its own.

    Words are lower-cased and parted by single blanks. A paragraph ends at a
    blank line or where the quote level changes.
    """
    own: list[str] = []
    levels: dict[int, list[list[str]]] = {}
    last = None
    for line in text.split("\n"):
        marks = _MARKS.match(line)
        level, rest = marks[1].count(">"), line[marks.end() :]
        if not level:
            own.append(rest)
        words = rest.lower().split()
        if words and level == last:
            levels[level][-1] += words
        elif words:
            levels.setdefault(level, []).append(words)
        last = level if words else None
    found: dict[tuple[bytes, int], int] = {}
    whole = {}
    for level, paragraphs in levels.items():
        words = [w for p in paragraphs for w in p]
        whole[level] = " ".join(words).encode("utf-8", "replace"), len(words)
        for p in (*paragraphs, words):
            found[_digest(" ".join(p).encode("utf-8", "replace")), level] = len(p)
    # Own words with the quotes below them, and the same one level further in, as a reply shows them.
    for top in (0, 1):
        if top in whole:
            chain, n = whole[top]
            for level in sorted(k for k in whole if k > top):
                chain, n = _digest(chain, b"%d" % (level - top), whole[level][0]), n + whole[level][1]
                found[chain, top] = n
    return "\n".join(own).strip(" "), [(digest, level, n) for (digest, level), n in found.items()]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("passage", pa.binary()), ("level", pa.int32()), ("words", pa.int32())]))
    for batch in batches:
        for part in slices(batch):
            cut = [passages(t or "") for t in part.column("text").to_pylist()]
            found = pa.array([[{"passage": d, "level": k, "words": n} for d, k, n in p] for _, p in cut], kind)
            yield pa.RecordBatch.from_arrays([part.column("message_id"), pa.array([own for own, _ in cut], pa.string()), found], ["message_id", "text", "passages"])


def _sources(places: DataFrame, bounds: list[float]) -> DataFrame:
    """Of every quoted passage, the latest earlier message that holds it as its own words.

    places holds passage, message_id, level and words; bounds part the message
    ids into spans. Returns the quoting rows with source; those without one are left out.
    """
    hot = places.groupBy("passage").count().filter(F.col("count") > HOT).select("passage", F.lit(True).alias("hot"))
    hot = small(stored(hot, "hot-passages"))
    span = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col("message_id"))) if bounds else F.lit(0)
    places = places.join(hot, "passage", "left").withColumn("span", F.when(F.col("hot"), span).otherwise(0))
    held: Column = F.when(F.col("level") == 0, F.col("message_id"))
    before = Window.partitionBy("passage", "span").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    # Of a hot passage, one row for each span tells the last source in the spans before it.
    spans = places.filter("hot").groupBy("passage", "span").agg(F.max(held).alias("last"))
    spans = spans.select("passage", "span", F.max("last").over(Window.partitionBy("passage").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)).alias("carried"))
    near = places.withColumn("source", F.max(held).over(before)).filter("level > 0")
    return near.join(small(stored(spans, "spans")), ["passage", "span"], "left").withColumn("source", F.coalesce("source", "carried")).filter("source is not null")


def link_quotations(messages: DataFrame) -> DataFrame:
    """Link every message to the one it quotes and put conversations in order.

    messages holds message_id, in order of sending, and text; other columns are
    ignored, and of rows with one id the smallest text counts. Returns
    message_id, parent_id (null if it quotes no earlier message),
    conversation_id (the first message reached over parents), depth (replies
    between the two) and text without quotes. Of several quoted messages the
    parent is that of the outermost quote level, then of the longest passage,
    then the latest. A null or empty text quotes nothing and is quoted by nothing.
    """
    ship_code()
    messages = messages.filter("message_id is not null").groupBy(F.col("message_id").cast("long").alias("message_id")).agg(F.min(F.col("text").cast("string")).alias("text"))
    keyed = stored(messages.mapInArrow(_cut, f"message_id long, text string, passages {_PASSAGES}"), "messages")
    bounds = sorted(set(keyed.approxQuantile("message_id", [i / SPANS for i in range(1, SPANS)], 0.002)))
    found = _sources(keyed.select("message_id", F.explode("passages").alias("p")).select("message_id", "p.*"), bounds)
    best = F.max(F.struct(-F.col("level"), "words", "source"))
    links = found.groupBy("message_id").agg(best.alias("best")).select("message_id", F.col("best.source").alias("parent_id"))

    # Each pass doubles how far a message looks back, so a conversation of n messages takes log n passes.
    paths = stored(
        keyed.select("message_id").join(links, "message_id", "left")
        .select("message_id", "parent_id", F.coalesce("parent_id", "message_id").alias("root"), F.col("parent_id").isNotNull().cast("long").alias("depth")),
        "paths",
    )
    while True:
        above = paths.filter("depth > 0").select(F.col("message_id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        paths = stored(
            paths.join(above, "root", "left")
            .select("message_id", "parent_id", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")),
            "paths",
        )
        if not paths.filter("moved").limit(1).count():
            break
        paths = paths.drop("moved")
    return keyed.select("message_id", "text").join(paths, "message_id").select("message_id", "parent_id", F.col("root").alias("conversation_id"), "depth", "text")
