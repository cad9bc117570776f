"""Where patterns match in texts, by built-in column functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters kept from before and from after each match.
BEFORE, AFTER = 60, 30


def located(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Every leftmost, non-overlapping match of each kind's pattern in docs (doc_id, text).

    Returns doc_id, kind, start and end (code points, end exclusive), value,
    before and after (the text around it, up to the next match of its kind). Splitting a text at a pattern gives the
    lengths between matches; their running sum gives the places.
    """

    def matches(kind: str, pattern: str) -> Column:
        parts = F.split("text", pattern, -1)
        between, following = parts.alias("between"), F.slice(parts, F.lit(2), F.size(parts)).alias("following")
        value = F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("value")
        rows = F.transform(
            F.arrays_zip(between, following, value),
            lambda m: F.struct(
                F.lit(kind).alias("kind"), F.char_length(m["between"]).alias("gap"),
                F.substring(m["between"], -BEFORE, BEFORE).alias("before"), m["value"].alias("value"),
                F.substring(m["following"], 1, AFTER).alias("after"),
            ),
        )
        return F.when(F.rlike("text", F.lit(pattern)), rows)

    # A row for each kind and match; kinds without a match have none.
    found = [F.coalesce(m, F.array().cast("array<struct<kind:string,gap:int,before:string,value:string,after:string>>")) for m in (matches(*p) for p in patterns.items())]
    order = Window.partitionBy("doc_id", "kind").orderBy("pos")
    end = F.sum(F.col("gap") + F.char_length("value")).over(order)
    return (
        docs.select("doc_id", F.posexplode(F.concat(*found)).alias("pos", "m")).select("doc_id", "pos", "m.*")
        .filter("value is not null")
        .withColumn("end", end).withColumn("start", F.col("end") - F.char_length("value"))
        .select("doc_id", "kind", "start", "end", "value", "before", "after")
    )


def overlapped(spans: DataFrame, base: DataFrame) -> DataFrame:
    """Add to spans the kind of a base span that overlaps each, as column taken; null where none does.

    Base spans of one text, sorted by start, are looked at once: of those that
    start before a span the one reaching furthest, and the next one.
    """
    both = spans.withColumn("taken", F.lit(None).cast("string")).unionByName(
        base.select("doc_id", "start", "end", F.col("kind").alias("taken")), allowMissingColumns=True
    )
    w = Window.partitionBy("doc_id").orderBy("start")
    is_base = F.col("taken").isNotNull()
    earlier = F.max(F.when(is_base, F.struct("end", "taken"))).over(w.rangeBetween(Window.unboundedPreceding, 0))
    later = F.min(F.when(is_base, F.struct("start", "taken"))).over(w.rangeBetween(0, Window.unboundedFollowing))
    return (
        both.withColumns({"earlier": earlier, "later": later}).filter(~is_base)
        .withColumn("taken", F.when(F.col("earlier.end") > F.col("start"), F.col("earlier.taken")).when(F.col("later.start") < F.col("end"), F.col("later.taken")))
        .drop("earlier", "later")
    )


def joined(spans: Column, order: list[str], kinds: list[str]) -> Column:
    """Spans (structs of kind, start, end) as kind:start:end, comma-joined, ordered by the given fields."""
    rank = {"kind": lambda s: F.array_position(F.array(*map(F.lit, kinds)), s["kind"]).cast("long"), "start": lambda s: s["start"]}
    keyed = F.transform(spans, lambda s: F.struct(*(rank[o](s).alias(o) for o in order), s["end"].alias("end"), s["kind"].alias("name")))
    text = F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["name"], s["start"], s["end"]))
    return F.array_join(text, ",")


def per_document(docs: DataFrame, spans: DataFrame, counted: list[str], kinds: list[str], order: list[str]) -> DataFrame:
    """One row per document: n_KIND for each counted kind, and the digest base_sha256 of the base spans, and all spans as text.

    spans holds doc_id, kind, start, end and base (whether a fixed rule found it).
    """
    listed = spans.groupBy("doc_id").agg(F.collect_list(F.struct("kind", "start", "end", "base")).alias("found"))
    none = F.expr("cast(array() as array<struct<kind:string,start:bigint,end:bigint,base:boolean>>)")
    out = docs.select("doc_id").join(listed, "doc_id", "left").withColumn("found", F.coalesce("found", none))
    base = F.filter("found", lambda s: s["base"])

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return out.select(
        "doc_id", *map(count, counted),
        F.sha2(joined(base, order, kinds), 256).alias("base_sha256"), joined(F.col("found"), order, kinds).alias("spans"),
    )
