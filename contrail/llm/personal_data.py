"""Personal data in text: fixed forms, and identifiers found by the contexts those occur in.

E-mail and IP addresses, card and phone numbers found by rule are the seeds.
The words next to an identifier are its contexts, whatever its own form.
Contexts and the values they meet form a graph: a context is trusted by the
share of its values that are trusted, a value by its best context. Values in
trusted contexts that no rule found are added if they can be of that kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import stored
from contrail.llm.spans import located, overlapped, per_document

KINDS = ["email", "ip", "card", "phone"]
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # Any word with an @ or three digits may be an identifier.
    "other": r"(?<!\S)\S*?(?:@|[0-9]\S*?[0-9]\S*?[0-9])\S*+",
    # So may several numbers in a row.
    "group": r"(?<![^\s:=])[+(]*+[0-9][0-9()./-]*+(?:\x20\(?[0-9][0-9()./-]*+)++",
}
#: What a value no rule found must look like for each kind, and how many digits it may have.
POSSIBLE = {
    "email": (r"[\p{L}0-9]\S*@\S*[\p{L}0-9]", 0, 1000),
    "ip": (r"^[0-9A-Fa-f]*(?:[.:][0-9A-Fa-f]*){2,}$", 3, 32),
    "card": (r"^[0-9][0-9\x20-]*$", 13, 19),
    "phone": (r"^[+(]*[0-9][0-9()./\x20-]*$", 7, 15),
}
#: Passes over the graph, the trust a context needs, and the texts its seeds must come from.
PASSES, TRUST, SUPPORT = 3, 0.9, 5


def is_valid(kind: Column, value: Column) -> Column:
    """Whether a match is one: address parts up to 255, card checksums, lengths."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    parts = F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", "").try_cast("int") <= 255)
    doubled = F.transform(
        F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise((c.cast("int") * 2) % 10 + F.floor(c.cast("int") / 5).cast("int"))
    )
    luhn = F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0
    return (
        F.when(kind == "ip", F.coalesce(parts, F.lit(False)))
        .when(kind == "card", F.when(F.length(digits) <= 19, luhn).otherwise(False))
        .when(kind == "phone", F.length(digits).between(8, 15)).otherwise(kind == "email")
    )


def _contexts() -> Column:
    """The word before and the word after a value, told apart, without marks around them."""
    def word(text: str, side: int) -> Column:
        near = F.substring_index(F.trim(F.translate(text, "\t\n\r", "   ")), " ", side)
        return F.lower(F.regexp_replace(near, r"^[^\p{L}0-9]+(?=.)|(?<=.)[^\p{L}0-9]+$", ""))

    sides = F.array(F.struct(F.lit("before").alias("side"), word("before", -1).alias("word")), F.struct(F.lit("after").alias("side"), word("after", 1).alias("word")))
    return F.filter(sides, lambda c: c["word"] != "")


def discovered(words: DataFrame, base: DataFrame) -> DataFrame:
    """Those words that no rule found but trusted contexts hold: doc_id, kind, start, end and value.

    words holds doc_id, start, end, value, before and after of what may be an
    identifier; base the same and kind of those found by rule.
    """
    digits = F.char_length(F.regexp_replace("value", "[^0-9]", ""))
    kinds = F.array_compact(F.array(*(F.when(F.col("value").rlike(form) & digits.between(least, most), F.lit(k)) for k, (form, least, most) in POSSIBLE.items())))
    columns = ["doc_id", "kind", "start", "end", "value", "before", "after"]
    both = words.withColumn("kind", F.explode(kinds)).select(*columns, F.lit(0).alias("taken")).unionByName(base.select(*columns, F.lit(1).alias("taken")))
    both = both.withColumn("context", F.explode(_contexts())).withColumn("context", F.xxhash64("kind", "context")).withColumn("item", F.xxhash64("kind", "value"))
    graph = both.groupBy("context", "item").agg(F.count("*").alias("n"), F.max("taken").alias("taken"))
    trusted = graph.withColumn("trust", F.col("taken").cast("double"))
    for _ in range(PASSES):
        contexts = trusted.groupBy("context").agg((F.sum(F.col("trust") * F.col("n")) / (F.sum("n") + 0.5)).alias("trust"))
        items = graph.join(contexts, "context").groupBy("item").agg(F.max("trust").alias("trust"))
        trusted = graph.join(items, "item").withColumn("trust", F.when(F.col("taken") == 1, 1.0).otherwise(F.col("trust")))
    support = both.filter("taken = 1").groupBy("context").agg(F.approx_count_distinct("doc_id").alias("texts"))
    good = contexts.filter(F.col("trust") >= TRUST).join(support.filter(F.col("texts") >= SUPPORT), "context").select("context", "trust")
    found = both.filter("taken = 0").join(good, "context").groupBy("doc_id", "start", "end", "value").agg(F.max(F.struct("trust", "kind"))["kind"].alias("kind"))
    # Of a number and a row of numbers that holds it, the row counts.
    found = stored(found.select("doc_id", "kind", "start", "end", "value"), "discovered")
    rows = found.filter(F.col("value").contains(" "))
    return rows.unionByName(overlapped(found.filter(~F.col("value").contains(" ")), rows).filter("taken is null").drop("taken"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every whole text of docs (doc_id, text; a null text is empty, other columns are ignored).

    Returns doc_id, kind (email, ip, card or phone), start, end (code points,
    end exclusive), value and base, which is false for what only its context gives away.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = stored(located(docs, PATTERNS), "personal-data")
    base = found.filter(F.col("kind").isin(KINDS)).filter(is_valid(F.col("kind"), F.col("value"))).withColumn("base", F.lit(True))
    # A name joined to its value, as in tel:5550100, is context.
    name = F.regexp_extract("value", r"^\p{L}+[:=](?=[^:=])", 0)
    value = F.regexp_replace(F.substr("value", F.char_length(name) + 1), r"[^\p{L}0-9]+$", "")
    words = found.filter(~F.col("kind").isin(KINDS)).withColumns({"before": F.concat("before", name), "start": F.col("start") + F.char_length(name), "value": value})
    words = overlapped(words.withColumn("end", F.col("start") + F.char_length("value")), base).filter("taken is null").drop("taken", "kind")
    more = discovered(stored(words, "identifiers"), base).withColumn("base", F.lit(False))
    return base.drop("before", "after").unionByName(more)


def personal_data_by_document(docs: DataFrame) -> DataFrame:
    """One row per document: how many base spans of each kind, their digest, and all spans as text."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return per_document(docs, find_personal_data(docs), KINDS, KINDS, ["kind", "start"])
