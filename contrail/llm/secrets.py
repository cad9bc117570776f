"""Secrets in text: fixed credential forms, and strings of high entropy.

A candidate string is read with a sliding window. For each character class it
may belong to, the window's Shannon entropy follows from counts that change by
the character that enters and the one that leaves.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import small, stored
from contrail.llm.spans import located, overlapped, per_document

KINDS = ["assign", "access", "hex", "entropy"]
_NAME = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*+[:=]\x20*+[\"']?"
PATTERNS = {
    "assign": _NAME + r"[A-Za-z0-9+/_.=-]++",
    "access": r"AKIA[A-Z0-9]{16,}+",
    "hex": r"[0-9a-f]{24,}+",
    "entropy": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+",
}
WINDOW = 20
_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Character classes: alphabet; the least entropy, in bits, of a window of WINDOW characters, which 99 % of random
#: windows reach; the letters that a random string of the class holds; and the least entropy of a string without them.
#: Long numbers, paths and hyphenated words lack those letters, and many of them would pass the first limit.
CLASSES = {
    _DIGITS + "abcdef": (2.9, "[a-f]", 3.1),
    _DIGITS + "ABCDEF": (2.9, "[A-F]", 3.1),
    _UPPER + "234567": (3.34, "[A-Z]", 3.7),
    _LOWER + _DIGITS: (3.4, "[a-z]", 3.4),
    _UPPER + _DIGITS: (3.4, "[A-Z]", 3.4),
    _UPPER + _LOWER + _DIGITS + "+/_=-": (3.64, "[a-z].*[A-Z]|[A-Z].*[a-z]", 3.9),
}
#: What words and names written in one mostly lack and a key has: a digit, one small letter between capitals, or capitals only.
UNWORDLY = "[0-9]|[A-Z][a-z][A-Z]|^[A-Z]+$"
#: The most common pairs of letters in English, German, French and Spanish words.
PAIRS = """
ab ac ad ag ai al am an ap ar as at au av ay ba be bl br bu ca ce ch ck cl co cr ct da de di do ea ec ed ee ei el em en 
ep er es et ev ex fi fo fu ge go gr ha he hi ho ic id ie if ig il im in ir is it iv ke la ld le li ll lo ly ma me mo nd 
ne ng ni nk no ns nt od of ol om on oo op or os ot ou ow pa pe pl po pr ps ra re ri ro rs rt ry sa sc se sh si so sp ss 
st su ta te th ti to tr ts ty ue ul un up ur us ut ve vi wa we wh
""".split()
#: A string is made of words if it has far more common pairs than random letters (of whose pairs CHANCE are common):
#: by this many standard deviations, and this share of all its neighbouring characters. One random string in 300 is.
CHANCE, DEVIATIONS, SHARE = len(PAIRS) / 26**2, 3.5, 0.3
#: Characters of a long string looked at together.
PIECE = 10_000
#: Strings that are no secrets: placeholders, version-4 UUIDs and repeated characters.
ALLOWED = [r"(?i)example|placeholder|changeme|xxxx", r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$", r"^(.)\1+$"]


def window_entropy(value: Column, alphabet: str) -> Column:
    """Highest Shannon entropy, in bits, of any WINDOW characters in a row, all of this alphabet; otherwise 0."""
    places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(alphabet), c))
    left = F.slice(F.concat(F.array_repeat(F.lit(0), WINDOW), places), F.lit(1), F.char_length(value))
    moves = F.arrays_zip(places.alias("enters"), left.alias("leaves"))

    def term(n: Column) -> Column:
        return F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0)

    def step(state: Column, move: Column) -> Column:
        enters, leaves = move["enters"], move["leaves"]
        more, fewer = F.get(state["counts"], enters), F.get(state["counts"], leaves)
        # The window's sum of n log n changes in two places at most; place 0 counts what is outside the alphabet.
        change = F.when(enters == leaves, 0.0).otherwise(term(more + 1) - term(more) + F.when(fewer > 0, term(fewer - 1) - term(fewer)).otherwise(0.0))
        counts = F.transform(state["counts"], lambda n, k: F.greatest(F.lit(0), n + (k == enters).cast("int") - (k == leaves).cast("int")))
        total, run = state["sum"] + change, F.when(enters > 0, state["run"] + 1).otherwise(0)
        least = F.when(run >= WINDOW, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(counts.alias("counts"), total.alias("sum"), run.alias("run"), least.alias("least"))

    most = WINDOW * F.log2(F.lit(float(WINDOW)))
    start = F.struct(F.array_repeat(F.lit(0), len(alphabet) + 1).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0).alias("run"), most.alias("least"))
    return F.aggregate(moves, start, step, lambda s: (most - s["least"]) / WINDOW)


def made_of_words(value: Column) -> Column:
    """Whether neighbouring letters are common pairs far more often than in random text."""
    pairs = "|".join(f"{a}[{''.join(p[1] for p in PAIRS if p[0] == a)}]" for a in sorted({p[0] for p in PAIRS}))
    common, letters = F.regexp_count(value, F.lit(f"(?i)(?={pairs})")), F.regexp_count(value, F.lit("(?i)(?=[a-z]{2})"))
    far = common - CHANCE * letters >= DEVIATIONS * F.sqrt(CHANCE * (1 - CHANCE) * letters)
    return (letters > 0) & far & (common >= SHARE * (F.char_length(value) - 1))


def looks_random(value: Column) -> Column:
    """Whether some window is as mixed as random text of a character class, and the string isn't made of words."""
    random, kinds = F.lit(False), F.size(F.array_distinct(F.split(value, "")))
    for alphabet, (least, letters, otherwise) in CLASSES.items():
        # A window of few different characters, or none long enough within the class, can't pass and needs no counting.
        able = (kinds >= math.ceil(2**least)) & value.rlike(f"[{alphabet.replace('-', '')}{'-' * ('-' in alphabet)}]{{{WINDOW}}}")
        limit = F.when(value.rlike(letters), least).otherwise(otherwise)
        random |= F.when(able, window_entropy(value, alphabet) >= limit).otherwise(F.lit(False))
    return ~made_of_words(value) & random


def any_piece(value: Column, test) -> Column:
    """Whether a test holds for a piece of a string; pieces overlap by a window, and the first that passes ends the search."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.char_length(value) - WINDOW + 1), F.lit(PIECE))
    return F.exists(starts, lambda at: test(F.substring(value, at, F.lit(PIECE + WINDOW - 1))))


def find_secrets(docs: DataFrame, allowed: list[str] | None = None) -> DataFrame:
    """Secrets of every whole text of docs (doc_id, text; a null text is empty, other columns are ignored).

    Returns doc_id, kind, start, end (code points, end exclusive), value and
    base. Base kinds are assign (a credential's name and a value of 6
    characters or more), access (access key ids) and hex (24 digits or more).
    Other strings count as entropy where a window is as mixed as random text,
    they hold a digit, a small letter between capitals or capitals alone but
    aren't made of words, no allow-list pattern matches and no base span overlaps. doc_id must be unique.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = stored(located(docs, PATTERNS), "secrets")
    long_enough = (F.col("kind") != "assign") | (F.char_length(F.regexp_replace("value", f"^{_NAME}", "")) >= 6)
    base = found.filter((F.col("kind") != "entropy") & long_enough).withColumn("base", F.lit(True))
    unwordly = F.col("value").rlike(UNWORDLY)

    def secret(piece: Column) -> Column:
        known = F.lit(False)
        for pattern in ALLOWED if allowed is None else allowed:
            known |= piece.rlike(pattern)
        return ~known & looks_random(piece)

    other = found.filter((F.col("kind") == "entropy") & unwordly).filter(any_piece(F.col("value"), secret))
    free = overlapped(other, base).filter("taken is null").drop("taken").withColumn("base", F.lit(False))
    return base.unionByName(free).drop("before", "after")


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The same rows and columns, with every secret in text replaced by a mark.

    Overlapping secrets share a mark. Where docs has n_chars, it is the new length.
    """
    spans = find_secrets(docs).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("_secrets"))
    spans = small(stored(spans, "secret-spans"))

    def step(state: Column, span: Column) -> Column:
        between = F.col("text").substr((state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        parts = F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(between, F.lit(mark)))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate("_secrets", start, step, lambda s: F.concat(F.array_join(s["parts"], ""), F.col("text").substr((s["at"] + 1).cast("int"), F.length("text"))))
    columns = docs.columns
    out = docs.join(spans, "doc_id", "left").withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(clean))
    if "n_chars" in columns:
        out = out.withColumn("n_chars", F.when(F.col("_secrets").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return out.select(columns)


def secrets_by_document(docs: DataFrame) -> DataFrame:
    """One row per document: how many base spans of each kind, their digest, and all spans as text."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return per_document(docs, find_secrets(docs), KINDS[:3], KINDS, ["start", "kind"])
