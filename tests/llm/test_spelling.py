"""Spelling variants against all pairs of words. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from contrail.llm.spelling import near_words, spelling_variants

SCHEMA = "doc_id long, text string, word string, n string, root string"


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def varied(seed: int, alphabet: str, size: int) -> list[str]:
    """Random words and others made from them by one or two changes."""
    dice, out = random.Random(seed), []
    for _ in range(size):
        word = "".join(dice.choices(alphabet, k=dice.randrange(7, 12)))
        out.append(word)
        for _ in range(3):
            i, kind = dice.randrange(len(word) + 1), dice.randrange(3)
            word = word[:i] + ("" if kind == 0 else dice.choice(alphabet)) + word[i + (kind < 2) :]
            out.append(word)
    return [w for w in out if len(w) >= 7]


@pytest.mark.parametrize("alphabet", ["ab", "abcde", "etaoinshrdlu", "aéÿÀ"])
def test_near_words_equal_all_pairs(spark, alphabet):
    words = sorted({*varied(1, alphabet, 150), "a" * 7, "a" * 8, "a" * 30, "a" * 31, "ab" * 6, "ab" * 6 + "a"})
    got = near_words(spark.createDataFrame([(w,) for w in words], "word string").repartition(3)).collect()
    assert sorted(map(tuple, got)) == [(a, b) for i, a in enumerate(words) for b in words[i + 1 :] if near(a, b)]


def by_hand(texts: list[str | None]) -> list[tuple]:
    runs = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in runs.items() if len(w) >= 7 and n >= 2}
    around = {w: [v for v in words if near(w, v)] for w in words}
    form = {}
    for w, others in around.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 10 * words[w] else None
    out = []
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w] or "", root, words[w], len(around[w]), words[form[w]] if form[w] else 0))
    return sorted(out)


def test_variants_equal_all_pairs(spark):
    dice = random.Random(4)
    words = varied(3, "abcdefgh", 12)
    texts = [None, "", "short words only", "Æther-Éclairs été naïveté×÷ naïveté÷×", "b" * 40_000 + " " + "b" * 40_000, "x" + "b" * 40_000 + " x" + "b" * 40_000]
    # Chains of ever rarer forms.
    texts += ["Gardener " * 250 + "gardner " * 25 + "gardnr1 gardnerr gardnerr", "gardnerr\ngardnerrs.gardnerrs"]
    for _ in range(300):
        texts.append(dice.choice([" ", ", ", "日", "1"]).join(dice.choice([w, w.upper()]) for w in dice.choices(words, [4 ** (k % 5) for k in range(len(words))], k=30)))
    docs = spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(6)
    out = spelling_variants(docs)
    assert out.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in out.collect()) == by_hand(texts)


def test_no_texts_give_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], SCHEMA)).collect() == []
    assert spelling_variants(spark.createDataFrame([(1, None, "", "", "")], SCHEMA)).collect() == []
