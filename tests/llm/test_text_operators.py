"""The text operators against brute-force versions, exact round trips and held-out accuracy.

All texts, names, numbers and keys here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from contrail.llm import decontamination, fingerprints, jobs, language, language_model, near_duplicates, personal_data, pieces, quotations, secrets, toxicity, word_contexts

WORDS = "the of and river stone garden winter letter under silver morning paper window quiet summer table".split()
ODD = [None, "", "  \n\t ", "one", "two words", "é𝒳 ß\n\nx", "a" * 30_000, "word " * 5_000, "same text again and again here", "same text again and again here"]
SCHEMA = "doc_id long, text string, lang string, start string, score string"


def prose(seed: int, n: int) -> list[str]:
    dice = random.Random(seed)
    return [dice.choice(WORDS) + dice.choice(["", "", "s", "ly"]) for _ in range(n)]


def table(spark, texts, first=0):
    """Texts as documents, with columns whose names the operators use for themselves."""
    return spark.createDataFrame([(first + i, t, "en", "clash", "clash") for i, t in enumerate(texts)], SCHEMA)


def split(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def near_copies(size: int) -> list[str]:
    """Copies of one text with more and more words changed, so that links form chains and gaps."""
    base, out = prose(1, 120), []
    for i in range(size):
        words = list(base)
        for k in range(i % 9):
            words[(7 * i + 13 * k) % 120] = f"new{i}x{k}"
        out.append(" ".join(words))
    return out


@pytest.mark.parametrize(("width", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, width, percent):
    texts = [*ODD, *near_copies(60), *(" ".join(prose(s, 40)) for s in range(5, 25))]
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(table(spark, texts), width, percent).collect()}
    sets = []
    for t in texts:
        w = split(t)
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    component = list(range(len(texts)))
    for _ in texts:
        before = list(component)
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    component[i] = min(component[i], component[j])
        if before == component:
            break
    assert {i: (len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, component))} == {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()}


def test_registers_estimate_overlap():
    a, b = (np.arange(x, x + 1000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) for x in (0, 100))
    equal = (near_duplicates.registers_of(a) == near_duplicates.registers_of(b)).mean()
    chance = near_duplicates.chance_agreement(np.array([1000.0]))[0]
    assert 0 < chance < 0.001
    assert abs((equal - chance) / (1 - chance) - 900 / 1100) < 0.15


def test_encoding_equals_the_library(spark):
    texts = [*ODD, " lead", "▁x ▁", "12 34.5\n6", "x\0y", "日本 語", " ".join(prose(3, 50)), "<s> a </s>"]
    library = pieces.Encoder(open(jobs.piece_model(), "rb").read()).library
    rows = {r.doc_id: r for r in pieces.encode_documents(table(spark, texts), jobs.piece_model()).collect()}
    digests = {r.doc_id: r for r in pieces.encoding_digests(table(spark, texts), jobs.piece_model()).collect()}
    for i, text in enumerate(texts):
        ids = [library.bos_id(), *library.encode(text or ""), library.eos_id()]
        assert rows[i].ids == ids and rows[i].round_trip
        assert digests[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_toxicity_on_held_out_documents(spark, data_dir):
    scores = jobs.toxicity_scores(spark, f"{data_dir}/sf0.1").filter("held_out")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").filter("toxic is not null")
    rows = scores.join(labels, "doc_id").select("predicted", "toxic").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.97 * len(rows)


def test_toxicity_finds_misspelled_terms_and_tells_quotation():
    matcher = toxicity.Matcher({"wretched": 8.0, "oaf": 8.0}, {"vile": 3.0})
    assert [matcher.weight(w) for w in ("wretched", "wretchd", "wrretched", "wrtchd", "oaf", "oat", "vileness", "retched", "")] == [8, 4, 4, 0, 8, 0, 3, 0, 0]
    said, meant, _ = toxicity.features(pa.array(['he wrote "you wretched man" to me', "he wrote you wretched man to me", None]), matcher)
    assert 0 < said[0] < meant[0]


def test_toxicity_finds_disguised_and_inflected_terms(spark):
    # Made-up insults, some deliberately misspelled.
    insults = ["idiot", "stupid"]
    texts = [" ".join([*prose(i, 12), *([insults[i // 2 % 2]] if i % 2 else []), *prose(i + 500, 8)]) for i in range(160)] + ["those idiots by the river", "what stupidity in the garden"]
    labels = spark.createDataFrame([(i, i % 2 if i < 160 else 1) for i in range(len(texts))], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table(spark, texts), labels)
    words = ["idiot", "idiots", "id1ot", "idoit", "idi*t,", "(st*pid)", "stupdi", "you/stup1d", "stupidity", "window", "st*ne", "idle"]
    got = sorted(toxicity.score_toxicity(table(spark, [" ".join([*prose(900, 9), w, *prose(901, 9)]) for w in words]), model).collect())
    assert [r.score >= 0.5 for r in got] == [True] * 9 + [False] * 3


def test_toxicity_without_labels(spark):
    model = toxicity.fit_toxicity(table(spark, ODD), spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.score for r in toxicity.score_toxicity(table(spark, ODD), model).collect()} == {0.5}


def test_fingerprints_share_inner_phrases_at_any_offset(spark):
    passage = " ".join(prose(9, 300))
    a, b, c = fingerprints.fingerprints([passage, "x" + passage, " ".join(prose(10, 300))])
    assert fingerprints.likeness(a, b) > 0.8 > 0.4 > fingerprints.likeness(a, c)
    texts = [*ODD, passage, passage[1:]]
    rows = sorted(fingerprints.edit_fingerprints(table(spark, texts).repartition(5)).collect(), key=lambda r: r.doc_id)
    assert len(rows) == len(texts)
    for r, text, after in zip(rows, texts, texts[1:] + texts[:1]):
        text, half = text or "", len(text or "") // 2
        edited = text[: len(text) - half] + (after or "")[:half]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and (text != edited or r.fingerprint == r.edited_fingerprint)
    assert rows[8].fingerprint == rows[9].fingerprint and rows[8].near_next == 1


def test_language_model_counts_are_exact(spark):
    train, test = [*ODD, *(" ".join(prose(s, 60)) for s in range(30))], [*ODD, " ".join(prose(77, 60)), "unseen wordings"]
    model = language_model.fit_language_model(table(spark, train))
    counts = Counter(w for t in train for w in [*split(t), None])
    tokens, kinds = sum(counts.values()), len(counts)
    for r in language_model.score_texts(table(spark, test), model).collect():
        own = [*split(test[r.doc_id]), None]
        base = sum(math.log10((counts[w] + 0.1) / (tokens + 0.1 * (kinds + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), tokens)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_word_order_changes_a_score(spark):
    train = ["new york is far and the old town is near"] * 40 + [" ".join(prose(s, 60)) for s in range(30)]
    model = language_model.fit_language_model(table(spark, train))
    first, other = language_model.score_texts(table(spark, ["the old town is far", "far town the is old"]), model).orderBy("doc_id").collect()
    assert first.base_score == pytest.approx(other.base_score) and first.score > other.score + 2


def test_common_runs_are_counted_exactly(spark):
    texts = [*ODD, *(" ".join(prose(s % 9, 40)) for s in range(40))]
    words = [split(t) for t in texts]
    counts = Counter(tuple(w[i : i + k]) for w in words for k in (2, 3) for i in range(len(w) - k + 1))
    runs = word_contexts.common_runs(table(spark, texts).repartition(7), sum(map(len, words)), 3e-6)
    assert sorted(runs["n"]) == sorted(n for n in counts.values() if n >= word_contexts.LEAST_COUNT)


def test_runs_common_in_one_part_only_are_not_counted_everywhere(spark, monkeypatch):
    named, counted = [], word_contexts._counted
    monkeypatch.setattr(word_contexts, "_counted", lambda hashes: named.append(len(hashes)) or counted(hashes))
    monkeypatch.setattr(word_contexts, "_PART", 100)
    texts = [f"in the end a{i} b{i} " * 40 for i in range(40)]
    runs = word_contexts.common_runs(table(spark, texts).repartition(40), 40 * 200, 0.02)
    assert (named, list(runs["n"])) == ([3], [1600] * 3)


def test_naming_common_runs_takes_little_memory_for_each_word():
    text, copies = " ".join(random.Random(5).choices([f"w{i}" for i in range(3000)], k=100_000)), 42
    batches = [pa.RecordBatch.from_pydict({"text": [text]})] * copies
    tracemalloc.start()
    try:
        named = sum(b.num_rows for b in word_contexts._common_in_parts(2e-6)(iter(batches)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert named > 100_000 and peak < 36 * copies * 100_000


def test_suffix_tree_is_a_distribution():
    tree = language_model.SuffixTree({"": {"a": 5, "b": 3, " ": 2}, "a": {"b": 4, " ": 1}, "ba": {"a": 9}})
    for context in ("", "a", "ba", "bab"):
        assert sum(tree.chance(context, x) for x in "ab ") == pytest.approx(1, abs=0.1)
    words = ["ab", "ba", "", "abba", "aé"]
    assert tree.score_all(words) == pytest.approx([tree.score(w) for w in words])


PRIVATE = ["a@b.c_x@d.e a@b", "1.2.3.4.5.6.7.8 256.1.1.1 000.01.2.3", "4111 1111 1111 1111, 4111-1111-1111-1112", "+1 (2) 3456789 +12 +1((((2", "é𝒳 me@x.org"]


def test_personal_data_equals_plain_patterns(spark):
    texts = [*ODD, *PRIVATE]

    def luhn(d: str) -> bool:
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(d[::-1])) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: all(int(x) <= 255 for x in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 16 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 8 <= len(d) <= 15),
    }
    for r in personal_data.personal_data_by_document(table(spark, texts)).collect():
        text = (texts[r.doc_id] or "") if r.doc_id != 6 else ""
        spans = [f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m[0], re.sub("[^0-9]", "", m[0]))]
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest(), text[:80]


def test_contexts_reveal_identifiers_that_no_rule_finds(spark):
    texts = [f"{w} call +1 {200 + i} 555-01{i:02d} now" for i, w in enumerate(prose(4, 30))] + ["please call 1 555-0199 now", "room 555-0199 is free"]
    found = personal_data.find_personal_data(table(spark, texts)).filter("not base").collect()
    assert [(r.kind, r.value, r.doc_id) for r in found] == [("phone", "1 555-0199", 30)]


def test_contexts_reveal_identifiers_of_another_form(spark):
    # Made-up numbers and addresses.
    texts = [f"{w} phone: +1555123{i:04d} or mail to u{i}@example.org" for i, w in enumerate(prose(4, 30))]
    texts += ["Phone: 555-123-4567", "phone:(555) 123 4568 x", "phone: 12", "mail to jörg@büro", "on 2024-01-15 at 555-123-4567"]
    found = personal_data.find_personal_data(table(spark, texts)).filter("not base").collect()
    assert sorted((r.doc_id, r.kind, r.value) for r in found) == [(30, "phone", "555-123-4567"), (31, "phone", "(555) 123 4568"), (33, "email", "jörg@büro")]
    assert all(texts[r.doc_id][r.start : r.end] == r.value for r in found)


def test_secrets(spark):
    # Invented keys.
    texts = [*ODD, "token=abc", "API_KEY: 'abcdef' x", "é𝒳 Password = hunter22! AKIA" + "A1" * 8, "0123456789abcdef" * 40, "key q8Zr2LmX0vTy7WbN4cKd9 end", "id 123e4567-e89b-42d3-a456-426614174000"]
    rows = {r.doc_id - len(ODD): r.spans for r in secrets.secrets_by_document(table(spark, texts)).collect()}
    assert [rows[i] for i in range(6)] == ["", "assign:0:16", "assign:3:22,access:24:44", "hex:0:640", "entropy:4:25", ""]
    clean = {r.doc_id - len(ODD): r for r in secrets.redact_secrets(table(spark, texts)).collect()}
    assert clean[1].text == "[SECRET]' x" and clean[4].text == "key [SECRET] end" and clean[0].text == "token=abc" and clean[0].start == "clash"


def test_random_strings_of_every_class_are_secrets(spark):
    # Random strings, made up here.
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
    dice, n = random.Random(8), 1000
    classes = [lower + digits, upper + digits, lower + upper + digits, digits + "ABCDEF", upper + "234567", lower + upper + digits + "+/"]
    texts = ["key " + "".join(dice.choices(c, k=20)) + " end" for c in classes for _ in range(n)]
    found = Counter(r.doc_id // n for r in secrets.find_secrets(table(spark, texts)).select("doc_id").distinct().collect())
    # Of 20 random capitals and digits 2 to 7, 1.6 % hold no digit and are taken for words.
    assert {c: found[i] / n >= 0.97 for i, c in enumerate(classes)} == dict.fromkeys(classes, True), found
    plain = ["com/blog/2024/how-to-write-a-good-test", "31415926535897932384", "getElementsByTagNameFromDocument"]
    assert secrets.find_secrets(table(spark, plain)).count() == 0


def test_window_entropy_equals_direct_computation(spark):
    from pyspark.sql import functions as F

    values = ["q8Zr2LmX0vTy7WbN4cKd9aaaaaaaaaaaaaaaa", "a" * 25, "short", "abcdefghij-0123456789 abcdefghijklmnopqrst"]
    alphabet = list(secrets.CLASSES)[-1]

    def best(v: str) -> float:
        windows = [v[i : i + 20] for i in range(len(v) - 19) if all(c in alphabet for c in v[i : i + 20])]
        return max((-sum(n / 20 * math.log2(n / 20) for n in Counter(w).values()) for w in windows), default=0.0)

    df = spark.createDataFrame([(v,) for v in values], "value string")
    assert [r[0] for r in df.select(secrets.window_entropy(F.col("value"), alphabet)).collect()] == pytest.approx([best(v) for v in values])


def test_quotations_rebuild_conversations(spark):
    # Made-up mail.
    rows = [(1, "Shall we meet?"), (2, "Yes.\n> shall  we meet?"), (3, "When?\n> Yes.\n>> Shall we meet?"), (4, "Other topic"), (5, "No.\n> never written"), (6, None), (6, "")]
    got = {r.message_id: (r.parent_id, r.conversation_id, r.depth, r.text) for r in quotations.link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()}
    assert got[1] == (None, 1, 0, "Shall we meet?") and got[2] == (1, 1, 1, "Yes.") and got[3] == (2, 1, 2, "When?")
    assert got[4][:3] == (None, 4, 0) and got[5] == (None, 5, 0, "No.") and len(got) == 6


def test_quotations_keep_conversations_with_one_opening_apart(spark, monkeypatch):
    # Made-up mail: three conversations open alike; replies quote single paragraphs, two messages, or a deeper level only.
    rows = [
        (1, "Hello all"), (2, "First\n> Hello all"), (3, "Hello all"), (4, "Second\n\nA longer paragraph here\n> Hello all"), (5, "Hello all"), (6, "Third\n> Hello all"),
        (7, "Agreed\n> A longer  paragraph\n> here"), (8, "Both\n> First\n\nand\n> Third"), (9, "Deep\n> lost words\n>> not kept\n>>> Agreed"),
        (10, "Again\n> First\n>> Hello all"),
    ]
    messages = spark.createDataFrame(rows, "message_id long, text string")
    parents = {1: None, 2: 1, 3: None, 4: 3, 5: None, 6: 5, 7: 4, 8: 6, 9: 7, 10: 2}
    for hot in (quotations.HOT, 1):
        monkeypatch.setattr(quotations, "HOT", hot)
        got = {r.message_id: r for r in quotations.link_quotations(messages).collect()}
        assert {i: r.parent_id for i, r in got.items()} == parents
    assert [got[i].conversation_id for i in (2, 4, 6, 7, 9)] == [1, 3, 5, 3, 3]


def test_languages_on_held_out_documents(spark, data_dir):
    rows = jobs.document_languages(spark, f"{data_dir}/sf0.01").filter("held_out").join(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in rows) >= 0.97 * len(rows)
    odd = language.identify_languages(table(spark, ["12 34", None, "the"]), {"en": " the of and ", "de": " der die das "}).collect()
    assert [r.lang_pred for r in sorted(odd)] == ["und", "und", "en"]


def test_rare_language_changes_no_other(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang")
    train, test = docs.filter("doc_id % 4 != 2"), docs.filter("doc_id % 4 = 2 and lang is not null and text is not null")
    # Two languages made up for the test: one has a single short text, the other a paragraph in another alphabet.
    rare = spark.createDataFrame([(10_001, "zaqwuxojk", "aa"), (10_002, "добрый день как дела " * 9, "bb")], "doc_id long, text string, lang string")
    before, after = language.learn_languages(train), language.learn_languages(train.unionByName(rare))
    assert {k: after[k] for k in before} == before and set(after) - set(before) == {"aa", "bb"}
    found = language.identify_languages(test, after).join(test.select("doc_id", "lang"), "doc_id").collect()
    right = sum(r.lang_pred == r.lang for r in found)
    assert right >= 0.97 * len(found), right / len(found)
    own = language.identify_languages(table(spark, ["как день", "zaqwuxojk"]), after).collect()
    assert [r.lang_pred for r in sorted(own)] == ["bb", "aa"]


def test_cross_parsing_counts_longest_phrases():
    automaton = language.SuffixAutomaton("abcbcab")
    # A phrase names one of eight places; the two letters x are new besides.
    assert [automaton.bits(t) for t in ("abcbcab", "cabc", "xx", "bcbcabab", "")] == [3, 6, 6 + 2 * language.NEW_LETTER, 6, 0]


def test_leaks_found_whole_and_reordered(spark):
    item = prose(50, 40)
    moved = item[20:] + ["between"] * 3 + item[:20]
    texts = [*ODD, " ".join(prose(51, 80) + item + prose(52, 80)), " ".join(prose(53, 50) + moved), " ".join(prose(54, 300))]
    benchmark = spark.createDataFrame([(7, " ".join(item).title() + "."), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r.doc_id - len(ODD), r.item_id): r.coverage for r in decontamination.find_leaks(table(spark, texts), benchmark).collect()}
    assert set(found) == {(0, 7), (1, 7)} and found[0, 7] == 1 and found[1, 7] > 0.9


def test_leaks_of_repetitive_items(spark):
    item = "row the boat home " * 10
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontamination.find_leaks(table(spark, [item, " ".join(prose(60, 40)), "row the boat home"]), benchmark).collect()
    assert [(r.doc_id, r.coverage) for r in found] == [(0, 1.0)]


def test_empty_tables(spark):
    none = table(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    model = language_model.fit_language_model(none)
    for out in (
        near_duplicates.near_duplicates(none), pieces.encoding_digests(none, os.path.abspath(jobs.piece_model())), fingerprints.edit_fingerprints(none),
        personal_data.personal_data_by_document(none), secrets.secrets_by_document(none), decontamination.find_leaks(none, benchmark),
        language.identify_languages(none, language.learn_languages(none)), language_model.score_texts(none, model),
        quotations.link_quotations(spark.createDataFrame([], "message_id long, text string")),
    ):
        assert out.count() == 0
    assert {r.n_known for r in language_model.score_texts(table(spark, ODD), model).collect()} == {0}
