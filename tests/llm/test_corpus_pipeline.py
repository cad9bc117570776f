"""Every stage of the corpus pipeline, with odd texts and with empty tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from contrail.session import fresh_path

STAGES = dict(corpus_pipeline.STAGES)
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
#: Made-up texts at the edges: null, empty, blank, short, and very long.
ODD = [None, None, "", "", " \n\t ", "one", "two words", "é𝒳 ß\n\nx", "z" * 200_000]
FILTERS = ["toxicity", "near copies", "benchmark leaks"]


def prose(seed: int, n: int) -> str:
    dice = random.Random(seed)
    return " ".join("".join(dice.choices("aeioulnrst", k=dice.randint(2, 7))) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], COLUMNS)


def tables(spark, labels=(), items=()) -> str:
    root = fresh_path(spark, "tables")
    spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(list(items), "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def kept(stage: str, spark, texts, root: str) -> dict:
    out = STAGES[stage](spark, documents(spark, texts), root)
    if stage != "encoding":
        assert out.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    return {r.doc_id: r for r in out.collect()}


@pytest.mark.parametrize("stage", STAGES)
def test_empty_tables(spark, stage):
    assert kept(stage, spark, [], tables(spark)) == {}


@pytest.mark.parametrize("stage", FILTERS)
def test_odd_texts_stay(spark, stage):
    rows = kept(stage, spark, ODD, tables(spark))
    assert [rows[i].text for i in range(len(ODD))] == ODD


def test_toxic_texts_go(spark):
    # Every other text holds a made-up insult.
    texts = [f"{prose(i, 12)} {'wretchling' if i % 2 else 'window'} {prose(i + 500, 8)}" for i in range(160)] + ODD
    labels = [(i, 1, i % 2) for i in range(120)] + [(159, 1, None)]
    assert set(kept("toxicity", spark, texts, tables(spark, labels))) == {i for i in range(len(texts)) if i >= 160 or i % 2 == 0}


def test_one_of_each_group_of_copies_stays(spark):
    page = prose(1, 200)
    texts = [prose(2, 200), page, page, page + " and more", *ODD, prose(3, 100_000), prose(3, 100_000)]
    assert set(kept("near copies", spark, texts, tables(spark))) == {0, 1, *range(4, 5 + len(ODD))}


def test_leaked_items_go(spark):
    item = prose(4, 40)
    texts = [f"{prose(5, 90)} {item} {prose(6, 90)}", prose(7, 200), f"{prose(8, 60_000)} {item}", *ODD]
    assert set(kept("benchmark leaks", spark, texts, tables(spark, items=[(1, item), (2, None), (3, "")]))) == {1, *range(3, 3 + len(ODD))}


def test_secrets_are_masked(spark):
    # A made-up credential.
    texts = ["before password: hunter2hunter2 after", *ODD]
    rows = kept("secrets", spark, texts, tables(spark))
    assert "hunter2" not in rows[0].text and rows[0].text.startswith("before ") and rows[0].text.endswith(" after")
    assert [rows[i + 1].text for i in range(len(ODD))] == ODD and rows[0].n_chars == len(rows[0].text)


def test_every_text_is_encoded(spark):
    rows = kept("encoding", spark, ODD, tables(spark))
    assert len(rows) == len(ODD) and rows[0].ids == rows[2].ids and rows[0].n_tokens == 2
