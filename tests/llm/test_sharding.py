"""Balanced shards against running sums over a sorted list. All texts are made up for the tests."""

from __future__ import annotations

import random
import zlib

from contrail.llm.sharding import balanced_shards, write_shards

SCHEMA = "doc_id long, text string, size string, shard string, row string"


def by_hand(rows: list[tuple], shards: int) -> list[tuple]:
    rows = sorted(((i, (t or "").encode()) for i, t in rows), key=lambda r: r[0])
    total, before, slots, out = sum(len(t) + 1 for _, t in rows), 0, {}, []
    for i, t in rows:
        size = len(t) + 1
        shard = (2 * before + size) * shards // (2 * total)
        slots[shard] = slots.get(shard, -1) + 1
        out.append((i, size, zlib.crc32(t), shard, slots[shard]))
        before += size
    return out


def documents(spark, rows):
    """Rows in random order, with columns whose names the operator uses for itself."""
    random.Random(3).shuffle(rows := list(rows))
    return spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], SCHEMA).repartition(5)


def test_shards_equal_running_sums(spark):
    dice = random.Random(1)
    odd = [None, "", "é𝒳\n", "same", "same", "x" * 20_000]
    rows = [(7 * i, dice.choice(odd[:5]) if i % 9 else "word " * dice.randrange(400)) for i in range(500)] + [(3501, odd[5])]
    for shards in (1, 8, 13):
        got = balanced_shards(documents(spark, rows), shards)
        assert got.columns == ["doc_id", "size", "text_crc32", "shard", "slot"]
        assert sorted(map(tuple, got.collect())) == by_hand(rows, shards)


def test_one_text_as_large_as_all_others_leaves_shards_empty(spark):
    rows = [(i, "a") for i in range(8)] + [(8, "b" * 1_000)] + [(i, "c") for i in range(9, 17)]
    assert sorted(map(tuple, balanced_shards(documents(spark, rows), 8).collect())) == by_hand(rows, 8)


def test_repeated_and_missing_ids_keep_all_rows(spark):
    rows = [(None, "no id")] * 30 + [(5, "same row")] * 40 + [(6, "last")]
    got = balanced_shards(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert len(got) == 71
    for shard in range(4):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots))) and slots
    assert {r.shard for r in got if r.doc_id is None} <= {0, 1, 2}


def test_no_documents_give_no_rows(spark):
    assert balanced_shards(spark.createDataFrame([], SCHEMA)).collect() == []


def test_written_shards_hold_all_rows_in_order(spark, scratch):
    rows = [(i, f"text {i} " * (i % 50)) for i in range(300)]
    write_shards(documents(spark, rows), scratch, 4)
    back = spark.read.parquet(scratch)
    expected = {i: shard for i, _, _, shard, _ in by_hand(rows, 4)}
    assert {r.doc_id: (r.text, r.shard) for r in back.collect()} == {i: (t, expected[i]) for i, t in rows}
