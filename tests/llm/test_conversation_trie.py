"""The conversation tree against one built from whole tuples of turns. All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np

from contrail.llm import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth string"


def by_hand(conversations: dict[int, list[tuple]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        seq = tuple((r or "", t or "") for r, t in turns)
        for d in range(len(seq) + 1):
            members[seq[:d]].append(conv)
        ends[seq].append(conv)
    children = defaultdict(list)
    for seq in members:
        if seq:
            children[seq[:-1]].append(seq)
    leaves, saved = {}, {}
    for seq in sorted(members, key=len, reverse=True):
        leaves[seq] = sum(leaves[c] for c in children[seq]) or 1
        saved[seq] = sum(saved[c] for c in children[seq]) + (len(members[seq]) - 1) * (len(seq[-1][1]) if seq else 0)
    digest = {seq: hashlib.sha256(",".join(map(str, ends[seq])).encode()).hexdigest() for seq in members}
    return sorted(
        (min(m), len(seq), min(members[seq[:-1]]) if seq else -1, len(m), len(children[seq]), leaves[seq], saved[seq], digest[seq])
        for seq, m in members.items()
    )


def built(spark, conversations: dict[int, list[tuple]], partitions: int = 4) -> list[tuple]:
    rows = [(c, None if i == 0 else i, r, t, "clash", "clash") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    members = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    out = trie.conversation_trie(spark.createDataFrame(rows, SCHEMA).repartition(partitions), members)
    return sorted(tuple(-1 if v is None else v for v in r) for r in out.collect())


def test_random_openings(spark):
    dice = random.Random(5)
    conversations = {}
    for c in range(0, 900, 3):
        turns = [(dice.choice(["user", "assistant", None]), dice.choice(["hi", "é𝒳", "", None])) for _ in range(dice.choice([0, 1, 2, 3, 6]))]
        conversations[c] = turns
    conversations |= {1000 + i: conversations[3 * i] for i in range(100)}
    assert built(spark, conversations) == by_hand(conversations)


def test_very_long_conversation_is_spread_over_ranges(spark):
    long = [("user", f"turn {i % 7} {i * i % 11}") for i in range(3000)]
    conversations = {1: long, 2: long[:1700] + [("user", "other end")], 3: [("user", "turn 0 0")], 4: long}
    assert built(spark, conversations) == by_hand(conversations)


def test_one_conversation_repeated_many_times(spark):
    conversations = {c: [("user", "same question"), ("assistant", "same answer")] for c in range(9000)} | {9001: [("user", "same question")]}
    assert built(spark, conversations) == by_hand(conversations)


def test_no_conversations_and_no_ids(spark):
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
    nameless = spark.createDataFrame([(None, 1, "user", "text", "", "")], SCHEMA)
    assert trie.conversation_trie(nameless).collect() == []


def test_products_and_sums_equal_whole_numbers():
    p = int(trie.PRIME)
    dice = random.Random(1)
    a, b = ([*(dice.randrange(p) for _ in range(2000)), 0, 1, p - 1, p - 1] for _ in range(2))
    got = trie.product(np.array(a, np.uint64), np.array(b, np.uint64))
    assert got.tolist() == [x * y % p for x, y in zip(a, b, strict=True)]
    total, sums = 0, []
    for x in a:
        sums.append(total := (total + x) % p)
    assert trie.running_sums(np.array(a, np.uint64)).tolist() == sums
