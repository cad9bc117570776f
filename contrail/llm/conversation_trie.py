"""Prefix tree of conversations, with totals of every subtree by parallel tree contraction.

Conversations that open with the same turns share a node for each of them. A
node's name is a hash of its whole sequence of turns that can be put together
from parts, so that one very long conversation is spread over several tasks.

The totals come from rounds that shrink the tree. Each round rakes the leaves
into their parents and takes nodes with a single child out of their chains.
The nodes taken out then get their totals back from the node below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import stored
from contrail.session import ship_code

#: Names are two sums of turn hashes, each times a power of a base, modulo a prime.
PRIME = np.uint64(2**61 - 1)
BASES = 0x0F3A9C5D17E2B468, 0x1B6D02F94CA7E835
#: Conversation ids joined into one piece of text on the way to a digest.
PIECE = 4096
ROOT = bytes(16)


def _reduced(x: np.ndarray) -> np.ndarray:
    x = (x & PRIME) + (x >> np.uint64(61))
    return np.where(x >= PRIME, x - PRIME, x)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a * b modulo PRIME, from halves of 31 bits so that nothing overflows."""
    low, thirty, half = np.uint64(2**31 - 1), np.uint64(30), np.uint64(31)
    a1, a0, b1, b0 = a >> half, a & low, b >> half, b & low
    middle = a0 * b1 + a1 * b0
    high = np.uint64(2) * a1 * b1 + (middle >> thirty)
    return _reduced(_reduced(high + ((middle & (low >> np.uint64(1))) << half)) + _reduced(a0 * b0))


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums of the values so far, modulo PRIME."""
    half = np.uint64(31)
    low, high = np.cumsum(values & np.uint64(2**31 - 1)), np.cumsum(values >> half)
    return _reduced(product(_reduced(high), np.uint64(2**31)) + _reduced(low))


class Powers:
    """Powers of a base modulo PRIME, as many as were asked for so far."""

    def __init__(self, base: int):
        self.known = np.array([1, base], np.uint64)

    def __call__(self, exponents: np.ndarray) -> np.ndarray:
        while len(self.known) <= exponents.max(initial=0):
            self.known = np.concatenate([self.known, product(self.known, product(self.known[-1], self.known[1]))])
        return self.known[exponents]


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number each conversation's turns within this range, and add up their hashes.

    place, a and b are as if the conversation began with the range; the next step adds what came before.
    """
    powers = [Powers(b) for b in BASES]
    conv, place, sums = None, 0, [np.uint64(0)] * 2
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        ids = batch.column("conv_id").to_numpy()
        begins = np.append(ids[0] != conv, ids[1:] != ids[:-1])
        first = np.flatnonzero(begins)
        lengths = np.diff(np.append(first, n))
        places = np.arange(n)
        places[first[0] if len(first) else n :] -= np.repeat(first, lengths)
        places[: first[0] if len(first) else n] += place
        out = []
        for k, name in enumerate(("h1", "h2")):
            terms = product(_reduced(batch.column(name).to_numpy().view(np.uint64)), powers[k](places))
            total = running_sums(terms)
            # Take off the sum at the end of the conversation before; the first one goes on from the last batch.
            before = np.append(np.uint64(0), total)[first]
            off = np.zeros(n, np.uint64)
            head = first[0] if len(first) else n
            off[:head] = PRIME - sums[k]
            off[head:] = np.repeat(before, lengths)
            out.append(_reduced(total + PRIME - off))
        conv, place, sums = ids[-1], int(places[-1]) + 1, [o[-1] for o in out]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("size"), batch.column("part"), pa.array(places), *(pa.array(o.view(np.int64)) for o in out), batch.column("h1"), batch.column("h2")],
            ["conv_id", "size", "part", "place", "a", "b", "h1", "h2"],
        )


def _names(a: np.ndarray, b: np.ndarray) -> pa.Array:
    data = np.stack([a, b], axis=1).astype(">u8").tobytes()
    return pa.Array.from_buffers(pa.binary(), len(a), [None, pa.py_buffer(np.arange(0, 16 * len(a) + 1, 16, dtype=np.int32)), pa.py_buffer(data)])


def _continued(carried: dict[int, tuple[int, int, int, int]]):
    """Name every turn's node and its parent. carried: for a range that begins inside a conversation, its id, and its turns and sums so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = [Powers(b) for b in BASES]
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, parts, place = (batch.column(c).to_numpy() for c in ("conv_id", "part", "place"))
            offset, start = np.zeros(len(ids), np.int64), [np.zeros(len(ids), np.uint64) for _ in BASES]
            for part in np.unique(parts).tolist():
                if part in carried:
                    conv, turns, *sums = carried[part]
                    inside = (parts == part) & (ids == conv)
                    offset[inside] = turns
                    for s, value in zip(start, sums, strict=True):
                        s[inside] = value
            own, above = [], []
            for k, (name, term) in enumerate((("a", "h1"), ("b", "h2"))):
                total = _reduced(product(batch.column(name).to_numpy().view(np.uint64), powers[k](offset)) + start[k])
                last = product(_reduced(batch.column(term).to_numpy().view(np.uint64)), powers[k](offset + place))
                own.append(total)
                above.append(_reduced(total + PRIME - last))
            yield pa.RecordBatch.from_arrays(
                [_names(*own), _names(*above), pa.array(offset + place + 1), batch.column("conv_id"), batch.column("size")],
                ["node", "parent", "depth", "conv_id", "size"],
            )

    return run


def named_turns(turns: DataFrame) -> DataFrame:
    """The tree node that every turn leads to: node, parent, depth, conv_id and size (code points of its text)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.char_length(text).cast("long").alias("size"),
        F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), role, text).alias("h2"),
    )
    # Texts stay behind; only their hashes are sorted.
    order = ["conv_id", F.asc_nulls_first("turn"), "h1", "h2"]
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    placed = stored(ranges.mapInArrow(_named, "conv_id long, size long, part int, place long, a long, b long, h1 long, h2 long"), "turns")

    # Two rows for each range: how it begins and how it ends.
    at = F.struct("conv_id", "place")
    ends = placed.groupBy("part").agg(F.min("conv_id").alias("first"), F.max(F.struct("conv_id", "place", "a", "b")).alias("last"), F.min(at).alias("begin")).orderBy("part").collect()
    carried: dict[int, tuple[int, int, int, int]] = {}
    conv, count, sums = None, 0, [0, 0]
    for r in ends:
        here = (count, sums) if r["first"] == conv else (0, [0, 0])
        if here[0]:
            carried[r.part] = (conv, here[0], *here[1])
        whole = here if r["last"].conv_id == conv else (0, [0, 0])
        p = int(PRIME)
        sums = [(s + v * pow(b, whole[0], p)) % p for s, v, b in zip(whole[1], (r["last"].a, r["last"].b), BASES, strict=True)]
        conv, count = r["last"].conv_id, whole[0] + r["last"].place + 1
    return placed.mapInArrow(_continued(carried), "node binary, parent binary, depth long, conv_id long, size long")


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of one node, PIECE at a time."""
    for batch in batches:
        nodes, ids = batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()
        at, rows = 0, []
        while at < len(ids):
            end = at + 1
            while end < len(ids) and end - at < PIECE and nodes[end] == nodes[at]:
                end += 1
            rows.append((nodes[at], ids[at], ",".join(map(str, ids[at:end]))))
            at = end
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.binary(), pa.int64(), pa.string()), strict=True)], ["node", "first", "ids"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces, which come in order."""
    node, digest = None, None
    for batch in batches:
        rows = []
        for name, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if name == node:
                digest.update(f",{ids}".encode())
                continue
            if node is not None:
                rows.append((node, digest.hexdigest()))
            node, digest = name, hashlib.sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())], ["node", "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conv_ids of every node (node, conv_id), however many it has."""
    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_pieces, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digests, "node binary, ends_sha256 string")


def subtree_totals(tree: DataFrame, sums: list[str]) -> DataFrame:
    """Add up the columns `sums` over every node's subtree, the node included: node and the totals.

    tree holds node, parent (null for roots) and the columns. Each round removes
    all leaves and a third of every chain, so a few dozen rounds are enough for
    any tree. Priorities, drawn by hash for each round, decide which nodes of a
    chain go, never two neighbours.
    """
    between = [f"_{c}" for c in sums]
    children = tree.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n"))
    # The columns `between` hold what lies between a node and the parent that it has now.
    live = stored(
        tree.select("node", "parent", *[F.col(c).cast("long").alias(c) for c in sums]).join(children, "node", "left")
        .withColumn("n", F.coalesce("n", F.lit(0))).withColumns({c: F.lit(0).cast("long") for c in between}),
        "live",
    )
    raked, bypassed, turn = [], [], 0

    def priority(node: Column) -> Column:
        return F.struct(F.xxhash64(F.lit(turn), node), node)

    while True:
        leaf = F.col("n") == 0
        raked.append(live.filter(leaf).select("node", *sums))
        upward = live.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            *[F.sum(F.when(leaf, F.col(c) + F.col(f"_{c}")).otherwise(0)).alias(f"more_{c}") for c in sums],
            F.count_if(~leaf).alias("left"), F.max(F.when(~leaf, F.col("node"))).alias("child"),
        )
        own = priority(F.col("node"))
        out = (F.col("left") == 1) & F.col("parent").isNotNull() & (own > priority(F.col("parent"))) & (own > priority(F.col("child")))
        rest = stored(
            live.filter(~leaf).join(upward, "node").select(
                "node", "parent", F.col("left").alias("n"), F.coalesce(out, F.lit(False)).alias("out"),
                *[(F.col(c) + F.col(f"more_{c}")).alias(c) for c in sums], *between,
            ),
            "raked",
        )
        if rest.isEmpty():
            break
        gone = rest.filter("out").select(F.col("node").alias("parent"), F.col("parent").alias("above"), *[(F.col(c) + F.col(f"_{c}")).alias(f"all_{c}") for c in sums], *[F.col(c).alias(f"own_{c}") for c in sums])
        linked = stored(rest.filter("not out").join(gone, "parent", "left"), "linked")
        bypassed.append(
            linked.filter("above is not null").select(F.col("parent").alias("node"), F.col("node").alias("below"), *[(F.col(f"own_{c}") + F.col(f"_{c}")).alias(c) for c in sums])
        )
        live = linked.select(
            "node", F.coalesce("above", "parent").alias("parent"), *sums, "n",
            *[(F.col(f"_{c}") + F.coalesce(f"all_{c}", F.lit(0))).alias(f"_{c}") for c in sums],
        )
        turn += 1

    def union(parts: list[DataFrame]) -> DataFrame:
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    known = union(raked)
    if not bypassed:
        return known
    # A bypassed node has what it held itself and the total of the node below it, which may have been bypassed later.
    # Each round halves the way down to a raked node.
    open_ = stored(union(bypassed), "bypassed")
    while True:
        below = open_.select(F.col("node").alias("below"), F.col("below").alias("next"), *[F.col(c).alias(f"next_{c}") for c in sums])
        open_ = stored(open_.join(below, "below", "left"), "below")
        more = not open_.filter("next is not null").isEmpty()
        open_ = open_.select("node", F.coalesce("next", "below").alias("below"), *[(F.col(c) + F.coalesce(f"next_{c}", F.lit(0))).alias(c) for c in sums])
        if not more:
            break
    below = known.select(F.col("node").alias("below"), *[F.col(c).alias(f"next_{c}") for c in sums])
    return known.unionByName(open_.join(below, "below").select("node", *[(F.col(c) + F.col(f"next_{c}")).alias(c) for c in sums]))


def conversation_trie(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """Every distinct opening of the conversations in turns (conv_id, turn, role, text), as a tree.

    Turns are ordered by number, null first; turns that share a number follow a
    hash of their content. A null role or text is empty; rows without conv_id
    are left out, other columns ignored. members (conv_id) names conversations
    that may have no turns at all. The root stands for no turns; without any
    conversation there are no rows.

    Returns, for each node: conv_id (its smallest member), depth,
    parent_conv_id, n_convs (conversations that open so), n_children, n_leaves
    (in its subtree), saved_tokens (code points of turns that need no second
    copy, over its subtree) and ends_sha256 (of the ids that end there). The
    node's text is turn `depth` of conversation conv_id.
    """
    ship_code()
    named = stored(named_turns(turns), "nodes-by-turn")
    convs = named.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    if members is not None:
        everyone = members.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id is not null").distinct()
        convs = everyone.join(convs, "conv_id", "full").withColumn("node", F.coalesce("node", F.lit(ROOT)))
    convs = stored(convs.select("conv_id", "node"), "ends")
    root = convs.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("size")
    )
    nodes = stored(
        named.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("size").alias("size"))
        .unionByName(root),
        "nodes",
    )
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "tree")
    totals = subtree_totals(
        tree.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")),
        ["n_leaves", "saved_tokens"],
    )
    above = tree.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        tree.join(totals, "node").join(id_digests(convs), "node", "left").join(above, "parent", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
        )
    )
