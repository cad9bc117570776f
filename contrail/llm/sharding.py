"""Contiguous shards of nearly equal size, by prefix sums over the whole table.

Rows are dealt into ranges of their order. Every range adds up its own sizes;
the totals of the ranges before it, one row for each range, turn these into
places in the whole table. Shard borders lie at equal steps of that total.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.common import stored
from contrail.session import ship_code


def _running_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of a range and add the sizes before each."""
    row = before = 0
    for batch in batches:
        if batch.num_rows:
            upto = np.cumsum(batch.column("size").to_numpy())
            places = pa.array(np.arange(row, row + batch.num_rows)), pa.array(before + upto - batch.column("size").to_numpy())
            row, before = row + batch.num_rows, before + int(upto[-1])
            rows = batch.select(["doc_id", "size", "text_crc32", "part"])
            yield pa.RecordBatch.from_arrays([*rows.columns, *places], [*rows.schema.names, "row", "before"])


def balanced_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deal all documents into `shards` runs of ascending doc_id with nearly equal bytes.

    docs holds doc_id and text; other columns are ignored. A document's size is
    its text's UTF-8 bytes (a null has none) and 1 for its end. It belongs to
    the shard in which the middle of its bytes lies, so a border is off its
    target by half a document at most; one that spans several targets leaves
    shards empty. Returns doc_id, size, text_crc32, shard (from 0) and slot (the
    place in its shard, from 0). Null ids come first; rows that share an id
    follow one another in the order they are read.
    """
    ship_code()
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.monotonically_increasing_id().alias("tie"),
    )
    # Texts stay behind: only ids and sizes move. The tie spreads rows of one id over several ranges.
    ranges = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").withColumn("part", F.spark_partition_id())
    placed = stored(ranges.mapInArrow(_running_sums, "doc_id long, size long, text_crc32 long, part int, row long, before long"), "shard-ranges")

    # One row for each range, whose number doesn't grow with the rows of a range.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    totals = totals.select(
        "part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"), F.sum("bytes").over(Window.partitionBy()).alias("total"),
    )
    middle = 2 * (F.col("before") + F.col("bytes_before")) + F.col("size")
    dealt = (
        placed.join(F.broadcast(totals), "part").withColumns({"aim": middle * shards, "row": F.col("row") + F.col("rows_before")})
        .selectExpr("doc_id", "size", "text_crc32", "row", "cast(aim div (2 * total) as int) as shard")
    )
    first = dealt.groupBy("shard").agg(F.min("row").alias("first"))
    return dealt.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, folder: str, shards: int = 8) -> None:
    """Write docs to `folder`/shard=N as Parquet, in order of doc_id, balanced by text bytes.

    All columns are kept, but for any named shard or slot. doc_id must be unique
    and not null. The folder must not exist.
    """
    plan = balanced_shards(docs, shards).select("doc_id", "shard", "slot")
    placed = docs.drop("shard", "slot").join(plan, "doc_id").repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    placed.drop("slot").write.partitionBy("shard").parquet(folder)
