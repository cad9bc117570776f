"""Live views over a stream of flight rows: destination counts and the summary.

Both keep their running state in the stream's checkpointed state store, keyed
by the case-folded destination (partial aggregation runs before the shuffle,
so a hot destination sends one row per task). Every micro-batch emits the
complete per-destination table, which is small (one row per airport), and a
``foreachBatch`` sink publishes the view for that micro-batch in a directory
of its own (``version=N/attempt=A``); readers take the newest version, and a
replayed micro-batch adds an equal attempt beside the first instead of
rewriting anything.

The summary keeps exact counts and maxima; the distinct-transponder count is
estimated from HyperLogLog sketches (one per destination, merged at read
time), because exact distinct counts cannot be kept in streaming state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions.keys import fold_key
from contrail.operators.summary import leader_order

# log2 of the sketch's buckets: 2^16 buckets give about 0.4% standard error.
SKETCH_LG_K = 16
VERSION = "version"


def _per_destination(flights: DataFrame, with_sketch: bool) -> DataFrame:
    aggs = [F.count("*").alias("flights")]
    if with_sketch:
        aggs += [
            F.max("lastseen").alias("last_seen"),
            # Sketches leave out empty strings, and a blank transponder counts as one.
            F.hll_sketch_agg(F.concat(F.lit("="), fold_key(F.col("icao24"))), SKETCH_LG_K).alias("transponders"),
        ]
    return flights.groupBy(fold_key(F.col("destination")).alias("destination")).agg(*aggs)


ATTEMPT = "attempt"


def _publish(path: str, view):
    def write(batch: DataFrame, micro_batch: int) -> None:
        target = f"{path}/{VERSION}={micro_batch}/{ATTEMPT}=a{uuid.uuid4().hex[:15]}"
        view(batch).write.mode("errorifexists").parquet(target)

    return write


def latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest published version of a view (one attempt of it)."""
    versions = spark.read.parquet(path)
    newest = versions.select(F.max(F.struct(VERSION, ATTEMPT))).scalar()
    chosen = (F.col(VERSION) == newest.getField(VERSION)) & (F.col(ATTEMPT) == newest.getField(ATTEMPT))
    return versions.where(chosen).drop(VERSION, ATTEMPT)


def _start(counts: DataFrame, out: str, checkpoint: str, view, available_now: bool, interval: str | None):
    writer = counts.writeStream.outputMode("complete").foreachBatch(_publish(out, view))
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=interval or "30 seconds")
    return writer.start()


def start_destination_counts(
    flights: DataFrame, out: str, checkpoint: str, available_now: bool = False, interval: str | None = None
) -> StreamingQuery:
    """Running flights per destination over the ``flights`` stream, published under ``out``."""
    return _start(_per_destination(flights, False), out, checkpoint, lambda b: b, available_now, interval)


def summary_view(per_destination: DataFrame) -> DataFrame:
    """The one-row live summary from the per-destination state."""
    top = per_destination.orderBy(*leader_order()).limit(1).select("destination").scalar()
    return per_destination.agg(
        F.sum("flights").cast("bigint").alias("row_count"),
        F.max("last_seen").alias("last_transponder_seen_at"),
        F.hll_sketch_estimate(F.hll_union_agg("transponders", True)).cast("double").alias("unique_transponders_estimate"),
    ).select(
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        "last_transponder_seen_at",
        top.alias("most_popular_destination"),
        F.coalesce("unique_transponders_estimate", F.lit(0.0)).alias("unique_transponders_estimate"),
    )


def start_live_summary(
    flights: DataFrame, out: str, checkpoint: str, available_now: bool = False, interval: str | None = None
) -> StreamingQuery:
    """Running summary over the ``flights`` stream, published under ``out``."""
    return _start(_per_destination(flights, True), out, checkpoint, summary_view, available_now, interval)
