"""Ingest as a stream: landed files, or object notifications, as they arrive.

Each micro-batch becomes one store batch through ``foreachBatch``, using the
same batch jobs as :mod:`contrail.plans.ingest`. Exactly-once holds end to end:

* the stream's checkpoint records which input each micro-batch covered;
* the store's commit row records the stream and micro-batch id, so a
  micro-batch replayed after a crash between the store commit and the
  checkpoint commit is recognised and skipped;
* a crash before the store commit leaves nothing visible, and the replay
  writes a new attempt of the batch beside the abandoned one;
* objects already loaded by an earlier committed batch are dropped by an
  anti-join on uri, so a file rewritten at a loaded path is not loaded again.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.plans.ingest import ingest_notifications, load_landed, load_lines_quarantined
from contrail.plans.store import FlightStore
from contrail.schema import DEFAULT_AS_OF
from contrail.sources.landing import stream_landing


def stream_id(kind: str, checkpoint: str) -> str:
    """Stable name of a stream, recorded with the store batches it commits."""
    return f"{kind}:{hashlib.sha1(checkpoint.encode()).hexdigest()[:16]}"


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "30 seconds")


def start_landing_ingest(
    spark: SparkSession,
    store: FlightStore,
    landing_root: str,
    checkpoint: str,
    as_of: dt.datetime | str | None = DEFAULT_AS_OF,
    available_now: bool = False,
    interval: str | None = None,
    quarantine: bool = False,
) -> StreamingQuery:
    """Load each new '.csv' file under ``landing_root`` once: whole (all-or-nothing),
    or with ``quarantine`` line by line, bad lines going to the quarantine table.

    Snapshots are stamped ``as_of``; with None, each with the time of its refresh."""
    name = stream_id("landing-lines" if quarantine else "landing", checkpoint)
    load = load_lines_quarantined if quarantine else load_landed

    def handle(files: DataFrame, micro_batch: int) -> None:
        if store.committed_source_batch(name, micro_batch):
            return
        loaded = store.verdicts().select("uri")
        fresh = files.join(loaded, "uri", "left_anti")
        load(spark, store, fresh, as_of, source=(name, micro_batch))

    writer = stream_landing(spark, landing_root).writeStream.foreachBatch(handle)
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now, interval).start()


def quarantine_report(store: FlightStore) -> DataFrame:
    """uri, line_no, loaded, reasons of every data line the line-by-line stream judged."""
    return store.committed_rows("staging").where("is_data").select(
        "uri", "line_no", (F.size("reasons") == 0).alias("loaded"), "reasons"
    )


def landing_report(store: FlightStore) -> DataFrame:
    """uri, accepted, rows_loaded of every file the stream has judged."""
    return store.verdicts().select(
        "uri",
        "accepted",
        F.when(F.col("accepted"), F.col("data_rows")).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
    )


def start_notification_ingest(
    spark: SparkSession,
    store: FlightStore,
    events: DataFrame,
    objects: DataFrame,
    checkpoint: str,
    as_of: dt.datetime | str | None = DEFAULT_AS_OF,
    available_now: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Handle each notification of the ``events`` stream once, as the entry point does.

    ``objects`` holds the lines of landed objects, ``(uri, line_no, text)``.
    """
    name = stream_id("notifications", checkpoint)

    def handle(batch: DataFrame, micro_batch: int) -> None:
        if batch.isEmpty() or store.committed_source_batch(name, micro_batch):
            return
        ingest_notifications(
            spark, store, batch, objects, as_of, source=(name, micro_batch)
        )

    writer = events.writeStream.foreachBatch(handle)
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now, interval).start()


def notification_report(store: FlightStore) -> DataFrame:
    """msg_id, uri, outcome, rows_loaded of every notification handled so far."""
    return store.committed_rows("outcomes").select("msg_id", "uri", "outcome", "rows_loaded")
