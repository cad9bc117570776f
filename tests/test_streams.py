"""Streams: restarts from the checkpoint, rewritten files, and equality with batch results."""

from __future__ import annotations

import os
import time

from contrail.operators import summary
from contrail.plans.store import FlightStore
from contrail.schema import FLIGHTS_SCHEMA
from contrail.streaming import ingest as stream_ingest
from contrail.streaming import summary as stream_summary

from .landed import BAD, BATCH_1, BATCH_2, EMPTY
from .test_ingest import _local, _write_files


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_landing_stream_restarts_and_ignores_rewrites(spark, scratch):
    root, checkpoint = f"{scratch}/landing", f"{scratch}/checkpoint"
    store = FlightStore(spark, f"{scratch}/store")
    _write_files(root, {"b/a.csv": BATCH_1, "b/sub/_b.csv": BATCH_2, "b/c.CSV": BATCH_1, "b/d.txt": BATCH_1})
    _run(stream_ingest.start_landing_ingest(spark, store, root, checkpoint, available_now=True))
    first = {r.uri: r.rows_loaded for r in stream_ingest.landing_report(store).collect()}
    assert first == {"s3://b/a.csv": 5, "s3://b/sub/_b.csv": 2}
    time.sleep(0.05)
    _write_files(root, {"b/a.csv": BATCH_2, "b/e.csv": BAD, "b/f.csv": EMPTY})
    os.utime(os.path.join(_local(root), "b/a.csv"))
    _run(stream_ingest.start_landing_ingest(spark, store, root, checkpoint, available_now=True))
    report = sorted((r.uri, r.accepted, r.rows_loaded) for r in stream_ingest.landing_report(store).collect())
    assert report == [
        ("s3://b/a.csv", True, 5), ("s3://b/e.csv", False, 0), ("s3://b/f.csv", True, 0), ("s3://b/sub/_b.csv", True, 2)
    ]
    assert store.flights().count() == 7
    snapshot = store.metrics().where("id = 1").drop("updated_at").first()
    assert snapshot == summary.summarize(store.flights()).drop("updated_at").first()


def test_destination_counts_stream_equals_batch(spark, scratch, data_dir):
    source = spark.read.parquet(f"{data_dir}/odd/flights.parquet").select(*FLIGHTS_SCHEMA.fieldNames())
    folder, out, checkpoint = f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint"
    parts = source.randomSplit([1.0, 1.0, 1.0], seed=7)
    for i, part in enumerate(parts):
        part.write.mode("append").parquet(folder)
        stream = spark.readStream.schema(FLIGHTS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(folder)
        _run(stream_summary.start_destination_counts(stream, out, checkpoint, available_now=True))
    got = sorted(stream_summary.latest(spark, out).collect(), key=lambda r: (r.destination is None, r.destination or ""))
    want = sorted(summary.destination_counts(source).collect(), key=lambda r: (r.destination is None, r.destination or ""))
    assert got == want
