"""SQL views over a live store, single-message loads and the catch-up of missed objects."""

from __future__ import annotations

import datetime as dt

from contrail.operators.summary import summarize
from contrail.plans import ingest
from contrail.plans.bootstrap import bootstrap
from contrail.plans.cleaning import deduplicate
from contrail.plans.single_events import apply_each_alone
from contrail.plans.store import FlightStore

from .landed import BAD, BATCH_1, BATCH_2, EMPTY, lines_of

OBJECTS = {
    "s3://b/1.csv": BATCH_1, "s3://b/2.TXT": BATCH_2, "s3://b/bad.csv": BAD, "s3://b/a b.csv": BATCH_2,
    "s3://b/none.csv": EMPTY, "s3://b/new.csv": BATCH_2,
}


def _events(spark, keys):
    """Made-up notifications, one per key; None stands for a body that is not JSON."""
    body = '{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"%s"}}}]}'
    rows = [(i, dt.datetime(2024, 1, 1), body % key if key else "not json") for i, key in enumerate(keys, start=1)]
    return spark.createDataFrame(rows, "msg_id long, received_at timestamp_ntz, body string")


def test_catalog_follows_every_commit(spark, scratch):
    database = "live_views"
    store = FlightStore(spark, scratch)
    bootstrap(spark, scratch, database)
    for loads, content in enumerate([BATCH_1, BATCH_2], start=1):
        ingest.load_landed(spark, store, lines_of(spark, {f"s3://b/{loads}.csv": content}), as_of=None)
        assert sorted(map(str, spark.table(f"{database}.flights").collect())) == sorted(map(str, store.flights().collect()))
        assert spark.table(f"{database}.flight_metrics").collect() == store.metrics().collect()
    assert spark.sql(f"SELECT count(*) n FROM {database}.flight_metrics WHERE id = 1").first().n == 1
    store.write_flights(store.begin(), store.flights())  # written, never committed
    assert spark.table(f"{database}.flights").count() == 7


def test_each_message_alone_equals_the_handler(spark, scratch):
    objects = lines_of(spark, OBJECTS)
    store = FlightStore(spark, f"{scratch}/base")
    ingest.load_landed(spark, store, objects.where("uri = 's3://b/1.csv'"))
    keys = ["2.TXT", "bad.csv", "missing.csv", None, "none.csv", "1.csv"]
    events = _events(spark, keys)
    loads = apply_each_alone(store, events, objects)
    answers = {r.msg_id: r for r in loads.answers.collect()}
    snapshots = {r.msg_id: r[1:] for r in loads.snapshots.collect()}
    appended = {r.msg_id: r["count"] for r in loads.flights.groupBy("msg_id").count().collect()}
    assert store.flights().count() == 5 and [answers[i].status for i in range(1, 7)] == [200, 500, 500, 400, 200, 200]
    for msg_id in answers:
        alone = store.fork(f"{scratch}/{msg_id}")
        expected = ingest.ingest_single_event(spark, alone, events.where(f"msg_id = {msg_id}"), objects).first()
        assert answers[msg_id] == expected
        assert appended.get(msg_id, 0) == expected.rows_loaded
        if expected.status == 200:
            assert snapshots[msg_id] == alone.metrics().where("id = 1").first()


def test_catch_up_loads_what_messages_missed(spark, scratch):
    objects = lines_of(spark, OBJECTS)
    store = FlightStore(spark, scratch)
    events = _events(spark, ["1.csv", "a+b.csv", "bad.csv"])
    ingest.ingest_notifications(spark, store, events, objects)
    report = {r.uri[7:]: (r.cause, r.rows_loaded) for r in ingest.load_missed(spark, store, events, objects).report.collect()}
    assert report == {
        "a b.csv": ("named", 2), "bad.csv": ("rejected", 0), "none.csv": ("unnotified", 0), "new.csv": ("unnotified", 2),
    }
    assert store.flights().count() == 9
    again = ingest.load_missed(spark, store, events, objects).report.collect()
    assert [(r.cause, r.rows_loaded) for r in again] == [("rejected", 0)] and store.flights().count() == 9


def test_cleaned_store_holds_one_of_each_row(spark, scratch):
    store = FlightStore(spark, f"{scratch}/old")
    for _ in range(2):
        ingest.load_landed(spark, store, lines_of(spark, {"s3://b/1.csv": BATCH_1}))
    cleaned = deduplicate(store, f"{scratch}/new")
    assert {r.copies for r in cleaned.copies.collect()} == {2}
    assert cleaned.store.flights().count() == 5 and store.flights().count() == 10
    assert cleaned.store.metrics().collect() == summarize(cleaned.store.flights()).collect()
    ingest.load_landed(spark, cleaned.store, lines_of(spark, {"s3://b/2.csv": BATCH_2}))
    assert cleaned.store.flights().count() == 7
