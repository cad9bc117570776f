"""Declared limits at the tables' edge. Rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail.operators.summary import summarize
from contrail.plans.limits import LimitError, append_each, insert_snapshots
from contrail.plans.store import FlightStore
from contrail.schema import FLIGHTS_SCHEMA

NOON = dt.datetime(2024, 1, 31, 12)
SOUND = ("AB1", "", "abc", "", "", "EDDF", "", NOON, NOON, NOON.date(), *[None] * 6)


def flights(spark, *rows):
    return spark.createDataFrame(list(rows), ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FLIGHTS_SCHEMA))


def changed(**values) -> tuple:
    return tuple(values.get(f.name, v) for f, v in zip(FLIGHTS_SCHEMA, SOUND, strict=True))


def test_rows_over_a_limit_are_refused_whole(spark, scratch):
    store = FlightStore(spark, scratch)
    store.seed(flights(spark, SOUND), summarize(flights(spark, SOUND)))
    bad = [changed(day=None), changed(destination="LONGER"), changed(lastseen=dt.datetime(2040, 1, 1)), changed(firstseen=None)]
    batch = store.begin()
    with pytest.raises(LimitError) as refused:
        store.write_flights(batch, flights(spark, SOUND, *bad))
    assert refused.value.reasons == ["day:missing", "destination:too_long", "firstseen:missing", "lastseen:out_of_range"]
    assert store.flights().count() == FlightStore(spark, scratch).flights().count() == 1
    # The next write of the same batch goes through.
    store.write_flights(store.begin(), flights(spark, SOUND, SOUND))


def test_snapshot_ids_stay_unique(spark, scratch):
    store = FlightStore(spark, scratch)
    one = summarize(flights(spark, SOUND))
    store.seed(flights(spark, SOUND), one)
    batch = store.begin()
    store.write_flights(batch, flights(spark, SOUND))
    with pytest.raises(LimitError, match="id:duplicate"):
        store.commit(batch, store.metrics().union(one))
    with pytest.raises(LimitError, match="id:missing"):
        store.commit(store.begin(), one.withColumn("id", F.lit(None).cast("int")))
    assert FlightStore(spark, scratch).metrics().count() == 1 and FlightStore(spark, scratch).flights().count() == 1


def test_each_source_is_written_or_refused_alone(spark, scratch):
    store = FlightStore(spark, scratch)
    store.seed(flights(spark, SOUND), summarize(flights(spark, SOUND)))
    names = ["good", "good", "bad", "bad", "worse"]
    rows = flights(spark, SOUND, SOUND, SOUND, changed(origin="LONGER", lastseen=None), changed(day=None))
    rows = spark.createDataFrame([(n, *r) for n, r in zip(names, rows.collect(), strict=True)], "uri string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FLIGHTS_SCHEMA))
    sources = spark.createDataFrame([(n,) for n in ("good", "bad", "worse", "empty")], "uri string")
    got = {r.source: (r.written, r.rows_written, r.reasons) for r in append_each(store, rows, sources).collect()}
    assert got == {
        "good": (True, 2, []), "empty": (True, 0, []),
        "bad": (False, 0, ["lastseen:missing", "origin:too_long"]), "worse": (False, 0, ["day:missing"]),
    }
    assert FlightStore(spark, scratch).flights().count() == 3
    again = store.metrics()
    new = again.withColumn("id", F.lit(7))
    got = {r.source: (r.written, r.reasons) for r in insert_snapshots(store, again.union(new)).collect()}
    assert got == {"1": (False, ["id:duplicate"]), "7": (True, [])}
    assert sorted(r.id for r in FlightStore(spark, scratch).metrics().collect()) == [1, 7]
