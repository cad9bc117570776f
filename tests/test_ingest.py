"""Store publishing, whole-object loads, quarantine and the per-load replay."""

from __future__ import annotations

import datetime as dt
import gzip
import os

from pyspark.sql import functions as F

from contrail.operators import records, summary
from contrail.operators.replay import summaries_after_loads
from contrail.plans import ingest
from contrail.plans.bootstrap import bootstrap
from contrail.plans.store import FlightStore
from contrail.schema import FIELD_NAMES, METRICS_SCHEMA
from contrail.sources.extracts import read_staged, stage_extracts
from contrail.sources.landing import read_landing

from .landed import BAD, BATCH_1, BATCH_2, EMPTY, file_lines, lines_of


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _write_files(root: str, files: dict[str, str], compress: bool = False) -> None:
    for rel, content in files.items():
        path = os.path.join(_local(root), rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        opener = gzip.open if compress else open
        with opener(path, "wb") as fh:
            fh.write(content.encode("utf-8"))


def _snapshot(store):
    row = store.metrics().where("id = 1").first()
    return None if row is None else (row.row_count, row.count_of_unique_transponders, row.most_popular_destination)


def test_whole_object_load_rejects_bad_file(spark, scratch):
    store = FlightStore(spark, scratch)
    lines = lines_of(spark, {"s3://b/batch_1.csv": BATCH_1, "s3://b/bad.csv": BAD, "s3://b/x.txt": BATCH_2})
    report = {r.uri: (r.accepted, r.rows_loaded) for r in ingest.load_landed(spark, store, lines).report.collect()}
    assert report == {"s3://b/batch_1.csv": (True, 5), "s3://b/bad.csv": (False, 0)}
    assert store.flights().count() == 5
    assert _snapshot(store) == (5, 3, "")


def test_quarantine_loads_good_lines(spark, scratch):
    store = FlightStore(spark, scratch)
    result = ingest.load_lines_quarantined(spark, store, lines_of(spark, {"s3://b/bad.csv": BAD}))
    loaded = [r.line_no for r in result.report.where("loaded").collect()]
    assert loaded == [2]
    assert store.flights().count() == 1
    assert store.quarantine().count() == 8


def test_loading_twice_doubles_only_row_count(spark, scratch):
    store = FlightStore(spark, scratch)
    lines = lines_of(spark, {"s3://b/batch_1.csv": BATCH_1})
    ingest.load_landed(spark, store, lines)
    first = _snapshot(store)
    ingest.load_landed(spark, store, lines)
    assert _snapshot(store) == (first[0] * 2, first[1], first[2])


def test_uncommitted_attempt_is_invisible_and_a_retry_supersedes_it(spark, scratch):
    store = FlightStore(spark, scratch)
    ingest.load_landed(spark, store, lines_of(spark, {"s3://b/batch_1.csv": BATCH_1}))
    partial = records.flight_rows(records.checked_records(lines_of(spark, {"s3://b/batch_2.csv": BATCH_2})))
    store.write_flights(1, partial)  # a crash after the rows, before the commit
    assert store.flights().count() == 5
    ingest.load_landed(spark, store, lines_of(spark, {"s3://b/batch_2.csv": BATCH_2}), batch=1)
    assert store.flights().count() == 7 and store.committed_batch() == 1


def test_replay_matches_summary_after_every_load(spark, scratch):
    history = records.flight_rows(records.checked_records(lines_of(spark, {"s3://b/h.csv": BATCH_2})))
    objects = {"s3://b/1.csv": BATCH_1, "s3://b/2.csv": BATCH_2, "s3://b/3.csv": EMPTY}
    rows = records.checked_records(lines_of(spark, objects)).select("uri", *FIELD_NAMES)
    order = ["s3://b/1.csv", "s3://b/3.csv", "s3://b/2.csv", "s3://b/1.csv", "s3://b/1.csv"]
    loads = spark.createDataFrame([(i + 1, 100 + i, u) for i, u in enumerate(order)], "seq int, msg_id long, uri string")
    for exclude in (False, True):
        got = {r.seq: r for r in summaries_after_loads(history, loads, rows, exclude_blank=exclude).collect()}
        table = history
        for seq, uri in enumerate(order, start=1):
            table = table.unionByName(rows.where(F.col("uri") == uri).select(*FIELD_NAMES))
            want = summary.summarize(table, exclude_blank=exclude).first()
            have = got[seq]
            assert (have.row_count, have.last_transponder_seen_at, have.count_of_unique_transponders,
                    have.most_popular_destination) == (
                want.row_count, want.last_transponder_seen_at, want.count_of_unique_transponders,
                want.most_popular_destination), (exclude, seq)


def test_landing_reader_reads_underscore_names_and_only_csv(spark, scratch):
    _write_files(scratch, {
        "b/a.csv": BATCH_2, "b/sub/_e.csv": BATCH_2.replace("\n", "\r\n"), "b/c.CSV": BATCH_2,
        "b/d.txt": BATCH_2, "b/k=v/f.csv": EMPTY,
    })
    lines = read_landing(spark, scratch)
    got = sorted((r.uri, r.line_no, r.text) for r in lines.collect())
    uris = sorted({u for u, _, _ in got})
    assert uris == ["s3://b/a.csv", "s3://b/k=v/f.csv", "s3://b/sub/_e.csv"]
    crlf = [t for u, n, t in got if u == "s3://b/sub/_e.csv"]
    assert all(t.endswith("\r") for t in crlf) and len(crlf) == 3
    verdicts = {r.uri: r.data_rows for r in records.file_verdicts(lines).collect()}
    assert verdicts == {"s3://b/a.csv": 2, "s3://b/k=v/f.csv": 0, "s3://b/sub/_e.csv": 2}


def test_gzip_staging_keeps_every_line(spark, scratch):
    extracts, staged = f"{scratch}/extracts", f"{scratch}/staged"
    _write_files(extracts, {"b/m/_one.csv.gz": BATCH_1, "b/two.csv.gz": BAD, "b/skip.txt.gz": BATCH_2}, compress=True)
    stage_extracts(spark, extracts, staged)
    got = sorted((r.uri, r.line_no, r.text) for r in read_staged(spark, staged).collect())
    want = sorted(
        [("s3://b/m/_one.csv", i, t) for i, t in enumerate(file_lines(BATCH_1), 1)]
        + [("s3://b/two.csv", i, t) for i, t in enumerate(file_lines(BAD), 1)]
    )
    assert got == want


def test_bootstrap_creates_once_and_keeps_existing(spark, scratch):
    first = bootstrap(spark, scratch, database="t_boot").collect()
    again = bootstrap(spark, scratch, database="t_boot").collect()
    assert first == again
    assert [(r.table_name, r.position, r.column_name, r.data_type, r.required, r.rows) for r in first][:1] == [
        ("flights", 1, "callsign", "string", False, 0)
    ]
    assert {r.column_name for r in first if r.required} == {"firstseen", "lastseen", "day", "id"}
    store = FlightStore(spark, scratch)
    ingest.load_landed(spark, store, lines_of(spark, {"s3://b/batch_1.csv": BATCH_1}))
    listing = bootstrap(spark, scratch, database="t_boot2").collect()
    assert {(r.table_name, r.rows) for r in listing} == {("flights", 5), ("flight_metrics", 1)}


def test_incremental_state_equals_full_summary(spark, scratch):
    store = FlightStore(spark, scratch)
    sequence = [{"s3://b/e.csv": EMPTY}, {"s3://b/1.csv": BATCH_1}, {"s3://b/2.csv": BATCH_2, "s3://b/bad.csv": BAD},
                {"s3://b/1.csv": BATCH_1}]
    for objects in sequence:
        ingest.load_landed(spark, store, lines_of(spark, objects))
        got = store.metrics().where("id = 1").drop("updated_at").first()
        want = summary.summarize(store.flights()).drop("updated_at").first()
        assert got == want


def test_named_objects_lookup_paths_agree(spark):
    lines = lines_of(spark, {"s3://b/1.csv": BATCH_1, "s3://b/2.csv": BATCH_2, "s3://b/3.csv": BAD})
    wanted = spark.createDataFrame([("s3://b/1.csv",), ("s3://b/3.csv",), ("s3://b/none.csv",)], "uri string")
    expected = sorted(lines.where(F.col("uri").isin("s3://b/1.csv", "s3://b/3.csv")).collect())
    for literal_limit, broadcast_limit in ((10, 10), (0, 10), (0, 0)):
        got = ingest.named_objects(lines, wanted, literal_limit, broadcast_limit)
        assert sorted(got.collect()) == expected


def test_large_files_split_into_ranges_keep_exact_lines(spark, scratch):
    # Made-up long file: a header, numbered lines of varying length, an empty line and CRLF ends.
    body = [BATCH_1.split("\n")[0]] + [f"L{i}," + "x" * (i % 37) + ("\r" if i % 5 == 0 else "") for i in range(1, 400)]
    body.insert(200, "")
    content = "\n".join(body) + "\n"
    _write_files(scratch, {"b/big.csv": content, "b/_small.csv": BATCH_2})
    for split in (0, 97, 1000, 4096):
        got = sorted((r.uri, r.line_no, r.text) for r in read_landing(spark, scratch, split_bytes=split).collect())
        want = sorted([("s3://b/big.csv", i, t) for i, t in enumerate(file_lines(content), 1)]
                      + [("s3://b/_small.csv", i, t) for i, t in enumerate(file_lines(BATCH_2), 1)])
        assert got == want, split


def test_replay_from_state_equals_replay_from_rows(spark):
    from contrail.operators.state import initial_state

    history = records.flight_rows(records.checked_records(lines_of(spark, {"s3://b/h.csv": BATCH_1})))
    rows = records.checked_records(lines_of(spark, {"s3://b/2.csv": BATCH_2, "s3://b/1.csv": BATCH_1})).select(
        "uri", *FIELD_NAMES)
    loads = spark.createDataFrame([(1, 1, "s3://b/2.csv"), (2, 2, "s3://b/1.csv")], "seq int, msg_id long, uri string")
    state = initial_state(history)
    for exclude in (False, True):
        from_rows = sorted(summaries_after_loads(history, loads, rows, exclude).collect())
        from_state = sorted(summaries_after_loads(
            None, loads, rows, exclude, (state.totals, state.destinations, state.new_transponders)).collect())
        assert from_rows == from_state


def test_single_event_handler(spark, scratch):
    store = FlightStore(spark, scratch)
    objects = lines_of(spark, {"s3://b/1.csv": BATCH_1, "s3://b/2.TXT": BATCH_2, "s3://b/bad.csv": BAD})
    ingest.load_landed(spark, store, objects.where("uri = 's3://b/1.csv'"))

    def event(msg_id, key):
        # Made-up notification for the test.
        body = '{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"%s"}}}]}' % key if key else "not json"
        return spark.createDataFrame([(msg_id, dt.datetime(2024, 1, 1), body)], "msg_id long, received_at timestamp_ntz, body string")

    def answer(msg_id, key):
        row = ingest.ingest_single_event(spark, store, event(msg_id, key), objects).first()
        return row.status, row.rows_loaded, row.row_count

    assert answer(1, "2.TXT") == (200, 2, 7)
    assert store.flights().count() == 7
    assert answer(2, "bad.csv") == (500, 0, 7)
    assert answer(3, "missing.csv") == (500, 0, 7)
    assert answer(4, None) == (400, 0, 7)
    assert store.flights().count() == 7 and _snapshot(store)[0] == 7


def test_notifications_without_a_load_keep_the_snapshot(spark, scratch):
    store = FlightStore(spark, scratch)
    stale = spark.createDataFrame([(1, 99, None, 9, "OLD", dt.datetime(2023, 1, 1)),
                                   (2, 0, None, 0, None, None)], METRICS_SCHEMA)
    store.seed(records.flight_rows(records.checked_records(lines_of(spark, {"s3://b/1.csv": BATCH_1}))), stale)
    objects = lines_of(spark, {"s3://b/bad.csv": BAD})
    # Made-up notifications for the test: one rejected object, one not a .csv key, one invalid body.
    events = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), '{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"bad.csv"}}}]}'),
         (2, dt.datetime(2024, 1, 2), '{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"x.txt"}}}]}'),
         (3, dt.datetime(2024, 1, 3), "ping")],
        "msg_id long, received_at timestamp_ntz, body string")
    report = {r.msg_id: r.outcome for r in ingest.ingest_notifications(spark, store, events, objects).report.collect()}
    assert report == {1: "failed", 2: "ignored", 3: "invalid_event"}
    assert sorted(store.metrics().collect()) == sorted(stale.collect())
    assert store.flights().count() == 5


def test_consolidated_store_reads_the_same_and_keeps_loading(spark, scratch):
    from contrail.plans.store import consolidate

    store = FlightStore(spark, f"{scratch}/old")
    for objects in ({"s3://b/1.csv": BATCH_1}, {"s3://b/2.csv": BATCH_2}, {"s3://b/bad.csv": BAD}):
        ingest.load_landed(spark, store, lines_of(spark, objects), source=("s", len(objects)))
    fresh = consolidate(store, f"{scratch}/new")
    reopened = FlightStore(spark, f"{scratch}/new")
    assert sorted(reopened.flights().collect()) == sorted(store.flights().collect())
    assert sorted(reopened.metrics().collect()) == sorted(store.metrics().collect())
    assert reopened.verdicts().count() == store.verdicts().count() == 3
    assert reopened.committed_source_batch("s", 1)
    ingest.load_landed(spark, fresh, lines_of(spark, {"s3://b/3.csv": BATCH_1}))
    got = fresh.metrics().where("id = 1").drop("updated_at").first()
    assert got == summary.summarize(fresh.flights()).drop("updated_at").first()
    assert fresh.flights().count() == 12


def test_notifications_read_only_the_named_landed_files(spark, scratch):
    from contrail.sources.landing import LandingFolder

    root = f"{scratch}/landing"
    _write_files(root, {"b/_1.csv": BATCH_1, "b/sub/2.csv": BATCH_2, "b/3.csv": BAD})
    folder = LandingFolder(spark, root)
    wanted = spark.createDataFrame([("s3://b/_1.csv",), ("s3://b/3.csv",), ("s3://b/none.csv",)], "uri string")
    got = sorted({r.uri for r in folder.lines_of(wanted).collect()})
    assert got == ["s3://b/3.csv", "s3://b/_1.csv"]
    store = FlightStore(spark, f"{scratch}/store")
    # Made-up notifications for the test.
    events = spark.createDataFrame(
        [(i, dt.datetime(2024, 1, i), '{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"%s"}}}]}' % k)
         for i, k in ((1, "_1.csv"), (2, "sub/2.csv"), (3, "3.csv"), (4, "gone.csv"), (5, "_1.csv"))],
        "msg_id long, received_at timestamp_ntz, body string")
    report = {r.msg_id: (r.outcome, r.rows_loaded) for r in ingest.ingest_notifications(spark, store, events, folder).report.collect()}
    assert report == {1: ("loaded", 5), 2: ("loaded", 2), 3: ("failed", 0), 4: ("failed", 0), 5: ("loaded", 5)}
    assert store.flights().count() == 12


def test_fork_reads_its_base_and_writes_only_its_own(spark, scratch):
    base = FlightStore(spark, f"{scratch}/base")
    ingest.load_landed(spark, base, lines_of(spark, {"s3://b/1.csv": BATCH_1}))
    fork = base.fork(f"{scratch}/fork")
    assert fork.flights().count() == 5 and fork.committed_batch() == base.committed_batch()
    ingest.load_landed(spark, fork, lines_of(spark, {"s3://b/2.csv": BATCH_2}))
    assert fork.flights().count() == 7 and base.flights().count() == 5
    got = fork.metrics().where("id = 1").drop("updated_at").first()
    assert got == summary.summarize(fork.flights()).drop("updated_at").first()
    assert FlightStore(spark, f"{scratch}/base").flights().count() == 5
    other = base.fork(f"{scratch}/fork2")
    ingest.load_landed(spark, other, lines_of(spark, {"s3://b/bad.csv": BAD}))
    assert other.flights().count() == 5 and {r.uri for r in other.verdicts().collect()} == {"s3://b/1.csv", "s3://b/bad.csv"}
