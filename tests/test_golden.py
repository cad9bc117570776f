"""Hand-written cases: blanks, case, quoting, offsets, NULL markers and bad lines."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from contrail.operators import records, report, summary
from contrail.schema import FLIGHTS_SCHEMA, METRICS_SCHEMA
from contrail.sources import notifications

from .landed import BAD, BATCH_1, BATCH_2, EMPTY, lines_of


def _flights(spark, objects):
    return records.flight_rows(records.checked_records(lines_of(spark, objects)))


def _summary(df, exclude_blank=False):
    row = summary.summarize(df, exclude_blank=exclude_blank).first()
    return (row.row_count, row.last_transponder_seen_at, row.count_of_unique_transponders, row.most_popular_destination)


def test_fields_keep_blanks_quotes_and_null_markers(spark):
    rows = {r.line_no: r for r in records.read_records(lines_of(spark, {"s3://b/batch_1.csv": BATCH_1})).collect()}
    assert rows[4].callsign == 'B,"2"' and rows[4].destination == ""
    assert rows[4].number == "" and rows[4].registration == ""
    assert rows[6].icao24 is None and rows[6].destination is None
    assert all(r.n_fields == 16 for r in rows.values())


def test_offsets_and_fractions_are_cut_not_applied(spark):
    typed = {r.callsign: r for r in _flights(spark, {"s3://b/batch_1.csv": BATCH_1}).collect()}
    assert typed['B,"2"'].firstseen == dt.datetime(2019, 1, 2, 1, 0, 0)
    assert typed['B,"2"'].lastseen == dt.datetime(2019, 1, 2, 9, 30, 0)
    assert typed['B,"2"'].latitude_1 == 10.0 and typed["AAA2"].latitude_1 is None


def test_load_sequence_summaries(spark):
    b1 = _flights(spark, {"s3://b/batch_1.csv": BATCH_1})
    b2 = _flights(spark, {"s3://b/batch_2.csv": BATCH_2})
    empty = _flights(spark, {"s3://b/empty.csv": EMPTY})
    assert _summary(empty) == (0, None, 0, None)
    assert _summary(b1) == (5, dt.datetime(2019, 1, 2, 9, 30), 3, "")
    assert _summary(b1, exclude_blank=True)[3] == "KBBB"
    assert _summary(b1.union(b2)) == (7, dt.datetime(2019, 1, 3, 2, 0), 4, "KCCC")
    assert _summary(b1.union(b2), exclude_blank=True)[3] == "KCCC"
    assert _summary(b1.union(b2).union(b1)) == (12, dt.datetime(2019, 1, 3, 2, 0), 4, "")
    assert _summary(b1.union(b2).union(b1), exclude_blank=True)[3] == "KCCC"


def test_null_destination_can_win(spark):
    base = {n: None for n in FLIGHTS_SCHEMA.fieldNames()}
    stamp = dt.datetime(2019, 1, 1)
    rows = [dict(base, destination=d, firstseen=stamp, lastseen=stamp, day=stamp.date()) for d in (None, None, "KAAA")]
    df = spark.createDataFrame(rows, FLIGHTS_SCHEMA)
    assert summary.summarize(df).first().most_popular_destination is None


def test_bad_file_reasons_and_verdict(spark):
    lines = lines_of(spark, {"s3://b/bad.csv": BAD})
    got = {r.line_no: r.reasons for r in records.record_violations(lines).collect()}
    assert got == {
        3: ["lastseen:missing"],
        4: ["day:invalid"],
        5: ["destination:too_long"],
        6: ["latitude_1:invalid"],
        7: ["latitude_1:invalid"],
        8: ["lastseen:out_of_range"],
        9: ["field_count"],
        10: ["field_count"],
    }
    verdict = records.file_verdicts(lines).first()
    assert (verdict.data_rows, verdict.bad_rows, verdict.accepted) == (9, 8, False)


def test_eligibility_and_header_only_objects(spark):
    lines = lines_of(
        spark,
        {"s3://b/a.csv": EMPTY, "s3://b/c.CSV": BATCH_2, "s3://b/d.txt": BATCH_2, "s3://b/sub/_e.csv": BATCH_2},
    )
    got = {r.uri: (r.data_rows, r.accepted) for r in records.file_verdicts(lines).collect()}
    assert got == {"s3://b/a.csv": (0, True), "s3://b/sub/_e.csv": (2, True)}


def test_time_shapes_and_session_zone(spark):
    df = spark.createDataFrame(
        [("2019-03-10 02:30:00+00:00",), ("2019-01-01T00:43:16Z",), ("2019-01-01",), ("2019",), ("2019-01-01 24:00:00",)],
        "t string",
    )
    from contrail.functions.typing import wallclock_timestamp

    got = [r.v for r in df.select(wallclock_timestamp(F.col("t")).alias("v")).collect()]
    assert got == [dt.datetime(2019, 3, 10, 2, 30), None, None, None, None]


def test_numbers(spark):
    from contrail.functions.typing import finite_double

    values = ["12", "-0.5", "1.25e3", "+7", ".5", "1e999", "inf", "NaN", "abc", "1d", " 1", ""]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.v for r in df.select(finite_double(F.col("t")).alias("v")).collect()]
    assert got == [12.0, -0.5, 1250.0, 7.0, 0.5, None, None, None, None, None, None, None]


def test_summary_json(spark):
    metrics = spark.createDataFrame(
        [
            (1, 0, None, 0, None, dt.datetime(2024, 2, 1)),
            (2, 5, dt.datetime(2024, 1, 1, 0, 0, 0, 500000), 1, "X", dt.datetime(2024, 2, 1)),
        ],
        METRICS_SCHEMA,
    )
    row = report.summary_response(metrics).first()
    assert row.status == 200
    assert row.body == (
        '{"row_count":0,"last_transponder_seen_at":"None","count_of_unique_transponders":0,'
        '"most_popular_destination":null,"last_updated":"2024-02-01 00:00:00"}'
    )
    other = report.summary_response(metrics.where("id = 2").withColumn("id", F.lit(1))).first()
    assert json.loads(other.body)["last_transponder_seen_at"] == "2024-01-01 00:00:00.500000"
    missing = report.summary_response(metrics.where("id = 2")).first()
    assert missing.status == 404 and json.loads(missing.body)["error"].startswith("No summary data available")
    broken = report.summary_response(metrics.withColumn("row_count", F.lit(None).cast("bigint"))).first()
    assert broken.status == 500 and list(json.loads(broken.body)) == ["error"]


def test_json_keeps_non_ascii(spark):
    metrics = spark.createDataFrame([(1, 1, None, 1, "XCQÉ", None)], METRICS_SCHEMA)
    assert '"XCQÉ"' in report.summary_response(metrics).first().body


def test_notifications(spark):
    # Made-up notification bodies for the test.
    one = '{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"a+b.csv"}}}]}'
    two = '{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"a+b.csv"}}},{"s3":{"bucket":{"name":"c"},"object":{"key":"x%3Dy.csv"}}}]}'
    events = spark.createDataFrame(
        [(1, one), (2, two), (3, '{"Records":[]}'), (4, "{}"), (5, "x"), (6, '[{"Records":1}]'), (7, '{"Records":[{"s3":'),
         (8, '{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":12}}}]}')],
        "msg_id long, body string",
    )
    parsed = {r.msg_id: (r.uri, r.valid) for r in notifications.parse_notifications(events).collect()}
    assert parsed[1] == ("s3://b/a+b.csv", True) and parsed[2] == ("s3://b/a+b.csv", True)
    assert all(parsed[i] == (None, False) for i in (3, 4, 5, 6, 7, 8))
    records_all = {(r.msg_id, r.record_index): r.uri for r in notifications.notification_records(events).collect()}
    assert records_all == {(1, 0): "s3://b/a b.csv", (2, 0): "s3://b/a b.csv", (2, 1): "s3://c/x=y.csv"}


def test_results_do_not_depend_on_the_session_zone(spark):
    lines = lines_of(spark, {"s3://b/batch_1.csv": BATCH_1, "s3://b/batch_2.csv": BATCH_2})
    original = spark.conf.get("spark.sql.session.timeZone")
    seen = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata", "Pacific/Chatham"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            typed = sorted(records.type_records(records.read_records(lines)).collect())
            snap = summary.summarize(records.flight_rows(records.checked_records(lines))).collect()
            body = report.summary_response(summary.summarize(records.flight_rows(records.checked_records(lines)))).first().body
            seen.append((typed, snap, body))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert all(s == seen[0] for s in seen)
