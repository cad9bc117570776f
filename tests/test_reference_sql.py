"""The DataFrame operators agree with independent DuckDB formulations."""

from __future__ import annotations

import pytest

from contrail import jobs
from contrail.operators import airports, itineraries, records, summary, traffic
from contrail.plans import cleaning, failures
from contrail.sources import notifications

from .helpers import assert_same

CASES = [
    (jobs.landing_csv_read, records.LANDED_RECORDS_SQL, ["flight_lines"]),
    (jobs.flight_typing, records.TYPED_RECORDS_SQL, ["flight_lines"]),
    (jobs.row_violations, records.RECORD_VIOLATIONS_SQL, ["flight_lines"]),
    (jobs.file_verdicts, records.FILE_VERDICTS_SQL, ["flight_lines"]),
    (jobs.destination_counts, summary.DESTINATION_COUNTS_SQL, ["flights"]),
    (jobs.summary_excluding_blank, summary.FLIGHT_SUMMARY_EXCLUDING_BLANK_SQL, ["flights"]),
    (jobs.notification_parse, notifications.NOTIFICATION_TARGETS_SQL, ["object_events"]),
    (jobs.notification_records_all, notifications.NOTIFICATION_RECORDS_SQL, ["object_events"]),
    (jobs.load_failure_causes, failures.FAILURE_CAUSES_SQL, ["object_events", "flight_lines"]),
    (jobs.aircraft_itineraries, itineraries.ITINERARIES_SQL, ["flights"]),
    (jobs.airborne_peaks, traffic.AIRBORNE_PEAKS_SQL, ["flights"]),
    (jobs.unknown_airports_fill, airports.FILLED_AIRPORTS_SQL, ["flights"]),
    (jobs.flights_deduplicate, cleaning.FLIGHT_COPIES_SQL, ["flights"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, job, sql, tables):
    tables_dir = f"{data_dir}/{scale}"
    assert_same(job(spark, tables_dir), sql, tables_dir, tables)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_summary_matches_reference_sql(spark, data_dir, scale):
    tables_dir = f"{data_dir}/{scale}"
    flights = jobs.flights_table(spark, tables_dir)
    assert_same(summary.summarize(flights), summary.FLIGHT_SUMMARY_SQL, tables_dir, ["flights"])
