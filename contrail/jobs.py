"""Jobs over a folder of tables stored as ``<folder>/<name>.parquet``.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; those that
publish something also take the root of the store they write to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import records, report, summary
from contrail.plans.store import FlightStore
from contrail.schema import DEFAULT_AS_OF, FLIGHTS_SCHEMA, LINES_SCHEMA, METRICS_SCHEMA
from contrail.sources import notifications


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def flights_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flights history conformed to its declared column types."""
    return table(spark, tables_dir, "flights").select(*[f"`{n}`" for n in FLIGHTS_SCHEMA.fieldNames()])


def lines_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed objects as lines (uri, line_no, text)."""
    return table(spark, tables_dir, "flight_lines").select(*LINES_SCHEMA.fieldNames())


def metrics_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "flight_metrics").select(*METRICS_SCHEMA.fieldNames())


def destination_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summary.destination_counts(flights_table(spark, tables_dir))


def summary_excluding_blank(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return summary.summarize(flights_table(spark, tables_dir), as_of, exclude_blank=True)


def summary_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.summary_response(metrics_table(spark, tables_dir))


def landing_csv_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.read_records(lines_table(spark, tables_dir))


def flight_typing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.type_records(records.read_records(lines_table(spark, tables_dir)))


def row_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.record_violations(lines_table(spark, tables_dir))


def file_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return records.file_verdicts(lines_table(spark, tables_dir))


def notification_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notifications.parse_notifications(table(spark, tables_dir, "object_events"))


def notification_records_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return notifications.notification_records(table(spark, tables_dir, "object_events"))


def refresh_snapshot(
    spark: SparkSession,
    flights: DataFrame,
    metrics: DataFrame,
    store_root: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Summarise ``flights``, replace snapshot id 1 of ``metrics`` with it and publish
    the resulting flight_metrics table as the next batch of the store at ``store_root``.

    Returns the published flight_metrics table, read back from the store.
    """
    store = FlightStore(spark, store_root)
    batch = store.next_batch()
    store.commit(batch, summary.replace_snapshot(metrics, summary.summarize(flights, as_of)))
    return store.metrics()


def _store(spark: SparkSession, store_root: str | None) -> FlightStore:
    from contrail.session import fresh_path

    return FlightStore(spark, store_root or fresh_path(spark, "store"))


def adopt_tables(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> FlightStore:
    """A store whose first batch is the existing flights history and flight_metrics table."""
    store = _store(spark, store_root)
    if store.committed_batch() is None:
        store.seed(flights_table(spark, tables_dir), metrics_table(spark, tables_dir))
    return store


def summary_refresh(
    spark: SparkSession, tables_dir: str, store_root: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The summary of the whole history, published as snapshot id 1 of flight_metrics."""
    store = _store(spark, store_root)
    published = refresh_snapshot(spark, flights_table(spark, tables_dir), metrics_table(spark, tables_dir), store.root, as_of)
    return published.where("id = 1")


def metrics_upsert(
    spark: SparkSession, tables_dir: str, store_root: str | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """flight_metrics after replacing snapshot id 1 with a fresh summary of flights."""
    store = _store(spark, store_root)
    return refresh_snapshot(spark, flights_table(spark, tables_dir), metrics_table(spark, tables_dir), store.root, as_of)


def flight_append(spark: SparkSession, tables_dir: str, store: FlightStore | None = None) -> DataFrame:
    """flights after appending every accepted landed object (the objects of flight_lines).

    ``store`` holds the existing history (default: the given tables, adopted)."""
    from contrail.plans.ingest import load_landed

    store = store or adopt_tables(spark, tables_dir)
    load_landed(spark, store, lines_table(spark, tables_dir))
    return store.flights()


def notified_file_ingest(
    spark: SparkSession, tables_dir: str, store: FlightStore | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Outcome of every notification of object_events, handled in arrival order."""
    from contrail.plans.ingest import ingest_notifications

    store = store or adopt_tables(spark, tables_dir)
    result = ingest_notifications(
        spark, store, table(spark, tables_dir, "object_events"), lines_table(spark, tables_dir), as_of
    )
    return result.report


def snapshot_history(
    spark: SparkSession, tables_dir: str, store: FlightStore | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The summary after each successful notified load, in notification order."""
    from contrail.plans.ingest import ingest_notifications

    store = store or adopt_tables(spark, tables_dir)
    result = ingest_notifications(
        spark, store, table(spark, tables_dir, "object_events"), lines_table(spark, tables_dir), as_of
    )
    return store.read_batch("snapshot_history", result.batch).select(
        "msg_id", "seq", "row_count", "last_transponder_seen_at",
        "count_of_unique_transponders", "most_popular_destination",
    )


def single_event_ingest(
    spark: SparkSession, tables_dir: str, store: FlightStore | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The entry point's answer for every notification, each applied alone to the
    given tables: msg_id, status, rows_loaded, row_count.

    The rows and the snapshot of each message are written apart from the others'
    (see :mod:`contrail.plans.single_events`).
    """
    from contrail.plans.single_events import apply_each_alone

    store = store or adopt_tables(spark, tables_dir)
    return apply_each_alone(
        store, table(spark, tables_dir, "object_events"), lines_table(spark, tables_dir), as_of
    ).answers


def load_failure_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each notification that failed to load did, down to the first bad line."""
    from contrail.plans.failures import failure_causes

    return failure_causes(table(spark, tables_dir, "object_events"), lines_table(spark, tables_dir))


def aircraft_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken chains of flights of each aircraft, airport to airport."""
    from contrail.operators.itineraries import itineraries

    return itineraries(flights_table(spark, tables_dir))


def airborne_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest number of flights in the air at once on each day, and when."""
    from contrail.operators import traffic

    return traffic.airborne_peaks(flights_table(spark, tables_dir))


def unknown_airports_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs with an unknown airport, filled from the same aircraft's previous and next legs."""
    from contrail.operators.airports import fill_unknown_airports

    return fill_unknown_airports(flights_table(spark, tables_dir))


def daily_summary_upkeep(
    spark: SparkSession,
    tables_dir: str,
    store: FlightStore | None = None,
    first_as_of: dt.datetime = DEFAULT_AS_OF,
    as_of: dt.datetime = dt.datetime(2024, 2, 2),
) -> DataFrame:
    """A summary of each day, then of those days again that gained rows by loading the
    landed objects; the stamps tell which ones."""
    from contrail.plans.daily import daily_summaries, refresh_days
    from contrail.plans.ingest import load_landed

    store = store or adopt_tables(spark, tables_dir)
    refresh_days(store, first_as_of)
    load_landed(spark, store, lines_table(spark, tables_dir), as_of)
    refresh_days(store, as_of)
    return daily_summaries(store)


def flights_deduplicate(
    spark: SparkSession, tables_dir: str, store: FlightStore | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Every distinct flights row and how often it occurred; a new store holds one of each."""
    from contrail.plans.cleaning import deduplicate
    from contrail.session import fresh_path

    store = store or adopt_tables(spark, tables_dir)
    return deduplicate(store, fresh_path(spark, "store"), as_of).copies


def summary_state_refresh(
    spark: SparkSession, tables_dir: str, store: FlightStore | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """After all notified loads: the snapshot kept from the summary state (source
    'state') and one recomputed from every row (source 'recompute')."""
    from contrail.operators.state import summary_from_state
    from contrail.plans.ingest import ingest_notifications

    store = store or adopt_tables(spark, tables_dir)
    ingest_notifications(spark, store, table(spark, tables_dir, "object_events"), lines_table(spark, tables_dir), as_of)
    totals, destinations, _ = store.summary_state()
    kept = summary_from_state(totals, destinations, as_of).withColumn("id", F.lit("state"))
    recomputed = summary.summarize(store.flights(), as_of).withColumn("id", F.lit("recompute"))
    return kept.unionByName(recomputed).withColumnRenamed("id", "source")


def missed_object_catchup(
    spark: SparkSession, tables_dir: str, store: FlightStore | None = None, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Handle all notifications, then load the sound objects that none of them loaded:
    uri, cause (rejected, named or unnotified) and rows_loaded of every missed object."""
    from contrail.plans.ingest import ingest_notifications, load_missed

    store = store or adopt_tables(spark, tables_dir)
    events, lines = table(spark, tables_dir, "object_events"), lines_table(spark, tables_dir)
    ingest_notifications(spark, store, events, lines, as_of)
    return load_missed(spark, store, events, lines, as_of).report


def metrics_db_export(
    spark: SparkSession,
    tables_dir: str,
    url: str,
    properties: dict | None = None,
    store_root: str | None = None,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Refresh flight_metrics, publish flights and flight_metrics to the database at
    ``url`` and return snapshot id 1 as read back from it."""
    from contrail.sources import jdbc

    metrics = metrics_upsert(spark, tables_dir, store_root, as_of)
    conn = jdbc.Connection(url, properties or {})
    jdbc.publish(flights_table(spark, tables_dir), metrics, conn)
    return jdbc.read_snapshot(spark, conn)
