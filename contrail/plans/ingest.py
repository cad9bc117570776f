"""Load landed objects into the store and refresh the snapshot.

Each load is one store batch (see :mod:`contrail.plans.store`):

1. every line of the batch is parsed, typed and judged once, and the result is
   written to a staging table under the store (this cuts the lineage, so a
   lost executor re-reads staged rows instead of re-reading the objects);
2. verdicts are one aggregate by object over the staged rows;
3. accepted rows are the staged data rows of accepted objects, selected with a
   semi-join against the verdicts (one row per object: the planner broadcasts
   it when its file size is under the broadcast threshold and falls back to a
   shuffle join, with skew splitting, beyond it);
4. the batch's rows are merged into the store's summary state (no re-scan of
   the history), the summary read off it replaces snapshot id 1, and the
   batch commits last.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.csv_line import DOUBLED
from contrail.functions.typing import wallclock_literal
from contrail.operators.records import flight_rows, is_eligible, judged_lines, verdicts_of
from contrail.operators.replay import summaries_after_loads
from contrail.operators.scan import running
from contrail.operators.state import summary_from_state
from contrail.operators.summary import replace_snapshot
from contrail.plans.store import FlightStore
from contrail.schema import CURRENT_SNAPSHOT_ID, DEFAULT_AS_OF, FIELD_NAMES
from contrail.sources.notifications import notification_records, parse_notifications

OUTCOME_LOADED = "loaded"
OUTCOME_FAILED = "failed"
OUTCOME_IGNORED = "ignored"
OUTCOME_INVALID = "invalid_event"


@dataclass
class BatchResult:
    batch: int
    report: DataFrame


def _stage(spark: SparkSession, store: FlightStore, batch: int, judged: DataFrame) -> DataFrame:
    store.write_batch("staging", batch, judged)
    return store.read_batch("staging", batch)


def _refresh(store: FlightStore, batch: int, as_of: dt.datetime | str | None, replace: bool = True) -> DataFrame:
    """flight_metrics after ``batch``: id 1 replaced by the summary of all rows up to it.

    The summary is read off the store's running state, merged with this
    batch's rows, so a refresh does not re-scan the history. With ``replace``
    false the state still advances but the table is kept as it was.
    """
    totals, destinations = store.advance_summary(batch)
    if not replace:
        return store.metrics()
    return replace_snapshot(store.metrics(), summary_from_state(totals, destinations, as_of))


def load_landed(
    spark: SparkSession,
    store: FlightStore,
    lines: DataFrame,
    as_of: dt.datetime | str | None = DEFAULT_AS_OF,
    batch: int | None = None,
    source: tuple[str, int] | None = None,
    escape: str = DOUBLED,
) -> BatchResult:
    """Load every eligible object of ``lines`` all-or-nothing, then refresh the snapshot.

    ``escape`` is what stands before a quote inside quotes. Files whose fields
    hold line breaks go through :func:`contrail.operators.multiline.whole_records` first.
    Report: uri, accepted, rows_loaded (its data lines if accepted, else 0).
    """
    batch = store.begin(batch)
    staged = _stage(spark, store, batch, judged_lines(lines.where(is_eligible(F.col("uri"))), escape)).where(
        is_eligible(F.col("uri"))
    )
    store.write_verdicts(batch, verdicts_of(staged))
    verdicts = store.read_batch("verdicts", batch)
    accepted = verdicts.where("accepted").select("uri")
    store.write_flights(batch, flight_rows(staged.where("is_data").join(accepted, "uri", "left_semi")))
    store.commit(batch, _refresh(store, batch, as_of), *(source or ()))
    report = verdicts.select(
        "uri",
        "accepted",
        F.when(F.col("accepted"), F.col("data_rows")).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
    )
    return BatchResult(batch, report)


def load_lines_quarantined(
    spark: SparkSession,
    store: FlightStore,
    lines: DataFrame,
    as_of: dt.datetime | str | None = DEFAULT_AS_OF,
    batch: int | None = None,
    source: tuple[str, int] | None = None,
) -> BatchResult:
    """Load eligible objects line by line: good lines to flights, bad lines to quarantine.

    Report: uri, line_no, loaded, reasons (empty when loaded), one row per data line.
    """
    batch = store.begin(batch)
    staged = _stage(spark, store, batch, judged_lines(lines.where(is_eligible(F.col("uri"))))).where("is_data")
    good = F.size("reasons") == 0
    store.write_verdicts(batch, verdicts_of(staged.withColumn("is_data", F.lit(True))))
    store.write_quarantine(batch, staged.where(~good))
    store.write_flights(batch, flight_rows(staged.where(good)))
    store.commit(batch, _refresh(store, batch, as_of), *(source or ()))
    report = store.read_batch("staging", batch).where("is_data").select(
        "uri", "line_no", (F.size("reasons") == 0).alias("loaded"), "reasons"
    )
    return BatchResult(batch, report)


def notification_outcomes(notifications: DataFrame, verdicts: DataFrame, check_suffix: bool = True) -> DataFrame:
    """Outcome of each parsed notification given the verdicts of the objects it names.

    Columns: msg_id, uri, outcome, rows_loaded. A uri without a verdict names an
    object that is not there.
    """
    joined = notifications.join(verdicts, "uri", "left")
    ignored = ~F.col("key").endswith(".csv") if check_suffix else F.lit(False)
    outcome = (
        F.when(~F.col("valid"), F.lit(OUTCOME_INVALID))
        .when(ignored, F.lit(OUTCOME_IGNORED))
        .when(F.col("accepted").isNull() | ~F.col("accepted"), F.lit(OUTCOME_FAILED))
        .otherwise(F.lit(OUTCOME_LOADED))
    )
    return joined.select(
        "msg_id",
        "uri",
        outcome.alias("outcome"),
        F.when(outcome == OUTCOME_LOADED, F.col("data_rows")).otherwise(F.lit(0)).cast("bigint").alias("rows_loaded"),
        *[c for c in ("received_at",) if c in notifications.columns],
    )


def notified_events(events: DataFrame) -> DataFrame:
    """Parsed notifications with their arrival time."""
    return parse_notifications(events, "received_at")


# Up to this many named objects become a literal IN filter, pushed to the scan
# (row groups whose uri range misses every name are skipped).
LITERAL_LOOKUP_LIMIT = 5000
# Up to this many are broadcast to every task for a semi-join; beyond it the
# lookup is a shuffle semi-join.
BROADCAST_LOOKUP_LIMIT = 200_000


def named_objects(
    objects,
    uris: DataFrame,
    literal_limit: int = LITERAL_LOOKUP_LIMIT,
    broadcast_limit: int = BROADCAST_LOOKUP_LIMIT,
) -> DataFrame:
    """Lines of the objects whose uri is in ``uris``, read as narrowly as the set allows.

    ``objects`` is a DataFrame of lines (a table of landed objects) or a
    :class:`contrail.sources.landing.LandingFolder`, which reads only the
    named files. The set of names is counted first; its size picks the
    strategy, so nothing unbounded is collected or broadcast.
    """
    if hasattr(objects, "lines_of"):
        return objects.lines_of(uris)
    names = uris.select("uri").where(F.col("uri").isNotNull()).distinct()
    count = names.count()
    if count <= literal_limit:
        listed = [r.uri for r in names.collect()]
        return objects.where(F.col("uri").isin(listed))
    if count <= broadcast_limit:
        return objects.join(F.broadcast(names), "uri", "left_semi")
    return objects.join(names, "uri", "left_semi")


def ingest_notifications(
    spark: SparkSession,
    store: FlightStore,
    events: DataFrame,
    objects: DataFrame,
    as_of: dt.datetime | str | None = DEFAULT_AS_OF,
    batch: int | None = None,
    source: tuple[str, int] | None = None,
) -> BatchResult:
    """Handle notifications in (received_at, msg_id) order, as the ingest entry point does.

    Each valid message whose key ends in '.csv' loads the object it names
    all-or-nothing; every delivery loads again. One store batch holds all of
    the loads; the snapshot history (summary after each load) is written beside
    it and the final snapshot replaces id 1. ``objects`` holds the lines of the
    landed objects, ``(uri, line_no, text)``, or a landing folder
    (:class:`contrail.sources.landing.LandingFolder`) from which only the named
    objects are read.

    Report: msg_id, uri, outcome, rows_loaded.
    """
    batch = store.begin(batch)
    notified = notified_events(events)
    wanted = notified.where(F.col("valid") & F.col("key").endswith(".csv")).select("uri")
    staged = _stage(spark, store, batch, judged_lines(named_objects(objects, wanted)))
    store.write_verdicts(batch, verdicts_of(staged))
    verdicts = store.read_batch("verdicts", batch)
    outcomes = notification_outcomes(notified, verdicts)
    store.write_batch("outcomes", batch, outcomes)
    outcomes = store.read_batch("outcomes", batch)

    # Messages take effect in the order they were received; msg_id breaks ties.
    loaded = outcomes.where(F.col("outcome") == OUTCOME_LOADED).select("received_at", "msg_id", "uri")
    loads = running(loaded, ["received_at", "msg_id"], {"seq": ("sum", F.lit(1))}).select("seq", "msg_id", "uri")
    load_count = loaded.count()
    deliveries = loaded.select("uri")
    if load_count <= BROADCAST_LOOKUP_LIMIT:
        deliveries = F.broadcast(deliveries)
    accepted_rows = staged.where("is_data").join(verdicts.where("accepted").select("uri"), "uri", "left_semi")
    # One copy of an object's rows per delivery that loads it.
    store.write_flights(batch, flight_rows(accepted_rows.join(deliveries, "uri")))

    # The snapshot as each load leaves it, from the summary state and the loads' own rows.
    state = store.summary_state()
    history = summaries_after_loads(
        store.flights() if state is None else None,
        loads,
        accepted_rows.select("uri", *FIELD_NAMES),
        history_state=state,
    )
    store.write_batch("snapshot_history", batch, history.withColumn("updated_at", wallclock_literal(as_of)))
    # Failed and ignored messages change nothing: without a load, id 1 stays as it was.
    store.commit(batch, _refresh(store, batch, as_of, replace=load_count > 0), *(source or ()))
    return BatchResult(batch, outcomes.select("msg_id", "uri", "outcome", "rows_loaded"))


def load_missed(
    spark: SparkSession,
    store: FlightStore,
    events: DataFrame,
    objects: DataFrame,
    as_of: dt.datetime | str | None = DEFAULT_AS_OF,
) -> BatchResult:
    """Load every sound '.csv' object that no committed batch of ``store`` has loaded.

    Report: uri, cause, rows_loaded of each missed object. The cause is
    'rejected' when a line breaks a limit, 'named' when some record of
    ``events`` names the object after all, and 'unnotified' otherwise.
    """
    loaded = store.verdicts().where("accepted").select("uri").distinct()
    result = load_landed(spark, store, objects.join(loaded, "uri", "left_anti"), as_of)
    named = notification_records(events).select("uri").distinct().withColumn("named", F.lit(True))
    cause = (
        F.when(~F.col("accepted"), F.lit("rejected")).when(F.col("named"), F.lit("named")).otherwise(F.lit("unnotified"))
    )
    report = result.report.join(named, "uri", "left").select("uri", cause.alias("cause"), "rows_loaded")
    return BatchResult(result.batch, report)


def history_row_count(store: FlightStore) -> DataFrame:
    """One row, ``row_count``: committed flights rows, from the summary state when kept."""
    state = store.summary_state()
    if state is not None:
        return state[0].select("row_count")
    return store.flights().agg(F.count("*").alias("row_count"))


def single_event_status(
    notifications: DataFrame,
    verdicts: DataFrame,
    metrics: DataFrame,
    history_count: DataFrame,
) -> DataFrame:
    """What the entry point answers for each message applied alone to the same store.

    Columns: msg_id, status (400 invalid, 500 missing or rejected object, 200
    loaded), rows_loaded, row_count (of snapshot id 1 afterwards). No suffix is
    checked: the entry point loads whatever object it is told to.
    ``history_count`` is one row holding the store's row count.
    """
    outcomes = notification_outcomes(notifications, verdicts, check_suffix=False)
    current = metrics.where(F.col("id") == CURRENT_SNAPSHOT_ID).select("row_count").scalar()
    base_rows = history_count.select("row_count").scalar()
    status = (
        F.when(F.col("outcome") == OUTCOME_INVALID, 400)
        .when(F.col("outcome") == OUTCOME_FAILED, 500)
        .otherwise(200)
    )
    return outcomes.select(
        "msg_id",
        status.cast("int").alias("status"),
        "rows_loaded",
        F.when(status == 200, base_rows + F.col("rows_loaded")).otherwise(current).cast("bigint").alias("row_count"),
    )


def ingest_single_event(
    spark: SparkSession,
    store: FlightStore,
    event: DataFrame,
    objects: DataFrame,
    as_of: dt.datetime | str | None = DEFAULT_AS_OF,
) -> DataFrame:
    """The entry point for one notification: load its object, refresh, answer a status.

    ``event`` holds one object_events row. On 400 or 500 the store is left as it
    was; on 200 the object's rows are appended and snapshot id 1 is replaced.
    Returns one row: msg_id, status, rows_loaded, row_count.
    """
    batch = store.begin()
    notified = notified_events(event)
    wanted = notified.where("valid").select("uri")
    staged = _stage(spark, store, batch, judged_lines(named_objects(objects, wanted)))
    verdicts = verdicts_of(staged, eligible_only=False)
    answer = single_event_status(notified, verdicts, store.metrics(), history_row_count(store))
    store.write_batch("answers", batch, answer)
    answer = store.read_batch("answers", batch)
    loaded = answer.where("status = 200").select("msg_id")
    if loaded.limit(1).count() == 0:
        return answer
    uris = notified.join(loaded, "msg_id").select("uri")
    store.write_verdicts(batch, verdicts)
    store.write_flights(batch, flight_rows(staged.where("is_data").join(F.broadcast(uris), "uri")))
    store.commit(batch, _refresh(store, batch, as_of))
    return answer
