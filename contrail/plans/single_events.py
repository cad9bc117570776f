"""Apply every notification alone to the same store, and write what each would do.

Each message gets its own copy of the outcome, keyed by msg_id: the rows it
appends to flights and the snapshot that replaces id 1. They are written to
the batch that comes next but never committed, so the store's own tables stay
as they are. All messages share one parse of the objects that they name.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.typing import wallclock_literal
from contrail.operators.records import judged_lines, verdicts_of
from contrail.operators.replay import summaries_of_single_loads
from contrail.operators.state import summary_from_state
from contrail.plans.ingest import (
    OUTCOME_INVALID,
    OUTCOME_LOADED,
    named_objects,
    notification_outcomes,
    notified_events,
)
from contrail.plans.store import FlightStore
from contrail.schema import CURRENT_SNAPSHOT_ID, DEFAULT_AS_OF, FIELD_NAMES


@dataclass
class SingleLoads:
    """What each message does on its own.

    answers: msg_id, status (400 invalid, 500 missing or rejected object, 200
    loaded), rows_loaded, row_count of snapshot id 1 afterwards.
    flights: msg_id and the 16 columns of every row it appends.
    snapshots: msg_id and the flight_metrics row that replaces id 1.
    """

    answers: DataFrame
    flights: DataFrame
    snapshots: DataFrame


def apply_each_alone(
    store: FlightStore, events: DataFrame, objects: DataFrame, as_of: dt.datetime | str | None = DEFAULT_AS_OF
) -> SingleLoads:
    """Handle each of ``events`` as the entry point would if it were the only one.

    No suffix is checked. A message that fails writes neither rows nor a snapshot.
    ``store`` must keep a summary state, as any store with a load does.
    """
    state = store.summary_state()
    if state is None:
        raise ValueError(f"{store.root} keeps no summary state")
    batch = store.begin()

    def written(name: str, rows: DataFrame) -> DataFrame:
        store.write_batch(name, batch, rows)
        return store.read_batch(name, batch)

    notified = notified_events(events)
    staged = written("staging", judged_lines(named_objects(objects, notified.where("valid").select("uri"))))
    verdicts = written("single_verdicts", verdicts_of(staged, eligible_only=False))
    outcomes = written("outcomes", notification_outcomes(notified, verdicts, check_suffix=False))
    loads = outcomes.where(F.col("outcome") == OUTCOME_LOADED).select("msg_id", "uri")
    rows = staged.where("is_data").join(verdicts.where("accepted").select("uri"), "uri", "left_semi")
    flights = written("single_flights", rows.join(loads, "uri").select("msg_id", *FIELD_NAMES))

    # An object without data lines loads too and leaves the figures as they are.
    summaries = loads.join(summaries_of_single_loads(state, rows), "uri", "left")
    totals, destinations, _ = state
    before = _unchanged(totals, destinations)
    figures = [c for c in before if c != "row_count"]
    untouched = F.col("row_count").isNull()
    snapshots = written(
        "single_snapshots",
        summaries.select(
            "msg_id",
            F.lit(CURRENT_SNAPSHOT_ID).cast("int").alias("id"),
            F.coalesce("row_count", before["row_count"]).alias("row_count"),
            *[F.when(untouched, before[c]).otherwise(F.col(c)).alias(c) for c in figures],
            wallclock_literal(as_of).alias("updated_at"),
        ),
    )
    current = store.metrics().where(F.col("id") == CURRENT_SNAPSHOT_ID).select("row_count").scalar()
    status = F.when(F.col("outcome") == OUTCOME_INVALID, 400).when(F.col("outcome") == OUTCOME_LOADED, 200)
    answers = outcomes.join(snapshots.select("msg_id", "row_count"), "msg_id", "left").select(
        "msg_id",
        status.otherwise(500).cast("int").alias("status"),
        "rows_loaded",
        F.coalesce("row_count", current).cast("bigint").alias("row_count"),
    )
    return SingleLoads(answers, flights, snapshots)


def _unchanged(totals: DataFrame, destinations: DataFrame) -> dict:
    """The history's own figures, by snapshot column."""
    names = [
        "row_count", "last_transponder_seen_at", "count_of_unique_transponders", "most_popular_destination",
    ]
    row = summary_from_state(totals, destinations).select(F.struct(*names)).scalar()
    return {name: row.getField(name) for name in names}
