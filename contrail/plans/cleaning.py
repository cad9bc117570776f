"""Remove the exact copies that files loaded twice leave in a flights history."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.state import summary_from_state
from contrail.operators.summary import replace_snapshot
from contrail.plans.store import BATCH, KEYS, FlightStore
from contrail.schema import DEFAULT_AS_OF, FIELD_NAMES


@dataclass
class Cleaned:
    store: FlightStore
    copies: DataFrame


def flight_copies(flights: DataFrame) -> DataFrame:
    """Every distinct row of ``flights`` and how often it occurs (copies).

    Rows are copies when all 16 columns are equal, NULL with NULL included. One
    shuffle, after a partial count per task, so a row repeated very often is cheap.
    """
    return flights.groupBy(*FIELD_NAMES).agg(F.count("*").alias("copies"))


def deduplicate(store: FlightStore, new_root: str, as_of: dt.datetime | str | None = DEFAULT_AS_OF) -> Cleaned:
    """Write ``store`` without its exact copies as a fresh store at ``new_root``.

    The new store keeps the verdicts and commit marks, so streams carry on with
    it, and a snapshot id 1 of the cleaned history. Nothing is removed from the
    old store; switch readers and writers to the new root. ``copies`` is the
    report of :func:`flight_copies`.
    """
    fresh = FlightStore(store.spark, new_root)
    if fresh.exists():
        raise ValueError(f"{new_root} already holds a store")
    batch = fresh.begin()
    fresh.write_batch("copies", batch, flight_copies(store.flights()))
    copies = fresh.read_batch("copies", batch)
    fresh.write_batch("flights", batch, copies.drop("copies"), checked=False)
    totals, destinations = fresh.advance_summary(batch)
    fresh.write_verdicts(batch, store.verdicts().drop(BATCH))
    fresh.write_batch(
        "flight_metrics", batch, replace_snapshot(store.metrics(), summary_from_state(totals, destinations, as_of))
    )
    fresh.write_batch("commits", batch, store.committed_rows("commits").drop(*KEYS))
    return Cleaned(FlightStore(store.spark, new_root), copies)


# Reference SQL (DuckDB dialect) over a table named flights.
FLIGHT_COPIES_SQL = (
    "SELECT " + ", ".join(FIELD_NAMES) + ", count(*)::BIGINT AS copies FROM flights GROUP BY ALL"
)
