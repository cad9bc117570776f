"""The one-row flight summary and the per-destination counts behind it.

The summary reads three columns of the history: ``lastseen``, ``icao24`` and
``destination``. Parquet prunes the rest. The totals and the exact distinct
count share one aggregation (partial aggregate per task, one shuffle keyed by
the folded transponder); the winning destination is a top-1 over the
per-destination counts, evaluated as a scalar subquery, so the result is one
row even when the history is empty.

Ties between destinations go to the smallest folded code in code-point order,
NULL after every string; ``''`` and NULL are groups like any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.keys import fold_key, nonblank
from contrail.functions.typing import wallclock_literal
from contrail.schema import CURRENT_SNAPSHOT_ID, DEFAULT_AS_OF, METRICS_SCHEMA

SUMMARY_COLUMNS = [f.name for f in METRICS_SCHEMA.fields]


def destination_counts(flights: DataFrame, exclude_blank: bool = False) -> DataFrame:
    """Flights per case-folded destination: columns destination, flights.

    '' and NULL are groups of their own unless ``exclude_blank`` drops them.
    """
    key = fold_key(F.col("destination"))
    if exclude_blank:
        key = nonblank(key)
    counted = flights.select(key.alias("destination")).groupBy("destination").agg(F.count("*").alias("flights"))
    if exclude_blank:
        counted = counted.where(F.col("destination").isNotNull())
    return counted


def leader_order() -> list[Column]:
    """Order that puts the most frequent destination first (see module doc)."""
    return [F.col("flights").desc(), F.col("destination").asc_nulls_last()]


def top_destination(counts: DataFrame) -> DataFrame:
    """Zero or one row: the winning destination and its count."""
    return counts.orderBy(*leader_order()).limit(1)


def _totals(flights: DataFrame, exclude_blank: bool) -> DataFrame:
    icao = fold_key(F.col("icao24"))
    if exclude_blank:
        icao = nonblank(icao)
    return flights.agg(
        F.count("*").alias("row_count"),
        F.max("lastseen").alias("last_transponder_seen_at"),
        F.count_distinct(icao).alias("count_of_unique_transponders"),
    )


def summarize(
    flights: DataFrame,
    as_of: dt.datetime | str = DEFAULT_AS_OF,
    exclude_blank: bool = False,
) -> DataFrame:
    """The snapshot row: id, row_count, last_transponder_seen_at,
    count_of_unique_transponders, most_popular_destination, updated_at.

    ``exclude_blank`` leaves '' and NULL transponders out of the distinct count
    and '' and NULL destinations out of the choice; row_count and the latest
    sighting still cover every row.
    """
    winner = top_destination(destination_counts(flights, exclude_blank)).select("destination").scalar()
    return _totals(flights, exclude_blank).select(
        F.lit(CURRENT_SNAPSHOT_ID).cast("int").alias("id"),
        F.col("row_count").cast("bigint"),
        F.col("last_transponder_seen_at").cast("timestamp_ntz"),
        F.col("count_of_unique_transponders").cast("bigint"),
        winner.alias("most_popular_destination"),
        wallclock_literal(as_of).alias("updated_at"),
    )


def replace_snapshot(metrics: DataFrame, snapshot: DataFrame) -> DataFrame:
    """flight_metrics with the current snapshot row replaced whole (or added).

    Rows with other ids are kept as they are.
    """
    kept = metrics.where(F.col("id") != CURRENT_SNAPSHOT_ID)
    return kept.select(*SUMMARY_COLUMNS).unionByName(snapshot.select(*SUMMARY_COLUMNS))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over a table named flights.


def _duck_summary(exclude_blank: bool) -> str:
    icao = "upper(icao24)"
    dest_filter = ""
    if exclude_blank:
        icao = "CASE WHEN icao24 <> '' THEN upper(icao24) END"
        dest_filter = "WHERE destination <> '' "
    return (
        "SELECT 1::INTEGER AS id, count(*)::BIGINT AS row_count, "
        "max(lastseen)::TIMESTAMP AS last_transponder_seen_at, "
        f"count(DISTINCT {icao})::BIGINT AS count_of_unique_transponders, "
        "(SELECT upper(destination) FROM flights "
        + dest_filter
        + "GROUP BY upper(destination) ORDER BY count(*) DESC, upper(destination) ASC NULLS LAST LIMIT 1) "
        "AS most_popular_destination, TIMESTAMP '2024-02-01 00:00:00' AS updated_at FROM flights"
    )


FLIGHT_SUMMARY_SQL = _duck_summary(exclude_blank=False)

FLIGHT_SUMMARY_EXCLUDING_BLANK_SQL = _duck_summary(exclude_blank=True)

DESTINATION_COUNTS_SQL = (
    "SELECT upper(destination) AS destination, count(*)::BIGINT AS flights FROM flights GROUP BY 1"
)
