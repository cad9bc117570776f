"""A flight summary for each day, renewed only for days that gained rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.keys import fold_key
from contrail.functions.typing import wallclock_literal
from contrail.plans.store import BATCH, FlightStore
from contrail.schema import DEFAULT_AS_OF

DAYS = "daily_summary"


def summarize_days(flights: DataFrame, as_of: dt.datetime | str | None = DEFAULT_AS_OF) -> DataFrame:
    """The flight summary of every value of the day column, stamped ``as_of``.

    Ties between destinations go to the smallest code, NULL last, as in the
    summary of the whole history.
    """
    totals = flights.groupBy("day").agg(
        F.count("*").alias("row_count"),
        F.max("lastseen").alias("last_transponder_seen_at"),
        F.count_distinct(fold_key(F.col("icao24"))).alias("count_of_unique_transponders"),
    )
    destination = F.col("destination")
    leader = F.min(F.struct(-F.col("flights"), destination.isNull(), destination)).getField("destination")
    leaders = (
        flights.groupBy("day", fold_key(destination).alias("destination")).agg(F.count("*").alias("flights"))
        .groupBy("day").agg(leader.alias("most_popular_destination"))
    )
    return totals.join(leaders, "day").withColumn("updated_at", wallclock_literal(as_of))


def daily_summaries(store: FlightStore) -> DataFrame:
    """The latest summary of every day."""
    rows = store.committed_rows(DAYS)
    latest = rows.groupBy("day").agg(F.max_by(F.struct("*"), BATCH).alias("latest"))
    return latest.select("latest.*").drop(BATCH)


def refresh_days(store: FlightStore, as_of: dt.datetime | str | None = DEFAULT_AS_OF) -> int:
    """Summarise anew the days that gained rows since the last refresh; returns the store batch.

    Only batches after that refresh are read to find those days, and only the
    days found are written; the first refresh summarises every day. The new
    summaries appear together, with the batch's commit.
    """
    last = store.committed_rows(DAYS).agg(F.max(BATCH)).first()[0]
    batch = store.begin()
    flights = store.flights()
    if last is not None:
        gained = store.committed_rows("flights").where(F.col(BATCH) > last).select("day").distinct()
        flights = flights.join(gained, "day", "left_semi")
    store.write_batch(DAYS, batch, summarize_days(flights, as_of))
    # The batch adds no flights; the state of the overall summary is carried on.
    store.write_flights(batch, store.flights().limit(0))
    store.advance_summary(batch)
    store.commit(batch, store.metrics())
    return batch


# Reference SQL (DuckDB dialect) over a table named flights.
DAILY_SUMMARIES_SQL = """
WITH counted AS (
  SELECT day, upper(destination) AS destination, count(*) AS n FROM flights GROUP BY ALL
), leaders AS (
  SELECT day, destination, row_number() OVER (PARTITION BY day ORDER BY n DESC, destination NULLS LAST) AS place FROM counted
)
SELECT f.day, count(*)::BIGINT AS row_count, max(lastseen)::TIMESTAMP AS last_transponder_seen_at,
       count(DISTINCT upper(icao24))::BIGINT AS count_of_unique_transponders,
       any_value(l.destination) AS most_popular_destination, TIMESTAMP '2024-02-01 00:00:00' AS updated_at
FROM flights f JOIN leaders l ON l.day = f.day AND place = 1 GROUP BY f.day
"""
