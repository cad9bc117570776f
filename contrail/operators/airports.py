"""Unknown airports filled in from the same aircraft's neighbouring flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.keys import fold_key, nonblank


def _agreed(airports: str) -> Column:
    """The only airport of a set, or NULL if it holds none or several."""
    return F.when(F.size(airports) == 1, F.element_at(airports, 1))


def fill_unknown_airports(flights: DataFrame) -> DataFrame:
    """One row per leg with an unknown ('' or NULL) airport: icao24, firstseen,
    lastseen, origin, destination, filled_origin, filled_destination.

    Legs are distinct rows of an aircraft, codes in upper case; rows without a
    transponder are left out. An unknown destination becomes the origin of the
    first leg that starts after this one ends, an unknown origin the destination
    of the last leg that ends before this one starts. Where several legs start
    or end at that moment, their known airports must agree. Filled airports fill
    no others.

    Each aircraft's moments are put in order once and read with running frames,
    which hold one row at a time; only legs with a gap are joined to them.
    """
    legs = (
        flights.where(nonblank(F.col("icao24")).isNotNull())
        .select(fold_key(F.col("icao24")).alias("icao24"), "firstseen", "lastseen", fold_key(F.col("origin")).alias("origin"), fold_key(F.col("destination")).alias("destination"))
        .distinct()
        .withColumns({"start": F.least("firstseen", "lastseen"), "end": F.greatest("firstseen", "lastseen")})
    )
    event = "struct<at: timestamp_ntz, starts: boolean, origin: string, destination: string>"
    unknown = F.lit(None).cast("string")
    events = F.array(
        F.struct("start", F.lit(True), nonblank(F.col("origin")), unknown).cast(event),
        F.struct("end", F.lit(False), unknown, nonblank(F.col("destination"))).cast(event),
    )
    moments = (
        legs.select("icao24", F.inline(events))
        .groupBy("icao24", "at")
        .agg(
            F.bool_or("starts").alias("starts"), F.bool_or(~F.col("starts")).alias("ends"),
            F.collect_set("origin").alias("origins"), F.collect_set("destination").alias("destinations"),
        )
    )
    aircraft = Window.partitionBy("icao24")
    before, after = (aircraft.orderBy(o).rowsBetween(Window.unboundedPreceding, -1) for o in (F.asc("at"), F.desc("at")))
    # A struct stands for the neighbour even where its airport is unknown.
    around = moments.select(
        "icao24", "at",
        F.last(F.when(F.col("ends"), F.struct(_agreed("destinations").alias("code"))), ignorenulls=True).over(before).getField("code").alias("previous"),
        F.last(F.when(F.col("starts"), F.struct(_agreed("origins").alias("code"))), ignorenulls=True).over(after).getField("code").alias("next"),
    )
    no_origin, no_destination = nonblank(F.col("origin")).isNull(), nonblank(F.col("destination")).isNull()
    return (
        legs.where(no_origin | no_destination)
        .join(around.select("icao24", F.col("at").alias("start"), "previous"), ["icao24", "start"])
        .join(around.select("icao24", F.col("at").alias("end"), "next"), ["icao24", "end"])
        .select(
            "icao24", "firstseen", "lastseen", "origin", "destination",
            F.when(no_origin, F.coalesce("previous", "origin")).otherwise(F.col("origin")).alias("filled_origin"),
            F.when(no_destination, F.coalesce("next", "destination")).otherwise(F.col("destination")).alias("filled_destination"),
        )
    )


# Reference SQL (DuckDB dialect) over a table named flights: every gap is compared with all legs of its aircraft.
FILLED_AIRPORTS_SQL = """
WITH legs AS (
  SELECT DISTINCT upper(icao24) AS icao24, firstseen::TIMESTAMP AS firstseen, lastseen::TIMESTAMP AS lastseen,
         upper(origin) AS origin, upper(destination) AS destination
  FROM flights WHERE icao24 <> ''
), timed AS (
  SELECT *, row_number() OVER () AS leg, least(firstseen, lastseen) AS s, greatest(firstseen, lastseen) AS e FROM legs
), nexts AS (
  SELECT a.leg, b.s, count(DISTINCT nullif(b.origin, '')) AS n, min(nullif(b.origin, '')) AS code,
         row_number() OVER (PARTITION BY a.leg ORDER BY b.s) AS place
  FROM timed a JOIN timed b ON a.icao24 = b.icao24 AND b.s > a.e GROUP BY a.leg, b.s
), previous AS (
  SELECT a.leg, b.e, count(DISTINCT nullif(b.destination, '')) AS n, min(nullif(b.destination, '')) AS code,
         row_number() OVER (PARTITION BY a.leg ORDER BY b.e DESC) AS place
  FROM timed a JOIN timed b ON a.icao24 = b.icao24 AND b.e < a.s GROUP BY a.leg, b.e
)
SELECT icao24, firstseen, lastseen, origin, destination,
       CASE WHEN origin <> '' THEN origin WHEN p.n = 1 THEN p.code ELSE origin END AS filled_origin,
       CASE WHEN destination <> '' THEN destination WHEN x.n = 1 THEN x.code ELSE destination END AS filled_destination
FROM timed t
LEFT JOIN nexts x ON x.leg = t.leg AND x.place = 1
LEFT JOIN previous p ON p.leg = t.leg AND p.place = 1
WHERE coalesce(origin, '') = '' OR coalesce(destination, '') = ''
"""
