"""Unbroken chains of flights per aircraft, showing where the history has gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.keys import fold_key, nonblank


def itineraries(flights: DataFrame) -> DataFrame:
    """One row per itinerary: icao24, seq, started_at, ended_at, legs, airports.

    Rows without a transponder are left out; rows equal in transponder,
    airports (case folded) and times are one leg. In order of firstseen,
    lastseen, origin and destination, a leg continues the itinerary when it
    departs, from a known airport, where the previous one arrived. airports is
    the first leg's origin followed by every destination, unknown ones kept.

    The only shuffle is by aircraft, whose legs are bounded by the flights one
    aircraft can make; repeated rows are merged before it.
    """
    order = ["firstseen", "lastseen", F.asc_nulls_last("origin"), F.asc_nulls_last("destination")]
    aircraft = Window.partitionBy("icao24").orderBy(*order)
    legs = (
        flights.where(nonblank(F.col("icao24")).isNotNull())
        .select(
            fold_key(F.col("icao24")).alias("icao24"),
            fold_key(F.col("origin")).alias("origin"),
            fold_key(F.col("destination")).alias("destination"),
            "firstseen",
            "lastseen",
        )
        .distinct()
    )
    continues = nonblank(F.col("origin")) == F.lag("destination").over(aircraft)
    numbered = legs.select(
        "*",
        F.row_number().over(aircraft).alias("leg"),
        F.when(F.coalesce(continues, F.lit(False)), 0).otherwise(1).alias("starts"),
    ).withColumn("seq", F.sum("starts").over(aircraft).cast("int"))
    stops = F.array_sort(F.collect_list(F.struct("leg", "destination"))).getField("destination")
    return numbered.groupBy("icao24", "seq").agg(
        F.min_by("firstseen", "leg").alias("started_at"),
        F.max_by("lastseen", "leg").alias("ended_at"),
        F.count("*").alias("legs"),
        F.concat(F.array(F.min_by("origin", "leg")), stops).alias("airports"),
    )


# Reference SQL (DuckDB dialect) over a table named flights.
ITINERARIES_SQL = """
WITH legs AS (
  SELECT DISTINCT upper(icao24) AS icao24, upper(origin) AS origin, upper(destination) AS destination,
         firstseen::TIMESTAMP AS firstseen, lastseen::TIMESTAMP AS lastseen
  FROM flights WHERE icao24 <> ''
), marked AS (
  SELECT *, row_number() OVER w AS leg,
         CASE WHEN origin <> '' AND origin = lag(destination) OVER w THEN 0 ELSE 1 END AS starts
  FROM legs
  WINDOW w AS (PARTITION BY icao24 ORDER BY firstseen, lastseen, origin NULLS LAST, destination NULLS LAST)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY icao24 ORDER BY leg) AS seq FROM marked
)
SELECT icao24, seq::INTEGER AS seq, min(firstseen) AS started_at, arg_max(lastseen, leg) AS ended_at,
       count(*)::BIGINT AS legs,
       list_concat((list(origin ORDER BY leg))[1:1], list(destination ORDER BY leg)) AS airports
FROM numbered GROUP BY icao24, seq
"""
