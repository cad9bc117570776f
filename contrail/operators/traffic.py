"""How many flights were in the air at once, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.plans.cleaning import flight_copies


def airborne_peaks(flights: DataFrame) -> DataFrame:
    """One row per day with a flight in the air: day, flights, peak, peak_at.

    A flight is in the air from firstseen to lastseen, both included, and counts
    on every day it touches; exact copies count once, and rows that end before
    they start never. peak is the largest number in the air at one moment of the
    day, peak_at the earliest such moment, midnight included.

    Starts and ends are added up per moment before a day is put in order, so a
    day's task holds one row for each distinct moment, however many flights it has.
    """
    day = F.col("day")
    aloft = (
        flight_copies(flights)
        .where(F.col("lastseen") >= F.col("firstseen"))
        .select("firstseen", "lastseen", F.explode(F.sequence(F.to_date("firstseen"), F.to_date("lastseen"))).alias("day"))
    )
    start = F.struct(F.greatest("firstseen", day.cast("timestamp_ntz")).alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends"))
    end = F.when(F.to_date("lastseen") == day, F.struct(F.col("lastseen").alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))
    moments = (
        aloft.select("day", F.inline(F.array_compact(F.array(start, end))))
        .groupBy("day", "at")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    )
    so_far = Window.partitionBy("day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Flights that end at a moment are still in the air at it.
    in_air = F.sum(F.col("starts") - F.col("ends")).over(so_far) + F.col("ends")
    return (
        moments.select("day", "at", "starts", in_air.alias("in_air"))
        .groupBy("day")
        .agg(F.sum("starts").alias("flights"), F.max("in_air").alias("peak"), F.min(F.struct(-F.col("in_air"), "at")).getField("at").alias("peak_at"))
    )


# Reference SQL (DuckDB dialect) over a table named flights: every start is compared with every flight of its day.
AIRBORNE_PEAKS_SQL = """
WITH aloft AS (
  SELECT firstseen::TIMESTAMP AS s, lastseen::TIMESTAMP AS e,
         unnest(generate_series(firstseen::DATE::TIMESTAMP, lastseen::DATE::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day
  FROM (SELECT DISTINCT * FROM flights) WHERE lastseen >= firstseen
), starts AS (
  SELECT DISTINCT day, greatest(s, day::TIMESTAMP) AS moment FROM aloft
), counted AS (
  SELECT day, moment, count(*) AS n FROM starts JOIN aloft USING (day) WHERE s <= moment AND moment <= e GROUP BY day, moment
)
SELECT day, (SELECT count(*) FROM aloft a WHERE a.day = c.day)::BIGINT AS flights,
       max(n)::BIGINT AS peak, arg_min(moment, (-n, moment)) AS peak_at
FROM counted c GROUP BY day
"""
