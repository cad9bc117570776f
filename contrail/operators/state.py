"""Summary state that a load merges into instead of re-scanning the history.

State after batch N, kept by the store next to its tables:

* ``summary_totals``: one row -- row_count, last_seen, transponders (distinct
  folded icao24 values, '' included), blank_transponder ('' among them);
* ``summary_destinations``: flights per folded destination ('' and NULL
  included), one row per destination -- small, rewritten whole per batch;
* ``summary_transponders``: the folded icao24 values first seen in batch N
  (a delta: the set after N is the union of the deltas up to N).

Merging a batch costs a pass over the batch's own rows, an anti-join of its
distinct transponders against the known set and a re-aggregation of the
destination table; none of it grows with the history's row count. The
summary is then read off the state (see :func:`summary_from_state`).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.keys import fold_key
from contrail.functions.typing import wallclock_literal
from contrail.operators.summary import leader_order
from contrail.schema import CURRENT_SNAPSHOT_ID, DEFAULT_AS_OF


@dataclass
class SummaryState:
    totals: DataFrame
    destinations: DataFrame
    new_transponders: DataFrame


def _batch_parts(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    totals = rows.agg(F.count("*").alias("row_count"), F.max("lastseen").alias("last_seen"))
    destinations = (
        rows.select(fold_key(F.col("destination")).alias("destination"))
        .groupBy("destination")
        .agg(F.count("*").alias("flights"))
    )
    icao = rows.select(fold_key(F.col("icao24")).alias("icao")).where("icao IS NOT NULL").distinct()
    return totals, destinations, icao


def initial_state(history: DataFrame) -> SummaryState:
    """State of a whole history, from one scan of its three summary columns."""
    totals, destinations, icao = _batch_parts(history)
    counted = icao.agg(
        F.count("*").alias("transponders"),
        F.coalesce(F.max(F.col("icao") == F.lit("")), F.lit(False)).alias("blank_transponder"),
    )
    return SummaryState(_totals(totals, counted), destinations, icao)


def _row(df: DataFrame):
    """The single row of ``df`` as one struct-valued scalar subquery (run once, read per field)."""
    return df.select(F.struct(*df.columns)).scalar()


def _totals(totals: DataFrame, counted: DataFrame) -> DataFrame:
    transponders = _row(counted)
    return totals.select(
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("last_seen").cast("timestamp_ntz").alias("last_seen"),
        transponders.getField("transponders").cast("bigint").alias("transponders"),
        transponders.getField("blank_transponder").alias("blank_transponder"),
    )


def merge_state(previous_totals: DataFrame, previous_destinations: DataFrame, known_transponders: DataFrame,
                rows: DataFrame) -> SummaryState:
    """State after adding ``rows`` to a history whose state is given.

    ``known_transponders`` is the set of folded icao24 values of the history
    (column ``icao``).
    """
    totals, destinations, icao = _batch_parts(rows)
    new_icao = icao.join(known_transponders.select("icao"), "icao", "left_anti")
    fresh = new_icao.agg(
        F.count("*").alias("n"),
        F.coalesce(F.max(F.col("icao") == F.lit("")), F.lit(False)).alias("blank"),
    )
    added, first_seen = _row(totals), _row(fresh)
    merged_totals = previous_totals.select(
        (F.col("row_count") + added.getField("row_count")).cast("bigint").alias("row_count"),
        F.greatest(F.col("last_seen"), added.getField("last_seen")).alias("last_seen"),
        (F.col("transponders") + first_seen.getField("n")).cast("bigint").alias("transponders"),
        (F.col("blank_transponder") | first_seen.getField("blank")).alias("blank_transponder"),
    )
    merged_destinations = (
        previous_destinations.select("destination", "flights")
        .unionByName(destinations)
        .groupBy("destination")
        .agg(F.sum("flights").cast("bigint").alias("flights"))
    )
    return SummaryState(merged_totals, merged_destinations, new_icao)


def summary_from_state(
    totals: DataFrame,
    destinations: DataFrame,
    as_of: dt.datetime | str = DEFAULT_AS_OF,
    exclude_blank: bool = False,
) -> DataFrame:
    """The snapshot row read off the state; equal to summarising the history itself."""
    counts = destinations
    transponders = F.col("transponders")
    if exclude_blank:
        counts = counts.where((F.col("destination") != F.lit("")) & F.col("destination").isNotNull())
        transponders = transponders - F.col("blank_transponder").cast("bigint")
    winner = counts.orderBy(*leader_order()).limit(1).select("destination").scalar()
    return totals.select(
        F.lit(CURRENT_SNAPSHOT_ID).cast("int").alias("id"),
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("last_seen").cast("timestamp_ntz").alias("last_transponder_seen_at"),
        transponders.cast("bigint").alias("count_of_unique_transponders"),
        winner.alias("most_popular_destination"),
        wallclock_literal(as_of).alias("updated_at"),
    )
