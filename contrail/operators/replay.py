"""The summary as it stood after each of a sequence of loads, without re-scanning.

Re-summarising the whole history after every load costs one full scan per
load. Instead, the history is reduced once to small partial aggregates and
every loaded object once to its own partials; loads then only combine them:

* row_count and the latest sighting are running sums and maxima over loads;
* a transponder counts from the first load that brings it (or from the
  history), so distinct counts are a running sum of first appearances;
* a destination's count only grows, so the leader after load k is the best of
  the leader after load k-1 and the destinations load k touched. Taking the
  running minimum of ``(-count, NULL last, code)`` over the per-load best
  candidates (and the history's leader) gives the leader after every load.

Everything is joins, aggregates and running totals over ranges of loads (see
:mod:`contrail.operators.scan`), so no task sees all loads; the wide inputs
(history, object rows) are only aggregated, with partial aggregation before
each shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.keys import fold_key, nonblank
from contrail.operators.scan import running


def _keys(rows: DataFrame, exclude_blank: bool) -> tuple[Column, Column]:
    icao, dest = fold_key(F.col("icao24")), fold_key(F.col("destination"))
    if exclude_blank:
        icao, dest = nonblank(icao), nonblank(dest)
    return icao, dest


def _candidate(count: Column, key: Column) -> Column:
    """Orderable rank of a destination: smaller is better."""
    return F.struct(
        (-count).alias("neg_count"),
        key.isNull().cast("int").alias("null_last"),
        F.coalesce(key, F.lit("")).alias("code"),
        key.alias("destination"),
    )


def summaries_after_loads(
    history: DataFrame | None,
    loads: DataFrame,
    object_rows: DataFrame,
    exclude_blank: bool = False,
    history_state: tuple[DataFrame, DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Summary values after each load.

    Args:
        history: flights rows present before the first load, or None when
            ``history_state`` describes them.
        loads: one row per load: ``seq`` (1, 2, ...), ``msg_id``, ``uri``.
        object_rows: the typed flights rows of every loadable object, with ``uri``;
            each object once, however often it is loaded.
        exclude_blank: leave '' and NULL out of the distinct count and the choice.
        history_state: the history's summary state instead of its rows:
            totals (row_count, last_seen), destinations (destination, flights)
            and the set of folded transponders (icao); see
            :mod:`contrail.operators.state`. Nothing then scans the history.

    Returns:
        msg_id, seq, row_count, last_transponder_seen_at,
        count_of_unique_transponders, most_popular_destination.
    """
    if history_state is None:
        icao, dest = _keys(history, exclude_blank)
        base = history.agg(F.count("*").alias("base_rows"), F.max("lastseen").alias("base_last"))
        base_icao = history.select(icao.alias("icao")).where("icao IS NOT NULL").distinct()
        base_dest = history.select(dest.alias("dest")).groupBy("dest").agg(F.count("*").alias("base_n"))
    else:
        totals, destinations, known = history_state
        base = totals.select(F.col("row_count").alias("base_rows"), F.col("last_seen").alias("base_last"))
        base_icao = known.select("icao")
        base_dest = destinations.select(F.col("destination").alias("dest"), F.col("flights").alias("base_n"))
        if exclude_blank:
            base_icao = base_icao.where(F.col("icao") != F.lit(""))
            base_dest = base_dest.where(F.col("dest") != F.lit(""))
    if exclude_blank:
        base_dest = base_dest.where("dest IS NOT NULL")

    obj_icao, obj_dest = _keys(object_rows, exclude_blank)
    per_object = object_rows.groupBy("uri").agg(F.count("*").alias("rows"), F.max("lastseen").alias("last"))
    object_icao = object_rows.select("uri", obj_icao.alias("icao")).where("icao IS NOT NULL").distinct()
    object_dest = object_rows.select("uri", obj_dest.alias("dest")).groupBy("uri", "dest").agg(F.count("*").alias("n"))
    if exclude_blank:
        object_dest = object_dest.where("dest IS NOT NULL")

    seqs = loads.select("seq", "msg_id", "uri")

    # Distinct transponders: first load that brings each one not in the history.
    first_seen = (
        object_icao.join(seqs, "uri")
        .groupBy("icao")
        .agg(F.min("seq").alias("seq"))
        .join(base_icao, "icao", "left_anti")
        .groupBy("seq")
        .agg(F.count("*").alias("new_icao"))
    )

    # Destinations: count after each load that touches them.
    touched = (
        object_dest.join(seqs, "uri")
        .groupBy("dest", "seq")
        .agg(F.sum("n").alias("n"))
        .join(
            base_dest.withColumnRenamed("dest", "known_dest"), F.col("dest").eqNullSafe(F.col("known_dest")), "left"
        )
    )
    touched = running(touched, ["seq"], {"sofar": ("sum", F.col("n"))}, by=["dest"]).select(
        "seq", _candidate(F.coalesce("base_n", F.lit(0)) + F.col("sofar"), F.col("dest")).alias("cand")
    )
    best_per_load = touched.groupBy("seq").agg(F.min("cand").alias("cand"))
    leader0 = base_dest.agg(F.min(_candidate(F.col("base_n"), F.col("dest")))).scalar()
    per_load = running(
        seqs.join(per_object, "uri", "left").join(first_seen, "seq", "left").join(best_per_load, "seq", "left"),
        ["seq"],
        {
            "loaded_rows": ("sum", F.coalesce("rows", F.lit(0))),
            "loaded_last": ("max", F.col("last")),
            "added_icao": ("sum", F.coalesce("new_icao", F.lit(0))),
            "best": ("min", F.col("cand")),
        },
    )
    history_totals = base.select(F.struct("base_rows", "base_last")).scalar()
    base_rows = history_totals.getField("base_rows")
    base_last = history_totals.getField("base_last")
    base_distinct = base_icao.agg(F.count("*")).scalar()
    return per_load.select(
        F.col("msg_id").cast("bigint").alias("msg_id"),
        F.col("seq").cast("int").alias("seq"),
        (base_rows + F.col("loaded_rows")).cast("bigint").alias("row_count"),
        F.greatest(base_last, F.col("loaded_last")).alias("last_transponder_seen_at"),
        (base_distinct + F.col("added_icao")).cast("bigint").alias("count_of_unique_transponders"),
        F.least(F.col("best"), leader0).getField("destination").alias("most_popular_destination"),
    )


def summaries_of_single_loads(
    history_state: tuple[DataFrame, DataFrame, DataFrame], object_rows: DataFrame
) -> DataFrame:
    """The summary as it would stand if only one object were loaded, for each object.

    ``history_state`` and ``object_rows`` are those of :func:`summaries_after_loads`.
    A destination's count only grows, so the winner is the history's leader or
    one that the object touches. Returns uri, row_count, last_transponder_seen_at,
    count_of_unique_transponders, most_popular_destination.
    """
    totals, destinations, known = history_state
    icao, dest = _keys(object_rows, exclude_blank=False)
    per_object = object_rows.groupBy("uri").agg(F.count("*").alias("rows"), F.max("lastseen").alias("last"))
    new_icao = (
        object_rows.select("uri", icao.alias("icao")).where("icao IS NOT NULL").distinct()
        .join(known.select("icao"), "icao", "left_anti")
        .groupBy("uri").agg(F.count("*").alias("new_icao"))
    )
    before = destinations.select(F.col("destination").alias("known_dest"), F.col("flights").alias("base_n"))
    best = (
        object_rows.select("uri", dest.alias("dest")).groupBy("uri", "dest").agg(F.count("*").alias("n"))
        .join(before, F.col("dest").eqNullSafe(F.col("known_dest")), "left")
        .groupBy("uri")
        .agg(F.min(_candidate(F.col("n") + F.coalesce("base_n", F.lit(0)), F.col("dest"))).alias("best"))
    )
    leader = destinations.agg(F.min(_candidate(F.col("flights"), F.col("destination")))).scalar()
    base = totals.select(F.struct("row_count", "last_seen", "transponders")).scalar()
    return (
        per_object.join(new_icao, "uri", "left")
        .join(best, "uri")
        .select(
            "uri",
            (base.getField("row_count") + F.col("rows")).cast("bigint").alias("row_count"),
            F.greatest(base.getField("last_seen"), F.col("last")).alias("last_transponder_seen_at"),
            (base.getField("transponders") + F.coalesce("new_icao", F.lit(0)))
            .cast("bigint").alias("count_of_unique_transponders"),
            F.least(F.col("best"), leader).getField("destination").alias("most_popular_destination"),
        )
    )
