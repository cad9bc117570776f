"""The declared limits of the stored tables, held while rows are written.

Any job may write rows of its own making, so the check doesn't rely on how they
were read. It counts violations in the same pass that writes the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from contrail.functions.typing import in_timestamp_range
from contrail.schema import REQUIRED_COLUMNS, TEXT_LIMITS, TIME_COLUMNS


class LimitError(ValueError):
    """A write broke limits of its table; reasons lists them in order."""

    def __init__(self, table: str, reasons: list[str]):
        super().__init__(f"rows for {table} break its limits: {', '.join(reasons)}")
        self.table, self.reasons = table, reasons


def flight_faults() -> dict[str, Column]:
    """For each limit of flights, how many typed rows break it, as an aggregate."""
    missing = {f"{c}:missing": F.col(c).isNull() for c in REQUIRED_COLUMNS}
    long = {f"{c}:too_long": F.length(c) > n for c, n in TEXT_LIMITS.items()}
    late = {f"{c}:out_of_range": ~in_timestamp_range(F.col(c)) for c in TIME_COLUMNS}
    return {reason: F.count_if(fault) for reason, fault in {**missing, **long, **late}.items()}


def metrics_faults() -> dict[str, Column]:
    """For each limit of flight_metrics, which holds few rows by design, how many break it."""
    return {"id:missing": F.count_if(F.col("id").isNull()), "id:duplicate": F.count("id") - F.size(F.collect_set("id"))}


FAULTS = {"flights": flight_faults, "flight_metrics": metrics_faults}


def write_within_limits(table: str, rows: DataFrame, path: str) -> None:
    """Write rows to a new folder; raise LimitError if any breaks a limit of the table.

    The caller makes the folder visible to readers only after this returns.
    """
    faults = FAULTS[table]()
    seen = Observation()
    rows.observe(seen, *[count.alias(reason) for reason, count in faults.items()]).write.mode("errorifexists").parquet(path)
    reasons = sorted(reason for reason, n in seen.get.items() if n)
    if reasons:
        raise LimitError(table, reasons)


_REPORT = ["table_name", "source", "written", "rows_written", "reasons"]


def append_each(store, rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Append the typed rows of each source to flights, or refuse all of that source's rows.

    rows holds the flights columns and uri, sources every uri, those without
    rows too. All writes share one batch of the store, which becomes visible at
    once; the snapshot stays as it is. Returns a row for each source:
    table_name, source, written, rows_written and reasons.
    """
    batch = store.begin()
    store.write_batch("offered", batch, rows)
    rows = store.read_batch("offered", batch)
    faults = flight_faults()
    counted = rows.groupBy("uri").agg(F.count("*").alias("n"), *[count.alias(reason) for reason, count in faults.items()])
    reasons = F.array_sort(F.array_compact(F.array(*[F.when(F.col(f"`{reason}`") > 0, F.lit(reason)) for reason in faults])))
    judged = sources.select("uri").distinct().join(counted.select("uri", "n", reasons.alias("reasons")), "uri", "left")
    written = F.coalesce(F.size("reasons") == 0, F.lit(True))
    store.write_batch("writes", batch, judged.select(
        F.lit("flights").alias("table_name"), F.col("uri").alias("source"), written.alias("written"),
        F.when(written, F.coalesce("n", F.lit(0))).otherwise(0).cast("long").alias("rows_written"), F.coalesce("reasons", F.array().cast("array<string>")).alias("reasons"),
    ))
    report = store.read_batch("writes", batch)
    store.write_flights(batch, rows.join(report.filter("written").select(F.col("source").alias("uri")), "uri", "left_semi"))
    store.advance_summary(batch)
    store.commit(batch, store.metrics())
    return report.select(_REPORT)


def insert_snapshots(store, rows: DataFrame) -> DataFrame:
    """Insert rows into flight_metrics, each alone: one whose id exists is refused. Returns what append_each does."""
    batch, before = store.begin(), store.metrics()
    known = before.select("id", F.lit(True).alias("known")).distinct()
    fault = F.when(F.col("id").isNull(), F.lit("id:missing")).when(F.col("known"), F.lit("id:duplicate"))
    judged = rows.join(known, "id", "left").withColumn("reasons", F.array_compact(F.array(fault)))
    store.write_batch("inserts", batch, judged)
    judged = store.read_batch("inserts", batch)
    fresh = judged.filter(F.size("reasons") == 0)
    if not fresh.isEmpty():
        store.write_flights(batch, store.flights().limit(0))
        store.advance_summary(batch)
        store.commit(batch, before.unionByName(fresh.select(before.columns)))
    written = F.size("reasons") == 0
    return judged.select(F.lit("flight_metrics").alias("table_name"), F.col("id").cast("string").alias("source"), written.alias("written"), written.cast("long").alias("rows_written"), "reasons")
