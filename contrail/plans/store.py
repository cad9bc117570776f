"""A flights history and its summary snapshot, published batch by batch.

Plain Parquet has no transactions, so the store orders its writes and never
rewrites anything. Every write of batch N goes to a fresh attempt directory,
``TABLE/batch=N/attempt=A``, in this order:

1. staged lines and ``verdicts`` / ``quarantine`` (what was judged),
2. ``flights`` (accepted rows),
3. the summary state and ``flight_metrics`` (the whole table after N),
4. ``commits`` (one row) -- the commit of attempt A of batch N.

Readers take the committed (batch, attempt) pairs from ``commits`` and read
only those directories (``batch`` and ``attempt`` are partition columns, so
the rest is pruned). A crashed attempt leaves files that no reader sees; the
retry writes a new attempt beside them. Nothing is deleted or overwritten,
which also suits object stores.

The store has one writer at a time (a batch job or a stream); batch numbers
are the last committed number plus one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.plans.limits import FAULTS, write_within_limits
from contrail.schema import FLIGHTS_SCHEMA, METRICS_SCHEMA

BATCH = "batch"
ATTEMPT = "attempt"
KEYS = [BATCH, ATTEMPT]

VERDICTS_SCHEMA = T.StructType(
    [
        T.StructField("uri", T.StringType()),
        T.StructField("data_rows", T.LongType()),
        T.StructField("bad_rows", T.LongType()),
        T.StructField("accepted", T.BooleanType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("uri", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
        *FLIGHTS_SCHEMA.fields,
    ]
)
COMMITS_SCHEMA = T.StructType(
    [
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("source_batch", T.LongType()),
    ]
)

SUMMARY_TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("row_count", T.LongType()),
        T.StructField("last_seen", T.TimestampNTZType()),
        T.StructField("transponders", T.LongType()),
        T.StructField("blank_transponder", T.BooleanType()),
    ]
)
SUMMARY_DESTINATIONS_SCHEMA = T.StructType(
    [T.StructField("destination", T.StringType()), T.StructField("flights", T.LongType())]
)
SUMMARY_TRANSPONDERS_SCHEMA = T.StructType([T.StructField("icao", T.StringType())])
DAILY_SUMMARY_SCHEMA = T.StructType([T.StructField("day", T.DateType()), *METRICS_SCHEMA.fields[1:]])

TABLE_SCHEMAS = {
    "flights": FLIGHTS_SCHEMA,
    "flight_metrics": METRICS_SCHEMA,
    "verdicts": VERDICTS_SCHEMA,
    "quarantine": QUARANTINE_SCHEMA,
    "commits": COMMITS_SCHEMA,
    "summary_totals": SUMMARY_TOTALS_SCHEMA,
    "summary_destinations": SUMMARY_DESTINATIONS_SCHEMA,
    "summary_transponders": SUMMARY_TRANSPONDERS_SCHEMA,
    "daily_summary": DAILY_SUMMARY_SCHEMA,
}


def _with_keys(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BATCH, T.LongType()), T.StructField(ATTEMPT, T.StringType())])


_UNKNOWN = object()


def new_attempt_id() -> str:
    """A fresh attempt id; the leading letter keeps partition inference reading it as text."""
    return "a" + uuid.uuid4().hex[:15]


class FlightStore:
    """Batch-published Parquet tables under one root path.

    The writing instance remembers the attempt it writes for each batch and
    the last batch it committed, so a load does not ask the commit table again
    for every step; readers in other sessions open their own instance.
    """

    def __init__(self, spark: SparkSession, root: str, base: FlightStore | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self._base_batch = None if base is None else base.committed_batch()
        self._committed = _UNKNOWN
        self._attempts: dict[int, str] = {}
        self._committed_attempts: dict[int, str] = {}
        self._state_batches: set[int] = set()

    def path(self, table: str, batch: int | None = None, attempt: str | None = None) -> str:
        base = f"{self.root}/{table}"
        if batch is None:
            return base
        return f"{base}/{BATCH}={batch}" + ("" if attempt is None else f"/{ATTEMPT}={attempt}")

    def attempt(self, batch: int) -> str:
        """This writer's attempt id for ``batch`` (new on first use)."""
        return self._attempts.setdefault(batch, new_attempt_id())

    def begin(self, batch: int | None = None) -> int:
        """Start a new attempt of ``batch`` (default: the next batch) and return its number.

        Whatever an earlier, uncommitted attempt wrote stays unread.
        """
        batch = self.next_batch() if batch is None else batch
        self._attempts[batch] = new_attempt_id()
        self._state_batches.discard(batch)
        return batch

    # -- reading -----------------------------------------------------------

    def _read_own(self, table: str) -> DataFrame | None:
        schema = _with_keys(TABLE_SCHEMAS[table]) if table in TABLE_SCHEMAS else None
        try:
            reader = self.spark.read if schema is None else self.spark.read.schema(schema)
            return reader.parquet(self.path(table))
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return None if schema is None else self.spark.createDataFrame([], schema)

    def _read_all(self, table: str) -> DataFrame | None:
        own = self._read_own(table)
        if self.base is None or self._base_batch is None:
            return own
        inherited = self.base._read_all(table)
        if inherited is not None:
            inherited = inherited.where(F.col(BATCH) <= self._base_batch)
        if own is None or inherited is None:
            return own if inherited is None else inherited
        return inherited.unionByName(own, allowMissingColumns=True)

    def _read(self, table: str) -> DataFrame:
        """Every attempt ever written to a table (committed or not), with batch and
        attempt; for a fork, the base's batches up to the fork point as well."""
        rows = self._read_all(table)
        if rows is None:
            raise ValueError(f"{self.root} has no table {table}")
        return rows

    def committed_pairs(self) -> DataFrame:
        """(batch, attempt) of every committed batch."""
        return self._read("commits").select(*KEYS)

    def committed_batches(self) -> DataFrame:
        return self.committed_pairs()

    def committed_batch(self) -> int | None:
        """Highest committed batch number, or None for a store never published to."""
        if self._committed is _UNKNOWN:
            row = self._read("commits").agg(F.max(BATCH).alias("n")).first()
            self._committed = None if row is None or row["n"] is None else int(row["n"])
        return self._committed

    def fork(self, root: str) -> FlightStore:
        """A new store at ``root`` that starts from this store's committed state.

        The fork reads this store's files up to its current committed batch
        and writes only under its own root, so forking copies nothing and this
        store is never changed by the fork.
        """
        return FlightStore(self.spark, root, base=self)

    def next_batch(self) -> int:
        last = self.committed_batch()
        return 0 if last is None else last + 1

    def _inherits(self, batch: int) -> bool:
        """True when ``batch`` belongs to the base store this store was forked from."""
        return self._base_batch is not None and batch <= self._base_batch and batch not in self._attempts

    def _attempt_of(self, batch: int) -> str | None:
        """The attempt to read for ``batch``: this writer's own, else the committed one."""
        if self._inherits(batch):
            return self.base._attempt_of(batch)
        if batch in self._attempts:
            return self._attempts[batch]
        if batch not in self._committed_attempts:
            row = self._read("commits").where(F.col(BATCH) == batch).select(ATTEMPT).first()
            if row is None:
                return None
            self._committed_attempts[batch] = row[ATTEMPT]
        return self._committed_attempts[batch]

    def read_batch(self, table: str, batch: int) -> DataFrame:
        """What one batch wrote to a table (this writer's attempt, or the committed one)."""
        if self._inherits(batch):
            return self.base.read_batch(table, batch)
        attempt = self._attempt_of(batch)
        if attempt is None:
            raise ValueError(f"batch {batch} of {self.root} has no attempt to read")
        return self.spark.read.parquet(self.path(table, batch, attempt))

    def _visible(self, rows: DataFrame, through: int | None = None) -> DataFrame:
        """Rows of committed attempts, plus this writer's attempt of ``through``.

        The pairs are broadcast: they are few, and sorting the rows by them
        would bring each batch whole into one task.
        """
        pairs = self.committed_pairs()
        if through is not None:
            own = self.spark.createDataFrame([(through, self.attempt(through))], "batch long, attempt string")
            pairs = pairs.where(F.col(BATCH) < through).unionByName(own)
        return rows.join(F.broadcast(pairs), KEYS, "left_semi")

    def flights(self, through: int | None = None) -> DataFrame:
        """Flights rows, 16 columns: the committed ones, or those up to ``through``
        including this writer's uncommitted attempt of it."""
        return self._visible(self._read("flights"), through).select(*FLIGHTS_SCHEMA.fieldNames())

    def metrics(self) -> DataFrame:
        """The current flight_metrics table (zero rows before the first publish)."""
        last = self.committed_batch()
        if last is None:
            return self.spark.createDataFrame([], METRICS_SCHEMA)
        return self.read_batch("flight_metrics", last).select(*METRICS_SCHEMA.fieldNames())

    def verdicts(self) -> DataFrame:
        """Verdicts of every committed batch, with ``batch``."""
        return self._visible(self._read("verdicts")).drop(ATTEMPT)

    def quarantine(self) -> DataFrame:
        """Quarantined lines of every committed batch, with ``batch``."""
        return self._visible(self._read("quarantine")).drop(ATTEMPT)

    def committed_rows(self, table: str) -> DataFrame:
        """Rows of an auxiliary table (outcomes, history) from committed batches, with ``batch``."""
        return self._visible(self._read(table)).drop(ATTEMPT)

    # -- writing -----------------------------------------------------------

    def write_batch(self, table: str, batch: int, rows: DataFrame, checked: bool = True) -> None:
        """Write this writer's attempt of ``batch`` to a table (a new directory).

        Rows of flights or flight_metrics that break a declared limit raise a
        LimitError: the batch is then not committed, and no reader sees them.
        """
        schema, path = TABLE_SCHEMAS.get(table), self.path(table, batch, self.attempt(batch))
        if schema is not None:
            rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        if checked and table in FAULTS:
            write_within_limits(table, rows, path)
        else:
            rows.write.mode("errorifexists").parquet(path)

    def write_verdicts(self, batch: int, verdicts: DataFrame) -> None:
        self.write_batch("verdicts", batch, verdicts)

    def write_quarantine(self, batch: int, lines: DataFrame) -> None:
        self.write_batch("quarantine", batch, lines)

    def write_flights(self, batch: int, rows: DataFrame) -> None:
        self.write_batch("flights", batch, rows)

    def commit(
        self,
        batch: int,
        metrics: DataFrame,
        source: str | None = None,
        source_batch: int | None = None,
    ) -> None:
        """Publish the flight_metrics version of ``batch``, then mark the attempt committed.

        ``source`` and ``source_batch`` name the stream and micro-batch that
        produced the batch, so a replayed micro-batch can see it already landed.
        """
        self.write_batch("flight_metrics", batch, metrics)
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
        marker = self.spark.range(1).select(
            F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz").alias("committed_at"),
            F.lit(source).cast("string").alias("source"),
            F.lit(source_batch).cast("bigint").alias("source_batch"),
        )
        self.write_batch("commits", batch, marker)
        self._committed_attempts[batch] = self.attempt(batch)
        self._committed = batch if self._committed in (_UNKNOWN, None) else max(self._committed, batch)

    def committed_source_batch(self, source: str, source_batch: int) -> bool:
        """True when micro-batch ``source_batch`` of stream ``source`` already committed."""
        done = self._read("commits").where((F.col("source") == source) & (F.col("source_batch") == source_batch))
        return done.limit(1).count() > 0

    def exists(self) -> bool:
        return self.committed_batch() is not None

    def _has_state(self, batch: int) -> bool:
        if batch in self._state_batches:
            return True
        attempt = self._attempt_of(batch)
        if attempt is None:
            return False
        found = self._read("summary_totals").where((F.col(BATCH) == batch) & (F.col(ATTEMPT) == attempt))
        return found.limit(1).count() > 0

    def advance_summary(self, batch: int) -> tuple[DataFrame, DataFrame]:
        """Summary state (totals, destinations) after ``batch``, written beside it.

        Merges the batch's flights rows into the state of the last committed
        batch; only a store without state (new, or adopted from existing
        tables) pays one scan of its whole history.
        """
        from contrail.operators.state import initial_state, merge_state

        previous = self.committed_batch()
        if previous is not None and self._has_state(previous):
            totals, destinations, known = self.summary_state()
            state = merge_state(totals, destinations, known, self.read_batch("flights", batch))
        else:
            state = initial_state(self.flights(through=batch))
        self.write_batch("summary_transponders", batch, state.new_transponders)
        self.write_batch("summary_destinations", batch, state.destinations)
        self.write_batch("summary_totals", batch, state.totals)
        self._state_batches.add(batch)
        return self.read_batch("summary_totals", batch), self.read_batch("summary_destinations", batch)

    def summary_state(self) -> tuple[DataFrame, DataFrame, DataFrame] | None:
        """Committed summary state: totals, destinations and the known transponders,
        or None when the store has none yet."""
        previous = self.committed_batch()
        if previous is None or not self._has_state(previous):
            return None
        known = self._visible(self._read("summary_transponders")).select("icao")
        return (
            self.read_batch("summary_totals", previous),
            self.read_batch("summary_destinations", previous),
            known,
        )

    def seed(self, flights: DataFrame, metrics: DataFrame) -> int:
        """Publish an existing history and snapshot table as the next batch.

        The history's summary state is built here, once, so later loads only
        merge their own rows. The rows are taken over as they are.
        """
        batch = self.begin()
        self.write_batch("flights", batch, flights, checked=False)
        self.advance_summary(batch)
        self.commit(batch, metrics)
        return batch


def consolidate(store: FlightStore, new_root: str, target_rows_per_file: int = 5_000_000) -> FlightStore:
    """Write the committed contents of ``store`` as a fresh store at ``new_root``.

    A store that has taken many batches (a stream runs one per micro-batch)
    holds one directory per batch in every table, and every read lists them.
    The new store holds everything in batch 0: the flights rewritten into
    files of about ``target_rows_per_file`` rows, the summary state (with the
    known transponders as one table), the current flight_metrics, every
    verdict and every commit marker (so streams that wrote to the old store
    still recognise their committed micro-batches). Nothing is removed from
    the old store; switch readers and writers to the new root.
    """
    spark = store.spark
    fresh = FlightStore(spark, new_root)
    if fresh.exists():
        raise ValueError(f"{new_root} already holds a store")
    state = store.summary_state()
    if state is None:
        raise ValueError(f"{store.root} keeps no summary state to carry over")
    totals, destinations, known = state
    attempt = fresh.attempt(0)
    (
        store.flights()
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", target_rows_per_file)
        .parquet(fresh.path("flights", 0, attempt))
    )
    fresh.write_batch("summary_transponders", 0, known)
    fresh.write_batch("summary_destinations", 0, destinations)
    fresh.write_batch("summary_totals", 0, totals)
    fresh.write_batch("verdicts", 0, store.verdicts().drop(BATCH))
    fresh.write_batch("flight_metrics", 0, store.metrics())
    fresh.write_batch("commits", 0, store._visible(store._read("commits")).drop(*KEYS))
    fresh._committed = 0
    fresh._committed_attempts[0] = attempt
    fresh._state_batches.add(0)
    return fresh
