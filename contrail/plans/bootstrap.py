"""Create the store's tables when missing and list them with their columns.

A store is created once: its first batch publishes an empty flights table and
an empty flight_metrics table. A store that already holds data is left as it
is. The tables are then registered in the session catalog (``IF NOT EXISTS``,
never altering an existing entry) as views over the store's committed rows:
every query lists the store anew, so it sees each load whole once it is
committed, and one current snapshot. The declared NOT NULL columns are recorded
as a property, because Parquet files do not keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.plans.store import ATTEMPT, BATCH, FlightStore
from contrail.schema import CURRENT_SNAPSHOT_ID, FLIGHTS_SCHEMA, METRICS_SCHEMA

REQUIRED_PROPERTY = "contrail.required"
KEY_PROPERTY = "contrail.key"

TABLES = {
    "flights": (FLIGHTS_SCHEMA, None),
    "flight_metrics": (METRICS_SCHEMA, "id"),
}

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("required", T.BooleanType()),
    ]
)


def create_store(spark: SparkSession, store: FlightStore) -> bool:
    """Publish empty tables as the first batch of a store that has none; True if created."""
    if store.exists():
        return False
    batch = store.begin()
    store.write_flights(batch, spark.createDataFrame([], FLIGHTS_SCHEMA))
    store.commit(batch, spark.createDataFrame([], METRICS_SCHEMA))
    return True


def _committed_rows_sql(store: FlightStore, name: str, schema: T.StructType) -> str:
    """The committed rows of a store table; of flight_metrics, its newest version."""
    columns = ", ".join(f"CAST(t.`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields)
    commits = f"parquet.`{store.path('commits')}`"
    source = f"{columns} FROM parquet.`{store.path(name)}` t"
    if name == "flight_metrics":
        return f"SELECT {source} WHERE struct(t.{BATCH}, t.{ATTEMPT}) = (SELECT max(struct({BATCH}, {ATTEMPT})) FROM {commits})"
    return f"SELECT /*+ BROADCAST(c) */ {source} LEFT SEMI JOIN {commits} c ON t.{BATCH} = c.{BATCH} AND t.{ATTEMPT} = c.{ATTEMPT}"


def register_tables(spark: SparkSession, store: FlightStore, database: str) -> None:
    """Catalog entries for the store's tables, created only when missing."""
    if store.base is not None:
        raise ValueError("a fork reads another store's files: consolidate it before registering its tables")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, (schema, key) in TABLES.items():
        required = ",".join(f.name for f in schema.fields if not f.nullable)
        props = f"'{REQUIRED_PROPERTY}' = '{required}'"
        if key:
            props += f", '{KEY_PROPERTY}' = '{key}'"
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS `{database}`.`{name}` TBLPROPERTIES ({props}) "
            f"AS {_committed_rows_sql(store, name, schema)}"
        )


def list_tables(spark: SparkSession, store: FlightStore, database: str) -> DataFrame:
    """One row per column of each table: table_name, position, column_name,
    data_type, required and rows (committed rows of the table)."""
    listing = []
    for name in TABLES:
        qualified = f"{database}.{name}"
        props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES `{database}`.`{name}`").collect()}
        required = set(filter(None, props.get(REQUIRED_PROPERTY, "").split(",")))
        for position, column in enumerate(spark.catalog.listColumns(qualified), start=1):
            listing.append((name, position, column.name, column.dataType, column.name in required))
    columns = spark.createDataFrame(listing, LISTING_SCHEMA)
    counts = store.flights().agg(F.count("*")).scalar(), store.metrics().agg(F.count("*")).scalar()
    rows = F.when(F.col("table_name") == "flights", counts[0]).otherwise(counts[1])
    return columns.withColumn("rows", rows.cast("bigint"))


def bootstrap(spark: SparkSession, store_root: str, database: str = "flight_store") -> DataFrame:
    """Create missing tables, register them, and list their columns."""
    store = FlightStore(spark, store_root)
    create_store(spark, store)
    register_tables(spark, store, database)
    return list_tables(spark, store, database)


def live_status(spark: SparkSession, database: str, wave: int, bucket: str | None) -> DataFrame:
    """What SQL users see in the tables of ``database`` right now, as one row marked
    with the ``wave`` of loads (and its ``bucket``) that came before."""
    return spark.sql(
        f"""
        SELECT CAST(:wave AS INT) AS wave, CAST(:bucket AS STRING) AS bucket,
               f.flights_rows, m.current_rows, m.s.row_count, m.s.last_transponder_seen_at,
               m.s.count_of_unique_transponders, m.s.most_popular_destination, m.s.updated_at,
               CAST(date_trunc('SECOND', to_utc_timestamp(current_timestamp(), current_timezone())) AS TIMESTAMP_NTZ)
                 AS asked_at
        FROM (SELECT count(*) AS flights_rows FROM `{database}`.flights) f
        CROSS JOIN (SELECT count(*) AS current_rows,
                           first(struct(row_count, last_transponder_seen_at, count_of_unique_transponders,
                                        most_popular_destination, updated_at)) AS s
                    FROM `{database}`.flight_metrics WHERE id = {CURRENT_SNAPSHOT_ID}) m
        """,
        args={"wave": wave, "bucket": bucket},
    )
