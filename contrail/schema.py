"""Schemas and declared limits of the flight tables.

The landing file carries 16 text fields bound by position to the columns of
``flights``. The limits below are the column declarations that decide whether
a landed line may be stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# Text columns of a flights row, in file order, with their character limits.
TEXT_COLUMNS = ["callsign", "number", "icao24", "registration", "typecode", "origin", "destination"]
TEXT_LIMITS = {
    "callsign": 20,
    "number": 20,
    "icao24": 20,
    "registration": 20,
    "typecode": 20,
    "origin": 4,
    "destination": 4,
}
TIME_COLUMNS = ["firstseen", "lastseen"]
DATE_COLUMNS = ["day"]
NUMBER_COLUMNS = ["latitude_1", "longitude_1", "altitude_1", "latitude_2", "longitude_2", "altitude_2"]

# The 16 fields of a landed line, in position order.
FIELD_NAMES = TEXT_COLUMNS + TIME_COLUMNS + DATE_COLUMNS + NUMBER_COLUMNS
REQUIRED_COLUMNS = TIME_COLUMNS + DATE_COLUMNS

# Range of the stored TIMESTAMP type, inclusive.
TIMESTAMP_MIN = dt.datetime(1970, 1, 1, 0, 0, 1)
TIMESTAMP_MAX = dt.datetime(2038, 1, 19, 3, 14, 7)

# Snapshot key of the current summary row.
CURRENT_SNAPSHOT_ID = 1

# Default refresh time used when none is injected.
DEFAULT_AS_OF = dt.datetime(2024, 2, 1, 0, 0, 0)


def _field_type(name: str) -> T.DataType:
    if name in TIME_COLUMNS:
        return T.TimestampNTZType()
    if name in DATE_COLUMNS:
        return T.DateType()
    if name in NUMBER_COLUMNS:
        return T.DoubleType()
    return T.StringType()


FLIGHTS_SCHEMA = T.StructType(
    [T.StructField(n, _field_type(n), n not in REQUIRED_COLUMNS) for n in FIELD_NAMES]
)

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType(), False),
        T.StructField("row_count", T.LongType(), True),
        T.StructField("last_transponder_seen_at", T.TimestampNTZType(), True),
        T.StructField("count_of_unique_transponders", T.LongType(), True),
        T.StructField("most_popular_destination", T.StringType(), True),
        T.StructField("updated_at", T.TimestampNTZType(), True),
    ]
)

# A landed object's lines: the unit every reader produces and every parser takes.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("uri", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("text", T.StringType(), False),
    ]
)
