"""The summary endpoint's answer, rendered from the current snapshot row.

Exactly one row (status, body) comes back whatever flight_metrics holds: the
snapshot row id 1 is folded with a global aggregate, which yields one row for
zero or one input rows, so no join or driver round trip is needed.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.schema import CURRENT_SNAPSHOT_ID

NOT_FOUND_BODY = json.dumps(
    {"error": "No summary data available. Refresh job may not have run yet."}, separators=(",", ":")
)
INCOMPLETE_ERROR = "Snapshot row holds a NULL count."


def wallclock_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS', with '.ffffff' only when there is a fraction; 'None' for NULL.

    Built from the zone-free string form of timestamp_ntz, never from a
    session-zone formatter.
    """
    text = ts.cast("timestamp_ntz").cast("string")
    with_fraction = F.concat(
        F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0")
    )
    return F.when(ts.isNull(), F.lit("None")).when(F.length(text) > 19, with_fraction).otherwise(text)


def summary_response(metrics: DataFrame) -> DataFrame:
    """One row: status (200, 404 or 500) and the JSON body of the summary endpoint."""
    current = metrics.where(F.col("id") == CURRENT_SNAPSHOT_ID)
    folded = current.agg(
        F.count("*").alias("n"),
        F.any_value("row_count").alias("row_count"),
        F.any_value("last_transponder_seen_at").alias("last_seen"),
        F.any_value("count_of_unique_transponders").alias("transponders"),
        F.any_value("most_popular_destination").alias("destination"),
        F.any_value("updated_at").alias("updated_at"),
    )
    document = F.to_json(
        F.struct(
            F.col("row_count").cast("bigint").alias("row_count"),
            wallclock_text(F.col("last_seen")).alias("last_transponder_seen_at"),
            F.col("transponders").cast("bigint").alias("count_of_unique_transponders"),
            F.col("destination").alias("most_popular_destination"),
            wallclock_text(F.col("updated_at")).alias("last_updated"),
        ),
        {"ignoreNullFields": "false"},
    )
    error = F.to_json(F.struct(F.lit(INCOMPLETE_ERROR).alias("error")))
    incomplete = F.col("row_count").isNull() | F.col("transponders").isNull()
    return folded.select(
        F.when(F.col("n") == 0, 404).when(incomplete, 500).otherwise(200).cast("int").alias("status"),
        F.when(F.col("n") == 0, F.lit(NOT_FOUND_BODY)).when(incomplete, error).otherwise(document).alias("body"),
    )
