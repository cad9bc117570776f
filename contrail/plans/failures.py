"""Why notifications failed to load, down to the first bad line of the object they name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.records import RECORD_VIOLATIONS_SQL, judged_lines
from contrail.plans.ingest import named_objects
from contrail.sources.notifications import NOTIFICATION_TARGETS_SQL, parse_notifications


def failure_causes(events: DataFrame, objects: DataFrame) -> DataFrame:
    """One row per notification that loads nothing although it should.

    Columns: msg_id, uri, cause (invalid_event, missing_object or
    rejected_object) and, for a rejected object, bad_rows, and the line_no and
    reasons of its first bad line. Messages about keys that do not end in
    '.csv' are no failures. Only the named objects are read, and each is
    reduced to one row before it meets its messages.
    """
    handled = parse_notifications(events).where(~F.col("valid") | F.col("key").endswith(".csv"))
    judged = judged_lines(named_objects(objects, handled.select("uri")))
    bad = F.col("is_data") & (F.size("reasons") > 0)
    first_bad = F.min(F.when(bad, F.struct("line_no", "reasons")))
    found = judged.groupBy("uri").agg(F.count_if(bad).alias("bad_rows"), first_bad.alias("first"))
    cause = (
        F.when(~F.col("valid"), F.lit("invalid_event"))
        .when(F.col("bad_rows").isNull(), F.lit("missing_object"))
        .when(F.col("bad_rows") > 0, F.lit("rejected_object"))
    )
    return (
        handled.join(found, "uri", "left")
        .select(
            "msg_id",
            "uri",
            cause.alias("cause"),
            F.nullif("bad_rows", F.lit(0)).alias("bad_rows"),
            F.col("first.line_no").alias("line_no"),
            F.col("first.reasons").alias("reasons"),
        )
        .where("cause IS NOT NULL")
    )


# Reference SQL (DuckDB dialect) over tables named object_events and flight_lines.
FAILURE_CAUSES_SQL = f"""
WITH n AS ({NOTIFICATION_TARGETS_SQL}),
v AS ({RECORD_VIOLATIONS_SQL}),
o AS (SELECT DISTINCT uri FROM flight_lines),
b AS (SELECT uri, count(*)::BIGINT AS bad_rows, min(line_no) AS line_no, arg_min(reasons, line_no) AS reasons
      FROM v GROUP BY uri)
SELECT n.msg_id, n.uri,
       CASE WHEN NOT n.valid THEN 'invalid_event' WHEN o.uri IS NULL THEN 'missing_object'
            ELSE 'rejected_object' END AS cause,
       b.bad_rows, b.line_no, b.reasons
FROM n LEFT JOIN o ON n.uri = o.uri LEFT JOIN b ON n.uri = b.uri
WHERE NOT n.valid OR (ends_with(n.key, '.csv') AND (o.uri IS NULL OR b.uri IS NOT NULL))
"""
