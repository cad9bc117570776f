"""Object-created notifications: which object each message names.

Bodies are parsed into Spark's VARIANT type, which keeps JSON types exactly:
a record counts only when its bucket name and key are JSON strings (a number
is not coerced into one), and the body must be a JSON object. Malformed
messages (truncated JSON, plain text, test events, empty record lists,
records without a key) come out flagged instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_PATH = "$.s3.bucket.name"
KEY_PATH = "$.s3.object.key"


def _document(body: Column) -> Column:
    """The body as a VARIANT when it is a JSON object, else NULL."""
    parsed = F.try_parse_json(body)
    return F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed)


def _string_at(doc: Column, path: str) -> Column:
    """The JSON string at ``path``, or NULL when it is missing or not a string."""
    found = F.try_variant_get(doc, path, "variant")
    return F.when(F.schema_of_variant(found) == F.lit("STRING"), F.try_variant_get(doc, path, "string"))


def object_uri(bucket: Column, key: Column) -> Column:
    return F.concat(F.lit("s3://"), bucket, F.lit("/"), key)


def parse_notifications(events: DataFrame, *kept: str) -> DataFrame:
    """One row per message: msg_id, bucket, key, uri, valid, and the ``kept`` columns of ``events``.

    Only the first record counts and its key is taken as delivered (not
    URL-decoded). Invalid messages keep their row with NULL bucket, key and uri.
    """
    doc = _document(F.col("body"))
    staged = events.select(
        "msg_id",
        _string_at(doc, "$.Records[0]" + BUCKET_PATH[1:]).alias("_bucket"),
        _string_at(doc, "$.Records[0]" + KEY_PATH[1:]).alias("_key"),
        *kept,
    )
    valid = F.col("_bucket").isNotNull() & F.col("_key").isNotNull()
    return staged.select(
        F.col("msg_id").cast("bigint").alias("msg_id"),
        F.when(valid, F.col("_bucket")).alias("bucket"),
        F.when(valid, F.col("_key")).alias("key"),
        F.when(valid, object_uri(F.col("_bucket"), F.col("_key"))).alias("uri"),
        valid.alias("valid"),
        *kept,
    )


def notification_records(events: DataFrame) -> DataFrame:
    """Every object record of every message: msg_id, record_index, bucket, key, uri.

    Keys are URL-decoded ('+' is a space, '%XX' a byte, bytes read as UTF-8).
    Records lacking a bucket name or key as strings give no row, nor do other
    messages.
    """
    records = F.try_variant_get(_document(F.col("body")), "$.Records", "array<variant>")
    exploded = events.select(
        F.col("msg_id").cast("bigint").alias("msg_id"),
        F.posexplode(records).alias("record_index", "record"),
    )
    named = exploded.select(
        "msg_id",
        F.col("record_index").cast("int").alias("record_index"),
        _string_at(F.col("record"), BUCKET_PATH).alias("bucket"),
        _string_at(F.col("record"), KEY_PATH).alias("raw_key"),
    ).where(F.col("bucket").isNotNull() & F.col("raw_key").isNotNull())
    # A '%' that starts no escape stands for itself.
    key = F.try_url_decode(F.regexp_replace(F.col("raw_key"), "%(?![0-9A-Fa-f]{2})", "%25"))
    return named.select("msg_id", "record_index", "bucket", key.alias("key"), object_uri(F.col("bucket"), key).alias("uri"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over a table named object_events.

NOTIFICATION_TARGETS_SQL = """
WITH p AS (
  SELECT msg_id,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS doc
  FROM object_events
), f AS (
  SELECT msg_id,
         CASE WHEN json_type(doc, '$.Records[0].s3.bucket.name') = 'VARCHAR'
              THEN json_extract_string(doc, '$.Records[0].s3.bucket.name') END AS b,
         CASE WHEN json_type(doc, '$.Records[0].s3.object.key') = 'VARCHAR'
              THEN json_extract_string(doc, '$.Records[0].s3.object.key') END AS k
  FROM p
)
SELECT msg_id::BIGINT AS msg_id,
       CASE WHEN b IS NOT NULL AND k IS NOT NULL THEN b END AS bucket,
       CASE WHEN b IS NOT NULL AND k IS NOT NULL THEN k END AS key,
       CASE WHEN b IS NOT NULL AND k IS NOT NULL THEN 's3://' || b || '/' || k END AS uri,
       (b IS NOT NULL AND k IS NOT NULL) AS valid
FROM f
"""

NOTIFICATION_RECORDS_SQL = """
WITH p AS (
  SELECT msg_id, body FROM object_events
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.Records') = 'ARRAY'
), r AS (
  SELECT msg_id, (i - 1)::INTEGER AS record_index,
         json_extract(body, '$.Records[' || (i - 1) || ']') AS rec
  FROM p, range(1, json_array_length(body, '$.Records')::BIGINT + 1) AS t(i)
), k AS (
  SELECT msg_id, record_index,
         CASE WHEN json_type(rec, '$.s3.bucket.name') = 'VARCHAR' THEN json_extract_string(rec, '$.s3.bucket.name') END AS bucket,
         CASE WHEN json_type(rec, '$.s3.object.key') = 'VARCHAR' THEN url_decode(replace(json_extract_string(rec, '$.s3.object.key'), '+', ' ')) END AS key
  FROM r
)
SELECT msg_id::BIGINT AS msg_id, record_index, bucket, key, 's3://' || bucket || '/' || key AS uri
FROM k WHERE bucket IS NOT NULL AND key IS NOT NULL
"""
