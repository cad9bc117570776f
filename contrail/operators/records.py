"""From landed lines to typed, validated flight records.

Input everywhere is a DataFrame of landed lines ``(uri, line_no, text)``, as
produced by :mod:`contrail.sources.landing` from files or read from a table of
lines. Each function is a narrow projection or one aggregation keyed by
object, so a whole landing batch is parsed in a single scan stage and judged
with one partial-plus-final aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.functions.csv_line import DOUBLED, field_value, split_fields, strip_final_cr
from contrail.functions.typing import (
    calendar_date,
    finite_double,
    in_timestamp_range,
    present,
    wallclock_timestamp,
)
from contrail.schema import (
    DATE_COLUMNS,
    FIELD_NAMES,
    FLIGHTS_SCHEMA,
    NUMBER_COLUMNS,
    REQUIRED_COLUMNS,
    TEXT_COLUMNS,
    TEXT_LIMITS,
    TIME_COLUMNS,
)

FIELD_COUNT = len(FIELD_NAMES)


def is_eligible(uri: Column) -> Column:
    """Objects the load accepts: keys ending in '.csv', case-sensitive, under any prefix."""
    return uri.endswith(".csv")


def _split_lines(lines: DataFrame, escape: str = DOUBLED) -> DataFrame:
    """Every line with ``is_data`` and its raw fields.

    The header (line 1) is never data whatever it says; one final CR is
    removed and lines left empty are skipped.
    """
    line = strip_final_cr(F.col("text"))
    return lines.select(
        "uri",
        "line_no",
        ((F.col("line_no") > 1) & (line != F.lit(""))).alias("is_data"),
        split_fields(line, escape).alias("raw"),
    )


def _bind_fields(escape: str = DOUBLED) -> list[Column]:
    return [
        F.size("raw").cast("int").alias("n_fields"),
        *[field_value(F.get(F.col("raw"), i), escape).alias(name) for i, name in enumerate(FIELD_NAMES)],
    ]


def read_records(lines: DataFrame) -> DataFrame:
    """One row per data line: uri, line_no, n_fields and the 16 text fields.

    Fields bind by position; missing fields are NULL, fields past the 16th
    are dropped. Repeated lines stay, each with its own line_no.
    """
    return _split_lines(lines).where("is_data").select("uri", "line_no", *_bind_fields())


def typed_columns(prefix: str = "") -> list[Column]:
    """The 16 flights columns typed from text fields named ``prefix + column``."""
    cols = []
    for name in FIELD_NAMES:
        src = F.col(prefix + name)
        if name in TIME_COLUMNS:
            cols.append(wallclock_timestamp(src).alias(name))
        elif name in DATE_COLUMNS:
            cols.append(calendar_date(src).alias(name))
        elif name in NUMBER_COLUMNS:
            cols.append(finite_double(src).alias(name))
        else:
            cols.append(src.alias(name))
    return cols


def type_records(records: DataFrame) -> DataFrame:
    """Typed flights rows (uri, line_no, 16 columns) from :func:`read_records` output."""
    return records.select("uri", "line_no", *typed_columns())


def _reasons(text_prefix: str, typed_prefix: str) -> Column:
    """Sorted distinct violation reasons of a record, from its text and typed columns."""
    checks: list[Column] = [
        F.when(F.col("n_fields") != FIELD_COUNT, F.lit("field_count")),
    ]
    for name in TEXT_COLUMNS:
        checks.append(
            F.when(F.length(F.col(text_prefix + name)) > TEXT_LIMITS[name], F.lit(f"{name}:too_long"))
        )
    for name in REQUIRED_COLUMNS:
        text, typed = F.col(text_prefix + name), F.col(typed_prefix + name)
        checks.append(F.when(~present(text), F.lit(f"{name}:missing")))
        checks.append(F.when(present(text) & typed.isNull(), F.lit(f"{name}:invalid")))
    for name in TIME_COLUMNS:
        typed = F.col(typed_prefix + name)
        checks.append(F.when(typed.isNotNull() & ~in_timestamp_range(typed), F.lit(f"{name}:out_of_range")))
    for name in NUMBER_COLUMNS:
        text, typed = F.col(text_prefix + name), F.col(typed_prefix + name)
        checks.append(F.when(present(text) & typed.isNull(), F.lit(f"{name}:invalid")))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))


_TYPED = "t_"


def judged_lines(lines: DataFrame, escape: str = DOUBLED) -> DataFrame:
    """Every line typed and judged in one projection.

    Columns: uri, line_no, is_data, the 16 typed flights columns and
    ``reasons`` (sorted; empty when the line may be stored). Header and
    skipped lines stay, flagged ``is_data = false``, so one scan serves the
    verdicts (header-only objects included), the load and the quarantine.
    """
    fields = _split_lines(lines, escape).select("uri", "line_no", "is_data", *_bind_fields(escape))
    typed = fields.select("*", *[c.alias(_TYPED + n) for c, n in zip(typed_columns(), FIELD_NAMES)])
    return typed.select(
        "uri",
        "line_no",
        "is_data",
        *[F.col(_TYPED + n).alias(n) for n in FIELD_NAMES],
        _reasons("", _TYPED).alias("reasons"),
    )


def checked_records(lines: DataFrame) -> DataFrame:
    """Data lines only, typed and judged (see :func:`judged_lines`)."""
    return judged_lines(lines).where("is_data").drop("is_data")


def fenced(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` restricted to ``columns`` behind a one-row-per-row generator.

    A filter on a parsed column would otherwise be pushed below the parse,
    and the optimizer would substitute the whole tokenizer into the predicate
    once per reference. Filters cannot cross a generator whose output they
    read, so the parse runs once per line and the filter reads its result.
    """
    return df.select(F.inline(F.array(F.struct(*columns))))


def record_violations(lines: DataFrame) -> DataFrame:
    """uri, line_no and reasons of every data line that breaks a declared limit."""
    judged = fenced(checked_records(lines), "uri", "line_no", "reasons")
    return judged.where(F.size("reasons") > 0)


def verdicts_of(judged: DataFrame, eligible_only: bool = True) -> DataFrame:
    """Whole-object verdicts (uri, data_rows, bad_rows, accepted) from judged lines.

    One partial-plus-final aggregate keyed by uri: a hot object costs one
    partial row per task, not a skewed shuffle. ``eligible_only`` keeps the
    '.csv' objects only.
    """
    if eligible_only:
        judged = judged.where(is_eligible(F.col("uri")))
    return (
        judged.groupBy("uri")
        .agg(
            F.count_if("is_data").alias("data_rows"),
            F.count_if(F.col("is_data") & (F.size("reasons") > 0)).alias("bad_rows"),
        )
        .withColumn("accepted", F.col("bad_rows") == 0)
    )


def file_verdicts(lines: DataFrame) -> DataFrame:
    """Judge each eligible object whole: it may load only if none of its data lines
    violates a declared limit."""
    return verdicts_of(judged_lines(lines))


def flight_rows(checked: DataFrame) -> DataFrame:
    """The 16 flights columns of checked records, in table order and types."""
    return checked.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FLIGHTS_SCHEMA.fields])


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over a table named flight_lines. Tests compare
# the DataFrame operators above with these independent formulations.


def _duck_field(i: int) -> str:
    raw = f"raw[{i + 1}]"
    return (
        f"CASE WHEN length({raw}) >= 2 AND starts_with({raw}, '\"') AND ends_with({raw}, '\"') "
        f"THEN replace(substr({raw}, 2, length({raw}) - 2), '\"\"', '\"') "
        f"WHEN {raw} = '\\N' THEN NULL ELSE {raw} END"
    )


_DUCK_FIELDS_CTE = (
    "WITH src AS (SELECT uri, line_no, CASE WHEN ends_with(text, chr(13)) "
    "THEN left(text, length(text) - 1) ELSE text END AS line FROM flight_lines), "
    "data AS (SELECT uri, line_no, regexp_extract_all(',' || line, "
    "',((?:[^,\"]|\"[^\"]*\"|\"[^\"]*$)*)', 1) AS raw FROM src WHERE line_no > 1 AND line <> ''), "
    "fields AS (SELECT uri, line_no, CAST(len(raw) AS INTEGER) AS n_fields, "
    + ", ".join(f"{_duck_field(i)} AS {name}" for i, name in enumerate(FIELD_NAMES))
    + " FROM data)"
)


def _duck_typed(name: str) -> str:
    if name in TIME_COLUMNS:
        return (
            f"CASE WHEN regexp_full_match(left({name}, 19), "
            f"'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN try_strptime(left({name}, 19), '%Y-%m-%d %H:%M:%S') END"
        )
    if name in DATE_COLUMNS:
        return (
            f"CASE WHEN regexp_full_match(left({name}, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_cast(left({name}, 10) AS DATE) END"
        )
    if name in NUMBER_COLUMNS:
        return (
            f"CASE WHEN regexp_full_match({name}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(try_cast({name} AS DOUBLE)) THEN try_cast({name} AS DOUBLE) END"
        )
    return name


_DUCK_TYPED_CTE = (
    _DUCK_FIELDS_CTE
    + ", typed AS (SELECT uri, line_no, "
    + ", ".join(f"{_duck_typed(n)} AS {n}" for n in FIELD_NAMES)
    + " FROM fields)"
)


def _duck_reasons() -> str:
    checks = ["CASE WHEN f.n_fields <> 16 THEN 'field_count' END"]
    for name in TEXT_COLUMNS:
        checks.append(f"CASE WHEN length(f.{name}) > {TEXT_LIMITS[name]} THEN '{name}:too_long' END")
    for name in REQUIRED_COLUMNS:
        checks.append(f"CASE WHEN f.{name} IS NULL OR f.{name} = '' THEN '{name}:missing' END")
        checks.append(f"CASE WHEN f.{name} <> '' AND t.{name} IS NULL THEN '{name}:invalid' END")
    for name in TIME_COLUMNS:
        checks.append(
            f"CASE WHEN t.{name} < TIMESTAMP '1970-01-01 00:00:01' "
            f"OR t.{name} > TIMESTAMP '2038-01-19 03:14:07' THEN '{name}:out_of_range' END"
        )
    for name in NUMBER_COLUMNS:
        checks.append(f"CASE WHEN f.{name} <> '' AND t.{name} IS NULL THEN '{name}:invalid' END")
    return "list_sort(list_distinct(list_filter([" + ", ".join(checks) + "], lambda x: x IS NOT NULL)))"


_DUCK_CHECKED_CTE = (
    _DUCK_TYPED_CTE
    + ", checked AS (SELECT f.uri, f.line_no, "
    + _duck_reasons()
    + " AS reasons FROM fields f JOIN typed t USING (uri, line_no))"
)

LANDED_RECORDS_SQL = _DUCK_FIELDS_CTE + " SELECT * FROM fields"

TYPED_RECORDS_SQL = _DUCK_TYPED_CTE + " SELECT * FROM typed"

RECORD_VIOLATIONS_SQL = _DUCK_CHECKED_CTE + " SELECT uri, line_no, reasons FROM checked WHERE len(reasons) > 0"

FILE_VERDICTS_SQL = (
    _DUCK_CHECKED_CTE
    + ", objects AS (SELECT DISTINCT uri FROM flight_lines WHERE ends_with(uri, '.csv')) "
    "SELECT o.uri, count(c.line_no)::BIGINT AS data_rows, "
    "count(c.line_no) FILTER (WHERE len(c.reasons) > 0)::BIGINT AS bad_rows, "
    "count(c.line_no) FILTER (WHERE len(c.reasons) > 0) = 0 AS accepted "
    "FROM objects o LEFT JOIN checked c USING (uri) GROUP BY o.uri"
)
