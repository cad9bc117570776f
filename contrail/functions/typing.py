"""Column expressions that type landed text fields.

Times are wall-clock: the first 19 characters must read
``YYYY-MM-DD HH:MM:SS``; any fraction or offset after them is cut off, never
applied, so the session time zone cannot change a value. Numbers accept plain,
short and exponent notation and must be finite.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.schema import TIMESTAMP_MAX, TIMESTAMP_MIN

_TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER_SHAPE = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def text_prefix(text: Column, n: int) -> Column:
    """The first ``n`` characters."""
    return F.substring(text, 1, n)


def wallclock_timestamp(text: Column) -> Column:
    """timestamp_ntz of the first 19 characters, or NULL if they are not a real time."""
    head = text_prefix(text, 19)
    return F.when(head.rlike(_TIMESTAMP_SHAPE), head.try_cast("timestamp_ntz"))


def calendar_date(text: Column) -> Column:
    """date of the first 10 characters, or NULL if they are not a real date."""
    head = text_prefix(text, 10)
    return F.when(head.rlike(_DATE_SHAPE), head.try_cast("date"))


def blank_to_null(text: Column) -> Column:
    """An empty field is NULL rather than a value."""
    return F.nullif(text, F.lit(""))


def finite_double(text: Column) -> Column:
    """double of a decimal or exponent number with a finite value; NULL otherwise
    (an empty field included)."""
    text = blank_to_null(text)
    value = text.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(text.rlike(_NUMBER_SHAPE) & finite, value)


def present(text: Column) -> Column:
    """True when a field holds something: neither NULL nor ''."""
    return text.isNotNull() & (text != F.lit(""))


def wallclock_literal(value: dt.datetime | str | None) -> Column:
    """A timestamp_ntz literal built from text, so no time zone touches it.

    None stands for now: the current UTC time in whole seconds.
    """
    if value is None:
        value = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def in_timestamp_range(ts: Column) -> Column:
    """True when a time fits the stored TIMESTAMP range."""
    return (ts >= wallclock_literal(TIMESTAMP_MIN)) & (ts <= wallclock_literal(TIMESTAMP_MAX))
