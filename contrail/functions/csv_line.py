"""Column expressions that split one landed text line into its fields.

A line is split at commas outside double quotes. A field enclosed in double
quotes loses them and each doubled quote inside becomes one quote; an
unquoted ``\\N`` is NULL; every other field, empty ones included, is kept as
its exact text. Everything runs as built-in Spark SQL expressions.

Where the escape is a backslash, one stands before each quote and backslash
inside quotes instead; outside quotes it is an ordinary character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: runs of plain characters and quoted spans; a quote left open runs
# to the end of the line. Every match starts at the comma before its field, so
# an empty leading field cannot swallow the comma after it.
_FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+"|"[^"]*+\z)*+)'

DOUBLED, BACKSLASH = '"', "\\"
#: What is inside quotes where a backslash escapes the character after it.
_ESCAPED = r'(?:[^"\\]++|\\(?s:.))*+'
_ESCAPED_FIELD_PATTERN = rf',((?:[^,"]++|"{_ESCAPED}"|"{_ESCAPED}\\?\z)*+)'
_ESCAPED_LINE = rf'(?:[^"]*+"{_ESCAPED}")*+[^"]*+\z'

# The NULL marker of the load format.
NULL_MARKER = "\\N"


def strip_final_cr(text: Column) -> Column:
    """Drop one trailing carriage return, as left by CRLF line ends."""
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def split_fields(line: Column, escape: str = DOUBLED) -> Column:
    """Raw fields of a line, quotes still in place, as array<string>."""
    pattern = _FIELD_PATTERN if escape == DOUBLED else _ESCAPED_FIELD_PATTERN
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(pattern), 1)


def field_value(raw: Column, escape: str = DOUBLED) -> Column:
    """Value of one raw field: unquoted, NULL marker mapped to NULL."""
    inner = raw.substr(F.lit(2), F.length(raw) - 2)
    if escape == DOUBLED:
        enclosed = (F.length(raw) >= 2) & raw.startswith('"') & raw.endswith('"')
        plain = F.replace(inner, F.lit('""'), F.lit('"'))
    else:
        enclosed = raw.rlike(rf'\A"{_ESCAPED}"\z')
        plain = F.regexp_replace(inner, r"\\((?s:.))", "$1")
    return F.when(enclosed, plain).when(raw == F.lit(NULL_MARKER), F.lit(None).cast("string")).otherwise(raw)


def open_after(line: Column, opened: bool, escape: str = DOUBLED) -> Column:
    """Whether a quote is open at the end of a line, given whether one was at its start."""
    if escape == DOUBLED:
        odd = (F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2 == 1
        return odd != F.lit(opened)
    return ~line.rlike(rf'\A{_ESCAPED}"{_ESCAPED_LINE}' if opened else rf"\A{_ESCAPED_LINE}")
