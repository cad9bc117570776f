"""Grouping keys for codes and transponders.

Codes are compared without regard to case: they are folded to upper case by
Unicode case mapping, which keeps accents (É stays distinct from E) and keeps
spaces. Folding to a plain string key keeps hash aggregation available.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_key(code: Column) -> Column:
    """Case-folded grouping key; NULL stays NULL and '' stays ''."""
    return F.upper(code)


def nonblank(code: Column) -> Column:
    """The code unless it is NULL or exactly ''; spaces are not blank."""
    return F.when(code != F.lit(""), code)
