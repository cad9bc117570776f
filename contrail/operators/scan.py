"""Running totals over any number of ordered rows, without one task that sees them all.

Rows are dealt into ranges of their order. Each range adds up its own rows, and
what the ranges before it came to is added on top: one row for each range and
group, however many rows there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import fresh_path

_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}
#: How the total of earlier ranges and that of this one combine; a null is no value.
_COMBINED = {"sum": lambda a, b: F.coalesce(a + b, a, b), "min": F.least, "max": F.greatest}


def running(
    rows: DataFrame, order: list[str], totals: dict[str, tuple[str, Column]], by: list[str] | None = None, itself: bool = True
) -> DataFrame:
    """Add a column for each of ``totals``: the sum, min or max over this row and all before it.

    ``order`` names columns that order the rows strictly. With ``by``, rows add
    up within the group that those columns name; nulls are a group. Without
    ``itself``, only the rows before this one count, and the first has nulls.
    """
    by = by or []
    spark, path = rows.sparkSession, fresh_path(rows.sparkSession, "ranges")
    valued = rows.withColumns({f"_{name}": column for name, (_, column) in totals.items()})
    ranged = valued.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    ranged.write.parquet(path)
    placed = spark.read.schema(ranged.schema).parquet(path)

    within = Window.partitionBy("_range", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow if itself else -1)
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = placed.groupBy("_range", *by).agg(*[_AGGREGATES[kind](f"_{name}").alias(name) for name, (kind, _) in totals.items()])
    carried = ends.select(
        F.col("_range").alias("_in"), *[F.col(c).alias(f"_by_{c}") for c in by],
        *[_AGGREGATES[kind](name).over(earlier).alias(f"_before_{name}") for name, (kind, _) in totals.items()],
    )
    same = reduce(lambda a, c: a & F.col(c).eqNullSafe(F.col(f"_by_{c}")), by, F.col("_range") == F.col("_in"))
    summed = placed.withColumns({f"_{name}": _AGGREGATES[kind](f"_{name}").over(within) for name, (kind, _) in totals.items()})
    return summed.join(carried, same).select(
        *[F.col(c) for c in rows.columns],
        *[_COMBINED[kind](F.col(f"_before_{name}"), F.col(f"_{name}")).alias(name) for name, (kind, _) in totals.items()],
    )
