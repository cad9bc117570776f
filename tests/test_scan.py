"""Running totals over ranges against plain loops. Rows are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from contrail.operators.scan import running


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_equal_a_loop(spark, by):
    dice = random.Random(6)
    # One key holds most rows; a null key is a group.
    rows = [(dice.choice(["hub"] * 8 + ["a", "b", None]), i, dice.choice([None, *range(-5, 50)])) for i in range(3000)]
    df = spark.createDataFrame(dice.sample(rows, len(rows)), "key string, at long, value long").repartition(7)
    totals = {"total": ("sum", F.col("value")), "least": ("min", F.col("value")), "most": ("max", F.struct("value", "at")), "row": ("sum", F.lit(1))}
    got = {r["at"]: r for r in running(df, ["at"], totals, by).collect()}
    seen: dict = {}
    for key, at, value in rows:
        group = seen.setdefault(key if by else "all", [])
        group.append((value, at))
        known = [v for v, _ in group if v is not None]
        most = max(group, key=lambda g: (g[0] is not None, g[0] or 0, g[1]))
        r = got[at]
        assert (r.key, r.value, r.total, r.least, tuple(r.most), r.row) == (key, value, sum(known) if known else None, min(known, default=None), most, len(group))
    assert len(got) == len(rows)


def test_totals_can_leave_the_row_itself_out(spark):
    df = spark.range(50).selectExpr("id % 2 AS key", "id").repartition(5)
    got = {r.id: r.before for r in running(df, ["id"], {"before": ("sum", F.col("id"))}, ["key"], itself=False).collect()}
    assert got == {i: sum(range(i % 2, i, 2)) if i > 1 else None for i in range(50)}
