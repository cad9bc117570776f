"""Daily summaries: equal to a fresh summary of every day, renewed only where rows came in."""

from __future__ import annotations

import datetime as dt

import pytest

from contrail import jobs
from contrail.plans import daily

from .helpers import assert_same, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_days_match_reference_sql(spark, data_dir, scale):
    tables_dir = f"{data_dir}/{scale}"
    assert_same(daily.summarize_days(jobs.flights_table(spark, tables_dir)), daily.DAILY_SUMMARIES_SQL, tables_dir, ["flights"])


def test_only_days_with_new_rows_are_renewed(spark, data_dir, scratch):
    tables_dir = f"{data_dir}/sf0.001"
    store = jobs.adopt_tables(spark, tables_dir, scratch)
    kept = jobs.daily_summary_upkeep(spark, tables_dir, store)
    fresh = daily.summarize_days(store.flights())
    assert spark_rows(kept.drop("updated_at")) == spark_rows(fresh.drop("updated_at"))
    loaded = {r.day for r in store.committed_rows("flights").where("batch = 2").select("day").distinct().collect()}
    renewed = {r.day for r in kept.collect() if r.updated_at == dt.datetime(2024, 2, 2)}
    assert loaded and renewed == loaded
    # Without new rows, nothing changes, and later loads still find the overall summary's state.
    daily.refresh_days(store, dt.datetime(2024, 2, 3))
    assert spark_rows(daily.daily_summaries(store)) == spark_rows(kept)
    assert store.summary_state()[0].first().row_count == store.flights().count()
