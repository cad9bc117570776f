"""Physical plans: narrow scans, hash aggregation, no Python in the hot path."""

from __future__ import annotations

import re

from contrail import jobs
from contrail.operators import records, summary
from contrail.operators.multiline import whole_records
from contrail.plans.store import FlightStore


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_reads_three_columns_with_hash_aggregates(spark, data_dir):
    plan = _plan(summary.summarize(jobs.flights_table(spark, f"{data_dir}/sf0.01")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans, plan
    for scan in scans:
        schema = scan.split("ReadSchema: ")[1].strip()
        fields = {f.split(":")[0] for f in schema[len("struct<"):-1].split(",")}
        assert fields <= {"lastseen", "icao24", "destination"}, schema
    assert "SortAggregate" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "TakeOrderedAndProject" in plan
    assert "Sort [" not in plan


def test_parse_is_one_codegen_projection_without_python(spark, data_dir):
    plan = _plan(records.checked_records(jobs.lines_table(spark, f"{data_dir}/sf0.01")))
    assert plan.count("regexp_extract_all") == 1
    assert "Python" not in plan and "Exchange" not in plan


def test_violation_filter_does_not_copy_the_parse(spark, data_dir):
    plan = _plan(records.record_violations(jobs.lines_table(spark, f"{data_dir}/sf0.01")))
    assert plan.count("regexp_extract_all") == 1


def test_verdicts_aggregate_partially_before_the_shuffle(spark, data_dir):
    plan = _plan(records.file_verdicts(jobs.lines_table(spark, f"{data_dir}/sf0.01")))
    assert "partial_count" in plan and "SortAggregate" not in plan


def test_eligibility_filter_reaches_the_scan(spark, data_dir):
    lines = jobs.lines_table(spark, f"{data_dir}/sf0.01")
    plan = _plan(records.judged_lines(lines.where(records.is_eligible(lines["uri"]))))
    assert "PushedFilters: [IsNotNull(uri), StringEndsWith(uri,.csv)]" in plan


def test_rows_of_a_batch_are_not_sorted_into_one_task(spark, data_dir, scratch):
    store = FlightStore(spark, scratch)
    store.seed(jobs.flights_table(spark, f"{data_dir}/sf0.001"), jobs.metrics_table(spark, f"{data_dir}/sf0.001"))
    batch = store.begin()
    store.write_flights(batch, store.flights())
    for rows in (store.flights(), store.flights(through=batch)):
        plan = _plan(rows)
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_records_of_one_line_are_not_grouped(spark, data_dir):
    plan = _plan(whole_records(jobs.lines_table(spark, f"{data_dir}/sf0.001")))
    grouped = re.findall(r"(\w*Aggregate)\(keys=\[uri#\d+, record#\d+", plan)
    # Only the lines of longer records are brought together, in one partial and one final step.
    assert grouped == ["ObjectHashAggregate"] * 2, plan
    assert "SortMergeJoin" not in plan
