"""Brute-force checks: the Spark tokenizer and typing against plain Python versions
of the same rules, on random lines (made up for the test)."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

from pyspark.sql import functions as F

from contrail.functions.typing import calendar_date, finite_double, wallclock_timestamp
from contrail.operators import records
from contrail.schema import FIELD_NAMES, LINES_SCHEMA


def split_line(line: str) -> list[str]:
    """Commas outside double quotes split; a quote toggles being inside quotes."""
    fields, current, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    return fields


def field_value(raw: str):
    if len(raw) >= 2 and raw.startswith('"') and raw.endswith('"'):
        return raw[1:-1].replace('""', '"')
    return None if raw == "\\N" else raw


def reference_records(uri: str, lines: list[str]):
    out = []
    for no, text in enumerate(lines, start=1):
        line = text[:-1] if text.endswith("\r") else text
        if no == 1 or line == "":
            continue
        raw = split_line(line)
        values = [field_value(r) for r in raw[:16]] + [None] * max(0, 16 - len(raw))
        out.append((uri, no, len(raw), *values))
    return out


ALPHABET = ['a', 'B', ',', ',', '"', '"', '\\', 'N', ' ', '\r', 'É', '1', '.', '-', 'e']


def test_tokenizer_matches_python_rules(spark):
    rng = random.Random(20240101)
    lines = ["header"] + ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    lines += ['"a,b",""', '\\N,"\\N",', ',,,', '"open,quote', 'x"y,z', '"', '""""', "\r", "a\r\r"]
    df = spark.createDataFrame([("s3://b/r.csv", i, t) for i, t in enumerate(lines, start=1)], LINES_SCHEMA)
    got = sorted(records.read_records(df).collect(), key=lambda r: r.line_no)
    want = reference_records("s3://b/r.csv", lines)
    assert [tuple(r) for r in got] == want
    assert [c for c in records.read_records(df).columns[3:]] == FIELD_NAMES


NUMBER = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")


def reference_double(text):
    if text is None or not NUMBER.fullmatch(text):
        return None
    value = float(text)
    return value if math.isfinite(value) else None


def reference_timestamp(text):
    head = text[:19]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", head):
        return None
    try:
        return dt.datetime.strptime(head, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def reference_date(text):
    head = text[:10]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head):
        return None
    try:
        return dt.datetime.strptime(head, "%Y-%m-%d").date()
    except ValueError:
        return None


def test_typing_matches_python_rules(spark):
    rng = random.Random(7)
    digits = "0123456789"
    numbers = ["".join(rng.choice(digits + "+-.eE") for _ in range(rng.randint(1, 8))) for _ in range(1500)]
    numbers += ["1e999", "-1e999", "1e-999", "NaN", "inf", "0x10", "1_0", "٣"]
    times = []
    for _ in range(1500):
        y, mo, d = rng.randint(1000, 2999), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, s = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
        tail = rng.choice(["", "+00:00", ".5-05:00", "Z", ".999999"])
        times.append(f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}{tail}")
    times += ["2024-02-29 00:00:00", "2023-02-29 00:00:00", "2019-01-01T00:00:00", "2019-1-01 00:00:00"]
    df = spark.createDataFrame([(n, t) for n, t in zip(numbers, times)], "n string, t string")
    got = df.select(
        "n", "t",
        finite_double(F.col("n")).alias("dn"),
        wallclock_timestamp(F.col("t")).alias("ts"),
        calendar_date(F.col("t")).alias("d"),
    ).collect()
    for r in got:
        assert r.dn == reference_double(r.n), r.n
        assert r.ts == reference_timestamp(r.t), r.t
        assert r.d == reference_date(r.t), r.t


def test_summary_ignores_row_order_and_partitioning(spark, data_dir, scratch):
    from contrail.operators import summary
    from contrail.schema import FLIGHTS_SCHEMA

    flights = spark.read.parquet(f"{data_dir}/odd/flights.parquet").select(*FLIGHTS_SCHEMA.fieldNames())
    # Force a tie at the top: add rows for a code that matches the leader's count.
    top = summary.destination_counts(flights).orderBy(*summary.leader_order()).first()
    rival = "AAAA" if top.destination is None or top.destination > "AAAA" else "ZZZZ"
    extra = flights.limit(top.flights).withColumn("destination", F.lit(rival))
    tied = flights.unionByName(extra)
    reference = summary.summarize(tied).collect()
    # Equal counts: the smaller code wins, NULL after every string.
    expected = rival if top.destination is None else min(top.destination, rival)
    assert reference[0].most_popular_destination == expected
    split = f"{scratch}/split"
    tied.orderBy(F.rand(3)).repartition(11).write.parquet(split)
    variants = [
        tied.repartition(7),
        tied.orderBy(F.rand(1)),
        tied.coalesce(1),
        spark.read.parquet(split),
    ]
    for variant in variants:
        assert summary.summarize(variant).collect() == reference
        assert sorted(summary.destination_counts(variant).collect(), key=str) == sorted(
            summary.destination_counts(tied).collect(), key=str)
