"""Records with line breaks against a parser that reads each file in one pass. All files are made up for the tests."""

from __future__ import annotations

import random

import pytest

from contrail.functions.csv_line import BACKSLASH, DOUBLED
from contrail.operators.multiline import whole_records
from contrail.operators.records import judged_lines
from contrail.plans.ingest import load_landed
from contrail.plans.store import FlightStore
from contrail.sources.landing import UNREADABLE, read_landing

FIELDS = ["A\nB", 'say "hi"', "back\\slash\\", "", "a,b", "\\", '"', "\n", "é\r\nx", "plain"]
TIMES = ["2024-01-31 00:00:00", "2024-01-31 01:00:00", "2024-01-31"]


def written(field: str | None, escape: str) -> str:
    if field is None:
        return "\\N"
    return '"' + (field.replace('"', '""') if escape == DOUBLED else field.replace("\\", "\\\\").replace('"', '\\"')) + '"'


def records_of(data: str, escape: str) -> list[str]:
    """One pass over the characters of a file."""
    out, record, inside, skip = [], "", False, False
    for c in data:
        if c == "\n" and not inside:
            out.append(record)
            record = ""
            continue
        record += c
        if skip:
            skip = False
        elif c == "\\" and inside and escape == BACKSLASH:
            skip = True
        elif c == '"':
            inside = not inside
    return [*out, UNREADABLE] if inside else [*out, record] if record else out


@pytest.mark.parametrize("escape", [DOUBLED, BACKSLASH])
@pytest.mark.parametrize("split_bytes", [None, 37])
def test_files_cut_anywhere_give_the_same_records(spark, tmp_path, escape, split_bytes):
    dice, expected = random.Random(8), {}
    for k in range(4):
        rows = [[dice.choice([*FIELDS, None]) for _ in range(dice.randrange(1, 5))] for _ in range(25)]
        data = "head\n" + "".join(",".join(written(f, escape) for f in row) + "\n" for row in rows)
        data += {1: '"never closed\nto the end\n', 2: "no end", 3: 'odd "quote\\" in\nside" x\n'}.get(k, "")
        path = tmp_path / f"b/{k}.csv"
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(data.encode())
        expected |= {(f"s3://b/{k}.csv", i): r for i, r in enumerate(records_of(data, escape), 1)}
    got = whole_records(read_landing(spark, str(tmp_path), split_bytes=split_bytes), escape).collect()
    assert {(r.uri, r.line_no): r.text for r in got} == expected


@pytest.mark.parametrize("escape", [DOUBLED, BACKSLASH])
def test_fields_come_back_as_they_were(spark, escape):
    rows = [[*(FIELDS[i:] + FIELDS[:i])[:6], None, *TIMES, *["1.5"] * 6] for i in range(len(FIELDS))]
    lines = spark.createDataFrame([("s3://b/a.csv", i, ",".join(written(f, escape) for f in r)) for i, r in enumerate(rows, 2)], "uri string, line_no long, text string")
    got = sorted(judged_lines(lines, escape).collect(), key=lambda r: r.line_no)
    names = ["callsign", "number", "icao24", "registration", "typecode", "origin", "destination"]
    assert [[r[n] for n in names] for r in got] == [r[:7] for r in rows]


def test_record_over_too_many_lines_gets_its_object_rejected(spark, scratch):
    good = ",,,,,,," + ",".join(TIMES) + ",,,,,,"
    texts = {"long": ["h", good, '"' + "x", *"abcde", '"' + good], "short": ["h", good, '"a', 'b"' + good]}
    lines = spark.createDataFrame([(f"s3://b/{k}.csv", i, t) for k, v in texts.items() for i, t in enumerate(v, 1)], "uri string, line_no long, text string")
    report = load_landed(spark, FlightStore(spark, scratch), whole_records(lines, most_lines=5)).report
    assert sorted(map(tuple, report.collect())) == [("s3://b/long.csv", False, 0), ("s3://b/short.csv", True, 2)]
