"""The landing reader: late files, unreadable files, pieces and names that lead elsewhere."""

from __future__ import annotations

import gzip
import io
import os

import pytest
from pyspark.sql import functions as F

from contrail.plans.ingest import load_landed, load_lines_quarantined
from contrail.plans.store import FlightStore
from contrail.sources import landing
from contrail.streaming.ingest import start_landing_ingest


def _write(path, data: bytes, mtime: int | None = None) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data)
    if mtime:
        os.utime(path, (mtime, mtime))


def test_pieces_end_where_lines_do(monkeypatch):
    monkeypatch.setattr(landing, "_PIECE", 7)
    data = b"header\nfirst line\n\nlong line without an end"
    pieces = list(landing._whole_lines(io.BytesIO(data)))
    assert b"".join(pieces) == data
    assert all(p.endswith(b"\n") for p in pieces[:-1])
    rows = [(r["line_no"], r["text"]) for b in landing._batches("u", pieces, True, 0) for r in b.to_pylist()]
    assert rows == list(enumerate(["header", "first line", "", "long line without an end"], 1))


LINE = ",,,,,{},,2024-01-31 00:00:00,2024-01-31 01:00:00,2024-01-31,,,,,,\n"


def _latin1_objects(root) -> bytes:
    """A sound object and one in Latin-1, whose third line only is not UTF-8."""
    _write(root / "b/good.csv", ("h\n" + LINE.format("ÅÄ") * 3).encode())
    data = ("h\n" + LINE.format("AA") + LINE.format("ÅÄ") + LINE.format("BB") * 3).encode("latin-1")
    _write(root / "b/bad.csv", data)
    return data


@pytest.mark.parametrize("split_bytes", [None, 1, 40, 100])
def test_object_that_is_not_utf8_is_rejected_whole(spark, tmp_path, scratch, split_bytes):
    _latin1_objects(tmp_path)
    lines = landing.read_landing(spark, str(tmp_path), split_bytes=split_bytes)
    assert [(r.uri, r.line_no) for r in lines.where(lines.text == landing.UNREADABLE).collect()] == [("s3://b/bad.csv", 3)]
    store = FlightStore(spark, scratch)
    report = load_landed(spark, store, lines).report
    assert sorted(map(tuple, report.collect())) == [("s3://b/bad.csv", False, 0), ("s3://b/good.csv", True, 3)]
    assert {r.origin for r in store.flights().collect()} == {"ÅÄ"}


def test_zipped_object_that_is_not_utf8_loads_but_for_its_bad_line(spark, tmp_path, scratch):
    data = _latin1_objects(tmp_path / "plain")
    _write(tmp_path / "zipped/b/bad.csv.gz", gzip.compress(data))
    lines = landing.read_landing(spark, str(tmp_path / "zipped"), suffix=".csv.gz").withColumn("uri", F.lit("s3://b/bad.csv"))
    report = load_lines_quarantined(spark, FlightStore(spark, scratch), lines).report
    assert sorted((r.line_no, r.loaded, *r.reasons[:1]) for r in report.collect()) == [(2, True), (3, False, "day:missing"), (4, True), (5, True), (6, True)]


def test_stream_rejects_an_object_that_is_not_utf8(spark, tmp_path, scratch):
    _latin1_objects(tmp_path / "in")
    store = FlightStore(spark, scratch)
    start_landing_ingest(spark, store, str(tmp_path / "in"), str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
    assert sorted((r.uri, r.accepted) for r in store.verdicts().collect()) == [("s3://b/bad.csv", False), ("s3://b/good.csv", True)]


def test_ranges_of_any_size_give_every_line_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "_PIECE", 5)
    data = "head\n\n" + "".join(f"{'x' * (i % 13)}é{i}\n" for i in range(40)) + "no end"
    _write(tmp_path / "a.csv", data.encode())
    filesystem, base = landing._filesystem(str(tmp_path))
    size = len(data.encode())
    for step in (1, 2, 7, 50, size + 9):
        ranges = [landing.FileRange(f"{base}/a.csv", "u", s, min(s + step, size)) for s in range(0, size, step)]
        found = b"".join(p for r in ranges for p in landing._range_lines(filesystem, r))
        assert found.decode() == data


def test_stream_reads_a_late_file_with_an_older_time_once(spark, tmp_path):
    root, out, checkpoint = (tmp_path / n for n in ("in", "out", "checkpoint"))

    def run():
        lines = landing.stream_landing(spark, str(root))
        lines.writeStream.option("checkpointLocation", str(checkpoint)).trigger(availableNow=True).format("parquet").start(str(out)).awaitTermination()
        return sorted(r.uri for r in spark.read.parquet(str(out)).collect())

    _write(root / "b/first.csv", b"h\n", 2_000_000_000)
    assert run() == ["s3://b/first.csv"]
    _write(root / "b/late.csv", b"h\n", 1_000_000_000)
    _write(root / "b/first.csv", b"h\nrewritten\n", 2_000_000_100)
    assert run() == ["s3://b/first.csv", "s3://b/late.csv"]
    assert run() == ["s3://b/first.csv", "s3://b/late.csv"]


def test_names_cannot_leave_the_folder(spark, tmp_path):
    _write(tmp_path / "in/b/a.csv", b"inside\n")
    _write(tmp_path / "secret.csv", b"outside\n")
    names = spark.createDataFrame([("s3://b/a.csv",), ("s3://b//a.csv",), ("s3://b/./a.csv",), ("s3://b/../b/a.csv",), ("s3://../secret.csv",)], "uri string")
    for most in (0, 100):
        folder = landing.LandingFolder(spark, str(tmp_path / "in"), max_named=most)
        assert [r.text for r in folder.lines_of(names).collect()] == ["inside"]
