"""Unpacking extracts into a watched folder, damaged ones among them. Files are made up for the tests."""

from __future__ import annotations

import gzip

from contrail.sources.extracts import unpack_extracts


def test_extracts_appear_whole_or_not_at_all(spark, tmp_path):
    content = b"head\n" + b"".join(b"%d,%d\n" % (i, i * i) for i in range(200_000))
    packed = gzip.compress(content)
    files = {
        "b/m/one.csv.gz": packed, "b/two members.csv.gz": packed + gzip.compress(b"more\n"), "b/_empty.csv.gz": gzip.compress(b""),
        "b/half.csv.gz": packed[: len(packed) // 2], "b/nothing.csv.gz": b"", "b/plain.csv.gz": content,
        "b/wrong sum.csv.gz": packed[:-8] + b"\0" * 8, "b/second cut.csv.gz": packed + packed[:100],
    }
    for name, data in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(data)
    report = {r.uri: r.intact for r in unpack_extracts(spark, str(tmp_path / "in"), str(tmp_path / "landing")).collect()}
    sound = {"b/m/one.csv": content, "b/two members.csv": content + b"more\n", "b/_empty.csv": b""}
    assert report == {f"s3://{name}": name.removesuffix(".gz") in sound for name in files}
    found = {str(p.relative_to(tmp_path / "landing")): p.read_bytes() for p in (tmp_path / "landing").rglob("*") if p.is_file() and not p.name.endswith(".crc")}
    assert found == sound
