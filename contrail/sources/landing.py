"""Landed objects as lines: a Spark data source for the landing folder.

The landing folder mirrors the bucket: an object ``s3://BUCKET/KEY`` lands at
``ROOT/BUCKET/KEY``. Spark's built-in file sources skip every file whose name
starts with ``_`` or ``.`` (they take them for job markers), yet such names are
legitimate object keys in a landing bucket. This source therefore lists the
folder itself and reads files with Arrow's filesystem layer inside the tasks,
emitting one row per text line: ``uri``, ``line_no`` (1-based) and ``text``
(the line without its ``\\n``). Lines are split on ``\\n`` only, so CRLF lines
keep their final ``\\r`` for the parser to remove. ``.gz`` files are
decompressed on the fly. A line that is not UTF-8 comes as one replacement
character, which no flight record is.

Small files are packed into input partitions of about ``partitionBytes``,
each read by one task, piece by piece. A plain file larger than ``splitBytes`` is read
as byte ranges by several tasks (a line belongs to the range it starts in),
so one huge object does not fall to one task; its exact line numbers are
restored by :func:`read_landing` from per-range line counts. gzip files
cannot be split and are read by one task. Rows leave Python as
Arrow record batches: the text is never touched row by row in Python, and all
tokenizing, typing and validation happen in Spark SQL expressions downstream.

Options:
    path            landing root (local path or a URI Arrow understands)
    suffix          only files whose name ends with it, case-sensitive ('' for all)
    uriScheme       scheme of the object uris, default 's3'
    uriPartition    take the uri from a ``NAME=VALUE`` folder instead of the path
    partitionBytes  target bytes of input per task, default 64 MiB
    uris            JSON list of object uris: read only these objects (those
                    that do not exist are skipped), without listing the folder
    splitBytes      plain files larger than this are read as byte ranges by
                    several tasks, default 128 MiB (0: never split)

Streaming offsets list a short mark of every path seen; a micro-batch holds the
files that became visible in between, whatever their modification times. A file
rewritten at a known path is not read again.
"""

from __future__ import annotations

import hashlib
import json
import posixpath
import urllib.parse
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from contrail.schema import LINES_SCHEMA
from contrail.session import ship_code

FORMAT = "contrail_landing"
_BATCH_ROWS = 65536

# Rows of the source: line_no is exact for whole files and NULL inside byte
# ranges past the first, where part (the range's first byte) and part_line
# (1-based within the range) locate the line instead.
SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("uri", T.StringType(), False),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("text", T.StringType(), False),
        T.StructField("part", T.LongType(), False),
        T.StructField("part_line", T.LongType(), False),
    ]
)


def _arrow_schema():
    import pyarrow as pa

    return pa.schema(
        [("uri", pa.string()), ("line_no", pa.int64()), ("text", pa.string()), ("part", pa.int64()),
         ("part_line", pa.int64())]
    )


@dataclass(frozen=True)
class LandedFile:
    path: str
    uri: str
    size: int
    mtime_ns: int


class FileGroup(InputPartition):
    """Files read by one task."""

    def __init__(self, files: list[tuple[str, str]]):
        self.files = files


class FileRange(InputPartition):
    """Bytes [start, end) of one large file, read by one task."""

    def __init__(self, path: str, uri: str, start: int, end: int):
        self.path, self.uri, self.start, self.end = path, uri, start, end


# Hadoop-style schemes for object stores, and the scheme Arrow knows them by.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _filesystem(root: str):
    from pyarrow import fs as pafs

    if root.startswith("file:") and not root.startswith("file://"):
        root = "file://" + root[len("file:"):]
    if "://" in root and not root.startswith("file://"):
        scheme, rest = root.split("://", 1)
        return pafs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}://{rest}")
    local = root[len("file://"):] if root.startswith("file://") else root
    return pafs.LocalFileSystem(), posixpath.abspath(local)


class _Listing:
    def __init__(self, options: dict):
        self.root = options["path"]
        self.suffix = options.get("suffix", ".csv")
        self.scheme = options.get("uriScheme", "s3")
        self.uri_partition = options.get("uriPartition")
        self.partition_bytes = int(options.get("partitionBytes", 64 << 20))
        self.split_bytes = int(options.get("splitBytes", 128 << 20))
        self.ranges_only = options.get("rangesOnly", "false") == "true"
        self.named = json.loads(options["uris"]) if options.get("uris") else None

    def splits(self, f: LandedFile) -> bool:
        return self.split_bytes > 0 and not f.path.endswith(".gz") and f.size > self.split_bytes

    def ranges(self, f: LandedFile) -> list[FileRange]:
        step = self.split_bytes
        return [FileRange(f.path, f.uri, s, min(s + step, f.size)) for s in range(0, f.size, step)]

    def _uri(self, rel: str) -> str | None:
        if self.uri_partition:
            marker = self.uri_partition + "="
            for part in rel.split("/"):
                if part.startswith(marker):
                    return urllib.parse.unquote(part[len(marker):])
            return None
        return f"{self.scheme}://{rel}"

    def _named_files(self, filesystem, base) -> list[LandedFile]:
        from pyarrow import fs as pafs

        prefix = f"{self.scheme}://"
        wanted = {u: f"{base}/{u[len(prefix):]}" for u in self.named if u.startswith(prefix)}
        found = []
        for uri, info in zip(wanted, filesystem.get_file_info(list(wanted.values()))):
            if info.type == pafs.FileType.File:
                found.append(LandedFile(info.path, uri, info.size or 0, info.mtime_ns or 0))
        return sorted(found, key=lambda f: (f.mtime_ns, f.path))

    def files(self) -> list[LandedFile]:
        from pyarrow import fs as pafs

        filesystem, base = _filesystem(self.root)
        if self.named is not None:
            return self._named_files(filesystem, base)
        info = filesystem.get_file_info(base)
        if info.type == pafs.FileType.NotFound:
            return []
        found = []
        for entry in filesystem.get_file_info(pafs.FileSelector(base, recursive=True)):
            if entry.type != pafs.FileType.File or not entry.base_name.endswith(self.suffix):
                continue
            if entry.base_name.endswith(".crc"):
                continue
            rel = posixpath.relpath(entry.path, base)
            uri = self._uri(rel)
            if uri is None:
                continue
            found.append(LandedFile(entry.path, uri, entry.size or 0, entry.mtime_ns or 0))
        found.sort(key=lambda f: (f.mtime_ns, f.path))
        return found

    def groups(self, files: list[LandedFile]) -> list[InputPartition]:
        groups, current, size = [], [], 0
        for f in files:
            if self.splits(f):
                groups.extend(self.ranges(f))
                continue
            if self.ranges_only:
                continue
            if current and size + f.size > self.partition_bytes:
                groups.append(FileGroup(current))
                current, size = [], 0
            current.append((f.path, f.uri))
            size += f.size
        if current:
            groups.append(FileGroup(current))
        return groups


#: Bytes of a file held at a time.
_PIECE = 16 << 20
#: Stands for a line that is not UTF-8: a single field, so that the line breaks the field count.
UNREADABLE = "\ufffd"


def _whole_lines(stream, size: int | None = None):
    """The stream's bytes in pieces that end where a line does.

    With size, the lines that start within so many bytes, the last one whole.
    """
    rest, left = b"", size
    while left is None or left > 0:
        piece = stream.read(_PIECE if left is None else min(_PIECE, left))
        if not piece:
            break
        left = None if left is None else left - len(piece)
        rest += piece
        cut = rest.rfind(b"\n") + 1
        if cut:
            yield rest[:cut]
            rest = rest[cut:]
    while rest and left == 0 and not rest.endswith(b"\n"):
        piece = stream.read(1 << 20)
        if not piece:
            break
        rest += piece[: piece.find(b"\n") + 1 or None]
    if rest:
        yield rest


def _text(line: bytes) -> str:
    try:
        return line.decode("utf-8")
    except UnicodeDecodeError:
        return UNREADABLE


def _lines(piece: bytes) -> list[str]:
    """The piece's lines; those that are not UTF-8 are unreadable, and the others stay as they are."""
    try:
        return piece.decode("utf-8").removesuffix("\n").split("\n")
    except UnicodeDecodeError:
        return [_text(line) for line in piece.removesuffix(b"\n").split(b"\n")]


def _batches(uri: str, pieces, line_no_known: bool, part: int):
    """Arrow batches of (uri, line_no, text, part, part_line) for the lines of some pieces."""
    import pyarrow as pa

    before = 0
    for piece in pieces:
        lines = _lines(piece)
        for first in range(0, len(lines), _BATCH_ROWS):
            chunk = lines[first : first + _BATCH_ROWS]
            n = len(chunk)
            local = pa.array(range(before + 1, before + n + 1), pa.int64())
            before += n
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([uri] * n, pa.string()),
                    local if line_no_known else pa.nulls(n, pa.int64()),
                    pa.array(chunk, pa.string()),
                    pa.array([part] * n, pa.int64()),
                    local,
                ],
                schema=_arrow_schema(),
            )


def _range_lines(filesystem, rng: FileRange):
    """Pieces of the lines that start in [start, end): skip a partial first line, finish the last."""
    with filesystem.open_input_file(rng.path) as f:
        pos = rng.start
        if pos > 0:
            f.seek(pos - 1)
            while True:
                piece = f.read(1 << 20)
                if not piece:
                    return
                cut = piece.find(b"\n")
                if cut >= 0:
                    pos += cut
                    break
                pos += len(piece)
        if pos < rng.end:
            f.seek(pos)
            yield from _whole_lines(f, rng.end - pos)


def _read_group(root: str, group: InputPartition):
    """Yield Arrow batches of lines for the files (or the byte range) of one task."""
    filesystem, _ = _filesystem(root)
    if isinstance(group, FileRange):
        yield from _batches(group.uri, _range_lines(filesystem, group), group.start == 0, group.start)
        return
    for path, uri in group.files:
        compression = "gzip" if path.endswith(".gz") else None
        with filesystem.open_input_stream(path, compression=compression) as stream:
            yield from _batches(uri, _whole_lines(stream), True, 0)


class _BatchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.listing = _Listing(options)

    def partitions(self):
        return self.listing.groups(self.listing.files()) or [FileGroup([])]

    def read(self, partition):
        yield from _read_group(self.listing.root, partition)


def _mark(f: LandedFile) -> str:
    return hashlib.blake2b(f.path.encode(), digest_size=8).hexdigest()


class _StreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.listing = _Listing({**options, "splitBytes": "0"})

    # An offset lists a short mark of every path seen. Modification times would
    # not do: a file may arrive late with an old one.
    def initialOffset(self) -> dict:
        return {"seen": []}

    def latestOffset(self) -> dict:
        return {"seen": sorted(map(_mark, self.listing.files()))}

    def partitions(self, start: dict, end: dict):
        new = set(end["seen"]) - set(start["seen"])
        return self.listing.groups([f for f in self.listing.files() if _mark(f) in new]) or [FileGroup([])]

    def read(self, partition):
        yield from _read_group(self.listing.root, partition)

    def commit(self, end: dict) -> None:
        return None


class LandingSource(DataSource):
    """``spark.read.format("contrail_landing")`` and its streaming twin."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        return SOURCE_SCHEMA

    def reader(self, schema):
        return _BatchReader(self.options)

    def streamReader(self, schema):
        return _StreamReader(self.options)


def register(spark: SparkSession) -> None:
    ship_code()
    spark.dataSource.register(LandingSource)


def _options(root: str, suffix: str, uri_partition: str | None, partition_bytes: int | None) -> dict:
    opts = {"path": root, "suffix": suffix}
    if uri_partition:
        opts["uriPartition"] = uri_partition
    if partition_bytes:
        opts["partitionBytes"] = str(partition_bytes)
    return opts


# Up to this many byte ranges, the per-range offsets are broadcast to the tasks.
BROADCAST_RANGES = 100_000


def read_landing(
    spark: SparkSession,
    root: str,
    suffix: str = ".csv",
    uri_partition: str | None = None,
    partition_bytes: int | None = None,
    split_bytes: int | None = None,
    uris: list[str] | None = None,
) -> DataFrame:
    """Lines (uri, line_no, text) of every landed file under ``root`` whose name
    ends with ``suffix``, or only of the objects ``uris`` names (any suffix)."""
    register(spark)
    options = _options(root, "" if uris is not None else suffix, uri_partition, partition_bytes)
    if split_bytes is not None:
        options["splitBytes"] = str(split_bytes)
    if uris is not None:
        options["uris"] = json.dumps(sorted(set(uris)))
    raw = spark.read.format(FORMAT).options(**options).load()
    listing = _Listing(options)
    ranges = sum(len(listing.ranges(f)) for f in listing.files() if listing.splits(f))
    if ranges == 0:
        return raw.select(*LINES_SCHEMA.fieldNames())
    split_only = spark.read.format(FORMAT).options(**options, rangesOnly="true").load()
    return _number_ranges(raw, split_only, ranges)


def _number_ranges(raw: DataFrame, split_only: DataFrame, ranges: int) -> DataFrame:
    """Exact line numbers for lines read in byte ranges: lines before the range plus
    the line's place in it. Lines of the split files are counted per range
    (partial counts per task, one row per range) and summed in range order."""
    counts = split_only.groupBy("uri", "part").agg(F.count("*").alias("n"))
    in_order = Window.partitionBy("uri").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("uri", "part", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("before"))
    if ranges <= BROADCAST_RANGES:
        offsets = F.broadcast(offsets)
    numbered = raw.join(offsets, ["uri", "part"], "left")
    return numbered.select(
        "uri",
        F.coalesce(F.col("line_no"), F.col("before") + F.col("part_line")).cast("bigint").alias("line_no"),
        "text",
    )


def landed_files(root: str, suffix: str = ".csv") -> list[LandedFile]:
    """The files under ``root`` whose name ends with ``suffix``, oldest first."""
    return _Listing({"path": root, "suffix": suffix}).files()


def stream_landing(
    spark: SparkSession,
    root: str,
    suffix: str = ".csv",
    partition_bytes: int | None = None,
) -> DataFrame:
    """Lines of landed files as a stream: each micro-batch holds whole new files."""
    register(spark)
    stream = spark.readStream.format(FORMAT).options(**_options(root, suffix, None, partition_bytes)).load()
    return stream.select(*LINES_SCHEMA.fieldNames())


class LandingFolder:
    """Landed objects addressed by uri, for jobs that are told which objects to read.

    ``lines_of`` reads exactly the named objects (a stat per name, no listing of
    the folder) when there are at most ``max_named`` of them, and otherwise
    reads the folder and keeps the named ones with a semi-join.
    """

    def __init__(self, spark: SparkSession, root: str, max_named: int = 100_000):
        self.spark, self.root, self.max_named = spark, root, max_named

    def lines_of(self, uris: DataFrame) -> DataFrame:
        # Keys with empty, `.` or `..` parts name no object here, and could lead out of the folder.
        names = uris.select("uri").where(~F.col("uri").rlike(r"^[^:]*://(.*/)?\.{0,2}(/|$)")).distinct()
        if names.count() <= self.max_named:
            return read_landing(self.spark, self.root, uris=[r.uri for r in names.collect()])
        return read_landing(self.spark, self.root, suffix="").join(names, "uri", "left_semi")
