"""Stage gzip-compressed monthly extracts as plain CSV in the landing area.

Every ``*.csv.gz`` under the extract root is decompressed line for line: the
bytes of each line are kept exactly, header included, so staging never
changes a field value. Staged files are written by Spark's text writer into
``STAGED/source=<extract object uri>/``; the folder name records which
extract each staged file came from. One extract is read whole by one task
(gzip cannot be split) and its lines stay in that task in line order, so each
staged file of an extract begins with the extract's header line.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import fresh_path, ship_code
from contrail.sources.landing import _filesystem, landed_files, read_landing

SOURCE = "source"
EXTRACT_SUFFIX = ".csv.gz"
STAGED_SUFFIX = ".txt"


def stage_extracts(spark: SparkSession, extract_root: str, staged_root: str) -> None:
    """Decompress every extract under ``extract_root`` into CSV files under ``staged_root``,
    a folder that must not exist yet."""
    lines = read_landing(spark, extract_root, suffix=EXTRACT_SUFFIX)
    source = F.regexp_replace(F.col("uri"), r"\.gz$", "")
    (
        lines.select(source.alias(SOURCE), "line_no", "text")
        .sortWithinPartitions(SOURCE, "line_no")
        .select(SOURCE, "text")
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", 0)
        .partitionBy(SOURCE)
        .text(staged_root)
    )


def read_staged(spark: SparkSession, staged_root: str) -> DataFrame:
    """Lines of the staged files, each with the uri of the object its extract holds."""
    return read_landing(spark, staged_root, suffix=STAGED_SUFFIX, uri_partition=SOURCE)


def _plain(stream) -> Iterator[bytes]:
    """The content of a gzip file, piece by piece; an error if any of it is missing or damaged."""
    member = zlib.decompressobj(31)
    while piece := stream.read(4 << 20):
        while piece:
            if member.eof:
                member = zlib.decompressobj(31)
            yield member.decompress(piece)
            piece = member.unused_data
    if not member.eof:
        raise EOFError("the file ends before its content does")


def _unpacked(landing_root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, base = _filesystem(landing_root)
        for batch in batches:
            for row in batch.to_pylist():
                path = f"{base}/{row['uri'].split('://', 1)[1].removesuffix('.gz')}"
                aside = f"{path}.{uuid.uuid4().hex}.part"
                target.create_dir(path.rsplit("/", 1)[0], recursive=True)
                source, _ = _filesystem(row["root"])
                try:
                    with source.open_input_stream(row["path"], compression=None) as packed, target.open_output_stream(aside, compression=None) as out:
                        for piece in _plain(packed):
                            out.write(piece)
                    target.move(aside, path)
                    intact = True
                except (EOFError, zlib.error):
                    target.delete_file(aside)
                    intact = False
                yield pa.RecordBatch.from_pylist([{"uri": row["uri"], "intact": intact}])

    return run


def unpack_extracts(spark: SparkSession, extract_root: str, landing_root: str) -> DataFrame:
    """Unpack every extract ``BUCKET/KEY.gz`` to ``BUCKET/KEY`` in a landing folder that streams may watch.

    Each file is written aside, under a name that no reader of '.csv' files
    takes, and moved into place once it is complete. A damaged extract puts
    nothing there and doesn't stop the others. Returns uri (the extract's) and
    intact.
    """
    ship_code()
    files = [(extract_root, f.path, f.uri) for f in landed_files(extract_root, EXTRACT_SUFFIX)]
    listed = spark.createDataFrame(files, "root string, path string, uri string").repartition(max(1, len(files)))
    report = fresh_path(spark, "unpacked")
    listed.mapInArrow(_unpacked(landing_root), "uri string, intact boolean").write.parquet(report)
    return spark.read.schema("uri string, intact boolean").parquet(report)
