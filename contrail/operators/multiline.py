"""Records whose quoted fields hold line breaks, put together from lines.

Whether a line begins inside quotes depends on every line before it in its
file. Each line is therefore read for both cases at once: it leaves the state
as it is, turns it round, or sets it whatever it was. Running totals over ranges
of lines then tell the state at the start of each line, so a large file is
read by many tasks and gives the same records however it is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.csv_line import DOUBLED, open_after
from contrail.operators.scan import running
from contrail.schema import LINES_SCHEMA
from contrail.sources.landing import UNREADABLE

#: Lines that one record may take up. A longer one, most often due to a quote that
#: never closes, is unreadable, so that its object is rejected.
MOST_LINES = 10_000


def whole_records(lines: DataFrame, escape: str = DOUBLED, most_lines: int = MOST_LINES) -> DataFrame:
    """Join the lines (uri, line_no, text) of each record, line breaks between them.

    A line break inside quotes belongs to its field; ``escape`` is what stands
    before a quote inside quotes. line_no then numbers the records of an object
    from 1, its header. A quote left open at the end of a file makes its last
    record unreadable.
    """
    after_closed, after_open = (open_after(F.col("text"), opened, escape) for opened in (False, True))
    read = lines.select("uri", "line_no", "text", after_closed.alias("closed"), after_open.alias("opened"))
    turned = F.col("opened") != F.col("closed")
    read = running(read, ["line_no"], {"turns": ("sum", (turned & F.col("closed")).cast("int")), "place": ("sum", F.lit(1))}, by=["uri"])
    # Lines that set the state, and how often it had been turned by then; with doubled quotes there are none.
    fixed = F.when(~turned, F.struct("line_no", F.col("closed").cast("int").alias("state"), "turns"))
    read = running(read, ["line_no"], {"last": ("max", fixed)}, by=["uri"])
    ends_open = (F.coalesce(F.col("last.state"), F.lit(0)) + F.col("turns") - F.coalesce(F.col("last.turns"), F.lit(0))) % 2 == 1
    # A record ends with each line that leaves no quote open.
    ended = {"ended": ("sum", (~F.col("ends_open")).cast("int")), "last_end": ("max", F.when(~F.col("ends_open"), F.col("place")))}
    read = running(read.select("uri", "line_no", "text", "place", ends_open.alias("ends_open")), ["line_no"], ended, by=["uri"], itself=False)
    read = read.select(
        "uri", "line_no", "text", "ends_open", (F.coalesce("ended", F.lit(0)) + 1).alias("record"),
        (F.col("place") - F.coalesce("last_end", F.lit(0))).alias("part"),
    )

    # Most records are one line, and need no grouping. Of the others, one line too many is enough to tell.
    whole = (F.col("part") == 1) & ~F.col("ends_open")
    single = read.filter(whole).select("uri", F.col("record").alias("line_no"), "text")
    grouped = read.filter(~whole & (F.col("part") <= most_lines + 1)).groupBy("uri", "record").agg(
        F.count("*").alias("n"), F.min("ends_open").alias("unclosed"), F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("parts")
    )
    sound = (F.col("n") <= most_lines) & ~F.col("unclosed")
    joined = grouped.select("uri", F.col("record").alias("line_no"), F.when(sound, F.array_join("parts.text", "\n")).otherwise(UNREADABLE).alias("text"))
    return single.unionByName(joined).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LINES_SCHEMA.fields])
