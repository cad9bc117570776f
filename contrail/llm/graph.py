"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import stored


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label every linked node with the smallest node it can reach: columns node, component.

    Each pass takes the smallest label among a node's neighbours and then the
    label of that label, so chains shorten by half at least; it ends when no
    label changes. Rows are written to the shared folder between passes.
    """
    ends = stored(
        links.select(F.explode(F.array(F.struct(F.col(a).alias("node"), F.col(b).alias("other")), F.struct(F.col(b).alias("node"), F.col(a).alias("other")))).alias("e"))
        .select("e.*").distinct(),
        "edges",
    )
    labels = stored(ends.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("component")), "labels")
    while True:
        near = (
            ends.join(labels.select(F.col("node").alias("other"), F.col("component").alias("theirs")), "other")
            .groupBy("node").agg(F.min("theirs").alias("theirs"))
        )
        lower = labels.join(near, "node").select("node", F.col("component").alias("before"), F.least("component", "theirs").alias("component"))
        after = stored(
            lower.join(labels.select(F.col("node").alias("component"), F.col("component").alias("next")), "component", "left")
            .select("node", "before", F.least("component", "next").alias("component")),
            "labels",
        )
        changed = after.filter("before != component").limit(1).count()
        labels = after.select("node", "component")
        if not changed:
            return labels
