"""Connected components over a table of links between long ids.

Every round each node takes the smallest label among itself and its neighbours, then the label
of that label, so long chains collapse in few rounds. Grouped minimums combine before the
shuffle; a node linked with a third of all others costs one row per task. No link or label
passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.llm.common import materialize


def components(links: DataFrame) -> DataFrame:
    """links: a, b. Returns node, label (smallest node it can reach) for all linked nodes."""
    both = materialize(links.select(F.col("a").alias("node"), F.col("b").alias("other"))
                       .union(links.select(F.col("b"), F.col("a"))), "links")
    labels = materialize(
        both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("label")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("label").alias("near")))
        step = labels.join(near, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        hop = labels.select(F.col("node").alias("label"), F.col("label").alias("hop"))
        moved = materialize(step.join(hop, "label", "left").select(
            "node", "old", F.coalesce(F.least("label", "hop"), "label").alias("label")), "labels")
        labels = moved.select("node", "label")
        if moved.where("label != old").isEmpty():
            return labels
