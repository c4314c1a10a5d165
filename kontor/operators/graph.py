"""Connected components of users linked through shared values (e.g. addresses).

Min-label propagation over the bipartite user-value graph, with pointer jumping
(a user adopts the label of its label) so long chains collapse in few rounds.
Each round is two grouped minimums (combined map-side, so a value shared by a
third of all users costs one row per partition) and a join; the labels are
checkpointed every round into the shared checkpoint folder to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kontor.session import shared_dir


def connected_components(edges: DataFrame, node: str = "id_user", value: str = "value",
                         max_rounds: int = 200) -> DataFrame:
    """node, cluster_id (smallest node of its component), cluster_size."""
    spark = edges.sparkSession
    shared_dir(spark)  # makes sure the checkpoint folder is set before checkpoint()
    e = edges.select(F.col(node).alias("n"), F.col(value).alias("v")).distinct()
    e = e.checkpoint()
    labels = e.select("n").distinct().select("n", F.col("n").alias("label")).checkpoint()
    for _ in range(max_rounds):
        value_min = (e.join(labels, "n").groupBy("v").agg(F.min("label").alias("vl")))
        node_min = (e.join(value_min, "v").groupBy("n").agg(F.min("vl").alias("nl")))
        step = (labels.join(node_min, "n", "left")
                .select("n", F.least("label", "nl").alias("label")))
        hop = step.select(F.col("n").alias("target"), F.col("label").alias("hop"))
        jumped = (step.join(hop, step["label"] == hop["target"], "left")
                  .select("n", F.least("label", "hop").alias("label")))
        jumped = jumped.checkpoint()
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "n")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select(F.col("n").alias(node), F.col("label").alias("cluster_id"),
                    "cluster_size"))
