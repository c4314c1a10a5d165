"""Set difference of two key sets: which keys to add, delete or keep.

Both sides are tagged and grouped once by key (one shuffle, combined
map-side); null keys compare equal, exactly as ``EXCEPT`` would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_actions(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """keys + action: 'add' (incoming only), 'delete' (stored only), 'keep' (both)."""
    tagged = (stored.select(*keys, F.lit(True).alias("_s"), F.lit(False).alias("_i"))
              .unionByName(incoming.select(*keys, F.lit(False).alias("_s"),
                                           F.lit(True).alias("_i"))))
    g = tagged.groupBy(*keys).agg(F.max("_s").alias("_s"), F.max("_i").alias("_i"))
    return g.select(*keys, F.when(F.col("_s") & F.col("_i"), "keep")
                    .when(F.col("_i"), "add").otherwise("delete").alias("action"))
