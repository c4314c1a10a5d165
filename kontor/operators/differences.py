"""Comparing two states of a table without joining them whole."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAVES = 4096
DIGEST = ["n", "x", "y"]


def _leaf(key: list[str], leaves: int):
    return F.pmod(F.xxhash64(*key), F.lit(leaves)).cast("int")


def digests(rows: DataFrame, key: list[str], part: str, leaves: int = LEAVES) -> DataFrame:
    """Digests of a table's leaves: part, leaf, n (rows), x and y (128 bits over all their values).

    A leaf holds the rows of one part whose keys hash alike. Digests don't depend on the order of
    rows and add up, so a part's digest follows from its leaves. They may be stored with a table
    and compared later, when the rows themselves have changed.
    """
    values = sorted(rows.columns)
    return rows.groupBy(F.col(part).alias("part"), _leaf(key, leaves).alias("leaf")).agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64(*values)).alias("x"),
        F.bit_xor(F.xxhash64(F.lit("y"), *values)).alias("y"))


def _unequal(old: DataFrame, new: DataFrame, on: list[str]) -> DataFrame:
    """Places whose digests differ or that only one side has."""
    side = lambda df, s: df.select(*[F.col(c).alias(f"{s}_{c}") for c in on], F.struct(*DIGEST).alias(s))
    same = reduce(lambda a, b: a & b, [F.col(f"o_{c}").eqNullSafe(F.col(f"w_{c}")) for c in on])
    return (side(old, "o").join(side(new, "w"), same, "full").filter(~F.col("o").eqNullSafe(F.col("w")))
            .select(*[F.coalesce(f"o_{c}", f"w_{c}").alias(c) for c in on]))


def unequal_leaves(old: DataFrame, new: DataFrame) -> DataFrame:
    """part, leaf of every difference between two tables' :func:`digests`, found from the parts down."""
    top = lambda d: d.groupBy("part").agg(F.sum("n").alias("n"), F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    parts = _unequal(top(old), top(new), ["part"]).withColumnRenamed("part", "p")
    below = lambda d: d.join(parts, d["part"].eqNullSafe(parts["p"]), "left_semi")
    return _unequal(below(old), below(new), ["part", "leaf"])


def changes(old: DataFrame, new: DataFrame, key: list[str], part: str, leaves: int = LEAVES) -> DataFrame:
    """What makes ``new`` out of ``old``: key, change, changed_columns, old, new (rows as structs).

    change is 'added', 'removed' or 'changed'; changed_columns (null but for 'changed') is in ascending
    order. Both tables have one row per key, without null keys, and equal columns; ``part`` is fixed for a
    key. Nulls are equal to each other. Only rows of leaves that differ are joined.
    """
    found = unequal_leaves(digests(old, key, part, leaves), digests(new, key, part, leaves))

    def side(rows: DataFrame, name: str) -> DataFrame:
        placed = rows.withColumn("_leaf", _leaf(key, leaves))
        near = placed.join(found, placed[part].eqNullSafe(found["part"]) & (placed["_leaf"] == found["leaf"]), "left_semi")
        return near.select(*key, F.struct(*rows.columns).alias(name))

    values = sorted(c for c in new.columns if c not in key)
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in values]))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed"))
    both = side(old, "old").join(side(new, "new"), key, "full").withColumn("change", change)
    return (both.withColumn("changed_columns", F.when(F.col("change") == "changed", differing))
            .filter((F.col("change") != "changed") | (F.size("changed_columns") > 0))
            .select(*key, "change", "changed_columns", "old", "new"))
