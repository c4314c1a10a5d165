"""Column expressions over whole texts that stay inside Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from kontor.llm.common import GAP_PATTERN


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often use mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text in order; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), GAP_PATTERN), lambda w: w != "")


def upto(n: Column) -> Column:
    """0, 1, ... n - 1; empty when n is not positive."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def paired(hashes: Column, step: int = 1) -> Column:
    """A hash of every entry together with the one ``step`` places later."""
    return F.transform(upto(F.size(hashes) - step), lambda i: F.xxhash64(
        F.get(hashes, i), F.get(hashes, i + step)))


def repeated_cover(pairs: Column) -> Column:
    """How many words lie in windows of eight words that occur more than once.

    pairs: ``paired`` word hashes. Two more pairings give one hash per window; equal windows are
    found by sorting the hashes with their places.
    """
    width = 8
    windows = let(paired(pairs, 2), lambda fours: paired(fours, 4))

    def cover(places: Column) -> Column:
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
        return F.aggregate(places, start, lambda acc, p: F.struct(
            (p + width).alias("end"),
            (acc["total"] + F.least(F.lit(width), p + width - acc["end"])).alias("total")),
            lambda acc: acc["total"])

    def repeated(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda s: cover(F.sort_array(F.transform(
            F.filter(F.transform(s, lambda x, k: F.struct(
                x["i"].alias("i"),
                (F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                 | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))).alias("again"))),
                lambda x: x["again"]), lambda x: x["i"]))))

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0)
               .otherwise(repeated(w)))
