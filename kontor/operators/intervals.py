"""Range joins: which points lie in which windows, for windows of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CROWDED = 100_000


def points_in_bins(points: DataFrame, windows: DataFrame, keys: list[str], time: str, *also: str) -> DataFrame:
    """Every point once per width (_width, in bits) of the windows of its keys, with its bin (_bin).

    ``also`` names further columns that are the same for all windows of a width.
    """
    widths = windows.select(*keys, "_width", *also).distinct()
    return points.join(widths, keys).withColumn("_bin", F.expr(f"shiftright(`{time}`, _width)"))


def points_in_windows(points: DataFrame, windows: DataFrame, keys: list[str], time: str, start: str,
                      end: str, crowded: int = CROWDED) -> DataFrame:
    """Every point with every window of equal keys for which start <= time < end (all bigint).

    Time is cut into bins whose width is a power of two no smaller than the window, so that a window
    touches two bins at most, however long it is. Points look into one bin per width that windows of
    their own keys have: few where windows are alike, and 63 at most. Keys with more than ``crowded``
    points have them dealt to several places and their windows copied to each, so no task has to take
    a hot key whole. There are never so many places that the copies would outnumber points and
    windows. Null keys or times match nothing.
    """
    windows = windows.filter(F.col(start) < F.col(end)).withColumn(
        "_width", F.length(F.bin(F.col(end) - F.col(start) - 1)))
    # Counted per key, not per bin: that takes no shuffle of the points themselves.
    parts = (windows.groupBy(*keys, "_width").agg(F.count(F.lit(1)).alias("_windows"))
             .join(points.groupBy(*keys).agg(F.count(time).alias("_points")), keys)
             .select(*keys, "_width", F.ceil(F.col("_points") / F.greatest("_windows", F.lit(crowded)))
                     .cast("int").alias("_parts")))
    windows = windows.join(parts, [*keys, "_width"])
    points = (points_in_bins(points, windows, keys, time, "_parts")
              .withColumn("_part", F.pmod(F.xxhash64(*points.columns), "_parts").cast("int")).drop("_parts"))
    windows = (windows.withColumn("_bin", F.explode(F.expr(
        f"sequence(shiftright(`{start}`, _width), shiftright(`{end}` - 1, _width))")))
        .withColumn("_part", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))).drop("_parts"))
    return (points.join(windows, [*keys, "_width", "_bin", "_part"])
            .filter((F.col(time) >= F.col(start)) & (F.col(time) < F.col(end)))
            .drop("_width", "_bin", "_part"))
