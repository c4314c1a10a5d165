"""Exact medians over the time before each row."""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kontor.operators.scans import chunk_of


def _medians(times: np.ndarray, values: np.ndarray, width: int) -> tuple[list[float | None], list[int]]:
    """Median and number of the values in [t - width, t) for every t; times ascend."""
    first = np.searchsorted(times, times - width).tolist()
    last = np.searchsorted(times, times).tolist()
    values = values.tolist()
    window, start, end, medians, counts = [], 0, 0, [], []
    for lo, hi in zip(first, last):
        for v in values[end:hi]:
            insort(window, v)
        for v in values[start:lo]:
            del window[bisect_left(window, v)]
        start, end, n = lo, hi, hi - lo
        medians.append((window[(n - 1) // 2] + window[n // 2]) / 2 if n else None)
        counts.append(n)
    return medians, counts


def preceding_medians(rows: DataFrame, key: str, time: str, value: str, width_ms: int) -> DataFrame:
    """Adds ``median`` and ``n_before``: of the key's values in the ``width_ms`` before each row's time.

    The row's own millisecond does not count; a row with nothing before it has a null median and 0.
    Rows with a null key, time or value are left out. A key's rows are cut into stretches as long as
    the window, and each is worked on with the stretch before it, so a hot key is spread over as many
    tasks as it has such stretches, and every row is sent twice.
    """
    names = rows.columns
    own = chunk_of(time, width_ms)
    laid = rows.dropna(subset=[key, time, value]).select(
        "*", own.alias("_own"), F.explode(F.array(own, own + 1)).alias("_stretch"))

    def add_medians(group: pa.Table) -> pa.Table:
        group = group.sort_by(time)
        medians, counts = _medians(group[time].to_numpy(), group[value].to_numpy(), width_ms)
        out = group.select(names).append_column("median", pa.array(medians, pa.float64())).append_column(
            "n_before", pa.array(counts, pa.int64()))
        return out.filter(pc.equal(group["_own"], group["_stretch"]))

    schema = StructType([*rows.schema.fields]).add("median", "double").add("n_before", "long")
    return laid.groupBy(key, "_stretch").applyInArrow(add_medians, schema)
