"""Cutting histories into request windows that fit a page."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kontor.operators.scans import chunk_of, running_sums

PIECE = 1_000_000


class Stretch:
    """A stretch of one history: ascending record times and how many records have each.

    Whatever window is open when the stretch begins is told by the records it holds so far.
    """

    def __init__(self, times: np.ndarray, counts: np.ndarray, page: int):
        self.times, self.counts, self.page = times, counts, page
        self.upto = np.append(0, np.cumsum(counts))

    def _cut(self, since):
        """Where the page-th record of windows lies that count from ``since``, and from where the next counts."""
        at = np.searchsorted(self.upto, since + self.page) - 1
        inside = at < len(self.times)
        full = inside & (np.append(self.counts, 0)[at] >= self.page)
        return at, inside, at + full

    def exits(self) -> np.ndarray:
        """Records in the last open window, for each number that the first may hold, from 0 to page - 1."""
        _, inside, step = self._cut(self.upto)
        step = np.where(inside, step, np.arange(len(step)))
        while not np.array_equal(further := step[step], step):  # each round doubles the windows skipped
            step = further
        held = np.arange(self.page)
        _, inside, start = self._cut(-held)
        return np.where(inside, self.upto[-1] - self.upto[step[start]], held + self.upto[-1])

    def cuts(self, held: int) -> tuple[list[int], list[int]]:
        """Ends of all windows that close here, and how many records each holds."""
        ends, known, since = [], [], -held
        while True:
            at, inside, start = self._cut(since)
            if not inside:
                return ends, known
            ends.append(int(self.times[at]))
            known.append(int(self.upto[at] - since))
            if start > at:  # a page or more in one millisecond
                ends.append(int(self.times[at]) + 1)
                known.append(int(self.counts[at]))
            since = self.upto[start]


def page_windows(records: DataFrame, since: int, until: int, page: int, piece: int = PIECE) -> DataFrame:
    """records: history (string), record, time (bigint). Returns history, start_ms, end_ms, n_known.

    Each history is cut from ``since`` to ``until`` without gap or overlap. A window ends at the time of its
    ``page``-th known record, so that it holds fewer; one that would be empty, because so many records
    share its first millisecond, lasts that millisecond. Of a record's times the smallest counts.

    Where a window ends depends on all windows before it. A long history is still worked on in pieces
    of about ``piece`` records: each piece first tells how it would leave an open window for every
    state it may find one in, and those answers are chained per history.
    """
    known = records.filter("record is not null and time is not null").groupBy("history", "record").agg(
        F.min("time").alias("time"))
    inside = F.col("time").between(since, until - 1)
    total = lambda rows: rows.groupBy("history").agg(F.count_if(inside).alias("total"))
    # Joins leave out a null history. It is counted apart, so that all else shares one shuffle of the records.
    totals = total(known.filter("history is not null"))
    one = totals.unionByName(total(known.filter("history is null"))).filter(F.col("total") < page).select(
        "history", F.lit(until).alias("end_ms"), F.col("total").alias("n_known"))

    # Most histories fit one window, so records are put together by time only where one doesn't do.
    long = known.filter(inside).join(totals.filter(F.col("total") >= page), "history", "left_semi")
    long = long.groupBy("history", "time").agg(F.count(F.lit(1)).alias("n"))
    # No chunk is null; said here, both the sums within chunks and those over chunks use the same shuffle.
    long = long.withColumn("chunk", chunk_of("time")).filter("chunk is not null")
    long = running_sums(long, ["history"], ["time"], "chunk", {"upto": F.col("n")})
    long = long.select("history", F.floor((F.col("upto") - F.col("n")) / piece).alias("piece"), "time", "n")

    def stretch(rows: pa.Table) -> Stretch:
        rows = rows.sort_by("time")
        return Stretch(rows["time"].to_numpy(), rows["n"].to_numpy(), page)

    def exits(rows: pa.Table) -> pa.Table:
        return rows.slice(0, 1).select(["history", "piece"]).append_column(
            "exits", pa.array([stretch(rows).exits()], pa.list_(pa.int64())))

    def chain(rows: pa.Table) -> pa.Table:
        rows, held = rows.sort_by("piece"), [0]
        for found in rows["exits"]:
            held.append(found[held[-1]].as_py())
        # The window that is open in the end closes at the end of all.
        pieces = pa.array([*rows["piece"].to_pylist(), None], pa.int64())
        history = rows["history"].combine_chunks().take(pa.array([0] * len(held)))
        return pa.table({"history": history, "piece": pieces, "held": pa.array(held, pa.int64())})

    def cuts(rows: pa.Table) -> pa.Table:
        ends, n_known = stretch(rows).cuts(rows["held"][0].as_py())
        history = rows["history"].combine_chunks().take(pa.array([0] * len(ends), pa.int64()))
        return pa.table({"history": history, "end_ms": pa.array(ends, pa.int64()), "n_known": pa.array(n_known, pa.int64())})

    left = long.groupBy("history", "piece").applyInArrow(exits, "history string, piece long, exits array<long>")
    held = left.groupBy("history").applyInArrow(chain, "history string, piece long, held long")
    closed = (long.join(held, ["history", "piece"]).groupBy("history", "piece")
              .applyInArrow(cuts, "history string, end_ms long, n_known long"))
    last = held.filter("piece is null").select("history", F.lit(until).alias("end_ms"), F.col("held").alias("n_known"))
    ends = one.unionByName(closed).unionByName(last)
    # Between two full milliseconds in a row lies an empty window, which goes.
    start = F.lag("end_ms", 1, since).over(Window.partitionBy("history").orderBy("end_ms", F.desc("n_known")))
    return ends.withColumn("start_ms", start).filter("start_ms < end_ms").select("history", "start_ms", "end_ms", "n_known")
