"""Remove long passages that occur more than once, in one document or several.

A passage is repeated when a string of some hundred bytes starts at two places. Sorting every suffix
of a corpus is out of reach, so a suffix array here holds a sample of suffixes, ordered by a
fingerprint of their first bytes: equal beginnings are neighbours, which is all that a search for
long matches needs. The sample follows the text itself. Every string of that length holds an
anchor (the place of its smallest short hash), equal strings hold it at equal places, and the
possible starts around an anchor are taken together in ranges:

* the part that all strings of a range share must be repeated, or none of them is;
* if the part that covers them all is repeated, all of them are;
* ranges in between, at the ends of repeated passages, are divided and looked at again,
  down to single starts. The outcome is exact.

The sampled arrays form a logarithmic family: each batch of documents gets an array, is matched
with the arrays already there, and arrays of equal size merge.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.common import load, materialize, slices
from kontor.llm.near_dedup import mix

MATCH = 400           # bytes
GRAM = 24             # bytes hashed to choose anchors
WIDTHS = (128, 16, 1)  # starts per range, from coarse to single
BATCHES = 4           # so many that levels of the family merge
SECTION = 1 << 21     # bytes of a text worked on at once
_PLACE = np.uint64((1 << 22) - 1)
_VALUES = np.random.default_rng(17).integers(0, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Prints:
    """Fingerprints of any stretch of a byte array, from running sums of a polynomial hash."""

    up = down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(Prints.up) < n:
            size = 1 << n.bit_length()
            Prints.up, Prints.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_VALUES[data] * Prints.up[:n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * Prints.down[start]
                   + (end - start).astype(np.uint64))

    def grams(self) -> np.ndarray:
        n = len(self.sums) - GRAM
        return mix((self.sums[GRAM:] - self.sums[:n]) * Prints.down[:n])


def _anchors(prints: Prints, match: int) -> np.ndarray:
    """For every start of a string of ``match`` bytes, the first place of its smallest short hash."""
    low = prints.grams()
    low = (low & ~_PLACE) | np.arange(len(low), dtype=np.uint64)
    span, reach = match - GRAM + 1, 1
    while 2 * reach <= span:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    if span > reach:
        low = np.minimum(low[:reach - span], low[span - reach:])
    return (low & _PLACE).astype(np.int64)


def _range_prints(prints: Prints, n: int, start: np.ndarray, width: int, match: int) -> tuple[np.ndarray, np.ndarray]:
    """Prints of what the strings of each range share, and of all that they cover."""
    shared = prints.of(start + width - 1, start + match)
    # At the ends of a text fewer strings are possible; the print tells how many are missing.
    first, last = np.maximum(start, 0), np.minimum(start + width - 1 + match, n)
    return shared, mix(prints.of(first, last) + (first - start).astype(np.uint64) * np.uint64(1 << 32))


def sampled_ranges(raw: bytes, match: int = MATCH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All coarse ranges of a text: first start, print of the shared part, print of the whole."""
    width, n, out = WIDTHS[0], len(raw), []
    data = np.frombuffer(raw, np.uint8)
    for at in range(0, max(n - match + 1, 0), SECTION):
        end = min(at + SECTION, n - match + 1)            # starts from at to end - 1
        low, high = max(0, at - width), min(n, end + match + width)
        prints = Prints(data[low:high])
        anchor = _anchors(prints, match)[at - low:end - low]
        cut = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        p = anchor[cut]
        first, last = cut + at - low, np.r_[cut[1:], len(anchor)] - 1 + at - low
        near, far = (p - last) // width, (p - first) // width
        count = far - near + 1
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        start = np.repeat(p - near * width, count) - step * width - width + 1
        shared, whole = _range_prints(prints, high - low, start, width, match)
        out.append((start + low, shared, whole))
    if not out:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    start, shared, whole = (np.concatenate(x) for x in zip(*out))
    # Two anchors can yield the same range; counted twice it would look repeated.
    start, once = np.unique(start, return_index=True)
    return start, shared[once], whole[once]


def divided_ranges(raw: bytes, starts: np.ndarray, width: int, finer: int, match: int = MATCH) -> tuple[np.ndarray, ...]:
    """The same for the parts of given ranges."""
    n = len(raw)
    start = np.unique(starts[:, None] + np.arange(0, width, finer))
    start = start[(start + finer > 0) & (start + match <= n)]
    if not len(start):
        return start, np.empty(0, np.uint64), np.empty(0, np.uint64)
    shared, whole = np.empty(len(start), np.uint64), np.empty(len(start), np.uint64)
    for at in range(0, n, SECTION):                       # starts from at on, with a margin
        mine = (start >= at - finer * (at == 0)) & (start < at + SECTION)
        if mine.any():
            low, high = max(0, at), min(n, at + SECTION + match + finer)
            shared[mine], whole[mine] = _range_prints(
                Prints(np.frombuffer(raw[low:high], np.uint8)), high - low, start[mine] - low, finer, match)
    return start, shared, whole


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    flat = np.concatenate([*arrays, np.empty(0, arrays[0].dtype if arrays else np.int64)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64), pa.int64()).cast(kind))


RANGES = "starts array<long>, shared array<long>, whole array<long>"


def _range_batch(part: pa.RecordBatch, names: list[str], found: list[tuple], more: dict) -> pa.RecordBatch:
    lists = [_lists([f[i] for f in found], pa.int64()) for i in range(3)]
    return pa.RecordBatch.from_arrays([*(part.column(c) for c in names), *more.values(), *lists],
                                      [*names, *more, "starts", "shared", "whole"])


def _sample(match: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            raw = part.column("raw").to_pylist()
            more = {"n_bytes": pa.array(map(len, raw), pa.int64()),
                    "sha256": pa.array([hashlib.sha256(r).hexdigest() for r in raw])}
            yield _range_batch(part, ["doc_id", "key"], [sampled_ranges(r, match) for r in raw], more)
    return run


def _divide(width: int, finer: int, match: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [divided_ranges(r, np.array(s, np.int64), width, finer, match) for r, s in zip(
                part.column("raw").to_pylist(), part.column("starts").to_pylist())]
            yield _range_batch(part, ["key"], found, {})
    return run


class SuffixFamily:
    """Sampled suffix arrays of growing size, each a sorted table of prints and their counts."""

    def __init__(self):
        self.levels: list[tuple[int, DataFrame]] = []   # batches held, array
        self.found: list[DataFrame] = []

    def add(self, suffixes: DataFrame) -> None:
        """suffixes: print. Matches a new batch with itself and all levels, then takes it in.

        Levels of equal size merge before the next batch comes, so few levels are ever searched.
        """
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (size, last), (_, before) = self.levels.pop(), self.levels.pop()
            merged = last.union(before).groupBy("print").agg(F.sum("n").alias("n"))
            self.levels.append((2 * size, materialize(merged.sortWithinPartitions("print"), "suffix-array")))
        array = materialize(suffixes.groupBy("print").agg(F.count(F.lit(1)).alias("n"))
                            .sortWithinPartitions("print"), "suffix-array")
        self.found.append(array.where("n > 1").select("print"))
        self.found += [array.join(level, "print", "left_semi").select("print") for _, level in self.levels]
        self.levels.append((1, array))

    def repeated(self) -> DataFrame:
        """The prints met more than once so far."""
        out = self.found[0]
        for more in self.found[1:]:
            out = out.union(more)
        return materialize(out.distinct(), "repeated")


def _twice(rows: DataFrame, column: str) -> DataFrame:
    return materialize(rows.groupBy(column).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                       .select(column), "repeated")


def _flat(table: DataFrame) -> DataFrame:
    return table.select("key", F.explode(F.arrays_zip("starts", "shared", "whole")).alias("r")).select(
        "key", F.col("r.starts").alias("start"), F.col("r.shared").alias("shared"),
        F.col("r.whole").alias("whole"))


def _judge(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """Ranges whose shared part is repeated; sure tells whether all their strings are."""
    live = materialize(rows.join(repeated, "shared"), "ranges")
    again = _twice(live, "whole").withColumn("sure", F.lit(True))
    return materialize(live.join(again, "whole", "left").fillna(False, ["sure"]), "judged")


def _undecided(judged: DataFrame) -> DataFrame:
    """key and starts of the ranges to divide.

    Of sure ranges one of each kind comes along where undecided ones may match its strings.
    """
    left = judged.where("not sure")
    # Picked before the join, so that a passage in a third of all texts is one row there.
    others = (judged.where("sure").groupBy("whole", "shared").agg(
        F.min("key").alias("key"), F.min_by("start", F.struct("key", "start")).alias("start"))
        .join(left.select("shared").distinct(), "shared").select("key", "start"))
    return left.select("key", "start").union(others).groupBy("key").agg(F.collect_set("start").alias("starts"))


def _with_key(documents: DataFrame) -> DataFrame:
    # Rows with one key are equal, so what is found for one holds for all.
    return documents.select("*", F.xxhash64("doc_id", "text").alias("key"))


def merged_spans(starts: list[int], lengths: list[int]) -> list[tuple[int, int]]:
    """Union of stretches given by start and length, as (start, end) in order."""
    out: list[list[int]] = []
    for start, length in sorted(zip(starts, lengths)):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], start + length)
        else:
            out.append([start, start + length])
    return [(a, b) for a, b in out]


def _cut(match: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for raw, found in zip(part.column("raw").to_pylist(), part.column("found").to_pylist()):
                spans = merged_spans([max(f["start"], 0) for f in found],
                                     [min(f["start"] + f["width"] - 1 + match, len(raw)) - max(f["start"], 0) for f in found])
                ends = [0, *(x for span in spans for x in span), len(raw)]
                rest = b"".join(raw[a:b] for a, b in zip(ends[::2], ends[1::2]))
                rows.append((len(raw) - len(rest), len(spans), hashlib.sha256(rest).hexdigest(),
                             rest.decode("utf-8", "ignore")))
            removed, spans, digest, text = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(digest), pa.array(text)], ["key", "n_removed", "n_spans", "sha256", "rest"])
    return run


def cut_repeats(documents: DataFrame, batches: int = BATCHES, match: int = MATCH) -> tuple[DataFrame, DataFrame]:
    """documents: doc_id, text. Passages of ``match`` bytes or more count as repeated.

    Returns two tables. The first has one row per input row: doc_id, key, n_bytes, sha256 (of the
    whole text). The second has one row per key whose text lost bytes: n_removed, n_spans, sha256
    and rest (what is left; a character cut in two is dropped from it, but not from sha256).
    Null texts count as empty; equal rows repeat each other.
    """
    keyed = _with_key(documents.select("doc_id", "text")).select(
        "doc_id", "key", F.coalesce(F.encode("text", "utf-8"), F.lit(b"")).alias("raw"))
    arrays = materialize(keyed.mapInArrow(
        _sample(match), f"doc_id long, key long, n_bytes long, sha256 string, {RANGES}"), "sampled")
    family = SuffixFamily()
    for batch in range(batches):
        family.add(arrays.where(F.pmod("key", F.lit(batches)) == batch)
                   .select(F.explode("shared").alias("print")))
    judged = _judge(_flat(arrays), family.repeated().withColumnRenamed("print", "shared"))
    sure = judged.where("sure").select("key", "start", F.lit(WIDTHS[0]).alias("width"))
    # Only texts with a repeated part are needed from here on.
    texts = materialize(keyed.select("key", "raw").join(judged.select("key").distinct(), "key"), "texts")
    for width, finer in zip(WIDTHS, WIDTHS[1:]):
        parts = materialize(texts.join(_undecided(judged), "key").mapInArrow(
            _divide(width, finer, match), f"key long, {RANGES}"), "divided")
        judged = _judge(_flat(parts), _twice(_flat(parts), "shared"))
        sure = sure.union(judged.where("sure").select("key", "start", F.lit(finer).alias("width")))
    spans = sure.groupBy("key").agg(F.collect_set(F.struct("start", "width")).alias("found"))
    cut = materialize(texts.dropDuplicates(["key"]).join(spans, "key").mapInArrow(
        _cut(match), "key long, n_removed long, n_spans long, sha256 string, rest string"), "cut")
    return arrays.select("doc_id", "key", "n_bytes", "sha256"), cut


def repeat_report(documents: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Per input row: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    whole, cut = cut_repeats(documents, batches)
    lost = cut.select("key", "n_removed", "n_spans", F.col("sha256").alias("left"))
    return whole.join(lost, "key", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("left", "sha256").alias("kept_sha256"))


def documents_without_repeats(documents: DataFrame, match: int = MATCH) -> DataFrame:
    """The documents with repeated passages cut from their texts; all other columns stay."""
    cut = cut_repeats(documents, match=match)[1].select("key", "rest")
    # The whole row travels as one column, so no name of its own can clash.
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    text = F.coalesce("rest", "row.text")
    return rows.join(cut, "key", "left").select(F.col("row").withField("text", text).alias("row")).select("row.*")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages take from each text of the documents table."""
    return repeat_report(load(spark, folder, "documents"))
