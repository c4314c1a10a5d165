"""Near-duplicate documents by an LSH forest over MinHash signatures.

A document is the set of its word shingles; two documents are linked when their sets' Jaccard
similarity reaches a threshold. The signature is read in several orders. Each order is sorted,
so documents whose signatures share a long prefix become neighbours:

* a region (equal first three values in an order) with few members gives all its pairs;
* a larger region is split by its deeper values: every member meets its longest-common-prefix
  neighbour there. That connects the bulk of a large group of copies;
* what a large region still holds in different components is then compared, through small
  sketches, with its near members in every order. That joins most of them cheaply;
* members of large regions that are in different components even then are searched exactly,
  by their rarest shingles: similar sets must share one of them.

All candidate pairs are confirmed on the full shingle sets. A pair at similarity 0.75 shares the
first three values of at least one of 24 orders with probability 1 - 2e-6.
Equal sets are one node from the start, so copies never form pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.common import load, materialize, slices
from kontor.llm.components import components

SHINGLE_WORDS = 5
PERCENT = 75
ORDERS = 24          # sorted orders of the signature
STRIDE = 4           # the values at which successive orders start lie this far apart
REGION_DEPTH = 3     # equal leading values that make two documents candidates
DEEPER = 5           # further values that sort a region
SMALL_REGION = 8     # predecessors that every early member of a region is paired with
CHAIN_ORDERS = 8     # orders in which later members are paired with their neighbour
REACH = 32           # preceding members compared by sketches in large regions
PARITIES = 8         # 64-bit words of parities per document in the exact search
SKETCH_SHARE = 0.62  # share of equal sketch bytes below which a pair is not looked at again

_rng = np.random.default_rng(20240229)
SIGNATURE = ORDERS * STRIDE
_MULTIPLY = _rng.integers(0, 2**63, SIGNATURE, dtype=np.uint64)[:, None] * np.uint64(2) + np.uint64(1)
_FLIP = _rng.integers(0, 2**63, SIGNATURE, dtype=np.uint64)[:, None]
_SHINGLE = _rng.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class WordHashes(dict):
    """Hash of each word, remembered while the table stays small."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text: str | None, hashes: WordHashes, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words; fewer words make one shingle."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = min(width, len(h))
    out = np.full(len(h) - n + 1, n, np.uint64)
    for k in range(n):
        out = mix(out + h[k:len(h) - n + 1 + k]) * _SHINGLE[k % 64]
    return np.unique(mix(out))


def signature(hashed: np.ndarray) -> np.ndarray:
    low = np.full(SIGNATURE, 2**64 - 1, np.uint64)
    for at in range(0, len(hashed), 2048):
        low = np.minimum(low, ((hashed[at:at + 2048] ^ _FLIP) * _MULTIPLY).min(axis=1))
    return (low >> np.uint64(32)).astype(np.uint32)


def _describe(with_sets: bool, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in slices(batches):
            sets = [shingles(t, hashes, width) for t in part.column("text").to_pylist()]
            prints = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            body = [s.tobytes() if with_sets else signature(s).tobytes() if len(s) else None
                    for s in sets]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(prints, pa.binary()), pa.array(body, pa.binary())],
                ["doc_id", "n_shingles", "print", "body"])
    return run


DESCRIBED = "doc_id long, n_shingles long, print binary, body binary"


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and order: region, the deeper values as sort key, document."""
    at = np.arange(ORDERS)[:, None] * STRIDE
    first = (at + np.arange(REGION_DEPTH)) % SIGNATURE
    deeper = (at + REGION_DEPTH + np.arange(DEEPER)) % SIGNATURE
    for part in slices(batches, 2048):
        n = part.num_rows
        sig = np.frombuffer(b"".join(part.column("body").to_pylist()), np.uint32).reshape(n, -1)
        region = np.broadcast_to(np.arange(1, ORDERS + 1, dtype=np.uint64), (n, ORDERS)).copy()
        for k in range(REGION_DEPTH):
            region = mix(region * _SHINGLE[k] + sig[:, first[:, k]])
        # The lowest bits tell the order, so that a scan knows it without another column.
        region = (region & ~np.uint64(31)) | np.arange(ORDERS, dtype=np.uint64)
        path = np.ascontiguousarray(sig[:, deeper].astype(">u4")).tobytes()
        size = DEEPER * 4
        ids = part.column("doc_id").to_numpy(zero_copy_only=False)
        yield pa.RecordBatch.from_arrays(
            [pa.array(region.ravel().view(np.int64)),
             pa.array([path[i:i + size] for i in range(0, len(path), size)], pa.binary()),
             pa.array(np.repeat(ids, ORDERS))], ["region", "path", "doc_id"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of a sorted stretch of rows."""
    region, ids, place = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    for part in batches:
        kept = len(region)
        region = np.concatenate([region, part.column("region").to_numpy()])
        ids = np.concatenate([ids, part.column("doc_id").to_numpy()])
        starts = np.flatnonzero(np.r_[True, region[1:] != region[:-1]])
        fresh = np.arange(len(region)) - np.repeat(starts, np.diff(np.r_[starts, len(region)]))
        if kept:  # a region that began earlier goes on counting
            fresh[:starts[1] if len(starts) > 1 else len(region)] += place[0]
        place = fresh
        left, right = [], []
        for k in range(1, SMALL_REGION + 1):
            i = np.arange(max(k, kept), len(region))
            i = i[region[i] == region[i - k]]
            if k == 1:
                i = i[(place[i] <= SMALL_REGION) | ((region[i] & 31) < CHAIN_ORDERS)]
            else:
                i = i[place[i] <= SMALL_REGION]
            left.append(ids[i - k])
            right.append(ids[i])
        a, b = np.concatenate(left), np.concatenate(right)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
        region, ids, place = (x[-SMALL_REGION:] for x in (region, ids, place))


def _across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row of a large region with the likest near row of another component, if any is like it.

    One link joins two components, so a row needs no more partners than that.
    """
    region, ids, label = (np.empty(0, np.int64) for _ in range(3))
    sketch = np.empty((0, SIGNATURE), np.uint8)
    least = int(SKETCH_SHARE * SIGNATURE)
    for part in slices(batches, 8192):
        kept = len(region)
        region = np.concatenate([region, part.column("region").to_numpy()])
        ids = np.concatenate([ids, part.column("doc_id").to_numpy()])
        label = np.concatenate([label, part.column("label").to_numpy()])
        sig = np.frombuffer(b"".join(part.column("body").to_pylist()), np.uint32)
        sketch = np.concatenate([sketch, sig.reshape(-1, SIGNATURE).astype(np.uint8)])
        most, partner = np.full(len(region), least - 1), np.full(len(region), -1)
        for k in range(1, REACH + 1):
            i = np.arange(max(k, kept), len(region))
            i = i[(region[i] == region[i - k]) & (label[i] != label[i - k])]
            alike = (sketch[i] == sketch[i - k]).sum(axis=1)
            i, alike = i[alike > most[i]], alike[alike > most[i]]
            most[i], partner[i] = alike, i - k
        i = np.flatnonzero(partner >= 0)
        a, b = ids[partner[i]], ids[i]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])
        region, ids, label, sketch = (x[-REACH:] for x in (region, ids, label, sketch))


def _spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and shingle."""
    for part in slices(batches):
        sets = [np.frombuffer(s, np.int64) for s in part.column("body").to_pylist()]
        size = np.array([len(s) for s in sets])
        column = lambda name: np.repeat(part.column(name).to_numpy(zero_copy_only=False), size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(column("doc_id")), pa.array(column("label")), pa.array(np.repeat(size, size)),
             pa.array(np.concatenate(sets))], ["doc_id", "label", "size", "shingle"])


def _parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document, whether an odd number of its shingles falls into each of 64 * PARITIES bins."""
    for part in slices(batches):
        bits = np.stack([np.bincount((np.frombuffer(s, np.uint64) % np.uint64(64 * PARITIES)).astype(np.int64),
                                     minlength=64 * PARITIES) & 1 for s in part.column("body").to_pylist()])
        words = np.packbits(bits.astype(np.uint8), axis=1).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), *(pa.array(np.ascontiguousarray(w)) for w in words.T)],
            ["doc_id", *(f"p{k}" for k in range(PARITIES))])


def _sharing_rare(sets: DataFrame, percent: int) -> DataFrame:
    """sets: doc_id, label, body. Every pair of different labels that can be similar enough.

    Shingles are ranked from rare to common. The first one that two similar sets share leaves
    enough behind it in both: at least ``percent`` of the larger set, and in one of the two at
    least the share that sets of equal size must have in common. So a passage held by thousands
    of texts makes no pairs unless it nearly suffices to make them similar. Two sets differ in at
    least as many shingles as their parities differ in bits, which rules out most other pairs.
    """
    rows = sets.mapInArrow(_spread, "doc_id long, label long, size long, shingle long")
    # What only one component holds can't lead to another; it ranks before all the rest.
    shared = materialize(
        rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("lo"),
                                    F.max("label").alias("hi"))
        .where("lo != hi").select("shingle", "n"), "shared-shingles")
    ranked = (rows.join(shared, "shingle").groupBy("doc_id", "label", "size")
              .agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common"))
              .where(100 * F.size("common") >= percent * F.col("size")))
    first = (
        ranked.select("doc_id", "label", "size", F.size("common").alias("n"), F.posexplode("common"))
        .select("doc_id", "label", "size", (F.col("n") - F.col("pos")).alias("behind"), "col.shingle")
        .where(100 * F.col("behind") >= percent * F.col("size")))
    parities = sets.mapInArrow(_parities, "doc_id long, " + ", ".join(f"p{k} long" for k in range(PARITIES)))
    first = materialize(first.join(parities, "doc_id"), "rare-shingles")
    differ = sum((F.bit_count(F.col(f"x.p{k}").bitwiseXOR(F.col(f"y.p{k}"))) for k in range(PARITIES)), F.lit(0))
    early = (100 + percent) * F.col("behind") >= 2 * percent * F.col("size")
    one, other = first.where(early).alias("x"), first.withColumn("early", early).alias("y")
    return one.join(other, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.label") != F.col("y.label"))
                    & (~F.col("y.early") | (F.col("x.doc_id") < F.col("y.doc_id")))
                    & ((100 + percent) * F.least("x.behind", "y.behind")
                       >= percent * (F.col("x.size") + F.col("y.size")))
                    & ((100 + percent) * differ <= (100 - percent) * (F.col("x.size") + F.col("y.size")))).select(
        F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            keep = []
            for x, y in zip(part.column("set_a").to_pylist(), part.column("set_b").to_pylist()):
                n, m = len(x) // 8, len(y) // 8
                near = 100 * min(n, m) >= percent * max(n, m)
                if near:
                    both = np.concatenate([np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)])
                    both.sort(kind="stable")
                    common = int((both[1:] == both[:-1]).sum())
                    near = 100 * common >= percent * (n + m - common)
                keep.append(near)
            yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _sets(wanted: DataFrame, documents: DataFrame, nodes: DataFrame, width: int) -> DataFrame:
    """The full shingle sets of the wanted nodes."""
    return materialize(
        documents.join(wanted, "doc_id", "left_semi").mapInArrow(_describe(True, width), DESCRIBED)
        .join(nodes.select("doc_id", "print"), ["doc_id", "print"], "left_semi")
        .select("doc_id", "body"), "sets")


def _confirmed(pairs: DataFrame, documents: DataFrame, nodes: DataFrame, width: int,
               percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    pairs = materialize(pairs.where("a != b").distinct(), "pairs")
    # Written first: when few documents are wanted, Spark then sends their ids to the texts.
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted")
    sets = _sets(wanted, documents, nodes, width)
    joined = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("body").alias("set_a")), "a")
              .join(sets.select(F.col("doc_id").alias("b"), F.col("body").alias("set_b")), "b"))
    return materialize(joined.mapInArrow(_confirm(percent), "a long, b long").distinct(), "links")


def _divided(entries: DataFrame, labels: DataFrame) -> DataFrame:
    """The entries, with labels, of regions whose members are in different components."""
    inside = (entries.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("label", F.coalesce("label", "doc_id")))
    mixed = (inside.groupBy("region").agg(F.min("label").alias("lo"), F.max("label").alias("hi"))
             .where("lo != hi").select("region"))
    return inside.join(mixed, "region")


def near_duplicates(documents: DataFrame, width: int = SHINGLE_WORDS,
                    percent: int = PERCENT) -> DataFrame:
    """documents: doc_id, text (other columns are ignored).

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable over links), kept
    (doc_id is that id), one row per input row. Texts without words, null texts and rows without
    doc_id are linked with nothing; the latter have no component and are kept. Rows that share a
    doc_id are the same document.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = materialize(documents.mapInArrow(_describe(False, width), DESCRIBED), "signatures")
    linkable = described.where("n_shingles > 0 and doc_id is not null")
    groups = linkable.groupBy("print").agg(F.min("doc_id").alias("doc_id"))
    nodes = materialize(linkable.join(groups, ["print", "doc_id"])
                        .dropDuplicates(["print", "doc_id"]).select("doc_id", "print", "body"),
                        "nodes")
    entries = materialize(nodes.mapInArrow(_orders, "region long, path binary, doc_id long"),
                          "orders")
    pairs = (entries.repartitionByRange("region", "path", "doc_id")
             .sortWithinPartitions("region", "path", "doc_id")
             .mapInArrow(_neighbours, "a long, b long"))
    links = _confirmed(pairs, documents, nodes, width, percent)
    labels = components(links)

    large = entries.groupBy("region").count().where(F.col("count") > SMALL_REGION + 1)
    crowded = materialize(entries.join(materialize(large.select("region"), "regions"), "region"), "crowded")
    # A region whose members are all connected has nothing left to find.
    rest = materialize(_divided(crowded, labels).join(nodes.select("doc_id", "body"), "doc_id"),
                       "large-regions")
    more = (rest.repartitionByRange("region", "path", "doc_id")
            .sortWithinPartitions("region", "path", "doc_id")
            .mapInArrow(_across, "a long, b long"))
    found = _confirmed(more, documents, nodes, width, percent)
    if not found.isEmpty():
        links = links.union(found)
        labels = components(links)

    apart = materialize(_divided(rest.select("region", "doc_id"), labels)
                        .select("doc_id", "label").distinct(), "apart")
    if not apart.isEmpty():
        sets = _sets(apart, documents, nodes, width).dropDuplicates(["doc_id"]).join(apart, "doc_id")
        found = _confirmed(_sharing_rare(sets, percent), documents, nodes, width, percent)
        if not found.isEmpty():
            labels = components(links.union(found))

    named = (nodes.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .select("print", F.coalesce("label", "doc_id").alias("found")))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("found", "doc_id"))
    return (described.select("doc_id", "n_shingles", "print").join(named, "print", "left")
            .select("doc_id", "n_shingles", own.alias("component_id"),
                    F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(load(spark, folder, "documents"))
