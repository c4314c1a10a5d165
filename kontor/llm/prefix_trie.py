"""The trie of all conversation beginnings, with what sharing each of them would save.

Conversations become rows of turn symbols, so sorting them puts all that begin alike side by side.
The sorted rows are cut into shards. A shard's trie is a balanced string of parentheses, one pair
per node in depth-first order: the close that belongs to an open parenthesis ends the node's
subtree, "()" is a leaf, and sums over a subtree are differences of running sums. Closes are found
by the excess of open parentheses, whose minimum is kept per block and per group of blocks.

Only nodes on a shard's first and last path can go on in the next shard. These spines are few; they
are merged into a trie of their own by the same code, and complete the shards' nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.common import load, materialize

SYMBOL = 20  # bytes: a digest of role and text, then the text's length
SHARD_NODES = 1 << 20
FAN = 64


def find_close(opens: np.ndarray) -> np.ndarray:
    """Position of the close that belongs to each open parenthesis of a balanced string.

    opens: True for "(". The close is the first later place whose excess lies below the open's own.
    """
    levels = [np.cumsum(np.where(opens, 1, -1))]
    while len(levels[-1]) > FAN:
        rest = -len(levels[-1]) % FAN
        levels.append(np.pad(levels[-1], (0, rest), constant_values=levels[-1].max()).reshape(-1, FAN).min(axis=1))
    at = np.flatnonzero(opens)
    below = levels[0][at]  # look for an excess smaller than this
    at, level = at + 1, np.zeros(len(at), np.int64)
    found = np.zeros(len(at), bool)
    left = np.arange(len(at))
    while len(left):
        for depth, excess in enumerate(levels):
            here = left[level[left] == depth]
            hit = excess[np.minimum(at[here], len(excess) - 1)] < below[here]
            down, on = here[hit], here[~hit]
            if depth:  # the close lies within this block
                at[down] *= FAN
                level[down] -= 1
            else:
                found[down] = True
            at[on] += 1
            up = on[(at[on] % FAN == 0) & (depth + 1 < len(levels))]  # a whole block lies ahead
            at[up] //= FAN
            level[up] += 1
        left = left[~found[left]]
    return at


def range_min(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Smallest of values[start:end] for many non-empty ranges, by ranges of doubling width."""
    out = np.empty(len(start), values.dtype)
    power = np.frexp(end - start)[1] - 1
    for k in range(int(power.max(initial=-1)) + 1):
        some = power == k
        out[some] = np.minimum(values[start[some]], values[end[some] - (1 << k)])
        values = np.minimum(values[:-(1 << k)], values[1 << k:]) if len(values) > 1 << k else values
    return out


class Trie:
    """Nodes, in depth-first order, of sequences of symbols given in ascending order.

    ``ends`` holds the node at which each sequence ends, ``depth``, ``parent`` and ``size`` (the length
    noted in the last symbol) are per node. The root comes first and is its own parent.
    """

    def __init__(self, keys: list[bytes]):
        depth, ends, symbols, path, last = [], [], [bytes(SYMBOL)], [], b""
        for key in keys:
            # The root is new to the first sequence only.
            shared = shared_symbols(key, last) if path else -1
            new = range(shared + 1, len(key) // SYMBOL + 1)
            path[shared + 1:] = range(len(depth), len(depth) + len(new))
            depth.extend(new)
            symbols.append(key[max(shared, 0) * SYMBOL:])
            ends.append(path[-1])
            last = key
        self.depth, self.ends = np.array(depth), np.array(ends)
        self.symbols = np.frombuffer(b"".join(symbols), np.uint8).reshape(-1, SYMBOL)
        self.size = self.symbols[:, -4:].copy().view(">u4").ravel().astype(np.int64)
        # After a node, as many close as the next one stands higher, and one.
        closes = self.depth - np.append(self.depth[1:], 0) + 1
        self.open_at = np.arange(len(depth)) + np.append(0, np.cumsum(closes)[:-1])
        opens = np.zeros(2 * len(depth), bool)
        opens[self.open_at] = True
        self.leaf = ~opens[self.open_at + 1]
        self.after = np.append(0, np.cumsum(opens))[find_close(opens)]  # first node beyond the subtree
        self._by_depth = np.lexsort((np.arange(len(depth)), self.depth))
        self._place = self.depth[self._by_depth] * len(depth) + self._by_depth
        self.parent = self.ancestor(np.arange(len(depth)), np.maximum(self.depth - 1, 0))

    def ancestor(self, node: np.ndarray, depth: np.ndarray) -> np.ndarray:
        """The last node at a depth that doesn't come after ``node``: on its path, if not below it."""
        return self._by_depth[np.searchsorted(self._place, depth * len(self.depth) + node, "right") - 1]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum over each node's subtree of a value per node."""
        upto = np.append(0, np.cumsum(values))
        return upto[self.after] - upto[:-1]

    def least(self, values: np.ndarray) -> np.ndarray:
        return range_min(values, np.arange(len(values)), self.after)

    def children(self, counted: np.ndarray) -> np.ndarray:
        """How many of the ``counted`` nodes are children of each node."""
        counted = counted & (self.depth > 0)
        return np.bincount(self.parent[counted], minlength=len(self.depth))


def shared_symbols(a: bytes, b: bytes) -> int:
    n, low, step = min(len(a), len(b)) // SYMBOL, 0, 8
    while low < n:
        high = min(low + step, n)
        if a[low * SYMBOL:high * SYMBOL] == b[low * SYMBOL:high * SYMBOL]:
            low, step = high, 2 * step
        elif step == 1 or high == low + 1:
            return low
        else:
            step = (high - low) // 2
    return n


SEQUENCE = "conv_id long, n_convs long, ends_sha256 string"
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string, shard long, side int, parent_side int, symbol binary")


def _batch(columns: dict, kinds: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
    fields = [f.split() for f in kinds.split(", ")]
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c := columns[n], pa.Array) else pa.array(c, types[t]) for n, t in fields], [n for n, _ in fields])


def _shard(rows: list[tuple], shard: int) -> pa.RecordBatch:
    """Nodes of one shard. Those on its first (side 0) and last path (side 1) count only what lies off both."""
    keys, conv_id, n_convs, digests = zip(*rows)
    trie = Trie(keys)
    nodes = np.arange(len(trie.depth))
    members, first = np.zeros(len(nodes), np.int64), np.full(len(nodes), np.iinfo(np.int64).max)
    members[trie.ends], first[trie.ends] = n_convs, conv_id
    members, first = trie.total(members), trie.least(first)
    side = np.full(len(nodes), -1)
    for end, which in ((trie.ends[-1], 1), (trie.ends[0], 0)):
        side[trie.ancestor(np.full(trie.depth[end] + 1, end), np.arange(trie.depth[end] + 1))] = which
    inner = side < 0
    above = np.where(inner, side[trie.parent], -1)
    ends = np.full(len(nodes), None, object)
    ends[trie.ends] = digests
    return _batch({
        "conv_id": first, "depth": trie.depth, "n_convs": members, "n_children": trie.children(inner),
        "parent_conv_id": pa.array(first[trie.parent], mask=~inner | (above >= 0)),
        "n_leaves": trie.total(trie.leaf & inner), "saved_tokens": trie.total((members - 1) * trie.size * inner),
        "ends_sha256": ends, "shard": np.full(len(nodes), shard), "side": pa.array(side.astype(np.int32), mask=inner),
        "parent_side": pa.array(above.astype(np.int32), mask=above < 0),
        "symbol": [None if i else s.tobytes() for i, s in zip(inner, trie.symbols)]}, NODE)


def _shards(nodes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, shard = [], 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "conv_id", "n_convs", "ends_sha256"))):
                held.append(row)
                size += len(row[0]) // SYMBOL + 1
                if size >= nodes:
                    yield _shard(held, shard)
                    held, size, shard = [], 0, shard + 1
        if held:
            yield _shard(held, shard)
    return run


def _spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the paths at the edges of all shards; rows come by shard, side and depth."""
    batches = list(batches)
    if not sum(b.num_rows for b in batches):
        return
    table = pa.Table.from_batches(batches)
    shard, side, depth, members, first, children, leaves, saved = (
        table.column(c).to_numpy() for c in ("shard", "side", "depth", "n_convs", "conv_id", "n_children", "n_leaves",
                                             "saved_tokens"))
    begins = np.flatnonzero((np.diff(shard, prepend=-1) != 0) | (np.diff(side, prepend=-1) != 0))
    symbols, keys = table.column("symbol").to_pylist(), []
    for at, to in zip(begins, np.append(begins[1:], len(side))):
        # A last path lists only what it doesn't share with its shard's first path.
        before = keys[-1][:(depth[at] - 1) * SYMBOL] if depth[at] else b""
        keys.append(before + b"".join(symbols[at + (depth[at] == 0):to]))
    trie = Trie(keys)
    node = trie.ancestor(trie.ends[np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(side))))], depth)
    total = np.zeros((4, len(trie.depth)), np.int64)
    for into, values in zip(total, (members, children, leaves, saved)):
        np.add.at(into, node, values)
    least = np.full(len(trie.depth), np.iinfo(np.int64).max)
    np.minimum.at(least, node, first)
    ends = np.full(len(trie.depth), None, object)
    own = table.column("ends_sha256").to_numpy()
    ended = np.array([e is not None for e in own])
    ends[node[ended]] = own[ended]
    members, children, leaves, saved = total
    children = children + trie.children(trie.depth > 0)
    leaves = leaves + trie.total(children == 0)
    saved = saved + trie.total((members - 1) * trie.size)
    new = np.zeros(len(node), bool)
    new[np.unique(node, return_index=True)[1]] = True
    yield _batch({
        "conv_id": least[node], "depth": depth, "n_convs": members[node], "n_children": children[node],
        "parent_conv_id": pa.array(least[trie.parent[node]], mask=depth == 0), "n_leaves": leaves[node],
        "saved_tokens": saved[node], "ends_sha256": ends[node], "shard": shard, "side": side, "new": new}, SPINE)


SPINE = NODE.replace("parent_side int, symbol binary", "new boolean")
RESULT = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per sequence its smallest member, their number and the digest of all; rows come by sequence and id."""
    last, first, n, digest = None, 0, 0, hashlib.sha256()
    for batch in batches:
        done = []
        for sequence, conv_id in zip(batch.column("sequence").to_pylist(), batch.column("conv_id").to_pylist()):
            if sequence != last:
                if n:
                    done.append((first, n, digest.hexdigest()))
                last, first, n, digest = sequence, conv_id, 0, hashlib.sha256()
            digest.update(b",%d" % conv_id if n else b"%d" % conv_id)
            n += 1
        if done:
            yield _batch(dict(zip(("conv_id", "n_convs", "ends_sha256"), zip(*done))), SEQUENCE)
    if n:
        yield _batch({"conv_id": [first], "n_convs": [n], "ends_sha256": [digest.hexdigest()]}, SEQUENCE)


def turn_symbol(role: Column, text: Column) -> Column:
    """Equal for equal turns only; null role or text counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    return F.unhex(F.concat(digest, F.lpad(F.hex(F.octet_length(text)), 8, "0")))


def prefix_trie(sequences: DataFrame, shard_nodes: int = SHARD_NODES) -> DataFrame:
    """sequences: conv_id (unique, not null), key (all turn symbols in order, joined).

    Returns per node, that is per distinct beginning of any length, the empty one included: conv_id
    (smallest member), depth, parent_conv_id (null for the root), n_convs (members), n_children,
    n_leaves (childless nodes in the subtree), saved_tokens (over the subtree, members but one times
    the bytes of the node's last text), ends_sha256 (digest of the members that end here, ascending
    and joined by commas). No rows for no sequences.
    """
    whole = sequences.select(F.unhex(F.md5("key")).alias("sequence"), "conv_id")
    members = whole.repartition("sequence").sortWithinPartitions("sequence", "conv_id").mapInArrow(_members, SEQUENCE)
    distinct = sequences.join(members, "conv_id")
    nodes = materialize(distinct.repartitionByRange("key").sortWithinPartitions("key")
                        .mapInArrow(_shards(shard_nodes), NODE), "trie-nodes")
    # Two paths per shard of a million nodes: small enough for one task.
    spines = materialize(nodes.where("side is not null").repartition(1).sortWithinPartitions("shard", "side", "depth")
                         .mapInArrow(_spines, SPINE), "trie-spines")
    above = spines.select("shard", F.col("side").alias("parent_side"), (F.col("depth") + 1).alias("depth"),
                          F.col("conv_id").alias("above"))
    inner = nodes.where("side is null and parent_side is null").select(RESULT)
    below = (nodes.where("side is null and parent_side is not null").join(above, ["shard", "parent_side", "depth"])
             .withColumn("parent_conv_id", F.col("above")).select(RESULT))
    out = inner.unionByName(below).unionByName(spines.where("new").select(RESULT))
    return out.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
