"""Align the tokens of two tokenizers on the same texts.

Both tokenizers' token ends are byte offsets in ascending order, so aligning them is one merge.
The merge is cut into pieces of equal work: on every so-manieth diagonal of the merge path a binary
search finds how many ends of either side come before it, and the pieces are merged on their own.
Each step of a piece is an overlap of one A token with one B token. Ends that both sides share
close a group; groups that run over the edge of a piece are joined by counting shared ends on.

How many documents hold a pair of ids is known only after all texts were read. Each task therefore
gathers its documents into blocks with one list of distinct pairs. Only those lists are counted
over the corpus and looked up again, so the work grows with the pairs of blocks, not with links.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kontor.llm.byte_tokens import byte_encoding
from kontor.llm.common import load, materialize, slices

PIECE = 1 << 15
BLOCK_LINKS = 1 << 20


def split_path(a: np.ndarray, b: np.ndarray, work: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces of ``work`` steps begin in the merge of two ascending arrays, and its end.

    On the diagonal i + j = d the path passes the point where a[:i] and b[:j] are the d smallest.
    Equal ends stay in one piece.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), work), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        i = (low + high) // 2
        # b[d - i - 1] is the last taken from b if only i come from a.
        more = open_ & (a[np.minimum(i, len(a) - 1)] <= b[np.clip(diagonal - i - 1, 0, len(b) - 1)])
        low, high = np.where(more, i + 1, low), np.where(open_ & ~more, i, high)
    i, j = low, diagonal - low
    inner = (i > 0) & (j < len(b))
    j[inner] += a[i[inner] - 1] == b[j[inner]]
    return i, j


def merge_piece(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ends of one piece in order, each once: (end, ends of a before it, of b before it, shared)."""
    both = np.sort(np.concatenate([a, b]), kind="stable")
    new, again = np.diff(both, prepend=-1) != 0, np.diff(both, append=-1) == 0
    ends = both[new]
    return ends, np.searchsorted(a, ends), np.searchsorted(b, ends), again[new]


def overlaps(a: np.ndarray, b: np.ndarray, work: int = PIECE):
    """Overlaps of tokens that end at a and b: (end, index in a, index in b, whether both end there)."""
    if not len(a):
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(bool)
    i, j = split_path(a, b, work)
    pieces = []
    for a0, a1, b0, b1 in zip(i, i[1:], j, j[1:]):
        ends, from_a, from_b, shared = merge_piece(a[a0:a1], b[b0:b1])
        pieces.append((ends, from_a + a0, from_b + b0, shared))
    return tuple(map(np.concatenate, zip(*pieces)))


class Aligner:
    """Tokens and overlaps of texts under a byte-level (A) and a SentencePiece (B) vocabulary."""

    def __init__(self, vocabulary: str, model: bytes):
        self.a = byte_encoding(vocabulary)
        self.b = lib = SentencePieceProcessor(model_proto=model)
        self.a_bytes = [b""] * self.a.n_vocab
        for token in self.a.token_byte_values():
            self.a_bytes[self.a.encode_single_token(token)] = token
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if lib.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(lib.id_to_piece, range(lib.vocab_size())))]
        self.a_size, self.b_size = (np.array([*map(len, t)]) for t in (self.a_bytes, self.b_bytes))
        # How each id is written: within a group's list, and as its last.
        self.written = ([f"{i}{mark}".encode() for i in range(len(self.a_bytes)) for mark in ",|"]
                        + [f"{i}{mark}".encode() for i in range(len(self.b_bytes)) for mark in ",;"])

    def tokens(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of A and B; none for texts that are empty or that B doesn't give back byte for byte."""
        out_a, out_b = [], []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            whole = (" " + text).encode()
            # A has a token for every byte and always gives back the text; B may not.
            same = b"".join(map(self.b_bytes.__getitem__, b)) == whole
            out_a.append(self.a.encode_ordinary(" " + text) if same else [])
            out_b.append(b if same else [])
        return out_a, out_b

    def align(self, texts: list[str]):
        """Per text: n_a, n_b, n_groups, n_links, groups; and the pairs of all links in order.

        A pair is a's id times the size of B's vocabulary plus b's id.
        """
        listed_a, listed_b = self.tokens(texts)
        n_a, n_b = (np.array([*map(len, t)]) for t in (listed_a, listed_b))
        a, b = (np.fromiter(chain.from_iterable(t), np.int64) for t in (listed_a, listed_b))
        # Laid end to end, all texts are one merge; every text ends where both sides end.
        ends_a, ends_b = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        ends, of_a, of_b, shared = overlaps(ends_a, ends_b)
        close = ends[shared]
        to_a, to_b = np.cumsum(n_a), np.cumsum(n_b)
        text_end = np.append(0, ends_a)[to_a]
        links, groups = np.searchsorted(ends, text_end, "right"), np.searchsorted(close, text_end, "right")
        # Order of writing: the A ids of a group, then its B ids.
        group_a, group_b = np.searchsorted(close, ends_a), np.searchsorted(close, ends_b)
        written = np.empty(len(a) + len(b), np.int64)
        before_b = np.append(0, np.searchsorted(ends_b, close, "right"))
        upto_a = np.searchsorted(ends_a, close, "right")
        written[np.arange(len(a)) + before_b[group_a]] = 2 * a + (ends_a == close[group_a])
        written[np.arange(len(b)) + upto_a[group_b]] = 2 * (b + len(self.a_bytes)) + (ends_b == close[group_b])
        text, at, lines = written.tolist(), 0, []
        for end in (to_a + to_b).tolist():
            lines.append(b"".join(map(self.written.__getitem__, text[at:end]))[:-1])
            at = end
        pairs = a[of_a] * len(self.b_bytes) + b[of_b]
        return n_a, n_b, np.diff(groups, prepend=0), np.diff(links, prepend=0), lines, pairs


@lru_cache(maxsize=1)
def aligner_of(vocabulary: str, model: bytes) -> Aligner:
    """The aligner of a Python worker, kept for its later tasks."""
    return Aligner(vocabulary, model)


# A row is a document, with where its pairs stand in its block's list, or an entry of such a list.
BLOCK = ("block string, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
         "refs array<int>, times array<int>, at int, pair long, holders long")
VALUED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
          "groups_sha256 string")
ARROW = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "array<int>": pa.list_(pa.int32())}


def _rows(block: str, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """Rows of a block that have only the given columns; the others are null."""
    n, types = len(next(iter(columns.values()))), dict(c.split() for c in BLOCK.split(", "))
    columns = {"block": pa.repeat(block, n)} | columns
    return pa.RecordBatch.from_arrays([columns[c] if c in columns else pa.nulls(n, ARROW[t]) for c, t in types.items()],
                                      list(types))


class Block:
    """Aligned documents of one task with the distinct pairs of ids that they link."""

    def __init__(self):
        self.rows: list[pa.RecordBatch] = []
        self.sizes: list[np.ndarray] = []
        self.pairs: list[np.ndarray] = []
        self.times: list[np.ndarray] = []
        self.links = 0

    def add(self, doc_id: pa.Array, aligner: Aligner, texts: list[str]) -> None:
        n_a, n_b, n_groups, n_links, lines, pairs = aligner.align(texts)
        document = np.repeat(np.arange(len(texts)), n_links)
        # Pairs fit 32 bits, so document and pair sort as one number.
        held, times = np.unique(document << 32 | pairs, return_counts=True)
        digests = [hashlib.sha256(line).hexdigest() if line else "" for line in lines]
        self.rows.append(pa.RecordBatch.from_arrays(
            [doc_id.cast(pa.int64()), *map(pa.array, (n_a, n_b, n_groups, n_links)), pa.array(digests, pa.string())],
            ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]))
        self.sizes.append(np.bincount(held >> 32, minlength=len(texts)))
        self.pairs.append(held & 0xFFFFFFFF)
        self.times.append(times)
        self.links += len(pairs)

    def batches(self) -> Iterator[pa.RecordBatch]:
        """The block's documents, then its list of pairs with the number of documents that hold each."""
        block = uuid.uuid4().hex
        pairs, refs = np.unique(np.concatenate(self.pairs), return_inverse=True)
        ends = pa.array(np.append(0, np.cumsum(np.concatenate(self.sizes))), pa.int32())
        documents = pa.Table.from_batches(self.rows).combine_chunks()
        lists = {"refs": refs, "times": np.concatenate(self.times)}
        yield _rows(block, {c: documents[c].combine_chunks() for c in documents.column_names}
                    | {c: pa.ListArray.from_arrays(ends, pa.array(v, pa.int32())) for c, v in lists.items()})
        yield _rows(block, {"at": pa.array(np.arange(len(pairs)), pa.int32()), "pair": pa.array(pairs, pa.int64()),
                            "holders": pa.array(np.bincount(refs, minlength=len(pairs)), pa.int64())})


def _valued(documents: pa.Table, known: pa.Table) -> pa.Table:
    """Give every document of a block the corpus-wide counts of its links."""
    count, best = np.zeros(known.num_rows, np.int64), np.zeros(known.num_rows, np.int64)
    if known.num_rows:
        at = known["at"].to_numpy()
        count[at], best[at] = known["count"].to_numpy(), known["best"].to_numpy()
    refs, times = (documents[c].combine_chunks() for c in ("refs", "times"))
    document = np.repeat(np.arange(len(refs)), refs.value_lengths().to_numpy())
    refs, times = refs.flatten().to_numpy(), times.flatten().to_numpy()
    total, n_best = np.zeros(documents.num_rows, np.int64), np.zeros(documents.num_rows, np.int64)
    np.add.at(total, document, times * count[refs])
    np.add.at(n_best, document, times * best[refs])
    return (documents.append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(total))
            .select([c.split()[0] for c in VALUED.split(", ")]))


def align(documents: DataFrame, byte_vocabulary: str, piece_model: str, block_links: int = BLOCK_LINKS) -> DataFrame:
    """documents: doc_id, text. A is the byte-level vocabulary file, B the SentencePiece model.

    Returns per input row: doc_id, n_a, n_b (tokens), n_groups, n_links (overlapping tokens),
    n_best (links whose pair of ids is held by the most documents of all pairs of its A id),
    count_sum (over links, the documents that hold the link's pair), groups_sha256 (digest of all
    groups, written ``a1,a2|b1;a3|b2``). Texts that are null, empty, or that B changes have zeros and ''.
    Repeated rows count as documents of their own.
    """
    context = documents.sparkSession.sparkContext
    with open(byte_vocabulary, encoding="utf-8") as a, open(piece_model, "rb") as b:
        files = context.broadcast((a.read(), b.read()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = aligner_of(*files.value), Block()
        for part in slices(batches):
            block.add(part.column("doc_id"), aligner, [t or "" for t in part.column("text").to_pylist()])
            if block.links >= block_links:
                yield from block.batches()
                block = Block()
        if block.rows:
            yield from block.batches()

    blocks = materialize(documents.select("doc_id", "text").mapInArrow(run, BLOCK), "aligned")
    width = SentencePieceProcessor(model_file=piece_model).vocab_size()
    listed = blocks.filter("pair is not null").select("block", "at", "pair", "holders")
    counts = listed.groupBy("pair").agg(F.sum("holders").alias("count")).withColumn(
        "a", F.floor(F.col("pair") / width))
    top = counts.groupBy("a").agg(F.max("count").alias("top"))  # at most one row per A id
    counts = counts.join(top, "a").select("pair", "count", (F.col("count") == F.col("top")).cast("long").alias("best"))
    known = listed.join(counts, "pair").select(F.col("block").alias("of_block"), "at", "count", "best")
    # A task holds one block at a time, however many it has to value.
    held = blocks.filter("pair is null").drop("at", "pair", "holders")
    return held.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(_valued, VALUED)


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens under the byte vocabulary aligned with those of the piece model."""
    path = os.environ["TOKENIZER_DIR"]
    return align(load(spark, folder, "documents"), os.path.join(path, "byte_bpe_50k.json"),
                 os.path.join(path, "piece_bpe_32k.model"))
