"""Pack tokenised documents into training sequences so that neighbours resemble each other.

Each document's hashed token counts are projected to three dimensions; the place of that point on
a Hilbert curve is its key. Documents are range-sorted by key, which keeps like texts together,
and every task lays its stretch of the curve end to end and cuts it into full sequences. What is
left at the end of a stretch is cut into powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from kontor.llm.byte_tokens import byte_encoding
from kontor.llm.common import load, materialize, slices

SEQUENCE = 2048
END_ID = 1
DIMENSIONS = 3
BITS = 10
HASHED = 4096
_PROJECTION = np.random.default_rng(3).normal(size=(HASHED, DIMENSIONS))


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of points with integer coordinates below 2 ** bits.

    From the highest bit down, the parts of the cube already entered are mirrored and swapped, so
    that the remaining coordinates read as a Gray code (Skilling, 2004).
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for i in range(n):
            inside = (x[i] >> b) & 1 == 1
            swap = np.where(inside, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inside, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> b) & 1 == 1, (1 << b) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def curve_keys(encoded: list[np.ndarray]) -> np.ndarray:
    points = np.empty((len(encoded), DIMENSIONS))
    for row, ids in enumerate(encoded):
        counts = np.log1p(np.bincount(ids % HASHED, minlength=HASHED))
        points[row] = counts @ _PROJECTION / np.sqrt((counts * counts).sum())
    share = 1 / (1 + np.exp(-1.7 * points))  # close to the normal distribution's own shares
    return hilbert_key(np.minimum((share * (1 << BITS)).astype(np.int64), (1 << BITS) - 1))


def encode(documents: DataFrame, vocabulary_path: str, end_id: int = END_ID) -> DataFrame:
    """doc_id, place (on the curve), width (bytes an id), ids (the end id last) per input row."""
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = documents.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(vocabulary.value)
        # Two bytes an id are enough for most vocabularies and halve what is stored and shuffled.
        kind = np.dtype("<u2" if encoding.n_vocab <= 1 << 16 else "<u4")
        for part in slices(batches):
            ids = [np.append(encoding.encode_to_numpy(t or "", allowed_special="all"), end_id).astype(kind)
                   for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(curve_keys(ids)), pa.array([kind.itemsize] * len(ids), pa.int32()),
                 pa.array([i.tobytes() for i in ids], pa.binary())], ["doc_id", "place", "width", "ids"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, place long, width int, ids binary")


PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
          "offset long, ids binary")


def _pack(size: int):
    def pieces(rows: Iterator[tuple], first: int) -> Iterator[list]:
        sequence, fill, last = first, 0, []
        for doc, ids in rows:
            n, start = len(ids) // 4, 0
            while start < n:
                take = min(n - start, size - fill)
                last.append([doc, start, take, n, fill, ids[4 * start:4 * (start + take)]])
                start, fill = start + take, fill + take
                if fill == size:
                    yield from ([sequence, *p] for p in last)
                    sequence, fill, last = sequence + 1, 0, []
        # The open sequence: cut at the powers of two that add up to its length.
        room = 1 << fill.bit_length() - 1 if fill else 0
        used, rest = 0, fill
        for doc, start, take, n, _, ids in last:
            while take:
                cut = min(take, room - used)
                yield [sequence, doc, start, cut, n, used, ids[:4 * cut]]
                start, take, used, ids = start + cut, take - cut, used + cut, ids[4 * cut:]
                if used == room:
                    rest -= room
                    sequence, used, room = sequence + 1, 0, 1 << rest.bit_length() - 1 if rest else 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((doc, np.frombuffer(ids, f"<u{width}").astype("<u4").tobytes())
                for part in slices(batches) for doc, width, ids in zip(
                    part.column("doc_id").to_pylist(), part.column("width").to_pylist(),
                    part.column("ids").to_pylist()))
        first = TaskContext.get().partitionId() << 40
        held: list[list] = []

        def batch() -> pa.RecordBatch:
            sequence, doc, start, length, n, offset, ids = zip(*held)
            crc = [zlib.crc32(i) for i in ids]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (doc, start, length, crc, n, sequence, offset)]
                + [pa.array(ids, pa.binary())],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"])

        for piece in pieces(rows, first):
            held.append(piece)
            if len(held) == 2048:
                yield batch()
                held.clear()
        if held:
            yield batch()
    return run


def pack(documents: DataFrame, vocabulary_path: str, size: int = SEQUENCE, end_id: int = END_ID) -> DataFrame:
    """documents: doc_id, text. Returns the pieces of all sequences.

    Per piece: doc_id, start and length (in its document's ids), ids_crc32, doc_tokens (with the
    end id), sequence_id, offset (in the sequence), ids (unsigned 32-bit). A null text counts as empty and yields
    its end id alone; repeated rows are packed each. Sequence numbers have gaps.
    """
    encoded = materialize(encode(documents, vocabulary_path, end_id), "token-ids")
    return (encoded.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
            .mapInArrow(_pack(size), PIECES))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences of the whole documents table under the byte vocabulary of $TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(load(spark, folder, "documents"), path).drop("ids")
