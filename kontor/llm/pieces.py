"""Encode texts into SentencePiece ids, and back, for vocabularies of the merge type.

A text is normalised by the model's own rules and begins as single characters. An agenda holds
every adjacent pair that forms a piece, best score first and leftmost among equals; the head is
merged until the agenda is empty. Characters without a piece become byte pieces. No piece of such
a vocabulary reaches over the start of a word, so every task encodes each distinct word once, and
compares each Arrow batch's new words with the sentencepiece library.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kontor.llm.common import load, slices

SPACE = "▁"  # stands for a space within pieces
REMEMBERED = 500_000
SHORT = 64
NEVER = math.inf
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class MergeEncoder:
    """Ids of normalised text, found by an agenda of adjacent pairs."""

    def __init__(self, model: bytes):
        self.library = lib = SentencePieceProcessor(model_proto=model)
        size = lib.vocab_size()
        plain = [i for i in range(size) if not (
            lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i))]
        self.ids = {lib.id_to_piece(i): i for i in plain}
        self.cost = {piece: -lib.get_score(i) for piece, i in self.ids.items()}
        self.byte_ids = {int(lib.id_to_piece(i)[1:-1], 16): i for i in range(size) if lib.is_byte(i)}
        self.unknown = lib.unk_id()
        # A vocabulary with pieces that run on into a next word can't be cut into words.
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self.known: dict[str, bytes] = {}

    def merge(self, text: str) -> list[int]:
        """Ids of one word, or of any normalised text."""
        parts = self._merge_short(text) if len(text) <= SHORT else self._merge_long(text)
        out: list[int] = []
        for part in parts:
            if part in self.ids:
                out.append(self.ids[part])
            elif self.byte_ids:
                out.extend(self.byte_ids[b] for b in part.encode())
            elif not out or out[-1] != self.unknown:
                out.append(self.unknown)
        return out

    def _merge_short(self, text: str) -> list[str]:
        # A few pairs are searched faster in a list than kept in a heap.
        parts, cost_of = list(text), self.cost.get
        agenda = [cost_of(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while agenda and (best := min(agenda)) != NEVER:
            at = agenda.index(best)
            parts[at] += parts.pop(at + 1)
            del agenda[at]
            if at < len(agenda):
                agenda[at] = cost_of(parts[at] + parts[at + 1], NEVER)
            if at:
                agenda[at - 1] = cost_of(parts[at - 1] + parts[at], NEVER)
        return parts

    def _merge_long(self, text: str) -> list[str]:
        cost, parts = self.cost, list(text)
        left, right = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        agenda = [(cost[a + b], i, a + b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in cost]
        heapq.heapify(agenda)
        right[-1] = -1
        while agenda:
            _, at, piece = heapq.heappop(agenda)
            gone = right[at]
            if not parts[at] or gone < 0 or parts[at] + parts[gone] != piece:
                continue  # one of the pair has become part of another piece
            parts[at], parts[gone] = piece, ""
            right[at] = after = right[gone]
            if after >= 0:
                left[after] = at
                if (joined := piece + parts[after]) in cost:
                    heapq.heappush(agenda, (cost[joined], at, joined))
            before = left[at]
            if before >= 0 and (joined := parts[before] + piece) in cost:
                heapq.heappush(agenda, (cost[joined], before, joined))
        return [part for part in parts if part]

    def check(self, found: dict[str, list[int]]) -> None:
        """Stop if the library encodes any of these words differently."""
        # The library puts one space before a text; a lone space can't be asked for that way.
        words = [w for w in found if w.startswith(SPACE) and w != SPACE]
        for word, ids in zip(words, self.library.encode([w[1:] for w in words], num_threads=1)):
            if ids != found[word]:
                raise ValueError(f"not a merge-type vocabulary: {word!r} gives {ids}, merging {found[word]}")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit numbers."""
        normal = self.library.normalize(texts)
        cut = [_WORD.findall(t) if self.by_word else [t] if t else [] for t in normal]
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        new = {word: self.merge(word) for word in {w for words in cut for w in words}.difference(known)}
        self.check(new)
        packed = {word: array("i", ids).tobytes() for word, ids in new.items()}
        known.update(packed)
        out = [b"".join(map(known.__getitem__, words)) for words in cut]
        for word in packed:
            if len(word) > SHORT:
                del known[word]
        return out


@lru_cache(maxsize=1)
def encoder_of(model: bytes) -> MergeEncoder:
    """The encoder of a Python worker, which later tasks find with its words remembered."""
    return MergeEncoder(model)


def _lists(ids: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)]) // 4
    return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(np.frombuffer(b"".join(ids), np.int32))
                                         ).cast(pa.list_(pa.int32()))


def _model(documents: DataFrame, path: str):
    with open(path, "rb") as f:
        return documents.sparkSession.sparkContext.broadcast(f.read())


def encode(documents: DataFrame, model_path: str) -> DataFrame:
    """documents: doc_id, text. Returns doc_id, ids (array<int>, the end id last) per input row.

    A null text counts as empty and has the end id alone. Repeated rows are encoded each.
    """
    model = _model(documents, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model.value)
        end = np.array([encoder.library.eos_id()], np.int32).tobytes()
        for part in slices(batches):
            ids = encoder.encode([t or "" for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), _lists([i + end for i in ids])], ["doc_id", "ids"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """encoded: doc_id, ids. Returns doc_id, ids, text; null ids count as none.

    Control ids have no text, and the space that encoding put before the text is taken off again.
    Bytes that are no UTF-8 read as U+FFFD each.
    """
    model = _model(encoded, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lib = SentencePieceProcessor(model_proto=model.value)

        def shown(i: int) -> bytes:
            if lib.is_byte(i):
                return bytes([int(lib.id_to_piece(i)[1:-1], 16)])
            if lib.is_control(i) or lib.is_unknown(i):
                return lib.decode([i]).encode()
            return lib.id_to_piece(i).replace(SPACE, " ").encode()

        table = [shown(i) for i in range(lib.vocab_size())]

        def text(ids: list[int]) -> str:
            raw = b"".join(map(table.__getitem__, ids))
            try:
                return raw.decode().removeprefix(" ")
            except UnicodeDecodeError:  # byte pieces that stand for no character
                return lib.decode(ids)

        for part in slices(batches):
            ids = part.column("ids")
            # Numbers become Python's own much faster all at once than list by list.
            flat, ends = ids.flatten().to_numpy().tolist(), np.cumsum(ids.value_lengths().fill_null(0)).tolist()
            texts = [text(flat[at:end]) for at, end in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), ids, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digests of every document's ids and of the text that they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    back = decode(encode(load(spark, folder, "documents"), path), path)
    return back.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
