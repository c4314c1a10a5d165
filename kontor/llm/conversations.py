"""Conversations as sequences of turns, rebuilt so that neighbours begin alike, and their prefix trie."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.common import load, materialize
from kontor.llm.prefix_trie import SYMBOL, prefix_trie, turn_symbol

FAMILY = 5  # conversations that take their beginning from the first of them
LONGEST_HEAD = 8


def _rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One key per conversation; rows come by family, conversation and turn."""
    family, head, current, held = None, b"", None, []

    def finished() -> tuple[int, bytes]:
        nonlocal family, head
        turns = b"".join(held)
        base = current - current % FAMILY
        if base != family:
            family, head = base, b""
        if current == base:
            head = turns[:LONGEST_HEAD * SYMBOL]
        taken = zlib.crc32(b"%d" % current) % (LONGEST_HEAD + 1) * SYMBOL
        return current, head[:taken] + turns[taken:]

    for batch in batches:
        done = []
        ids = batch.column("conv_id").to_pylist()
        for conv_id, symbol in zip(ids, batch.column("symbol").to_pylist()):
            if conv_id != current:
                if held:
                    done.append(finished())
                current, held = conv_id, []
            held.append(symbol)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["conv_id", "key"])
    if held:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in finished()], ["conv_id", "key"])


def rebuilt(turns: DataFrame) -> DataFrame:
    """turns: conv_id, turn, role, text. Returns conv_id, key (the symbols of its rebuilt turns).

    Conversation c takes its first h turns from conversation c - c % 5 and the rest from itself, with
    h from 0 to 8 by a hash of c. Turns are ordered by number, null first, then by a digest. Rows
    without a conv_id belong to no conversation and are left out.
    """
    family = F.col("conv_id") - F.pmod("conv_id", F.lit(FAMILY))
    rows = turns.where("conv_id is not null").select(
        family.alias("family"), "conv_id", "turn", turn_symbol(F.col("role"), F.col("text")).alias("symbol"))
    return (rows.repartition("family").sortWithinPartitions("family", "conv_id", "turn", "symbol")
            .select("conv_id", "symbol").mapInArrow(_rebuild, "conv_id long, key binary"))


def conversation_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct beginning of the rebuilt conversations, and what sharing it saves."""
    return prefix_trie(materialize(rebuilt(load(spark, folder, "conversations")), "conversations"))
