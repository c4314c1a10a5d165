"""Count a text's tokens under a byte-pair vocabulary with word ends, without producing them.

Merging starts from a word's single symbols and always takes the adjacent pair of lowest rank.
The pairs wait in a heap and the symbols form a linked list, so a word of n symbols takes
O(n log n) steps, however long it is. Every merge removes one symbol: the count is symbols minus
merges. Words repeat, so each task remembers the counts of the words it has met.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.common import load, slices

LIMIT = 2048
WORD_END = "</w>"
REMEMBERED = 250_000
# Characters that str.split() takes for white space and the vocabulary's pattern does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class TokenCounter:
    """Counts tokens as the vocabulary file's library gives them, special strings included."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        self.ranks = {tuple(m.split(" ") if isinstance(m, str) else m): i
                      for i, m in enumerate(spec["model"]["merges"])}
        self.symbols = byte_symbols()
        pieces = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pieces)
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.known: dict[str, int] = {}

    def merged(self, symbols: list[str]) -> int:
        """Number of merges that the symbols allow."""
        n, ranks = len(symbols), self.ranks
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= n or symbols[i] != pair[0] or symbols[j] != pair[1]:
                continue  # one of the two has been merged since
            symbols[i] += symbols[j]
            symbols[j] = ""
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            merges += 1
            for left in (before[i], i):
                if left >= 0 and after[left] < n:
                    pair = (symbols[left], symbols[after[left]])
                    if pair in ranks:
                        heapq.heappush(heap, (ranks[pair], left, pair))
        return merges

    def word(self, piece: str) -> int:
        symbols = [self.symbols[b] for b in piece.encode("utf-8", "surrogatepass")]
        symbols[-1] += WORD_END
        return len(symbols) - self.merged(symbols)

    def plain(self, text: str) -> int:
        text = unicodedata.normalize("NFC", text)
        # Letter by letter: lower() alone treats a capital sigma at a word's end differently.
        text = "".join(map(str.lower, text)) if "Σ" in text else text.lower()
        return sum(map(self.word, self.pieces.findall(text)))

    def chunk(self, text: str) -> int:
        """Tokens of a stretch of text that begins and ends at white space."""
        if self.special and "<|" in text:
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self.plain, parts))
        return self.plain(text)

    def count(self, text: str) -> int:
        if _SEPARATORS.search(text):
            return self.chunk(text)
        known, total = self.known, 0
        for word in text.split():
            n = known.get(word)
            if n is None:
                n = self.chunk(word)
                if len(known) < REMEMBERED and len(word) < 64:
                    known[word] = n
            total += n
        return total


def token_counts(documents: DataFrame, vocabulary_path: str, limit: int = LIMIT) -> DataFrame:
    """documents: doc_id, text. Returns doc_id, n_bytes, n_tokens, over_limit per input row.

    A null text counts as empty. The vocabulary is read once and sent to the executors.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = documents.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary.value)
        for part in slices(batches):
            texts = [t or "" for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([len(t.encode("utf-8", "surrogatepass")) for t in texts], pa.int64()),
                 pa.array(map(counter.count, texts), pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return (documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the whole documents table under the word vocabulary of $TOKENIZER_DIR."""
    return token_counts(load(spark, folder, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
