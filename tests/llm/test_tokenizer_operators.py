"""SentencePiece encoding against its library, and token alignment against all pairs of tokens.

The deliberately odd texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import json
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from kontor.llm import alignment, pieces
from kontor.llm.byte_tokens import byte_encoding

FILES = os.environ.get("TOKENIZER_DIR", "")
BYTES, MODEL = os.path.join(FILES, "byte_bpe_50k.json"), os.path.join(FILES, "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(BYTES), reason="TOKENIZER_DIR names no tokenizer files")

ODD = ["", " ", "  ", "a ", " a", "▁", "▁a▁▁b ", "\0", "ﬁ é é <0x41><s>\n\t x", "😀" * 50, "aaaa" * 60, "a　b", "<unk></s>",
       "<|endoftext|> as plain text", "x" * 3_000, " " * 100, "word " * 30_000]


def texts(n, seed=1):
    r = random.Random(seed)
    return ODD + ["".join(r.choice("ab  ▁e\nthé😀in") for _ in range(r.randrange(90))) for _ in range(n)]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def rows_of(spark, values):
    # An extra column has the name of a result; ids repeat and may be null.
    rows = [(i // 2 if i else None, t, "extra") for i, t in enumerate(values)] + [(1, None, "extra")]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_pieces_and_their_text_equal_the_library(spark, library):
    docs = rows_of(spark, texts(500))
    got = Counter((r.doc_id, tuple(r.ids), r.text) for r in pieces.decode(pieces.encode(docs, MODEL), MODEL).collect())
    want = Counter()
    for r in docs.collect():
        ids = library.encode(r.text or "") + [library.eos_id()]
        want[r.doc_id, tuple(ids), library.decode(ids)] += 1
    assert got == want


def test_short_and_long_words_merge_alike():
    with open(MODEL, "rb") as f:
        encoder = pieces.MergeEncoder(f.read())
    for text in texts(300, seed=2):
        if text and len(text) < 5_000:
            assert encoder._merge_short(text) == encoder._merge_long(text)


def test_bytes_without_a_character_decode_as_the_library_does(spark, library):
    ids = [[library.piece_to_id("<0xFF>"), library.piece_to_id("▁a")], [], None]
    got = pieces.decode(spark.createDataFrame([(i, v) for i, v in enumerate(ids)], "doc_id long, ids array<int>"), MODEL)
    assert [r.text for r in got.orderBy("doc_id").collect()] == [library.decode(ids[0]), "", ""]


def test_empty_tables(spark):
    none = rows_of(spark, []).where("false")
    assert pieces.decode(pieces.encode(none, MODEL), MODEL).collect() == []
    assert alignment.align(none, BYTES, MODEL).collect() == []


def test_byte_ids_equal_the_library():
    with open(BYTES, encoding="utf-8") as f:
        encoding = byte_encoding(f.read())
    library = Tokenizer.from_file(BYTES)
    library.encode_special_tokens = True
    for text in texts(2_000, seed=3):
        assert encoding.encode_ordinary(text) == library.encode(text, add_special_tokens=False).ids


def test_every_byte_token_is_what_its_own_bytes_merge_to():
    # Then merging by the rank of the joined bytes can never take another way than the file's merges.
    with open(BYTES, encoding="utf-8") as f:
        model = json.load(f)["model"]
    ranks = {tuple(m): i for i, m in enumerate(model["merges"])}
    for token in model["vocab"]:
        parts = list(token)
        while len(parts) > 1 and (best := min(zip(parts, parts[1:]), key=lambda p: ranks.get(p, len(ranks)))) in ranks:
            at = next(i for i, p in enumerate(zip(parts, parts[1:])) if p == best)
            parts[at:at + 2] = ["".join(best)]
        assert parts == [token] or token == "<|endoftext|>"


def plain_alignment(aligner, values):
    """All pairs of tokens of every text, compared by their byte ranges."""
    found, held = [], Counter()
    for text in values:
        a, b = (ids[0] for ids in aligner.tokens([text or ""]))
        spans = []
        for ids, table in ((a, aligner.a_bytes), (b, aligner.b_bytes)):
            ends = np.cumsum([0, *(len(table[i]) for i in ids)]).tolist()
            spans.append(list(zip(ends, ends[1:], ids)))
        links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
        held.update(set(links))
        cuts = [0, *sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})]
        groups = ";".join("|".join(",".join(str(t[2]) for t in side if low < t[1] <= high) for side in spans)
                          for low, high in zip(cuts, cuts[1:]))
        found.append((len(a), len(b), len(cuts) - 1, links, hashlib.sha256(groups.encode()).hexdigest() if a else ""))
    top = defaultdict(int)
    for (a, _), n in held.items():
        top[a] = max(top[a], n)
    return sorted((a, b, g, len(links), sum(held[k] == top[k[0]] for k in links), sum(held[k] for k in links), digest)
                  for a, b, g, links, digest in found)


@pytest.mark.parametrize("work,block_links", [(3, 50), (64, 1_000), (1 << 15, 1 << 20)])
def test_alignment_equals_all_pairs(spark, monkeypatch, work, block_links):
    with open(BYTES, encoding="utf-8") as a, open(MODEL, "rb") as b:
        aligner = alignment.Aligner(a.read(), b.read())
    values = [t for t in texts(200, seed=5) if len(t) < 5_000] + ["the same text"] * 40
    docs = rows_of(spark, values)
    got = [tuple(r)[1:] for r in alignment.align(docs, BYTES, MODEL, block_links).collect()]
    assert sorted(got) == plain_alignment(aligner, [r.text for r in docs.collect()])
    monkeypatch.setattr(alignment.overlaps, "__defaults__", (work,))
    small, whole = aligner.align(values), None
    monkeypatch.undo()
    whole = aligner.align(values)
    assert all(np.array_equal(x, y) for x, y in zip(small, whole))


def test_a_row_between_alignment_steps_holds_one_document_at_most(spark, monkeypatch):
    # Rows that hold whole blocks of documents are read and sent many at a time and fill a task's memory.
    kept = []
    monkeypatch.setattr(alignment, "materialize", lambda df, purpose: kept.append(df.localCheckpoint()) or kept[0])
    rows = [(i, None if i % 9 == 0 else f"word {i % 7} and {i}") for i in range(600)]
    got = alignment.align(spark.createDataFrame(rows, "doc_id long, text string"), BYTES, MODEL)
    assert got.count() == 600
    assert kept[0].filter("doc_id is not null").count() == 600
    held = [r.n for r in kept[0].selectExpr("size(refs) n").filter("n > 0").collect()]
    assert max(held) <= 20
