"""The likeness to trusted text, against a plain count, and verdicts in tables of different size."""

import math
import random
import struct
from collections import Counter

import pytest
import xxhash

from kontor.llm import quality_rules as rules


def _hash(data, seed=42):
    return xxhash.xxh64(data, seed=seed % 2**64).intdigest()


def _signed(h):
    return h - 2**64 if h >= 2**63 else h


def _grams(text):
    words = [_hash(w) for w in (text or "").encode().split()]
    pack = lambda h: struct.pack("<Q", h)
    return [_signed(h) for h in words + [_hash(pack(b), _hash(pack(a))) for a, b in zip(words, words[1:])]]


def _prose(rng, words, n):
    return " ".join(rng.choices(words, k=n))


@pytest.fixture(scope="module")
def vocabularies():
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9)))
    return [word() for _ in range(400)], [word() for _ in range(400)]


def test_scores_equal_plain_counts(spark, vocabularies):
    rng = random.Random(1)
    texts = [_prose(rng, vocabularies[i % 4 == 0], rng.randint(1, 90)) for i in range(60)]
    texts += ["", None, " \n ", texts[0], "é 日本 " * 700]
    documents = spark.createDataFrame(
        [(i, t, "mine") for i, t in enumerate(texts)] + [(None, texts[1], None)],
        "doc_id long, text string, trusted string")
    trusted = {i for i in range(65) if i % 4 and i % 3}
    known = spark.createDataFrame([(i,) for i in [*trusted, *trusted, None, 999]], "doc_id long")
    n = rules.bucket_count(documents)
    assert n == max(1024, round(128 * sum(len(t or "") for t in [*texts, texts[1]]) ** (1 / 3)))

    half = lambda t: 0 if t is None else _signed(_hash(t.encode())) % 2
    every, good = (Counter(), Counter()), (Counter(), Counter())
    for i, t in [*enumerate(texts), (None, texts[1])]:
        for g in _grams(t):
            every[half(t)][g % n] += 1
            good[half(t)][g % n] += i in trusted

    def score(t):
        e, g = every[1 - half(t)], good[1 - half(t)]
        share = sum(g.values()) / max(sum(e.values()), 1)
        ratios = [math.log((g[b % n] + 2) / (e[b % n] * share + 2)) for b in _grams(t)]
        return sum(ratios) / max(len(ratios), 1)

    got = rules.quality_rules(documents, known).collect()
    assert len(got) == 66
    for r in got:
        assert r.score == pytest.approx(score(texts[1 if r.doc_id is None else r.doc_id]), abs=1e-9)
        assert r.kept == (not r.base_failed and r.score >= r.least_score)


def test_texts_keep_their_verdict_in_a_larger_table(spark, vocabularies):
    # Made-up prose in one vocabulary, every fifth text in another one that trusted texts lack.
    rng = random.Random(2)
    texts = [_prose(rng, vocabularies[i % 5 == 0], rng.randint(40, 120)) for i in range(3000)]

    def kept(n, copies=1):
        rows = [(i + n * c, texts[i]) for i in range(n) for c in range(copies)]
        documents = spark.createDataFrame(rows, "doc_id long, text string")
        out = rules.quality_rules(documents, documents.where(f"doc_id % {n} % 5 in (1, 2)"))
        return {r.doc_id for r in out.where("kept").collect() if r.doc_id < 300}

    wanted = {i for i in range(300) if i % 5}
    for found in kept(300), kept(3000), kept(300, copies=10):
        # All foreign texts go. Of the others, all about 80 words long, one in fifty may score by chance
        # as low as the lowest trusted ones.
        assert found <= wanted and len(wanted - found) <= 300 / 50


def test_without_trusted_texts_the_base_rules_decide(spark):
    documents = spark.createDataFrame(
        [(1, " ".join(map(str, range(30)))), (2, "short"), (3, None)], "doc_id long, text string")
    got = rules.quality_rules(documents, documents.where("false")).collect()
    assert {r.doc_id: (r.kept, r.least_score) for r in got} == {1: (True, None), 2: (False, None), 3: (False, None)}
