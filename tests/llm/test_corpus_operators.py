"""Corpus operators on small tables with odd rows, against brute force. All texts are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from kontor.llm import (classifier, licenses, long_repeats, mixing, near_dedup, nearest, packing,
                        quality_rules, token_counts, url_filters)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row int"
VOCABULARY = os.environ.get("TOKENIZER_DIR", "")


def _texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgéß", k=rng.randint(1, 8))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(words, k=n)) + "."
    base, shared = prose(220), prose(130)
    near = base.split(" ")
    near[50] = "changed"
    own = [prose(rng.randint(5, 300)) for _ in range(25)]
    return [base, base, " ".join(near), "", None, "  \n\t ", "one two", "ONE two", shared + " " + own[0],
            own[1] + "\n" + shared, "same " * 400, "é" * 900, prose(9000), *own]


@pytest.fixture(scope="module")
def rows():
    texts = _texts()
    made = [(i, t, "en", [None, "a", "b", "c"][i % 4], None if t is None else len(t), "k", 1)
            for i, t in enumerate(texts)]
    return [*made, made[7], (None, texts[0], None, None, None, None, None), (None,) * 7]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_are_the_components_of_all_similar_pairs(rows, documents, nothing):
    sets = {}
    for doc, text, *_ in rows:
        w = (text or "").encode().lower().split()
        if doc is not None:
            sets[doc] = {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    label = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    label[a] = label[b] = min(label[a], label[b])
    got = near_dedup.near_duplicates(documents).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), label[r.doc_id])
            assert r.kept == (r.doc_id == r.component_id)
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_similar_texts_are_found_in_a_crowd_that_shares_a_long_passage(spark):
    # Made-up texts: all hold one passage and are 0.72 alike; every tenth has a partner at 0.76 or more.
    rng = random.Random(3)
    fresh = lambda n: [f"w{rng.getrandbits(48)}" for _ in range(n)]
    passage, texts, partner = fresh(254), [], {}
    for i in range(3000):
        own = fresh(48)
        if i % 10 == 1:
            own[:12], partner[i] = texts[i - 1][254:266], i - 1
        texts.append(passage + own)
    sets = [{tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in texts[:3]]
    alike = lambda a, b: len(a & b) / len(a | b)
    assert alike(sets[0], sets[1]) >= 0.75 > alike(sets[0], sets[2]) > 0.7
    documents = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(documents).collect()}
    assert got == {i: partner.get(i, i) for i in range(3000)}


def test_repeat_counts_and_verdicts(rows, documents, nothing, spark):
    def counts(text):
        text = text or ""
        words = text.encode().split()
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            covered |= set(range(i, i + 8)) if often[w] > 1 else set()
        lines = [x for x in text.split("\n") if x.encode().split()]
        return (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text),
                len(lines) - len(set(lines)), len(covered))
    trusted = documents.where("doc_id > 12").select("doc_id")
    got = quality_rules.quality_rules(documents, trusted).collect()
    as_tuple = lambda r: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
    assert sorted(map(as_tuple, got)) == sorted(counts(r[1]) for r in rows)
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) for r in got)
    assert not any(r.kept and r.base_failed for r in got)
    assert quality_rules.quality_rules(nothing, nothing).count() == 0


@pytest.mark.parametrize("batches", [1, 5])
def test_every_repeated_string_is_cut_and_nothing_else(rows, documents, nothing, batches):
    raw = [(t or "").encode() for _, t, *_ in rows]
    seen = Counter(r[i:i + 400] for r in raw for i in range(len(r) - 399))
    want = []
    for (doc, *_), r in zip(rows, raw):
        gone = np.zeros(len(r) + 1, int)
        for i in range(len(r) - 399):
            if seen[r[i:i + 400]] > 1:
                gone[i:i + 400] = 1
        want.append((doc, len(r), int(gone.sum()), int((np.diff(np.r_[0, gone]) == 1).sum())))
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans)
           for r in long_repeats.repeat_report(documents, batches).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    cut = long_repeats.documents_without_repeats(documents)
    assert cut.columns == documents.columns and cut.count() == len(rows)
    assert long_repeats.repeat_report(nothing).count() == 0


def test_token_counts_equal_the_tokenizer(rows, documents):
    from tokenizers import Tokenizer
    path = os.path.join(VOCABULARY, "word_bpe_49k.json")
    library, counter = Tokenizer.from_file(path), token_counts.TokenCounter(open(path).read())
    odd = ["<|endoftext|> a", "x<|startoftext|>y", "ΑΣ ΣΑΣ", "İstanbul", "a\x1cb", "日本語 123", "don't WE'LL",
           "á̧ \x00"]
    for text in [*odd, *(r[1] or "" for r in rows)]:
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), text[:40]
    got = token_counts.token_counts(documents, path, limit=100)
    assert got.count() == len(rows) and got.where("over_limit != (n_tokens > 100)").isEmpty()


def test_packed_pieces_give_back_every_document(rows, documents, nothing):
    from tokenizers import Tokenizer
    path = os.path.join(VOCABULARY, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack(documents.where("doc_id is not null").dropDuplicates(["doc_id"]), path).collect()
    texts = {r[0]: r[1] or "" for r in rows if r[0] is not None}
    for doc, text in texts.items():
        mine = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [1], "<u4").tobytes()
        assert b"".join(bytes(p.ids) for p in mine) == ids
        assert all(p.ids_crc32 == zlib.crc32(bytes(p.ids)) and p.doc_tokens == len(ids) // 4 for p in mine)
    for sequence in {p.sequence_id for p in pieces}:
        inside = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        ends = np.cumsum([n for _, n in inside])
        assert [o for o, _ in inside] == [0, *ends[:-1]] and ends[-1] <= 2048 and ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack(nothing, path).count() == 0


def test_hilbert_curve_visits_every_cell_by_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_key(cells, bits=3)
    walk = cells[np.argsort(keys)]
    assert sorted(keys) == list(range(512)) and (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_mix_meets_targets_and_shards_share_all_blocks(spark, rows, documents, nothing):
    many = spark.range(3000).selectExpr("id doc_id", "repeat('w ', int(1 + id % 40)) text", "'en' lang",
                                        "concat('s', id % 5) source")
    plan = mixing.mix_plan(many)
    by = plan.groupBy("source_no").agg({"target": "max", "source_size": "max"}).collect()
    taken = {
        r[0]: r[1] for r in plan.selectExpr("source_no", "size * copies t").groupBy("source_no").sum("t").collect()}
    for r in by:
        assert abs(taken[r.source_no] - r["max(target)"]) <= 40 and r["max(target)"] <= 2 * r["max(source_size)"]
    quotas = spark.createDataFrame([(1, 40), (2, 7), (3, 1)], "source_no int, n long")
    shares = mixing.shard_quotas(quotas, 3).collect()
    assert {s: sum(r.n for r in shares if r.source_no == s) for s in (1, 2, 3)} == {1: 40, 2: 7, 3: 1}
    assert {sum(r.n for r in shares if r.shard == s) for s in range(8)} == {6}
    drawn = mixing.mixed_documents(documents)
    assert drawn.columns == documents.columns and mixing.mixed_documents(nothing).count() == 0


def test_nearest_equal_a_full_search(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 16)).astype("float32")
    x[200:240] = x[7]   # ties
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (None, [1.0] * 16), (5, x[5].tolist())]
    base = spark.createDataFrame([*enumerate(v.tolist() for v in x), *odd], "vec_id long, embedding array<float>")
    got = nearest.nearest(base, base.where("vec_id % 20 = 0"), k=20, block=64).orderBy("query_id", "rank").collect()
    for q in range(0, 300, 20):
        score = (x.astype(float) * x[q].astype(float)).sum(axis=1)
        want = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:20]
        assert [r.vec_id for r in got if r.query_id == q] == want
    assert nearest.nearest(base.limit(0), base.limit(0)).count() == 0


def test_classifier_on_held_out_labels(spark, nothing, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = classifier.document_quality(spark, folder).where("held_out").join(labels, "doc_id")
    assert found.where("predicted = quality").count() >= 0.9 * found.count() > 0
    model = classifier.train(nothing, nothing.selectExpr("doc_id", "row as label"))
    assert classifier.score(nothing, model).count() == 0


def test_urls_are_judged_by_the_lists_of_their_day(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = spark.createDataFrame([
        ("spam", "bad.example", "add", day(2)), ("spam", "bad.example", "remove", day(5)),
        ("spam", "bad.example", "add", day(9)), ("adult", "x.bad.example", "add", day(1)), (None, "y", "add", day(1))],
        "list string, pattern string, action string, dated timestamp")
    urls = [("http://BAD.example/a", 1, None), ("http://bad.example./a", 2, "spam"), ("http://u@bad.example:80", 5, None),
            ("https://www.bad.example?q", 10, "spam"), ("http://x.bad.example/", 3, "adult"),
            ("http://notbad.example/", 3, None), ("no url", 3, None), (None, 3, None)]
    captures = spark.createDataFrame([(i, u, day(d)) for i, (u, d, _) in enumerate(urls)], "page_id long, url string, fetched_at timestamp")
    got = {r.page_id: r.list for r in url_filters.judge(captures, entries).collect()}
    assert got == {i: w for i, (_, _, w) in enumerate(urls)}


def test_known_licences_are_found_in_any_dress(spark, documents, rows):
    known = licenses.known_licenses(spark)
    mit = known.where("license = 'MIT'").first().text
    dressed = [mit.upper(), mit.replace("\n", "\r\n").replace("<copyright holders>", "Somebody Invented"),
               mit.replace("sublicense", "sublicence").replace(",", " ,"), mit + " But only on Sundays."]
    docs = spark.createDataFrame(list(enumerate(dressed)), "doc_id long, text string")
    got = {r.doc_id: r.license for r in licenses.license_scan(docs, known).collect()}
    assert got == {0: "MIT", 1: "MIT", 2: "MIT", 3: None}
    assert licenses.license_scan(documents, known).where("license is null").count() == len(rows)


def test_long_licences_are_known_too(spark):
    known = licenses.known_licenses(spark)
    long = ["Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    copies = known.where(known.license.isin(long)).selectExpr("license doc_id", "upper(text) text")
    got = {r.doc_id: r.license for r in licenses.license_scan(copies, known).collect()}
    assert got == {name: name for name in long}


def test_pipeline_packs_what_its_stages_keep(spark, data_root):
    out = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert out.count() > 0 and out.where("length < 1 or offset + length > 2048").isEmpty()
