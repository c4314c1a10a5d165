"""The stages of the corpus pipeline on odd rows. All texts are made up."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from kontor.llm import common

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(r, n):
    return " ".join("".join(r.choices("abcdeghilmnorst", k=r.randint(3, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    r = random.Random(8)
    shared = _prose(r, 55)
    texts = [None, "", " \n", "few words", _prose(r, 9_000), *(f"{_prose(r, 60)} {shared} {_prose(r, 60)}" for _ in range(9))]
    rows = [(i, t, "en", [None, "a", "b"][i % 3], None) for i, t in enumerate(texts)]
    rows += [rows[7], (8, "another text of the same id", "en", "a", None), (None, texts[6], None, None, None), (None,) * 5]
    return spark.createDataFrame(rows, SCHEMA), shared


def written(df):
    return common.materialize(df, "stage")


def test_near_dedup_keeps_different_texts_of_one_id(spark, documents):
    docs, _ = documents
    kept = written(corpus_pipeline.near_dedup(spark, docs, ""))
    assert kept.columns == docs.columns
    assert kept.where("doc_id is null").count() == 2
    assert kept.where("doc_id is not null").exceptAll(docs.where("doc_id is not null").distinct()).isEmpty()
    assert kept.where("doc_id = 7").count() == 1


def test_shared_passages_of_over_fifty_words_are_cut(spark, documents):
    docs, shared = documents
    cut = written(corpus_pipeline.long_repeats(spark, docs, ""))
    texts = [r.text for r in cut.collect()]
    assert cut.columns == docs.columns and not any(shared[20:-20] in (t or "") for t in texts)
    assert texts.count(None) == docs.where("text is null").count()
    assert any(t and len(t.split()) == 9_000 for t in texts)


@pytest.mark.parametrize("name", ["near_dedup", "long_repeats", "mixture", "packing"])
def test_stages_take_odd_rows_and_empty_tables(spark, documents, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs, _ = documents
    out = written(stage(spark, docs, ""))
    assert out.count() > 0 and (name == "packing" or out.columns == docs.columns)
    assert written(stage(spark, docs.where("false"), "")).count() == 0


def test_tables_between_steps_are_removed_and_results_stay(spark, documents):
    docs, _ = documents
    result = written(corpus_pipeline.long_repeats(spark, docs, ""))
    between = list(corpus_pipeline._between_steps)
    assert between and all(map(os.path.exists, between))
    corpus_pipeline.mixture(spark, result, "")
    assert not any(map(os.path.exists, between)) and result.count() > 0
