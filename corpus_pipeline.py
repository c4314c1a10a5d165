"""From raw documents to packed training sequences, in five stages.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is written and read again
as the next stage's docs. All but the last keep the columns of the documents table. What a stage
writes between its steps is removed when the next one begins, as its result is written by then.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.classifier import held_out, scored_rows, train
from kontor.llm.common import load, materialize, noting_tables, remove_tables
from kontor.llm.long_repeats import documents_without_repeats
from kontor.llm.mixing import mixed_documents
from kontor.llm.near_dedup import near_duplicates
from kontor.llm.packing import pack

# Repeated passages of this many bytes are cut: fifty words, most of them short.
REPEATED_BYTES = 240
_between_steps: list[str] = []


def stage(work: Callable[[SparkSession, DataFrame, str], DataFrame]):
    """A stage that first removes what the stages before it wrote between their steps."""
    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        remove_tables(spark, _between_steps)
        with noting_tables(_between_steps):
            return work(spark, docs, folder)
    return run_stage


@stage
def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null and empty texts are scored like any other; repeated rows stay or go together.
    """
    labels = load(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return scored_rows(docs, model, docs.columns).where("score >= 0.5").select("row.*")


@stage
def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates.

    Rows without an id all stay, and so do rows of one id with different texts; repeated rows become one.
    """
    kept = near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    return (docs.where("doc_id is not null").join(kept, "doc_id").dropDuplicates(["doc_id", "text"])
            .select(*docs.columns).union(docs.where("doc_id is null")))


@stage
def long_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur more than once; texts that are nothing else go."""
    cut = documents_without_repeats(docs, REPEATED_BYTES)
    return cut.where("text is null or text != ''")


@stage
def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw the sources to their target weights; a document drawn twice appears twice.

    Documents without words have nothing to draw and go.
    """
    return mixed_documents(docs)


@stage
def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of fixed length, like documents side by side.

    A null text counts as empty and gives its end id alone; repeated rows are packed each.
    """
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("quality", quality), ("near_dedup", near_dedup), ("long_repeats", long_repeats),
          ("mixture", mixture), ("packing", packing)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = load(spark, folder, "documents")
    for name, work in STAGES:
        docs = materialize(work(spark, docs, folder), name)
    remove_tables(spark, _between_steps)
    return docs
