"""Keep or drop documents by simple text rules and by likeness to trusted text.

The likeness is a log-likelihood ratio: words and word pairs are hashed into buckets, their
frequencies in trusted documents and in the whole corpus give two multinomials, and a text's
score is the mean over its words and pairs of log(trusted / corpus). Text of a kind that trusted
documents lack scores far below zero. Every document gets a verdict; nothing is sampled.

Verdicts must not depend on how large the table is. So texts fall into two halves by their hash,
and each half is scored by the counts of the other: neither a text nor its copies speak for
themselves. Buckets without evidence count as neutral, buckets grow in number with the corpus, and
the least score to keep a text follows from the scores of the trusted ones. It is never above 0:
what is likelier among trusted texts than in the corpus stays.
Only Spark's own functions run over the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.common import load, materialize
from kontor.llm.expressions import let, paired, repeated_cover, words_of

BUCKETS_PER_ROOT = 128   # buckets = this times the cube root of the corpus's characters
SHRINKAGE = 2.0          # trusted occurrences that a bucket's ratio is drawn towards 1 by
SLACK = 1.5              # how far below the trusted median a text may score, in distances from
                         # there to the score that a hundredth of the trusted texts fall below
LEAST_WORDS = 20
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\f\r"


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _half(text: Column) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(2)).cast("int")


def bucket_count(documents: DataFrame) -> int:
    """Number of buckets for a corpus: 14,000 for a megabyte of text, 6 million for 100 TB.

    The cube root lets both the detail and the evidence per bucket grow with the corpus, and keeps
    the table of ratios small enough to send to every task.
    """
    chars = documents.agg(F.sum(F.char_length("text"))).first()[0] or 0
    return max(1024, round(BUCKETS_PER_ROOT * chars ** (1 / 3)))


def bucket_ratios(documents: DataFrame, trusted_ids: DataFrame, buckets: int) -> DataFrame:
    """One row: ``ratios``, for each half of the texts the log ratios that the other half gives.

    A bucket's ratio is its trusted count over the count expected if trusted text were like all
    text, both raised by SHRINKAGE.
    """
    # Labels grow with the documents, so both sides are always shuffled: one plan at every size.
    marked = documents.select("doc_id", "text").join(
        trusted_ids.select("doc_id", F.lit(1).alias("trusted")).hint("merge"), "doc_id", "left")
    # The half is worked out before the explode: after it, Spark would hash the text for every word.
    slot = lambda first: lambda gram: (first + F.pmod(gram, F.lit(buckets))).cast("int")
    grams = marked.select("trusted", F.explode(let(_half(F.col("text")) * buckets, lambda first: let(
        _hashes(words_of(F.col("text"))),
        lambda h: F.transform(F.concat(h, paired(h)), slot(first))))).alias("slot"))
    counts = grams.groupBy("slot").agg(F.count("trusted").alias("good"),
                                       F.count(F.lit(1)).alias("every"))
    slots = documents.sparkSession.range(2 * buckets).withColumnRenamed("id", "slot")
    tables = slots.join(counts, "slot", "left").fillna(0).groupBy(
        (1 - F.floor(F.col("slot") / buckets)).alias("half")).agg(
        (F.sum("good") / F.greatest(F.sum("every"), F.lit(1))).alias("share"),
        F.sort_array(F.collect_list(F.struct("slot", "good", "every"))).alias("t"))
    ratios = F.transform("t", lambda x: F.log(
        (x["good"] + SHRINKAGE) / (x["every"] * F.col("share") + SHRINKAGE)))
    return tables.select("half", ratios.alias("r")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("half", "r"))), lambda x: x["r"]).alias("ratios"))


def scored_documents(documents: DataFrame, ratios: DataFrame, buckets: int) -> DataFrame:
    """doc_id, the counts behind the base rules, base_failed and score; one row per input row."""
    text = F.coalesce(F.col("text"), F.lit(""))

    def mean_ratio(grams: Column) -> Column:
        return let(F.get("_ratios", _half(F.col("text"))), lambda r: F.aggregate(
            grams, F.lit(0.0), lambda acc, g: acc + F.get(r, F.pmod(g, F.lit(buckets)).cast("int")))
            ) / F.greatest(F.size(grams), F.lit(1))

    profile = let(_hashes(words_of(text)), lambda h: let(paired(h), lambda pairs: F.struct(
        F.size(h).cast("long").alias("n_words"),
        repeated_cover(pairs).cast("long").alias("n_repeat_words"),
        let(F.concat(h, pairs), mean_ratio).alias("score"))))
    without = lambda chars: F.char_length(F.translate(text, chars, ""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.char_length(F.translate(x, SPACES, "")) > 0)
    # A query inside a lambda is not allowed, so the ratios come in as a column.
    out = documents.select("doc_id", "text", ratios.scalar().alias("_ratios")).select(
        "doc_id", profile.alias("p"), without(SPACES).cast("long").alias("word_chars"),
        (F.char_length(text) - without(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")
        .alias("n_dup_lines"))
    failed = ((F.col("p.n_words") < LEAST_WORDS)
              | (100 * F.col("p.n_repeat_words") > 30 * F.col("p.n_words")))
    return out.select("doc_id", "p.n_words", "word_chars", "n_symbols", "n_dup_lines",
                      "p.n_repeat_words", failed.alias("base_failed"), "p.score")


def quality_rules(documents: DataFrame, trusted: DataFrame, slack: float = SLACK) -> DataFrame:
    """documents: doc_id, text; trusted: doc_id of documents known to be good.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, score, least_score; one row per input row. A null text counts as empty; an empty text
    fails the base rules and has score 0. Where no trusted document passes the base rules, these
    alone decide and least_score is null.
    """
    ids = trusted.select("doc_id").where("doc_id is not null").distinct()
    buckets = bucket_count(documents)
    scored = materialize(
        scored_documents(documents, bucket_ratios(documents, ids, buckets), buckets), "quality-scores")
    least = scored.where("not base_failed").join(ids, "doc_id", "left_semi").agg(
        F.percentile_approx("score", [0.01, 0.5], 10000).alias("q")).select(
        F.when(F.col("q").isNotNull(), F.least(
            F.lit(0.0), F.get("q", F.lit(1)) - slack * (F.get("q", F.lit(1)) - F.get("q", F.lit(0))))))
    return scored.withColumn("least_score", least.scalar()).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("score") >= F.col("least_score"), F.lit(True))).alias("kept"),
        "score", "least_score")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules and verdict for the whole documents table; trusted are documents labelled good."""
    labels = load(spark, folder, "labels")
    return quality_rules(load(spark, folder, "documents"), labels.where("quality = 1"))
