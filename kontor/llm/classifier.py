"""Quality classifier: a factorisation machine over hashed words and text statistics.

A text's features are its hashed words (log counts, scaled to unit length), statistics of its
structure and its declared length. Besides a weight, every feature has a short factor vector; the
machine adds the products of all feature pairs' vectors. By the identity
sum_{i<j} <v_i, v_j> x_i x_j = ((sum v_i x_i)^2 - sum v_i^2 x_i^2) / 2 a text is scored in time
linear in its features. The model is fitted on a bounded sample of labelled rows and has a fixed
size; scoring runs over every whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm.common import load, slices
from kontor.llm.near_dedup import WordHashes

WORD_BUCKETS = 1 << 15
STATISTICS = 12
FEATURES = WORD_BUCKETS + STATISTICS
FACTORS = 6
SAMPLE_BOUND = 12_000   # at most so many labelled documents are used for fitting
EPOCHS = 6
_SYMBOLS = re.compile(rb"[#*$%&|<>{}\[\]=_~^\\]")


def statistics(text: str, raw: bytes, words: list[bytes], distinct: int, n_chars: int | None) -> list[float]:
    n, size = max(len(words), 1), max(len(raw), 1)
    lines = [x for x in raw.split(b"\n") if x.strip()]
    pairs = len(set(zip(words, words[1:])))
    return [1.0, np.log1p(len(words)) / 10, sum(map(len, words)) / n / 10, distinct / n,
            pairs / max(len(words) - 1, 1), len(_SYMBOLS.findall(raw)) / size * 10,
            sum(map(str.isupper, text)) / size, sum(map(str.isdigit, text)) / size * 5,
            (raw.count(b"!") + raw.count(b"?")) / n, len(set(lines)) / max(len(lines), 1),
            raw.count(b".") / n, np.log1p(len(text) if n_chars is None else max(n_chars, 0)) / 10]


def features(text: str | None, n_chars: int | None, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    ids, counts = np.unique(h & np.uint64(WORD_BUCKETS - 1), return_counts=True)
    x = np.log1p(counts)
    x /= max(float(np.sqrt((x * x).sum())), 1e-9)
    more = statistics(text, raw, words, len(np.unique(h)), n_chars)
    return (np.concatenate([ids.astype(np.int32), np.arange(WORD_BUCKETS, FEATURES, dtype=np.int32)]),
            np.concatenate([x, more]).astype(np.float32))


@dataclass
class FactorisationMachine:
    weights: np.ndarray   # FEATURES
    factors: np.ndarray   # FEATURES x FACTORS

    def scores(self, ids: np.ndarray, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores of texts whose features follow each other from ``starts``; their factor sums."""
        vx = self.factors[ids] * x[:, None]
        sums = np.add.reduceat(vx, starts)
        squares = np.add.reduceat((vx * vx).sum(axis=1), starts)
        linear = np.add.reduceat(self.weights[ids] * x, starts)
        raw = linear + 0.5 * ((sums * sums).sum(axis=1) - squares)
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30))), sums


def fit(samples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = EPOCHS,
        rate: float = 0.1, decay: float = 1e-6) -> FactorisationMachine:
    """Adagrad over small batches; the order of the samples and the start values are fixed."""
    rng = np.random.default_rng(11)
    model = FactorisationMachine(np.zeros(FEATURES, np.float32),
                                 rng.normal(0, 0.01, (FEATURES, FACTORS)).astype(np.float32))
    seen_w, seen_v = np.full(FEATURES, 1e-2), np.full((FEATURES, FACTORS), 1e-2)
    for _ in range(epochs):
        order = rng.permutation(len(samples))
        for at in range(0, len(order), 32):
            batch = [samples[i] for i in order[at:at + 32]]
            sizes = np.array([len(b[0]) for b in batch])
            starts = np.r_[0, np.cumsum(sizes)[:-1]]
            ids, x = np.concatenate([b[0] for b in batch]), np.concatenate([b[1] for b in batch])
            score, sums = model.scores(ids, x, starts)
            error = np.repeat((score - labels[order[at:at + 32]]) / len(batch), sizes) * x
            used, where = np.unique(ids, return_inverse=True)
            slope_w = np.bincount(where, error) + decay * model.weights[used]
            own = model.factors[ids]
            pull = error[:, None] * (np.repeat(sums, sizes, axis=0) - own * x[:, None])
            slope_v = np.stack([np.bincount(where, pull[:, k]) for k in range(FACTORS)], axis=1)
            slope_v += decay * model.factors[used]
            seen_w[used] += slope_w ** 2
            seen_v[used] += slope_v ** 2
            model.weights[used] -= rate * slope_w / np.sqrt(seen_w[used])
            model.factors[used] -= rate * slope_v / np.sqrt(seen_v[used])
    return model


def _featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for part in slices(batches):
        rows = [features(t, n, hashes) for t, n in zip(
            part.column("text").to_pylist(), part.column("n_chars").to_pylist())]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), part.column("label"), pa.array([r[0].tobytes() for r in rows], pa.binary()),
             pa.array([r[1].tobytes() for r in rows], pa.binary())], ["doc_id", "label", "ids", "x"])


def _inputs(documents: DataFrame) -> DataFrame:
    declared = F.col("n_chars") if "n_chars" in documents.columns else F.lit(None)
    return documents.select("doc_id", "text", declared.cast("long").alias("n_chars"))


def train(documents: DataFrame, labels: DataFrame, bound: int = SAMPLE_BOUND) -> FactorisationMachine:
    """documents: doc_id, text and, if there, n_chars; labels: doc_id, label (1 good, 0 bad).

    Of more than ``bound`` labelled documents, those with the smallest id hashes are used.
    Without any labelled document every score is 0.5.
    """
    chosen = (labels.where("doc_id is not null and label is not null")
              .groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(bound))
    rows = (_inputs(documents).join(F.broadcast(chosen), "doc_id")
            .mapInArrow(_featurise, "doc_id long, label int, ids binary, x binary")
            .dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id"))
    samples = [(np.frombuffer(i.as_py(), np.int32), np.frombuffer(x.as_py(), np.float32))
               for i, x in zip(rows["ids"], rows["x"])]
    return fit(samples, rows["label"].to_numpy())


def scored_rows(documents: DataFrame, model: FactorisationMachine, keep: list[str]) -> DataFrame:
    """row (the columns ``keep`` as one) and score, per input row.

    Scores lie between 0 and 1, higher for better text; null texts count as empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    declared = F.col("n_chars") if "n_chars" in documents.columns else F.lit(None)
    rows = documents.select(F.struct(*keep).alias("row"), F.col("text").alias("text"),
                            declared.cast("long").alias("n_chars"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in slices(batches):
            found = [features(t, n, hashes) for t, n in zip(
                part.column("text").to_pylist(), part.column("n_chars").to_pylist())]
            starts = np.r_[0, np.cumsum([len(r[0]) for r in found])[:-1]].astype(int)
            scores = shared.value.scores(np.concatenate([r[0] for r in found]),
                                         np.concatenate([r[1] for r in found]), starts)[0]
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(scores.astype(np.float64))], ["row", "score"])

    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {kind}, score double")


def score(documents: DataFrame, model: FactorisationMachine) -> DataFrame:
    """doc_id and score per input row."""
    return scored_rows(documents, model, ["doc_id"]).select("row.doc_id", "score")


def held_out(doc_id):
    """Whether a document's label is kept from training, to measure the classifier on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from the labels that are not held out."""
    documents = load(spark, folder, "documents")
    labels = load(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    model = train(documents, labels.where(~held_out(F.col("doc_id"))))
    return score(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
