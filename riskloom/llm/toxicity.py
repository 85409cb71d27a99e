"""Toxicity classifier learned from confirmed toxic texts and unlabelled ones.

Most of a corpus is unlabelled, and unlabelled is not harmless. The classifier therefore treats
its second set as a mixture that holds a share ``prior`` of toxic texts, and subtracts that
share's part from the risk measured on it. Where the difference falls below zero the model has
begun to memorise the unlabelled texts, and the step is taken back (non-negative
positive-unlabelled learning).

Texts are described by the words they hold and by how these words begin, so that a stem seen
with a few endings is known with others. Only features that stand out in toxic texts are kept.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.common import as_bytes, binary_values, cut_lineage, free_name, read_corpus_table

# The classifier is fitted on at most this many toxic and this many unlabelled documents, drawn
# by a hash of their ids; it then scores every document.
MAX_TOXIC = 4000
MAX_UNLABELLED = 12000
STEM_BYTES = (4, 5, 6)

_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def word_features(word: bytes) -> set[int]:
    """Hashes of a word and of its beginnings."""
    return {zlib.crc32(word), *(zlib.crc32(word[:n], n) for n in STEM_BYTES if len(word) >= n)}


def text_features(text: bytes) -> set[int]:
    return set().union(*map(word_features, set(text.translate(_FOLD).split())))


def _hashes(text: bytes) -> np.ndarray:
    return np.fromiter(text_features(text), "<u4")


@F.arrow_udf(T.BinaryType())
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([_hashes(t).tobytes() for t in binary_values(texts)], pa.binary())


@dataclass
class Classifier:
    """Weights of the kept features; a text scores by those it holds."""

    weights: dict[int, float]
    bias: float

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic. Null and empty texts hold no feature."""
        weights, bias = self.weights, self.bias

        @F.arrow_udf(T.DoubleType())
        def run(texts: pa.Array) -> pa.Array:
            known: dict[bytes, tuple] = {}
            totals = []
            for data in binary_values(texts):
                held: set[int] = set()
                for word in set(data.translate(_FOLD).split()):
                    marks = known.get(word)
                    if marks is None:
                        marks = known[word] = tuple(f for f in word_features(word) if f in weights)
                    if marks:
                        held.update(marks)
                totals.append(bias + sum(weights[f] for f in sorted(held)))
            return pa.array(1 / (1 + np.exp(-np.clip(totals, -500, 500))), pa.float64())

        return run(as_bytes(text))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each feature of a batch, how many toxic and how many drawn texts hold it."""
    for batch in batches:
        held = [np.frombuffer(f, "<u4") for f in batch["features"].to_pylist()]
        if held:
            kinds, which = np.unique(np.concatenate(held), return_inverse=True)
            sizes = [len(h) for h in held]
            counts = [np.bincount(which, np.repeat(batch[c].to_numpy(zero_copy_only=False), sizes), len(kinds))
                      for c in ("toxic", "drawn")]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in (kinds, *counts)],
                                             names=["feature", "toxic", "drawn"])


def standing_out(sample: DataFrame, toxic: int, drawn: int, least: int = 3) -> np.ndarray:
    """Features that are much more common in toxic texts than chance would have it.

    They are in at least ``least`` toxic texts, three times as many as their share of unlabelled
    texts foretells and more than six standard deviations above that number.
    """
    counts = sample.mapInArrow(_count, "feature long, toxic long, drawn long").groupBy("feature").agg(
        F.sum("toxic").alias("seen"), (F.lit(toxic / (drawn + 1)) * (F.sum("drawn") + 1)).alias("expected"))
    kept = counts.where(F.col("seen") >= least).where(
        "seen > 3 * expected AND seen - expected > 6 * sqrt(expected)").select("feature")
    return np.sort(np.array([r[0] for r in kept.collect()], "<u4"))


def _only(kept: np.ndarray):
    """Places in ``kept`` of the kept features of each text."""

    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def places(features: pa.Array) -> pa.Array:
        found = []
        for data in features.to_pylist():
            _, at, _ = np.intersect1d(kept, np.frombuffer(data, "<u4"), assume_unique=True, return_indices=True)
            found.append(at.astype(np.int32))
        return pa.array(found, pa.list_(pa.int32()))

    return places


def _matrix(docs: list[list[int]]) -> tuple[np.ndarray, np.ndarray, int]:
    """Row and column numbers of the ones in a sparse matrix of texts by features."""
    rows = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    return rows, np.array([f for d in docs for f in d], np.int64), len(docs)


def fit_weights(toxic: list[list[int]], unlabelled: list[list[int]], n_features: int, prior: float,
                steps: int = 400, rate: float = 0.05) -> np.ndarray:
    """Weights of the features, and the bias last, from the feature numbers that each text holds.

    The risk of a model f is prior * E_toxic[loss(f)] + max(0, E_unlabelled[loss(-f)] - prior *
    E_toxic[loss(-f)]), with the logistic loss. While the second term is negative its gradient is
    followed upwards alone. Weights are held back the more, the fewer toxic texts there are.
    """
    w = np.zeros(n_features + 1)
    w[-1] = np.log(prior / (1 - prior))
    if not toxic or not unlabelled:
        return w
    held = [_matrix(docs) for docs in (toxic, unlabelled)]
    decay = 0.5 / len(toxic)
    mean, square = np.zeros_like(w), np.zeros_like(w)

    def output(part) -> np.ndarray:
        rows, columns, n = part
        return np.bincount(rows, w[columns], n) + w[-1]

    def gradient(part, slope: np.ndarray) -> np.ndarray:
        rows, columns, n = part
        return np.append(np.bincount(columns, slope[rows], n_features), slope.sum()) / n

    for step in range(1, steps + 1):
        p, u = (1 / (1 + np.exp(-output(part))) for part in held)
        harmless = np.mean(-np.log1p(-np.clip(u, 0, 1 - 1e-12))) - prior * np.mean(-np.log1p(-np.clip(p, 0, 1 - 1e-12)))
        corrected = gradient(held[1], u) - prior * gradient(held[0], p)
        g = prior * gradient(held[0], p - 1) + corrected if harmless >= 0 else -corrected
        g[:-1] += decay * w[:-1]
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w


def in_training_part(doc_id: Column) -> Column:
    """Whether a document's label may be learned from; a fifth of the ids is held out."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0


def fit_toxicity(docs: DataFrame, labels: DataFrame, prior: float | None = None) -> Classifier:
    """Fit on the training part of ``docs`` (``doc_id``, ``text``) and ``labels`` (``toxic``).

    Confirmed toxic documents are compared with documents drawn whatever their label. ``prior``,
    the share of toxic documents, is taken from the labelled rows if not given. Without toxic
    examples every text scores the prior. Rows without an id or a text are not learned from.
    """
    known = labels.where(in_training_part(F.col("doc_id"))).select("doc_id", "toxic")
    if prior is None:
        n, toxic = known.agg(F.count("toxic"), F.sum(F.col("toxic").cast("long"))).first()
        prior = min(max((toxic or 0) / n if n else 0.01, 0.001), 0.5)
    pick = F.xxhash64("doc_id")
    confirmed = known.where("toxic = 1").select("doc_id").distinct().orderBy(pick, "doc_id").limit(MAX_TOXIC)
    drawn = docs.where(in_training_part(F.col("doc_id")) & F.col("text").isNotNull()).select(
        "doc_id").orderBy(pick, "doc_id").limit(MAX_UNLABELLED)
    chosen = confirmed.select("doc_id", F.lit(True).alias("toxic")).unionByName(
        drawn.select("doc_id", F.lit(False).alias("toxic"))).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"), (F.count_if(~F.col("toxic")) > 0).alias("drawn"))
    # At most MAX_TOXIC + MAX_UNLABELLED ids, so they can be sent to every task.
    texts = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = cut_lineage(texts.select("toxic", "drawn", _features(as_bytes(F.col("text"))).alias("features")))
    kept = standing_out(sample, *(n or 0 for n in sample.agg(F.count_if("toxic"), F.count_if("drawn")).first()))
    # What reaches the driver: the kept features, and their places in the sampled texts.
    rows = sample.select("toxic", "drawn", _only(kept)("features").alias("held")).collect()
    confirmed_texts, drawn_texts = (sorted(r["held"] for r in rows if r[part]) for part in ("toxic", "drawn"))
    w = fit_weights(confirmed_texts, drawn_texts, len(kept), prior)
    return Classifier(dict(zip(kept.tolist(), w.tolist())), float(w[-1]))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``."""
    score = free_name(docs.columns, "score")
    scored = docs.withColumn(score, fit_toxicity(docs, labels).score(F.col("text")))
    return scored.where(F.col(score) < threshold).drop(score)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the held-out part marked for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_corpus_table(spark, data_dir, "labels"))
    return docs.select("doc_id", (~in_training_part(F.col("doc_id"))).alias("held_out"),
                       model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
