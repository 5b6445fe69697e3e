"""Judge the quality of texts with a logistic regression on hashed word n-grams.

Words and runs of punctuation, alone and in pairs, are hashed into a fixed
number of features. The weights are learned with follow-the-regularised-leader
updates, which keep most of them at exactly zero. A score is the sparse dot
product of a text's features with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_text import TOKEN_BYTES, mixed, span_hashes, text_blocks, token_spans

FEATURE_BITS = 18
#: Most labelled documents that a model learns from; those with the smallest hashed ids are taken.
TRAINING_ROWS = 6000
EPOCHS = 3
ALPHA, BETA, L1, L2 = 0.3, 1.0, 0.02, 0.1
_REPEAT = np.uint64(77)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature number and value of each n-gram in a block of texts, and where each text's n-grams begin.

    The values of a text add up to a fixed sum, so long and short texts compare.
    A word said again at once, or after one mark, is one feature, whatever the word.
    """
    starts, ends = token_spans(data, offsets, TOKEN_BYTES)
    words = span_hashes(data, starts, ends)
    text = np.searchsorted(offsets, starts, "right") - 1
    pairs = np.zeros_like(words)
    pairs[1:] = mixed(words[:-1] * np.uint64(3) + words[1:])
    for back in (1, 2):
        pairs[back:][words[back:] == words[:-back]] = _REPEAT
    first = np.ones(len(words), bool)
    first[1:] = text[1:] != text[:-1]
    pairs[first] = 0
    grams = np.stack([words, pairs], 1).ravel() & np.uint64((1 << FEATURE_BITS) - 1)
    bounds = 2 * np.searchsorted(text, np.arange(len(offsets)))
    count = np.maximum(np.diff(bounds), 1)
    return grams.astype(np.int64), np.repeat(20.0 / count, np.diff(bounds)), bounds


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_blocks(batch["text"]):
            grams, values, bounds = features(data, offsets)
            rows = []
            for i in range(len(offsets) - 1):
                ids, places = np.unique(grams[bounds[i] : bounds[i + 1]], return_inverse=True)
                sums = np.bincount(places, values[bounds[i] : bounds[i + 1]], len(ids))
                rows.append((ids.astype(np.int32).tobytes(), sums.astype(np.float32).tobytes()))
            part = batch.slice(first, len(rows))
            yield pa.RecordBatch.from_arrays(
                [part["place"], part["label"], pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary())],
                ["place", "label", "ids", "sums"],
            )


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [r for b in batches for r in b.to_pylist()]
    rows = [(np.frombuffer(r["ids"], np.int32), np.frombuffer(r["sums"], np.float32), r["label"]) for r in rows]
    size = (1 << FEATURE_BITS) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(zi, ni):
        return np.where(np.abs(zi) > L1, -(zi - np.sign(zi) * L1) / ((BETA + np.sqrt(ni)) / ALPHA + L2), 0.0)

    for _ in range(EPOCHS):
        for ids, sums, label in rows:
            ids, sums = np.append(ids, size - 1), np.append(sums, 1.0)
            zi, ni = z[ids], n[ids]
            w = weights(zi, ni)
            slope = (1 / (1 + np.exp(-np.clip(w @ sums, -35, 35))) - label) * sums
            more = ni + slope * slope
            z[ids] = zi + slope - (np.sqrt(more) - np.sqrt(ni)) / ALPHA * w
            n[ids] = more
    yield pa.RecordBatch.from_arrays([pa.array([weights(z, n).astype(np.float32).tobytes()], pa.binary())], ["weights"])


def train_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> np.ndarray:
    """Learn weights from the labelled documents; the last weight is the constant.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id`` and
    ``label`` with 0 or 1. At most ``rows`` labelled ids are used, those with
    the smallest hash, so the data and the model gathered here stay small.
    Labels that are NULL or have no id are ignored; of several labels for one
    id the lowest counts. Without labelled documents all weights are zero.
    """
    chosen = labels.where(f"doc_id is not null and `{label}` is not null").groupBy(F.col("doc_id").alias("labelled")).agg(F.min(label).cast("double").alias("label"))
    chosen = chosen.withColumn("place", F.xxhash64("labelled")).orderBy("place", "labelled").limit(rows)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("place", "label", "text")
    found = found.mapInArrow(_feature_rows, "place long, label double, ids binary, sums binary")
    one = found.repartition(1).sortWithinPartitions("place", "ids").mapInArrow(_learn, "weights binary")
    learned = one.first()
    return np.frombuffer(learned["weights"], np.float32) if learned else np.zeros((1 << FEATURE_BITS) + 1, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``, the probability that a text is of good quality.

    The text alone decides. Empty and NULL texts get the score of the constant.
    A column named ``score`` is replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value.astype(np.float64)
        for batch in batches:
            sums = np.zeros(batch.num_rows)
            text = batch["text"] if pa.types.is_string(batch["text"].type) or pa.types.is_large_string(batch["text"].type) else batch["text"].cast(pa.string())
            for first, data, offsets in text_blocks(text):
                grams, values, bounds = features(data, offsets)
                total = np.concatenate([[0.0], np.cumsum(w[grams] * values)])
                sums[first : first + len(offsets) - 1] = total[bounds[1:]] - total[bounds[:-1]]
            scores = pa.array(1 / (1 + np.exp(-np.clip(sums + w[-1], -35, 35))))
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in kept], scores], [*kept, "score"])

    docs = docs.drop("score")
    kept = docs.columns
    schema = docs.withColumn("score", F.lit(0.0)).schema
    return docs.mapInArrow(score, schema)


def held_out(doc_id):
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train_on_fold(spark: SparkSession, docs: DataFrame, folder: str) -> np.ndarray:
    """Weights learned from the ``labels`` of documents that are not held out."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    return train_quality(docs, labels)


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality score and decision for each of the ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_quality(docs, train_on_fold(spark, docs, folder))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
