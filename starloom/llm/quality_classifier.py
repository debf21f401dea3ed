"""Text quality by supervised subword embeddings.

Every word has a learned vector, and so has every run of three to five of its
characters, with marks for the word's ends; vectors are found by hash.  Of the
pairs of neighbouring words those of a word with itself have a vector.  A
document is the mean of all these vectors, and a softmax layer turns the mean
into class probabilities.  Vectors and layer are trained together by
stochastic gradient descent on a bounded sample of labelled documents.

The layer is linear, so after training each vector matters only through its
product with the layer.  That one number per bucket is what travels to the
tasks, and scoring a document is taking a mean.

Odd input: a NULL or empty text has no words and gets the share of good labels
as its score, as does every document if a class has no labels.  An empty table
gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.labelled import class_counts, fold, training_documents
from starloom.llm.words import hash_strings, list_column, list_values, mix, powers, split_words, text_slices
from starloom.sources.tables import table_path

# Labelled documents that the model is fitted on, at most, for each class.
TRAINING_PER_CLASS = 1500
BUCKETS = 1 << 18
# The bucket after all hashed ones belongs to a word that follows itself.
REPEATED = BUCKETS
DIMENSIONS = 16
EPOCHS = 8
RATE = 0.5
CHARACTER_RUNS = (3, 4, 5)
FOLDS, HELD_OUT_FOLD = 4, 2
GOOD_SCORE = 0.7


def subword_buckets(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and buckets of every word's own vector and of its character runs."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    ends = np.cumsum(lengths)
    letters = np.full(ends[-1] if len(ends) else 0, ord("<"), np.uint64)
    letters[ends - 1] = ord(">")
    inner = np.ones(len(letters), bool)
    inner[ends - 1] = inner[ends - lengths] = False
    joined = "".join(words.to_pylist())
    letters[inner] = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    owner = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(ends, lengths) - np.arange(len(letters))
    owners, buckets = [np.arange(len(words))], [hash_strings(words)]
    steps = powers(max(CHARACTER_RUNS) + 1)
    for size in CHARACTER_RUNS:
        starts = np.flatnonzero(left >= size)
        total = np.full(len(starts), size, np.uint64)
        for step in range(size):
            total += letters[starts + step] * steps[step + 1]
        owners.append(owner[starts])
        buckets.append(mix(total))
    owners, buckets = np.concatenate(owners), np.concatenate(buckets)
    order = np.argsort(owners, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=len(words)))])
    return ends, (buckets[order] % np.uint64(BUCKETS)).astype(np.int64)


def document_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offsets, distinct buckets and their counts, for every text."""
    words = split_words(texts)
    ends, buckets = subword_buckets(words.distinct)
    offsets, found, counts = [0], [], []
    for start, end in zip(words.offsets[:-1], words.offsets[1:]):
        codes, times = np.unique(words.codes[start:end], return_counts=True)
        sizes = ends[codes + 1] - ends[codes]
        at = np.repeat(ends[codes] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        own = np.bincount(buckets[at], np.repeat(times, sizes), BUCKETS + 1) if len(at) else np.zeros(BUCKETS + 1)
        own[REPEATED] = np.count_nonzero(words.codes[start + 1:end] == words.codes[start:end - 1]) if len(at) else 0
        found.append(np.flatnonzero(own))
        counts.append(own[found[-1]])
        offsets.append(offsets[-1] + len(found[-1]))
    return np.array(offsets), np.concatenate(found), np.concatenate(counts)


@dataclass
class SubwordClassifier:
    """Per bucket its part in the logit of a good document, and the layer's bias."""

    parts: np.ndarray
    bias: float
    blank: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of every text to be good."""
        words = split_words(texts)
        ends, buckets = subword_buckets(words.distinct)
        totals = np.concatenate([[0], np.cumsum(self.parts[buckets])])
        owners = words.owner()
        sums = np.bincount(owners, (totals[ends[1:]] - totals[ends[:-1]])[words.codes], len(texts))
        sizes = np.bincount(owners, np.diff(ends)[words.codes], len(texts))
        again = (words.codes[1:] == words.codes[:-1]) & (owners[1:] == owners[:-1])
        repeats = np.bincount(owners[1:][again], minlength=len(texts))
        sums, sizes = sums + repeats * self.parts[REPEATED], sizes + repeats
        logits = self.bias + sums / np.maximum(sizes, 1)
        return np.where(sizes > 0, 1 / (1 + np.exp(-np.clip(logits, -60, 60))), self.blank)


def train(offsets: np.ndarray, buckets: np.ndarray, counts: np.ndarray, labels: np.ndarray, good_share: float,
          epochs: int = EPOCHS, rate: float = RATE) -> SubwordClassifier:
    """Fit vectors and softmax layer, one document at a time."""
    rng = np.random.default_rng(11)
    vectors = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS + 1, DIMENSIONS)).astype(np.float32)
    layer, bias = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    steps, step = epochs * len(labels), 0
    for _ in range(epochs):
        for row in rng.permutation(len(labels)):
            own = slice(offsets[row], offsets[row + 1])
            if own.start == own.stop:
                continue
            pace = np.float32(rate * (1 - step / steps))
            step += 1
            shares = (counts[own] / counts[own].sum()).astype(np.float32)
            mean = shares @ vectors[buckets[own]]
            logits = layer @ mean + bias
            chances = np.exp(logits - logits.max())
            slope = chances / chances.sum()
            slope[int(labels[row])] -= 1
            back = slope @ layer
            layer -= pace * np.outer(slope, mean)
            bias -= pace * slope
            # Scaled as if each vector had a step of its own, so that long documents do not stand still.
            vectors[buckets[own]] -= pace * back * (shares / shares.max())[:, None]
    return SubwordClassifier(vectors @ (layer[1] - layer[0]), float(bias[1] - bias[0]), good_share)


def fit(documents: DataFrame, labels: DataFrame, per_class: int = TRAINING_PER_CLASS) -> SubwordClassifier:
    """Train on a bounded sample of ``labels(doc_id, label)``."""
    shares = class_counts(labels)
    good_share = shares[1] / max(sum(shares.values()), 1)

    def run(batches):
        for piece in text_slices(batches):
            offsets, buckets, counts = document_buckets(piece.column("text"))
            yield pa.RecordBatch.from_arrays(
                [piece.column("label"), list_column(offsets, buckets, pa.int32()), list_column(offsets, counts, pa.float32())],
                ["label", "buckets", "counts"])

    sample = training_documents(documents, labels, per_class).select("text", "label")
    rows = sample.mapInArrow(run, "label int, buckets array<int>, counts array<float>").toArrow()
    classes = rows.column("label").to_numpy()
    if len(set(classes)) < 2:
        return SubwordClassifier(np.zeros(BUCKETS + 1), float(np.log(max(good_share, 1e-9) / max(1 - good_share, 1e-9))),
                                 good_share)
    offsets, buckets = list_values(rows.column("buckets"))
    return train(offsets, buckets, list_values(rows.column("counts"))[1], classes, good_share)


def score_documents(documents: DataFrame, model: SubwordClassifier) -> DataFrame:
    """``doc_id`` and ``score`` of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for piece in text_slices(batches, limit=4 << 20):
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(shared.value.score(piece.column("text")))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of all ``documents``, learned from the labelled ones outside the held-out fold."""
    documents = spark.read.parquet(table_path(source_dir, "documents"))
    held_out = fold("doc_id", FOLDS) == HELD_OUT_FOLD
    labels = spark.read.parquet(table_path(source_dir, "labels")).where(~held_out).select(
        "doc_id", F.col("quality").alias("label"))
    return score_documents(documents, fit(documents, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
