"""Toxicity by a factorization machine over hashed terms.

A document is the set of its terms: lower-case words without punctuation, and
their beginnings, which catch inflected and invented forms.  The model gives
every term a weight and a vector; the product of two vectors is the weight of
that pair of terms, so an insult can count for more next to a mention of a
group than either does alone, without a parameter for every pair.

The model is trained by stochastic gradient descent on a bounded sample of
labelled documents.  It keeps terms whose presence differs between the classes,
and pairs of terms that tell more together than apart, even if neither does
alone; it is small and travels to the tasks that score all documents.

Odd input: a NULL or empty text has no terms and gets the score of the bias.
Without labelled documents of both classes every score is the share of toxic
labels, 0 if there are none.  An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.labelled import class_counts, fold, training_documents
from starloom.llm.words import hash_strings, list_column, list_values, split_words, text_slices
from starloom.sources.tables import table_path

# Labelled documents that the model is fitted on, at most, for each class.
TRAINING_PER_CLASS = 2000
MOST_TERMS = 20_000
# Terms of the sample, by frequency, that are examined in pairs.
PAIRED_TERMS = 4000
FACTORS = 8
EPOCHS = 20
FOLDS, HELD_OUT_FOLD = 5, 0
# Lengths of word beginnings that are terms of their own.
BEGINNINGS = (4, 5, 6, 7)


def hashed_terms(words: pa.Array) -> np.ndarray:
    """For every word its terms, as 32-bit hashes; 0 where a word is too short for a beginning."""
    plain = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pN]+", "")
    lengths = pc.utf8_length(plain).to_numpy(zero_copy_only=False)
    out = np.zeros((len(words), 1 + len(BEGINNINGS)), np.int64)
    out[:, 0] = np.where(lengths > 0, hash_strings(plain) >> np.uint64(32), 0)
    for column, length in enumerate(BEGINNINGS, 1):
        start = pc.utf8_slice_codeunits(plain, 0, length)
        out[:, column] = np.where(lengths > length, hash_strings(start, salt=length) >> np.uint64(32), 0)
    return out


def _document_terms(texts: pa.Array, vocabulary: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text number and term; a term is its place in the sorted vocabulary if one is given."""
    words = split_words(texts)
    terms = hashed_terms(words.distinct)
    if vocabulary is not None:
        at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
        terms = np.where(vocabulary[at] == terms, at + 1, 0)
    counts = (terms > 0).sum(axis=1)
    starts = np.cumsum(counts) - counts
    flat = terms[terms > 0]
    repeats = counts[words.codes]
    owners = np.repeat(words.owner(), repeats)
    inside = np.arange(len(owners)) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    pairs = np.unique((owners << 32) + flat[np.repeat(starts[words.codes], repeats) + inside])
    return pairs >> 32, (pairs & 0xFFFFFFFF) - (vocabulary is not None)


@dataclass
class FactorizationMachine:
    """``bias + sum of weights + sum over pairs of terms of the product of their vectors``."""

    vocabulary: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def logits(self, owners: np.ndarray, terms: np.ndarray, texts: int) -> np.ndarray:
        out = self.bias + np.bincount(owners, self.weights[terms], texts)
        for factor in self.vectors.T:
            values = factor[terms]
            out += 0.5 * (np.bincount(owners, values, texts) ** 2 - np.bincount(owners, values ** 2, texts))
        return out

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of every text to be toxic."""
        if len(self.vocabulary) == 0:
            return np.full(len(texts), 1 / (1 + np.exp(-self.bias)))
        return 1 / (1 + np.exp(-np.clip(self.logits(*_document_terms(texts, self.vocabulary), len(texts)), -60, 60)))


def telling_terms(owners: np.ndarray, terms: np.ndarray, labels: np.ndarray, most: int) -> np.ndarray:
    """Terms whose presence depends on the label (chi-squared test), the strongest ``most`` of them, sorted."""
    known, places = np.unique(terms, return_inverse=True)
    toxic = np.bincount(places, labels[owners], len(known))
    found = np.bincount(places, minlength=len(known))
    rate = labels.mean()
    expected = found * rate
    strength = (toxic - expected) ** 2 / np.maximum(found * rate * (1 - rate) * (1 - found / (len(labels) + 1)), 1e-9)
    # Chance alone exceeds 15 for one term in 9,000.
    telling = np.flatnonzero((strength > 15) & (found >= 3))
    return np.sort(known[telling[np.argsort(-strength[telling])[:most]]])


def telling_pairs(owners: np.ndarray, terms: np.ndarray, labels: np.ndarray, most: int) -> np.ndarray:
    """Terms of pairs whose joint presence depends on the label more than either term's own, sorted.

    Examined are the ``most`` terms that stand in the most documents, but in no more than nine in ten.
    """
    known, places = np.unique(terms, return_inverse=True)
    found = np.bincount(places, minlength=len(known))
    common = np.flatnonzero((found >= 10) & (found * 10 <= len(labels) * 9))
    common = common[np.argsort(-found[common], kind="stable")[:most]]
    column = np.full(len(known), -1)
    column[common] = np.arange(len(common))
    inside = column[places] >= 0
    present = np.zeros((len(labels), len(common)), np.float32)
    present[owners[inside], column[places[inside]]] = 1
    together, toxic = present.T @ present, present[labels == 1].T @ present[labels == 1]
    alone = np.diag(toxic) / np.maximum(np.diag(together), 1)
    telling = np.zeros(len(common), bool)
    for bound, sign in ((np.maximum, 1), (np.minimum, -1)):
        # What the pair's documents would hold if the more telling term alone decided.
        rate = np.clip(bound(alone[:, None], alone[None, :]), 0.02, 0.98)
        excess = sign * (toxic - together * rate)
        # Chance alone exceeds 40 for one pair in 4 billion.
        strong = (excess > 0) & (together >= 10) & (excess ** 2 > 40 * together * rate * (1 - rate))
        np.fill_diagonal(strong, False)
        telling |= strong.any(axis=1)
    return np.sort(known[common[telling]])


def train(owners: np.ndarray, terms: np.ndarray, labels: np.ndarray, toxic_share: float, most_terms: int = MOST_TERMS,
          factors: int = FACTORS, epochs: int = EPOCHS) -> FactorizationMachine:
    """Fit by AdaGrad on one document at a time; ``labels`` weigh as the classes' true shares."""
    vocabulary = np.union1d(telling_terms(owners, terms, labels, most_terms), telling_pairs(owners, terms, labels, PAIRED_TERMS))
    rng = np.random.default_rng(7)
    weights = np.zeros(len(vocabulary))
    vectors = rng.normal(0, 0.01, (len(vocabulary), factors))
    bias = float(np.log(max(toxic_share, 1e-6) / max(1 - toxic_share, 1e-6)))
    at = np.searchsorted(vocabulary, terms)
    known = (at < len(vocabulary)) & (vocabulary[np.minimum(at, max(len(vocabulary) - 1, 0))] == terms) if len(
        vocabulary) else np.zeros(len(terms), bool)
    bounds = np.searchsorted(owners[known], np.arange(len(labels) + 1))
    at = at[known]
    share = np.where(labels == 1, toxic_share / labels.mean(), (1 - toxic_share) / (1 - labels.mean()))
    # Missing a toxic document costs as much as flagging several clean ones, but not as many as there are.
    share = np.sqrt(share)
    seen, seen_vectors, seen_bias = np.full(len(weights), 1e-2), np.full(vectors.shape, 1e-2), 1.0
    for _ in range(epochs):
        for row in rng.permutation(len(labels)):
            own = at[bounds[row]:bounds[row + 1]]
            total = vectors[own].sum(axis=0)
            logit = bias + weights[own].sum() + 0.5 * (total @ total - (vectors[own] ** 2).sum())
            slope = (1 / (1 + np.exp(-np.clip(logit, -60, 60))) - labels[row]) * share[row]
            seen_bias += slope ** 2
            bias -= 0.1 * slope / np.sqrt(seen_bias)
            change = slope + 1e-4 * weights[own]
            seen[own] += change ** 2
            weights[own] -= 0.3 * change / np.sqrt(seen[own])
            change = slope * (total - vectors[own]) + 1e-3 * vectors[own]
            seen_vectors[own] += change ** 2
            vectors[own] -= 0.05 * change / np.sqrt(seen_vectors[own])
    return FactorizationMachine(vocabulary, bias, weights, vectors)


def fit(documents: DataFrame, labels: DataFrame, per_class: int = TRAINING_PER_CLASS) -> FactorizationMachine:
    """Train on a bounded sample of ``labels(doc_id, label)``."""
    counts = class_counts(labels)
    share = counts[1] / max(sum(counts.values()), 1)

    def run(batches):
        for piece in text_slices(batches):
            owners, terms = _document_terms(piece.column("text"))
            ends = np.searchsorted(owners, np.arange(piece.num_rows + 1))
            yield pa.RecordBatch.from_arrays([piece.column("label"), list_column(ends, terms.astype(np.uint32).view(np.int32), pa.int32())],
                                             ["label", "terms"])

    sample = training_documents(documents, labels, per_class).select("text", "label")
    rows = sample.mapInArrow(run, "label int, terms array<int>").toArrow()
    classes = rows.column("label").to_numpy().astype(float)
    if len(set(classes)) < 2:
        return FactorizationMachine(np.empty(0, np.int64), float(np.log(max(share, 1e-9) / max(1 - share, 1e-9))),
                                    np.empty(0), np.empty((0, FACTORS)))
    ends, terms = list_values(rows.column("terms"))
    return train(np.repeat(np.arange(len(classes)), np.diff(ends)), terms.view(np.uint32).astype(np.int64), classes, share)


def score_documents(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score`` of every document."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for piece in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(shared.value.score(piece.column("text")))], ["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from the labelled ones outside the held-out fold."""
    documents = spark.read.parquet(table_path(source_dir, "documents"))
    held_out = fold("doc_id", FOLDS) == HELD_OUT_FOLD
    labels = spark.read.parquet(table_path(source_dir, "labels")).where(~held_out).select(
        "doc_id", F.col("toxic").alias("label"))
    return score_documents(documents, fit(documents, labels)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
