"""Near-duplicate documents by weighted Jaccard similarity of their word shingles.

Documents with the same words in the same order are one text from the start.
Every text gets a BagMinHash signature of its shingle multiset; the signature
is cut into bands, and texts that agree in a whole band meet in a bucket.
Inside a bucket the shingle multisets themselves are compared, so every link
is exact.  A bucket passes on a spanning forest of its links, never all pairs,
and links are joined into groups by distributed connected components.

A bucket larger than ``cell_rows`` is first compared in pieces of that size.
After the pieces' links have been joined into groups, only the texts outside
the bucket's largest group are compared with all others of the bucket, again
in pieces.  No bucket is capped.

Odd input: a NULL or blank text has no words and resembles nothing, not even
another blank one.  A text shorter than a shingle is one shingle.  Rows that
share an id count as one document and stay or go together.  A row without an
id is kept.  An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.bagminhash import bag_counts, signatures
from starloom.llm.components import component_labels, stored
from starloom.llm.words import (
    list_column, list_values, mix, powers, split_words, text_slices, whole_groups, window_hashes)
from starloom.sources.tables import table_path

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# At similarity 0.8 two texts miss each other in all 24 bands of 5 registers once in 14,000 cases.
BANDS = 24
BAND_REGISTERS = 5
CELL_ROWS = 2000

_SECOND_BASE = 0xD6E8FEB86659FD93


def _shingles(texts: pa.Array, size: int):
    """Owner and hash of every shingle, the words' hashes and their offsets; a short text is one shingle."""
    words = split_words(texts)
    hashes = words.hashes()
    shingles, starts = window_hashes(hashes, words.offsets, size)
    owners = words.owner()[starts]
    counts = words.counts
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = _text_digest(hashes, words.offsets, _SECOND_BASE)[short]
        owners, shingles = np.concatenate([owners, short]), np.concatenate([shingles, whole])
    return owners, shingles, hashes, words.offsets


def _text_digest(hashes: np.ndarray, offsets: np.ndarray, base: int) -> np.ndarray:
    """One hash per text over its words in order; 0 for a text without words."""
    counts = np.diff(offsets)
    out = np.zeros(len(counts), np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        place = np.arange(len(hashes)) - np.repeat(offsets[:-1], counts)
        terms = mix(hashes + np.uint64(base)) * powers(int(counts.max()), base | 1)[place]
        out[filled] = mix(np.add.reduceat(terms, offsets[:-1][filled]) + counts[filled].astype(np.uint64))
    return out


def text_signatures(documents: DataFrame, shingle_words: int, bands: int, band_registers: int) -> DataFrame:
    """Per row: its id, two digests of its words and one bucket key per band (none for a text without words)."""

    def run(batches):
        for piece in text_slices(batches):
            owners, shingles, hashes, offsets = _shingles(piece.column("text"), shingle_words)
            texts = piece.num_rows
            bags = bag_counts(owners, shingles)
            earliest = signatures(*bags, texts, bands * band_registers)
            registers = mix(earliest.view(np.uint64)).reshape(texts, bands, band_registers)
            keys = (registers * powers(band_registers)).sum(axis=2, dtype=np.uint64)
            keys = mix(keys + np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(_SECOND_BASE))
            filled = np.diff(offsets) > 0
            ends = np.concatenate([[0], np.cumsum(filled * bands)])
            yield pa.RecordBatch.from_arrays([
                piece.column("id"),
                pa.array(_text_digest(hashes, offsets, 0).view(np.int64)),
                pa.array(_text_digest(hashes, offsets, _SECOND_BASE).view(np.int64)),
                list_column(ends, keys[filled].ravel().view(np.int64), pa.int64()),
            ], ["id", "digest_a", "digest_b", "keys"])

    return documents.mapInArrow(run, "id long, digest_a long, digest_b long, keys array<long>")


def shingle_sets(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Per row its id and its sorted shingle set; the n-th repeat of a shingle is an element of its own.

    With repeats told apart, the Jaccard similarity of two sets is the
    weighted similarity of the multisets.
    """

    def run(batches):
        for piece in text_slices(batches):
            owners, shingles, _, _ = _shingles(piece.column("text"), shingle_words)
            owners, shingles, counts = bag_counts(owners, shingles)
            repeat = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            owners = np.repeat(owners, counts)
            elements = mix(np.repeat(shingles, counts) + repeat.astype(np.uint64)) >> np.uint64(32)
            order = np.lexsort((elements, owners))
            ends = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=piece.num_rows))])
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), list_column(ends, elements[order].astype(np.uint32).view(np.int32), pa.int32())],
                ["id", "elements"])

    return documents.mapInArrow(run, "id long, elements array<int>")


def forest(ids: np.ndarray, offsets: np.ndarray, elements: np.ndarray, sides: np.ndarray,
           threshold: float) -> list[tuple[int, int]]:
    """A spanning forest of the links between sets; ``sides`` 0 and 1 are compared with each other, 2 with all."""
    sizes = np.diff(offsets)
    _, codes = np.unique(elements, return_inverse=True)
    marked = np.zeros(len(codes) + 1, np.int64)
    group = np.arange(len(ids))
    links = []
    for row in range(len(ids) - 1 if sides[0] == 2 else len(ids)):
        if sides[row] == 1:
            continue
        others = np.flatnonzero(group != group[row])
        others = others[others > row] if sides[row] == 2 else others[sides[others] == 1]
        bound = np.minimum(sizes[others], sizes[row]) >= threshold * np.maximum(sizes[others], sizes[row])
        others = others[bound]
        if len(others) == 0:
            continue
        own = codes[offsets[row]:offsets[row + 1]]
        marked[own] = 1
        if len(others) * 4 > len(ids):
            total = np.concatenate([[0], np.cumsum(marked[codes])])
            shared = total[offsets[others + 1]] - total[offsets[others]]
        else:
            shared = np.array([marked[codes[offsets[o]:offsets[o + 1]]].sum() for o in others])
        marked[own] = 0
        for other in others[shared >= threshold * (sizes[others] + sizes[row] - shared)]:
            if group[other] != group[row]:
                links.append((int(ids[row]), int(ids[other])))
                group[group == group[other]] = group[row]
    return links


def _cell_links(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links found in the cells ``(key, piece)`` of ``members(key, piece, side, id)``."""

    def run(batches):
        for table, bounds in whole_groups(batches, ["key", "piece"]):
            ids, sides = table.column("id").to_numpy(), table.column("side").to_numpy()
            offsets, elements = list_values(table.column("elements"))
            links = []
            for start, end in zip(bounds[:-1], bounds[1:]):
                at = offsets[start:end + 1]
                links += forest(ids[start:end], at - at[0], elements[at[0]:at[-1]], sides[start:end], threshold)
            if links:
                pairs = np.array(links, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    cells = members.join(sets, "id").repartition("key", "piece").sortWithinPartitions("key", "piece")
    return cells.select("key", "piece", "side", "id", "elements").mapInArrow(run, "a long, b long")


def _piece(rows, salt: str, pieces):
    """A repeatable piece number below ``pieces`` for a row."""
    return F.pmod(F.xxhash64(rows, F.lit(salt)), pieces).cast("int")


def _outsiders(big: DataFrame, labels: DataFrame, cell_rows: int) -> DataFrame:
    """Cells that compare the texts outside a bucket's largest group with all texts of the bucket."""
    named = big.join(labels, big.id == labels.node, "left").select(
        "key", "id", F.coalesce("component", "id").alias("component"))
    groups = named.groupBy("key", "component").agg(F.count("*").alias("size"))
    largest = groups.groupBy("key").agg(
        F.max_by("component", F.struct("size", "component")).alias("largest"), F.max("size").alias("inside"),
        F.sum("size").alias("all")).where("all > inside")
    parts = largest.select("key", "largest", F.ceil(F.col("all") / cell_rows).cast("int").alias("columns"),
                           F.ceil((F.col("all") - F.col("inside")) / cell_rows).cast("int").alias("rows"))
    named = named.join(parts, "key")
    outside = named.where("component != largest").select(
        "key", "id", F.lit(0).alias("side"), "columns", _piece("id", "row", F.col("rows")).alias("row"),
        F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"))
    everyone = named.select(
        "key", "id", F.lit(1).alias("side"), "columns", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"),
        _piece("id", "column", F.col("columns")).alias("column"))
    return outside.unionByName(everyone).select(
        "key", (F.col("row") * F.col("columns") + F.col("column")).alias("piece"), "side", "id")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS, bands: int = BANDS,
                    band_registers: int = BAND_REGISTERS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """One row per document: ``doc_id``, ``text_id``, ``group_id`` and ``kept``.

    ``text_id`` is the smallest id with exactly the same words, ``group_id``
    the smallest id reachable over links of at least ``threshold``; the
    document with that id is the one kept.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = stored(text_signatures(texts, shingle_words, bands, band_registers), "signatures")
    distinct = signed.where("size(keys) > 0 and id is not null").groupBy("digest_a", "digest_b").agg(
        F.min("id").alias("text_id"), F.first("keys").alias("keys"))
    buckets = distinct.select(F.col("text_id").alias("id"), F.explode("keys").alias("key"))
    # Buckets with the same members are compared once.
    shared = buckets.groupBy("key").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("members")).where("size > 1")
    cells = shared.groupBy("size", "members").agg(F.min("key").alias("key")).select("key", "size")
    members = stored(buckets.join(cells, "key").select(
        "key", _piece("id", "first", F.ceil(F.col("size") / cell_rows)).alias("piece"), F.lit(2).alias("side"),
        "id", "size"), "members")
    # The ids grow with the corpus, so they meet the texts in a shuffle at every size, never in a broadcast.
    wanted = members.select("id").distinct().hint("merge")
    sets = stored(shingle_sets(texts.join(wanted, "id", "leftsemi"), shingle_words), "shingles")
    links = stored(_cell_links(members.drop("size"), sets, threshold), "links")
    labels = component_labels(links)
    big = members.where(F.col("size") > cell_rows)
    if not big.isEmpty():
        more = stored(_cell_links(_outsiders(big, labels, cell_rows), sets, threshold), "links")
        labels = component_labels(links.unionByName(more))
    groups = distinct.select("digest_a", "digest_b", "text_id").join(
        labels, F.col("text_id") == F.col("node"), "left").select(
        "digest_a", "digest_b", "text_id", F.coalesce("component", "text_id").alias("group_id"))
    blank = F.size("keys") == 0
    return signed.join(groups, ["digest_a", "digest_b"], "left").select(
        F.col("id").alias("doc_id"),
        F.when(blank, F.col("id")).otherwise(F.col("text_id")).alias("text_id"),
        F.when(blank, F.col("id")).otherwise(F.col("group_id")).alias("group_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("group_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicates(spark.read.parquet(table_path(source_dir, "documents")))
