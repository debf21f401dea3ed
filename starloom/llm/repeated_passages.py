"""Removal of passages that already occurred, in the same or another document.

Seed and extend.  Of every ``window_words`` consecutive words, the run of
``seed_words`` words with the smallest hash is the window's seed (winnowing),
so equal windows have equal seeds, and neighbouring windows mostly share one.
Spark brings equal seeds together; only seeds that occur more than once are
extended.  Extending a seed to both sides yields every window that it
represents; windows that occurred earlier -- in a document with a smaller id,
or further up in the same one -- are repeats.  Overlapping repeats merge into
maximal ones, and their words are removed.

Hashes travel in arrays, one row per bucket and piece of text.  What a piece
of text settles on its own is not sent to the buckets, so a passage found in a
third of all documents reaches its bucket once per piece, not once per
document.

Odd input: a NULL text has no words.  Rows that share an id are one document.
A row without an id is returned unchanged and no source of repeats.  An empty
table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import list_column, list_values, mix, split_words, text_slices, window_hashes
from starloom.sources.tables import table_path

WINDOW_WORDS = 20
SEED_WORDS = 8

_PACKED = "bucket int, settled boolean, keys array<long>, docs array<long>, places array<int>"
_FOUND = "owner int, docs array<long>, places array<int>"


def windows_and_seeds(hashes: np.ndarray, offsets: np.ndarray, window: int, seed: int):
    """Hash and first word of every window, and the first word of its seed."""
    keys, starts = window_hashes(hashes, offsets, window)
    seeds, seed_starts = window_hashes(hashes, offsets, seed)
    at = np.zeros(len(hashes) + 1, np.uint64)
    at[seed_starts] = seeds
    best, chosen = at[starts], starts.copy()
    for step in range(1, window - seed + 1):
        other = at[starts + step]
        lower = other < best
        best[lower] = other[lower]
        chosen[lower] = starts[lower] + step
    return keys, starts, chosen, at


def _packed(keys, docs, places, buckets: int, any_other: bool):
    """Pack occurrences into one row per bucket, settling what these occurrences alone can tell.

    With ``any_other`` an occurrence is wanted if its key has another one
    anywhere; else if its key has an earlier one.
    """
    order = np.lexsort((places, docs, keys))
    keys, docs, places = keys[order], docs[order], places[order]
    first = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, bool)
    settled = ~first
    if any_other:
        repeated = first & np.concatenate([~first[1:], [False]]) if len(keys) else first
        # The first of several is wanted as well; its key is still sent, without a place, to tell the other pieces.
        places_sent = np.where(repeated, -1, places)[first]
        settled = settled | repeated
    else:
        head = np.flatnonzero(first)[np.cumsum(first) - 1] if len(keys) else np.empty(0, np.int64)
        settled &= (docs != docs[head]) | (places != places[head])
        places_sent = places[first]
    rows = []
    sent = (keys[first], docs[first], places_sent)
    bucket = (sent[0] % np.uint64(buckets)).astype(np.int64)
    rows.append((bucket, False, *sent))
    # Settled occurrences need no bucket of their own; they are dealt out by document.
    rows.append((buckets + _owner(docs[settled], buckets), True,
                 keys[settled], docs[settled], places[settled]))
    for bucket, done, keys, docs, places in rows:
        if len(bucket) == 0:
            continue
        order = np.argsort(bucket, kind="stable")
        bucket = bucket[order]
        starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        ends = np.append(starts, len(bucket))
        keys = keys[order].view(np.int64)
        yield pa.RecordBatch.from_arrays([
            pa.array(bucket[starts], pa.int32()), pa.array(np.full(len(starts), done)),
            list_column(ends, np.zeros(len(keys), np.int64) if done else keys, pa.int64()),
            list_column(ends, docs[order], pa.int64()), list_column(ends, places[order], pa.int32()),
        ], ["bucket", "settled", "keys", "docs", "places"])


def _owner(docs: np.ndarray, buckets: int) -> np.ndarray:
    """The group, out of as many as there are buckets, that gathers what is found in a document."""
    return (mix(docs) % np.uint64(buckets)).astype(np.int64)


def _group_by(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of a sorted array and where each begins, with the end."""
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, np.int64)
    return values[starts], np.append(starts, len(values))


def _resolve(any_other: bool, buckets: int):
    """The wanted occurrences of one bucket, packed by the group of their document."""

    def run(table: pa.Table) -> pa.Table:
        done = table.column("settled")[0].as_py()
        docs, places = (list_values(table.column(c))[1] for c in ("docs", "places"))
        if not done:
            keys = list_values(table.column("keys"))[1]
            order = np.lexsort((places, docs, keys))
            keys, docs, places = keys[order], docs[order], places[order]
            first = np.concatenate([[True], keys[1:] != keys[:-1]])
            if any_other:
                alone = first & np.concatenate([first[1:], [True]])
                wanted = ~alone & (places >= 0)
            else:
                head = np.flatnonzero(first)[np.cumsum(first) - 1]
                wanted = (docs != docs[head]) | (places != places[head])
            docs, places = docs[wanted], places[wanted]
        owners = _owner(docs, buckets)
        order = np.argsort(owners, kind="stable")
        owners, ends = _group_by(owners[order])
        return pa.table({"owner": pa.array(owners, pa.int32()), "docs": list_column(ends, docs[order], pa.int64()),
                         "places": list_column(ends, places[order], pa.int32())})

    return run


def _gather(table: pa.Table) -> pa.Table:
    """One row per document with all its places."""
    docs, places = (list_values(table.column(c))[1] for c in ("docs", "places"))
    order = np.lexsort((places, docs))
    ids, ends = _group_by(docs[order])
    return pa.table({"id": pa.array(ids, pa.int64()), "places": list_column(ends, places[order], pa.int32())})


def _by_document(packed: DataFrame, any_other: bool, buckets: int) -> DataFrame:
    found = packed.groupBy("bucket").applyInArrow(_resolve(any_other, buckets), _FOUND)
    return found.groupBy("owner").applyInArrow(_gather, "id long, places array<int>")


def _seed_rows(window: int, seed: int, buckets: int):
    def run(batches):
        for piece in text_slices(batches, "body"):
            words = split_words(piece.column("body"))
            _, _, chosen, at = windows_and_seeds(words.hashes(), words.offsets, window, seed)
            chosen = np.unique(chosen)
            owners = np.searchsorted(words.offsets, chosen, side="right") - 1
            ids = piece.column("id").to_numpy()
            yield from _packed(at[chosen], ids[owners], chosen - words.offsets[owners], buckets, any_other=True)

    return run


def _extended_rows(window: int, seed: int, buckets: int):
    def run(batches):
        for piece in text_slices(batches, "body"):
            words = split_words(piece.column("body"))
            keys, starts, chosen, _ = windows_and_seeds(words.hashes(), words.offsets, window, seed)
            seeds, places = list_values(piece.column("places"))
            repeated = np.zeros(len(words.codes) + 1, bool)
            repeated[places + np.repeat(words.offsets[:-1], np.diff(seeds))] = True
            wanted = repeated[chosen]
            starts = starts[wanted]
            owners = np.searchsorted(words.offsets, starts, side="right") - 1
            ids = piece.column("id").to_numpy()
            yield from _packed(keys[wanted], ids[owners], starts - words.offsets[owners], buckets, any_other=False)

    return run


def _without_repeats(window: int):
    def run(batches):
        for piece in text_slices(batches, "body"):
            kept, totals, removed = [], [], []
            for text, places in zip(piece.column("body"), piece.column("places")):
                words = (text.as_py() or "").encode().split()
                totals.append(len(words))
                if places.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    starts = places.values.to_numpy()
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + window, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([
                piece.column("id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    return run


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             window_words: int = WINDOW_WORDS, seed_words: int = SEED_WORDS) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and ``text``, its kept words joined by spaces.

    Buckets are as many as the session's shuffle partitions, so a bucket
    grows no faster than any other shuffled partition.
    """
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("body"))
    known, unknown = texts.where("id is not null"), texts.where("id is null")
    seeds = _by_document(known.mapInArrow(
        _seed_rows(window_words, seed_words, buckets), _PACKED), any_other=True, buckets=buckets)
    # Both joins read the same exchange of the texts, so each text is shuffled once.  Spark sees that only while the
    # text has a new name: it drops an alias that changes nothing from one of the two plans.
    repeats = _by_document(known.join(seeds, "id").mapInArrow(
        _extended_rows(window_words, seed_words, buckets), _PACKED), any_other=False, buckets=buckets)
    found = known.join(repeats, "id", "left").unionByName(
        unknown.withColumn("places", F.lit(None).cast("array<int>")))
    return found.mapInArrow(_without_repeats(window_words), "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document, as a digest of the kept words."""
    cleaned = remove_repeated_passages(spark.read.parquet(table_path(source_dir, "documents")))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
