"""Packing documents into fixed-length training sequences as a cutting-stock problem.

Every document is tokenised once and cut into full sequences and one remaining
piece.  The pieces' length histogram -- a few hundred numbers, whatever the
corpus -- is what the plan is made from: a linear program chooses how often to
use each pattern of lengths that fit one sequence, and new patterns are priced
in by a knapsack over the program's duals (column generation).  Pattern counts
are rounded down, and the few pieces left over are packed largest first.

Pieces are then ranked within their length class, and a piece's rank tells its
sequence.  Spark ranks pieces in small groups and adds group offsets, so a
length shared by a third of all documents is no bottleneck.

Odd input: a NULL or empty text is its closing token alone.  Repeated rows are
packed as often as they occur.  An empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.components import stored
from starloom.llm.tokens import token_ids
from starloom.llm.words import text_slices
from starloom.sources.tables import table_path

SEQUENCE_TOKENS = 2048
CLOSING_ID = 1
# Lengths are planned in steps of this many tokens, rounded up.
STEP_TOKENS = 4
# The linear program stops when it is this close to its lower bound.
PLAN_GAP = 5e-4
RANK_GROUP_ROWS = 10_000


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_pieces(documents: DataFrame, tokenizer: str, sequence_tokens: int, closing_id: int) -> DataFrame:
    """Cut every document into pieces of at most one sequence, each with a checksum of its ids."""

    def run(batches):
        for piece in text_slices(batches):
            ends, ids = token_ids(piece.column("text"), tokenizer)
            owner, start, length, sums, totals = [], [], [], [], []
            closing = np.array([closing_id], "<u4").tobytes()
            for row in range(piece.num_rows):
                data = ids[ends[row]:ends[row + 1]].astype("<u4").tobytes() + closing
                total = len(data) // 4
                for at in range(0, total, sequence_tokens):
                    part = data[4 * at:4 * (at + sequence_tokens)]
                    owner.append(row)
                    start.append(at)
                    length.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
                    totals.append(total)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id").take(pa.array(owner, pa.int64())),
                 *(pa.array(x, pa.int64()) for x in (start, length, sums, totals))],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return documents.mapInArrow(
        run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes that fits the capacity (unbounded knapsack)."""
    best = np.zeros(capacity + 1)
    choice = np.full(capacity + 1, -1)
    order = np.argsort(sizes)
    ordered, worth = sizes[order], values[order]
    fitting = np.searchsorted(ordered, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        n = fitting[room]
        if n:
            gains = worth[:n] + best[room - ordered[:n]]
            top = int(gains.argmax())
            if gains[top] > best[room] + 1e-12:
                best[room], choice[room] = gains[top], top
    pattern = np.zeros(len(sizes), np.int64)
    room = capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
            continue
        pattern[order[choice[room]]] += 1
        room -= ordered[choice[room]]
    return best[capacity], pattern


def starting_basis(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """As many patterns as lengths, and their fractional usage, from filling sequences largest first.

    Every pattern uses up one length that no later pattern holds, so the
    patterns form an invertible, triangular matrix.
    """
    left = demand.astype(float)
    open_sizes = np.argsort(-sizes)
    patterns, usage = [], []
    while len(open_sizes):
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for item in open_sizes:
            if sizes[item] <= room and (left[item] > 0 or not pattern.any()):
                pattern[item] = room // sizes[item]
                room -= pattern[item] * sizes[item]
        used = np.flatnonzero(pattern)
        times = left[used] / pattern[used]
        out = used[times.argmin()]
        patterns.append(pattern)
        usage.append(times.min())
        left[used] -= times.min() * pattern[used]
        left[out] = 0
        open_sizes = open_sizes[open_sizes != out]
    return np.array(patterns).T, np.array(usage)


def plan_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, so that together they hold exactly ``demand``."""
    if len(sizes) == 0:
        return []
    patterns, usage = starting_basis(sizes, demand, capacity)
    inverse = np.linalg.inv(patterns)
    # No plan needs fewer sequences than the pieces' total length fills.
    bound = float(sizes @ demand) / capacity
    while usage.sum() > bound * (1 + PLAN_GAP):
        duals = inverse.sum(axis=0)
        value, pattern = best_pattern(duals, sizes, capacity)
        # The duals divided by the best pattern's value are feasible, which also bounds the optimum from below.
        bound = max(bound, float(duals @ demand) / value)
        if value <= 1 + 1e-9:
            break
        column = inverse @ pattern
        ratio = np.full(len(column), np.inf)
        rising = column > 1e-9
        ratio[rising] = np.maximum(usage[rising], 0) / column[rising]
        leaves = int(ratio.argmin())
        step = ratio[leaves]
        usage -= step * column
        usage[leaves] = step
        patterns[:, leaves] = pattern
        inverse[leaves] /= column[leaves]
        others = np.arange(len(column)) != leaves
        inverse[others] -= np.outer(column[others], inverse[leaves])
    left = demand.astype(np.int64).copy()
    plan = []
    for number in np.argsort(-usage):
        pattern = patterns[:, number]
        used = pattern > 0
        times = int(min(np.floor(usage[number] + 1e-6), (left[used] // pattern[used]).min()))
        if times > 0:
            plan.append((pattern.copy(), times))
            left -= times * pattern
    return plan + _largest_first(sizes, left, capacity)


def _largest_first(sizes: np.ndarray, left: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Fill sequences with the largest piece that still fits, one pattern after the other."""
    order = np.argsort(-sizes)
    plan = []
    while left.any():
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for item in order:
            if left[item] and sizes[item] <= room:
                pattern[item] = min(left[item], room // sizes[item])
                room -= pattern[item] * sizes[item]
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        plan.append((pattern, times))
        left = left - times * pattern
    return plan


def _lookup(plan: list[tuple[np.ndarray, int]], sizes: np.ndarray):
    """Per length class, the rank at which each pattern takes over, its copies and its first sequence."""
    keys, copies, firsts = [], [], []
    taken = np.zeros(len(sizes), np.int64)
    sequence = 0
    for pattern, times in plan:
        for item in np.flatnonzero(pattern):
            keys.append((int(sizes[item]) << 48) + int(taken[item]))
            copies.append(int(pattern[item]))
            firsts.append(sequence)
        taken += pattern * times
        sequence += times
    order = np.argsort(keys)
    return tuple(np.array(x, np.int64)[order] for x in (keys, copies, firsts))


def _assign(ranked: DataFrame, lookup) -> DataFrame:
    """Turn every piece's rank within its length class into its sequence."""
    keys, copies, firsts = lookup

    def run(batches):
        for batch in batches:
            ranks = batch.column("rank").to_numpy()
            wanted = (batch.column("steps").to_numpy().astype(np.int64) << 48) + ranks
            at = np.searchsorted(keys, wanted, side="right") - 1
            sequence = firsts[at] + (wanted - keys[at]) // copies[at]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(sequence)], [*batch.schema.names[:-2], "sequence_id"])

    return ranked.mapInArrow(run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                                  "sequence_id long")


def pack_documents(documents: DataFrame, tokenizer: str | None = None, id_column: str = "doc_id",
                   text_column: str = "text", sequence_tokens: int = SEQUENCE_TOKENS,
                   closing_id: int = CLOSING_ID) -> DataFrame:
    """One row per piece: its document and place there, its checksum, its sequence and its place in that.

    Columns: ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset``.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    cut = token_pieces(texts, tokenizer or default_tokenizer(), sequence_tokens, closing_id)
    pieces = stored(cut.withColumn("steps", F.ceil(F.col("length") / STEP_TOKENS).cast("long")), "pieces")
    histogram = sorted(tuple(r) for r in pieces.groupBy("steps").count().collect())
    sizes = np.array([s for s, _ in histogram], np.int64)
    demand = np.array([n for _, n in histogram], np.int64)
    plan = plan_patterns(sizes, demand, -(-sequence_tokens // STEP_TOKENS))

    groups = -(-int(demand.max(initial=1)) // RANK_GROUP_ROWS)
    grouped = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    before = Window.partitionBy("steps").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = grouped.groupBy("steps", "part").count().select(
        "steps", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("steps", "part").orderBy("doc_id", "start")) - 1
    ranked = grouped.withColumn("inside", inside).join(offsets, ["steps", "part"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "steps", (F.col("before") + F.col("inside")).alias("rank"))
    # At most ``sequence_tokens`` pieces share a sequence, so this window is small.
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "doc_id", "start").rowsBetween(
        Window.unboundedPreceding, -1)
    return _assign(ranked, _lookup(plan, sizes)).withColumn(
        "offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(table_path(source_dir, "documents")))
