"""Near-duplicate embeddings: random-hyperplane hashing, exact cosines, connected components.

The signs of a vector's products with random hyperplanes make a code; vectors
at a small angle tend to share it.  Several tables of codes are drawn, each
with hyperplanes of its own, and vectors that share a code in a table are
compared by their exact cosine in double precision.  Code length and number of
tables follow from the number of vectors: buckets keep their mean size, and a
pair right at the threshold is missed once in a thousand cases, a closer pair
far less often.

Equal vectors are compared once.  A bucket of more than ``cell_rows`` vectors
is compared in pairs of pieces, so its work is spread over tasks.  A pair that
shares several tables counts in the first of them, which both vectors' codes
tell without any exchange.

Odd input: a vector that is NULL, empty, zero, or has NULL or non-finite
components links with nothing and is a component of its own.  Vectors of
different length are never linked.  Each repeated row counts as a vector.  An
empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import component_labels, stored
from starloom.llm.words import list_column, list_values, whole_groups
from starloom.sources.tables import table_path

THRESHOLD = 0.95
MISSED_AT_THRESHOLD = 1e-3
BUCKET_ROWS = 50
CELL_ROWS = 1000


def table_plan(vectors: int, threshold: float) -> tuple[int, int]:
    """Bits per code and number of tables for this many vectors."""
    bits = min(max(round(math.log2(max(vectors, 1) / BUCKET_ROWS)), 4), 30)
    same_sign = 1 - math.acos(threshold) / math.pi
    return bits, math.ceil(math.log(MISSED_AT_THRESHOLD) / math.log(1 - same_sign ** bits))


def _unit_rows(column) -> list[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and unit vectors of a list column, one pair of arrays per vector length."""
    offsets, values = list_values(column)
    lengths = np.diff(offsets)
    out = []
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        block = values[offsets[rows][:, None] + np.arange(length)].astype(np.float64)
        block /= np.abs(block).max(axis=1, keepdims=True)
        out.append((rows, block / np.linalg.norm(block, axis=1, keepdims=True)))
    return out


def _codes(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    """Add ``codes``: one code per table."""

    def run(batches):
        for batch in batches:
            codes = np.zeros((batch.num_rows, tables), np.int64)
            for rows, block in _unit_rows(batch.column("vector")):
                planes = np.random.default_rng(block.shape[1]).standard_normal((block.shape[1], tables * bits))
                signs = (block @ planes > 0).reshape(len(rows), tables, bits)
                codes[rows] = signs @ (1 << np.arange(bits))
            ends = np.arange(batch.num_rows + 1) * tables
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, list_column(ends, codes.ravel(), pa.int32())], [*batch.schema.names, "codes"])

    return vectors.mapInArrow(run, "id long, copies long, vector array<double>, codes array<int>")


def _linked(block: np.ndarray, sides: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of a cell are linked; rows of the same outer side (0 or 1) are left to another cell."""
    near = block @ block.T >= threshold
    np.fill_diagonal(near, False)
    return near & ((sides[:, None] != sides) | (sides == 2))


def _smallest_reachable(near: np.ndarray) -> np.ndarray:
    """For every row of a cell, the first row it reaches over links."""
    labels = np.arange(len(near))
    while True:
        lower = np.minimum(labels, np.where(near, labels, len(near)).min(axis=1))
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def _cell_results(cells: DataFrame, threshold: float) -> DataFrame:
    """Per cell and vector with links: how many vectors it links first here, and a row of its component."""

    def run(batches):
        for table, bounds in whole_groups(batches, ["table", "code", "length", "piece"]):
            ids, copies, sides = (table.column(c).to_numpy() for c in ("id", "copies", "side"))
            order = table.column("table").to_numpy()
            codes = list_values(table.column("codes"))[1].reshape(table.num_rows, -1)
            vectors = table.column("vector").combine_chunks()
            found = []
            for start, end in zip(bounds[:-1], bounds[1:]):
                ((_, block),) = _unit_rows(vectors.slice(start, end - start))
                near = _linked(block, sides[start:end], threshold)
                if not near.any():
                    continue
                own = ids[start:end]
                left, right = np.nonzero(near)
                earlier = codes[start:end, :order[start]]
                fresh = np.ones(len(left), bool)
                for column in earlier.T:
                    fresh &= column[left] != column[right]
                links = np.bincount(left[fresh], weights=copies[start:end][right[fresh]], minlength=len(own))
                linked = near.any(axis=1)
                found.append((own[linked], links[linked].astype(np.int64), own[_smallest_reachable(near)][linked]))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(part)) for part in zip(*found)], ["id", "links", "reached"])

    rows = cells.repartition("table", "code", "length", "piece").sortWithinPartitions("table", "code", "length", "piece")
    return rows.mapInArrow(run, "id long, links long, reached long")


def _cells(coded: DataFrame, cell_rows: int) -> DataFrame:
    """Every vector in every cell it has to be compared in."""
    rows = coded.select("*", F.size("vector").alias("length"), F.posexplode("codes").alias("table", "code"))
    key = ["table", "code", "length"]
    sizes = rows.groupBy(*key).agg(F.count("*").alias("size")).where("size > 1").select(
        *key, F.ceil(F.col("size") / cell_rows).cast("int").alias("parts"))
    placed = rows.join(sizes, key).withColumn(
        "own", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    first, second = F.least("own", "other"), F.greatest("own", "other")
    side = F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
    # The cell of a piece with itself holds that piece once; the cell of two pieces holds both, on two sides.
    return placed.select(*key, (first * F.col("parts") + second).alias("piece"), side.alias("side"),
                         "id", "copies", "vector", "codes")


def embedding_duplicates(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                         threshold: float = THRESHOLD, cell_rows: int = CELL_ROWS) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``."""
    rows = embeddings.select(F.col(id_column).cast("long").alias("id"),
                             F.col(vector_column).cast("array<double>").alias("vector"))
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.exists("vector", lambda x: x != 0) & ~broken, F.lit(False)) & F.col("id").isNotNull()
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    distinct = stored(rows.where("vector is not null").groupBy("vector").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")).select("id", "copies", "vector"), "vectors")
    bits, tables = table_plan(distinct.count(), threshold)
    results = stored(_cell_results(_cells(_codes(distinct, bits, tables), cell_rows), threshold), "results")
    labels = component_labels(results.where("id != reached").select(F.col("id").alias("a"), F.col("reached").alias("b")))
    counts = results.groupBy("id").agg(F.sum("links").alias("links"))
    found = distinct.join(counts, "id", "left").join(labels, F.col("id") == F.col("node"), "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))
    return rows.join(found, "vector", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and components of all ``embeddings``."""
    return embedding_duplicates(spark.read.parquet(table_path(source_dir, "embeddings")))
