"""Whitened embeddings: independent directions of equal variance.

Entries are counted on a grid (64 steps to one), so sums are exact.  Each
distinct vector counts once in the fit, however often it is repeated.  The
centred vectors form a distributed block matrix; its product with its own
transpose is the scatter matrix, whose eigenvectors are found on the driver (a
matrix of the vectors' dimension, whatever their number).  A second product
projects all vectors on the strongest directions, each divided by its standard
deviation, and a third one measures what is left of their covariance.

Odd input: a vector that is NULL or empty, or holds a NULL or non-finite
entry, is left out, and so are vectors of another length than the most common
one.  Entries are taken at most 2**24 from zero.  Repeated rows each give
their rows.  A direction without variance has no whitened values (NULL), and
a squared deviation too large for a long is NULL.  An empty table gives an
empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import stored
from starloom.llm.words import list_column, list_values
from starloom.operators.keys import assign_dense_keys
from starloom.sources.tables import table_path

COMPONENTS = 16
STEPS, SHIFT = 64, 1_000_000
BLOCK_ROWS = 1024
_LARGEST = float(1 << 24)
_NO_VARIANCE = 1e-12
_RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
           "identity_error double")


def _grid_vectors(embeddings: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id``, the vector on the grid and two hashes that stand for it."""
    vectors = embeddings.select(F.col(id_column).cast("long").alias("vec_id"),
                                F.col(vector_column).cast("array<double>").alias("vector"))
    broken = F.exists("vector", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    bounded = F.transform("vector", lambda c: F.greatest(F.least(c, F.lit(_LARGEST)), F.lit(-_LARGEST)))
    grid = F.transform(bounded, lambda c: F.floor(c * STEPS) + SHIFT)
    return vectors.where((F.size("vector") > 0) & ~broken).select("vec_id", grid.alias("x")).select(
        "*", F.xxhash64(F.lit(1), "x").alias("key_a"), F.xxhash64(F.lit(2), "x").alias("key_b"))


def _column_sums(fitted: DataFrame, width: int) -> np.ndarray:
    """The exact sum of every dimension, added up per task first."""

    def run(batches):
        total = np.zeros(width, np.int64)
        for batch in batches:
            total += list_values(batch.column("x"))[1].reshape(-1, width).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(total)], ["dimension", "total"])

    sums = fitted.select("x").mapInArrow(run, "dimension long, total long").groupBy("dimension").agg(F.sum("total"))
    out = np.zeros(width, np.int64)
    for dimension, total in sums.collect():
        out[dimension] = total
    return out


def _centred(fitted: DataFrame, n: int, sums: np.ndarray) -> DataFrame:
    """Per distinct vector its distance from the mean, and ``deviation``: n**2 times the squared distance, exactly."""

    def run(batches):
        for batch in batches:
            x = list_values(batch.column("x"))[1].reshape(-1, len(sums))
            scaled = n * x - sums
            rough = (scaled.astype(np.float64) ** 2).sum(axis=1)
            exact = (scaled ** 2).sum(axis=1).tolist()
            for row in np.flatnonzero(rough > 2.0 ** 62):
                large = sum(int(c) ** 2 for c in scaled[row])
                exact[row] = large if large < 1 << 63 else None
            ends = np.arange(batch.num_rows + 1) * len(sums)
            yield pa.RecordBatch.from_arrays(
                [batch.column("index"), batch.column("key_a"), batch.column("key_b"), pa.array(exact, pa.int64()),
                 list_column(ends, (scaled / n).ravel(), pa.float64())], ["index", "key_a", "key_b", "deviation", "vector"])

    return fitted.select("index", "key_a", "key_b", "x").mapInArrow(
        run, "index long, key_a long, key_b long, deviation long, vector array<double>")


def _block_matrix(rows: DataFrame) -> BlockMatrix:
    """A distributed matrix of ``rows(index, vector)``."""
    vectors = rows.select("index", array_to_vector("vector").alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(vectors, "vector")).toBlockMatrix(BLOCK_ROWS, BLOCK_ROWS)


def _product(left: BlockMatrix, right: BlockMatrix, splits: int = 1) -> BlockMatrix:
    """``left`` times ``right``; the dimension they share is cut into ``splits`` parts that are multiplied side by side."""
    java = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(java, left.rowsPerBlock, right.colsPerBlock)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself, a square of its few columns."""
    splits = max(matrix.numRowBlocks, 1)
    return _product(matrix.transpose(), matrix, splits).toLocalMatrix().toArray()


def _directions(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The strongest eigenvectors as columns, and all eigenvalues, both by falling eigenvalue."""
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    return vectors[:, ::-1][:, :components], np.maximum(values[::-1], 0)


def whiten(embeddings: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """One row per vector and component.

    ``whitened`` is the value of the vector on the component, ``explained`` the
    component's share of the variance, ``identity_error`` the largest entry by
    which the covariance of the whitened fit differs from the identity, ``n``
    the number of distinct vectors and ``deviation`` the vector's squared
    distance from their mean in grid steps, times n squared.
    """
    spark = embeddings.sparkSession
    rows = stored(_grid_vectors(embeddings, id_column, vector_column), "vectors")
    common = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if common is None:
        return spark.createDataFrame([], _RESULT)
    width = common["width"]
    rows = rows.where(F.size("x") == width)
    fitted = assign_dense_keys(rows.select("key_a", "key_b", "x").dropDuplicates(["key_a", "key_b"]), "index",
                               ["key_a", "key_b"], start=0)
    n = fitted.count()
    centred = stored(_centred(fitted, n, _column_sums(fitted, width)), "centred")
    matrix = _block_matrix(centred)
    vectors, values = _directions(_scatter(matrix) / n, components)
    total = float(values.sum())
    strong = values[:vectors.shape[1]] > _NO_VARIANCE * total
    scale = np.divide(1.0, np.sqrt(values[:len(strong)]), out=np.zeros(len(strong)), where=strong)
    weights = spark.createDataFrame(
        [(i, row) for i, row in enumerate((vectors * scale).tolist())], "index long, vector array<double>")
    projected = _product(matrix, _block_matrix(weights)).toIndexedRowMatrix()
    whitened = stored(callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model).select(
        "index", vector_to_array("vector").alias("whitened")), "whitened")
    left_over = (_scatter(_block_matrix(whitened.withColumnRenamed("whitened", "vector"))) / n - np.eye(len(strong)))
    error = float(np.abs(left_over[np.ix_(strong, strong)]).max(initial=0.0))
    explained = F.array(*[F.lit(float(v / total) if total else 0.0) for v in values[:len(strong)]])
    kept = F.array(*[F.lit(bool(s)) for s in strong])
    found = centred.select("index", "key_a", "key_b", "deviation").join(whitened, "index")
    return rows.select("vec_id", "key_a", "key_b").join(found, ["key_a", "key_b"]).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        F.when(F.get(kept, F.col("at")), F.col("value")).alias("whitened"),
        F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ``embeddings`` on their 16 strongest directions."""
    return whiten(spark.read.parquet(table_path(source_dir, "embeddings")))
