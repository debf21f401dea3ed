"""Ordered work inside a key -- previous row, next row, running count -- that a hot key cannot stall.

A window partitioned by the key sorts all of a key's rows in one task, so a
key holding a third of all rows would hold up the whole job.  Here rows are
range-partitioned on ``(key, order)`` instead, which cuts a hot key's run of
rows into many buckets of ordinary size; each bucket is written once with its
bucket number, so recomputation cannot move rows between buckets.  The window
then works inside ``(key, bucket)``, and the only values that cross buckets --
the last row of a bucket, its first row and its flagged-row count -- come from
one row per bucket, a table bounded by the number of partitions.

A key's rows are contiguous in range order, so the row before a bucket's first
row (if it has the same key) is the last row of the nearest non-empty bucket
before it, and likewise forwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import scratch_dir

BUCKET = "__bucket"


def bucketed(df: DataFrame, key: str, order: str) -> DataFrame:
    """``df`` with ``__bucket``: range buckets of ``(key, order)``, written once so they are fixed."""
    spark = df.sparkSession
    ranged = df.repartitionByRange(key, order).select("*", F.spark_partition_id().alias(BUCKET))
    path = scratch_dir(spark, "buckets")
    ranged.write.parquet(path)
    return spark.read.schema(ranged.schema).parquet(path)


def _edge_rows(df: DataFrame, key: str, order: str, cols: list[str], last: bool) -> DataFrame:
    """One row per bucket: its last (or first) row's key, order value and ``cols``."""
    pick = F.max if last else F.min
    fields = [F.col(key).alias("__k"), F.col(order).alias("__o")] + [F.col(c).alias(f"__c{i}") for i, c in enumerate(cols)]
    return df.groupBy(BUCKET).agg(pick(F.struct(*fields)).alias("__edge"))


def neighbour(df: DataFrame, key: str, order: str, cols: list[str], direction: str, prefix: str) -> DataFrame:
    """Add ``<prefix><col>`` holding ``col`` of the previous (``'prev'``) or next (``'next'``) row of the same key.

    ``df`` must come from :func:`bucketed`; ``(key, order)`` must be unique.
    Columns are NULL where the key has no such row.
    """
    backwards = direction == "prev"
    w = Window.partitionBy(key, BUCKET).orderBy(order)
    shift = F.lag if backwards else F.lead
    local = df.select("*", *[shift(F.col(c)).over(w).alias(f"{prefix}{c}") for c in cols],
                      shift(F.col(order)).over(w).isNull().alias("__edge_row"))
    edges = _edge_rows(df, key, order, cols, last=backwards)
    wb = Window.orderBy(BUCKET)
    carried = edges.select(BUCKET, (F.lag if backwards else F.lead)(F.col("__edge")).over(wb).alias("__from"))
    joined = local.join(F.broadcast(carried), BUCKET, "left")
    from_same_key = F.col("__edge_row") & (F.col("__from.__k") == F.col(key))
    return joined.select(
        *df.columns,
        *[F.when(from_same_key, F.col(f"__from.__c{i}")).otherwise(F.col(f"{prefix}{c}")).alias(f"{prefix}{c}")
          for i, c in enumerate(cols)])


def running_count(df: DataFrame, key: str, order: str, flag: str, name: str) -> DataFrame:
    """Add ``name``: the number of rows of the same key, up to and including this one, where ``flag`` is true.

    ``df`` must come from :func:`bucketed`.
    """
    w = Window.partitionBy(key, BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn("__local", F.sum(F.col(flag).cast("long")).over(w))
    tails = df.groupBy(BUCKET).agg(F.max(F.col(key)).alias("__tail"))
    tail_counts = df.join(F.broadcast(tails), BUCKET).where(F.col(key) == F.col("__tail")).groupBy(
        BUCKET, "__tail").agg(F.sum(F.col(flag).cast("long")).alias("__n"))
    heads = df.groupBy(BUCKET).agg(F.min(F.col(key)).alias("__head"))
    offsets = _head_offsets(heads, tail_counts, key)
    out = local.join(F.broadcast(offsets), [BUCKET, key], "left").withColumn(
        name, F.col("__local") + F.coalesce(F.col("__offset"), F.lit(0)))
    return out.drop("__local", "__offset")


def _head_offsets(heads: DataFrame, tail_counts: DataFrame, key: str) -> DataFrame:
    """For every bucket, the flagged rows its first key has in earlier buckets (one row per bucket).

    Every earlier bucket holding that key ends with it, so those are the tail
    counts of the key in earlier buckets.
    """
    both = heads.select(BUCKET, F.col("__head").alias("__k"), F.lit(None).cast("long").alias("__n"),
                        F.lit(True).alias("__is_head")).unionByName(
        tail_counts.select(BUCKET, F.col("__tail").alias("__k"), "__n", F.lit(False).alias("__is_head")))
    # A bucket's head entry sorts before its own tail entry, so it sums only earlier buckets.
    w = Window.partitionBy("__k").orderBy(BUCKET, F.col("__is_head").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    return both.withColumn("__offset", F.coalesce(F.sum("__n").over(w), F.lit(0))).where(
        F.col("__is_head")).select(BUCKET, F.col("__k").alias(key), "__offset")
