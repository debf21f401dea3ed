"""Exact percentiles per group that one large group cannot stall.

Spark's ``percentile`` gathers a group's distinct values in one task.  Here
equal values are counted first, the counts are put in order in range buckets
(see :mod:`starloom.operators.sequences`), and the value at a wanted rank is
the smallest one whose running count passes that rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.sequences import BUCKET, bucketed


def exact_percentiles(counted: DataFrame, by: str, value: str, weight: str, fractions: list[float]) -> DataFrame:
    """``by, __n, __q``: the number of values per group and their interpolated percentiles, as an array.

    Every row of ``counted`` stands for ``weight`` equal values; NULL values
    are left out.  Groups are never NULL.  Percentiles are interpolated in
    double, as Spark's ``percentile`` does.
    """
    v = F.col(value).cast("double")
    counts = counted.where(v.isNotNull()).groupBy(by, v.alias("__v")).agg(F.sum(weight).alias("__w"))
    rows = bucketed(counts, by, "__v")
    parts = rows.groupBy(by, BUCKET).agg(F.sum("__w").alias("__part"))
    group = Window.partitionBy(by)
    earlier = group.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(by, BUCKET, F.coalesce(F.sum("__part").over(earlier), F.lit(0)).alias("__before"),
                           F.sum("__part").over(group).alias("__n"))
    inside = Window.partitionBy(by, BUCKET).orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = rows.select(by, BUCKET, "__v", F.sum("__w").over(inside).alias("__local")).join(
        offsets, [by, BUCKET]).withColumn("__upto", F.col("__before") + F.col("__local"))

    def at(rank):
        return F.min(F.when(F.col("__upto") > rank, F.col("__v")))

    places = [(F.col("__n") - 1) * F.lit(float(f)) for f in fractions]
    found = ranked.groupBy(by, "__n").agg(
        *[at(F.floor(p)).alias(f"__lo{i}") for i, p in enumerate(places)],
        *[at(F.ceil(p)).alias(f"__hi{i}") for i, p in enumerate(places)])
    between = [
        F.when(F.col(f"__lo{i}") == F.col(f"__hi{i}"), F.col(f"__lo{i}")).otherwise(
            (F.ceil(p) - p) * F.col(f"__lo{i}") + (p - F.floor(p)) * F.col(f"__hi{i}"))
        for i, p in enumerate(places)]
    return found.select(by, F.col("__n").cast("long").alias("__n"), F.array(*between).alias("__q"))
