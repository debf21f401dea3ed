"""Small helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Concatenate frames by column name."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def side_by_side(values: dict[str, DataFrame]) -> DataFrame:
    """One row from one-row, one-column frames: column ``name`` holds that frame's value.

    The values are stacked and folded back with one aggregation, with no
    cartesian product.
    """
    stacked = union_all(
        [df.select(F.lit(name).alias("__name"), F.col(df.columns[0]).cast("long").alias("__value"))
         for name, df in values.items()]
    )
    return stacked.agg(*[F.max(F.when(F.col("__name") == name, F.col("__value"))).alias(name) for name in values])


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))
