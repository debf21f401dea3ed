"""Table changes expressed as new DataFrames: add a column, update or delete rows by key.

Parquet files are immutable, so an ``UPDATE`` or ``DELETE`` becomes a join
that produces the next version of the table, which is then written to a new
folder and published (see :mod:`starloom.sources.warehouse`).  The key set is
matched with one equi-join on the key column, never per row.  Where a large
share of a large table's integer keys is matched, a key set written as bits
(see :func:`starloom.operators.keys.write_key_set`) saves shuffling the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def add_default_column(df: DataFrame, name: str, value) -> DataFrame:
    """Add a non-NULL column ``name`` holding ``value`` on every existing row."""
    return df.withColumn(name, F.lit(value))


def update_by_keys(df: DataFrame, keys: DataFrame, on: str, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on the rows whose ``on`` is in ``keys``; other rows keep their values.

    ``assignments`` maps a column to its new value.  ``keys`` is reduced to
    its distinct values first, so the join never multiplies rows.
    """
    hits = keys.select(on).distinct().withColumn("__hit", F.lit(True))
    joined = df.join(hits, on, "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    cols = [F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments else F.col(c)
            for c in df.columns]
    return joined.select(*cols)


def delete_by_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` is not in ``keys``; columns keep their order."""
    return df.join(keys.select(on), on, "left_anti").select(*df.columns)


def keep_by_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows of ``df`` whose ``on`` is in ``keys``; columns keep their order."""
    return df.join(keys.select(on), on, "left_semi").select(*df.columns)
