"""File layout that makes lookups cheap: folders per partition value, files sorted by a key.

Parquet has no indexes.  Splitting a table into one folder per month lets a
filter on the month skip whole folders (partition pruning), and sorting rows
by a key inside every file keeps row-group min/max statistics tight, so a
filter on that key skips most row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_clustered(df: DataFrame, path: str, partition_col: str, partition_value: Column, sort_by: list[str],
                    tie_breaker: str | None = None, max_records_per_file: int = 5_000_000) -> None:
    """Write ``df`` to ``path`` in one folder per ``partition_value``, each file sorted by ``sort_by``.

    Rows are range-partitioned on (partition value, sort keys, tie breaker)
    rather than hash-partitioned on the partition value: a month or a key
    holding a third of all rows is then spread over many tasks and files
    instead of landing in one.
    """
    tail = [tie_breaker] if tie_breaker else []
    order = [partition_col, *sort_by, *tail]
    (
        df.withColumn(partition_col, partition_value)
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(partition_col)
        .parquet(path)
    )


def month_of_date_key(date_key: str) -> Column:
    """``yyyymm`` of a ``yyyymmdd`` key."""
    return F.floor(F.col(date_key) / 100).cast("int")


def write_crossed(df: DataFrame, path: str, range_key: str, sort_key: str, files: int) -> None:
    """Write ``df`` to ``files`` files so that lookups by either of two keys read little.

    Each file holds one range of ``range_key``, ordered by ``sort_key``: a
    lookup by the first reads one file, a lookup by the second one stretch of
    each.  Small row groups keep these stretches short.
    """
    (
        df.repartitionByRange(files, range_key)
        .sortWithinPartitions(sort_key, range_key)
        .write.option("parquet.block.size", 16 << 20)
        .option("parquet.page.row.count.limit", 5000)
        .parquet(path)
    )
