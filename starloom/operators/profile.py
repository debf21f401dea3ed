"""Profiling of raw tables before modelling.

Each profile is one aggregation over the table (several distinct counts in one
pass plan as a single ``Expand`` with partial aggregation), so a report costs
one scan of the columns it names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.common import union_all
from starloom.operators.keys import assign_dense_keys


def preview(df: DataFrame, n: int = 100, order_by: list | None = None) -> DataFrame:
    """``n`` rows to look at; in no set order unless ``order_by`` is given."""
    out = df.orderBy(*order_by) if order_by else df
    return out.limit(n)


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """The domain of ``cols``; NULL is a value."""
    return df.select(*cols).distinct()


def value_counts(df: DataFrame, cols: list[str], count_name: str = "count") -> DataFrame:
    """Rows per value of ``cols``; NULL forms one group."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))


def distinct_count(df: DataFrame, col: str) -> DataFrame:
    """Exact number of distinct non-NULL values."""
    return df.agg(F.count_distinct(col).alias("count"))


def null_safe_tuple(cols: list[str]) -> Column:
    """A struct that is never NULL itself, so tuples holding NULLs are counted as values."""
    return F.struct(*[F.col(c) for c in cols])


def cardinality_report(df: DataFrame, cols: list[str], combined: str = "unique combinations") -> DataFrame:
    """Distinct non-NULL values per column, and distinct tuples of all of them (NULLs equal)."""
    aggs = [F.count_distinct(c).alias(f"v{i}") for i, c in enumerate(cols)]
    aggs.append(F.count_distinct(null_safe_tuple(cols)).alias(f"v{len(cols)}"))
    names = list(cols) + [combined]
    stack = ", ".join(f"'{n}', v{i}" for i, n in enumerate(names))
    return df.agg(*aggs).selectExpr(f"stack({len(names)}, {stack}) as (column, count)")


def enumerate_combinations(df: DataFrame, cols: list[str], name: str = "rn") -> DataFrame:
    """The distinct raw tuples of ``cols`` (NULL is its own value), numbered 1..n."""
    return assign_dense_keys(df.select(*cols).distinct(), name, cols).select(*cols, name)


def null_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: ``total_rows`` and ``null_<col>`` for each column."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols],
    )


def duplicate_records(df: DataFrame, ignore: list[str], count_name: str = "count") -> DataFrame:
    """Groups of two or more rows equal on every column except ``ignore`` (NULLs equal)."""
    cols = [c for c in df.columns if c not in ignore]
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def column_extent(df: DataFrame, col: str) -> DataFrame:
    """Latest and earliest non-NULL value."""
    return df.agg(F.max(col).alias("max_date"), F.min(col).alias("min_date"))


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """``table_name, column_name, metric, value``: rows, and NULLs and distinct values per column.

    Each column is grouped by itself: Parquet reads the same bytes as in one
    pass, and no row is copied per column.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("*").alias("column_name"), F.lit("rows").alias("metric"), "value")]
    for c in df.columns:
        per_value = df.groupBy(F.col(c).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        both = per_value.agg(F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
                             F.count("v").alias("distinct_values"))
        parts.append(both.selectExpr("stack(2, 'nulls', nulls, 'distinct', distinct_values) as (metric, value)").select(
            F.lit(c).alias("column_name"), "metric", "value"))
    return union_all(parts).select(
        F.lit(table_name).alias("table_name"), "column_name", "metric", F.col("value").cast("long"))


def approx_cardinality(df: DataFrame, cols: list[str], tuples: dict[str, list[str]], lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct non-NULL values per column, and distinct tuples (NULLs equal).

    One pass of HyperLogLog sketches (``hll_sketch_agg``): each sketch is a
    small binary buffer of ``2^lg_config_k`` registers that merges map-side,
    so the state per column is fixed whatever the volume.  With the default
    14 the relative standard error is about 0.8%.  Values are sketched as text
    (exact for every type used); a tuple is sketched as a JSON array, which
    keeps ``(a, NULL)`` and ``(NULL, a)`` apart.  Sketches ignore empty
    strings, so every value is sketched with a character in front.
    """
    def sketch(c: Column) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_config_k))

    aggs = [sketch(F.concat(F.lit("="), F.col(c).cast("string"))).alias(f"v{i}") for i, c in enumerate(cols)]
    names = list(cols)
    for name, members in tuples.items():
        aggs.append(sketch(F.to_json(F.array(*[F.col(c).cast("string") for c in members]))).alias(f"v{len(names)}"))
        names.append(name)
    stack = ", ".join(f"'{n}', v{i}" for i, n in enumerate(names))
    return df.agg(*aggs).selectExpr(f"stack({len(names)}, {stack}) as (column, estimate)").select(
        "column", F.col("estimate").cast("double"))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return union_all([table_profile(df, name) for name, df in tables.items()])
