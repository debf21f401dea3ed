"""Duplicate detection and repair of a loaded fact.

The identity of a fact row is a tuple of columns (for postings: company,
title, location, channel, profile and both salaries); NULL salaries compare
equal, so every step groups or joins null-safely and never uses a plain
equi-join on the identity.

All group-level results are aggregations with map-side partial aggregation,
never windows partitioned by the identity: one identity may hold a third of
all rows, and a window would sort that whole group in one task.  Survivors and
originals are found as the minimum key of each group and then matched back on
the unique row key, which spreads evenly over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.common import count_rows, side_by_side
from starloom.operators.keys import with_membership, write_key_set
from starloom.operators.mutation import add_default_column, delete_by_keys, keep_by_keys, update_by_keys


_HIT = "__hit"


def _integers(df: DataFrame, column: str) -> bool:
    return dict(df.dtypes)[column] in ("int", "bigint")


def duplicate_groups(fact: DataFrame, identity: list[str], date: str | None = None,
                     count_name: str = "job_count") -> DataFrame:
    """Groups of more than one row equal in ``identity`` (and ``date`` when given)."""
    keys = list(identity) + ([date] if date else [])
    return (
        fact.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)
        .select(count_name, *keys)
    )


def repost_spans(fact: DataFrame, calendar: DataFrame, identity: list[str], date_key: str,
                 calendar_key: str, calendar_date: str) -> DataFrame:
    """First and last date of every repeated identity and the whole days between them.

    Rows are reduced to one per identity before the (broadcast, bounded)
    calendar is joined, twice, to turn the extreme keys into dates.
    """
    spans = (
        fact.groupBy(*identity)
        .agg(F.count(F.lit(1)).alias("job_count"), F.min(date_key).alias("__min"), F.max(date_key).alias("__max"))
        .where(F.col("job_count") > 1)
    )
    cal = calendar.select(calendar_key, calendar_date)
    lo = F.broadcast(cal.select(F.col(calendar_key).alias("__min"), F.col(calendar_date).alias("min_date")))
    hi = F.broadcast(cal.select(F.col(calendar_key).alias("__max"), F.col(calendar_date).alias("max_date")))
    return (
        spans.join(lo, "__min", "left").join(hi, "__max", "left")
        .select("job_count", "min_date", "max_date",
                F.datediff("max_date", "min_date").alias("date_range"), *identity)
    )


def repost_span_stats(spans: DataFrame, column: str = "date_range") -> DataFrame:
    """min, max, mean rounded half away from zero, and exact interpolated quartiles."""
    q = F.percentile(F.col(column).cast("double"), [0.25, 0.75])
    return spans.agg(
        F.min(column).cast("int").alias("min"),
        F.max(column).cast("int").alias("max"),
        F.round(F.avg(column), 0).cast("long").alias("avg"),
        q.alias("__q"),
    ).select("min", "max", "avg", F.col("__q")[0].alias("iqr_25"), F.col("__q")[1].alias("iqr_75"))


def duplicate_volume(fact: DataFrame, identity: list[str], date: str) -> DataFrame:
    """One row: same-day ``groups``, the ``rows`` inside them and the ``excess`` a repair deletes."""
    groups = duplicate_groups(fact, identity, date)
    return groups.agg(
        F.count(F.lit(1)).alias("groups"), F.coalesce(F.sum("job_count"), F.lit(0)).cast("long").alias("rows")
    ).select("groups", "rows", (F.col("rows") - F.col("groups")).alias("excess"))


def survivor_keys(fact: DataFrame, identity: list[str], date: str, key: str) -> DataFrame:
    """The lowest ``key`` of every (identity, date) group, singletons included."""
    return fact.groupBy(*identity, date).agg(F.min(key).alias(key)).select(key)


def surplus_keys(fact: DataFrame, identity: list[str], date: str, key: str) -> DataFrame:
    """Every row but the lowest-keyed one of each same-day group: the rows to delete."""
    return fact.select(key).join(survivor_keys(fact, identity, date, key), key, "left_anti")


def remove_same_day_duplicates(fact: DataFrame, identity: list[str], date: str, key: str) -> DataFrame:
    """The fact without its surplus rows; columns and keys unchanged."""
    return keep_by_keys(fact, survivor_keys(fact, identity, date, key), key)


def cascade_delete(fact: DataFrame, children: list[tuple[DataFrame, str]], surplus: DataFrame,
                   key: str) -> tuple[DataFrame, list[DataFrame]]:
    """Remove the ``surplus`` facts and every child row pointing at them.

    A removed fact's children are dropped, not moved to the surviving fact.
    Integer keys are written as bits once, so that neither the fact nor its
    children are shuffled.
    """
    if _integers(surplus, key):
        deleted = write_key_set(surplus, key)
        kept, *rest = [with_membership(df, deleted, column, _HIT).where(~F.col(_HIT)).drop(_HIT)
                       for df, column in [(fact, key), *children]]
        return kept, rest
    kept = delete_by_keys(fact, surplus, key)
    return kept, [delete_by_keys(child, surplus.withColumnRenamed(key, col), col) for child, col in children]


def original_keys(fact: DataFrame, identity: list[str], date: str, key: str) -> DataFrame:
    """The key of the earliest row, by ``(date, key)``, of every identity.

    With an integer date and key, the pair is packed into one exact decimal
    (``date * 10^19 + key``) so that a hash aggregation finds the minimum;
    other types fall back to the minimum of a struct, which sorts.
    """
    if _integers(fact, date) and _integers(fact, key):
        shift = F.lit(str(10 ** 19)).cast("decimal(38,0)")
        packed = (F.col(date).cast("decimal(38,0)") * shift + F.col(key)).cast("decimal(38,0)")
        return fact.groupBy(*identity).agg(F.min(packed).alias("__first")).select(
            (F.col("__first") % shift).cast("long").alias(key))
    first = F.min(F.struct(F.col(date), F.col(key)))
    return fact.groupBy(*identity).agg(first.alias("__first")).select(F.col(f"__first.{key}").alias(key))


def flag_reposts(fact: DataFrame, identity: list[str], date: str, key: str,
                 flag: str = "original_posting") -> DataFrame:
    """Add ``flag``: true for the earliest row of each identity, false for the others.

    As a table change: add the column defaulting to false, then set it to true
    on the original rows' keys.  Integer keys are written as bits first, so
    that the fact is not shuffled.
    """
    if _integers(fact, key):
        originals = write_key_set(original_keys(fact, identity, date, key), key)
        return with_membership(fact, originals, key, flag)
    flagged = add_default_column(fact, flag, False)
    return update_by_keys(flagged, original_keys(fact, identity, date, key), key, {flag: F.lit(True)})


def reconcile_delete(before: DataFrame, deleted: DataFrame, after: DataFrame, table_name: str) -> DataFrame:
    """One row confirming ``after = before - deleted``."""
    counts = side_by_side({"before": count_rows(before), "deleted": count_rows(deleted), "after": count_rows(after)})
    return counts.select(
        F.lit(table_name).alias("table_name"), "before", "deleted", "after",
        (F.col("after") == F.col("before") - F.col("deleted")).alias("ok"))
