"""Profiles of a feed for any period, from small summaries stored per arrival day.

A day's summary holds, for every column, its rows, its NULLs and a sketch of
its distinct values.  Sketches merge: a value that comes on many days counts
once in their month.  So a month, quarter or year is answered from a few
kilobytes per day and column, and the feed is read once, when its days are
summarised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.common import union_all
from starloom.plans.compaction import subfolders

DAY = "day"
SUMMARY = "column_name string, row_count long, nulls long, sketch binary, day date"
# Sketches of 2^14 registers have a relative standard error of about 0.8 %.
SKETCH_SIZE = 14


def summarised_days(spark: SparkSession, store: str) -> list[str]:
    """Arrival days that have a summary under ``store``, as ``yyyy-mm-dd``."""
    return [folder.rsplit("=", 1)[-1] for folder in subfolders(spark, store, DAY)]


def add_days(feed: DataFrame, store: str, arrival: str = "ingested_at") -> None:
    """Summarise the days of ``feed`` that have no summary yet; existing summaries stay untouched.

    Give it whole days: what arrives later for a summarised day is not added.
    Rows without an arrival time belong to no day.
    """
    done = summarised_days(feed.sparkSession, store)
    day = F.to_date(arrival)
    rows = feed.withColumn("__day", day).where(day.isNotNull())
    if done:
        rows = rows.where(~F.col("__day").cast("string").isin(done))
    # Sketches pass over empty strings, so every value has a character in front.
    per_column = [c for name in feed.columns for c in (
        F.count_if(F.col(name).isNull()).alias(f"nulls of {name}"),
        F.hll_sketch_agg(F.concat(F.lit("="), F.col(name).cast("string")), SKETCH_SIZE).alias(f"sketch of {name}"))]
    days = rows.groupBy("__day").agg(F.count(F.lit(1)).alias("row_count"), *per_column)
    entries = F.explode(F.array(*[F.struct(
        F.lit(name).alias("column_name"), F.col(f"nulls of {name}").alias("nulls"),
        F.col(f"sketch of {name}").alias("sketch")) for name in feed.columns]))
    days.select("row_count", F.col("__day").alias(DAY), entries.alias("e")).select(
        "e.column_name", "row_count", "e.nulls", "e.sketch", DAY).repartition(DAY).write.mode(
        "append").partitionBy(DAY).parquet(store)


def period_profiles(spark: SparkSession, store: str) -> DataFrame:
    """Rows, NULLs and approximate distinct values per column for every month, quarter and year with rows."""
    days = spark.read.schema(SUMMARY).parquet(store)
    year = F.date_format(DAY, "yyyy")
    months = days.groupBy(F.date_format(DAY, "yyyy/MM").alias("period"), year.alias("year"),
                          F.quarter(DAY).alias("quarter"), "column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("nulls").alias("nulls"), F.hll_union_agg("sketch").alias("sketch"))
    names = [F.col("period"), F.concat("year", F.lit("/Q"), "quarter"), F.col("year")]
    return union_all([months.groupBy(name.alias("period"), "column_name").agg(
        F.sum("row_count").alias("row_count"), F.sum("nulls").alias("nulls"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("distinct_estimate"))
        for name in names])
