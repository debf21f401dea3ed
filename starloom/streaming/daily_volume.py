"""Counting postings per posting day from the arriving feed, late rows counted apart.

A row's delay is its arrival time minus its posting time.  Rows up to the
allowed lateness count as ``postings`` of their day; later rows are not
dropped but counted as ``late_postings``.

Files may arrive in any order and replays after any time, so no watermark
decides what counts.  The counted ids are a stored table instead: a micro-batch
is compared with the stored ids of its own posting days, what is new is
appended, and ids and batch number are published together.  A restart
therefore neither loses nor repeats a posting, and the counts are a plain
aggregation of the stored ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.sources.warehouse import is_published, publish, published_tables, read_table
from starloom.streaming.feeds import BATCH_MARK, last_published_batch

COUNTED = "counted_postings"


def new_postings(batch: DataFrame, counted: DataFrame | None, lateness_days: int = 7) -> DataFrame:
    """``job_id, posted_date, late`` of the dated postings of ``batch`` that are not in ``counted``."""
    late = F.col("ingested_at") > F.col("job_posted_date") + F.expr(f"INTERVAL {int(lateness_days)} DAYS")
    rows = batch.where("job_posted_date is not null").select(
        "job_id", F.to_date("job_posted_date").alias("posted_date"), late.alias("late")).dropDuplicates(["job_id"])
    if counted is None:
        return rows
    first, last = rows.agg(F.min("posted_date"), F.max("posted_date")).first()
    same_days = counted.where(F.col("posted_date").between(first, last)).select("posted_date", "job_id")
    return rows.join(same_days, ["posted_date", "job_id"], "left_anti").select("job_id", "posted_date", "late")


def start_daily_volume_stream(spark: SparkSession, feed: DataFrame, root: str, checkpoint: str,
                              available_now: bool = True, lateness_days: int = 7) -> StreamingQuery:
    """Start counting ``feed``; the counted postings are published under ``root``."""

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= last_published_batch(spark, root):
            return
        folders = published_tables(spark, root)[COUNTED] if is_published(spark, root) else []
        path = f"{root.rstrip('/')}/{COUNTED}/{batch_id}-{uuid.uuid4().hex}"
        rows = new_postings(batch, read_table(spark, folders) if folders else None, lateness_days)
        # Sorted by day, so that a later batch skips the parts of other days.
        rows.sortWithinPartitions("posted_date").write.parquet(path)
        publish(spark, root, {COUNTED: [*folders, path], BATCH_MARK: f"{path}/{batch_id}"})

    writer = feed.writeStream.foreachBatch(count_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_counts(spark: SparkSession, root: str) -> DataFrame:
    """``posted_date, postings, late_postings`` of everything counted so far."""
    counted = read_table(spark, published_tables(spark, root)[COUNTED])
    return counted.groupBy("posted_date").agg(
        F.count_if(~F.col("late")).alias("postings"), F.count_if("late").alias("late_postings"))
