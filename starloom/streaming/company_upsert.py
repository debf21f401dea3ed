"""Keeping the company list current as company changes arrive.

Each micro-batch is merged into the stored company state (latest change wins,
removals kept as tombstones) and the next version is published together with
the batch id.  A batch replayed after a restart is either skipped (already
published) or merged again with the same result, because the merge keeps the
newest change per company whatever order batches come in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.operators import changes
from starloom.plans import company_feed
from starloom.streaming.feeds import BATCH_MARK, last_published_batch


def start_company_stream(spark: SparkSession, feed: DataFrame, companies: DataFrame, root: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start merging ``feed`` (streaming company changes) into the company list under ``root``."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= last_published_batch(spark, root):
            return
        company_feed.upsert_companies(spark, companies, batch, root, marks={BATCH_MARK: str(batch_id)})

    writer = feed.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_companies(spark: SparkSession, root: str) -> DataFrame:
    """The companies present in the published state."""
    state = company_feed.current_state(spark, root)
    return changes.present(state)
