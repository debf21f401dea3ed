"""Loading the posting fact continuously from the arriving feed.

Every micro-batch is appended to the published star as an increment (see
:mod:`starloom.plans.incremental`): new dimension members first, then the new
facts after the existing keys, published in one manifest together with the
batch id.  Skill links have no arrival time, so a batch does not read them;
:func:`starloom.plans.incremental.load_links` adds the links of all new facts
in one pass, as often as wanted.  Exactly once across replays and restarts:

* a posting whose id the fact already holds is skipped, so a replayed row or a
  batch reprocessed after a crash never adds a second row;
* a batch whose id is already published is skipped outright;
* the stream's checkpoint (in the shared folder) makes a restart resume from
  the first batch not yet committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.incremental import append_increment, ensure_star
from starloom.plans.star import open_warehouse
from starloom.streaming.feeds import BATCH_MARK, last_published_batch


def start_fact_stream(spark: SparkSession, feed: DataFrame, sources: dict[str, DataFrame], root: str,
                      checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start loading ``feed`` (a streaming DataFrame of raw postings) into the star under ``root``.

    ``sources`` supplies the master lists and the skill links (batch tables).
    With ``available_now`` the query processes what has arrived and stops.
    """
    ensure_star(spark, sources, root)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= last_published_batch(spark, root):
            return
        # Dimensions and fact all read the batch: keep it, so that its files are read once.
        batch.persist()
        try:
            append_increment(open_warehouse(spark, root), sources, batch, marks={BATCH_MARK: str(batch_id)},
                             with_links=False)
        finally:
            batch.unpersist()

    writer = feed.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
