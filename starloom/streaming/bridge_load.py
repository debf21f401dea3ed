"""Loading postings and their skill links continuously from two feeds that arrive out of step.

Both feeds are one stream, so a micro-batch brings new rows of either kind, and
its facts, bridge rows and waiting links are published together.  A link whose
posting has not come yet waits in a stored table and is tried again with every
batch; links of postings outside the calendar are dropped, whichever of the
two comes first.  A bridge row is therefore never published without its fact.

Replays add nothing: a batch that is already published is skipped, a posting is
loaded once, and a link is compared with the bridge rows of its posting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.operators.facts import window_condition
from starloom.operators.keys import assign_dense_keys
from starloom.plans.audit import REMOVED
from starloom.plans.incremental import Increment, LinkRows, append_increment, ensure_star
from starloom.plans.star import Star, open_warehouse
from starloom.session import scratch_dir
from starloom.sources.tables import SOURCE_SCHEMAS
from starloom.sources.warehouse import load_table, published_tables, read_table
from starloom.streaming.feeds import BATCH_MARK, last_published_batch

# Links that came before their posting.
WAITING = "_waiting_links"
# Ids of postings outside the calendar, which are never loaded.
OUTSIDE = "_postings_outside"


def arrived_links(postings: DataFrame, links: DataFrame) -> LinkRows:
    """Bridge rows of a batch of ``links`` and of those that waited for one of the ``postings``."""

    def rows(star: Star, fact: DataFrame, increment: Increment) -> DataFrame:
        spark, f, b = fact.sparkSession, star.model.fact, star.model.bridge
        marks = published_tables(spark, star.root)
        pairs = links.select(F.col(b.source_fact_id).alias(f.business_key), F.col(b.source_member_id).alias(b.member_key))
        if WAITING in marks:
            pairs = pairs.unionByName(read_table(spark, marks[WAITING]))
        known = star.fact.select(f.business_key, f.key).unionByName(fact.select(f.business_key, f.key))
        matched = load_table(pairs.distinct().join(known, f.business_key, "left"), scratch_dir(spark, "matched-links"))

        inside = F.coalesce(window_condition(f.timestamp, f.window_start, f.window_end), F.lit(False))
        outside = f"{increment.folder}/postings_outside"
        postings.where(~inside).select(f.business_key).distinct().write.parquet(outside)
        increment.marks[OUTSIDE] = [*marks.get(OUTSIDE, []), outside]
        never = read_table(spark, [*increment.marks[OUTSIDE]]).select(f.business_key)
        if REMOVED in marks:
            never = never.unionByName(read_table(spark, marks[REMOVED]).select(f.business_key))
        waiting = f"{increment.folder}/waiting_links"
        matched.where(F.col(f.key).isNull()).join(never, f.business_key, "left_anti").select(
            f.business_key, b.member_key).write.parquet(waiting)
        increment.marks[WAITING] = [waiting]

        new = matched.where(F.col(f.key).isNotNull()).select(F.col(f.key).alias(b.fact_key), b.member_key)
        # Only postings loaded earlier can have links already; the bridge is stored in the order of their keys.
        first, last = new.where(F.col(b.fact_key) <= star.max_key(f.table)).agg(F.min(b.fact_key), F.max(b.fact_key)).first()
        if first is not None:
            linked = star.bridge.where(F.col(b.fact_key).between(first, last)).select(b.fact_key, b.member_key)
            new = new.join(linked, [b.fact_key, b.member_key], "left_anti")
        return assign_dense_keys(new, b.key, [b.fact_key, b.member_key], start=star.max_key(b.table) + 1)

    return rows


def start_linked_stream(spark: SparkSession, postings: DataFrame, links: DataFrame, sources: dict[str, DataFrame],
                        root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start loading the streams ``postings`` and ``links`` into the star under ``root``.

    ``sources`` supplies the master lists and the schema of postings.
    """
    no_links = spark.createDataFrame([], SOURCE_SCHEMAS["job_skills"])
    sources = sources | {"job_skills": no_links}
    ensure_star(spark, sources, root)
    posting, link = F.struct(*postings.columns), F.struct(*links.columns)
    feed = postings.select(posting.alias("posting"), F.lit(None).cast(links.schema).alias("link")).unionByName(
        links.select(F.lit(None).cast(postings.schema).alias("posting"), link.alias("link")))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= last_published_batch(spark, root):
            return
        # Dimensions, fact and bridge all read the batch: keep it, so that its files are read once.
        batch.persist()
        try:
            new_postings = batch.where("posting is not null").select("posting.*")
            new_links = batch.where("link is not null").select("link.*")
            append_increment(open_warehouse(spark, root), sources, new_postings, marks={BATCH_MARK: str(batch_id)},
                             link_rows=arrived_links(new_postings, new_links))
        finally:
            batch.unpersist()

    writer = feed.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_links(star: Star) -> DataFrame:
    """The bridge with the source id of every posting."""
    f, b = star.model.fact, star.model.bridge
    return star.bridge.join(star.fact.select(f.key, f.business_key), star.bridge[b.fact_key] == star.fact[f.key]).select(
        b.key, f.business_key, star.bridge[b.fact_key], b.member_key)
