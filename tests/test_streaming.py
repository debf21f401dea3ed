"""Streaming and incremental loads: batch by batch, with restarts and replays, equal to the batch jobs."""

from __future__ import annotations

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from starloom.plans import jobs
from starloom.session import new_work_dir
from starloom.sources.tables import SOURCE_SCHEMAS
from starloom.streaming import company_upsert, daily_volume, feeds
from tests.conftest import normal_rows


def split_feed(source_dir: str, table: str, order: str, parts: int, target: Path) -> list:
    """The table cut into ``parts`` arrival-ordered pieces (not yet written)."""
    data = pq.read_table(Path(source_dir) / f"{table}.parquet")
    data = data.take(pc.sort_indices(data, [(order, "ascending")]))
    size = -(-data.num_rows // parts)
    target.mkdir(parents=True, exist_ok=True)
    return [data.slice(i * size, size) for i in range(parts)]


def deliver(pieces, folder: Path, names):
    for i in names:
        pq.write_table(pieces[i], folder / f"part-{i:03d}.parquet")


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_many_small_files_are_one_batch(spark, tiny_dir, tmp_path):
    landing = tmp_path / "feed" / "job_postings.parquet"
    pieces = split_feed(tiny_dir, "job_postings", "ingested_at", 6, landing)
    deliver(pieces, landing, range(6))
    location = feeds.feed_location(str(tmp_path / "feed"), "job_postings")
    published = {}
    for size in (feeds.BATCH_BYTES, 1):
        root = new_work_dir(spark, "test-stream-sizes")
        feed = feeds.read_feed(spark, location, SOURCE_SCHEMAS["job_postings"], bytes_per_batch=size)
        run(daily_volume.start_daily_volume_stream(spark, feed, root, new_work_dir(spark, "test-stream-sizes-ck")))
        published[feeds.last_published_batch(spark, root)] = normal_rows(daily_volume.current_counts(spark, root).collect())
    assert set(published) == {0, 5} and published[0] == published[5]
