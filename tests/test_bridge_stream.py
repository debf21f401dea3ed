"""Links and postings from two feeds: whatever the cuts, the same links, each with its posting and once."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from starloom.plans import jobs
from starloom.plans.star import open_warehouse
from starloom.session import new_work_dir
from starloom.sources.tables import SOURCE_SCHEMAS, read_sources
from starloom.sources.warehouse import published_tables, read_table
from starloom.streaming import bridge_load, feeds

# Per run of the stream, the quarters of each feed that have arrived since the run before.
CUTS = {
    "links first": [((), (0, 1)), ((0, 1, 2, 3), ()), ((1,), (2, 3, 0))],
    "postings first": [((3, 0), (3,)), ((1, 2), (2, 0, 1))],
}


def quarters(source_dir, table):
    data = pq.read_table(f"{source_dir}/{table}.parquet")
    data = data.take(pc.sort_indices(data, [("ingested_at", "ascending")]))
    size = -(-data.num_rows // 4)
    return [data.slice(i * size, size) for i in range(4)]


@pytest.mark.parametrize("cut", CUTS)
def test_any_cut_of_the_feeds_gives_the_same_links(spark, tiny_dir, tmp_path, cut):
    root, checkpoint = new_work_dir(spark, "test-bridge"), new_work_dir(spark, "test-bridge-ck")
    tables = ("job_postings", "skill_link_feed")
    pieces = {table: quarters(tiny_dir, table) for table in tables}
    for table in tables:
        (tmp_path / f"{table}.parquet").mkdir()
    sources = read_sources(spark, tiny_dir, ["job_postings", "companies", "skills"])
    for number, run in enumerate(CUTS[cut]):
        for table, parts in zip(tables, run):
            if parts:
                pq.write_table(pa.concat_tables([pieces[table][i] for i in parts]), tmp_path / f"{table}.parquet" / f"{number}.parquet")
        streams = [feeds.read_feed(spark, feeds.feed_location(str(tmp_path), t), SOURCE_SCHEMAS[t]) for t in tables]
        query = bridge_load.start_linked_stream(spark, *streams, sources, root, checkpoint)
        query.awaitTermination()
        assert query.exception() is None
        star = open_warehouse(spark, root)
        assert star.bridge.join(star.fact, "job_key", "left_anti").isEmpty()

    loaded = {r.job_id for r in jobs.fact_postings(spark, tiny_dir).select("job_id").collect()}
    feed = pq.read_table(f"{tiny_dir}/skill_link_feed.parquet").to_pylist()
    expected = {(r["job_id"], r["skill_id"]) for r in feed if r["job_id"] in loaded}
    rows = bridge_load.current_links(star).collect()
    assert len(rows) == len(expected) and {(r.job_id, r.skill_key) for r in rows} == expected
    assert len({r.skills_job_key for r in rows}) == len(rows)
    assert len({r.job_id for r in rows}) == len({r.job_key for r in rows}) == len({(r.job_id, r.job_key) for r in rows})
    assert star.fact.count() == len(loaded)
    # Nothing waits once everything has arrived.
    assert read_table(spark, published_tables(spark, root)[bridge_load.WAITING]).isEmpty()
