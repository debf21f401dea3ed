"""Values looked up by key without shuffling the table equal those of an ordinary join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.operators import keys
from starloom.plans import compaction
from starloom.plans.star import loaded_star
from starloom.session import new_work_dir
from starloom.sources.tables import read_source
from tests.test_key_sets import plan


@pytest.fixture
def no_small_joins(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_blocks_with_one_and_with_several_values(spark):
    values = {k: 202301 + k // 1500 for k in range(1, 6000) if k % 10}
    written = keys.write_block_values(spark.createDataFrame(list(values.items()), "k long, m int"), "k", "m")
    assert 0 < written[1].count() < len(values)
    asked = [*values, 1, 2, 10**7]
    rows = keys.with_block_value(spark.createDataFrame([(k,) for k in asked], "fk long"), written, "fk", "m").collect()
    assert sorted((r.fk, r.m) for r in rows if r.fk in values) == sorted((k, values[k]) for k in asked if k in values)
    assert 10**7 not in {r.fk for r in rows}


def test_packed_values_in_several_parts(spark, monkeypatch, no_small_joins):
    monkeypatch.setattr(keys, "PACKED_KEYS", 64)
    values = {k: None if k % 11 == 0 else (k * 7919) % 40000 - 20000 for k in range(1, 500) if k % 5}
    parts = keys.packed_parts(keys.write_packed_values(
        spark.createDataFrame(list(values.items()), "k long, v int"), "k", "v"))
    assert len(parts) == 8
    links = spark.createDataFrame([(k,) for k in values for _ in range(2)], "fk long")
    found = [keys.with_packed_value(links, "fk", part, "v") for part in parts]
    assert all("Exchange hashpartitioning" not in plan(df) for df in found)
    assert sorted((r.fk, r.v or 0) for df in found for r in df.collect()) == sorted((k, v or 0) for k, v in [*values.items()] * 2)


def test_links_are_stored_with_the_arrival_day_of_their_posting(spark, tiny_dir):
    star, _ = compaction.publish_by_arrival(loaded_star(spark, tiny_dir), read_source(spark, tiny_dir, "job_postings"),
                                            new_work_dir(spark, "test-arrival"))
    days = star.fact.select("job_key", F.regexp_extract(F.input_file_name(), "arrival_day=([^/]*)", 1).alias("day"))
    links = star.bridge.select("job_key", F.regexp_extract(F.input_file_name(), "arrival_day=([^/]*)", 1).alias("link_day"))
    assert links.join(days, "job_key").where("day <> link_day").isEmpty()
