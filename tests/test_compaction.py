"""Compaction: equal rows in few files, whole months only, and nothing to do the second time."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.plans import compaction, jobs
from starloom.plans.star import loaded_star, open_warehouse
from starloom.session import new_work_dir, remove_folder
from starloom.sources.warehouse import published_tables
from tests.conftest import normal_rows
from tests.test_lookups import files


def published(spark, source_dir):
    star = loaded_star(spark, source_dir)
    root = new_work_dir(spark, "test-compaction")
    return star, *compaction.publish_by_arrival(star, jobs.postings(spark, source_dir), root)


def test_small_files_become_one_per_month_and_a_second_run_changes_nothing(spark, tiny_dir):
    plain, star, increments = published(spark, tiny_dir)
    assert len(files(star.fact)) > 300
    old_reader = star.fact
    merged, report = compaction.compact_star(star)
    assert old_reader.count() == plain.fact.count()
    remove_folder(spark, increments)
    for table in ("job_postings_fact", "skills_job_dim"):
        assert merged[table].columns == plain[table].columns
        assert normal_rows(merged[table].collect()) == normal_rows(plain[table].collect())
        assert len(files(merged[table])) == 12
    for file in files(merged.fact):
        days = pq.ParquetFile(file).read(["date_key"])["date_key"].to_pylist()
        assert days == sorted(days) and len({day // 100 for day in days}) == 1
    assert report.agg(F.sum("row_count")).first()[0] == plain.fact.count() + plain.bridge.count()
    before = published_tables(spark, star.root)
    _, second = compaction.compact_star(merged)
    assert second.isEmpty() and published_tables(spark, star.root) == before


def test_large_months_get_no_more_files_than_their_size_asks_for(spark, tiny_dir):
    plain, star, _ = published(spark, tiny_dir)
    merged, report = compaction.compact_star(star, file_bytes=6000)
    assert normal_rows(merged.fact.collect()) == normal_rows(plain.fact.collect())
    assert report.agg(F.max("data_files")).first()[0] > 1
    for table in ("job_postings_fact", "skills_job_dim"):
        for folder in merged.paths[table]:
            count, size = compaction.files_and_bytes(spark, folder)
            assert 1 <= count <= -(-size // 6000)


def test_only_months_with_new_rows_are_rewritten(spark, tiny_dir):
    plain, star, _ = published(spark, tiny_dir)
    merged, _ = compaction.compact_star(star)
    late = new_work_dir(spark, "late-rows")
    # A made-up late copy of a posting of March, under a new key.
    merged.fact.where("date_key between 20230301 and 20230331").limit(1).withColumn(
        "job_key", F.lit(10 ** 9).cast("long")).withColumn("job_id", F.lit(10 ** 12)).write.parquet(late)
    paths = merged.paths | {"job_postings_fact": [*merged.paths["job_postings_fact"], late]}
    compaction.publish(spark, star.root, paths, keep_marks=True)
    again, report = compaction.compact_star(open_warehouse(spark, star.root))
    assert [(r.table_name, r.month, r.increments) for r in report.collect()] == [("job_postings_fact", 202303, 2)]
    assert len(set(again.paths["job_postings_fact"]) - set(merged.paths["job_postings_fact"])) == 1
    assert again.fact.count() == plain.fact.count() + 1


def test_a_run_that_would_lose_rows_publishes_nothing(spark, tiny_dir, monkeypatch):
    _, star, _ = published(spark, tiny_dir)
    before = published_tables(spark, star.root)
    write = compaction._write_months
    monkeypatch.setattr(compaction, "_write_months", lambda rows, *a: write(rows.where("job_key % 7 != 0"), *a))
    with pytest.raises(RuntimeError, match="nothing was published"):
        compaction.compact_star(star)
    assert published_tables(spark, star.root) == before
