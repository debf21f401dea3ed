"""The layout for lookups: equal rows, little read per lookup, rows in order."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq

from starloom.plans import jobs
from starloom.sources import layout
from tests.conftest import normal_rows


def files(df):
    return [Path(unquote(urlparse(f).path)) for f in df.inputFiles()]


def rows_read(df, column, value):
    """Rows of the files' row groups that may hold ``value``."""
    total = 0
    for file in files(df):
        meta = pq.ParquetFile(file).metadata
        at = meta.schema.names.index(column)
        groups = [meta.row_group(i) for i in range(meta.num_row_groups)]
        total += sum(g.num_rows for g in groups if g.column(at).statistics.min <= value <= g.column(at).statistics.max)
    return total


def test_layout_holds_the_repaired_star_and_lookups_read_little_of_it(spark, tiny_dir):
    plain, star = jobs.repaired_star(spark, tiny_dir), jobs.lookup_star(spark, tiny_dir, repaired=True)
    assert normal_rows(star.fact.select(plain.fact.columns).collect()) == normal_rows(plain.fact.collect())
    assert normal_rows(star.bridge.collect()) == normal_rows(plain.bridge.collect())

    for file in files(star.fact):
        companies = pq.ParquetFile(file).read(["company_key"])["company_key"].to_pylist()
        assert companies == sorted(companies)
        months = {int(d) // 100 for d in pq.ParquetFile(file).read(["date_key"])["date_key"].to_pylist()}
        assert months == {int(file.parent.name.removeprefix("posted_month="))}
    assert len(star.fact.where("posted_month = 202303").inputFiles()) == len(star.fact.inputFiles())
    scanned = star.fact.where("posted_month = 202303")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(posted_month" in scanned

    total = star.bridge.count()
    key = star.bridge.agg({"job_key": "max"}).first()[0] // 2
    assert rows_read(star.bridge, "job_key", key) < total / 8
    for file in files(star.bridge):
        skills = pq.ParquetFile(file).read(["skill_key"])["skill_key"].to_pylist()
        assert skills == sorted(skills)


def test_a_skill_lookup_reads_a_stretch_of_each_file(spark, tmp_path):
    links = spark.range(400_000).selectExpr("id AS job_key", "id * 7919 % 250 AS skill_key")
    layout.write_crossed(links, f"{tmp_path}/links", "job_key", "skill_key", 4)
    written = spark.read.parquet(f"{tmp_path}/links")
    found = written.where("skill_key = 17")
    assert len(found.collect()) == 1600 and len(written.inputFiles()) == 4
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
    assert 1600 <= scan.metrics().apply("numOutputRows").value() < 50_000


def test_drill_through_reads_the_layout(spark, tiny_dir):
    plan = jobs.company_drill_through(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "lookups" in "".join(jobs.company_drill_through(spark, tiny_dir).inputFiles())
    assert "PushedFilters: [IsNotNull(company_key), EqualTo(company_key,7)" in plan
