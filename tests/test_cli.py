"""The command line runs a job and writes its result."""

from __future__ import annotations

from starloom.__main__ import job_names, main


def test_lists_jobs_and_writes_a_result(spark, tiny_dir, tmp_path):
    names = job_names()
    assert "build_warehouse" in names and "salary_completeness_by_country" in names and "repaired_star" not in names
    out = str(tmp_path / "title_counts")
    assert main(["title_short_counts", tiny_dir, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["job_title_short", "count"]
    assert written.agg({"count": "sum"}).first()[0] == spark.read.parquet(f"{tiny_dir}/job_postings.parquet").count()
