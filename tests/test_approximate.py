"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.plans import jobs


def test_cardinality_estimates_within_five_percent(spark, odd_dir):
    got = {r.column: r.estimate for r in jobs.approx_cardinality_report(spark, odd_dir).collect()}
    postings = jobs.postings(spark, odd_dir)
    exact = postings.agg(*[F.count_distinct(c).alias(c) for c in postings.columns]).first().asDict()
    exact["location_triple"] = postings.select("job_country", "job_location", "search_location").distinct().count()
    assert set(got) == set(exact)
    for column, value in exact.items():
        assert abs(got[column] - value) <= 0.05 * value, column


def test_salary_quantiles_are_salaries_of_the_right_rank(spark, tiny_dir):
    got = jobs.approx_salary_quantiles(spark, tiny_dir).collect()
    star = jobs.repaired_star(spark, tiny_dir)
    paid = star.fact.where(F.col("salary_year_avg").isNotNull()).join(
        star["location_dim"].select("location_key", "job_country"), "location_key").select(
        "job_country", F.col("salary_year_avg").cast("double").alias("s"))
    ranked = paid.withColumn("r", F.row_number().over(Window.partitionBy("job_country").orderBy("s")))
    values: dict[str, list[float]] = {}
    for r in ranked.orderBy("job_country", "r").collect():
        values.setdefault(r.job_country, []).append(r.s)
    assert {r.job_country for r in got} == set(values)
    for row in got:
        salaries = values[row.job_country]
        n = len(salaries)
        assert row.paid_postings == n
        for q, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            ranks = [i + 1 for i, s in enumerate(salaries) if s == v]
            assert ranks, (row.job_country, q, v)
            assert min(abs(rank - q * n) for rank in ranks) <= max(0.01 * n, 1), (row.job_country, q)


def test_late_arrival_profile(spark, odd_dir):
    got = {r.job_via: r for r in jobs.late_arrival_profile(spark, odd_dir).collect()}
    raw = jobs.postings(spark, odd_dir).where(F.col("job_posted_date").isNotNull()).dropDuplicates(["job_id"])
    raw = raw.select(F.coalesce("job_via", F.lit("Unknown")).alias("job_via"), "job_posted_date", "ingested_at")
    expected: dict[str, list[float]] = {}
    late: dict[str, int] = {}
    for r in raw.collect():
        h = (r.ingested_at - r.job_posted_date).total_seconds() / 3600
        expected.setdefault(r.job_via, []).append(h)
        late[r.job_via] = late.get(r.job_via, 0) + int(h > 7 * 24)
    assert set(got) == set(expected)
    for via, delays in expected.items():
        delays.sort()
        row = got[via]
        n = len(delays)
        assert row.postings == n and row.late_postings == late[via]
        for q, v in ((0.5, row.median_delay_hours), (0.95, row.p95_delay_hours)):
            ranks = [i + 1 for i, d in enumerate(delays) if abs(d - v) < 1e-6]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= max(0.01 * n, 1), (via, q)
