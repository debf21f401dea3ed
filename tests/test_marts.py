"""Tables derived from the star, against plain sequential versions and the laws that they keep."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starloom.operators.quantiles import exact_percentiles
from starloom.plans import jobs, marts
from tests.conftest import normal_rows
from tests.test_company_feed import ATTRS, brute_clusters, expected_history, none, read


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_postings_carry_the_company_version_of_their_time(spark, request, which):
    source = request.getfixturevalue(which)
    versions: dict[int, list] = {}
    for row in expected_history(source):
        versions.setdefault(row[0], []).append(row)
    posted = {int(r.job_id): r.job_posted_date.to_pydatetime() for r in read(source, "job_postings").dropna(
        subset=["job_posted_date"]).itertuples()}
    expected = []
    for f in jobs.fact_postings(spark, source).select("job_key", "job_id", "company_key").collect():
        at = posted[f.job_id]
        valid = [v for v in versions.get(f.company_key, []) if v[6] <= at and (v[7] is None or at < v[7])]
        version, name, current = (valid[0][1], valid[0][2], valid[0][8]) if valid else (None, "Unknown", False)
        expected.append((*f, version, name, current))
    assert normal_rows(marts.fact_company_versions(spark, source).collect()) == normal_rows(expected)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_company_masters_match_a_sequential_merge(spark, request, which):
    source = request.getfixturevalue(which)
    master = dict(brute_clusters(source))
    merged: dict[int, list] = {}
    for r in read(source, "companies").sort_values("company_id").itertuples():
        row = merged.setdefault(master.get(int(r.company_id), int(r.company_id)), [None] * 4 + [0])
        for i, attribute in enumerate(ATTRS):
            row[i] = none(getattr(r, attribute)) if row[i] is None else row[i]
        row[4] += 1
    postings, groups = Counter(), Counter()
    identity = [*jobs.MODEL.fact.identity[1:], "date_key"]
    for f in jobs.fact_postings(spark, source).collect():
        key = master.get(f.company_key, f.company_key)
        postings[key] += 1
        groups[(key, *[f[c] for c in identity])] += 1
    surplus = Counter()
    for group, n in groups.items():
        surplus[group[0]] += n - 1
    expected = [(k, *["Unknown" if v is None else v for v in row[:4]], row[4], postings[k], surplus[k])
                for k, row in merged.items()]
    assert normal_rows(marts.company_master_merge(spark, source).collect()) == normal_rows(expected)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_full_span_star_loses_no_posting(spark, request, which):
    source = request.getfixturevalue(which)
    got = marts.full_span_warehouse(spark, source).cache()
    raw = read(source, "job_postings").drop_duplicates("job_id")
    days = {int(r.job_id): 19000101 if none(r.job_posted_date) is None else int(r.job_posted_date.strftime("%Y%m%d"))
            for r in raw.itertuples()}
    ranked = sorted((day, job_id) for job_id, day in days.items())
    assert [(r.job_key, r.date_key, r.job_id) for r in got.orderBy("job_key").collect()] == [
        (i, *row) for i, row in enumerate(ranked, 1)]
    assert got.where("year_calendar_week is null").count() == 0
    assert {r.year_calendar_week for r in got.where("date_key = 19000101").collect()} <= {"Unknown"}
    columns = [c for c in jobs.fact_postings(spark, source).columns if c != "job_key"]
    of_2023 = got.where(F.col("date_key").between(20230101, 20231231)).select(*columns).collect()
    assert normal_rows(of_2023) == normal_rows(jobs.fact_postings(spark, source).select(*columns).collect())


def test_full_span_accepts_a_range(spark, tiny_dir):
    got = marts.full_span_warehouse(spark, tiny_dir, dt.date(2023, 3, 1), dt.date(2023, 3, 31))
    assert {r.date_key // 100 for r in got.select("date_key").distinct().collect()} <= {190001, 202303}


def test_percentiles_of_a_large_group_across_buckets(spark):
    """One group with most rows, cut into range buckets, has the percentiles that Spark computes at once."""
    rows = spark.range(5000).select(
        F.when(F.col("id") % 10 < 8, "large").otherwise(F.concat(F.lit("small"), F.col("id") % 3)).alias("g"),
        F.when(F.col("id") % 7 > 0, F.pow(F.col("id") % 997, F.lit(1.5))).alias("v"), F.lit(1).alias("w"))
    rows = rows.unionByName(spark.createDataFrame([("one", 4.0, 1), ("none", None, 1)], "g string, v double, w int"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = exact_percentiles(rows, "g", "v", "w", [0.0, 0.05, 0.5, 0.95, 1.0]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    expected = rows.where("v is not null").groupBy("g").agg(
        F.count("v"), F.percentile("v", [0.0, 0.05, 0.5, 0.95, 1.0])).collect()
    assert {r[0]: (r[1], [round(x, 6) for x in r[2]]) for r in got} == {
        r[0]: (r[1], [round(x, 6) for x in r[2]]) for r in expected}


def test_percentiles_by_hand(spark):
    """Four values 10, 20, 20, 50: the median lies between two 20s, the upper quartile at 20 + 0.25 * 30."""
    rows = spark.createDataFrame([("a", 10.0, 1), ("a", 20.0, 2), ("a", 50.0, 1)], "g string, v double, w int")
    assert exact_percentiles(rows, "g", "v", "w", [0.5, 0.75]).collect() == [("a", 4, [20.0, 27.5])]
