"""Stored daily profiles, and spells of unusual volume."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from starloom.operators.temporal import volume_episodes
from starloom.plans import daily_profiles, jobs
from tests.conftest import duck_rows, normal_rows

PERIODS = ["strftime(ingested_at, '%Y/%m')", "year(ingested_at) || '/Q' || quarter(ingested_at)",
           "strftime(ingested_at, '%Y')"]


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_every_period_is_within_the_stated_error(spark, request, which):
    source = request.getfixturevalue(which)
    got = {(r.period, r.column_name): r for r in jobs.period_profiles(spark, source).collect()}
    columns = jobs.postings(spark, source).columns
    exact = " UNION ALL ".join(
        f"SELECT {period} AS p, '{c}' AS c, count(*), count(*) - count({c}), count(DISTINCT {c}) FROM job_postings "
        f"WHERE ingested_at IS NOT NULL GROUP BY 1" for period in PERIODS for c in columns)
    _, expected = duck_rows(source, exact)
    assert len(got) == len(expected)
    for period, column, rows, nulls, distinct in expected:
        row = got[period, column]
        assert (row.row_count, row.nulls) == (rows, nulls)
        assert abs(row.distinct_estimate - distinct) <= max(1, 0.05 * distinct)


def test_days_are_added_in_any_order_and_read_once(spark, tiny_dir, tmp_path):
    feed = jobs.postings(spark, tiny_dir).select("job_id", "job_via", "ingested_at")
    summer = F.col("ingested_at").between("2023-06-01", "2023-08-31 23:59:59.999999")
    store, whole = f"{tmp_path}/parts", f"{tmp_path}/whole"
    daily_profiles.add_days(feed.where(summer), store)
    first = {str(p): p.stat().st_mtime_ns for p in Path(store).glob("*/*.parquet")}
    daily_profiles.add_days(feed, store)
    daily_profiles.add_days(feed, store)
    daily_profiles.add_days(feed, whole)
    assert {p: Path(p).stat().st_mtime_ns for p in first} == first
    assert len(list(Path(store).glob("*/*.parquet"))) == len(list(Path(whole).glob("*/*.parquet")))
    exact = lambda path: normal_rows(daily_profiles.period_profiles(spark, path).drop("distinct_estimate").collect())
    assert exact(store) == exact(whole)


def test_planted_spells_are_found_and_weekends_are_not(spark):
    start = dt.date(2023, 1, 1)
    usual = lambda day: 20 if day.weekday() >= 5 else 100
    planted = {dt.date(2023, 5, 2): 0, dt.date(2023, 5, 3): 10, dt.date(2023, 5, 4): 300, dt.date(2023, 7, 8): 80}
    days = [start + dt.timedelta(i) for i in range(365)]
    frame = lambda changed: spark.createDataFrame([(d, changed.get(d, usual(d))) for d in days], "date_posted date, postings long")
    assert volume_episodes(frame({})).isEmpty()
    assert sorted(tuple(r) for r in volume_episodes(frame(planted)).collect()) == [
        (dt.date(2023, 5, 2), dt.date(2023, 5, 3), "-", 10, 200.0),
        (dt.date(2023, 5, 4), dt.date(2023, 5, 4), "+", 300, 100.0),
        (dt.date(2023, 7, 8), dt.date(2023, 7, 8), "+", 80, 20.0)]
    assert volume_episodes(frame({start: 0}), exclude=(start,)).isEmpty()
