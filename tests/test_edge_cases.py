"""A ten-posting star worked out by hand, and load-window modes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starloom.model import job_postings_model
from starloom.operators import dedup, temporal
from starloom.plans import audit
from starloom.plans.star import build_tables, build_warehouse
from starloom.session import new_work_dir
from starloom.sources.tables import COMPANIES, JOB_POSTINGS, JOB_SKILLS, SKILLS

MODEL = job_postings_model()
T = dt.datetime


def postings_rows():
    # Made-up postings for this test: all attributes equal except the ones shown.
    spec = [
        (1, 1, "via A", T(2023, 3, 1, 8)),
        (2, 1, "via A", T(2023, 3, 1, 8)),
        (3, 1, "via A", T(2023, 3, 1, 17)),
        (4, 1, "via A", T(2023, 3, 22, 9)),
        (5, 2, None, T(2023, 1, 1, 0)),
        (6, 2, "Unknown", T(2023, 1, 1, 0)),
        (7, 3, "via B", T(2022, 12, 31, 23)),
        (8, 4, "via A", T(2023, 12, 31, 0)),
        (9, 5, "via A", T(2023, 12, 31, 10)),
        (10, 6, "via A", None),
    ]
    return [(job_id, company, "Data Analyst", "Analyst", "Town, XX", via, "Full-time", False, "Country", ts, False,
             False, "Country", None, None, None, T(2024, 1, 5)) for job_id, company, via, ts in spec]


@pytest.fixture(scope="module")
def sources(spark):
    return {
        "job_postings": spark.createDataFrame(postings_rows(), JOB_POSTINGS),
        "companies": spark.createDataFrame([(i, f"Company {i}", None, None, None) for i in range(1, 7)], COMPANIES),
        "skills": spark.createDataFrame([(0, "sql", "programming"), (1, "python", None)], SKILLS),
        "job_skills": spark.createDataFrame([(1, 0), (2, 0), (2, 1), (3, 1), (4, 0), (7, 0), (10, 1)], JOB_SKILLS),
    }


def test_hand_worked_star(spark, sources):
    star = build_warehouse(spark, sources, new_work_dir(spark, "ten-rows"))
    assert star["job_via_dim"].count() == 3
    assert sorted(r.job_id for r in star.fact.collect()) == [1, 2, 3, 4, 5, 6, 8, 9]
    identity = list(MODEL.fact.identity)
    groups = dedup.duplicate_groups(star.fact, identity, "date_key").collect()
    assert sorted(r.job_count for r in groups) == [2, 3]
    volume = dedup.duplicate_volume(star.fact, identity, "date_key").first()
    assert (volume.groups, volume.rows, volume.excess) == (2, 5, 3)
    cal = MODEL.calendar
    spans = dedup.repost_spans(star.fact, star.calendar, identity, "date_key", cal.key, cal.date_column)
    stats = dedup.repost_span_stats(spans).first()
    assert (stats["min"], stats["max"], stats["avg"], stats["iqr_25"], stats["iqr_75"]) == (0, 21, 11, 5.25, 15.75)
    repaired, counts, _ = audit.audit_and_repair(star)
    c = counts.first()
    assert (c.facts_before, c.facts_removed, c.facts_after, c.reposts_flagged) == (8, 3, 5, 1)
    by_id = {r.job_id: r.original_posting for r in repaired.fact.collect()}
    assert by_id == {1: True, 4: False, 5: True, 8: True, 9: True}
    # Bridge rows of removed postings 2, 3 and 6 go with them; 7 and 10 were never loaded.
    assert c.bridge_before == 5 and c.bridge_removed == 3
    week = star.calendar.where(F.col("date_posted") == F.lit(dt.date(2023, 1, 1))).first()
    assert week.date_posted_year_calendar_week == "2022/52"


def test_window_modes(spark, sources):
    folder = new_work_dir(spark, "ten-rows-modes")
    midnight = build_tables(spark, sources, MODEL, folder + "/a", end_mode="midnight")
    ids = sorted(r.job_id for r in spark.read.parquet(midnight[MODEL.fact.table]).collect())
    assert ids == [1, 2, 3, 4, 5, 6, 8]
    kept = build_tables(spark, sources, MODEL, folder + "/b", null_dates="sentinel")
    fact = spark.read.parquet(kept[MODEL.fact.table])
    assert fact.where(F.col("job_id") == 10).first().date_key == 19000101
    assert fact.orderBy("job_key").first().job_id == 10
    assert temporal.unknown_date_count(fact, "date_key").first()[0] == 1


def test_calendar_attributes(spark):
    from starloom.operators.dimensions import calendar_dimension

    cal = {r.date_posted: r for r in calendar_dimension(spark, MODEL.calendar).collect()}
    assert len(cal) == 366
    d = cal[dt.date(2023, 1, 1)]
    assert (d.date_posted_key, d.date_posted_month_name, d.date_posted_weekday_name) == (20230101, "January", "Sunday")
    assert (d.date_posted_calendar_week, d.date_posted_formatted_date, d.date_posted_quartal) == (52, "01.01.2023", "Q1")
    assert (d.date_posted_year_quartal, d.date_posted_year_month, d.date_posted_weekend) == ("2023/Q1", "2023/01",
                                                                                            "Weekend")
    assert (d.date_posted_american_holiday, d.date_posted_period) == ("Holiday", "Winter break")
    assert (d.date_posted_cw_start, d.date_posted_cw_end) == (dt.date(2022, 12, 26), dt.date(2023, 1, 1))
    assert (d.date_posted_month_start, d.date_posted_month_end) == (dt.date(2023, 1, 1), dt.date(2023, 1, 31))
    assert cal[dt.date(2023, 7, 1)].date_posted_period == "Summer break"
    assert cal[dt.date(2023, 12, 25)].date_posted_period == "Christmas season"
    assert cal[dt.date(2023, 1, 7)].date_posted_period == "Normal"
    s = cal[dt.date(1900, 1, 1)]
    assert (s.date_posted_key, s.date_posted_month_name, s.date_posted_cw_start) == (19000101, "Unknown",
                                                                                     dt.date(1899, 12, 25))


def test_leap_year_and_iso_week_53(spark):
    from starloom.operators.dimensions import calendar_dimension

    model = job_postings_model(2020)
    cal = {r.date_posted: r for r in calendar_dimension(spark, model.calendar).collect()}
    assert len(cal) == 367
    assert cal[dt.date(2020, 2, 29)].date_posted_day_of_year == 60
    last = cal[dt.date(2020, 12, 31)]
    assert (last.date_posted_calendar_week, last.date_posted_year_calendar_week) == (53, "2020/53")
    first = cal[dt.date(2020, 1, 1)]
    assert first.date_posted_year_calendar_week == "2020/01"


def test_empty_feed_and_measures_without_values(spark, sources):
    from starloom.operators import completeness

    empty = dict(sources)
    empty["job_postings"] = sources["job_postings"].where(F.lit(False))
    star = build_warehouse(spark, empty, new_work_dir(spark, "empty-feed"))
    assert star.fact.count() == 0 and star.bridge.count() == 0
    assert star.calendar.count() == 366
    repaired, counts, report = audit.audit_and_repair(star)
    c = counts.first()
    assert (c.facts_before, c.facts_removed, c.facts_after, c.reposts_flagged) == (0, 0, 0, 0)
    measures = {"year_salary": "salary_year_avg", "hour_salary": "salary_hour_avg"}
    row = completeness.measure_completeness(repaired.fact, measures).first()
    assert row.total_jobs == 0 and row.pct_jobs_with_year_salary is None
    # Postings that all lack pay: every completeness share is 0 and no country has a pay range.
    full = build_warehouse(spark, sources, new_work_dir(spark, "no-pay"))
    row = completeness.measure_completeness(full.fact, measures).first()
    assert (row.jobs_with_year_salary, float(row.pct_jobs_with_year_salary)) == (0, 0.0)
    ranges = completeness.value_range_report(full.fact, full["location_dim"], "location_key", "job_country",
                                             "salary_year_avg", "salary_hour_avg")
    assert ranges.count() == 0
    daily = temporal.daily_change(full.fact, full.calendar, "date_key", "date_posted_key", "date_posted",
                                  dt.date(2023, 1, 1), dt.date(2023, 12, 31))
    assert daily.count() == 365
    assert daily.where(F.col("postings") == 0).count() == 365 - full.fact.select("date_key").distinct().count()
