"""Physical plans: no Python in the hot path, no cartesian products, filters and columns pushed to the scan."""

from __future__ import annotations

import contextlib
import io

import pytest

from starloom.plans import jobs

REPORTS = [
    "fact_reference_mode", "fact_with_unknown_dates", "contract_violations", "fact_orphans", "bridge_orphans",
    "same_day_duplicate_groups", "repost_spans", "surplus_job_keys", "duplicate_rate_by_via",
    "salary_completeness_by_country", "salary_range_by_country", "approx_salary_quantiles", "daily_change",
    "skill_demand", "skill_salary", "skill_pairs", "remote_share_by_title", "repost_rate_by_company",
    "source_profile", "approx_cardinality_report", "location_key_lookup", "posted_date_key_lookup",
    "company_drill_through", "company_location_breakdown", "monthly_volume", "iso_weekly_volume",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_is_jvm_only_and_has_no_cartesian_product(spark, tiny_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, tiny_dir))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, f"{name} plans {forbidden}"


def test_load_window_reaches_the_scan(spark, tiny_dir):
    plan = plan_of(jobs.load_window(spark, tiny_dir))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "GreaterThanOrEqual(job_posted_date" in pushed[0] and "LessThan(job_posted_date" in pushed[0]


def test_reports_read_only_their_columns(spark, tiny_dir):
    plan = plan_of(jobs.via_distinct_count(spark, tiny_dir))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas == ["ReadSchema: struct<job_via:string>"]


def test_duplicate_search_uses_no_window_over_facts(spark, tiny_dir):
    for name in ("surplus_job_keys", "same_day_duplicate_groups", "identity_duplicate_groups", "repost_spans"):
        plan = plan_of(getattr(jobs, name)(spark, tiny_dir))
        assert "Window" not in plan and "SinglePartition" not in plan, name
