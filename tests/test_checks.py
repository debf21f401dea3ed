"""Checks must pass on a clean star and fire on damaged ones; a bad build publishes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.model import job_postings_model
from starloom.operators import checks
from starloom.plans import audit, jobs
from starloom.plans.star import build_warehouse, open_warehouse
from starloom.session import new_work_dir
from starloom.sources.tables import read_sources

MODEL = job_postings_model()


@pytest.fixture(scope="module")
def star(spark, tiny_dir):
    return jobs.loaded_star(spark, tiny_dir)


def violations(tables):
    return {(r.rule, r.table_name, r.column_name): r.violations
            for r in checks.contract_violations(tables, MODEL).collect()}


def test_clean_star_has_no_violation(star):
    assert violations(star.tables) == {}


def test_repeated_facts_break_the_primary_key(spark, star):
    tables = dict(star.tables)
    extra = star.fact.where(F.col("job_key") % 500 == 0)
    tables[MODEL.fact.table] = star.fact.unionByName(extra)
    n = extra.count()
    assert n > 0
    assert violations(tables)[("primary_key", "job_postings_fact", "job_key")] == 2 * n
    repeats = checks.primary_key_violations(tables, [(MODEL.fact.table, "job_key")]).collect()
    assert len(repeats) == n and all(r["count"] == 2 for r in repeats)


def test_missing_company_orphans_its_facts(spark, star):
    tables = dict(star.tables)
    tables["company_dim"] = star["company_dim"].where(F.col("company_key") != 7)
    facts_of_7 = star.fact.where(F.col("company_key") == 7).count()
    assert violations(tables)[("foreign_key", "job_postings_fact", "company_key")] == facts_of_7
    orphans = {r.foreign_key: r.orphans for r in checks.orphan_counts(
        tables[MODEL.fact.table], MODEL.fact_foreign_keys, tables).collect()}
    assert orphans["company_key"] == facts_of_7
    assert sum(v for k, v in orphans.items() if k != "company_key") == 0


def test_bridge_orphans_after_repair_and_missing_skills(spark, tiny_dir, star):
    repaired = jobs.repaired_star(spark, tiny_dir)
    loaded_bridge = star.bridge
    removed = loaded_bridge.count() - repaired.bridge.count()
    got = checks.bridge_integrity(loaded_bridge, repaired.fact, star["skills_dim"], MODEL).first()
    assert got.orphan_job == removed and got.orphan_skill == 0
    fewer_skills = star["skills_dim"].where(F.col("skill_key") % 50 != 0)
    expected = loaded_bridge.where(F.col("skill_key") % 50 == 0).count()
    got = checks.bridge_integrity(loaded_bridge, star.fact, fewer_skills, MODEL).first()
    assert got.orphan_skill == expected and expected > 0


def test_null_key_and_long_title_are_reported(spark, star):
    tables = dict(star.tables)
    first = star.fact.agg(F.min("job_key")).first()[0]
    tables[MODEL.fact.table] = star.fact.withColumn(
        "company_key", F.when(F.col("job_key") == first, F.lit(None)).otherwise(F.col("company_key")))
    top = star["job_title_dim"].agg(F.max("job_title_key")).first()[0]
    tables["job_title_dim"] = star["job_title_dim"].withColumn(
        "job_title_short", F.when(F.col("job_title_key") == top, F.lit("x" * 256)).otherwise(F.col("job_title_short")))
    found = violations(tables)
    assert found[("not_null", "job_postings_fact", "company_key")] == 1
    assert found[("foreign_key", "job_postings_fact", "company_key")] == 1
    assert found[("max_length", "job_title_dim", "job_title_short")] == 1


def test_a_bad_build_publishes_nothing(spark, tiny_dir):
    root = new_work_dir(spark, "bad-build")
    sources = read_sources(spark, tiny_dir)
    good = build_warehouse(spark, sources, root)
    bad = dict(sources)
    bad["job_postings"] = sources["job_postings"].withColumn(
        "company_id", F.when(F.col("job_id") % 7 == 0, F.lit(None)).otherwise(F.col("company_id")))
    with pytest.raises(checks.ContractViolation):
        build_warehouse(spark, bad, root)
    def as_lists(paths):
        return {k: [v] if isinstance(v, str) else v for k, v in paths.items()}

    assert as_lists(open_warehouse(spark, root).paths) == as_lists(good.paths)


def test_rebuild_gives_identical_tables(spark, tiny_dir, star):
    again = build_warehouse(spark, read_sources(spark, tiny_dir), new_work_dir(spark, "rebuild"))
    for name in MODEL.table_order:
        assert star[name].exceptAll(again[name]).count() == 0
        assert again[name].exceptAll(star[name]).count() == 0


def test_repair_is_idempotent(spark, tiny_dir):
    repaired = jobs.repaired_star(spark, tiny_dir)
    twice, counts, report = audit.audit_and_repair(repaired)
    row = counts.first()
    assert row.facts_removed == 0 and row.bridge_removed == 0
    assert twice.fact.select("job_key", "original_posting").exceptAll(
        repaired.fact.select("job_key", "original_posting")).count() == 0
    passed = {(r.family, r.check, r.table_name): r.passed for r in report.collect()}
    assert passed[("duplicates", "same_day_excess", "job_postings_fact")]
    assert all(v for (fam, _, _), v in passed.items() if fam in ("structure", "keys", "relations"))


def test_each_identity_has_one_original(spark, tiny_dir):
    fact = jobs.repaired_star(spark, tiny_dir).fact
    identity = list(MODEL.fact.identity)
    per_identity = fact.groupBy(*identity).agg(F.count_if(F.col("original_posting")).alias("originals"))
    assert per_identity.where(F.col("originals") != 1).count() == 0


def test_keys_compared_as_bits(spark):
    def keys(*values):
        return spark.createDataFrame([(v,) for v in values], "k long")

    def broken(df):
        return df.first().broken > 0

    assert not broken(checks.keys_repeat(keys(-64, -1, 0, 1, 63, 64, 2**40), "k"))
    assert not broken(checks.keys_repeat(keys(), "k"))
    assert all(broken(checks.keys_repeat(keys(*v), "k")) for v in ((5, 5), (5, 69, 5), (-1, -1, 3), (1, None)))
    parents = keys(-1, 1, 63, 64)
    assert not broken(checks.keys_missing(keys(1, 1, -1, 64), "k", parents, "k"))
    assert all(broken(checks.keys_missing(keys(*v), "k", parents, "k")) for v in ((2,), (1, 65), (-2,), (1, None), (10**9,)))


def test_a_broken_key_is_reported_with_its_rows(spark, star):
    fact = star.fact.unionByName(star.fact.where("job_key = 1")).unionByName(
        star.fact.where("job_key = 2").withColumn("company_key", F.lit(-5).cast("long")).withColumn(
            "job_key", F.lit(10**12).cast("long")))
    with pytest.raises(checks.ContractViolation) as raised:
        checks.enforce_contract(star.tables | {MODEL.fact.table: fact}, MODEL, only={MODEL.fact.table})
    said = str(raised.value)
    assert "primary_key job_postings_fact.job_key: 2" in said and "foreign_key job_postings_fact.company_key: 1" in said
