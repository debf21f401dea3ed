"""Ready-to-run jobs over a folder of raw tables.

Each job takes a session and the folder holding the raw tables
(``job_postings``, ``companies``, ``skills``, ``job_skills``,
``skill_link_feed`` and ``company_updates``, one ``<table>.parquet`` each) and returns a DataFrame.
Jobs that read the warehouse build and publish it once per application under
the shared folder (``spark.checkpoint.dir``) and reuse it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.model import job_postings_model
from starloom.operators import (
    bridge_analysis, checks, completeness, dedup, facts, matching, profile, similarity, temporal)
from starloom.operators.facts import build_fact, fact_columns, lookup_date_key, lookup_keys
from starloom.operators.keys import assign_dense_keys, lowest_key, with_membership, write_key_set
from starloom.operators.quantiles import exact_percentiles
from starloom.plans import audit, company_feed, compaction, daily_profiles, incremental, lookups, monthly_cycle
from starloom.plans.star import Star, loaded_star, open_warehouse, recall, remember, star_row_counts
from starloom.session import new_work_dir, remove_folder
from starloom.sources import layout
from starloom.sources.tables import POSTING_ATTRIBUTES, SOURCE_SCHEMAS, read_source, read_sources
from starloom.sources.warehouse import create_warehouse as declare_warehouse
from starloom.sources.warehouse import load_table
from starloom.streaming import company_upsert as stream_companies
from starloom.streaming import bridge_load, daily_volume, fact_load, feeds

MODEL = job_postings_model()
SALARY_MEASURES = {"year_salary": "salary_year_avg", "hour_salary": "salary_hour_avg"}
# The outsized company examined by the drill-through reports.
LARGEST_COMPANY = 7


def postings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "job_postings")


def repaired_star(spark: SparkSession, source_dir: str) -> Star:
    """The star after :func:`starloom.plans.audit.audit_and_repair`, built once per application."""
    star = recall(spark, source_dir, "repaired")
    if star is None:
        star, _, _ = audit.audit_and_repair(loaded_star(spark, source_dir))
        remember(spark, source_dir, "repaired", star)
    return star


def lookup_star(spark: SparkSession, source_dir: str, repaired: bool = False) -> Star:
    """The loaded or repaired star in its layout for lookups, written once per application."""
    label = f"lookups-{'repaired' if repaired else 'loaded'}"
    star = recall(spark, source_dir, label)
    if star is None:
        base = (recall(spark, source_dir, "repaired") if repaired else None) or loaded_star(spark, source_dir)
        if repaired and audit.ORIGINAL_FLAG not in base.fact.columns:
            # The repaired rows go straight into the layout; the audit's reports are not needed for it.
            surplus = load_table(audit.surplus_keys(base), new_work_dir(spark, "surplus-keys"))
            tables = dict(zip((MODEL.fact.table, MODEL.bridge.table), audit.repair_tables(base, surplus)))
            base = replace(base, tables=base.tables | tables)
        star = lookups.publish_lookup_layout(base)
        remember(spark, source_dir, label, star)
    return star


# ---------------------------------------------------------------- profiling


def posting_preview(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """A handful of raw postings to look at, in no set order."""
    return profile.preview(postings(spark, source_dir), n)


def schedule_type_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """The domain of the schedule type, NULL included."""
    return profile.distinct_values(postings(spark, source_dir), ["job_schedule_type"])


def title_short_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw postings per short job title."""
    return profile.value_counts(postings(spark, source_dir), ["job_title_short"])


def via_distinct_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact number of distinct non-NULL posting channels."""
    return profile.distinct_count(postings(spark, source_dir), "job_via")


def location_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct values of each location column and of their triples."""
    return profile.cardinality_report(postings(spark, source_dir), ["job_country", "job_location", "search_location"])


def profile_combinations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed raw combinations of pay rate, schedule and the three flags, numbered."""
    cols = ["salary_rate", "job_work_from_home", "job_health_insurance", "job_no_degree_mention", "job_schedule_type"]
    return profile.enumerate_combinations(postings(spark, source_dir), cols)


POSTING_NULL_COLUMNS = ["job_title", "job_title_short", "job_country", "search_location", "job_location",
                        "salary_rate", "job_work_from_home", "job_health_insurance", "job_no_degree_mention",
                        "job_schedule_type", "job_via"]


def posting_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of the eleven descriptive posting columns in one row."""
    return profile.null_profile(postings(spark, source_dir), POSTING_NULL_COLUMNS)


def duplicate_job_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source posting ids occurring more than once."""
    return checks.duplicate_keys(postings(spark, source_dir), "job_id")


def duplicate_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of raw postings equal in everything but id and arrival, newest first."""
    groups = profile.duplicate_records(postings(spark, source_dir), ["job_id", "ingested_at"])
    return groups.select(*POSTING_ATTRIBUTES, "count").orderBy(F.desc_nulls_first("job_posted_date"))


def posted_date_extent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest and earliest posting timestamp."""
    return profile.column_extent(postings(spark, source_dir), "job_posted_date")


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs and distinct values per column of the five raw tables, plus repeats."""
    names = ["job_postings", "companies", "skills", "job_skills", "company_updates"]
    tables = read_sources(spark, source_dir, names)
    base = profile.profile_tables(tables)
    jp = tables["job_postings"]
    repeated = checks.duplicate_keys(jp, "job_id").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("job_postings").alias("table_name"), F.lit("job_id").alias("column_name"),
        F.lit("repeated_ids").alias("metric"), "value")
    dupes = profile.duplicate_records(jp, ["job_id", "ingested_at"]).agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("job_postings").alias("table_name"), F.lit("*").alias("column_name"),
        F.lit("duplicate_groups").alias("metric"), "value")
    return base.unionByName(repeated).unionByName(dupes)


def approx_cardinality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct counts of every raw posting column and of the location triple."""
    jp = postings(spark, source_dir)
    return profile.approx_cardinality(
        jp, jp.columns, {"location_triple": ["job_country", "job_location", "search_location"]})


# ---------------------------------------------------------------- dimensions


def posted_date_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar of the loaded year with its unknown-date member."""
    return loaded_star(spark, source_dir)[MODEL.calendar.table]


def company_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The company master list conformed; source ids stay the keys."""
    return loaded_star(spark, source_dir)["company_dim"]


def skills_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The skill list conformed; source ids stay the keys."""
    return loaded_star(spark, source_dir)["skills_dim"]


def job_title_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct defaulted title pairs of all postings with dense keys."""
    return loaded_star(spark, source_dir)["job_title_dim"]


def location_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct defaulted location triples of all postings with dense keys."""
    return loaded_star(spark, source_dir)["location_dim"]


def job_via_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct defaulted posting channels with dense keys."""
    return loaded_star(spark, source_dir)["job_via_dim"]


def job_profile_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Junk dimension of observed pay-rate, schedule and flag combinations, with labels."""
    return loaded_star(spark, source_dir)["job_profile_dim"]


def link_pair_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense repeatable keys for the distinct posting-skill pairs."""
    links = read_source(spark, source_dir, "job_skills").select("job_id", "skill_id")
    return assign_dense_keys(links, "pair_key", ["job_id", "skill_id"], distinct=True).select(
        "job_id", "skill_id", "pair_key")


# ---------------------------------------------------------------- lookups and the fact


def load_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw postings inside the calendar year, the whole last day included."""
    f = MODEL.fact
    return facts.load_window(postings(spark, source_dir), f.timestamp, f.window_start, f.window_end)


def location_key_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw posting with the key of its defaulted location triple."""
    spec = MODEL.derived_by_table("location_dim")
    star = loaded_star(spark, source_dir)
    rows = postings(spark, source_dir).select("job_id", *[F.coalesce(F.col(a.source), F.lit(MODEL.text_default))
                                                          .alias(a.name) for a in spec.attributes])
    return lookup_keys(rows, star["location_dim"], spec).select("job_id", spec.key)


def posted_date_key_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw posting with the calendar key of its day (the sentinel for NULL)."""
    cal = MODEL.calendar
    star = loaded_star(spark, source_dir)
    rows = postings(spark, source_dir).select("job_id", MODEL.fact.timestamp)
    return lookup_date_key(rows, star.calendar, MODEL.fact.timestamp, "date_key", cal.key, cal.date_column,
                           cal.sentinel).select("job_id", "date_key")


def fact_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The posting fact as loaded: postings of the year with keys and measures."""
    return loaded_star(spark, source_dir).fact


def _fact_variant(spark: SparkSession, source_dir: str, end_mode: str, null_dates: str) -> DataFrame:
    star = loaded_star(spark, source_dir)
    dims = {t: star[t] for t in MODEL.fact.lookups}
    fact = build_fact(postings(spark, source_dir), MODEL, dims, end_mode=end_mode, null_dates=null_dates)
    return fact.select(*fact_columns(MODEL))


def fact_reference_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact cut off at 00:00 of the year's last day, for comparison with loads that stopped there."""
    return _fact_variant(spark, source_dir, "midnight", "drop")


def fact_with_unknown_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact keeping undated postings on the unknown-date member."""
    return _fact_variant(spark, source_dir, "day", "sentinel")


def skills_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bridge between loaded postings and skills."""
    return loaded_star(spark, source_dir).bridge


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, validate and publish the nine-table star; one row count per table."""
    return star_row_counts(loaded_star(spark, source_dir))


def create_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declare the warehouse namespace and its nine typed, empty tables."""
    return declare_warehouse(spark, MODEL, new_work_dir(spark, "declared"))


# ---------------------------------------------------------------- checks of the loaded star


def warehouse_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of every warehouse table as loaded."""
    star = loaded_star(spark, source_dir)
    return checks.row_counts(star.tables, MODEL.table_order)


def contract_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every broken constraint of the loaded star (no row when clean)."""
    return checks.contract_violations(loaded_star(spark, source_dir).tables, MODEL)


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated primary keys of the nine tables and repeated source ids of the fact."""
    star = loaded_star(spark, source_dir)
    keys = [(t, MODEL.primary_keys[t]) for t in MODEL.table_order] + [(MODEL.fact.table, MODEL.fact.business_key)]
    return checks.primary_key_violations(star.tables, keys)


def fact_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan fact rows for each of the six foreign keys."""
    star = loaded_star(spark, source_dir)
    return checks.orphan_counts(star.fact, MODEL.fact_foreign_keys, star.tables)


def bridge_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bridge rows missing their skill or their posting."""
    star = loaded_star(spark, source_dir)
    return checks.bridge_integrity(star.bridge, star.fact, star["skills_dim"], MODEL)


def company_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts per company, largest first."""
    return checks.referential_density(loaded_star(spark, source_dir).fact, "company_key")


def company_drill_through(spark: SparkSession, source_dir: str, company_key: int = LARGEST_COMPANY) -> DataFrame:
    """Postings of one company with company, title and location attributes."""
    star = lookup_star(spark, source_dir)
    joins = [(star["company_dim"], "company_key"), (star["job_title_dim"], "job_title_key"),
             (star["location_dim"], "location_key")]
    cols = ["job_key", "job_id", "company_name", "job_title", "job_title_short", "job_country", "job_location",
            "search_location"]
    return checks.drill_through(star.fact, joins, F.col("company_key") == company_key, cols)


def company_location_breakdown(spark: SparkSession, source_dir: str, company_key: int = LARGEST_COMPANY) -> DataFrame:
    """One company's postings per country, largest first."""
    star = loaded_star(spark, source_dir)
    return checks.drill_down(star.fact, [(star["location_dim"], "location_key")],
                             F.col("company_key") == company_key, ["job_country"])


# ---------------------------------------------------------------- duplicates and repair


def _identity() -> list[str]:
    return list(MODEL.fact.identity)


def same_day_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded postings repeating one identity on one day."""
    return dedup.duplicate_groups(loaded_star(spark, source_dir).fact, _identity(), MODEL.fact.date_key)


def identity_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded postings repeating one identity on any dates."""
    return dedup.duplicate_groups(loaded_star(spark, source_dir).fact, _identity())


def repost_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last date of each repeated identity and the days between."""
    star = loaded_star(spark, source_dir)
    cal = MODEL.calendar
    return dedup.repost_spans(star.fact, star.calendar, _identity(), MODEL.fact.date_key, cal.key, cal.date_column)


def repost_span_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """min, max, mean and quartiles of the repost spans."""
    return dedup.repost_span_stats(repost_spans(spark, source_dir))


def duplicate_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Same-day groups, rows in them and the rows a repair deletes."""
    return dedup.duplicate_volume(loaded_star(spark, source_dir).fact, _identity(), MODEL.fact.date_key)


def surplus_job_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The loaded postings a repair deletes."""
    return audit.surplus_keys(loaded_star(spark, source_dir))


def repaired_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact without same-day duplicates; keys unchanged."""
    return repaired_star(spark, source_dir).fact.select(*fact_columns(MODEL))


def repaired_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The bridge without the rows of deleted postings."""
    return repaired_star(spark, source_dir).bridge


def flag_reposts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Original or repost, for every repaired fact row."""
    return repaired_star(spark, source_dir).fact.select(MODEL.fact.key, audit.ORIGINAL_FLAG)


def delete_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact and bridge: rows before, deleted and after the repair, and whether they add up."""
    loaded = loaded_star(spark, source_dir)
    repaired = repaired_star(spark, source_dir)
    surplus = load_table(audit.surplus_keys(loaded), new_work_dir(spark, "surplus-keys"))
    bridge_deleted = with_membership(loaded.bridge, write_key_set(surplus, MODEL.fact.key), MODEL.bridge.fact_key,
                                     "deleted").where("deleted")
    return dedup.reconcile_delete(loaded.fact, surplus, repaired.fact, MODEL.fact.table).unionByName(
        dedup.reconcile_delete(loaded.bridge, bridge_deleted, repaired.bridge, MODEL.bridge.table))


def audit_and_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check, repair and republish the loaded star; one row of repair counts."""
    star, counts, _ = audit.audit_and_repair(loaded_star(spark, source_dir))
    remember(spark, source_dir, "repaired", star)
    return counts


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every audit family as pass/fail over the repaired star."""
    return audit.quality_report(repaired_star(spark, source_dir))


def duplicate_rate_by_via(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded and removed postings per posting channel."""
    star = loaded_star(spark, source_dir)
    surplus = audit.surplus_keys(star).withColumn("__removed", F.lit(1))
    per_key = star.fact.select("job_key", "job_via_key").join(surplus, "job_key", "left").groupBy(
        "job_via_key").agg(F.count(F.lit(1)).alias("loaded"), F.count("__removed").alias("removed"))
    return per_key.join(star["job_via_dim"], "job_via_key", "inner").select("job_via", "loaded", "removed")


# ---------------------------------------------------------------- completeness, ranges and time


def salary_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of repaired postings stating a yearly or an hourly salary."""
    return completeness.measure_completeness(repaired_star(spark, source_dir).fact, SALARY_MEASURES)


def salary_completeness_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salary completeness per country, highest yearly share first."""
    star = repaired_star(spark, source_dir)
    return completeness.completeness_by_group(star.fact, star["location_dim"], "location_key", "job_country",
                                              SALARY_MEASURES)


def salary_range_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spread of yearly pay and range of hourly pay per country."""
    star = repaired_star(spark, source_dir)
    return completeness.value_range_report(star.fact, star["location_dim"], "location_key", "job_country",
                                           "salary_year_avg", "salary_hour_avg")


def approx_salary_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of yearly pay per country."""
    star = repaired_star(spark, source_dir)
    q = completeness.approx_quantiles(star.fact, star["location_dim"], "location_key", "job_country",
                                      "salary_year_avg")
    return q.select("job_country", F.col("__n").alias("paid_postings"), "p05", "p50", "p95")


def unknown_date_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repaired postings on the unknown-date member."""
    return temporal.unknown_date_count(repaired_star(spark, source_dir).fact, MODEL.fact.date_key,
                                       MODEL.calendar.sentinel)


def _volume(spark: SparkSession, source_dir: str, attribute: str, name: str) -> DataFrame:
    star = repaired_star(spark, source_dir)
    cal = MODEL.calendar
    return temporal.volume_by(star.fact, star.calendar, MODEL.fact.date_key, cal.key, f"{cal.prefix}_{attribute}",
                              name)


def monthly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings per month number, year ignored."""
    return _volume(spark, source_dir, "month", "month")


def weekly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings per ISO week number, year ignored."""
    return _volume(spark, source_dir, "calendar_week", "week")


def iso_weekly_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings per ISO week-year and week."""
    return _volume(spark, source_dir, "year_calendar_week", "year_calendar_week")


def daily_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings of every day of the year and the change from the day before."""
    star = repaired_star(spark, source_dir)
    cal = MODEL.calendar
    return temporal.daily_change(star.fact, star.calendar, MODEL.fact.date_key, cal.key, cal.date_column,
                                 cal.start, cal.end)


def volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days whose posting count jumps or falls sharply against the day before."""
    return audit.anomalies(repaired_star(spark, source_dir))


def anomaly_directions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Anomalous days counted by direction."""
    return temporal.anomaly_directions(volume_anomalies(spark, source_dir))


# ---------------------------------------------------------------- what the repaired star answers


def original_postings(star: Star) -> DataFrame:
    """Repaired facts flagged as the first posting of their identity."""
    return star.fact.where(F.col(audit.ORIGINAL_FLAG))


def skill_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Original postings asking for each skill, largest first."""
    star = repaired_star(spark, source_dir)
    return bridge_analysis.member_demand(star.bridge, original_postings(star), star["skills_dim"], "job_key",
                                         "skill_key", ["skill_name", "skill_type"])


def skill_salary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median yearly pay of the original postings requiring each skill."""
    star = repaired_star(spark, source_dir)
    return bridge_analysis.member_median(star.bridge, original_postings(star), star["skills_dim"], "job_key",
                                         "skill_key", "salary_year_avg", ["skill_name"], "paid_postings",
                                         "median_salary_year")


def skill_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Original postings asking for both skills of each pair."""
    star = repaired_star(spark, source_dir)
    return bridge_analysis.member_pairs(star.bridge, original_postings(star), "job_key", "skill_key")


def remote_share_by_title(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of original postings mentioning work from home, per short title."""
    star = repaired_star(spark, source_dir)
    dims = [(star["job_title_dim"].select("job_title_key", "job_title_short"), "job_title_key"),
            (star["job_profile_dim"].select("job_profile_key", "work_from_home_flag"), "job_profile_key")]
    return bridge_analysis.share_by(original_postings(star), dims, "job_title_short", F.col("work_from_home_flag"),
                                    "postings", "remote_postings", "pct_remote")


def repost_rate_by_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repaired postings and reposts per company, most reposts first."""
    star = repaired_star(spark, source_dir)
    counts = star.fact.groupBy("company_key").agg(
        F.count(F.lit(1)).alias("postings"), F.count_if(~F.col(audit.ORIGINAL_FLAG)).alias("reposts"))
    return counts.join(star["company_dim"].select("company_key", "company_name"), "company_key", "left").select(
        "company_key", "company_name", "postings", "reposts").orderBy(F.desc("reposts"), "company_key")


# ---------------------------------------------------------------- the company change feed


def company_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The company list after merging the whole change feed: latest change wins."""
    root = new_work_dir(spark, "companies")
    merged = company_feed.upsert_companies(spark, read_source(spark, source_dir, "companies"),
                                           read_source(spark, source_dir, "company_updates"), root)
    return merged.select("company_id", *company_feed.COMPANY_COLUMNS, "updated_at")


def company_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 history of the company attributes with validity ranges."""
    root = new_work_dir(spark, "company-history")
    history = company_feed.company_history(spark, read_source(spark, source_dir, "companies"),
                                           read_source(spark, source_dir, "company_updates"), root)
    return history.select("company_key", "version", *company_feed.HISTORY_ATTRIBUTES, "valid_from", "valid_to",
                          "is_current")


def company_name_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies that are one firm under several ids, matched on names or web sites transitively."""
    companies = read_source(spark, source_dir, "companies")
    values = {"name": matching.normalized_name("name"), "link": F.col("link")}
    return matching.clusters(companies, "company_id", values)


# ---------------------------------------------------------------- incremental loads

# Arrival time splitting the first load from the increment in the incremental job.
INCREMENT_CUTOFF = dt.datetime(2023, 10, 1)


def incremental_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """A first load of the postings that arrived before the cutoff, then one increment of the rest."""
    root = new_work_dir(spark, "incremental")
    sources = read_sources(spark, source_dir)
    star = incremental.incremental_load(spark, sources, root, INCREMENT_CUTOFF)
    # Increments number their facts after those of the first load.
    first_load = F.col("job_key") <= incremental.first_load_max_key(star)
    return star.fact.select("job_id", "job_key", "date_key",
                            F.when(first_load, "initial").otherwise("increment").alias("loaded_in"))


def monthly_load_cycle(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The warehouse after its monthly runs: each posting, the month that brought it, its repost flag and skills.

    Given the ``root`` of an earlier run, it loads only the months that have arrived since.
    """
    star = monthly_cycle.run_months(spark, read_sources(spark, source_dir), root or new_work_dir(spark, "monthly"))
    return monthly_cycle.loaded_postings(star)


# ---------------------------------------------------------------- streaming loads


def _feed(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """The stream of a raw table, in batches of bounded size."""
    return feeds.read_feed(spark, feeds.feed_location(source_dir, table), SOURCE_SCHEMAS[table],
                           bytes_per_batch=feeds.BATCH_BYTES)


def streaming_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact loaded batch by batch from the posting feed, exactly once per posting."""
    root = new_work_dir(spark, "stream-fact")
    feed = _feed(spark, source_dir, "job_postings")
    sources = read_sources(spark, source_dir)
    query = fact_load.start_fact_stream(spark, feed, sources, root, new_work_dir(spark, "stream-fact-checkpoint"))
    query.awaitTermination()
    return incremental.load_links(open_warehouse(spark, root), sources).fact.select(*fact_columns(MODEL))


def streaming_bridge_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The posting-skill bridge loaded with its postings from two feeds that arrive out of step."""
    root = new_work_dir(spark, "stream-bridge")
    postings, links = (_feed(spark, source_dir, table) for table in ("job_postings", "skill_link_feed"))
    sources = read_sources(spark, source_dir, ["job_postings", "companies", "skills"])
    query = bridge_load.start_linked_stream(spark, postings, links, sources, root,
                                            new_work_dir(spark, "stream-bridge-checkpoint"))
    query.awaitTermination()
    return bridge_load.current_links(open_warehouse(spark, root))


def streaming_company_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """The company list kept current batch by batch from the change feed."""
    root = new_work_dir(spark, "stream-companies")
    feed = _feed(spark, source_dir, "company_updates")
    query = stream_companies.start_company_stream(spark, feed, read_source(spark, source_dir, "companies"), root,
                                                  new_work_dir(spark, "stream-companies-checkpoint"))
    query.awaitTermination()
    return stream_companies.current_companies(spark, root).select(
        "company_id", *company_feed.COMPANY_COLUMNS, "updated_at")


def streaming_daily_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings per posting day from the feed, rows more than seven days late counted apart."""
    root = new_work_dir(spark, "stream-daily")
    feed = _feed(spark, source_dir, "job_postings")
    query = daily_volume.start_daily_volume_stream(spark, feed, root, new_work_dir(spark, "stream-daily-checkpoint"))
    query.awaitTermination()
    return daily_volume.current_counts(spark, root).select("posted_date", "postings", "late_postings")


# ---------------------------------------------------------------- file layout


def clustered_fact_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact split by posting month and sorted by company; per-month counts read back."""
    path = new_work_dir(spark, "clustered-fact")
    fact = loaded_star(spark, source_dir).fact
    layout.write_clustered(fact, path, "posted_month", layout.month_of_date_key("date_key"), ["company_key"],
                           tie_breaker="job_key")
    written = spark.read.parquet(path)
    return written.groupBy("posted_month").agg(
        F.count(F.lit(1)).alias("fact_rows"), F.min("job_key").alias("min_job_key"),
        F.max("job_key").alias("max_job_key"))


def lookup_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the repaired star for lookups by key; what each foreign key's lookups return."""
    return lookups.lookup_report(lookup_star(spark, source_dir, repaired=True))


def compact_increments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily increments of fact and bridge merged into few files; what each posting month holds afterwards."""
    star, increments = compaction.publish_by_arrival(
        loaded_star(spark, source_dir), postings(spark, source_dir), new_work_dir(spark, "daily-increments"))
    _, report = compaction.compact_star(star)
    # Nobody else knows of this copy, so no reader of the small files is left.
    remove_folder(spark, increments)
    return report


# ---------------------------------------------------------------- what exact checks and single days miss


def reworded_reposts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Original postings that advertise an earlier job of the same company and place under a similar title."""
    star = repaired_star(spark, source_dir)
    # Titles with the same words are one text, named by the lowest of their keys.
    titles = star["job_title_dim"].select("job_title_key", similarity.word_set(F.col("job_title")).alias("words"))
    titles = titles.withColumn("text", lowest_key("job_title_key", "words"))
    rows = original_postings(star).select("job_key", "company_key", "location_key", "job_title_key").join(
        titles.select("job_title_key", "text"), "job_title_key")
    texts = titles.where(F.col("job_title_key") == F.col("text"))
    found = similarity.most_similar_texts(rows, texts, ["company_key", "location_key"], "job_key")
    return found.select("job_key", F.col("earlier").alias("earlier_job_key"), "similarity")


def volume_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spells of days when collection failed or caught up, judged by each weekday's usual volume."""
    cal = MODEL.calendar
    return temporal.volume_episodes(daily_change(spark, source_dir), exclude=(cal.start, cal.end))


def period_profiles(spark: SparkSession, source_dir: str, store: str | None = None) -> DataFrame:
    """The posting feed's columns profiled for every month, quarter and year of arrival.

    Given the ``store`` of an earlier run, it reads only days that have no summary yet.
    """
    store = store or new_work_dir(spark, "daily-profiles")
    daily_profiles.add_days(postings(spark, source_dir), store)
    return daily_profiles.period_profiles(spark, store)


# ---------------------------------------------------------------- further questions of the star


def salary_by_title(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median yearly pay of original postings per short title, with the number of paid postings."""
    star = repaired_star(spark, source_dir)
    paid = original_postings(star).where(F.col("salary_year_avg").isNotNull()).groupBy(
        "job_title_key", "salary_year_avg").agg(F.count(F.lit(1)).alias("__w"))
    values = paid.join(star["job_title_dim"].select("job_title_key", "job_title_short"), "job_title_key")
    stats = exact_percentiles(values, "job_title_short", "salary_year_avg", "__w", [0.5])
    return stats.select("job_title_short", F.col("__n").alias("paid_postings"),
                        F.col("__q")[0].alias("median_salary_year")).orderBy(
        F.desc("median_salary_year"), "job_title_short")


def skill_type_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Original postings asking for at least one skill of each skill type."""
    star = repaired_star(spark, source_dir)
    types = star["skills_dim"].select("skill_key", "skill_type")
    return bridge_analysis.attribute_demand(star.bridge, original_postings(star), types, "job_key", "skill_key",
                                            "skill_type").orderBy(F.desc("postings"), "skill_type")


def monthly_skill_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Original postings per skill and posting month (``yyyymm``), to follow demand over the year."""
    star = repaired_star(spark, source_dir)
    months = original_postings(star).select("job_key", layout.month_of_date_key("date_key").alias("posted_month"))
    links = star.bridge.select("job_key", "skill_key").join(months, "job_key")
    return links.groupBy("skill_key", "posted_month").agg(F.count(F.lit(1)).alias("postings"))


def remote_share_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of original postings mentioning work from home, per country."""
    star = repaired_star(spark, source_dir)
    dims = [(star["location_dim"].select("location_key", "job_country"), "location_key"),
            (star["job_profile_dim"].select("job_profile_key", "work_from_home_flag"), "job_profile_key")]
    return bridge_analysis.share_by(original_postings(star), dims, "job_country", F.col("work_from_home_flag"),
                                    "postings", "remote_postings", "pct_remote")


def late_arrival_profile(spark: SparkSession, source_dir: str, lateness_days: int = 7) -> DataFrame:
    """How long postings take to arrive, per board: approximate median and 95th percentile in hours.

    Replayed rows count once; undated postings are left out.  ``late_postings``
    counts arrivals more than ``lateness_days`` after posting, the rows a
    streaming count with that lateness keeps apart.
    """
    rows = postings(spark, source_dir).where(F.col("job_posted_date").isNotNull()).select(
        "job_id", F.coalesce("job_via", F.lit(MODEL.text_default)).alias("job_via"), "job_posted_date",
        "ingested_at").distinct()
    hours = F.timestamp_diff("MICROSECOND", F.col("job_posted_date"), F.col("ingested_at")) / F.lit(3_600_000_000)
    q = F.percentile_approx(hours, [0.5, 0.95], 10000)
    late = F.col("ingested_at") > F.col("job_posted_date") + F.expr(f"INTERVAL {int(lateness_days)} DAYS")
    return rows.groupBy("job_via").agg(
        F.count(F.lit(1)).alias("postings"), q.alias("__q"), F.count_if(late).alias("late_postings")).select(
        "job_via", "postings", F.col("__q")[0].alias("median_delay_hours"),
        F.col("__q")[1].alias("p95_delay_hours"), "late_postings")
