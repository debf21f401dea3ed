"""Tables derived from the star for its users: a wide view, a monthly snapshot, vacancies, lineage, company masters.

Each job takes a session and the folder holding the raw tables, like those in
:mod:`starloom.plans.jobs`, and starts from the loaded or the repaired star.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.defaults import UNKNOWN
from starloom.model import StarModel, job_postings_model
from starloom.operators import sequences
from starloom.operators.keys import lowest_key
from starloom.plans import company_feed, jobs
from starloom.plans.audit import ORIGINAL_FLAG
from starloom.plans.star import build_warehouse, loaded_star
from starloom.session import new_work_dir
from starloom.sources.tables import read_source, read_sources
from starloom.sources.warehouse import load_table


def day_of(date_key: str) -> Column:
    """The date of a ``yyyymmdd`` key."""
    return F.to_date(F.col(date_key).cast("string"), "yyyyMMdd")


# ---------------------------------------------------------------- one wide table

DIMENSION_ATTRIBUTES = {
    "company_dim": ["company_name"],
    "job_title_dim": ["job_title", "job_title_short"],
    "location_dim": ["job_country", "job_location", "search_location"],
    "job_via_dim": ["job_via"],
    "job_profile_dim": ["salary_rate", "job_schedule_type", "work_from_home_flag", "health_insurance_flag",
                        "no_degree_mention_flag"],
}


def bi_postings_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every repaired posting with its dimension attributes and the names of its skills, written as one table.

    A posting's list of skills is bounded by the size of the skills dimension.
    """
    star = jobs.repaired_star(spark, source_dir)
    names = star.bridge.select("job_key", "skill_key").join(star["skills_dim"].select("skill_key", "skill_name"), "skill_key")
    skills = names.groupBy("job_key").agg(F.sort_array(F.collect_list("skill_name")).alias("skills"))
    wide = star.fact.withColumn("date_posted", day_of("date_key"))
    for table, attributes in DIMENSION_ATTRIBUTES.items():
        key = star.model.primary_keys[table]
        wide = wide.join(star[table].select(key, *attributes), key, "left")
    wide = wide.join(skills, "job_key", "left").withColumn(
        "skills", F.coalesce("skills", F.array().cast("array<string>")))
    attributes = [name for names in DIMENSION_ATTRIBUTES.values() for name in names]
    return load_table(wide.select("job_key", "job_id", "date_posted", *attributes, "salary_year_avg",
                                  "salary_hour_avg", ORIGINAL_FLAG, "skills"), new_work_dir(spark, "postings-view"))


# ---------------------------------------------------------------- activity per company and month


def company_month_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings, reposts and silence of each company, month by month from its first posting to the year's end.

    Facts are counted per company and month first, so the windows see at most
    one row per month of a company.
    """
    star = jobs.repaired_star(spark, source_dir)
    month = F.trunc(day_of("date_key"), "month").alias("month")
    active = star.fact.groupBy("company_key", month).agg(
        F.count(F.lit(1)).alias("postings"), F.count_if(~F.col(ORIGINAL_FLAG)).alias("reposts"))
    last = F.trunc(F.lit(star.model.calendar.end), "month")
    months = active.groupBy("company_key").agg(F.min("month").alias("first")).select(
        "company_key", F.explode(F.sequence(F.col("first"), last, F.expr("interval 1 month"))).alias("month"))
    past = Window.partitionBy("company_key").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.max(F.when(F.col("postings") > 0, F.col("month"))).over(past)
    snapshot = months.join(active, ["company_key", "month"], "left").fillna(0, ["postings", "reposts"]).select(
        "company_key", F.date_format("month", "yyyyMMdd").cast("int").alias("date_key"), "postings", "reposts",
        F.sum("postings").over(past).alias("postings_to_date"),
        F.months_between("month", latest).cast("int").alias("months_silent"))
    return load_table(snapshot, new_work_dir(spark, "company-months"))


# ---------------------------------------------------------------- vacancies behind the postings


def vacancy_spells(spark: SparkSession, source_dir: str, gap_days: int = 30) -> DataFrame:
    """Postings of one job at one company and place, each at most ``gap_days`` after the one before, as one vacancy.

    Postings are counted per job, day and board before they are put in order,
    so a window holds at most one row per day and board however often a job
    is posted.
    """
    star = jobs.repaired_star(spark, source_dir)
    title = F.lower(F.trim(F.regexp_replace("job_title", r"(?U)\s+", " ")))
    # Numbers stand for titles and places, so that rows stay short while they are sorted.
    titles = star["job_title_dim"].select("job_title_key", title.alias("title")).select(
        "job_title_key", lowest_key("job_title_key", "title").alias("title"))
    places = star["location_dim"].select(
        "location_key", lowest_key("location_key", "job_country", "job_location").alias("place"))
    job = ["company_key", "place", "title"]
    days = (
        star.fact.join(titles, "job_title_key").join(places, "location_key")
        .groupBy(*job, "date_key", "job_via_key").agg(F.min("job_key").alias("first_key"), F.count(F.lit(1)).alias("n"))
        .withColumn("day", day_of("date_key"))
    )
    in_order = Window.partitionBy(*job).orderBy("day", "job_via_key")
    starts = F.coalesce(F.datediff("day", F.lag("day").over(in_order)) > gap_days, F.lit(True))
    spells = days.withColumn("starts", starts.cast("int")).withColumn("spell", F.sum("starts").over(in_order))
    return spells.groupBy(*job, "spell").agg(
        F.min("first_key").alias("vacancy_key"), F.sum("n").alias("postings"),
        F.count_distinct("job_via_key").alias("boards"), F.min("day").alias("first_date"),
        F.max("day").alias("last_date")).select(
        "vacancy_key", "company_key", "postings", "boards", "first_date", "last_date")


# ---------------------------------------------------------------- what became of each source posting


def same_record(columns: list[str], prefix: str) -> Column:
    """Rows equal in ``columns``, NULLs included, where the other side's names carry ``prefix``."""
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(prefix + c)) for c in columns])


def posting_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every source posting with its fate, and the postings that stand for it.

    ``status`` is ``undated``, ``out_of_range``, ``duplicate``, ``repost`` or
    ``original``.  ``kept_job_id`` is the posting the repair kept of its
    same-day group, ``original_job_id`` the first one of its identity.
    """
    loaded, repaired = loaded_star(spark, source_dir), jobs.repaired_star(spark, source_dir)
    identity, day = list(loaded.model.fact.identity), loaded.model.fact.date_key
    kept = repaired.fact.select(
        *[F.col(c).alias(f"kept_{c}") for c in [*identity, day, "job_id"]], F.col(ORIGINAL_FLAG).alias("is_original"))
    first = repaired.fact.where(ORIGINAL_FLAG).select(*[F.col(c).alias(f"original_{c}") for c in [*identity, "job_id"]])
    facts = (
        loaded.fact.join(kept, same_record([*identity, day], "kept_"))
        .join(first, same_record(identity, "original_"))
        .select("job_id", "job_key", "kept_job_id", "original_job_id", "is_original")
    )
    delivered = jobs.postings(spark, source_dir).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.max("job_posted_date").alias("posted"))
    status = (F.when(F.col("posted").isNull(), "undated").when(F.col("job_key").isNull(), "out_of_range")
              .when(F.col("kept_job_id") != F.col("job_id"), "duplicate").when(F.col("is_original"), "original")
              .otherwise("repost"))
    return delivered.join(facts, "job_id", "left").select(
        "job_id", "deliveries", status.alias("status"), "job_key", "kept_job_id", "original_job_id")


# ---------------------------------------------------------------- companies as they were


def fact_company_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each loaded posting with the version of its company that was valid when it was posted.

    Versions are numbered in time order, so a posting's version is the number
    of versions its company has opened by then: a running count over versions
    and postings in one timeline, which spreads a large company over many tasks.
    """
    history = jobs.company_scd2(spark, source_dir)
    posted = jobs.postings(spark, source_dir).groupBy("job_id").agg(F.max("job_posted_date").alias("at"))
    facts = loaded_star(spark, source_dir).fact.select("job_key", "job_id", "company_key").join(posted, "job_id")
    # At the same instant the version comes first.
    opened = history.select("company_key", F.struct(F.col("valid_from").alias("at"), F.lit(0).alias("kind")).alias("place"),
                            F.lit(None).cast("long").alias("job_key"), F.lit(None).cast("long").alias("job_id"))
    timeline = opened.unionByName(facts.select(
        "company_key", F.struct("at", F.lit(1).alias("kind")).alias("place"), "job_key", "job_id"))
    timeline = sequences.bucketed(timeline.withColumn("opens", F.col("place.kind") == 0), "company_key", "place")
    counted = sequences.running_count(timeline, "company_key", "place", "opens", "version").where(~F.col("opens"))
    versions = history.select("company_key", F.col("version").cast("long").alias("version"), "company_name", "valid_to",
                              "is_current")
    found = F.col("is_current") | (F.col("place.at") < F.col("valid_to"))
    return counted.join(versions, ["company_key", "version"], "left").select(
        "job_key", "job_id", "company_key", F.when(found, F.col("version")).cast("int").alias("version"),
        F.when(found, F.col("company_name")).otherwise(UNKNOWN).alias("company_name"),
        F.coalesce("is_current", F.lit(False)).alias("is_current"))


def company_master_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """One master record per firm, with its companies, postings and the duplicates that a second id hid.

    Writes the mapping from company id to master, the master company list and
    the fact with master keys beside each other, and reports on them.
    """
    root = new_work_dir(spark, "company-masters")
    companies = read_source(spark, source_dir, "companies")
    clusters = jobs.company_name_clusters(spark, source_dir)
    mapping = load_table(companies.select("company_id").join(clusters, "company_id", "left").select(
        "company_id", F.coalesce("cluster_id", "company_id").alias("master_key")), f"{root}/company_master_map")
    # Of each attribute, the value of the lowest id that has one.
    attributes = [
        F.coalesce(F.min_by(source, F.when(F.col(source).isNotNull(), F.col("company_id"))), F.lit(UNKNOWN)).alias(name)
        for name, source in company_feed.HISTORY_ATTRIBUTES.items()]
    masters = load_table(companies.join(mapping, "company_id").groupBy(F.col("master_key").alias("company_key")).agg(
        *attributes, F.count(F.lit(1)).alias("companies")), f"{root}/company_dim")
    star = loaded_star(spark, source_dir)
    fact = load_table(
        star.fact.join(mapping.withColumnRenamed("company_id", "company_key"), "company_key")
        .withColumn("company_key", F.col("master_key")).select(*star.fact.columns), f"{root}/job_postings_fact")
    same_day = fact.groupBy(*star.model.fact.identity, star.model.fact.date_key).agg(F.count(F.lit(1)).alias("n"))
    counts = same_day.groupBy("company_key").agg(
        F.sum("n").alias("postings"), F.sum(F.col("n") - 1).alias("surplus_postings"))
    return masters.join(counts, "company_key", "left").fillna(0, ["postings", "surplus_postings"]).select(
        "company_key", *company_feed.HISTORY_ATTRIBUTES, "companies", "postings", "surplus_postings")


# ---------------------------------------------------------------- postings of every year


def model_for_days(first: dt.date, last: dt.date) -> StarModel:
    """The job-postings star with a calendar and load window from ``first`` to ``last``, both included."""
    model = job_postings_model()
    midnight = dt.time()
    return replace(
        model, calendar=replace(model.calendar, start=first, end=last),
        fact=replace(model.fact, window_start=dt.datetime.combine(first, midnight),
                     window_end=dt.datetime.combine(last + dt.timedelta(days=1), midnight)))


def full_span_warehouse(spark: SparkSession, source_dir: str, first: dt.date | None = None,
                        last: dt.date | None = None) -> DataFrame:
    """The fact of a star that holds postings of every year, undated ones on the unknown day.

    Unless given, the calendar runs over the whole years that the postings'
    dates span.
    """
    if first is None or last is None:
        extent = jobs.posted_date_extent(spark, source_dir).first()
        calendar = jobs.MODEL.calendar
        first = first or (dt.date(extent.min_date.year, 1, 1) if extent.min_date else calendar.start)
        last = last or (dt.date(extent.max_date.year, 12, 31) if extent.max_date else calendar.end)
    star = build_warehouse(spark, read_sources(spark, source_dir), new_work_dir(spark, "full-span"),
                           model=model_for_days(first, last), null_dates="sentinel")
    weeks = star.calendar.select(F.col("date_posted_key").alias("date_key"),
                                 F.col("date_posted_year_calendar_week").alias("year_calendar_week"))
    return star.fact.join(weeks, "date_key", "left").select(
        "job_key", "job_id", "company_key", "job_title_key", "location_key", "job_profile_key", "job_via_key",
        "date_key", "year_calendar_week", "salary_year_avg", "salary_hour_avg")
