"""Audit and repair of a published star.

1. Check the star as loaded (contract, duplicates).
2. Pick the surplus rows of same-day duplicate groups (all but the lowest key)
   and write that key set once, so the fact and the bridge delete the same rows.
3. Write the repaired fact, with ``original_posting`` marking the earliest row
   of every identity, and the repaired bridge to a new folder.
4. Publish both together, only once both are complete; the loaded tables stay
   readable until then.
5. Report on the repaired star; the report is written beside the repaired tables.

Running it again on its own output removes nothing and flags the same rows.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starloom.operators import checks, dedup, temporal
from starloom.operators.common import count_rows, side_by_side, union_all
from starloom.plans.star import Star
from starloom.session import scratch_scope
from starloom.sources.warehouse import publish, published_tables

ORIGINAL_FLAG = "original_posting"
# Manifest entry: ids and days of the postings that repairs have removed.
REMOVED = "_removed_postings"


def identity(star: Star) -> list[str]:
    return list(star.model.fact.identity)


def surplus_keys(star: Star) -> DataFrame:
    f = star.model.fact
    return dedup.surplus_keys(star.fact, identity(star), f.date_key, f.key)


def repair_tables(star: Star, surplus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired fact (with the repost flag) and the repaired bridge."""
    f = star.model.fact
    b = star.model.bridge
    fact_cols = [c for c in star.fact.columns if c != ORIGINAL_FLAG]
    kept, (bridge,) = dedup.cascade_delete(star.fact.select(*fact_cols), [(star.bridge, b.fact_key)], surplus, f.key)
    flagged = dedup.flag_reposts(kept, identity(star), f.date_key, f.key, ORIGINAL_FLAG)
    return flagged.select(*fact_cols, ORIGINAL_FLAG), bridge


def audit_and_repair(star: Star) -> tuple[Star, DataFrame, DataFrame]:
    """Repair ``star``; return the published repaired star, the repair counts and the quality report.

    The counts row holds ``facts_before, facts_removed, facts_after,
    bridge_before, bridge_removed, bridge_after, reposts_flagged``.
    """
    spark = star.fact.sparkSession
    model = star.model
    f = model.fact
    checks.enforce_contract(star.tables, model)

    build_id = uuid.uuid4().hex
    folder = f"{star.root.rstrip('/')}/repairs/{build_id}"
    surplus_path = f"{folder}/surplus_keys"
    surplus_keys(star).write.parquet(surplus_path)
    surplus = spark.read.parquet(surplus_path)

    paths = {f.table: f"{folder}/{f.table}", model.bridge.table: f"{folder}/{model.bridge.table}"}
    with scratch_scope(spark):
        fact, bridge = repair_tables(star, surplus)
        # The two repaired tables depend only on written key sets: write them side by side.
        writes = [(fact, paths[f.table]), (bridge, paths[model.bridge.table])]
        with ThreadPoolExecutor(max_workers=2) as writers:
            for done in [writers.submit(df.write.parquet, path) for df, path in writes]:
                done.result()
    repaired = star.with_tables(paths)
    checks.enforce_contract(repaired.tables, model, only={f.table, model.bridge.table})
    # Later loads skip what was removed here, and go on from the same keys and progress.
    removed = f"{folder}/removed_postings"
    star.fact.join(surplus, f.key, "left_semi").select(f.business_key, f.date_key).write.parquet(removed)
    before = published_tables(spark, star.root).get(REMOVED, [])
    publish(spark, star.root, {**repaired.paths, REMOVED: [*before, removed]}, build_id, keep_marks=True)

    counts = side_by_side({
        "facts_before": count_rows(star.fact),
        "facts_after": count_rows(repaired.fact),
        "bridge_before": count_rows(star.bridge),
        "bridge_after": count_rows(repaired.bridge),
        "reposts_flagged": repaired.fact.agg(F.count_if(~F.col(ORIGINAL_FLAG))),
    })
    counts = counts.select(
        "facts_before", (F.col("facts_before") - F.col("facts_after")).alias("facts_removed"), "facts_after",
        "bridge_before", (F.col("bridge_before") - F.col("bridge_after")).alias("bridge_removed"), "bridge_after",
        "reposts_flagged")
    return repaired, counts, run_quality_report(repaired, f"{folder}/quality_report")


def anomalies(star: Star) -> DataFrame:
    """Days of the calendar year whose volume changes sharply (see ``temporal.volume_anomalies``)."""
    cal = star.model.calendar
    daily = temporal.daily_change(star.fact, star.calendar, star.model.fact.date_key, cal.key, cal.date_column,
                                  cal.start, cal.end)
    return temporal.volume_anomalies(daily, 0.5, exclude=(cal.start, cal.end))


def quality_report(star: Star) -> DataFrame:
    """All check families as one result: ``family, check, table_name, observed, passed``."""
    return union_all([exact for _, exact in quality_parts(star)])


def quality_parts(star: Star) -> list[tuple[DataFrame | None, DataFrame]]:
    """The checks of :func:`quality_report`, one small DataFrame each.

    Before those that shuffle every key stands a cheaper one, whose row is the
    same if the check passes.
    """
    model = star.model
    f = model.fact
    parts = []

    def passes(broken: DataFrame, family: str, check: str, table: str) -> DataFrame:
        return broken.select(F.lit(family).alias("family"), F.lit(check).alias("check"), F.lit(table).alias("table_name"),
                             F.col("broken").alias("observed"), (F.col("broken") == 0).alias("passed"))

    for name in model.table_order:
        parts.append((None, count_rows(star[name], "observed").select(
            F.lit("structure").alias("family"), F.lit("row_count").alias("check"), F.lit(name).alias("table_name"),
            "observed", (F.col("observed") > 0).alias("passed"))))
    for name in model.table_order:
        repeats = checks.duplicate_keys(star[name], model.primary_keys[name])
        quick = passes(checks.keys_repeat(star[name], model.primary_keys[name]), "keys", "primary_key_repeats", name)
        parts.append((quick, count_rows(repeats, "observed").select(
            F.lit("keys").alias("family"), F.lit("primary_key_repeats").alias("check"),
            F.lit(name).alias("table_name"), "observed", (F.col("observed") == 0).alias("passed"))))
    for child, fks in ((f.table, model.fact_foreign_keys), (model.bridge.table, model.bridge_foreign_keys)):
        for fk in fks:
            keys = star[child], fk.column, star[fk.parent_table], fk.parent_key
            quick = passes(checks.keys_missing(*keys), "relations", f"orphans_{fk.column}", child)
            parts.append((quick, checks.orphan_count(*keys).select(
                F.lit("relations").alias("family"), F.lit(f"orphans_{fk.column}").alias("check"),
                F.lit(child).alias("table_name"), F.col("orphans").alias("observed"),
                (F.col("orphans") == 0).alias("passed"))))
    volume = dedup.duplicate_volume(star.fact, identity(star), f.date_key)
    parts.append((None, volume.select(
        F.lit("duplicates").alias("family"), F.lit("same_day_excess").alias("check"), F.lit(f.table).alias("table_name"),
        F.col("excess").alias("observed"), (F.col("excess") == 0).alias("passed"))))
    unknown = temporal.unknown_date_count(star.fact, f.date_key, model.calendar.sentinel)
    parts.append((None, unknown.select(
        F.lit("time").alias("family"), F.lit("unknown_dates").alias("check"), F.lit(f.table).alias("table_name"),
        F.col("count").alias("observed"), (F.col("count") == 0).alias("passed"))))
    parts.append((None, count_rows(anomalies(star), "observed").select(
        F.lit("time").alias("family"), F.lit("anomalous_days").alias("check"), F.lit(f.table).alias("table_name"),
        "observed", (F.col("observed") == 0).alias("passed"))))
    columns = ["family", "check", "table_name", F.col("observed").cast("long"), "passed"]
    return [(quick.select(*columns) if quick is not None else None, exact.select(*columns)) for quick, exact in parts]


def run_quality_report(star: Star, path: str) -> DataFrame:
    """Run the quality checks side by side and write their rows (one per check) to ``path``."""
    spark = star.fact.sparkSession
    parts = quality_parts(star)

    def observed(part: tuple[DataFrame | None, DataFrame]) -> Row:
        quick, exact = part
        row = quick.first() if quick is not None else None
        return row if row is not None and row.passed else exact.first()

    with ThreadPoolExecutor(max_workers=8) as pool:
        rows = list(pool.map(observed, parts))
    spark.createDataFrame(rows, parts[0][1].schema).coalesce(1).write.parquet(path)
    return spark.read.parquet(path)
