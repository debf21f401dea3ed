"""Keeping the company master list current from its change feed.

The company list is a published table (see :mod:`starloom.sources.warehouse`):
every merge reads the current version, writes the next one to a new folder and
publishes it, so readers never see a half-applied batch and a rerun of the same
changes gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starloom.operators import changes
from starloom.session import scratch_scope
from starloom.sources.warehouse import is_published, publish, published_tables, read_table

COMPANY_COLUMNS = ["name", "link", "link_google", "thumbnail"]
HISTORY_ATTRIBUTES = {
    "company_name": "name",
    "company_link": "link",
    "company_link_google": "link_google",
    "company_thumbnail": "thumbnail",
}
STATE = "company_state"
HISTORY = "company_history"
APPLIED = "applied_changes"


def _current(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    path = published_tables(spark, root).get(table) if is_published(spark, root) else None
    return read_table(spark, path) if path else None


def _write_version(spark: SparkSession, root: str, table: str, df: DataFrame,
                   marks: dict[str, str] | None = None) -> DataFrame:
    version_id = uuid.uuid4().hex
    path = f"{root.rstrip('/')}/{table}/{version_id}"
    df.write.parquet(path)
    tables = {table: path}
    tables.update({name: f"{path}/{value}" for name, value in (marks or {}).items()})
    publish(spark, root, tables, version_id, keep_marks=True)
    return spark.read.parquet(path)


def current_state(spark: SparkSession, root: str) -> DataFrame:
    """The published company state (tombstones included)."""
    return _current(spark, root, STATE)


def upsert_companies(spark: SparkSession, companies: DataFrame, updates: DataFrame, root: str,
                     marks: dict[str, str] | None = None) -> DataFrame:
    """Merge ``updates`` into the company list kept under ``root``; return the companies present.

    The first merge starts from ``companies``.  The stored state keeps removed
    companies as tombstones, so a late, older change cannot revive them.
    """
    state = _current(spark, root, STATE)
    if state is None:
        state = changes.start_state(companies, "company_id", COMPANY_COLUMNS)
    merged = changes.merge_latest(state, updates, "company_id", COMPANY_COLUMNS)
    stored = _write_version(spark, root, STATE, merged, marks)
    return changes.present(stored)


def company_history(spark: SparkSession, companies: DataFrame, updates: DataFrame, root: str) -> DataFrame:
    """Merge ``updates`` into the type-2 company history kept under ``root``.

    The merged changes are kept beside the history, so that batches may arrive
    in any order: a company with a late change has its history merged anew.
    """
    history = _current(spark, root, HISTORY)
    applied = published_tables(spark, root).get(APPLIED, []) if history is not None else []
    updates = updates.select("company_id", "updated_at", changes.DELETED, *COMPANY_COLUMNS).distinct()
    merging = updates
    if history is None:
        history = changes.start_history(companies, "company_id", HISTORY_ATTRIBUTES, "company_key")
    if applied:
        history, merging = changes.rewind_for_late_changes(
            history, updates, read_table(spark, applied), "company_id", "company_key")
    version_id = uuid.uuid4().hex
    log, path = f"{root.rstrip('/')}/{APPLIED}/{version_id}", f"{root.rstrip('/')}/{HISTORY}/{version_id}"
    updates.write.parquet(log)
    with scratch_scope(spark):
        changes.merge_history(history, merging, "company_id", HISTORY_ATTRIBUTES, "company_key").write.parquet(path)
    publish(spark, root, {HISTORY: path, APPLIED: [*applied, log]}, version_id, keep_marks=True)
    return spark.read.parquet(path)
