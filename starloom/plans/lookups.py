"""The star laid out for lookups by key.

Parquet has no indexes, so the order of rows decides how much a lookup reads.
The fact has one folder per posting month, with rows in the order of companies
inside: a month's postings lie in one folder, a company's in a few row groups
of each.  The bridge is cut into files by ranges of the posting key and ordered
by skill inside each file: a posting's links lie in one file, a skill's in a
narrow stretch of every file.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.common import count_rows, union_all
from starloom.plans.star import Star, open_warehouse
from starloom.sources.layout import month_of_date_key, write_clustered, write_crossed
from starloom.sources.warehouse import publish

MONTH = "posted_month"
FEWEST_FILES = 16
ROWS_PER_FILE = 5_000_000


def publish_lookup_layout(star: Star) -> Star:
    """Write the fact and the bridge of ``star`` for lookups; publish and return a star that reads them.

    It is published beside ``star``, whose own tables stay as they are.  Its
    fact has the additional column ``posted_month``.
    """
    spark, f, b = star.fact.sparkSession, star.model.fact, star.model.bridge
    root = f"{star.root.rstrip('/')}/lookups"
    folder = f"{root}/{uuid.uuid4().hex}"
    paths = {name: f"{folder}/{name}" for name in (f.table, b.table)}
    write_clustered(star.fact, paths[f.table], MONTH, month_of_date_key(f.date_key), ["company_key"], tie_breaker=f.key)
    files = max(FEWEST_FILES, -(-count_rows(star.bridge).first()[0] // ROWS_PER_FILE))
    write_crossed(star.bridge, paths[b.table], b.fact_key, b.member_key, files)
    publish(spark, root, star.paths | paths)
    schemas = {b.table: star.bridge.schema}
    if star.fact.isEmpty():
        schemas[f.table] = star.fact.schema
    return open_warehouse(spark, root, star.model, schemas)


def _lookup_sizes(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """The report's rows for one table, which is scanned once for all of its keys."""
    keys = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("key")) for c in columns]))
    sizes = df.select(keys.alias("k")).groupBy("k.column_name", "k.key").agg(F.count(F.lit(1)).alias("rows"))
    found = sizes.groupBy("column_name").agg(
        F.count("key").alias("members"), F.sum("rows").alias("row_count"), F.max("rows").alias("largest_lookup"))
    # A key of an empty table is listed too.
    listed = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return listed.join(found, "column_name", "left").fillna(0).select(
        F.lit(table).alias("table_name"), "column_name", "members", "row_count", "largest_lookup")


def lookup_report(star: Star) -> DataFrame:
    """For every foreign key of fact and bridge: its members, the table's rows and the rows of its largest lookup."""
    model = star.model
    return union_all([
        _lookup_sizes(star.fact, model.fact.table, [fk.column for fk in model.fact_foreign_keys]),
        _lookup_sizes(star.bridge, model.bridge.table, [fk.column for fk in model.bridge_foreign_keys])])
