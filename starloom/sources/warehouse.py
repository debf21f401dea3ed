"""Warehouse storage: typed table declarations, writes and atomic publishing.

Parquet tables cannot be updated in place, and overwriting a folder that a
job is reading destroys it.  So every build writes its tables into a new
folder, and a build becomes visible only when a small manifest naming all of
its tables is committed under ``<root>/_published``.  Readers take the newest
manifest; a failed or stopped build leaves no manifest and changes nothing.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.model import FLAG, StarModel

MANIFESTS = "_published"


def warehouse_schemas(model: StarModel) -> dict[str, T.StructType]:
    """Typed schema of every warehouse table; keys are NOT NULL."""
    L, S, B, I, D = T.LongType(), T.StringType(), T.BooleanType(), T.IntegerType(), T.DateType()
    dec = T.DecimalType(38, 18)
    out: dict[str, T.StructType] = {}
    cal = model.calendar
    p = cal.prefix
    cal_fields = [(f"{p}_key", I), (p, D), (f"{p}_year", I), (f"{p}_month", I), (f"{p}_month_name", S),
                  (f"{p}_day", I), (f"{p}_day_of_year", I), (f"{p}_weekday_name", S),
                  (f"{p}_calendar_week", I), (f"{p}_formatted_date", S), (f"{p}_quartal", S),
                  (f"{p}_year_quartal", S), (f"{p}_year_month", S), (f"{p}_year_calendar_week", S),
                  (f"{p}_weekend", S), (f"{p}_american_holiday", S), (f"{p}_period", S),
                  (f"{p}_cw_start", D), (f"{p}_cw_end", D), (f"{p}_month_start", D), (f"{p}_month_end", D)]
    out[cal.table] = T.StructType([T.StructField(n, t, False) for n, t in cal_fields])
    for d in model.conformed:
        out[d.table] = T.StructType(
            [T.StructField(d.key, L, False)] + [T.StructField(a.name, S, False) for a in d.attributes]
        )
    for d in model.derived:
        fields = [T.StructField(d.key, L, False)]
        for a in d.attributes:
            fields.append(T.StructField(a.name, B if a.kind == FLAG else S, False))
            if a.label:
                fields.append(T.StructField(a.label[0], S, False))
        out[d.table] = T.StructType(fields)
    f = model.fact
    fact_fields = [T.StructField(f.key, L, False)]
    fact_fields += [T.StructField(col, L, False) for col, _ in f.passthrough]
    fact_fields += [T.StructField(model.derived_by_table(t).key, L, False) for t in f.lookups]
    fact_fields += [T.StructField(f.date_key, I, False)]
    fact_fields += [T.StructField(m, dec, True) for m in f.measures]
    out[f.table] = T.StructType(fact_fields)
    b = model.bridge
    out[b.table] = T.StructType(
        [T.StructField(b.key, L, False), T.StructField(b.fact_key, L, False), T.StructField(b.member_key, L, False)]
    )
    return out


def conform_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the declared columns in declared order (an ``INSERT ... SELECT``)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_table(df: DataFrame, path: str, schema: T.StructType | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` (cast to ``schema`` when given) to ``path``; return the table as read back."""
    out = conform_to(df, schema) if schema is not None else df
    out.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(out.schema).parquet(path)


def as_list(paths: str | list[str]) -> list[str]:
    """A table's folders as a list (a table may consist of several folders)."""
    return [paths] if isinstance(paths, str) else list(paths)


def publish(spark: SparkSession, root: str, tables: dict[str, str | list[str]], build_id: str | None = None,
            keep_marks: bool = False) -> str:
    """Make ``tables`` (name -> folder or folders) the current warehouse under ``root`` in one step.

    A table may consist of several folders, e.g. an initial load and the
    increments appended after it; readers read them together.  Names that start
    with ``_`` are marks, such as the progress of a load; with ``keep_marks``
    those of the build before stay unless ``tables`` has new ones.
    """
    if keep_marks and is_published(spark, root):
        marks = {name: paths for name, paths in published_tables(spark, root).items() if name.startswith("_")}
        tables = marks | tables
    build_id = build_id or uuid.uuid4().hex
    stamp = time.time_ns()
    rows = [(name, path, build_id, stamp) for name, paths in tables.items() for path in as_list(paths)]
    manifest = spark.createDataFrame(
        rows, "table_name string, path string, build_id string, published_at long"
    )
    manifest.coalesce(1).write.json(f"{root.rstrip('/')}/{MANIFESTS}/{stamp:020d}-{build_id}")
    return build_id


def _newest_manifest(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest committed manifest; None if there is none, while errors of the file system are raised."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{MANIFESTS}/*/part-*")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    # Folder names begin with the time of publishing.
    return max((str(f.getPath().getParent()) for f in files or []), default=None)


def is_published(spark: SparkSession, root: str) -> bool:
    """Whether anything was ever published under ``root``."""
    return _newest_manifest(spark, root) is not None


def published_tables(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Name -> folders of the newest published build under ``root``."""
    newest = _newest_manifest(spark, root)
    if newest is None:
        raise FileNotFoundError(f"no published warehouse under {root}")
    rows = spark.read.schema("table_name string, path string, build_id string, published_at long").json(newest).select(
        "table_name", "path").collect()
    out: dict[str, list[str]] = {}
    for r in rows:
        out.setdefault(r.table_name, []).append(r.path)
    return {name: sorted(paths) for name, paths in out.items()}


def read_table(spark: SparkSession, paths: str | list[str], schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*as_list(paths))


def read_tables(spark: SparkSession, tables: dict[str, str | list[str]],
                schemas: dict[str, T.StructType] | None = None) -> dict[str, DataFrame]:
    return {name: read_table(spark, paths, (schemas or {}).get(name)) for name, paths in tables.items()}


def create_warehouse(spark: SparkSession, model: StarModel, location: str, database: str = "warehouse") -> DataFrame:
    """Declare the namespace and the typed, empty warehouse tables if absent.

    Tables are Parquet tables at ``<location>/<table>``.  Parquet does not
    enforce keys or NOT NULL, so the declaration is returned as data and the
    contract check enforces it before every publish.  Returns one row per
    column: table, column, type, nullable and its key role.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location.rstrip('/')}'")
    schemas = warehouse_schemas(model)
    pks = model.primary_keys
    fks = {(model.fact.table, fk.column): fk for fk in model.fact_foreign_keys}
    fks.update({(model.bridge.table, fk.column): fk for fk in model.bridge_foreign_keys})
    rows = []
    for table in model.table_order:
        schema = schemas[table]
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{table} ({cols}) USING parquet "
            f"LOCATION '{location.rstrip('/')}/{table}'"
        )
        for f in schema.fields:
            fk = fks.get((table, f.name))
            role = "primary key" if pks[table] == f.name else (
                f"references {fk.parent_table}.{fk.parent_key}" if fk else "")
            rows.append((table, f.name, f.dataType.simpleString(), f.nullable, role))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, data_type string, nullable boolean, constraint string"
    )
