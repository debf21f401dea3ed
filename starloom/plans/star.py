"""Build, validate and publish the star, and hand built stars to the reports.

The load runs in dependency order -- calendar, conformed and derived
dimensions, fact, bridge -- and every table is written before the next one
reads it, so every consumer sees the same keys and lineage stays short.  All
nine tables go to a new folder; the contract check runs on what was written;
only a clean build is published (see :mod:`starloom.sources.warehouse`).
"""

from __future__ import annotations

import contextvars
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.model import StarModel, job_postings_model
from starloom.operators.checks import enforce_contract, row_counts
from starloom.operators.common import union_all
from starloom.operators.dimensions import calendar_dimension, conform_dimension, derive_dimension
from starloom.operators.facts import build_bridge, build_fact
from starloom.operators.keys import max_key
from starloom.session import new_work_dir, scratch_scope
from starloom.sources.tables import read_sources, source_version
from starloom.sources.warehouse import load_table, publish, published_tables, read_tables, warehouse_schemas


@dataclass
class Star:
    """The tables of one published build, read from their files."""

    model: StarModel
    root: str
    paths: dict[str, str]
    tables: dict[str, DataFrame] = field(default_factory=dict)
    key_max: dict[str, int] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def fact(self) -> DataFrame:
        return self.tables[self.model.fact.table]

    @property
    def bridge(self) -> DataFrame:
        return self.tables[self.model.bridge.table]

    @property
    def calendar(self) -> DataFrame:
        return self.tables[self.model.calendar.table]

    def with_tables(self, changed: dict[str, str]) -> "Star":
        paths = dict(self.paths)
        paths.update(changed)
        spark = next(iter(self.tables.values())).sparkSession
        return Star(self.model, self.root, paths, read_tables(spark, paths), dict(self.key_max))

    def max_key(self, table: str) -> int:
        """The largest generated key of ``table``, from the manifest when it is recorded there."""
        if table not in self.key_max:
            self.key_max[table] = max_key(self.tables[table], self.model.primary_keys[table])
        return self.key_max[table]


MAX_KEY_MARK = "_max_key."


def generated_key_tables(model: StarModel) -> list[str]:
    """Tables whose keys are generated (and so continue after their maximum)."""
    return [d.table for d in model.derived] + [model.fact.table, model.bridge.table]


def key_marks(key_max: dict[str, int]) -> dict[str, str]:
    """Manifest entries recording the largest key of each table."""
    return {f"{MAX_KEY_MARK}{table}": str(value) for table, value in key_max.items()}


def table_maxima(tables: dict[str, DataFrame], model: StarModel, names: list[str]) -> dict[str, int]:
    """Largest key of each named table, in one job."""
    frames = [tables[n].agg(F.max(model.primary_keys[n]).alias("m")).select(F.lit(n).alias("t"), "m")
              for n in names]
    rows = union_all(frames).collect()
    return {r.t: int(r.m) if r.m is not None else 0 for r in rows}


def build_tables(spark: SparkSession, sources: dict[str, DataFrame], model: StarModel, folder: str,
                 end_mode: str = "day", null_dates: str = "drop") -> dict[str, str]:
    """Write the nine tables of ``model`` under ``folder``; return name -> path.

    ``end_mode`` and ``null_dates`` choose the fact's load window (see
    :func:`starloom.operators.facts.window_condition`).
    """
    schemas = warehouse_schemas(model)
    paths: dict[str, str] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        paths[name] = f"{folder}/{name}"
        return load_table(df, paths[name], schemas[name])

    postings = sources[model.fact.source_table]
    # The dimensions are independent of each other: their jobs run side by side.
    jobs = [(model.calendar.table, lambda: calendar_dimension(spark, model.calendar))]
    jobs += [(spec.table, lambda spec=spec: conform_dimension(sources[spec.source_table], spec, model.text_default))
             for spec in model.conformed]
    jobs += [(spec.table, lambda spec=spec: derive_dimension(postings, spec, model.text_default))
             for spec in model.derived]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        # Each job runs in a copy of this context, so its intermediate folders join the caller's scratch scope.
        runs = [pool.submit(contextvars.copy_context().run, lambda job=job: write(job[0], job[1]())) for job in jobs]
        built = {name: run.result() for (name, _), run in zip(jobs, runs)}
    dims = {spec.table: built[spec.table] for spec in model.derived}
    fact = write(model.fact.table, build_fact(postings, model, dims, end_mode, null_dates))
    write(model.bridge.table, build_bridge(sources[model.bridge.source_table], fact, model))
    return paths


def build_warehouse(spark: SparkSession, sources: dict[str, DataFrame], root: str,
                    model: StarModel | None = None, end_mode: str = "day", null_dates: str = "drop") -> Star:
    """Build the star into a new folder under ``root``, validate it, then publish it.

    Raises :class:`starloom.operators.checks.ContractViolation` and publishes
    nothing if any table breaks its declared constraints.  The same input gives
    identical tables on every run.
    """
    model = model or job_postings_model()
    build_id = uuid.uuid4().hex
    folder = f"{root.rstrip('/')}/builds/{build_id}"
    with scratch_scope(spark):
        paths = build_tables(spark, sources, model, folder, end_mode, null_dates)
    tables = read_tables(spark, paths)
    enforce_contract(tables, model)
    maxima = table_maxima(tables, model, generated_key_tables(model))
    marks = {name: f"{folder}/{value}" for name, value in key_marks(maxima).items()}
    publish(spark, root, {**paths, **marks}, build_id)
    return Star(model, root, paths, tables, maxima)


def open_warehouse(spark: SparkSession, root: str, model: StarModel | None = None,
                   schemas: dict[str, StructType] | None = None) -> Star:
    """The currently published star under ``root``; known ``schemas`` save a look into the files."""
    model = model or job_postings_model()
    published = published_tables(spark, root)
    paths = {name: p for name, p in published.items() if not name.startswith("_")}
    maxima = {name[len(MAX_KEY_MARK):]: int(p[0].rsplit("/", 1)[-1])
              for name, p in published.items() if name.startswith(MAX_KEY_MARK)}
    return Star(model, root, paths, read_tables(spark, paths, schemas), maxima)


def star_row_counts(star: Star) -> DataFrame:
    """``table_name, row_count`` for the nine tables, in load order."""
    return row_counts(star.tables, star.model.table_order).select("table_name", "row_count")


# Stars already built in this application, by source folder and load options, so
# that a session running many reports builds each star once.
_BUILT: dict[tuple, Star] = {}
_LOCK = threading.Lock()


def _cache_key(spark: SparkSession, source_dir: str, *options) -> tuple:
    return (spark.sparkContext.applicationId, source_version(spark, source_dir)) + tuple(options)


def loaded_star(spark: SparkSession, source_dir: str, end_mode: str = "day", null_dates: str = "drop") -> Star:
    """The star built from the raw tables of ``source_dir`` (before any repair).

    Built and published under the shared folder, then reused by the same
    application while the files of the raw tables stay the same.
    """
    key = _cache_key(spark, source_dir, "loaded", end_mode, null_dates)
    with _LOCK:
        star = _BUILT.get(key)
        if star is None:
            root = new_work_dir(spark, "warehouse")
            star = build_warehouse(spark, read_sources(spark, source_dir), root, end_mode=end_mode,
                                   null_dates=null_dates)
            _BUILT[key] = star
        return star


def remember(spark: SparkSession, source_dir: str, label: str, star: Star) -> None:
    with _LOCK:
        _BUILT[_cache_key(spark, source_dir, label)] = star


def recall(spark: SparkSession, source_dir: str, label: str) -> Star | None:
    with _LOCK:
        return _BUILT.get(_cache_key(spark, source_dir, label))
