"""Merging the many small files of frequent loads into few, while readers go on.

Every increment adds a folder of its own to the fact and to the bridge.
Compaction rewrites such loose folders into one folder per posting month, with
no more files than the month's size asks for.  A bridge row belongs to the
month of its posting.  Months that gained no rows since the last compaction
keep their files.

The new files are compared with the old ones and then published in one step:
a reader has either all old files or all new ones, and a run that stops before
that changes nothing.  The replaced files stay until the caller removes them,
once no reader of the former version is left.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.keys import (
    packed_parts, with_block_value, with_packed_value, write_block_values, write_packed_values)
from starloom.plans.star import Star, key_marks, open_warehouse
from starloom.session import scratch_scope
from starloom.sources.layout import month_of_date_key
from starloom.sources.warehouse import as_list, publish, read_table

FILE_BYTES = 128 << 20
MONTH = "file_month"
DAY = "arrival_day"
_FOLDER = "__folder"
_FILE = "__file"


@dataclass
class Content:
    """What a month of a table holds, comparable whatever the order and the files of its rows."""

    rows: int = 0
    hash_sum: int = 0
    hash_xor: int = 0
    folders: int = field(default=0, compare=False)

    def __add__(self, other: Content) -> Content:
        return Content(self.rows + other.rows, self.hash_sum + other.hash_sum, self.hash_xor ^ other.hash_xor,
                       self.folders + other.folders)


def subfolders(spark: SparkSession, path: str, column: str) -> list[str]:
    """Folders of a table written with ``partitionBy(column)``; none if the table is empty."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{column}=*")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(f.getPath()) for f in files.globStatus(pattern) or [])


def files_and_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    """Number and total size of the files under a path."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    summary = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(folder)
    return summary.getFileCount(), summary.getLength()


def _month_of(folder: str) -> int | None:
    name, _, value = folder.rsplit("/", 1)[-1].partition("=")
    return int(value) if name == MONTH else None


def _contents(rows: DataFrame, columns: list[str]) -> dict[int, Content]:
    """Content per month; ``rows`` name their month and folder."""
    # The hash passes over NULLs, so where they stand is hashed as well.
    value = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])
    per_folder = rows.groupBy(MONTH, _FOLDER).agg(
        F.count(F.lit(1)).alias("n"), F.sum(value.cast("decimal(38,0)")).alias("s"), F.bit_xor(value).alias("x"))
    per_month = per_folder.groupBy(MONTH).agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.bit_xor("x").alias("x"),
                                              F.count(F.lit(1)).alias("folders"))
    return {r[MONTH]: Content(r.n, int(r.s), r.x, r.folders) for r in per_month.collect()}


def _write_months(rows: DataFrame, files: dict[int, int], key: str, order: list[str], path: str) -> dict[int, str]:
    """Write ``rows`` in one folder per month with so many files each; return the folders."""
    spark = rows.sparkSession
    first, total = {}, 0
    for month, count in sorted(files.items()):
        first[month] = total
        total += count
    plan = F.create_map(*[F.lit(x) for month, count in files.items() for x in (month, first[month] * 2**31 + count)])
    place = F.element_at(plan, F.col(MONTH)).cast("long")
    # One task and file per part of a month, however unequal the months are.
    number = F.shiftright(place, 31) + F.pmod(F.xxhash64(key), place.bitwiseAND(2**31 - 1))
    placed = rows.withColumn(_FILE, number.cast("int")).repartitionById(total, F.col(_FILE)).drop(_FILE)
    placed.sortWithinPartitions(MONTH, *order).write.partitionBy(MONTH).parquet(path)
    return {_month_of(folder): folder for folder in subfolders(spark, path, MONTH)}


def _compact_table(spark: SparkSession, paths: list[str], schema: StructType, with_month: Callable[[DataFrame], DataFrame],
                   key: str, order: list[str], folder: str, file_bytes: int) -> tuple[list[str], list[tuple]]:
    """New folders of a table, and per rewritten month its rows, the folders that held them and its files."""
    columns = schema.names

    def read(folders: list[str]) -> DataFrame:
        place = F.regexp_extract(F.input_file_name(), "^(.*)/[^/]*$", 1)
        return with_month(read_table(spark, folders, schema).withColumn(_FOLDER, place))

    settled = {_month_of(p): p for p in paths if _month_of(p) is not None}
    loose = [p for p in paths if p not in settled.values()]
    before = _contents(read(loose), columns) if loose else {}
    if not before:
        return paths, []
    again = [settled[month] for month in before if month in settled]
    for month, content in (_contents(read(again), columns) if again else {}).items():
        before[month] += content
    size = sum(files_and_bytes(spark, p)[1] for p in loose + again) / sum(c.rows for c in before.values())
    source, written = read(loose + again).drop(_FOLDER), {}
    files = {month: max(1, int(content.rows * size / file_bytes)) for month, content in before.items()}
    # Merged rows take less space than small files do, so a month may turn out to need fewer files.
    while files:
        written |= _write_months(source, files, key, order, f"{folder}-{uuid.uuid4().hex}")
        sizes = {month: files_and_bytes(spark, written[month]) for month in files}
        files = {month: -(-size // file_bytes) for month, (count, size) in sizes.items() if count > -(-size // file_bytes)}
        if files:
            source = read_table(spark, [written[m] for m in files], schema)
            source = with_month(source)
    after = _contents(read(list(written.values())), columns)
    if after != before:
        raise RuntimeError(f"compaction changed rows of {folder.rsplit('/', 1)[-1]}; nothing was published")
    report = [(month, content.rows, content.folders, files_and_bytes(spark, written[month])[0])
              for month, content in sorted(before.items())]
    return [p for month, p in settled.items() if month not in written] + list(written.values()), report


def compact_star(star: Star, file_bytes: int = FILE_BYTES) -> tuple[Star, DataFrame]:
    """Merge the files of fact and bridge and publish them; return the star and one row per rewritten month.

    ``increments`` counts the folders that held a month's rows before.  A star
    without loose folders is returned as it is, with an empty report.
    """
    spark, f, b = star.fact.sparkSession, star.model.fact, star.model.bridge
    folder = f"{star.root.rstrip('/')}/compacted/{uuid.uuid4().hex}"
    month = month_of_date_key(f.date_key)

    @cache
    def months() -> tuple[DataFrame, DataFrame]:
        return write_block_values(star.fact.select(f.key, month.alias(MONTH)), f.key, MONTH)

    jobs = {f.table: (lambda rows: rows.withColumn(MONTH, month), f.key, [f.date_key, f.key]),
            b.table: (lambda rows: with_block_value(rows, months(), b.fact_key, MONTH), b.fact_key,
                      [b.fact_key, b.member_key])}
    changed, report = {}, []
    with scratch_scope(spark):
        for table, (with_month, key, order) in jobs.items():
            folders, rewritten = _compact_table(spark, as_list(star.paths[table]), star[table].schema, with_month, key,
                                                order, f"{folder}/{table}", file_bytes)
            if rewritten:
                changed[table] = folders
                report += [(table, *row) for row in rewritten]
    if changed:
        publish(spark, star.root, star.paths | changed, keep_marks=True)
        star = open_warehouse(spark, star.root, star.model, {name: df.schema for name, df in star.tables.items()})
    return star, spark.createDataFrame(
        report, "table_name string, month int, row_count long, increments long, data_files long")


def publish_by_arrival(star: Star, postings: DataFrame, root: str, job_id: str = "job_id",
                       arrival: str = "ingested_at") -> tuple[Star, str]:
    """Publish ``star`` under ``root`` with a folder of fact and bridge rows per day of arrival.

    The result is what daily loads leave behind.  Bridge rows arrive with their
    posting.  Returns the star and the folder that holds all of its increments.
    """
    spark, f, b = star.fact.sparkSession, star.model.fact, star.model.bridge
    folder = f"{root.rstrip('/')}/increments/{uuid.uuid4().hex}"
    arrived = postings.groupBy(F.col(job_id).alias(f.business_key)).agg(F.unix_date(F.min(arrival).cast("date")).alias(DAY))
    keys, paths = {f.table: f.key, b.table: b.fact_key}, {}
    with scratch_scope(spark):
        days = write_packed_values(star.fact.select(f.business_key, f.key).join(arrived, f.business_key), f.key, DAY)
        # Both tables lie in the order of posting days, so a task has few arrival days: rows are written from where they lie.
        for part in packed_parts(days):
            for table, key in keys.items():
                rows = with_packed_value(star[table], key, part, DAY).withColumn(DAY, F.date_from_unix_date(DAY))
                rows.write.mode("append").partitionBy(DAY).parquet(f"{folder}/{table}")
    for table in keys:
        paths[table] = subfolders(spark, f"{folder}/{table}", DAY) or star.paths[table]
    marks = {name: f"{folder}/{value}" for name, value in key_marks(star.key_max).items()}
    publish(spark, root, star.paths | paths | marks)
    schemas = {name: df.schema for name, df in star.tables.items()}
    return open_warehouse(spark, root, star.model, schemas), folder
