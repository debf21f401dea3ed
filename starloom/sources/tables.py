"""Source tables: declared schemas and full scans.

Sources are read with their declared schema, never inferred, so a changed
file fails fast instead of silently changing types.  Only the columns an
operator uses are read: Catalyst prunes the scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()
_DEC = T.DecimalType(38, 18)


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


JOB_POSTINGS = _schema(
    ("job_id", _L, True),
    ("company_id", _L, True),
    ("job_title_short", _S, True),
    ("job_title", _S, True),
    ("job_location", _S, True),
    ("job_via", _S, True),
    ("job_schedule_type", _S, True),
    ("job_work_from_home", _B, True),
    ("search_location", _S, True),
    ("job_posted_date", _TS, True),
    ("job_no_degree_mention", _B, True),
    ("job_health_insurance", _B, True),
    ("job_country", _S, True),
    ("salary_rate", _S, True),
    ("salary_year_avg", _DEC, True),
    ("salary_hour_avg", _DEC, True),
    ("ingested_at", _TS, True),
)

COMPANIES = _schema(
    ("company_id", _L, True),
    ("name", _S, True),
    ("link", _S, True),
    ("link_google", _S, True),
    ("thumbnail", _S, True),
)

SKILLS = _schema(("skill_id", _L, True), ("skills", _S, True), ("type", _S, True))

JOB_SKILLS = _schema(("job_id", _L, True), ("skill_id", _L, True))

SKILL_LINK_FEED = _schema(("job_id", _L, True), ("skill_id", _L, True), ("ingested_at", _TS, True))

COMPANY_UPDATES = _schema(
    ("company_id", _L, True),
    ("name", _S, True),
    ("link", _S, True),
    ("link_google", _S, True),
    ("thumbnail", _S, True),
    ("updated_at", _TS, True),
    ("is_deleted", _B, True),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "job_postings": JOB_POSTINGS,
    "companies": COMPANIES,
    "skills": SKILLS,
    "job_skills": JOB_SKILLS,
    "skill_link_feed": SKILL_LINK_FEED,
    "company_updates": COMPANY_UPDATES,
}

# Columns of a posting except its id and arrival time: what makes two raw postings equal.
POSTING_ATTRIBUTES = [f.name for f in JOB_POSTINGS.fields if f.name not in ("job_id", "ingested_at")]


def table_path(source_dir: str, table: str) -> str:
    """Location of a source table in a folder holding one ``<table>.parquet`` per table."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def source_version(spark: SparkSession, source_dir: str) -> tuple:
    """Name, size and time of every file of the source tables; it changes when a table does."""
    found = []
    for table in SOURCE_SCHEMAS:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(source_dir, table))
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if files.exists(path):
            found += [(str(f.getPath()), f.getLen(), f.getModificationTime()) for f in files.listStatus(path)]
    return tuple(sorted(found))


def scan_table(spark: SparkSession, location: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table in full, with its declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(location)


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A source table of ``source_dir`` with its declared schema."""
    return scan_table(spark, table_path(source_dir, table), SOURCE_SCHEMAS.get(table))


def read_sources(spark: SparkSession, source_dir: str, tables=None) -> dict[str, DataFrame]:
    names = tables or ["job_postings", "companies", "skills", "job_skills"]
    return {t: read_source(spark, source_dir, t) for t in names}
