"""Reading an arriving feed as a stream, and remembering which batches are published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloom.sources.warehouse import is_published, published_tables

BATCH_MARK = "_batch"
# Each batch has costs of its own, so its size follows from the data and not from how many files deliver it.
BATCH_BYTES = 512 << 20


def feed_location(source_dir: str, table: str) -> str:
    """Where new files of ``table`` arrive.

    The pattern matches a folder of arriving ``<table>.parquet`` parts as well
    as a single ``<table>.parquet`` file (a stream source needs a folder or a
    pattern, not a file).
    """
    return f"{source_dir.rstrip('/')}/{table}.parque[t]"


def read_feed(spark: SparkSession, location: str, schema: T.StructType, files_per_batch: int = 1,
              bytes_per_batch: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving at ``location``, oldest first.

    With ``bytes_per_batch`` a batch takes as many waiting files as fit in that
    size (at least one), whatever their number.
    """
    limit = ("maxFilesPerTrigger", files_per_batch) if bytes_per_batch is None else ("maxBytesPerTrigger", bytes_per_batch)
    return spark.readStream.schema(schema).option(*limit).option("latestFirst", "false").parquet(location)


def last_published_batch(spark: SparkSession, root: str) -> int:
    """The id of the last micro-batch whose result is published under ``root``, or -1."""
    marks = published_tables(spark, root).get(BATCH_MARK) if is_published(spark, root) else None
    if not marks:
        return -1
    return int(marks[0].rsplit("/", 1)[-1])
