"""Session helpers: the shared work folder and a recommended session."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Folders of intermediate data made inside the innermost open scratch scope.
_SCRATCH: ContextVar[list[str] | None] = ContextVar("starloom_scratch", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can read and write, as the cluster names it.

    It is ``spark.checkpoint.dir``; a folder given to
    ``SparkContext.setCheckpointDir`` is accepted too.  Intermediate tables,
    checkpoints and published warehouses of the convenience jobs live under it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master == "local" or sc.master.startswith("local["):
        # A local session runs every task in this process, so a fresh local folder is shared by all of them.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
    )


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never used folder under the shared folder."""
    return f"{shared_dir(spark)}/starloom/{label}-{uuid.uuid4().hex}"


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for intermediate data, removed when the enclosing :func:`scratch_scope` ends."""
    path = new_work_dir(spark, label)
    paths = _SCRATCH.get()
    if paths is not None:
        paths.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[list[str]]:
    """Remove, at the end, the intermediate folders made inside the block.

    Use it around work whose results are written before the block ends, so
    that nothing still reads the intermediate data.  Only folders this run
    made are removed.
    """
    paths: list[str] = []
    token = _SCRATCH.set(paths)
    try:
        yield paths
    finally:
        _SCRATCH.reset(token)
        for path in paths:
            remove_folder(spark, path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this library made, on whatever file system holds it."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def build_session(master: str | None = None, app_name: str = "starloom") -> SparkSession:
    """A session configured the way the jobs expect to run.

    Adaptive execution re-plans joins from runtime sizes and splits skewed
    partitions; timestamps stay without time zone so no day ever shifts.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
