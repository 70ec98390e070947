"""Where jobs write: tables and lineage cuts go under the shared folder the
session names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
P = ParamSpec("P")
_steps: ContextVar[list[str] | None] = ContextVar("intermediate tables of the running job", default=None)


def work_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A cluster must name one. A session whose driver and executors are one
    process gets a temporary folder where none is set.
    """
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="conntrail-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"set {CHECKPOINT_KEY} to a folder that every executor can reach; "
            "jobs write their tables and lineage cuts there"
        )
    return str(path).rstrip("/")


def table_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A stable location for a named output table.

    With ``source`` (the input folder) the location is also keyed by the
    input, so the same job on two inputs keeps two tables while a rerun on
    the same input replaces its earlier version.
    """
    if source is None:
        return f"{work_dir(spark)}/tables/{name}"
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/tables/{name}/input={digest}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh location for an intermediate table of this run."""
    return f"{work_dir(spark)}/scratch/{name}-{uuid.uuid4().hex}"


@contextmanager
def passing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query run inside once it ends.

    Without this they stay on the executors' disks until the driver happens to
    collect garbage. Meant for plans that run once: a second run of the same
    DataFrame would have to compute its shuffles again.
    """
    before = spark.conf.get(CLEANUP_KEY, None)
    spark.conf.set(CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP_KEY)
        else:
            spark.conf.set(CLEANUP_KEY, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh Parquet table and read it back.

    This cuts the lineage so that a lost executor, or a second pass such as a
    model fit, re-reads stored rows instead of recomputing the whole plan.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    if (steps := _steps.get()) is not None:
        steps.append(path)
    with passing_shuffles(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)


def keep_only_result(job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Store the DataFrame that ``job`` returns and remove the intermediate tables it made.

    For jobs whose result is much smaller than what they store on the way. The
    job runs when it is called; only tables that ``materialize`` wrote during
    this call are removed. Jobs can be nested.
    """
    @wraps(job)
    def run(*args: P.args, **options: P.kwargs) -> DataFrame:
        steps: list[str] = []
        outer = _steps.set(steps)
        try:
            result = job(*args, **options)
            spark = result.sparkSession
            path = scratch_path(spark, job.__name__)
            with passing_shuffles(spark):
                result.write.parquet(path)
        finally:
            _steps.reset(outer)
        for step in steps:
            folder = spark._jvm.org.apache.hadoop.fs.Path(step)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        if (above := _steps.get()) is not None:
            above.append(path)
        return spark.read.parquet(path)

    return run
