"""Spark runtime utilities: session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from kerbstone.filesystem import SharedPath
from kerbstone.schema import TableSpec, group_by_dependency_level

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
MIN_TASK_ROWS = 50_000

# Fraction of Spark's storage memory that concurrent jobs may use for caching.
CACHE_SHARE = 0.5

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("kerbstone")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory for intermediate data, which must survive executor loss.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only local mode may fall back to
    a local temporary directory, which is deleted when the process exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="kerbstone-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a uniquely named shared directory that is deleted when the application exits."""
    scratch_dir = (
        SharedPath(spark, get_shared_dir(spark))
        / f"kerbstone-{label}-{uuid.uuid4().hex}"
    )
    scratch_dir.make_temporary_folder()
    return str(scratch_dir)


def coalesce_by_row_count(rows: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce a DataFrame of at most ``max_rows`` narrow rows to avoid writing small files."""
    return rows.coalesce(max_rows // MIN_TASK_ROWS + 1)


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint, preserving partitioning and ordering."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as scratch Parquet, so reads of large results can prune columns."""
    path = f"{create_scratch_dir(rows.sparkSession, label)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block and unpersist on exit."""
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()


def max_jobs_in_memory(spark: SparkSession, cached_bytes: int) -> int:
    """Return how many concurrent jobs caching ``cached_bytes`` each fit in memory (at least 1)."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_memory = sum(executor.totalOnHeapStorageMemory() for executor in executors)
    return max(int(CACHE_SHARE * storage_memory) // max(cached_bytes, 1), 1)


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run ``job`` for each item in a thread pool, so that independent jobs share the cluster."""
    with ThreadPoolExecutor(min(max_workers, MAX_CONCURRENT_JOBS)) as pool:
        # Wrapping per item gives each thread its own copy of the job group and other properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_in_dependency_order(
    spark: SparkSession, job: Callable[[TableSpec], object], specs: Iterable[TableSpec]
) -> None:
    """Run ``job`` for each table, completing parent tables before their children."""
    for level in group_by_dependency_level(specs):
        run_concurrently(spark, job, level)
