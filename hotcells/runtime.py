"""Spark runtime utilities: session management and durable storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hotcells.sources.folders import Folder, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Only broadcast tables known to be below this size, either by measurement or by construction.
BROADCAST_LIMIT_BYTES = 64 * 2**20

FREE_SHUFFLE_FILES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Tables owned by the current thread's innermost interim_tables scope.
_interim: ContextVar[dict[DataFrame, TemporaryFolder]] = ContextVar("interim")


def get_spark_session(
    name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, leaving unspecified settings to ``spark-submit``."""
    builder = SparkSession.builder.appName(name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            # By default, each sort and aggregation zeroes a page of up to 64 MB for its first row.
            "spark.buffer.pageSize": "2m",
            "spark.sql.codegen.cache.maxEntries": "1000",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, which is shared by all executors and survives their loss.

    In local mode, fall back to a temporary directory that is deleted on application exit.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    local_temp_dir = Folder(spark, f"file:{tempfile.gettempdir()}")
    sc.setCheckpointDir(
        local_temp_dir.temporary_child(f"hotcells-{uuid.uuid4().hex}").path
    )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory under the shared directory, deleted on application exit."""
    return _create_temp_folder(spark).path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating the lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table and read it back.

    Unlike a :func:`checkpoint`, the result is compact, supports pruning and has a known size. It is
    deleted when the enclosing :func:`interim_tables` scope exits, or otherwise on application exit.
    """
    temp_dir = _create_temp_folder(rows.sparkSession)
    rows.write.parquet(f"{temp_dir.path}/rows")
    table = rows.sparkSession.read.schema(rows.schema).parquet(f"{temp_dir.path}/rows")
    _interim.get({})[table] = temp_dir
    return table


@contextmanager
def interim_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a scope that cleans up its intermediate tables and shuffle files.

    Tables created with :func:`stored` are deleted on exit, and shuffle files as soon as their query
    finishes. Yields a function to retain a result: it materializes the DataFrame, unless this scope
    already owns it, and transfers ownership to the enclosing scope.
    """
    parent_tables, scope_tables = _interim.get({}), {}

    def retain(rows: DataFrame) -> DataFrame:
        table = rows if rows in scope_tables else stored(rows)
        parent_tables[table] = scope_tables.pop(table)
        return table

    token = _interim.set(scope_tables)
    try:
        with session_settings(spark, FREE_SHUFFLE_FILES):
            yield retain
    finally:
        release_tables(*scope_tables)
        _interim.reset(token)


def release_tables(*tables: DataFrame) -> None:
    """Delete tables owned by the current :func:`interim_tables` scope before it exits."""
    for table in tables:
        _interim.get().pop(table).remove()


def core_count(spark: SparkSession) -> int:
    """Return the number of concurrent tasks, as given by Spark's default parallelism."""
    return spark.sparkContext.defaultParallelism


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently to use cores that would otherwise be idle.

    Each step inherits the caller's job group and :func:`interim_tables` scope. Waits for all steps
    to finish, then returns their results in order or raises the first failed step's exception.
    """
    first_step, *remaining_steps = steps
    inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable(step))
            for step in remaining_steps
        ]
        return [first_step(), *(future.result() for future in futures)]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    return Folder(spark, shared_folder(spark)).temporary_child(
        f"hotcells-{uuid.uuid4().hex}"
    )
