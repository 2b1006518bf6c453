"""Helpers for running Arrow functions over text data with bounded memory."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 4 * 2**20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def slice_batches[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Rows],
) -> Iterator[Rows]:
    """Split batches into slices of up to about ``SLICE_BYTES``; a larger row gets its own slice."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > 1.25 * SLICE_BYTES:
            yield from slice_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
        elif len(batch):
            yield batch


def cache_per_worker[Tool](
    spark: SparkSession, build: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Broadcast the ``build`` factory and its captured data, whose size the caller must bound.

    Returns a getter for use inside tasks. It calls ``build`` once per Python worker and reuses the
    instance, including any memoized state, across the tasks of a stage.
    """
    broadcast_cache = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get_or_create() -> Tool:
        if "tool" not in broadcast_cache.value:
            broadcast_cache.value["tool"] = pickle.loads(
                broadcast_cache.value["build"]
            )()
        return broadcast_cache.value["tool"]

    return get_or_create


def make_arrow_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create a UDF from a function that maps an Arrow array to an array of the same length."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(func, slice_batches(batches))

    return F.arrow_udf(apply, return_type)


def map_slices(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each batch slice of ``df``. It may return any number of rows."""
    return map_partitions(df, lambda slices: map(func, slices), schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_slices`, but ``func`` takes an iterator and can keep state across slices."""
    return df.mapInArrow(lambda batches: func(slice_batches(batches)), schema)


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit the JVM's Arrow batch size, unless the session already configures it.

    Intended for jobs, which own their session. Operators never change a setting permanently.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(SLICE_BYTES))
