"""Helpers for reading and writing Parquet tables and creating small DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hotcells.runtime import core_count
from hotcells.sources.folders import Folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def parallelize_scan(df: DataFrame) -> DataFrame:
    """Increase the parallelism of a Parquet scan to roughly one task per core.

    A scan cannot split a row group. When that would leave cores idle, several tasks read each
    group and keep disjoint shards of its rows, which is cheaper than a shuffle. Scans with enough
    partitions are returned unchanged. Use this before work that costs far more per row than a read.
    """
    num_cores = core_count(df.sparkSession)
    num_nonempty_partitions = len(
        df.select(F.spark_partition_id()).distinct().head(num_cores)
    )
    num_shards = num_cores // (num_nonempty_partitions or num_cores)
    if num_shards == 1:
        return df
    shards = (
        df.where(f"_metadata.row_index % {num_shards} = {i}") for i in range(num_shards)
    )
    return reduce(DataFrame.union, shards)


def create_small_df(
    spark: SparkSession, columns: Sequence[np.ndarray], schema: str
) -> DataFrame:
    """Create a small DataFrame from column arrays, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(pa.table(list(columns), names=struct.names), struct)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
    return spark.sql(
        f"SELECT row.* FROM (SELECT CAST(NULL AS struct<{schema}>) AS row) LIMIT 0"
    )


def write_partitioned(df: DataFrame, path: str, cols: Sequence[str] = ()) -> None:
    """Atomically write a new table partitioned by ``cols``, rebalanced into evenly sized files."""
    with Folder(df.sparkSession, path).publishing() as staging_dir:
        df.hint("rebalance", *cols).write.partitionBy(*cols).parquet(staging_dir.path)


def with_record_key(df: DataFrame) -> DataFrame:
    """Add ``record_key``, a hash of each row's Parquet file name, file size and row index.

    The key distinguishes exact duplicates and is independent of scan partitioning, so random draws
    seeded with it are independent per row and reproducible on any cluster.
    """
    metadata_cols = "_metadata.file_name, _metadata.file_size, _metadata.row_index"
    return df.withColumn("record_key", F.expr(f"xxhash64({metadata_cols})"))


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Fail fast with a ``ValueError`` listing all missing columns. Matching is case-insensitive."""
    existing_cols = {column.lower() for column in df.columns}
    missing_cols = [name for name in required_cols if name.lower() not in existing_cols]
    if missing_cols:
        raise ValueError(f"missing columns {missing_cols}; found {df.columns}")
