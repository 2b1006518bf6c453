"""A point table clustered by location, so Parquet min/max statistics act as a spatial index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcells.functions.geometry import z_order
from hotcells.grid import Envelope
from hotcells.sources.folders import Folder

# 24 bits over 360 degrees give a resolution of about two metres.
CURVE_BITS = 24
ROW_GROUP_BYTES = 16 * 2**20


def write_clustered(
    points: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES
) -> None:
    """Atomically write the points in Z-order, leaving their columns and values unchanged.

    Range partitioning sizes files by row count rather than area. The input partition id breaks
    ties, so even a single heavily skewed location is distributed across many tasks.
    """
    limit = 2**CURVE_BITS - 1
    quantized_coords = {
        f"{col}_step": F.expr(
            f"greatest(0, least({limit}, floor(({col} + 180) / 360 * {limit})))"
        )
        for col in ("lon", "lat")
    }
    keyed = points.withColumns(quantized_coords).select(
        *points.columns,
        z_order(*quantized_coords, bits=CURVE_BITS).alias("curve"),
        F.spark_partition_id().alias("origin_partition"),
    )
    clustered = keyed.repartitionByRange(
        "curve", "origin_partition"
    ).sortWithinPartitions("curve")
    with Folder(points.sparkSession, path).publishing() as staging_dir:
        writer = clustered.select(*points.columns).write
        writer.option("parquet.block.size", row_group_bytes).parquet(staging_dir.path)


def read_range(spark: SparkSession, path: str, bbox: Envelope) -> DataFrame:
    """Read the points in a bounding box, using predicate pushdown to skip data outside it."""
    return spark.read.parquet(path).where(bbox.contains())
