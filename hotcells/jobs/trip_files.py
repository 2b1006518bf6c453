"""Load CSV trip files whose schemas vary from file to file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcells.functions.csv_fields import parse_header, split_fields, unquote
from hotcells.operators.lookup import lookup_join
from hotcells.operators.points import IS_POINT, PICKUP, PointColumns, parse_points
from hotcells.runtime import checkpoint
from hotcells.sources.folders import Folder

RAW_POINT_COLUMNS = PointColumns("time_text", "lon_text", "lat_text")


def parse_lines_by_header(
    lines: DataFrame, columns: PointColumns = PICKUP
) -> DataFrame:
    """Parse ``(file_id, line_no, line_text)`` rows using the header in line 1 of each file.

    Adds ``ts``, ``lon``, ``lat`` and a ``status``: ``ok``, ``malformed``, or ``no_header`` if
    line 1 is missing or lacks a required column. Blank lines and repeated headers are dropped.
    Headers are joined to the lines without grouping by file, so large files are still processed
    in parallel.
    """
    positions = F.array(
        *(F.array_position("names", name.lower()).cast("int") for name in columns)
    )
    headers = checkpoint(
        lines.where("line_no = 1")
        .select("file_id", F.col("line_text").alias("header"))
        .withColumn("names", parse_header(F.col("header")))
        .select(
            "file_id",
            "header",
            F.when(F.array_min(positions) > 0, positions).alias("places"),
        )
    )
    records = (
        lookup_join(
            lines.where("line_no > 1 AND trim(line_text) != ''"),
            headers,
            ["file_id"],
            "left",
        )
        .where("line_text IS DISTINCT FROM header")
        .withColumn("fields", split_fields(F.col("line_text")))
    )
    fields = (
        F.expr(f"get(fields, places[{i}] - 1)") for i in range(len(RAW_POINT_COLUMNS))
    )
    raw_columns = dict(zip(RAW_POINT_COLUMNS, map(unquote, fields)))
    status = f"IF(places IS NULL, 'no_header', IF({IS_POINT}, 'ok', 'malformed'))"
    return parse_points(records.withColumns(raw_columns), RAW_POINT_COLUMNS).selectExpr(
        *lines.columns, "ts", "lon", "lat", f"{status} AS status"
    )


def load_trip_files(
    lines: DataFrame, output: str, columns: PointColumns = PICKUP
) -> None:
    """Publish the typed ``ok`` rows and quarantine all other rows with their raw text."""
    records = parse_lines_by_header(lines, columns).withColumns(
        {
            "line_text": F.expr("IF(status = 'ok', NULL, line_text)"),
            "kind": F.expr("IF(status = 'ok', 'points', 'quarantine')"),
        }
    )
    with Folder(lines.sparkSession, output).publishing() as staging_dir:
        records.write.partitionBy("kind").parquet(staging_dir.path)
        for partition_dir in (
            staging_dir / "kind=points",
            staging_dir / "kind=quarantine",
        ):
            if not partition_dir.exists():
                records.drop("kind").limit(0).write.parquet(partition_dir.path)


def read_loaded_points(spark: SparkSession, output: str) -> DataFrame:
    """Read the typed point table written by :func:`load_trip_files`."""
    return spark.read.parquet(f"{output}/kind=points").drop("line_text")


def read_quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines rejected by :func:`load_trip_files`, with any fields it could parse."""
    return spark.read.parquet(f"{output}/kind=quarantine")
