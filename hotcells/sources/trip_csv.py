"""Read and write trip records as CSV files with a header."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotcells.runtime import stored

TripFormat = Literal["csv", "multiline-csv", "parquet"]

# Quotes inside a quoted field are doubled, as in RFC 4180.
CSV_OPTIONS = {"header": True, "escape": '"'}

# About 100 MB of trip records.
MAX_ROWS_PER_FILE = 600_000

# Types of the metadata columns added by the feed, as opposed to those reported by the taxi meter.
FEED_TYPES = {
    "trip_id": "bigint",
    "received_at": "timestamp_ntz",
    "fix_id": "bigint",
    "issued_at": "timestamp_ntz",
    "voided": "boolean",
}


def read_trip_csv(
    spark: SparkSession, path: str | list[str], multiline: bool = False
) -> DataFrame:
    """Read CSV files that share the same header, with every column as a string.

    A mismatched header fails the read instead of having its columns mapped by position; use
    :func:`read_lines` for mixed schemas. Set ``multiline`` if quoted fields may contain line
    breaks, at the cost of making each file unsplittable.
    """
    return spark.read.csv(path, enforceSchema=False, multiLine=multiline, **CSV_OPTIONS)


def read_records(
    spark: SparkSession, path: str | list[str], file_format: TripFormat = "csv"
) -> DataFrame:
    """Read trips or corrections in any supported format, casting feed metadata columns for CSV."""
    if file_format == "parquet":
        return spark.read.load(path, "parquet")
    records = read_trip_csv(spark, path, multiline=file_format == "multiline-csv")
    feed_cols = [name for name in FEED_TYPES if name in records.columns]
    return records.withColumns(
        {name: F.col(name).cast(FEED_TYPES[name]) for name in feed_cols}
    )


def write_trip_csv(
    trips: DataFrame, path: str, rows_per_file: int = MAX_ROWS_PER_FILE
) -> None:
    """Export trips to a new directory, preserving all values, including surrounding whitespace.

    Multiline CSV files are not splittable, so each file is capped at a size suitable for a single
    task. This does not require a shuffle.
    """
    time_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    trips.write.options(
        timestampNTZFormat=time_format, maxRecordsPerFile=rows_per_file
    ).csv(
        path,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **CSV_OPTIONS,
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file_id, line_no, line_text)`` rows.

    ``file_id`` is the file path and ``line_no`` is 1-based. Large files remain splittable: a line's
    number is its position within its split plus the line counts of the file's preceding splits.
    The lines are materialized first so that split boundaries stay stable.
    """
    lines = stored(
        spark.read.text(path).selectExpr(
            "_metadata.file_path AS file_id",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS place",
            "value AS line_text",
        )
    )
    splits = lines.groupBy("file_id", "split").agg(
        F.count("*").alias("length"), F.max("place").alias("last_place")
    )
    end_line_no = F.sum("length").over(Window.partitionBy("file_id").orderBy("split"))
    offsets = splits.select(
        "file_id", "split", (end_line_no - F.col("last_place")).alias("shift")
    )
    return lines.join(offsets, ["file_id", "split"]).selectExpr(
        "file_id", "place + shift AS line_no", "line_text"
    )
