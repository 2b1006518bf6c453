"""Backfill monthly hot spot reports from a trip archive."""

from __future__ import annotations

import re
from datetime import date
from itertools import batched
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcells.analyses.hotspots import TOP_K, to_geo_coordinates
from hotcells.analyses.trends import with_month
from hotcells.grid import CITY_GRID, Grid
from hotcells.operators.cube import count_cells
from hotcells.operators.points import valid_points
from hotcells.operators.scoring import top_cells
from hotcells.runtime import checkpoint
from hotcells.sources.folders import Folder
from hotcells.sources.tables import create_small_df
from hotcells.sources.text_reports import LINE_LAYOUT, read_report
from hotcells.sources.trip_csv import TripFormat, read_records
from hotcells.sources.versioned import VersionedStore

MONTH = "month_start"
COUNT_SCHEMA = f"{MONTH} date, cx int, cy int, t int, n bigint"
FILES_PER_CHUNK = 4_096


def list_completed_months(spark: SparkSession, output: str) -> list[date]:
    """Return the months that have a report. Each month's partition is published atomically."""
    name_parts = (name.partition("=") for name in Folder(spark, output).children())
    return [date.fromisoformat(value) for key, _, value in name_parts if key == MONTH]


def backfill_months(
    spark: SparkSession,
    archive: str,
    output: str,
    grid: Grid = CITY_GRID,
    k: int = TOP_K,
    file_format: TripFormat = "parquet",
    files_per_chunk: int = FILES_PER_CHUNK,
) -> list[date]:
    """Write each missing ``<output>/month_start=<date>`` partition and return the months written.

    The archive is scanned once for all months, in chunks of files. Each chunk's counts are
    committed to ``<output>/_counts``, so a restart reads only unprocessed files.
    Files may be added to the archive between runs, but existing files must not change.
    """
    output_dir = Folder(spark, output)
    state_store = VersionedStore(
        spark, (output_dir / "_counts").path, settings=grid.name
    )
    processed = {
        name for (name,) in state_store.read_all("files", "file string").collect()
    }
    pending_files = sorted(
        set(read_records(spark, archive, file_format).inputFiles()) - processed
    )
    for chunk in batched(pending_files, files_per_chunk):
        trips = read_records(spark, [_escape_glob(uri) for uri in chunk], file_format)
        with state_store.committing("chunk") as version:
            counts = count_cells(with_month(valid_points(trips)), grid, by=[MONTH])
            counts.write.parquet(f"{version}/counts")
            create_small_df(spark, [chunk], "file string").write.parquet(
                f"{version}/files"
            )

    is_completed = F.col(MONTH).isin(list_completed_months(spark, output))
    pending_counts = state_store.read_all("counts", COUNT_SCHEMA).where(~is_completed)
    cubes = checkpoint(
        pending_counts.groupBy(MONTH, *grid.lattice.keys).agg(F.expr("sum(n) AS n"))
    )
    return _publish(cubes, output_dir, grid, k)


def read_monthly_reports(spark: SparkSession, output: str) -> DataFrame:
    """Read all completed reports and recompute their ranks to match the written line order."""
    lines = read_report(spark, output, LINE_LAYOUT)
    if MONTH not in lines.columns:
        lines = lines.withColumn(MONTH, F.lit(None).cast("date"))
    rank = f"row_number() OVER (PARTITION BY {MONTH} ORDER BY z DESC, lon, lat, day) - 1 AS rank"
    return lines.selectExpr(MONTH, rank, *LINE_LAYOUT.fields)


def _publish(cubes: DataFrame, output_dir: Folder, grid: Grid, k: int) -> list[date]:
    months = sorted(month for (month,) in cubes.select(MONTH).distinct().collect())
    ranked = to_geo_coordinates(
        top_cells(cubes, grid.lattice, k, by=[MONTH]), grid, by=[MONTH]
    )
    sorted_rows = ranked.repartition(MONTH).sortWithinPartitions(MONTH, "rank")
    with output_dir.staging() as staging_dir:
        months_dir = staging_dir / "months"
        sorted_rows.select(MONTH, LINE_LAYOUT.line()).write.partitionBy(MONTH).text(
            months_dir.path
        )
        for partition in (f"{MONTH}={month}" for month in months):
            # A month with zero variance has no output rows, but must still be marked complete.
            (months_dir / partition).create().move_to(output_dir / partition)
    return months


def _escape_glob(uri: str) -> str:
    """Decode a file URI and escape glob characters so that it is read as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
