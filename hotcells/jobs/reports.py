"""Build ranked text reports from trip files. Each job reads its input exactly once."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcells.analyses.hotspots import TOP_K, to_geo_coordinates, geo_coordinate_columns
from hotcells.grid import CITY_GRID, Grid
from hotcells.operators.cube import Moments, moment_columns
from hotcells.operators.grid_join import match_squares
from hotcells.operators.neighbourhood import neighbourhood_sums
from hotcells.operators.points import (
    PICKUP,
    MalformedRecords,
    PointColumns,
    classify_records,
)
from hotcells.operators.ranking import rank_and_count, sorted_runs
from hotcells.operators.scoring import (
    candidate_blocks,
    score_ranking_order,
    score_blocks,
    top_scores,
)
from hotcells.runtime import checkpoint, run_concurrently
from hotcells.sources.folders import Folder
from hotcells.sources.text_reports import LINE_LAYOUT, TUPLE_LAYOUT, write_report
from hotcells.sources.trip_csv import TripFormat, read_records

STATUSES = ("ok", "outside", "malformed")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReportOptions:
    """Report settings. Malformed records are dropped and counted, or fail the job if ``strict``."""

    grid: Grid = CITY_GRID
    k: int = TOP_K
    strict: bool = False
    columns: PointColumns = PICKUP
    file_format: TripFormat = "csv"


class StepStats(NamedTuple):
    """A time step's non-empty cell count, total matches and cumulative non-empty cell count."""

    t: int
    rectangles: int
    matches: int
    running_rectangles: int


@dataclass(frozen=True)
class CubeSummary:
    """A count cube with its per-step and overall statistics and record counts by status."""

    cube: DataFrame
    grid: Grid
    steps: tuple[StepStats, ...]
    mean: float
    sd: float
    matches: int
    ok: int
    outside: int
    malformed: int

    @property
    def moments(self) -> Moments:
        return Moments(self.mean, self.sd)


@dataclass(frozen=True)
class Report:
    """A job's ranked ``(rank, lat, lon, day, z)`` rows and summary statistics."""

    ranking: DataFrame
    census: CubeSummary
    cells_scored: int
    days: tuple[StepStats, ...] = ()

    def summary(self) -> str:
        stats, grid = self.census, self.census.grid
        records = (
            f"records: {stats.ok} in the study area, {stats.outside} outside,"
            f" {stats.malformed} malformed"
        )
        days = (
            f"day {t}: {rectangles} rectangles, {matches} matches, {cumulative} rectangles so far"
            for t, rectangles, matches, cumulative in self.days
        )
        size = f"grid: {grid.nx} x {grid.ny} squares, {grid.lattice.size} cells"
        moments = f"matches: {stats.matches}, mean: {stats.mean}, standard deviation: {stats.sd}"
        return "\n".join(
            [records, *days, f"{size}, {self.cells_scored} scored", moments]
        )


def run_dense_report(
    spark: SparkSession,
    source: str,
    output: str,
    options: ReportOptions = ReportOptions(),
) -> Report:
    """Rank all cells and write the top k as ``lat, lon, day, z`` lines, with zero-based days."""
    _require_outputs_absent(spark, output)
    grid = options.grid
    counts = _count_by_binning(_read_classified_records(spark, source, options), grid)
    summary, top = _compute_summary_and_top_k(counts, options, day_base=0)
    write_report(top, output, LINE_LAYOUT)
    return _log_report(Report(top, summary, grid.lattice.size))


def run_sparse_report(
    spark: SparkSession,
    source: str,
    ranking_output: str,
    top_output: str,
    options: ReportOptions = ReportOptions(),
) -> Report:
    """Rank non-empty cells and their neighbours; write all and the top k as ``(lon,lat,day,z)``."""
    _require_outputs_absent(spark, ranking_output, top_output)
    grid, lattice = options.grid, options.grid.lattice
    summary, scores = _compute_summary_and_scores(
        _count_by_binning(_read_classified_records(spark, source, options), grid),
        options,
        lambda cube: checkpoint(neighbourhood_sums(cube, lattice)),
    )
    runs = sorted_runs(scores.where("z IS NOT NULL"), score_ranking_order(lattice))
    (ranked, count), *_ = run_concurrently(
        spark,
        lambda: rank_and_count(runs),
        lambda: write_report(
            runs.select(*geo_coordinate_columns(grid), "z"),
            ranking_output,
            TUPLE_LAYOUT,
        ),
        lambda: write_report(
            to_geo_coordinates(top_scores(runs, lattice, options.k), grid),
            top_output,
            TUPLE_LAYOUT,
        ),
    )
    return _log_report(Report(to_geo_coordinates(ranked, grid), summary, count))


def run_join_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    options: ReportOptions = ReportOptions(),
) -> Report:
    """Rank all cells using counts from a point-in-rectangle join, with one-based days.

    If ``output`` is given, write the top k to it as ``lat, lon, day, z`` lines.
    """
    if output:
        _require_outputs_absent(spark, output)
    grid = options.grid
    counts = _count_by_join(_read_classified_records(spark, source, options), grid)
    summary, top = _compute_summary_and_top_k(counts, options, day_base=1)
    if output:
        write_report(top, output, LINE_LAYOUT)
    return _log_report(Report(top, summary, grid.lattice.size, summary.steps))


def _require_outputs_absent(spark: SparkSession, *outputs: str) -> None:
    for output in outputs:
        Folder(spark, output).require_absent()


def _read_classified_records(
    spark: SparkSession, source: str, options: ReportOptions
) -> DataFrame:
    """Read records with a ``status``, nulling the position and time step of those not in the cube.

    Rejected records go through the same aggregation as valid ones. This gives exact counts without
    a second scan, whereas accumulators would overcount when a stage is retried.
    """
    time = options.grid.time
    trips = read_records(spark, source, options.file_format)
    in_cube = f"status = 'ok' AND {time.covers}"
    return classify_records(trips, options.grid.area, options.columns).selectExpr(
        "status",
        f"IF({in_cube}, lon, NULL) AS lon",
        f"IF({in_cube}, lat, NULL) AS lat",
        f"IF({in_cube}, {time.position}, NULL) AS t",
    )


def _count_by_binning(records: DataFrame, grid: Grid) -> DataFrame:
    in_cube = F.expr("lon IS NOT NULL")
    square_keys = (
        F.when(in_cube, index).alias(name) for name, index in grid.square_of().items()
    )
    return records.groupBy("status", *square_keys, "t").agg(
        F.expr("count(*) AS records"), F.expr("count(t) AS n")
    )


def _count_by_join(records: DataFrame, grid: Grid) -> DataFrame:
    counts = match_squares(records, grid, by=["status", "t"])
    return counts.withColumnsRenamed({"n_binned": "records", "n_joined": "n"})


def _compute_summary_and_top_k(
    counts: DataFrame, options: ReportOptions, day_base: int
) -> tuple[CubeSummary, DataFrame]:
    lattice, k = options.grid.lattice, options.k
    summary, scores = _compute_summary_and_scores(
        counts, options, lambda cube: candidate_blocks(cube, lattice, k)
    )
    return summary, checkpoint(
        to_geo_coordinates(top_scores(scores, lattice, k), options.grid, day_base)
    )


def _compute_summary_and_scores(
    counts: DataFrame,
    options: ReportOptions,
    sum_neighbourhoods: Callable[[DataFrame], DataFrame],
) -> tuple[CubeSummary, DataFrame]:
    """Compute the summary and neighbourhood sums concurrently; only final scoring needs both."""
    counts = checkpoint(counts)
    summary, sums = run_concurrently(
        counts.sparkSession,
        lambda: _summarise_cube(counts, options),
        lambda: sum_neighbourhoods(counts.where("n > 0")),
    )
    return summary, score_blocks(sums, options.grid.lattice, summary.moments)


def _summarise_cube(counts: DataFrame, options: ReportOptions) -> CubeSummary:
    """Compute per-time-step and overall statistics in a single rollup."""
    grid = options.grid
    status_sums = (f"sum(IF(status = '{status}', records, 0))" for status in STATUSES)
    rollup = counts.rollup("t").agg(
        *map(F.expr, ["grouping(t)", "count_if(n > 0)"]),
        *moment_columns(grid.lattice),
        *map(F.expr, ["sum(n)", *status_sums]),
    )
    by_step = {}
    overall = (0.0, 0.0, 0, *(0 for _ in STATUSES))
    for (
        t,
        is_grand_total,
        cell_count,
        mean,
        sd,
        total,
        *status_counts,
    ) in rollup.collect():
        if is_grand_total:
            overall = (mean, sd, total, *status_counts)
        else:
            by_step[t] = (cell_count, total)
    steps, cumulative_cells = [], 0
    for t in range(grid.time.first, grid.time.last + 1):
        cell_count, total = by_step.get(t, (0, 0))
        cumulative_cells += cell_count
        steps.append(StepStats(t, cell_count, total, cumulative_cells))
    summary = CubeSummary(counts.where("n > 0"), grid, tuple(steps), *overall)
    if options.strict and summary.malformed:
        raise MalformedRecords(summary.malformed)
    return summary


def _log_report(report: Report) -> Report:
    log.info("%s", report.summary())
    return report
