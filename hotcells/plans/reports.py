"""The standard hot spot ranking: the three CSV-to-text reports and their individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotcells.analyses.hotspots import (
    TOP_K,
    rank_all_cells,
    hotspots,
    to_geo_coordinates,
)
from hotcells.grid import Grid
from hotcells.jobs.backfill import backfill_months, read_monthly_reports
from hotcells.jobs.reports import (
    ReportOptions,
    run_dense_report,
    run_join_report,
    run_sparse_report,
)
from hotcells.operators.scoring import score_ranking_order, sparse_scores, top_cells
from hotcells.plans import sql_parts as sql
from hotcells.plans.inputs import CELLS, city_cube, export_csv, read_points, read_trips
from hotcells.runtime import create_scratch_folder
from hotcells.sources.text_reports import (
    LINE_LAYOUT,
    TUPLE_LAYOUT,
    ReportLayout,
    read_report,
    write_report,
)

# Any string field may contain a newline, and exported files are too small to need splitting.
FROM_EXPORT = ReportOptions(file_format="multiline-csv")

# At the city's latitude, these cells are about a kilometre on each side.
KILOMETRE_GRID = Grid(step=0.012, step_y=0.009)


def hotspots_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all cells from trip CSV and write a text report of the top 50."""
    csv_path = _export_trips_to_csv(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    return run_dense_report(spark, csv_path, f"{output_dir}/top", FROM_EXPORT).ranking


HOTSPOTS_DENSE_SQL = f"""
WITH {sql.SCORES} SELECT rank, lat, lon, t - 1 AS day, z FROM ranked WHERE rank < 50"""


def hotspots_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank occupied cells and their neighbours from trip CSV; write the ranking and its top 50."""
    csv_path = _export_trips_to_csv(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    report = run_sparse_report(
        spark, csv_path, f"{output_dir}/ranking", f"{output_dir}/top", FROM_EXPORT
    )
    return report.ranking.select("rank", *TUPLE_LAYOUT.fields)


HOTSPOTS_SPARSE_SQL = f"""
WITH {sql.SCORES}
SELECT row_number() OVER (ORDER BY ranked.rank) - 1 AS rank, lon, lat, t - 1 AS day, z
FROM ranked WHERE s > 0"""


def hotspots_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 50 from trip CSV, counting pickups with a point-in-rectangle join."""
    csv_path = _export_trips_to_csv(spark, data_dir)
    output_dir = create_scratch_folder(spark)
    return run_join_report(spark, csv_path, f"{output_dir}/top", FROM_EXPORT).ranking


HOTSPOTS_JOIN_SQL = f"""
WITH {sql.JOIN_CUBE}, {sql.scores_sql()}
SELECT rank, lat, lon, t AS day, z FROM ranked WHERE rank < 50"""


def hotspots_oblong_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join report's top 50 on roughly 1 km cells, with the total match count."""
    options = ReportOptions(KILOMETRE_GRID, file_format="parquet")
    report = run_join_report(spark, f"{data_dir}/trips.parquet", options=options)
    return report.ranking.selectExpr("*", f"{report.census.matches}L AS total_matches")


HOTSPOTS_OBLONG_CELLS_SQL = f"""
WITH {sql.PICKUPS}, {sql.join_cube_sql("12e-3", "9e-3", (46, 45))}, {sql.scores_sql(shape=(46, 45))}
SELECT rank, y1 AS lat, x1 AS lon, t AS day, z, (SELECT sum(n)::BIGINT FROM counts) AS total_matches
FROM ranked JOIN rectangles USING (cx, cy) WHERE rank < 50"""


def monthly_hotspots_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a top 50 report for every month with a pickup, and return them all."""
    output_dir = create_scratch_folder(spark)
    backfill_months(spark, f"{data_dir}/trips.parquet", output_dir)
    return read_monthly_reports(spark, output_dir)


MONTHLY_HOTSPOTS_BACKFILL_SQL = f"""
WITH {sql.PICKUPS}, {sql.counts(group="date_trunc('month', ts)::DATE")},
{sql.scores_sql(groups=sql.DISTINCT_GROUPS)}
SELECT g AS month_start, rank, lat, lon, t - 1 AS day, z FROM ranked WHERE rank < 50"""


def hotspot_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 50 cells directly from the trip table, without writing a report."""
    return hotspots(read_points(spark, data_dir))


HOTSPOT_RANK_SQL = HOTSPOTS_DENSE_SQL


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 cells with grid indices, count, neighbourhood sum and size, and score."""
    return top_cells(city_cube(spark, data_dir), CELLS, TOP_K)


TOP_K_SQL = (
    f"WITH {sql.SCORES} SELECT cx, cy, t, n, s, w, z, rank FROM ranked WHERE rank < 50"
)


def scores_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occupied cells and their neighbours, sorted by descending z-score."""
    return sparse_scores(city_cube(spark, data_dir), CELLS).orderBy(
        *score_ranking_order(CELLS)
    )


SCORES_SORTED_SQL = f"""
WITH {sql.SCORES} SELECT cx, cy, t, n, s, w, z FROM scores WHERE s > 0 ORDER BY z DESC, cx, cy, t"""


def day_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 with one-based calendar day numbers."""
    return hotspots(read_points(spark, data_dir), day_base=1)


DAY_LABELS_SQL = f"SELECT rank, lat, lon, day + 1 AS day, z FROM ({HOTSPOTS_DENSE_SQL})"


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the top 50 as text report lines."""
    return hotspot_rank(spark, data_dir).select(
        "rank", LINE_LAYOUT.line().alias("line")
    )


def sink_topk_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the top 50 as ``lat, lon, day, z`` lines and read them back."""
    return _round_trip_report(hotspot_rank(spark, data_dir), LINE_LAYOUT)


SINK_TOPK_LINES_SQL = f"SELECT lat, lon, day, z FROM ({HOTSPOTS_DENSE_SQL})"


def sink_topk_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sparse top 50 as ``(lon,lat,day,z)`` lines and read them back."""
    return _round_trip_report(
        hotspots(read_points(spark, data_dir), domain="sparse"), TUPLE_LAYOUT
    )


SINK_TOPK_TUPLES_SQL = (
    f"SELECT lon, lat, day, z FROM ({HOTSPOTS_SPARSE_SQL}) WHERE rank < 50"
)


def sink_ranked_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full sparse ranking as ``(lon,lat,day,z)`` lines and read them back."""
    return _round_trip_report(
        to_geo_coordinates(rank_all_cells(city_cube(spark, data_dir), CELLS)),
        TUPLE_LAYOUT,
    )


SINK_RANKED_SCORES_SQL = f"SELECT lon, lat, day, z FROM ({HOTSPOTS_SPARSE_SQL})"


def _export_trips_to_csv(spark: SparkSession, data_dir: str) -> str:
    return export_csv(read_trips(spark, data_dir))


def _round_trip_report(ranked: DataFrame, layout: ReportLayout) -> DataFrame:
    path = f"{create_scratch_folder(ranked.sparkSession)}/report"
    write_report(ranked, path, layout)
    return read_report(ranked.sparkSession, path, layout)
