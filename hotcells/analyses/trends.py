"""Demand over calendar time: hot streaks, trends, month-over-month changes and surges."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hotcells.functions.statistics import HOT_Z, mann_kendall_s, poisson_llr
from hotcells.grid import CITY_GRID, Grid, Period
from hotcells.operators.cube import build_cube, count_cells
from hotcells.operators.neighbourhood import box, explode_to_neighbours
from hotcells.operators.ranking import top_k
from hotcells.operators.scoring import dense_scores, hot_cells
from hotcells.runtime import core_count


def with_month(points: DataFrame) -> DataFrame:
    """Add ``month_start``, the first date of the point's calendar month."""
    return points.withColumn("month_start", F.expr("trunc(date(ts), 'month')"))


def find_hot_streaks(
    points: DataFrame, period: Period, grid: Grid = CITY_GRID
) -> DataFrame:
    """Find the runs of consecutive dates on which each spatial cell is hot."""
    grid = grid.over(period.daily)
    hotspots = hot_cells(build_cube(points, grid), grid.lattice)
    # Gaps and islands: t minus the row number is constant within a run of consecutive dates.
    runs = hotspots.selectExpr(
        "*", "t - row_number() OVER (PARTITION BY cx, cy ORDER BY t) AS run"
    )
    return (
        runs.groupBy("cx", "cy", "run")
        .agg(
            period.date_at("min(t)").alias("first_date"),
            period.date_at("max(t)").alias("last_date"),
            F.expr("int(count(*)) AS days"),
            F.expr("sum(n) AS pickups"),
            F.expr("max(z) AS peak_z"),
            period.date_at("max_by(t, struct(z, -t))").alias("peak_date"),
        )
        .drop("run")
    )


def classify_emerging_hotspots(
    points: DataFrame,
    period: Period,
    grid: Grid = CITY_GRID,
    recent_days: int = 7,
    persistent_percent: int = 90,
) -> DataFrame:
    """Classify each spatial cell that is ever hot by the Mann-Kendall trend of its daily scores."""
    grid, days = grid.over(period.daily), period.days
    series = (
        dense_scores(build_cube(points, grid), grid.lattice)
        .repartition(core_count(points.sparkSession), "cx", "cy")
        .selectExpr("*", "count(*) OVER (PARTITION BY cx, cy, z) AS equals")
        .groupBy("cx", "cy")
        .agg(
            F.expr(f"int(count_if(z >= {HOT_Z})) AS hot_days"),
            F.expr(f"min(t) FILTER (WHERE z >= {HOT_Z}) AS first_hot"),
            F.expr("sum((equals - 1) * (2 * equals + 5)) AS ties"),
            F.expr("sort_array(collect_list(struct(t, z))).z AS scores"),
        )
        .where("hot_days > 0")
        .withColumn("trend_s", mann_kendall_s("scores"))
    )
    variance = f"({days * (days - 1) * (2 * days + 5)} - ties) / 18"
    trend_z = f"coalesce(try_divide(trend_s - sign(trend_s), sqrt({variance})), 0)"
    category = f"""
        CASE WHEN first_hot >= {days - recent_days} THEN 'new'
             WHEN trend_z >= {HOT_Z} THEN 'rising'
             WHEN trend_z <= -{HOT_Z} THEN 'fading'
             WHEN hot_days >= {math.ceil(days * persistent_percent / 100)} THEN 'persistent'
             ELSE 'sporadic' END"""
    return series.withColumn("trend_z", F.expr(trend_z)).selectExpr(
        "cx", "cy", "hot_days", "trend_s", "trend_z", f"{category} AS category"
    )


def compare_monthly_hotspots(points: DataFrame, grid: Grid = CITY_GRID) -> DataFrame:
    """Find spatial cells that became, stayed or stopped being hot between consecutive months."""
    group_cols = ["month_start"]
    monthly_scores = dense_scores(
        build_cube(with_month(points), grid.flat, group_cols),
        grid.flat.lattice,
        group_cols,
    )
    cell_window = Window.partitionBy("cx", "cy").orderBy("month_start")
    change = f"""
        CASE WHEN before.z >= {HOT_Z} AND z >= {HOT_Z} THEN 'stayed'
             WHEN z >= {HOT_Z} THEN 'appeared'
             WHEN before.z >= {HOT_Z} THEN 'vanished' END"""
    return (
        monthly_scores.withColumn(
            "before", F.lag(F.struct("month_start", "z")).over(cell_window)
        )
        .where("before.month_start = add_months(month_start, -1)")
        .selectExpr(
            *group_cols,
            "cx",
            "cy",
            "before.z AS z_before",
            "z AS z_now",
            f"{change} AS change",
        )
        .where("change IS NOT NULL")
    )


def detect_demand_surges(
    points: DataFrame,
    period: Period,
    grid: Grid = CITY_GRID,
    baseline_weeks: int = 4,
    min_score: float = 3,
) -> DataFrame:
    """Find daily cell counts far above their same-weekday mean over the prior ``baseline_weeks``.

    The first ``baseline_weeks`` of the period only contribute to the baseline and are not scored.
    """
    daily_counts = count_cells(points, grid.over(period.daily))
    return (
        daily_counts.selectExpr(
            "*", f"explode(sequence(0, {baseline_weeks:d})) AS weeks_later"
        )
        .withColumn("t", F.expr("t + 7 * weeks_later"))
        .where(f"t BETWEEN {7 * baseline_weeks} AND {period.days - 1}")
        .groupBy("cx", "cy", period.date_at("t").alias("pickup_date"))
        .agg(
            F.expr("sum(IF(weeks_later = 0, n, 0)) AS n"),
            F.expr(f"sum(IF(weeks_later > 0, n, 0)) / {baseline_weeks:d} AS baseline"),
        )
        .withColumn("score", F.expr("(n - baseline) / sqrt(baseline + 1)"))
        .where(F.col("score") >= min_score)
    )


def space_time_scan(
    points: DataFrame,
    period: Period,
    grid: Grid = CITY_GRID,
    max_radius: int = 2,
    max_days: int = 7,
) -> DataFrame:
    """Find the most likely cluster of excess pickups per centre cell, by log likelihood ratio.

    This is the space-time permutation scan of Kulldorff et al., PLoS Medicine 2(3), 2005. Scan
    window counts are differences of running totals. Trimming an empty date off either end never
    lowers the ratio, so only windows with pickups on their first and last dates are evaluated.
    """
    grid = grid.over(period.daily)
    cube = build_cube(points, grid)
    num_partitions = core_count(points.sparkSession)
    # One row per date, which keeps both the unpartitioned window and the broadcast small.
    daily_totals = (
        cube.groupBy("t")
        .agg(F.expr("sum(n) AS city"))
        .selectExpr(
            "*",
            "sum(city) OVER (ORDER BY t) AS city_upto",
            "sum(city) OVER () AS total",
        )
    )
    radius_sums = (
        f"sum(IF(greatest(abs(d_cx), abs(d_cy)) <= {radius}, n, 0))"
        for radius in range(max_radius + 1)
    )
    daily_counts = (
        explode_to_neighbours(
            cube.repartition(num_partitions, "t"),
            grid.lattice,
            box(cx=max_radius, cy=max_radius),
        )
        .groupBy("cx", "cy", "t")
        .agg(F.expr(f"array({', '.join(radius_sums)}) AS counts"))
        .repartition(num_partitions, "cx", "cy")
        .selectExpr("cx", "cy", "t", "posexplode(counts) AS (radius, n)")
        .where("n > 0")
        .join(F.broadcast(daily_totals), "t")
    )
    region_window = Window.partitionBy("cx", "cy", "radius")
    running_totals = daily_counts.withColumns(
        {
            "upto": F.sum("n").over(region_window.orderBy("t")),
            "place_total": F.sum("n").over(region_window),
        }
    )
    end_struct = F.struct("t", "upto", "city_upto")
    scan_ends = F.array(
        *(
            F.lead(end_struct, offset).over(region_window.orderBy("t"))
            for offset in range(max_days)
        )
    )
    candidates = (
        running_totals.withColumn("ends", scan_ends)
        .selectExpr("*", "explode(ends) AS last")
        .where(f"last.t < t + {max_days:d}")
        .selectExpr(
            "cx",
            "cy",
            "radius",
            "t",
            "last.t - t + 1 AS days",
            "last.upto - upto + n AS n",
            "double(place_total) * (last.city_upto - city_upto + city) / total AS expected",
            "total",
        )
        .where("n > expected")
        .withColumn("llr", poisson_llr("n", "expected", "total"))
    )
    top_clusters = top_k(
        candidates, [F.desc("llr"), "radius", "days", "t"], 1, by=["cx", "cy"]
    )
    first_date = period.date_at("t").alias("first_date")
    return top_clusters.select(
        "cx", "cy", "radius", first_date, "days", "n", "expected", "llr"
    )
