"""Backtest how much daily demand the hot spots of the preceding weeks would have captured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.analyses.hotspots import TOP_K
from hotcells.grid import CITY_GRID, Grid, Period
from hotcells.operators.cube import all_cells, build_cube
from hotcells.operators.ranking import top_k
from hotcells.operators.scoring import sparse_scores
from hotcells.runtime import checkpoint


def backtest(
    points: DataFrame,
    period: Period,
    grid: Grid = CITY_GRID,
    history_days: int = 28,
    k: int = TOP_K,
) -> DataFrame:
    """Return one row per ``method`` and date in the period that has a full lookback window.

    Each method selects ``k`` squares: ``gi_star`` and ``count`` rank them over the lookback window,
    while ``hindsight`` uses the date's actual pickups as an upper bound. ``captured`` counts the
    date's pickups in those squares, and ``changed`` counts squares not selected the previous day.
    """
    grid = grid.over(period.daily)
    daily_counts = build_cube(points, grid)
    is_evaluation_date = F.col("t").between(history_days, period.days - 1)
    lookback_counts = checkpoint(
        daily_counts.withColumn(
            "t", F.expr(f"explode(sequence(t + 1, t + {history_days:d}))")
        )
        .where(is_evaluation_date)
        .groupBy(*grid.lattice.keys)
        .agg(F.expr("sum(n) AS n"))
    )
    all_squares = all_cells(points.sparkSession, grid.lattice).where(is_evaluation_date)
    methods = "map('gi_star', nvl(z, 0), 'count', n, 'hindsight', nvl(own, 0))"
    scored = (
        sparse_scores(lookback_counts, grid.flat.lattice, by=["t"], also=all_squares)
        .join(daily_counts.withColumnRenamed("n", "own"), grid.lattice.keys, "left")
        .selectExpr("cx", "cy", "t", "own", f"explode({methods}) AS (method, score)")
    )
    last_selected = "lag(t) OVER (PARTITION BY method, cx, cy ORDER BY t)"
    return (
        top_k(scored, [F.desc("score"), "cx", "cy"], k, by=["t", "method"])
        .selectExpr("*", f"{last_selected} IS DISTINCT FROM t - 1 AS is_new")
        .groupBy("t", "method")
        .agg(
            F.expr("nvl(sum(own), 0) AS captured"),
            F.expr("int(count_if(is_new)) AS changed"),
        )
        .join(daily_counts.groupBy("t").agg(F.expr("sum(n) AS pickups")), "t", "left")
        .select(
            period.date_at("t").alias("pickup_date"),
            "method",
            F.expr("nvl(pickups, 0) AS pickups"),
            "captured",
            F.expr("captured / pickups AS hit_rate"),
            F.expr(f"IF(t > {history_days:d}, changed, NULL) AS changed"),
        )
    )
