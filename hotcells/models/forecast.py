"""Forecast daily pickups per grid cell from a training period and compare them with actuals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.grid import CITY_GRID, Grid, Period
from hotcells.lattice import Lattice
from hotcells.operators.cube import all_cells, build_cube, with_counts
from hotcells.runtime import core_count

# An effect shrinks to zero unless its explained variance exceeds this multiple of the noise variance.
TREND_SHRINKAGE = 4.0
WEEKDAY_SHRINKAGE = 1.5

# Number of free weekday parameters in each cell's model, in addition to its level and slope.
WEEKDAY_EFFECTS = 6


def demand_forecast(
    points: DataFrame, training: Period, horizon: int = 14, grid: Grid = CITY_GRID
) -> DataFrame:
    """Return ``predicted`` and ``actual`` pickups per grid cell for ``horizon`` days after training.

    Each cell has its own least-squares trend and weekday effects. Both are shrunk according to the
    cell's signal-to-noise ratio, so a sparse cell falls back to its mean. Dates whose citywide
    total is an outlier, as in an outage, are excluded from training.
    """
    grid = grid.over(training.extended(horizon).daily)
    cube = build_cube(points, grid)
    daily_counts = (
        with_counts(
            all_cells(points.sparkSession, grid.lattice), cube, grid.lattice.keys
        )
        .join(F.broadcast(_flag_typical_dates(cube, training)), "t", "left")
        .repartition(core_count(points.sparkSession), "cx", "cy")
    )
    trend = f"greatest(1 - try_divide({TREND_SHRINKAGE} * noise, by_trend), 0) * slope * (t - middle)"
    weekday = (
        f"greatest(1 - try_divide({WEEKDAY_SHRINKAGE} * noise, by_weekday), 0) * effect"
    )
    return (
        _with_fit(_weekday_sums(daily_counts, training))
        .selectExpr("*", "inline(ahead)")
        .select(
            "cx",
            "cy",
            training.date_at("t").alias("pickup_date"),
            F.expr("n AS actual"),
            F.expr(f"greatest(level + {trend} + {weekday}, 0) AS predicted"),
        )
    )


def _flag_typical_dates(cube: DataFrame, training: Period) -> DataFrame:
    """Flag whether each training date's citywide total is close to the centred rolling median.

    The tolerance is half the median or, for small counts, five Poisson standard deviations.
    """
    dates = all_cells(cube.sparkSession, Lattice((training.daily,)))
    daily_totals = with_counts(
        dates, cube.groupBy("t").agg(F.expr("sum(n) AS n")), ["t"]
    )
    rolling_median = (
        "percentile(n, 0.5) OVER (ORDER BY t ROWS BETWEEN 7 PRECEDING AND 7 FOLLOWING)"
    )
    return daily_totals.selectExpr("*", f"{rolling_median} AS usual").selectExpr(
        "t", "abs(n - usual) <= greatest(usual / 2, 5 * sqrt(usual + 1)) AS ordinary"
    )


def _weekday_sums(daily_counts: DataFrame, training: Period) -> DataFrame:
    """Aggregate regression sums (count ``y`` on date ``x``) and holdout rows by cell and weekday."""
    return (
        daily_counts.selectExpr(
            "*", "IF(ordinary, t, NULL) AS x", "IF(ordinary, n, NULL) AS y"
        )
        .groupBy("cx", "cy", F.expr("t % 7 AS weekday"))
        .agg(
            F.expr("count(y) AS dates"),
            F.expr("avg(x) AS x"),
            F.expr("avg(y) AS y"),
            F.expr("regr_sxx(y, x) AS sxx"),
            F.expr("regr_sxy(y, x) AS sxy"),
            F.expr("regr_syy(y, x) AS syy"),
            F.expr(
                f"collect_list(struct(t, n)) FILTER (WHERE t >= {training.days}) AS ahead"
            ),
        )
    )


def _with_fit(weekday_stats: DataFrame) -> DataFrame:
    """Add the cell's trend, the weekday effect, the variance each explains and the residual variance."""

    def cell_sum(expr: str) -> str:
        return f"sum({expr}) OVER (PARTITION BY cx, cy)"

    residual_dof = f"greatest({cell_sum('dates')} - {WEEKDAY_EFFECTS + 2}, 1)"
    return (
        weekday_stats.selectExpr(
            "*",
            f"try_divide({cell_sum('dates * x')}, {cell_sum('dates')}) AS middle",
            f"try_divide({cell_sum('dates * y')}, {cell_sum('dates')}) AS level",
            f"nvl(try_divide({cell_sum('sxy')}, {cell_sum('sxx')}), 0) AS slope",
        )
        .selectExpr("*", "nvl(y - level - slope * (x - middle), 0) AS effect")
        .selectExpr(
            "*",
            f"{cell_sum('slope * sxy')} AS by_trend",
            f"{cell_sum('dates * effect * effect')} / {WEEKDAY_EFFECTS} AS by_weekday",
            f"greatest({cell_sum('syy - slope * sxy')}, 0) / {residual_dof} AS noise",
        )
    )
