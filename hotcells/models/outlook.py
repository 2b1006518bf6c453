"""Next-day hotspot prediction from z-scores computed independently for each date."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.functions.statistics import HOT_Z
from hotcells.grid import CITY_GRID, Grid, Period
from hotcells.operators.cube import all_cells, build_cube
from hotcells.operators.scoring import sparse_scores
from hotcells.runtime import checkpoint, core_count

# Cap z-scores so that a single event does not dominate a square's averages.
MAX_SCORE = 4

# Pseudocount added to the hot and non-hot day counts, to keep the log-odds finite for squares that
# are always or never hot.
PRIOR_DATES = 0.1


def next_day_hot_squares(
    points: DataFrame, training: Period, horizon: int = 14, grid: Grid = CITY_GRID
) -> DataFrame:
    """Return the predicted ``probability`` and actual ``is_hot`` per square and post-training date.

    The logistic regression uses how often the square has been hot and its mean scores overall, on
    the same weekday, in the past week and on the previous day. It is fitted on every training date,
    weighted by the number of days elapsed, since the earliest dates have little history.
    """
    grid = grid.over(training.extended(horizon).daily)
    daily_cells = all_cells(points.sparkSession, grid.lattice)
    scores = sparse_scores(
        build_cube(points, grid), grid.flat.lattice, by=["t"], also=daily_cells
    )
    examples = checkpoint(_build_examples(scores))
    train_df = examples.where(f"t < {training.days}").selectExpr("*", "t + 1 AS weight")
    model = LogisticRegression(
        regParam=1e-6, maxIter=40, tol=1e-5, weightCol="weight"
    ).fit(train_df)
    return model.transform(examples.where(f"t >= {training.days}")).select(
        "cx",
        "cy",
        training.date_at("t").alias("pickup_date"),
        F.expr("label = 1 AS is_hot"),
        vector_to_array("probability")[1].alias("probability"),
    )


def _build_examples(scores: DataFrame) -> DataFrame:
    """Build a ``label`` per square and date, with ``features`` derived only from earlier dates."""
    history = (
        scores.repartition(core_count(scores.sparkSession), "cx", "cy")
        .selectExpr(
            "*",
            f"int(z >= {HOT_Z}) AS hot",
            f"IF(z > {MAX_SCORE}, {MAX_SCORE}, z) AS score",
        )
        .selectExpr(
            "*",
            f"nvl({_trailing_mean_sql('hot')}, 0) AS hot_share",
            f"nvl({_trailing_mean_sql('score')}, 0) AS overall",
            f"{_trailing_mean_sql('score', among='cx, cy, t % 7')} AS same_weekday",
            f"{_trailing_mean_sql('score', dates='7')} AS past_week",
            f"{_trailing_mean_sql('score', dates='1')} AS day_before",
        )
    )
    log_odds = (
        f"ln((hot_share * t + {PRIOR_DATES}) / ((1 - hot_share) * t + {PRIOR_DATES}))"
    )
    lag_features = (
        f"nvl({name}, overall)" for name in ("same_weekday", "past_week", "day_before")
    )
    features = array_to_vector(
        F.expr(f"array({log_odds}, overall, {', '.join(lag_features)})")
    )
    label = F.expr("double(nvl(hot, 0)) AS label")
    return history.select("cx", "cy", "t", label, features.alias("features"))


def _trailing_mean_sql(
    column: str, dates: str = "UNBOUNDED", among: str = "cx, cy"
) -> str:
    frame = f"ORDER BY t ROWS BETWEEN {dates} PRECEDING AND 1 PRECEDING"
    return f"avg({column}) OVER (PARTITION BY {among} {frame})"
