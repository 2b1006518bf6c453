"""The demand models, with their default settings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hotcells.grid import Period
from hotcells.models import forecast, outlook, patterns, places, rhythms
from hotcells.plans.inputs import QUARTER, read_pickups, read_points

# The last two weeks of the quarter are held out to evaluate the predictions.
TRAINING = Period(QUARTER.first, date(2015, 3, 17))


def pickup_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find twenty pickup cluster centres as candidate sites for taxi stands."""
    return places.pickup_centres(read_pickups(spark, data_dir))


def pickup_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit eight Gaussians for the location, size and orientation of the main demand areas."""
    return places.pickup_mixture(read_pickups(spark, data_dir))


def square_rhythm_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster busy squares into four groups by hourly profile, e.g. offices, homes, nightlife."""
    return rhythms.cluster_hourly_profiles(read_points(spark, data_dir))


def demand_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose demand into four additive patterns, each with a map and a weekly profile."""
    return patterns.demand_patterns(read_points(spark, data_dir))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily pickups per square for the quarter's last two weeks."""
    return forecast.demand_forecast(read_points(spark, data_dir), TRAINING)


def next_day_hot_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each square's next-day hot spot probability over the quarter's last two weeks."""
    return outlook.next_day_hot_squares(read_points(spark, data_dir), TRAINING)
