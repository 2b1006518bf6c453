"""Space-time hot spot analysis on Spark."""

import sys

from pyspark import cloudpickle

from hotcells.analyses.hotspots import hotspots
from hotcells.grid import CITY_GRID, STREET_GRID, STUDY_AREA, Envelope, Grid, Period
from hotcells.operators.points import PointColumns, valid_points
from hotcells.sources.trip_csv import read_trip_csv

__all__ = [
    "CITY_GRID",
    "STREET_GRID",
    "STUDY_AREA",
    "Envelope",
    "Grid",
    "Period",
    "PointColumns",
    "hotspots",
    "read_trip_csv",
    "valid_points",
]

# Pickle the few executor-side functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
