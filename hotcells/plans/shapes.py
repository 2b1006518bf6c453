"""Hot spots as shapes: regions, patches, clusters and catchment areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hotcells.analyses import amoeba, outlines, regions, separation
from hotcells.grid import STREET_GRID
from hotcells.operators.cube import build_cube
from hotcells.plans.inputs import CELLS, QUARTER, city_cube, read_points
from hotcells.runtime import create_scratch_folder, stored


def hot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the quarter's hot cells into connected space-time regions."""
    return regions.find_hot_regions(read_points(spark, data_dir), QUARTER)


def hot_patch_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hot areas across dates as they appear, merge and split."""
    return regions.track_patch_lineage(read_points(spark, data_dir), QUARTER)


def hot_area_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each day's street-level hot areas as polygons with holes and write a map layer."""
    cube = build_cube(read_points(spark, data_dir), STREET_GRID)
    rings = stored(outlines.trace_hot_area_outlines(cube))
    outlines.write_polygon_layer(rings, f"{create_scratch_folder(spark)}/hot_areas")
    return rings


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group dense street-level squares into clusters of any shape and label the rest as noise."""
    return regions.find_density_clusters(read_points(spark, data_dir))


def peak_basins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each street-level square to the basin of a local demand peak."""
    return regions.find_peak_basins(read_points(spark, data_dir))


def separated_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select hot spots with non-overlapping neighbourhoods, highest score first."""
    return separation.find_separated_hotspots(city_cube(spark, data_dir), CELLS)


def grown_hot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of significant, non-overlapping AMOEBA clusters grown from every seed."""
    return amoeba.find_amoeba_clusters(city_cube(spark, data_dir), CELLS)
