"""Count cube queries: cells, totals, neighbourhoods and incremental updates of a stored cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcells.analyses import profiling
from hotcells.grid import CITY_GRID
from hotcells.jobs.corrections import StoredCube, compare_rankings
from hotcells.jobs.daily_cube import DailyCube
from hotcells.operators import cube, neighbourhood
from hotcells.operators.scoring import dense_scores
from hotcells.plans import sql_parts as sql
from hotcells.plans.inputs import CELLS, city_cube, read_points, read_trips
from hotcells.runtime import create_scratch_folder
from hotcells.sources.tables import read_table


def assign_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup with its cell key."""
    binned = cube.assign_cells(read_points(spark, data_dir))
    return binned.select("trip_id", "lon", "lat", *CELLS.keys)


ASSIGN_CELLS_SQL = (
    f"WITH {sql.PICKUPS} SELECT trip_id, lon, lat, cx, cy, t FROM pickups"
)


def cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return pickup counts per occupied cell, the basis for scoring and corrections."""
    stored_cube = StoredCube(spark, create_scratch_folder(spark))
    stored_cube.create(read_trips(spark, data_dir))
    return stored_cube.read()


CELL_COUNTS_SQL = f"WITH {sql.CUBE} SELECT cx, cy, t, n FROM counts"


def cell_corners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupied cells with the coordinates of their south-west corner."""
    corner_cols = {"lon": CITY_GRID.lon_at(), "lat": CITY_GRID.lat_at()}
    return cube.count_cells(read_points(spark, data_dir)).withColumns(corner_cols)


CELL_CORNERS_SQL = f"""
WITH {sql.CUBE}
SELECT cx, cy, t, n, cx * 1e-2 - 74.25e0 AS lon, cy * 1e-2 + 40.5e0 AS lat FROM counts"""


def grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every grid square in the study area, with its pickup count over all dates."""
    grid = CITY_GRID.flat
    counts = cube.count_cells(read_points(spark, data_dir), grid)
    return cube.with_counts(
        cube.all_cells(spark, grid.lattice), counts, grid.lattice.keys
    )


GRID_CELLS_SQL = (
    f"WITH {sql.SCORES} SELECT cx, cy, sum(n)::BIGINT AS n FROM cells GROUP BY ALL"
)


def cube_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup count of every cell, filling cells missing from the cube with 0."""
    counts = cube.count_cells(read_points(spark, data_dir))
    return cube.with_counts(cube.all_cells(spark, CELLS), counts, CELLS.keys)


CUBE_LOOKUP_SQL = f"WITH {sql.SCORES} SELECT cx, cy, t, n FROM cells"


def space_time_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each square has any pickups on each day of the month."""
    return cube_lookup(spark, data_dir).selectExpr(*CELLS.keys, "n > 0 AS occupied")


SPACE_TIME_CELLS_SQL = (
    f"WITH {sql.SCORES} SELECT cx, cy, t, n > 0 AS occupied FROM cells"
)


def cells_in_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-bounds neighbours of each occupied cell, as target cell keys and offsets."""
    occupied = cube.count_cells(read_points(spark, data_dir))
    return neighbourhood.explode_to_neighbours(
        occupied, CELLS, neighbourhood.box_kernel(CELLS)
    ).drop("n", "weight")


CELLS_IN_BOUNDS_SQL = f"""
WITH {sql.CUBE},
steps AS (
    SELECT (cx + dx)::INT AS cx, (cy + dy)::INT AS cy, (t + dt)::INT AS t,
           dx::INT AS d_cx, dy::INT AS d_cy, dt::INT AS d_t
    FROM counts, {sql.NEIGHBOUR_OFFSETS})
SELECT * FROM steps WHERE cx BETWEEN 0 AND 54 AND cy BETWEEN 0 AND 39 AND t BETWEEN 1 AND 31"""


def candidate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that are occupied or adjacent to an occupied cell."""
    counts = cube.count_cells(read_points(spark, data_dir))
    return neighbourhood.neighbourhood_sums(counts, CELLS).select(*CELLS.keys)


CANDIDATE_CELLS_SQL = f"WITH {sql.SCORES} SELECT cx, cy, t FROM scores WHERE s > 0"


def neighbour_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weights table pairing each occupied cell with its neighbourhood, with both counts."""
    return neighbourhood.neighbour_pairs(city_cube(spark, data_dir), CELLS)


NEIGHBOUR_PAIRS_SQL = f"""
WITH {sql.SCORES},
steps AS (SELECT *, cx + dx AS x, cy + dy AS y, t + dt AS d FROM counts, {sql.NEIGHBOUR_OFFSETS})
SELECT a.cx, a.cy, a.t, b.cx AS to_cx, b.cy AS to_cy, b.t AS to_t, a.n, b.n AS to_n
FROM steps a JOIN cells b ON b.cx = a.x AND b.cy = a.y AND b.t = a.d"""


def neighbourhood_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pickup total ``s`` and cell count ``w`` of every cell's neighbourhood."""
    return gi_star_scores(spark, data_dir).select(*CELLS.keys, "s", "w")


NEIGHBOURHOOD_SUMS_SQL = f"WITH {sql.SCORES} SELECT cx, cy, t, s, w FROM scores"


def gi_star_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, neighbourhood sum and size, and Gi* score of every cell, for mapping."""
    return dense_scores(city_cube(spark, data_dir), CELLS)


GI_STAR_SCORES_SQL = f"WITH {sql.SCORES} SELECT cx, cy, t, n, s, w, z FROM scores"


def cube_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cube's size, totals, mean and standard deviation, including empty cells."""
    on_overflow = (
        "raise_error('sum_squares does not fit a bigint; cube_totals gives it exactly')"
    )
    as_bigint = F.expr(f"coalesce(try_cast(sum_squares AS bigint), {on_overflow})")
    return profiling.compute_cube_stats(city_cube(spark, data_dir)).withColumn(
        "sum_squares", as_bigint
    )


CUBE_STATS_SQL = f"""
WITH {sql.SCORES}
SELECT 55 AS nx, 40 AS ny, count(*) AS cells, sum(n)::BIGINT AS pickups,
       sum(n * n)::BIGINT AS sum_squares, count(*) FILTER (n > 0) AS occupied,
       count(*) FILTER (s > 0) AS candidates, {sql.mean_and_stddev_sql()}
FROM scores"""


def cube_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sums needed to derive the cube's mean and standard deviation."""
    return cube.totals(cube.count_cells(read_points(spark, data_dir)))


CUBE_TOTALS_SQL = f"""
SELECT pickups, sum_squares::DECIMAL(38, 0) AS sum_squares, occupied FROM ({CUBE_STATS_SQL})"""


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the points in the study area and the candidate cells a sparse ranking must score."""
    return cube_stats(spark, data_dir).select("pickups", "candidates")


ROW_COUNTS_SQL = f"SELECT pickups, candidates FROM ({CUBE_STATS_SQL})"


def cube_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each monthly batch into a stored daily cube, and return that cube."""
    daily_cube = DailyCube(spark, create_scratch_folder(spark))
    daily_cube.load_months(read_trips(spark, data_dir))
    return daily_cube.read()


CUBE_INCREMENTAL_LOAD_SQL = f"""
WITH {sql.PICKUPS}
SELECT cx, cy, ts::DATE AS pickup_date, count(*) AS n,
       count(DISTINCT date_trunc('month', received_at))::INT AS deliveries,
       max(received_at) AS last_received
FROM pickups GROUP BY ALL"""


def rescore_after_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the trip corrections to a stored cube and compare the top 50 before and after."""
    trips = read_trips(spark, data_dir)
    stored_cube = StoredCube(spark, create_scratch_folder(spark))
    stored_cube.create(trips)
    original_cube = stored_cube.read()
    stored_cube.apply(read_table(spark, data_dir, "trip_fixes"), trips)
    return compare_rankings(original_cube, stored_cube.read(), CELLS)


RESCORE_AFTER_FIXES_SQL = f"""
WITH {sql.CORRECTED_PICKUPS},
counts AS (
    SELECT 0 AS g, cx, cy, t, count(*) AS n FROM pickups GROUP BY ALL
    UNION ALL SELECT 1, cx, cy, t, count(*) FROM fixed_pickups GROUP BY ALL),
{sql.scores_sql(groups="VALUES (0), (1)")},
sides AS (SELECT scores.*, rank FROM scores LEFT JOIN ranked USING (g, cx, cy, t))
SELECT cx, cy, t, a.n AS n_before, b.n AS n_after, a.z AS z_before, b.z AS z_after,
       a.rank AS rank_before, b.rank AS rank_after
FROM sides a JOIN sides b USING (cx, cy, t)
WHERE a.g = 0 AND b.g = 1 AND (a.rank < 50 OR b.rank < 50)"""
