"""Neighbourhood aggregations on a lattice.

Values are scattered from non-empty cells to their neighbours instead of gathered for every cell, so
the cost scales with the data rather than the lattice size, and no join is needed.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcells.lattice import Lattice
from hotcells.operators.cube import with_counts
from hotcells.runtime import core_count

# Per-axis weights for offsets -r to r. A neighbour's weight is the product across axes.
Kernel = Mapping[str, Sequence[int]]

TILE_WIDTH_IN_REACHES = 16
CELLS_PER_TASK = 8_000_000


def box(**radii: int) -> Kernel:
    """Build a uniform kernel with the given radius on each named axis."""
    return {name: (1,) * (2 * radius + 1) for name, radius in radii.items()}


def box_kernel(lattice: Lattice) -> Kernel:
    """Build a uniform kernel of radius 1: 3x3 in space, or 3x3x3 in space and time."""
    return box(**dict.fromkeys(lattice.keys, 1))


def triangular_kernel(**radii: int) -> Kernel:
    """Build a kernel whose weights decrease by one per step, down to 1 at the radius."""
    return {
        name: tuple(radius + 1 - abs(offset) for offset in range(-radius, radius + 1))
        for name, radius in radii.items()
    }


@dataclass(frozen=True)
class Tiling:
    """Tiles over integer columns, each with a halo of the rows within ``reach`` of its boundary.

    After one shuffle by tile, each task can process neighbourhoods independently. Given one row
    per cell, tile size is bounded regardless of skew in the underlying points.
    """

    width: Mapping[str, int]
    reach: Mapping[str, int]

    @property
    def keys(self) -> list[str]:
        return [f"tile_{name}" for name in self.width]

    def assign(self, df: DataFrame) -> DataFrame:
        """Replicate each row to its own tile and to every tile whose halo contains it."""
        for name, width in self.width.items():
            radius = self.reach[name]
            low, high = (f"floor(({name} {sign} {radius}) / {width})" for sign in "-+")
            df = df.selectExpr("*", f"explode(sequence({low}, {high})) AS tile_{name}")
        return df

    def owns(self) -> Column:
        """Return a predicate for rows in the tile itself rather than in its halo."""
        conditions = (
            f"floor({name} / {width}) = tile_{name}"
            for name, width in self.width.items()
        )
        return F.expr(" AND ".join(conditions))


def explode_to_neighbours(
    cells: DataFrame, lattice: Lattice, kernel: Kernel
) -> DataFrame:
    """Replicate each row to every neighbour inside the lattice, including its own cell.

    Adds the offsets as ``d_<axis>`` and the neighbour's ``weight``.
    """
    axes = [axis for axis in lattice.axes if axis.name in kernel]
    entries = []
    for entry in product(
        *(enumerate(kernel[a.name], -_kernel_radius(kernel[a.name])) for a in axes)
    ):
        offsets, weights = zip(*entry)
        entries.append(f"struct({', '.join(map(str, offsets))}, {math.prod(weights)})")
    offset_cols = ", ".join(f"d_{axis.name}" for axis in axes)
    return (
        cells.selectExpr(
            "*", f"inline(array({', '.join(entries)})) AS ({offset_cols}, weight)"
        )
        .withColumns({axis.name: axis.shifted(f"d_{axis.name}") for axis in axes})
        .where(lattice.contains())
    )


def total_weight(lattice: Lattice, kernel: Kernel, power: int = 1) -> Column:
    """Sum ``weight ** power`` over a cell's neighbourhood, clipped to the lattice."""
    factors = []
    for axis in (axis for axis in lattice.axes if axis.name in kernel):
        radius = _kernel_radius(kernel[axis.name])
        prefix_sums = [0, *accumulate(weight**power for weight in kernel[axis.name])]
        sums_sql = f"array({', '.join(map(str, prefix_sums))})"
        ahead = f"least({axis.last} - {axis.name}, {radius})"
        behind = f"least({axis.name} - {axis.first}, {radius})"
        clipped_sum = f"(get({sums_sql}, {radius + 1} + {ahead}) - get({sums_sql}, {radius} - {behind}))"
        factors.append(str(prefix_sums[-1]) if axis.wraps else clipped_sum)
    return F.expr(" * ".join(factors))


def neighbourhood_sums(
    cube: DataFrame,
    lattice: Lattice,
    by: Sequence[str] = (),
    kernel: Kernel | None = None,
) -> DataFrame:
    """Compute neighbourhood sums for every cell within the kernel radius of a cube row.

    ``n`` is the cell's own value, ``s`` the weighted sum over its neighbourhood and ``w`` the total
    weight of that neighbourhood, including empty cells. The cube is shuffled once, by tile, before
    it fans out. Kernels larger than 3x3x3 are applied one axis at a time, so their cost is the sum
    of their widths rather than the product.
    """
    kernel = kernel or box_kernel(lattice)
    bounded_axes = [axis.name for axis in lattice.axes if not axis.wraps]
    radii = {name: _kernel_radius(kernel.get(name, (1,))) for name in bounded_axes}
    tiling = Tiling(
        {name: TILE_WIDTH_IN_REACHES * max(radii[name], 1) for name in bounded_axes},
        radii,
    )
    sums = (
        tiling.assign(cube.select(*by, *lattice.keys, "n"))
        .repartition(_task_count(cube, lattice, by, kernel), *by, *tiling.keys)
        .selectExpr("*", "n AS s")
    )
    is_wide = math.prod(map(len, kernel.values())) > 27
    for subkernel in [{name: kernel[name]} for name in kernel] if is_wide else [kernel]:
        pass_tiling = Tiling(
            {name: tiling.width[name] for name in subkernel if name in radii}, radii
        )
        exploded = explode_to_neighbours(sums, lattice, subkernel)
        is_centre = " AND ".join(f"d_{name} = 0" for name in subkernel)
        sums = (
            (exploded.where(pass_tiling.owns()) if pass_tiling.keys else exploded)
            .groupBy(*by, *tiling.keys, *lattice.keys)
            .agg(
                F.expr(f"sum(IF({is_centre}, n, 0)) AS n"),
                F.expr("sum(weight * s) AS s"),
            )
        )
    return sums.select(
        *by, *lattice.keys, "n", "s", total_weight(lattice, kernel).alias("w")
    )


def neighbour_pairs(cube: DataFrame, lattice: Lattice) -> DataFrame:
    """Pair each non-empty cell with itself and its neighbours (``to_<axis>``), with both values."""
    keys = lattice.keys
    origins = cube.selectExpr(*keys, f"struct({', '.join(keys)}, n) AS origin")
    return with_counts(
        explode_to_neighbours(origins, lattice, box_kernel(lattice)), cube, keys
    ).selectExpr(
        *(f"origin.{key}" for key in keys),
        *(f"{key} AS to_{key}" for key in keys),
        "origin.n",
        "n AS to_n",
    )


def _kernel_radius(weights: Sequence[int]) -> int:
    return len(weights) // 2


def _task_count(
    cube: DataFrame, lattice: Lattice, by: Sequence[str], kernel: Kernel
) -> int:
    """Choose a partition count that accounts for the kernel's fan-out.

    Adaptive query execution sizes partitions by shuffle bytes and cannot anticipate the fan-out.
    The cube is counted unless the lattice size shows that one task per core is enough.
    """
    num_cores = core_count(cube.sparkSession)
    max_cells = lattice.size if lattice.is_fixed and not by else math.inf
    if max_cells > num_cores * CELLS_PER_TASK:
        max_cells = min(max_cells, cube.count() * math.prod(map(len, kernel.values())))
    return max(num_cores, math.ceil(max_cells / CELLS_PER_TASK))
