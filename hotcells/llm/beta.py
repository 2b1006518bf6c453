"""Quantiles of the beta distribution, from built-in functions alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hotcells.llm.frames import evaluate_once

# The density is summed over so many cells on either side of its mode. They are this wide before
# the hyperbolic sine stretches them, which lets the outer ones reach the longest tails.
CELLS_PER_SIDE, CELL_WIDTH = 160, 0.07


def beta_quantile(alpha: Column, beta: Column, share: float) -> Column:
    """The rate below which ``share`` of a beta distribution with positive parameters lies.

    As a function of the log-odds the density is smooth and has one peak, however lopsided the
    parameters are, so one grid around that peak serves a host with one page or with a billion.
    The probability below the result is within about a thousandth of ``share``.
    """
    if not 0 < share < 1:
        raise ValueError("a quantile needs a probability above 0 and below 1")
    weight = alpha + beta
    scale = F.least(F.sqrt(1 / alpha + 1 / beta), F.lit(1.0))

    def position(cells: Column) -> Column:
        return (cells - CELLS_PER_SIDE) * CELL_WIDTH

    def mass(cell: Column) -> Column:
        middle = position(cell + 0.5)
        side = F.when(middle < 0, alpha).otherwise(beta)
        away = -scale * F.sinh(F.abs(middle))
        density = F.exp(side * away - weight * F.log1p(side / weight * F.expm1(away)))
        return density * F.cosh(middle)

    masses = F.transform(F.sequence(F.lit(0), F.lit(2 * CELLS_PER_SIDE - 1)), mass)
    cells = evaluate_once(masses, lambda found: _quantile_cell_offset(found, share))
    return alpha / (alpha + beta * F.exp(-scale * F.sinh(position(cells))))


def _quantile_cell_offset(masses: Column, share: float) -> Column:
    """How many cells from the left, the last one in part, hold ``share`` of all the mass."""

    def state(wanted: Column, cells: Column) -> Column:
        return F.struct(wanted.alias("wanted"), cells.alias("cells"))

    def advance(so_far: Column, mass: Column) -> Column:
        wanted = so_far["wanted"]
        part = (
            F.when(wanted <= 0, 0.0).when(wanted >= mass, 1.0).otherwise(wanted / mass)
        )
        return state(wanted - mass, so_far["cells"] + part)

    total = F.aggregate(masses, F.lit(0.0), lambda so_far, mass: so_far + mass)
    return F.aggregate(masses, state(share * total, F.lit(0.0)), advance)["cells"]
