"""Study areas, time axes and the grids that map a point ``(ts, lon, lat)`` to a cell."""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass, field, replace
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from hotcells.functions.geometry import square_edge, square_index
from hotcells.functions.literals import double
from hotcells.lattice import Axis, Lattice


@dataclass(frozen=True)
class Envelope:
    """A bounding box in planar degrees: west, east, south and north bounds, all inclusive."""

    x1: float
    x2: float
    y1: float
    y2: float

    def __post_init__(self) -> None:
        if (
            not all(map(math.isfinite, astuple(self)))
            or self.x1 > self.x2
            or self.y1 > self.y2
        ):
            raise ValueError(f"bounds must be finite and in order: {self}")

    @property
    def width(self) -> float:
        """The width, computed in decimal to avoid float error (0.55, not 0.5499999999999972)."""
        return float(Decimal(str(self.x2)) - Decimal(str(self.x1)))

    @property
    def height(self) -> float:
        return float(Decimal(str(self.y2)) - Decimal(str(self.y1)))

    def contains(self, lon: str = "lon", lat: str = "lat") -> Column:
        return F.expr(
            f"{lon} >= {double(self.x1)} AND {lon} <= {double(self.x2)}"
            f" AND {lat} >= {double(self.y1)} AND {lat} <= {double(self.y2)}"
        )


@dataclass(frozen=True)
class TimeAxis(Axis):
    """An axis with the SQL expression that maps the timestamp ``ts`` to a position on it.

    If ``folds`` is true, the axis is periodic and covers every timestamp; otherwise it covers a
    bounded time range.
    """

    position: str = field(kw_only=True)
    folds: bool = field(default=True, kw_only=True)

    @property
    def covers(self) -> str:
        """An SQL predicate that is true when ``ts`` maps to a position on the axis."""
        if self.folds:
            return "ts IS NOT NULL"
        return f"{self.position} BETWEEN {self.first} AND {self.last}"


# Periodic time axes. The default, DAY_OF_MONTH, has 31 days regardless of the month.
DAY_OF_MONTH = TimeAxis("t", 31, first=1, position="dayofmonth(ts)")
HOUR_OF_DAY = TimeAxis("t", 24, wraps=True, position="hour(ts)")
HOUR_OF_WEEK = TimeAxis("t", 168, wraps=True, position="24 * weekday(ts) + hour(ts)")


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"dates must be in order: {self}")

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    @property
    def daily(self) -> TimeAxis:
        """A zero-based time axis with one step per date."""
        day_offset = f"datediff(date(ts), DATE '{self.first}')"
        return TimeAxis("t", self.days, position=day_offset, folds=False)

    @property
    def hourly(self) -> TimeAxis:
        """A zero-based time axis with one step per wall-clock hour."""
        hour_offset = f"24 * {self.daily.position} + hour(ts)"
        return TimeAxis("t", 24 * self.days, position=hour_offset, folds=False)

    def extended(self, days: int) -> Period:
        """Return a copy with the end date extended by ``days``."""
        return Period(self.first, self.last + timedelta(days))

    def date_at(self, day_offset: str) -> Column:
        """Return the date ``day_offset`` (an SQL expression) days after the start date."""
        return F.expr(f"date_add(DATE '{self.first}', int({day_offset}))")


# Analysis defaults: the city's bounding box and the cell size, in degrees.
STUDY_AREA = Envelope(x1=-74.25, x2=-73.7, y1=40.5, y2=40.9)
STANDARD_STEP = 0.01


@dataclass(frozen=True)
class Grid:
    """Square cells of size ``step``, anchored at an area's south-west corner, plus a time axis.

    A cell is indexed by ``(cx, cy, t)``, or by ``(cx, cy)`` when ``time`` is None. With
    ``step_y``, the cells are rectangular: ``step`` wide and ``step_y`` high.
    """

    area: Envelope = STUDY_AREA
    step: float = STANDARD_STEP
    time: TimeAxis | None = DAY_OF_MONTH
    step_y: float | None = None

    def __post_init__(self) -> None:
        has_valid_step = (
            0 < self.cell_width < math.inf and 0 < self.cell_height < math.inf
        )
        if not has_valid_step or self.nx == 0 or self.ny == 0:
            raise ValueError(
                f"a grid needs a positive step and an area with extent: {self}"
            )

    @property
    def cell_width(self) -> float:
        return self.step

    @property
    def cell_height(self) -> float:
        return self.step if self.step_y is None else self.step_y

    @property
    def nx(self) -> int:
        return math.ceil((self.area.x2 - self.area.x1) / self.cell_width)

    @property
    def ny(self) -> int:
        return math.ceil((self.area.y2 - self.area.y1) / self.cell_height)

    @property
    def lattice(self) -> Lattice:
        spatial_axes = (Axis("cx", self.nx), Axis("cy", self.ny))
        return Lattice((*spatial_axes, self.time) if self.time else spatial_axes)

    @property
    def name(self) -> str:
        """A path-safe name that encodes the bounds, step and dimensions."""
        steps = dict.fromkeys([self.cell_width, self.cell_height])
        bounds_and_steps = map(float, (*astuple(self.area), *steps))
        shape = "x".join(str(axis.size) for axis in self.lattice.axes)
        return "_".join(["grid", *map(str, bounds_and_steps), shape])

    @property
    def flat(self) -> Grid:
        """A copy of this grid without a time axis."""
        return replace(self, time=None)

    def over(self, time_axis: TimeAxis) -> Grid:
        """Return a copy of this grid with the given time axis."""
        return replace(self, time=time_axis)

    def square_of(self, lon: str = "lon", lat: str = "lat") -> dict[str, Column]:
        """Return the cell indices ``cx`` and ``cy`` of a point inside the area."""
        return {
            "cx": square_index(
                lon, double(self.area.x1), double(self.cell_width), self.nx
            ),
            "cy": square_index(
                lat, double(self.area.y1), double(self.cell_height), self.ny
            ),
        }

    def lon_at(self, cx: str = "cx") -> Column:
        """Return the western edge of grid column ``cx`` (an SQL expression)."""
        return square_edge(cx, double(self.area.x1), double(self.cell_width))

    def lat_at(self, cy: str = "cy") -> Column:
        """Return the southern edge of grid row ``cy`` (an SQL expression)."""
        return square_edge(cy, double(self.area.y1), double(self.cell_height))


CITY_GRID = Grid()
STREET_GRID = Grid(step=0.001)
