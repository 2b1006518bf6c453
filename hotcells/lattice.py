"""Integer lattices that define a cube's coordinate space, independent of what its axes measure."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Axis:
    """A range of consecutive integer positions stored in the column ``name``.

    ``size`` may be an SQL expression instead of a number, so that lattices of different sizes
    can share one table. If ``wraps`` is set, the last position is adjacent to the first.
    """

    name: str
    size: int | str
    first: int = 0
    wraps: bool = False

    @property
    def last(self) -> int | str:
        if isinstance(self.size, str):
            return f"({self.first} + {self.size} - 1)"
        return self.first + self.size - 1

    def shifted(self, offset: str) -> Column:
        """Return the position shifted by the value of the column ``offset``."""
        if self.wraps:
            shifted_index = f"{self.name} - {self.first} + {offset}"
            return F.expr(f"pmod({shifted_index}, {self.size}) + {self.first}")
        return F.expr(f"{self.name} + {offset}")


@dataclass(frozen=True)
class Lattice:
    """The Cartesian product of ``axes``; each combination of positions is a cell."""

    axes: tuple[Axis, ...]

    @property
    def keys(self) -> list[str]:
        return [axis.name for axis in self.axes]

    @property
    def is_fixed(self) -> bool:
        """Whether all axis sizes are integers rather than SQL expressions."""
        return all(isinstance(axis.size, int) for axis in self.axes)

    @property
    def size(self) -> int:
        """The number of cells in a fixed-size lattice."""
        return math.prod(int(axis.size) for axis in self.axes)

    @property
    def size_sql(self) -> str:
        """The number of cells as a bigint SQL expression."""
        return f"(1L * {' * '.join(str(axis.size) for axis in self.axes)})"

    def contains(self) -> Column:
        """Return a predicate that checks whether a row's coordinates are within bounds."""
        return F.expr(
            " AND ".join(f"{a.name} BETWEEN {a.first} AND {a.last}" for a in self.axes)
        )

    def cell_id(self) -> Column:
        """Return the cell's zero-based linear index in row-major key order."""
        index_expr = "0L"
        for axis in self.axes:
            index_expr = f"({index_expr} * {axis.size} + {axis.name} - {axis.first})"
        return F.expr(index_expr)

    def cell_at(self, cell_id: str, prefix: str = "") -> list[Column]:
        """Decode the linear index in the column ``cell_id`` into coordinate columns."""
        coordinates, stride = [], "1L"
        for axis in reversed(self.axes):
            position = f"int({cell_id} DIV ({stride}) % {axis.size}) + {axis.first}"
            coordinates.insert(0, F.expr(f"{position} AS {prefix}{axis.name}"))
            stride += f" * {axis.size}"
        return coordinates
