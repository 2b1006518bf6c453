"""Reposition empty cabs from drop-off to pickup locations, minimising total distance."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotcells.grid import Grid
from hotcells.operators.batches import as_matrix
from hotcells.operators.cube import assign_cells
from hotcells.runtime import core_count

MOVE_COLUMN_TYPES = {
    "t": "int",
    "cx": "int",
    "cy": "int",
    "to_cx": "int",
    "to_cy": "int",
    "cabs": "long",
}


def plan_repositioning(
    pickups: DataFrame, dropoffs: DataFrame, grid: Grid
) -> DataFrame:
    """Return the ``cabs`` to move between squares per time step, and their Manhattan ``distance``.

    A square's net supply is its drop-offs minus its pickups, and a negative value is demand. The
    plan matches as much supply to demand as possible and minimises the sum of cabs times distance.
    Trips are pre-aggregated per cell, so each time step is solved from at most one row per square.
    """
    keys = grid.lattice.keys
    arrivals, departures = (
        assign_cells(points, grid) for points in (dropoffs, pickups)
    )
    deltas = arrivals.selectExpr(*keys, "1 AS change").union(
        departures.selectExpr(*keys, "-1")
    )
    balance = (
        deltas.groupBy(*keys).agg(F.sum("change").alias("spare")).where("spare != 0")
    )

    def plan_time_step(table: pa.Table) -> pa.Table:
        table = table.sort_by([("cx", "ascending"), ("cy", "ascending")])
        coords = as_matrix(table, ["cx", "cy"])
        net_supply = table["spare"].to_numpy()
        origins = coords[net_supply > 0]
        targets = coords[net_supply < 0]
        distances = np.abs(origins[:, None] - targets).sum(axis=2)
        flow = solve_min_cost_transport(
            distances, net_supply[net_supply > 0], -net_supply[net_supply < 0]
        )
        origin_idx, target_idx = np.nonzero(flow)
        columns = [
            *origins[origin_idx].T,
            *targets[target_idx].T,
            flow[origin_idx, target_idx],
        ]
        return pa.table(
            [table["t"].take(origin_idx), *columns], names=list(MOVE_COLUMN_TYPES)
        )

    time_steps = balance.repartition(4 * core_count(pickups.sparkSession), "t").groupBy(
        "t"
    )
    moves = time_steps.applyInArrow(
        plan_time_step, ", ".join(map(" ".join, MOVE_COLUMN_TYPES.items()))
    )
    return moves.selectExpr("*", "abs(cx - to_cx) + abs(cy - to_cy) AS distance")


def solve_min_cost_transport(
    costs: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Return the min-cost flow from rows to columns that exhausts the smaller of supply and demand.

    Routes each row's supply by successive shortest paths, using row and column potentials to keep
    reduced costs non-negative (Ahuja, Magnanti and Orlin, Network Flows, section 9.7).
    """
    if supply.sum() > demand.sum():
        return solve_min_cost_transport(np.ascontiguousarray(costs.T), demand, supply).T
    network = _ResidualNetwork(costs)
    remaining_demand = demand.copy()
    for source, remaining_supply in enumerate(supply):
        while remaining_supply:
            rows, columns = network.shortest_path(source, remaining_demand)
            reverse_edges = (rows[:-1], columns[1:])
            bottleneck = min(
                remaining_supply,
                remaining_demand[columns[0]],
                *network.flow[reverse_edges],
            )
            network.flow[rows, columns] += bottleneck
            network.flow[reverse_edges] -= bottleneck
            remaining_demand[columns[0]] -= bottleneck
            remaining_supply -= bottleneck
    return network.flow


class _ResidualNetwork:
    def __init__(self, costs: np.ndarray) -> None:
        self.flow = np.zeros(costs.shape, np.int64)
        self._costs = costs
        self._row_prices, self._column_prices = (np.zeros(size) for size in costs.shape)

    def shortest_path(
        self, source: int, remaining_demand: np.ndarray
    ) -> tuple[list[int], list[int]]:
        """Find the shortest path from row ``source`` to a column with remaining demand.

        Updates the potentials and returns the forward edges in reverse order. The Dijkstra search
        settles equidistant columns together, then follows reverse edges to the rows supplying them.
        """
        row_dist, column_dist = (np.full(size, np.inf) for size in self._costs.shape)
        prev_column, prev_row = (np.zeros(size, np.int64) for size in self._costs.shape)
        frontier = np.array([source])
        distance = 0.0
        is_unvisited = np.ones(len(remaining_demand), bool)
        while True:
            if len(frontier):
                row_dist[frontier] = distance
                outgoing_costs = (
                    self._costs[frontier] - self._row_prices[frontier, None]
                )
                candidate_dist = (
                    distance + outgoing_costs.min(axis=0) - self._column_prices
                )
                is_shorter = candidate_dist < column_dist
                column_dist[is_shorter] = candidate_dist[is_shorter]
                prev_row[is_shorter] = frontier[
                    outgoing_costs[:, is_shorter].argmin(axis=0)
                ]
            distance = column_dist[is_unvisited].min()
            nearest_columns = np.flatnonzero(is_unvisited & (column_dist == distance))
            if remaining_demand[nearest_columns].any():
                break
            is_unvisited[nearest_columns], inflow = False, self.flow[:, nearest_columns]
            frontier = np.flatnonzero(inflow.any(axis=1) & np.isinf(row_dist))
            prev_column[frontier] = nearest_columns[inflow[frontier].argmax(axis=1)]
        self._row_prices += np.maximum(distance - row_dist, 0)
        self._column_prices -= np.maximum(distance - column_dist, 0)

        columns = [nearest_columns[remaining_demand[nearest_columns].argmax()]]
        while prev_row[columns[-1]] != source:
            columns.append(prev_column[prev_row[columns[-1]]])
        return prev_row[columns].tolist(), columns
