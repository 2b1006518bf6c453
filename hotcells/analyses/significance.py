"""Significance testing: false discovery rate control and permutation tests."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcells.functions.literals import double
from hotcells.functions.statistics import normal_upper_tail
from hotcells.lattice import Lattice
from hotcells.operators.columns import with_summary
from hotcells.operators.neighbourhood import neighbourhood_sums
from hotcells.operators.ranking import with_running_total
from hotcells.operators.scoring import dense_scores
from hotcells.runtime import checkpoint


def find_significant_cells(
    cube: DataFrame, lattice: Lattice, confidence_levels: Sequence[int] = (90, 95, 99)
) -> DataFrame:
    """Return hot and cold cells that pass Benjamini-Hochberg, with their highest ``confidence``."""
    alphas = {
        level: double((100 - level) / 100)
        for level in sorted(confidence_levels, reverse=True)
    }
    # Exact p-values are expensive, so compute them only for z-scores that could be significant.
    min_abs_z = NormalDist().inv_cdf((100 + min(confidence_levels)) / 200) - 1e-6
    candidates = checkpoint(
        dense_scores(cube, lattice)
        .where(F.abs("z") >= min_abs_z)
        .select(*lattice.keys, "z", (2 * normal_upper_tail("abs(z)")).alias("p"))
        .where(f"p <= {alphas[min(alphas)]}")
    )
    ranked = with_running_total(candidates.groupBy("p").count(), ["p"], "count")
    cutoffs = ranked.selectExpr(
        *(
            f"max(p) FILTER (WHERE p <= {alpha} * running / {lattice.size}) AS cutoff_{level}"
            for level, alpha in alphas.items()
        )
    )
    when_clauses = " ".join(
        f"WHEN p <= cutoff_{level} THEN {level}" for level in alphas
    )
    return (
        with_summary(candidates, cutoffs)
        .selectExpr(
            *lattice.keys,
            "z",
            "IF(z > 0, 'hot', 'cold') AS kind",
            f"CASE {when_clauses} END AS confidence",
        )
        .where("confidence IS NOT NULL")
    )


def compute_permutation_p_values(
    cube: DataFrame, lattice: Lattice, num_draws: int = 9_999, seed: int = 0
) -> DataFrame:
    """Compute an upper-tail permutation p-value for each occupied cell's neighbour sum.

    Uses the conditional permutation test of Anselin, Geographical Analysis 27(2), 1995. All cells
    share the same draws, which avoids a cross join between cells and draws.
    """
    cells = checkpoint(
        neighbourhood_sums(cube, lattice)
        .where("n > 0")
        .withColumns({"cell_id": lattice.cell_id(), "around": F.expr("s - n")})
    )
    samples = checkpoint(
        _sample_cells(cube.sparkSession, lattice, num_draws, seed)
        .join(cells.select("cell_id", "n", "w", "around"), "cell_id", "left")
        .groupBy("draw")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(place, cell_id, n, w, around))) AS picks"
            )
        )
    )
    p_value_expr = f"(reaching + nvl(correction, 0) + 1) / {num_draws + 1:d} AS p_value"
    return (
        cells.join(_count_extreme_draws(cells, samples), ["w", "around"])
        .join(_compute_self_draw_corrections(samples), "cell_id", "left")
        .selectExpr(*lattice.keys, "n", "s", "w", p_value_expr)
    )


def _count_extreme_draws(cells: DataFrame, samples: DataFrame) -> DataFrame:
    """Count draws at or above each observed neighbour sum, per neighbourhood size, in one sort."""
    simulated_sums = (
        with_summary(samples, cells.selectExpr("collect_set(w) AS block_sizes"))
        .selectExpr("picks", "explode(block_sizes) AS w")
        .selectExpr("w", f"{_sum_first_picks_sql('w - 1')} AS around", "1L AS draws")
    )
    all_sums = simulated_sums.unionByName(
        cells.selectExpr("w", "around", "0L AS draws")
    )
    histogram = checkpoint(
        all_sums.groupBy("w", "around").agg(F.expr("sum(draws) AS draws"))
    )
    tail_counts = with_running_total(histogram, [F.desc("around")], "draws", by=["w"])
    return tail_counts.selectExpr("w", "around", "running AS reaching")


def _compute_self_draw_corrections(samples: DataFrame) -> DataFrame:
    """Compute each cell's change in ``reaching`` when the next sampled cell replaces self-draws."""
    corrected_indicator = f"int({_sum_first_picks_sql('w')} - n >= around)"
    original_indicator = f"int({_sum_first_picks_sql('w - 1')} >= around)"
    return (
        samples.selectExpr("picks", "inline(picks)")
        .where("place < w - 1")
        .groupBy("cell_id")
        .agg(F.expr(f"sum({corrected_indicator} - {original_indicator}) AS correction"))
    )


def _sample_cells(
    spark: SparkSession, lattice: Lattice, num_draws: int, seed: int
) -> DataFrame:
    """Sample enough cells per ``draw`` to fill the largest neighbourhood, without replacement.

    Each step picks an index among the remaining cells and shifts it past those already sampled.
    ``place`` records the sampling order.
    """
    sample_size = min(3 ** len(lattice.axes), lattice.size)
    index_expr = f"pmod(xxhash64({seed:d}, id, i), {lattice.size} - i)"
    next_id_expr = f"aggregate(sort_array(taken), {index_expr}, (cell, other) -> cell + int(other <= cell))"
    ids_expr = f"""aggregate(sequence(0, {sample_size - 1}), CAST(array() AS array<bigint>),
        (taken, i) -> array_append(taken, {next_id_expr}))"""
    return spark.range(num_draws).selectExpr(
        "id AS draw", f"posexplode({ids_expr}) AS (place, cell_id)"
    )


def _sum_first_picks_sql(count_expr: str) -> str:
    return f"aggregate(slice(picks.n, 1, {count_expr}), 0L, (total, n) -> total + nvl(n, 0))"
