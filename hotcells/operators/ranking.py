"""Ranks, running totals and medians that never sort a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hotcells.operators.columns import with_summary
from hotcells.runtime import checkpoint

Order = Sequence[Column | str]

ROW_ID = "monotonically_increasing_id()"

# Spark's default window group limit threshold: the largest rank limit applied before the shuffle.
MAX_PUSHDOWN_K = 1_000


def top_k(rows: DataFrame, order: Order, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``k`` rows of each group, with a zero-based ``rank``.

    Each task keeps only its local top ``k`` per group before the shuffle. Without grouping
    columns, the result is sorted.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    if not by:
        # The unpartitioned window only processes the k rows left after the limit.
        return rows.orderBy(*order).limit(k).withColumn("rank", row_number - 1)
    top_rows = rows.withColumn("rank", row_number).where(f"rank <= {k:d}")
    return top_rows.withColumn("rank", F.expr("rank - 1"))


def top_k_variable(
    rows: DataFrame, order: Order, k_col: str, by: Sequence[str]
) -> DataFrame:
    """Like :func:`top_k`, but read each group's limit from the column ``k_col``.

    ``rows`` must be materialised and ``order`` must have no ties. Groups whose limit is too large
    to push down are ranked separately with a distributed sort, so they do not slow the others.
    """
    can_push_down = F.col(k_col) <= MAX_PUSHDOWN_K
    ranked = top_k(rows.where(can_push_down), order, MAX_PUSHDOWN_K, by)
    if not (large_k_rows := rows.where(~can_push_down)).isEmpty():
        numbered = with_running_total(
            large_k_rows.selectExpr("*", "1 AS one"), order, "one", by
        )
        ranked = ranked.unionByName(
            numbered.selectExpr(*rows.columns, "int(running - 1) AS rank")
        )
    return ranked.where(f"rank < {k_col}")


def with_rank(rows: DataFrame, order: Order) -> DataFrame:
    """Sort the rows globally and add a zero-based bigint ``rank``."""
    return rank_and_count(sorted_runs(rows, order))[0]


def sorted_runs(
    rows: DataFrame, order: Order, pin: Callable[[DataFrame], DataFrame] = checkpoint
) -> DataFrame:
    """Sort the rows and add their partition ID (``run``) and increasing row ID (``place``).

    A distributed sort samples its partition boundaries, so ``pin`` materialises the result to keep
    them stable.
    """
    position_exprs = ["spark_partition_id() AS run", f"{ROW_ID} AS place"]
    return pin(rows.orderBy(*order).selectExpr("*", *position_exprs))


def rank_and_count(runs: DataFrame) -> tuple[DataFrame, int]:
    """Return the output of :func:`sorted_runs` with a global ``rank``, and the row count.

    A row's rank is its offset within its partition plus the row count of all earlier partitions.
    """
    run_stats = (
        runs.groupBy("run").agg(F.expr("min(place)"), F.expr("count(*)")).collect()
    )
    offsets = [0] * (max((run for run, _, _ in run_stats), default=0) + 1)
    row_count = 0
    for run, first_row_id, run_size in sorted(run_stats):
        offsets[run] = row_count - first_row_id
        row_count += run_size
    rank_sql = f"place + array({', '.join(f'{offset}L' for offset in offsets)})[run]"
    return runs.withColumn("rank", F.expr(rank_sql)).drop("run", "place"), row_count


def with_running_total(
    rows: DataFrame, order: Order, weight_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the ``running`` sum of ``weight_col``, including tied rows, and the group ``total``.

    Like :func:`with_rank`, this uses range partitioning, so a large group spans many tasks.
    """
    runs = checkpoint(
        rows.repartitionByRange(*by, *order).withColumn("run", F.spark_partition_id())
    )
    window = Window.partitionBy(*by)
    run_totals = runs.groupBy(*by, "run").agg(F.sum(weight_col).alias("run_total"))
    offsets = run_totals.select(
        *by,
        "run",
        (F.sum("run_total").over(window.orderBy("run")) - F.col("run_total")).alias(
            "before"
        ),
        F.sum("run_total").over(window).alias("total"),
    )
    local_cumsum = F.sum(weight_col).over(
        Window.partitionBy(*by, "run").orderBy(*order)
    )
    joined = with_summary(
        runs.withColumn("in_run", local_cumsum), offsets, [*by, "run"]
    )
    return joined.selectExpr(*rows.columns, "before + in_run AS running", "total")


def weighted_median(
    histogram: DataFrame, value_col: str, weight_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute each group's exact ``median`` from a histogram of distinct values and counts."""
    cumulative = with_running_total(histogram, [value_col], weight_col, by)
    middle = cumulative.where(
        f"2 * running >= total AND 2 * (running - {weight_col}) <= total"
    )
    return middle.groupBy(*by).agg(
        F.expr(f"min({value_col}) / 2 + max({value_col}) / 2 AS median")
    )
