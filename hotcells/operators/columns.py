"""Helpers for adding columns while keeping the query plan efficient."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hotcells.functions.literals import identifier


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``dfs``."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_expensive_columns(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add or replace columns so that each is evaluated once per row, at this point in the plan.

    Catalyst inlines a projected expression into every filter that references it, and pushes those
    filters down ahead of cheaper ones. That makes parsing three times slower. It does not inline
    through a generator, so a single-row generator serves as an optimisation barrier.
    """
    record = F.struct(*(expr.alias(name) for name, expr in exprs.items()))
    other_columns = [name for name in df.columns if name.lower() not in exprs]
    passthrough = (
        ["*"]
        if len(other_columns) == len(df.columns)
        else map(identifier, other_columns)
    )
    return df.select(*passthrough, F.inline(F.array(record)))


def with_summary(
    df: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``summary``, which has one row per group or, without ``by``, one row."""
    if not by:
        packed = df.withColumn("summary", summary.select(F.struct("*")).scalar())
        return packed.select("*", "summary.*").drop("summary")
    aliases = {name: f"summary_{name}" for name in by}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(summary.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )
