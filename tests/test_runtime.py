"""Test the on-disk lifecycle of interim tables and concurrent step execution."""

from __future__ import annotations

from threading import Barrier

import pytest

from hotcells.runtime import interim_tables, release_tables, run_concurrently, stored


def test_scope_exit_deletes_all_but_retained_tables(spark, stored_tables):
    with interim_tables(spark) as retain:
        with interim_tables(spark) as retain_inner:
            numbers_df = stored(spark.range(10))
            even_df = retain_inner(numbers_df.where("id % 2 = 0"))
            assert stored_tables() == 2
        assert stored_tables() == 1
        filtered_df = stored(even_df.where("id < 5"))
        release_tables(even_df)
        assert retain(filtered_df) is filtered_df
    assert stored_tables() == 1 and filtered_df.count() == 3


def test_scope_cleans_up_tables_on_failure(spark, stored_tables):
    with pytest.raises(ZeroDivisionError), interim_tables(spark):
        stored(spark.range(3))
        raise ZeroDivisionError
    assert stored_tables() == 0


def test_scope_cannot_release_table_it_does_not_own(spark):
    outer_df = stored(spark.range(3))
    with interim_tables(spark), pytest.raises(KeyError):
        release_tables(outer_df)
    assert outer_df.count() == 3


def test_concurrent_steps_inherit_local_properties_and_table_scope(
    spark, stored_tables
):
    sc = spark.sparkContext
    barrier = Barrier(3, timeout=60)

    def run_step(num_rows):
        barrier.wait()
        return stored(spark.range(num_rows)).count(), sc.getLocalProperty("team")

    sc.setLocalProperty("team", "maps")
    with interim_tables(spark):
        results = run_concurrently(
            spark, lambda: run_step(1), lambda: run_step(2), lambda: run_step(3)
        )
        assert stored_tables() == 3
    sc.setLocalProperty("team", None)
    assert results == [(1, "maps"), (2, "maps"), (3, "maps")] and stored_tables() == 0


def test_exception_is_raised_after_concurrent_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]
