"""Tests for the physical plan properties that jobs need to scale to large inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from hotcells.analyses.range_search import count_points_by_window
from hotcells.functions.clock import at_epoch_second
from hotcells.operators.box_join import BoxJoin, spatial_spans
from hotcells.operators.cube import build_cube, count_cells
from hotcells.operators.lookup import lookup_join
from hotcells.plans import cubes, layers, rectangles, reports, variants
from hotcells.plans.inputs import read_points
from hotcells.runtime import session_settings
from tests.samples import collect_sorted_rows


@pytest.fixture
def plan_of(spark, data_dirs, capsys):
    """Return a function that captures a query's physical plan with auto-broadcast disabled."""

    def explain(query):
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
        with session_settings(spark, settings):
            query(spark, data_dirs["sf0.001"]).explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def static_plans(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


def count_matching_tasks(df, condition):
    """Count the tasks that produce rows matching ``condition``."""
    matching_df = df.selectExpr("*", "spark_partition_id() AS task").where(condition)
    return matching_df.select("task").distinct().count()


def test_cube_prunes_columns_parses_once_and_aggregates_before_shuffle(plan_of):
    plan = plan_of(lambda spark, data_dir: count_cells(read_points(spark, data_dir)))
    assert (
        "<tpep_pickup_datetime:string,pickup_longitude:string,pickup_latitude:string>"
        in plan
    )
    assert plan.count("RLIKE") == 1
    assert plan.count("Exchange") == 1 and "partial_count" in plan


@pytest.mark.parametrize(
    ("query", "trip_scans"),
    [
        (rectangles.daily_join_cube, 1),
        (layers.zone_counts, 1),
        (layers.district_counts, 1),
        # Range queries join against materialized counts instead of the raw trips.
        (layers.window_counts, 0),
    ],
)
def test_spatial_joins_use_broadcast_hash_join_without_python_udfs(
    plan_of, query, trip_scans
):
    plan = plan_of(query)
    assert "BroadcastHashJoin" in plan and plan.count("trips.parquet") == trip_scans
    assert not re.search("NestedLoop|Cartesian|Python|Arrow", plan)


def test_long_windows_over_skewed_location_avoid_join_explosion(spark):
    """With six billion matches, the query only finishes if it avoids enumerating them."""
    points = spark.range(3_000_000).select(
        at_epoch_second("id DIV 3").alias("ts"),
        F.lit(1.0).alias("lon"),
        F.lit(2.0).alias("lat"),
    )
    windows = spark.range(4_000).select(
        F.col("id").alias("window_id"),
        *map(F.expr, ["0D AS x1", "0D AS y1", "3D AS x2", "3D AS y2"]),
        F.lit(None).cast("timestamp_ntz").alias("from_ts"),
        at_epoch_second("250 * id").alias("to_ts"),
    )
    counts = collect_sorted_rows(
        count_points_by_window(points, windows), "window_id", "n"
    )
    assert counts == [(window_id, 750 * window_id) for window_id in range(4_000)]


def test_zone_tagging_does_not_shuffle_points(plan_of):
    plan_above_scan = plan_of(layers.tag_pickups_with_zone).partition("trips.parquet")[
        0
    ]
    assert "Exchange" not in plan_above_scan


def test_range_predicates_are_pushed_down(plan_of):
    pushed_filters = plan_of(layers.spatial_range_query).partition("PushedFilters")[2]
    assert len(re.findall(r"(Greater|Less)ThanOrEqual\((lon|lat)", pushed_filters)) == 4


def test_neighbourhood_aggregation_shuffles_once_by_tile(plan_of):
    assert re.findall(
        r"Exchange hashpartitioning\((\w+)", plan_of(cubes.gi_star_scores)
    ) == ["tile_cx"]


def test_top_k_per_group_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .*50, Partial", plan_of(variants.hotspots_per_payment_type)
    )


def test_build_cube_checkpoints_to_avoid_rescanning_trips(spark, data_dirs):
    cube = build_cube(read_points(spark, data_dirs["sf0.001"]))
    lineage = cube.rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage and "FileScanRDD" not in lineage


def test_top_k_avoids_global_sort_and_ranks_after_limit(plan_of):
    plan = plan_of(reports.hotspot_rank)
    _, limit_node, plan_below_limit = plan.partition("TakeOrderedAndProject")
    assert (
        limit_node
        and "Window" not in plan_below_limit
        and "rangepartitioning" not in plan
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_key_is_distributed_across_all_tasks_without_aqe(
    spark, static_plans, how
):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "int(IF(id % 3 = 0, 0, nullif(id, 7))) AS key"
    )
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS lane")
    joined_df = lookup_join(skewed_df, lookup_df, ["key"], how, limit=0)
    assert count_matching_tasks(joined_df, "key = 0") == 8
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_duplicate_rows_are_distributed_across_all_tasks(spark, static_plans):
    skewed_df = spark.range(30_000, numPartitions=64).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key"
    )
    joined_df = lookup_join(
        skewed_df, spark.range(30_000).selectExpr("id AS key"), ["key"], limit=0
    )
    assert (
        count_matching_tasks(joined_df, "key = 0") == 8 and joined_df.count() == 30_000
    )


def test_skewed_tile_or_location_is_distributed_across_all_tasks(spark, static_plans):
    boxes = spark.range(50).selectExpr(
        "id AS box", "id x1", "id y1", "id + 1 x2", "id + 1 y2"
    )
    join = BoxJoin(boxes, spatial_spans(), broadcast_limit=0)
    skewed_tile_df = spark.range(9_000).selectExpr(
        "0.1D + id / 2e4 AS lon", "0.5D AS lat"
    )
    skewed_location_df = spark.range(9_000).selectExpr(
        "id", "0.5D + id % 2 AS lon", "0.5D AS lat"
    )
    assert count_matching_tasks(join.pairs(skewed_tile_df), "box = 0") == 8
    assert (
        count_matching_tasks(
            join.first_match(skewed_location_df, ["box"]), "first.box = 0"
        )
        == 8
    )
