"""Tests for reading and writing files, directories and stored tables."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pyarrow.dataset as ds
import pytest

from hotcells import runtime
from hotcells.grid import Envelope
from hotcells.runtime import session_settings
from hotcells.sources.folders import Folder
from hotcells.sources.point_store import read_range, write_clustered
from hotcells.sources.tables import parallelize_scan, read_table
from hotcells.sources.text_reports import (
    LINE_LAYOUT,
    TUPLE_LAYOUT,
    read_report,
    write_report,
)
from hotcells.sources.trip_csv import read_lines, read_trip_csv, write_trip_csv
from hotcells.sources.versioned import KeyedTable, VersionedStore
from tests.comparing import assert_same_rows
from tests.samples import create_df, read_output_lines, collect_sorted_rows


def test_csv_round_trip_preserves_values(spark, tmp_path):
    values = [
        " 1 ",
        "\t1",
        'a, "b"',
        '"',
        "back\\slash\\",
        "two\nlines",
        "a\rb",
        "a\r\nb",
        "ñケ",
        "#",
        None,
    ]
    df = create_df(
        spark,
        [(value, str(id_)) for id_, value in enumerate(values)],
        "text string, id string",
    )
    write_trip_csv(df, str(tmp_path / "csv"))
    assert collect_sorted_rows(
        read_trip_csv(spark, str(tmp_path / "csv"), multiline=True)
    ) == collect_sorted_rows(df)


def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "a.csv").write_text("lon,lat\n1,2\n")
    (tmp_path / "b.csv").write_text("lat,lon\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_trip_csv(spark, str(tmp_path)).collect()


def test_line_numbers_continue_across_file_splits(spark, tmp_path):
    for name, line_count in {"long.csv": 3_000, "short.csv": 2}.items():
        (tmp_path / name).write_text(
            "".join(f"{name} {line_no}\n" for line_no in range(1, line_count + 1))
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        lines_df = read_lines(spark, str(tmp_path))
        filtered_rows = lines_df.where(
            "line_no > 1 AND line_text NOT LIKE '%7'"
        ).collect()
    assert len(filtered_rows) == 2_700
    assert all(
        row.line_text == f"{Path(row.file_id).name} {row.line_no}"
        for row in filtered_rows
    )


@pytest.mark.parametrize(
    ("layout", "first_line"),
    [(LINE_LAYOUT, "40.75, -74.0, 14, 12.5"), (TUPLE_LAYOUT, "(-74.0,40.75,14,12.5)")],
)
def test_report_round_trip_preserves_order_and_values(
    spark, tmp_path, layout, first_line
):
    rows = [(1, 40.1 + 0.2, -73.98, 0, -1e-7), (0, 40.75, -74.0, 14, 12.5)]
    ranked_df = create_df(
        spark, rows, "rank int, lat double, lon double, day int, z double"
    )
    write_report(ranked_df.orderBy("rank"), str(tmp_path / "top"), layout)
    assert read_output_lines(tmp_path / "top")[0] == first_line
    reloaded_df = read_report(spark, str(tmp_path / "top"), layout)
    assert collect_sorted_rows(reloaded_df) == collect_sorted_rows(
        ranked_df, *layout.fields
    )


def test_small_range_query_prunes_most_row_groups(spark, tmp_path, many_partitions):
    points_df = spark.range(150_000, numPartitions=8).selectExpr(
        "id",
        "IF(id % 3 = 0, -73.8D, -74.25 + 0.55 * rand(1)) AS lon",
        "IF(id % 3 = 0, 40.6D, 40.5 + 0.4 * rand(100)) AS lat",
    )
    store_path = str(tmp_path / "points")
    bbox = Envelope(-74.0, -73.98, 40.75, 40.77)
    write_clustered(points_df, store_path, row_group_bytes=16_384)
    assert_same_rows(
        read_range(spark, store_path, bbox), points_df.where(bbox.contains())
    )

    lon, lat = ds.field("lon"), ds.field("lat")
    in_bbox = (lon >= bbox.x1) & (lon <= bbox.x2) & (lat >= bbox.y1) & (lat <= bbox.y2)
    files = list(ds.dataset(store_path).get_fragments())
    matching_row_groups = sum(len(file.split_by_row_group(in_bbox)) for file in files)
    assert 0 < matching_row_groups <= 0.1 * sum(file.num_row_groups for file in files)
    assert max(file.count_rows() for file in files) < 150_000 / 4


def test_failed_publish_leaves_no_partial_output(spark, tmp_path):
    with pytest.raises(KeyboardInterrupt), Folder(
        spark, tmp_path / "out"
    ).publishing() as staging_dir:
        spark.range(3).write.parquet(staging_dir.path)
        raise KeyboardInterrupt
    assert list(tmp_path.iterdir()) == []


def test_concurrent_commit_fails_for_slower_writer(spark, tmp_path):
    first = VersionedStore(spark, tmp_path)
    second = VersionedStore(spark, tmp_path)
    with pytest.raises(FileExistsError), first.committing("slow") as slow_version:
        spark.range(1).write.parquet(f"{slow_version}/rows")
        with second.committing("fast") as fast_version:
            spark.range(2).write.parquet(f"{fast_version}/rows")
    assert first.labels() == ["fast"]


def test_keyed_table_upsert_keeps_latest_row_across_snapshots(spark, tmp_path):
    store = VersionedStore(spark, tmp_path)
    schema = "key int, value int"
    expected = {}
    table = KeyedTable(store, "rows", schema, ["key"], max_changes=2)
    assert table.read().isEmpty()
    for step in range(5):
        changes = {0: step, step: step, 10 + step // 2: step}
        with store.committing(f"step-{step}") as version:
            table.upsert(version, create_df(spark, changes.items(), schema))
        expected |= changes
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_intermediate_results_use_configured_shared_folder(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {runtime.SHARED_FOLDER_SETTING: str(tmp_path)}):
            files = runtime.stored(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)


def test_cluster_without_shared_folder_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("count", [0, 1_000])
def test_single_row_group_scan_uses_all_cores_without_shuffle(
    spark, tmp_path, capsys, count
):
    spark.range(count).selectExpr("id % 7 AS n").coalesce(1).write.parquet(
        f"{tmp_path}/t.parquet"
    )
    parallelized_df = parallelize_scan(read_table(spark, str(tmp_path), "t"))
    rows = parallelized_df.selectExpr("*", "spark_partition_id()").collect()
    assert sorted(n for n, _ in rows) == sorted(id_ % 7 for id_ in range(count))
    assert len({partition_id for _, partition_id in rows}) == min(
        count, runtime.core_count(spark)
    )
    parallelized_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_parallelize_scan_is_noop_with_enough_partitions(spark, tmp_path):
    num_files = 2 * runtime.core_count(spark)
    spark.range(10 * num_files, numPartitions=num_files).write.parquet(
        f"{tmp_path}/t.parquet"
    )
    df = read_table(spark, str(tmp_path), "t")
    assert parallelize_scan(df) is df
