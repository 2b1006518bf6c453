"""Test the report jobs end to end through the CLI, from CSV input to text output."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from hotcells.cli import main
from hotcells.jobs import backfill
from hotcells.jobs import reports as report_jobs
from hotcells.jobs.backfill import (
    backfill_months,
    list_completed_months,
    read_monthly_reports,
)
from hotcells.plans import rectangles, reports
from hotcells.plans.inputs import export_csv, read_trips
from hotcells.runtime import core_count
from hotcells.sources.folders import Folder
from hotcells.sources.trip_csv import read_records, write_trip_csv
from tests.comparing import run_sql
from tests.samples import (
    AIRPORT,
    TRIP_SCHEMA,
    create_df,
    read_output_lines,
    collect_sorted_rows,
    make_trip,
)

# Synthetic data; the last two records are intentionally malformed.
TRIP_CSV_TEXT = '''\
pickup_latitude,remarks,tpep_pickup_datetime,pickup_longitude
40.5,"wide, ""quoted""",2015-01-01 08:00:00,-74.25
0,,2015-01-01 08:00:00,0
40.5,,2015-01-32 08:00:00,-74.25
40.5
'''


@pytest.fixture
def trip_file(spark, tmp_path):
    path = tmp_path / "trips.csv"
    path.write_text(TRIP_CSV_TEXT)
    return str(path)


def numbers(line):
    return [float(part) for part in line.strip("()").split(",")]


def test_dense_report(trip_file, tmp_path, capsys):
    assert main(["dense", trip_file, str(tmp_path / "top")]) == 0
    lines = read_output_lines(tmp_path / "top")
    stdout = capsys.readouterr().out
    assert len(lines) == 50 and lines[0].startswith("40.5, -74.25, 0, 92.32551")
    assert stdout.splitlines()[-50:] == lines
    assert "1 in the study area, 1 outside, 2 malformed" in stdout
    assert f"mean: {1 / 68_200}, standard deviation: 0.003829" in stdout


def test_sparse_report(trip_file, tmp_path, capsys, many_partitions):
    assert (
        main(
            [
                "sparse",
                trip_file,
                str(tmp_path / "all"),
                str(tmp_path / "top"),
                "--top",
                "3",
            ]
        )
        == 0
    )
    ranking = read_output_lines(tmp_path / "all")
    assert len(ranking) == 8 and ranking[0].startswith("(-74.25,40.5,0,92.32551")
    assert ranking == sorted(
        ranking, key=lambda line: (-numbers(line)[3], numbers(line))
    )
    assert read_output_lines(tmp_path / "top") == ranking[:3]
    assert "68200 cells, 8 scored" in capsys.readouterr().out


def test_join_report_with_custom_grid(trip_file, capsys):
    assert (
        main(
            [
                "join",
                trip_file,
                "--area",
                "-2",
                "2",
                "-1",
                "2",
                "--step",
                "1",
                "--top",
                "1",
            ]
        )
        == 0
    )
    stdout_lines = capsys.readouterr().out.splitlines()
    assert stdout_lines[1:3] == [
        "day 1: 4 rectangles, 4 matches, 4 rectangles so far",
        "day 2: 0 rectangles, 0 matches, 4 rectangles so far",
    ]
    assert "4 x 3 squares" in stdout_lines[32] and stdout_lines[-1].startswith(
        "-1.0, -1.0, 1, "
    )
    assert stdout_lines[33].startswith("matches: 4, mean: ")


def test_join_report_with_non_square_cells(trip_file, capsys):
    grid_args = ["--area", "-2", "2", "-1", "2", "--step", "1", "--step-y", "0.4"]
    assert main(["join", trip_file, *grid_args]) == 0
    stdout = capsys.readouterr().out
    assert "4 x 8 squares" in stdout and "matches: 2, " in stdout


def test_report_queries_read_all_columns(spark, data_dirs, monkeypatch):
    columns_read = []

    def spy_read_records(*args):
        columns_read.append((records_df := read_records(*args)).columns)
        return records_df

    monkeypatch.setattr(report_jobs, "read_records", spy_read_records)
    reports.hotspots_dense(spark, data_dirs["sf0.001"])
    assert columns_read == [read_trips(spark, data_dirs["sf0.001"]).columns]


def test_exported_csv_read_parallelism_scales_with_core_count(spark, data_dirs):
    trips_df = read_trips(spark, data_dirs["sf0.01"])
    records_df = read_records(spark, export_csv(trips_df), "multiline-csv")
    partitions = records_df.groupBy(F.spark_partition_id()).count().collect()
    assert (
        len(partitions) > core_count(spark) / 2
        and sum(n for _, n in partitions) == trips_df.count()
    )


def test_join_report_daily_summary_matches_reference_sql(spark, data_dir):
    options = report_jobs.ReportOptions(file_format="parquet")
    report = report_jobs.run_join_report(
        spark, f"{data_dir}/trips.parquet", options=options
    )
    expected = run_sql(rectangles.DAILY_JOIN_SUMMARY_SQL, data_dir).to_pylist()
    assert list(report.days) == sorted(tuple(row.values()) for row in expected)
    assert report.census.matches == sum(day.matches for day in report.days)


@pytest.mark.parametrize("command", [["dense"], ["join"], ["sparse", "all"]])
def test_reports_fail_on_strict_validation_or_existing_output(
    trip_file, tmp_path, capsys, command
):
    args = [
        command[0],
        trip_file,
        *(str(tmp_path / name) for name in [*command[1:], "top"]),
    ]
    assert main([*args, "--strict"]) == 1
    assert "2 malformed" in capsys.readouterr().err
    (tmp_path / "top").mkdir()
    assert main(args) == 1
    assert "already exists" in capsys.readouterr().err
    assert sorted(path.name for path in tmp_path.rglob("*")) == ["top", "trips.csv"]


def test_score_command_reads_saved_cube(trip_file, tmp_path):
    assert main(["cube", trip_file, str(tmp_path / "cube")]) == 0
    assert main(["score", str(tmp_path / "cube"), str(tmp_path / "top")]) == 0
    assert read_output_lines(tmp_path / "top")[0].startswith(
        "40.5, -74.25, 0, 92.32551"
    )


def test_query_command_writes_parquet(spark, data_dirs, tmp_path):
    assert (
        main(["query", "report_lines", data_dirs["awkward"], str(tmp_path / "out")])
        == 0
    )
    saved_rows = collect_sorted_rows(spark.read.parquet(str(tmp_path / "out")))
    expected = run_sql(
        f"{reports.HOTSPOTS_DENSE_SQL} ORDER BY rank", data_dirs["awkward"]
    )
    assert [[rank, *numbers(line)] for rank, line in saved_rows] == [
        pytest.approx(list(row.values())) for row in expected.to_pylist()
    ]


def test_backfill_resumes_after_interruption(spark, tmp_path, monkeypatch):
    rows = [
        make_trip(1, "2015-01-05"),
        make_trip(2, "2015-02-05"),
        make_trip(3, "2016-02-29", AIRPORT),
    ]
    archive_path = str(tmp_path / "archive")
    reports_dir = tmp_path / "reports"
    create_df(spark, rows, TRIP_SCHEMA).write.parquet(archive_path)
    output_path = str(reports_dir)
    original_move_to = Folder.move_to

    def interrupt_on_february(staging_dir, target):
        if "2015-02" in target.path:
            raise KeyboardInterrupt
        original_move_to(staging_dir, target)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move_to", interrupt_on_february)
        backfill_months(spark, archive_path, output_path)
    assert list_completed_months(spark, output_path) == [date(2015, 1, 1)]
    january_files = set((reports_dir / "month_start=2015-01-01").iterdir())

    assert backfill_months(spark, archive_path, output_path) == [
        date(2015, 2, 1),
        date(2016, 2, 1),
    ]
    assert backfill_months(spark, archive_path, output_path) == []
    assert set((reports_dir / "month_start=2015-01-01").iterdir()) == january_files
    ranked_rows = collect_sorted_rows(read_monthly_reports(spark, output_path))
    written_rows = [
        numbers(line)
        for month_dir in sorted(reports_dir.iterdir())
        for line in read_output_lines(month_dir)
    ]
    assert len(written_rows) == 150 and written_rows == [
        list(row[2:]) for row in ranked_rows
    ]
    assert written_rows[:50] == written_rows[50:100]


def test_backfill_skips_completed_chunks_on_resume(spark, tmp_path, monkeypatch):
    for day, name in enumerate(["a [1].csv", "b 100%.csv", "c.csv"], 1):
        batch_df = create_df(
            spark, [make_trip(day, f"2015-01-0{day}")] * day, TRIP_SCHEMA
        )
        write_trip_csv(batch_df.coalesce(1), str(tmp_path / "archive" / name))
    seen_trip_ids = []
    original_valid_points = backfill.valid_points

    def interrupt_on_third_chunk(trips_df):
        seen_trip_ids.extend(row.trip_id for row in trips_df.distinct().collect())
        if len(seen_trip_ids) == 3:
            raise KeyboardInterrupt
        return original_valid_points(trips_df)

    def run_backfill(output, files_per_chunk):
        options = {"file_format": "csv", "files_per_chunk": files_per_chunk}
        backfill_months(
            spark, f"{tmp_path}/archive/*", f"{tmp_path}/{output}", **options
        )
        return collect_sorted_rows(read_monthly_reports(spark, f"{tmp_path}/{output}"))

    single_chunk_rows = run_backfill("whole", 3)
    monkeypatch.setattr(backfill, "valid_points", interrupt_on_third_chunk)
    with pytest.raises(KeyboardInterrupt):
        run_backfill("chunked", 1)
    assert (
        run_backfill("chunked", 1) == single_chunk_rows and len(single_chunk_rows) == 50
    )
    assert seen_trip_ids == [1, 2, 3, 3]
