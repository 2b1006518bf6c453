"""Tests for stateful table jobs: idempotency, failure recovery and out-of-order input."""

from __future__ import annotations

from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.sql import functions as F

from hotcells.cli import main
from hotcells.grid import Grid
from hotcells.jobs.corrections import PickupTable, StoredCube
from hotcells.jobs.daily_cube import DailyCube
from hotcells.jobs.ingest import PickupArchive
from hotcells.jobs.trip_files import read_loaded_points, read_quarantined_lines
from hotcells.operators.points import MalformedRecords
from hotcells.sources.folders import Folder
from hotcells.sources.trip_csv import write_trip_csv
from tests.samples import (
    AIRPORT,
    FIX_SCHEMA,
    SUBURB,
    TRIP_SCHEMA,
    parse_datetime,
    make_fix,
    create_df,
    collect_sorted_rows,
    make_trip,
)

# All records in this file are synthetic. Some, like trip 4, are intentionally malformed.
TRIPS = [
    make_trip(1, "2015-01-05"),
    make_trip(1, "2015-01-05"),
    make_trip(2, "2015-01-06", AIRPORT),
    make_trip(3, "2015-02-05", ("0", "0")),
    make_trip(4, "2015-01-32", ("-73,9", "40.7")),
]
FIXES = [
    make_fix(10, 1, "2015-04-02", "2015-01-07", SUBURB),
    make_fix(11, 1, None, "2015-01-08"),
    make_fix(12, 2, "2015-04-01", "2015-01-09"),
    make_fix(13, 2, "2015-04-01", None),
    make_fix(14, 9, "2015-04-01", None),
    make_fix(15, 9, "2015-04-03", "2015-01-07", SUBURB),
]


@contextmanager
def stopped_before_commit():
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move_to", raise_interrupt)
        yield


def test_ingest_partitions_by_day_and_quarantines_malformed_records(spark, tmp_path):
    archive = PickupArchive(spark, tmp_path)
    trips_df = create_df(spark, TRIPS, TRIP_SCHEMA)
    archive.ingest(trips_df)
    day_5_df = archive.points(day=5)
    assert collect_sorted_rows(day_5_df, "trip_id", "status") == [
        (1, "ok"),
        (1, "ok"),
        (3, "outside"),
    ]
    assert all(
        "/day=5/" in file for (file,) in day_5_df.select(F.input_file_name()).collect()
    )
    assert collect_sorted_rows(archive.quarantine(), "trip_id", "reason", "raw.*") == [
        (4, "invalid time, invalid longitude", "2015-01-32", "-73,9", "40.7")
    ]

    paths_before_rerun = set(tmp_path.rglob("*"))
    archive.ingest(create_df(spark, TRIPS[::-1], TRIP_SCHEMA))
    assert set(tmp_path.rglob("*")) == paths_before_rerun
    archive.ingest(create_df(spark, TRIPS[1:3], TRIP_SCHEMA), strict=True)
    assert archive.points().count() == 2 and archive.quarantine().isEmpty()


def test_ingest_writes_nothing_when_validation_fails(spark, tmp_path):
    archive = PickupArchive(spark, tmp_path)
    trips_df = create_df(spark, TRIPS, TRIP_SCHEMA)
    with pytest.raises(ValueError, match="trip_id"):
        archive.ingest(trips_df.drop("trip_id"))
    with pytest.raises(MalformedRecords, match="1 malformed"):
        archive.ingest(trips_df, strict=True)
    assert list(tmp_path.iterdir()) == []


def test_files_with_different_layouts_load_into_one_table(spark, tmp_path):
    input_dir = tmp_path / "files"
    output_path = str(tmp_path / "out")
    input_dir.mkdir()
    header = "tpep_pickup_datetime,pickup_longitude,pickup_latitude"
    (input_dir / "a.csv").write_text(
        f"{header}\r\n2015-01-05,-74,40.7\r\n\r\n2015-01-05,x,1\r\n"
    )
    (input_dir / "b.csv").write_text(
        '\ufeffPickup_Latitude,"pickup_longitude",TPEP_pickup_datetime\n1,2,2015-1-6'
    )
    assert main(["load-files", str(input_dir), output_path]) == 0
    assert collect_sorted_rows(
        read_loaded_points(spark, output_path), "ts", "lon", "lat"
    ) == [
        (parse_datetime("2015-01-05"), -74, 40.7),
        (parse_datetime("2015-01-06"), 2, 1),
    ]
    (quarantined_row,) = read_quarantined_lines(spark, output_path).collect()
    assert quarantined_row.file_id.endswith("a.csv") and quarantined_row[1:3] == (
        4,
        "2015-01-05,x,1",
    )


def test_deliveries_load_exactly_once_across_interruptions_and_reruns(spark, tmp_path):
    january_df = create_df(
        spark,
        [make_trip(1, "2015-01-31", received="2015-01-31 01:00")] * 2,
        TRIP_SCHEMA,
    )
    february_rows = [
        make_trip(2, "2015-01-31", received="2015-02-09"),
        make_trip(3, "2015-02-01", received="2015-02-01"),
    ]
    february_df = create_df(spark, february_rows, TRIP_SCHEMA)
    assert DailyCube(spark, tmp_path).load("2015-02-01", february_df)
    with stopped_before_commit():
        DailyCube(spark, tmp_path).load("2015-01-01", january_df)

    cube = DailyCube(spark, tmp_path)
    assert not cube.load("2015-02-01", february_df)
    assert cube.load_months(january_df.unionByName(february_df)) == ["2015-01-01"]
    assert collect_sorted_rows(cube.read()) == [
        (26, 25, date(2015, 1, 31), 3, 2, parse_datetime("2015-02-09")),
        (26, 25, date(2015, 2, 1), 1, 1, parse_datetime("2015-02-01")),
    ]


def test_months_are_loaded_incrementally_and_recorded_even_without_pickups(
    spark, tmp_path, monkeypatch, capsys
):
    rows = [
        make_trip(1, "2015-01-05", ("0", "0"), "2015-01-31 23:59:59"),
        make_trip(2, "2015-01-05"),
    ]
    create_df(spark, rows, TRIP_SCHEMA).write.parquet(str(tmp_path / "archive"))
    trips_df = spark.read.parquet(str(tmp_path / "archive"))
    cube = DailyCube(spark, tmp_path / "cube")
    original_load = cube.load

    def interrupt_april_load(delivery, delivery_df):
        if delivery == "2015-04-01":
            delivery_df.explain("formatted")
            raise KeyboardInterrupt
        return original_load(delivery, delivery_df)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(cube, "load", interrupt_april_load)
        cube.load_months(trips_df)
    assert "LessThan(received_at,2015-05-01" in capsys.readouterr().out
    assert cube.loaded() == ["2015-01-01"] and cube.read().isEmpty()
    assert cube.load_months(trips_df) == ["2015-04-01"]
    assert cube.load_months(trips_df) == [] and collect_sorted_rows(
        cube.read(), "n"
    ) == [(1,)]


@pytest.mark.parametrize(
    "batches", [(FIXES[::2], FIXES[1::2]), (FIXES[1::2], FIXES[::2])]
)
@pytest.mark.parametrize("kind", [PickupTable, StoredCube])
def test_applying_fixes_is_order_independent_idempotent_and_atomic(
    spark, tmp_path, kind, batches
):
    trips_df = create_df(spark, TRIPS[:3], TRIP_SCHEMA)
    table = kind(spark, tmp_path)

    def apply_fixes(fixes):
        table.apply(
            create_df(spark, fixes, FIX_SCHEMA),
            *([trips_df] if kind is StoredCube else []),
        )

    table.create(trips_df)
    initial_rows = collect_sorted_rows(table.read())
    with stopped_before_commit():
        apply_fixes(FIXES)
    assert collect_sorted_rows(table.read()) == initial_rows

    for batch in batches:
        apply_fixes(batch)
    paths_before_rerun = set(tmp_path.rglob("*"))
    table.create(trips_df)
    apply_fixes(FIXES)
    assert set(tmp_path.rglob("*")) == paths_before_rerun
    corrected_pickup = (parse_datetime("2015-01-07"), -74.195, 40.555)
    expected = {
        PickupTable: [
            (1, *corrected_pickup, "amended"),
            (9, *corrected_pickup, "added"),
        ],
        StoredCube: [(5, 5, 7, 2)],
    }
    assert collect_sorted_rows(table.read()) == expected[kind]


def test_table_jobs_accept_csv_input_via_cli(spark, tmp_path):
    trips_path = str(tmp_path / "trips")
    fixes_path = str(tmp_path / "fixes")
    write_trip_csv(create_df(spark, TRIPS, TRIP_SCHEMA), trips_path)
    write_trip_csv(create_df(spark, FIXES, FIX_SCHEMA), fixes_path)
    assert main(["ingest", trips_path, str(tmp_path / "archive")]) == 0
    assert main(["load-delivery", "monday", trips_path, str(tmp_path / "daily")]) == 0
    assert (
        main(
            [
                "merge-fixes",
                trips_path,
                fixes_path,
                str(tmp_path / "current"),
                "--compact",
            ]
        )
        == 0
    )
    assert PickupArchive(spark, tmp_path / "archive").points().count() == 4
    assert collect_sorted_rows(DailyCube(spark, tmp_path / "daily").read(), "n") == [
        (1,),
        (2,),
    ]
    current_df = PickupTable(spark, tmp_path / "current").read()
    assert all("/v0000000002/" in file for file in current_df.inputFiles())
    assert collect_sorted_rows(current_df, "trip_id") == [(1,), (3,), (4,), (9,)]


def test_stored_cube_rejects_mismatched_grid(spark, tmp_path):
    StoredCube(spark, tmp_path, Grid(step=0.02)).create(
        create_df(spark, TRIPS, TRIP_SCHEMA)
    )
    assert StoredCube(spark, tmp_path, Grid(step=0.02)).read().count() == 2
    with pytest.raises(ValueError, match="28x20x31, not .*55x40x31"):
        StoredCube(spark, tmp_path)
