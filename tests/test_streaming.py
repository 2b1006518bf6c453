"""Tests for streaming jobs across restarts and micro-batch replays."""

from __future__ import annotations

import os
from functools import partial

import pytest

from hotcells import hotspots, valid_points
from hotcells.cli import main
from hotcells.operators.box_join import BoxJoin
from hotcells.runtime import session_settings
from hotcells.sources.id_index import IdIndex
from hotcells.streaming import windows
from hotcells.streaming.feed import read_feed
from hotcells.streaming.tables import CubeFixes, DeduplicatingIngest, LiveHotspots
from hotcells.streaming.windows import (
    BusySpells,
    HourlyCounts,
    SurgeAlerts,
    ZoneWindows,
)
from tests.samples import (
    AIRPORT,
    SUBURB,
    TRIP_SCHEMA,
    parse_datetime,
    make_fix,
    create_df,
    collect_sorted_rows,
    make_trip,
)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends input rows and runs a job on all available data.

    Each call simulates a scheduled run. With ``crash``, the last batch writes its output but its
    checkpoint commit is removed, as if the job had failed just before committing.
    """
    input_dir = str(tmp_path / "inbox")

    def run(job, rows, crash=False):
        create_df(spark, rows, job.feed_schema).write.mode("append").parquet(input_dir)
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": str(not crash)}
        with session_settings(spark, settings):
            queries = job.start(
                read_feed(spark, input_dir, job.feed_schema), availableNow=True
            )
        for query in queries:
            query.awaitTermination()
        for commit_log in tmp_path.glob("job/checkpoints/*/commits") if crash else ():
            last_batch_id = max(int(entry.name) for entry in commit_log.glob("[0-9]*"))
            for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                (commit_log / name).unlink()

    return run


@pytest.fixture
def index_reads(monkeypatch):
    """Record the index name and the number of files and rows read for each ID index lookup."""
    reads, original_open = [], IdIndex.open

    def open_and_record(index, requested_ids):
        index_slice = original_open(index, requested_ids)
        reads.append((index.name, len(index_slice.files), index_slice.rows.count()))
        return index_slice

    monkeypatch.setattr(IdIndex, "open", open_and_record)
    return reads


def midtown_windows(spark, root):
    schema = "zone_id bigint, x1 double, y1 double, x2 double, y2 double"
    return ZoneWindows(
        spark, root, create_df(spark, [(7, -74.0, 40.7, -73.9, 40.8)], schema)
    )


def make_on_time_trip(trip_id, event_time, **place):
    """Build a trip whose received time equals its pickup time."""
    return make_trip(trip_id, event_time, received=event_time, **place)


def test_each_trip_is_ingested_once(spark, root, deliver):
    job = DeduplicatingIngest(spark, root)
    # The unparseable timestamp is synthetic test data.
    first_batch = [
        make_trip(1, "2015-01-05"),
        make_trip(1, "2015-01-05", SUBURB),
        make_trip(2, "never"),
    ]
    deliver(job, first_batch, crash=True)
    deliver(
        job, [make_trip(id_, "2015-01-01", received="2016-01-01") for id_ in (1, 2)]
    )
    assert collect_sorted_rows(job.result(), "trip_id", "ts", "lon") == [
        (1, parse_datetime("2015-01-05"), -74.195),
        (2, parse_datetime("2015-01-01"), -73.985),
    ]
    assert collect_sorted_rows(job.quarantine()) == first_batch[2:]


def test_late_duplicates_do_not_trigger_full_index_scan(
    spark, root, deliver, index_reads
):
    job = DeduplicatingIngest(spark, root, ids_per_file=100)
    for first_id in range(0, 2_400, 300):
        deliver(
            job,
            [
                make_trip(id_, "2015-01-05")
                for id_ in [3, *range(first_id, first_id + 300)]
            ],
        )
    assert collect_sorted_rows(job.result(), "trip_id") == [
        (id_,) for id_ in range(2_400)
    ]
    assert len(index_reads) == 8
    assert all(
        num_files <= 2 and num_rows < 200 for _, num_files, num_rows in index_reads
    )


def test_streaming_ranking_matches_batch_ranking_after_each_run(spark, root, deliver):
    job, all_rows = LiveHotspots(spark, root), []
    for rows in (
        [make_trip(1, "2015-03-05")],
        [make_trip(2, "2001-01-01", AIRPORT)] * 2,
    ):
        deliver(job, rows, crash=not all_rows)
        all_rows += rows
        assert collect_sorted_rows(job.result()) == collect_sorted_rows(
            hotspots(valid_points(create_df(spark, all_rows, TRIP_SCHEMA)))
        )


def test_hourly_windows_close_on_time_and_exclude_future_and_late_events(
    spark, root, deliver
):
    job = HourlyCounts(spark, root)
    hour = "2015-03-08 02:00:00"
    future_trip = make_trip(3, "2035-01-01", received="2015-03-09 02:59:59")
    deliver(
        job,
        [
            make_on_time_trip(1, hour),
            make_on_time_trip(2, "2015-03-09 02:59:59"),
            future_trip,
        ],
        crash=True,
    )
    trip_at_cutoff = make_trip(4, "2015-03-08 02:59:59", received="2015-03-09 02:59:59")
    late_trip = make_trip(5, "2015-03-08 02:59:59", received="2015-03-09 03:00:00")
    deliver(job, [trip_at_cutoff, late_trip])
    assert job.closed_hours().isEmpty()

    deliver(job, [make_on_time_trip(6, "2015-03-09 03:00:00")])
    assert collect_sorted_rows(job.closed_hours()) == [
        (26, 25, parse_datetime(hour), 2)
    ]
    assert collect_sorted_rows(job.open_hours(), "hour_start") == [
        (parse_datetime("2015-03-09 02"),),
        (parse_datetime("2015-03-09 03"),),
    ]
    assert collect_sorted_rows(job.set_aside(), "trip_id", "reason") == [
        (3, "future"),
        (5, "late"),
    ]


def test_alerts_are_emitted_once_and_retain_closed_hour_state(spark, root, deliver):
    job = SurgeAlerts(spark, root)
    deliver(job, [make_on_time_trip(1, "2015-01-01 10:00:00")] * 18)
    assert job.emitted().isEmpty()
    deliver(
        job,
        [make_on_time_trip(2, "2015-01-02 10:00:00")] * 3
        + [make_on_time_trip(3, "2015-01-02 11:00:00")] * 3,
    )
    deliver(job, [make_on_time_trip(4, "2015-01-03 12:00:00")] * 2, crash=True)
    deliver(job, [make_on_time_trip(5, "2015-01-03 12:30:00")], crash=True)
    deliver(job, [make_on_time_trip(6, "2015-01-03 12:40:00")])
    closed_alerts = [
        (parse_datetime("2015-01-01 10"), 18, 0),
        (parse_datetime("2015-01-02 11"), 3, 3),
    ]
    assert (
        collect_sorted_rows(job.emitted(), "hour_start", "n", "previous")
        == closed_alerts
    )
    open_alert = (parse_datetime("2015-01-03 12"), 4, 0)
    assert collect_sorted_rows(job.result(), "hour_start", "n", "previous") == [
        *closed_alerts,
        open_alert,
    ]


def test_delayed_pickup_merges_two_sessions(spark, root, deliver):
    job = BusySpells(spark, root)
    times = ["2015-01-01 10:00:00", "2015-01-01 10:20:00", "2015-01-01 10:30:01"]
    deliver(job, [make_on_time_trip(1, time) for time in times])
    assert job.result().count() == 3 and job.closed_spells().isEmpty()
    deliver(
        job,
        [make_trip(2, "2015-01-01 10:10:00", received="2015-01-02 10:10:00")],
        crash=True,
    )
    deliver(job, [make_on_time_trip(3, "2015-01-02 10:35:00")])
    assert collect_sorted_rows(job.closed_spells()) == [
        (26, 25, parse_datetime(times[0]), parse_datetime(times[1]), 3)
    ]
    assert collect_sorted_rows(job.result(), "n") == [(1,), (1,), (3,)]


@pytest.mark.parametrize(
    "kind", [HourlyCounts, SurgeAlerts, BusySpells, midtown_windows]
)
def test_on_time_rows_before_unix_epoch_are_counted(spark, root, deliver, kind):
    job, years = kind(spark, root), [2, 1969, 2015]
    for batch_years in (years[:2], years[2:]):
        deliver(
            job,
            [make_on_time_trip(1, f"{year:04d}-06-15 10:30:00") for year in batch_years]
            * 3,
        )
    time_col = job.result().columns[1 if kind is midtown_windows else 2]
    assert collect_sorted_rows(
        job.result().selectExpr(f"year({time_col})", "n").distinct()
    ) == [(year, 3) for year in years]


@pytest.mark.parametrize("broadcast_limit", [0, 2**20])
def test_zone_sliding_window_counts(spark, root, deliver, monkeypatch, broadcast_limit):
    monkeypatch.setattr(
        windows, "BoxJoin", partial(BoxJoin, broadcast_limit=broadcast_limit)
    )
    job = midtown_windows(spark, root)
    deliver(
        job,
        [
            make_on_time_trip(1, "2015-01-02 05:59:59"),
            make_on_time_trip(2, "2015-01-02 06:00:00", place=AIRPORT),
        ],
        True,
    )
    deliver(
        job,
        [
            make_on_time_trip(3, "2015-01-02 06:00:00"),
            make_on_time_trip(4, "2015-01-03 13:00:00", place=AIRPORT),
        ],
    )
    counts = collect_sorted_rows(job.result(), "window_start", "n")
    assert counts[0][0] == parse_datetime("2015-01-01 06") and [
        n for _, n in counts
    ] == [1, 2, 2, 2, 1]


def test_fixes_retract_superseded_counts(spark, root, deliver):
    job = CubeFixes(
        spark, root, create_df(spark, [make_trip(1, "2015-01-05")] * 2, TRIP_SCHEMA)
    )
    deliver(job, [make_fix(1, 1, "2015-04-02", "2015-01-06", AIRPORT)], crash=True)
    assert collect_sorted_rows(job.result()) == [(46, 14, 6, 1)]
    deliver(
        job,
        [
            make_fix(2, 1, "2015-04-01", None),
            make_fix(3, 8, None, "2015-01-07", SUBURB),
        ],
    )
    assert collect_sorted_rows(job.result()) == [(5, 5, 7, 1), (46, 14, 6, 1)]


def test_fix_batch_reads_only_index_files_for_referenced_trips(
    spark, root, deliver, index_reads
):
    trips_df = create_df(
        spark, (make_trip(id_, "2015-01-05") for id_ in range(3_000)), TRIP_SCHEMA
    )
    for batch in range(3):
        job = CubeFixes(
            spark, root, trips_df if batch == 0 else trips_df.limit(0), ids_per_file=100
        )
        deliver(
            job,
            [
                make_fix(1, id_, None, None)
                for id_ in (batch, 1_500 + batch, 2_999 - batch)
            ],
        )
    assert collect_sorted_rows(job.result()) == [(26, 25, 5, 2_991)]
    assert [num_files for name, num_files, _ in index_reads if name == "cells"] == [
        3,
        3,
        3,
    ]
    assert all(num_rows < 450 for *_, num_rows in index_reads)


def test_cli_processes_all_input_files_regardless_of_age(spark, tmp_path, root):
    input_dir = tmp_path / "inbox"
    trips_df = create_df(
        spark, [make_on_time_trip(1, "2015-01-01 10:30:00")], TRIP_SCHEMA
    )
    for batch_name, modified_at in {
        "fresh": parse_datetime("2015-06-01"),
        "stale": parse_datetime("2015-01-01"),
    }.items():
        trips_df.write.parquet(str(input_dir / batch_name))
        for file in (input_dir / batch_name).iterdir():
            os.utime(file, (modified_at.timestamp(), modified_at.timestamp()))
        assert (
            main(
                [
                    "stream",
                    "--job=hourly-counts",
                    "--partitions=3",
                    str(input_dir),
                    root,
                ]
            )
            == 0
        )
    assert len(list(tmp_path.glob("job/checkpoints/counts/state/0/[0-9]*"))) == 3
    assert collect_sorted_rows(HourlyCounts(spark, root).result()) == [
        (26, 25, parse_datetime("2015-01-01 10"), 2)
    ]
