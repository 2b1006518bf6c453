"""The command line: ``python -m hotcells <command>``."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from hotcells.analyses.hotspots import TOP_K, to_geo_coordinates
from hotcells.analyses.outlines import trace_hot_area_outlines, write_polygon_layer
from hotcells.grid import CITY_GRID, Envelope, Grid
from hotcells.jobs.backfill import backfill_months
from hotcells.jobs.corrections import PickupTable, StoredCube
from hotcells.jobs.daily_cube import DailyCube
from hotcells.jobs.ingest import PickupArchive
from hotcells.jobs.reports import (
    Report,
    ReportOptions,
    run_dense_report,
    run_join_report,
    run_sparse_report,
)
from hotcells.jobs.trip_files import load_trip_files
from hotcells.operators.cube import build_cube
from hotcells.operators.points import (
    PICKUP,
    MalformedRecords,
    PointColumns,
    valid_points,
)
from hotcells.operators.scoring import top_cells
from hotcells.plans.catalogue import named_queries
from hotcells.runtime import get_spark_session
from hotcells.sources.tables import write_partitioned
from hotcells.sources.text_reports import LINE_LAYOUT, write_report
from hotcells.sources.trip_csv import TripFormat, read_lines, read_records
from hotcells.streaming.feed import read_feed
from hotcells.streaming.job import StreamJob
from hotcells.streaming.tables import CubeFixes, DeduplicatingIngest, LiveHotspots
from hotcells.streaming.windows import (
    BusySpells,
    HourlyCounts,
    SurgeAlerts,
    ZoneWindows,
)

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]

GRID_STREAMS = {
    "hotspots": LiveHotspots,
    "hourly-counts": HourlyCounts,
    "surge-alerts": SurgeAlerts,
    "busy-spells": BusySpells,
}


def dense(spark: SparkSession, args: Arguments) -> None:
    """Rank all cells and write the best as 'lat, lon, day, z' lines."""
    _print_top_k(
        run_dense_report(spark, args.trips, args.output, _build_report_options(args)),
        args.top,
    )


def sparse(spark: SparkSession, args: Arguments) -> None:
    """Rank the cells at or next to a pickup; write all and the best as '(lon,lat,day,z)' lines."""
    outputs = (args.ranking_output, args.top_output)
    _print_top_k(
        run_sparse_report(spark, args.trips, *outputs, _build_report_options(args)),
        args.top,
    )


def join(spark: SparkSession, args: Arguments) -> None:
    """Rank all cells, counted by a point-in-rectangle join."""
    _print_top_k(
        run_join_report(spark, args.trips, args.output, _build_report_options(args)),
        args.top,
    )


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Write the report of every month that does not have one yet."""
    months = backfill_months(
        spark, args.trips, args.output, _grid(args), args.top, args.format
    )
    for month in months:
        print(f"finished {month:%Y-%m}")


def outlines(spark: SparkSession, args: Arguments) -> None:
    """Write each day's hot areas as a GeoJSON layer of polygons with holes."""
    grid = _grid(args)
    counts = build_cube(valid_points(_trips(spark, args)), grid)
    write_polygon_layer(trace_hot_area_outlines(counts, grid), args.output)


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Validate trips into a typed point table by day, with a quarantine."""
    PickupArchive(spark, args.store).ingest(_trips(spark, args), args.strict)


def load_files(spark: SparkSession, args: Arguments) -> None:
    """Load CSV files of differing layouts into one typed table, with a quarantine."""
    load_trip_files(read_lines(spark, args.files), args.output)


def load_delivery(spark: SparkSession, args: Arguments) -> None:
    """Merge a named delivery of trips into a stored cube by date, once."""
    loaded = DailyCube(spark, args.store, _grid(args)).load(
        args.name, _trips(spark, args)
    )
    print("loaded" if loaded else "already loaded")


def merge_fixes(spark: SparkSession, args: Arguments) -> None:
    """Apply fixes to a table with one row per trip, creating it from the trips if need be."""
    table = PickupTable(spark, args.store)
    table.create(_trips(spark, args))
    table.apply(read_records(spark, args.fixes, args.format))
    if args.compact:
        table.compact()


def cube(spark: SparkSession, args: Arguments) -> None:
    """Store the count cube of the trips, unless it exists, and correct it for any fixes."""
    stored = StoredCube(spark, args.store, _grid(args))
    trips = _trips(spark, args)
    stored.create(trips)
    if args.fixes:
        stored.apply(read_records(spark, args.fixes, args.format), trips)


def score(spark: SparkSession, args: Arguments) -> None:
    """Write the report of a stored count cube, without going back to the trips."""
    grid = _grid(args)
    top = top_cells(StoredCube(spark, args.store, grid).read(), grid.lattice, args.top)
    write_report(to_geo_coordinates(top, grid), args.output)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a folder of tables and save its result as Parquet."""
    write_partitioned(named_queries()[args.name](spark, args.data_dir), args.output)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Keep counts, alerts or a ranking current while trips arrive in an inbox."""
    _run_streaming_job(GRID_STREAMS[args.job](spark, args.store, _grid(args)), args)


def stream_ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest the trips that arrive in an inbox, each once."""
    _run_streaming_job(DeduplicatingIngest(spark, args.store), args)


def stream_zones(spark: SparkSession, args: Arguments) -> None:
    """Keep sliding counts per zone while trips arrive in an inbox."""
    _run_streaming_job(
        ZoneWindows(spark, args.store, spark.read.parquet(args.zones)), args
    )


def stream_fixes(spark: SparkSession, args: Arguments) -> None:
    """Keep the count cube of the trips right while fixes arrive in an inbox."""
    _run_streaming_job(
        CubeFixes(spark, args.store, _trips(spark, args), _grid(args)), args
    )


def build_parser() -> argparse.ArgumentParser:
    source = argparse.ArgumentParser(add_help=False)
    source.add_argument(
        "--format", choices=get_args(TripFormat), default="csv", help="of inputs"
    )
    grid = argparse.ArgumentParser(add_help=False)
    grid.add_argument(
        "--area", nargs=4, type=float, metavar=("WEST", "EAST", "SOUTH", "NORTH")
    )
    grid.add_argument(
        "--step", type=float, default=CITY_GRID.step, help="square side in degrees"
    )
    grid.add_argument(
        "--step-y", type=float, help="cell height, if it is not the same as --step"
    )
    top = argparse.ArgumentParser(add_help=False)
    top.add_argument(
        "--top", type=int, default=TOP_K, help="how many hot spots to list"
    )
    strict = argparse.ArgumentParser(add_help=False)
    strict.add_argument(
        "--strict", action="store_true", help="fail on malformed records"
    )
    report = argparse.ArgumentParser(
        add_help=False, parents=[source, grid, top, strict]
    )
    report.add_argument(
        "--columns", nargs=3, default=PICKUP, metavar=("TIME", "LON", "LAT")
    )
    live = argparse.ArgumentParser(add_help=False)
    live.add_argument("--every", help="keep polling at an interval such as '5 minutes'")
    live.add_argument(
        "--partitions", type=int, help="of shuffles and state; fixed at first start"
    )

    parser = argparse.ArgumentParser(
        prog="hotcells", description="Space-time hot spot analysis."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Command, paths: str, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        purpose = inspect.getdoc(run)
        command = commands.add_parser(
            name, help=purpose, description=purpose, parents=options
        )
        command.set_defaults(run=run)
        for path in paths.split():
            command.add_argument(path)
        return command

    add(dense, "trips output", report)
    add(sparse, "trips ranking_output top_output", report)
    add(join, "trips", report).add_argument("output", nargs="?")
    add(backfill, "trips output", source, grid, top)
    add(outlines, "trips output", source, grid)
    add(ingest, "trips store", source, strict)
    add(load_files, "files output")
    add(load_delivery, "name trips store", source, grid)
    merge = add(merge_fixes, "trips fixes store", source)
    merge.add_argument(
        "--compact", action="store_true", help="rewrite the table for fast reads"
    )
    add(cube, "trips store", source, grid).add_argument("--fixes")
    add(score, "store output", grid, top)
    streams = add(stream, "inbox store", grid, live)
    streams.add_argument("--job", choices=GRID_STREAMS, required=True)
    add(stream_ingest, "inbox store", live)
    add(stream_zones, "zones inbox store", live)
    add(stream_fixes, "trips inbox store", source, grid, live)
    _describe_queries(add(query, ""))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    try:
        args.run(get_spark_session(f"hotcells {args.run.__name__}"), args)
    except (FileExistsError, MalformedRecords) as refusal:
        print(f"hotcells: {refusal}", file=sys.stderr)
        return 1
    return 0


def _describe_queries(command: argparse.ArgumentParser) -> None:
    queries = named_queries()
    command.add_argument("name", choices=queries, metavar="name")
    command.add_argument("data_dir")
    command.add_argument("output")
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}: {inspect.getdoc(run)}" for name, run in queries.items()
    )


def _trips(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_records(spark, args.trips, args.format)


def _grid(args: Arguments) -> Grid:
    area = Envelope(*args.area) if args.area else CITY_GRID.area
    return Grid(area, args.step, step_y=args.step_y)


def _build_report_options(args: Arguments) -> ReportOptions:
    columns = PointColumns(*args.columns)
    return ReportOptions(_grid(args), args.top, args.strict, columns, args.format)


def _print_top_k(report: Report, k: int) -> None:
    print(report.summary())
    for (line,) in (
        report.ranking.orderBy("rank").limit(k).select(LINE_LAYOUT.line()).collect()
    ):
        print(line)


def _run_streaming_job(job: StreamJob, args: Arguments) -> None:
    """Run a job until its inbox is drained or, when polling, until one of its queries fails."""
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    feed = read_feed(job.spark, args.inbox, job.feed_schema)
    queries = job.start(feed, args.partitions, **trigger)
    try:
        while not all([running.awaitTermination(1) for running in queries]):
            continue
    finally:
        for running in queries:
            running.stop()
