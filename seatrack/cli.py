"""Command-line interface for the closest-encounter job, predefined queries and streaming jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import SparkSession

from seatrack.jobs.closest_encounter import search_csv_folder
from seatrack.jobs.ingest import archive_folder, ingest_folder
from seatrack.plans import (
    encounters,
    learning,
    preparation,
    records,
    search,
    steps,
    traffic,
)
from seatrack.settings import SearchSettings
from seatrack.sources.csv_files import FILE_PATTERN
from seatrack.sources.tables import UnusableInput, read_table
from seatrack.streaming.csv_intake import CsvIntake, watch_folder
from seatrack.streaming.feed import read_feed
from seatrack.streaming.routing import ReportRouting
from seatrack.streaming.search import CleanPositions, DailyClosest, ProximityAlerts
from seatrack.streaming.traffic import TrafficWindows, ZoneOccupancy
from seatrack.streaming.vessels import LatestPositions, SignalLossAlerts

log = logging.getLogger(__name__)

SUCCESS, UNUSABLE_INPUT, NO_RESULT = 0, 1, 2

STREAMS = {
    "csv-intake": CsvIntake,
    "report-routing": ReportRouting,
    "clean-positions": CleanPositions,
    "proximity-alerts": ProximityAlerts,
    "daily-closest": DailyClosest,
    "traffic-windows": TrafficWindows,
    "zone-occupancy": ZoneOccupancy,
    "latest-positions": LatestPositions,
    "signal-loss-alerts": SignalLossAlerts,
}

QUERIES: dict[str, Callable] = {
    name: function
    for module in (preparation, search, encounters, traffic, records, learning, steps)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Cluster settings come from the standard Spark configuration."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("seatrack").setLevel(logging.INFO)
    try:
        return args.run(args)
    except UnusableInput as error:
        log.error("%s", error)
        return UNUSABLE_INPUT


def _closest(args: argparse.Namespace) -> int:
    spark = _get_spark_session(args)
    settings = _settings(args)
    result = search_csv_folder(spark, args.input, args.output, args.pattern, settings)
    result.write_plot(args.output)
    print(result.text)
    return SUCCESS if result.found else NO_RESULT


def _ingest(args: argparse.Namespace) -> int:
    ingest_folder(_get_spark_session(args), args.input, args.output, args.pattern)
    return SUCCESS


def _archive(args: argparse.Namespace) -> int:
    archive_folder(_get_spark_session(args), args.input, args.output, args.pattern)
    return SUCCESS


def _list(_: argparse.Namespace) -> int:
    for name, function in QUERIES.items():
        print(f"{name:<32}{inspect.getdoc(function).splitlines()[0]}")
    return SUCCESS


def _query(args: argparse.Namespace) -> int:
    result = QUERIES[args.name](_get_spark_session(args), args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)
    return SUCCESS


def _stream(args: argparse.Namespace) -> int:
    spark = _get_spark_session(args)
    job_class = STREAMS[args.name]
    job_kwargs = {}
    if job_class is ZoneOccupancy:
        if not args.tables:
            raise UnusableInput(
                "zone-occupancy needs --tables, the folder that holds sea_zones"
            )
        job_kwargs["zones"] = read_table(spark, args.tables, "sea_zones")
    job = job_class(spark, args.output, settings=_settings(args), **job_kwargs)
    if job_class is CsvIntake:
        source = watch_folder(spark, args.input, args.pattern)
    else:
        source = read_feed(spark, args.input)
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(source, **trigger).awaitTermination()
    return SUCCESS


def _get_spark_session(args: argparse.Namespace) -> SparkSession:
    return (
        SparkSession.builder.appName("seatrack")
        .config("spark.ui.enabled", args.spark_ui)
        .getOrCreate()
    )


def _settings(args: argparse.Namespace) -> SearchSettings:
    return SearchSettings(
        **{
            setting.name: getattr(args, setting.name)
            for setting in fields(SearchSettings)
        }
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="seatrack", description="Vessel position analytics on Spark."
    )
    parser.add_argument(
        "--spark-ui",
        action="store_true",
        help="serve Spark's web page while the command runs",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        return subparser

    closest = add_command(
        "closest",
        _closest,
        "find the closest encounter in a folder of CSV files; status 2 if none",
    )
    ingest = add_command(
        "ingest", _ingest, "load a folder of CSV files into a typed Parquet table"
    )
    archive = add_command(
        "archive",
        _archive,
        "store a folder of CSV files as text, with every column under its name",
    )
    add_command("list", _list, "list the ready-made queries")

    query = add_command("query", _query, "run a ready-made query on the Parquet tables")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="a name from 'seatrack list'"
    )
    query.add_argument(
        "--tables", required=True, help="folder that holds the input tables"
    )
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )

    stream = add_command("stream", _stream, "start or resume a streaming job")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every",
        help="keep running, such as '1 minute' apart; without it, catch up and stop",
    )
    stream.add_argument("--tables", help="folder that holds sea_zones")

    for subparser in (closest, ingest, archive, stream):
        subparser.add_argument("--input", required=True, help="folder to read")
        subparser.add_argument("--output", required=True, help="folder to write")
        subparser.add_argument(
            "--pattern",
            default=FILE_PATTERN,
            help="names of the CSV files (default: %(default)s)",
        )
    for subparser in (closest, stream):
        _add_settings_arguments(subparser)
    return parser


def _add_settings_arguments(parser: argparse.ArgumentParser) -> None:
    kwargs_by_type = {
        bool: {"action": argparse.BooleanOptionalAction},
        datetime: {"type": datetime.fromisoformat},
    }
    group = parser.add_argument_group("search settings")
    for setting in fields(SearchSettings):
        value_type = float if setting.default is None else type(setting.default)
        group.add_argument(
            "--" + setting.name.replace("_", "-"),
            default=setting.default,
            help=setting.metadata["meaning"] + " (default: %(default)s)",
            **kwargs_by_type.get(value_type, {"type": value_type}),
        )
