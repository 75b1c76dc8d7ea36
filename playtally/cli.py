"""Command-line interface for training, scoring, reporting and running built-in jobs."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playtally.deployment import Deployment
from playtally.errors import PlaytallyError
from playtally.operators import live, market, replay
from playtally.operators.cleaning import get_complete_listings
from playtally.plans.listing import discover_jobs
from playtally.plans.market import publish_report
from playtally.session import iceberg_settings, start_session
from playtally.sources.csv_files import read_export, read_feed_stream, write_feed_files
from playtally.storage.catalog import CatalogTable
from playtally.storage.folders import Location, resolve_job_folder, materialize
from playtally.storage.tables import publish
from playtally.streaming.job import StreamJob
from playtally.streaming.scoring import score_to_console
from playtally.streaming.views import ReportWatcher

_SHOW_MAX_ROWS = 100
_SHOW_TRUNCATE_WIDTH = 40

# Built-in job parameters exposed as CLI options: name -> (type, help text).
_JOB_OPTIONS = {
    "model": (str, "saved model to score with (a newly trained one)"),
    "genre": (str, "genre to select"),
    "seed": (int, "seed of the random order"),
    "start": (datetime.fromisoformat, "time of the first chunk"),
    "time": (datetime.fromisoformat, "time to stamp on the records"),
    "files_per_batch": (int, "most files to take in one batch"),
    "table_name": (str, "[catalog.]namespace.table"),
    "table_format": (str, "format of that table"),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    settings = {}
    if getattr(args, "iceberg_warehouse", None):
        if args.table.count(".") < 2:
            parser.error("--iceberg-warehouse needs --table as catalog.namespace.table")
        settings = iceberg_settings(
            args.table.partition(".")[0], args.iceberg_warehouse
        )
    try:
        args.command(start_session(settings), args)
    except PlaytallyError as error:
        print(f"playtally: {error}", file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        return 130
    return 0


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train the sales model on the CSV export and save it."""
    _build_deployment(spark, args).train(read_export(spark, args.export))


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Put complete listings of the export into the watched folder as live records."""
    listings = get_complete_listings(read_export(spark, args.export))
    if args.sample_seed is not None:
        listings = replay.draw_samples(listings, [args.sample_seed])
    write_feed_files(
        replay.with_transaction_time(listings, args.time),
        _resolve_location(spark, args, "inbox").uri,
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score the files in the watched folder into the predictions table."""
    deployment = _build_deployment(spark, args)
    records = _read_record_stream(spark, args)
    _run_stream(deployment.score(records, reset=args.reset), args)


def _score_to_console(spark: SparkSession, args: Namespace) -> None:
    """Print actual against predicted sales for the files in the watched folder."""
    model_dir = _resolve_location(spark, args, "model")
    console_dir = Location(spark, args.home) / "console"
    _run_stream(
        score_to_console(_read_record_stream(spark, args), model_dir, console_dir), args
    )


def _show_live_report(spark: SparkSession, args: Namespace) -> None:
    """Show the newest predictions."""
    table = _build_deployment(spark, args).table
    if args.watch:
        with ReportWatcher(table, resolve_job_folder(spark, args.view)) as reports:
            for report in reports:
                _show(report)
    else:
        predictions = table.read()
        _show(live.build_latest_card(predictions))
        _show(live.report(predictions))


def _run_market_report(spark: SparkSession, args: Namespace) -> None:
    """Show the historical market report, or write it for all genres."""
    listings = materialize(read_export(spark, args.export, missing_ok=True))
    if args.output:
        publish_report(listings, Location(spark, args.output))
    else:
        for section in market.build_report_page(listings, args.genre):
            _show(section)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Train, score the files that have arrived, and show the newest predictions."""
    _show(
        _build_deployment(spark, args).run(
            read_export(spark, args.export), _read_record_stream(spark, args)
        )
    )


def _job(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made job on a folder of Parquet tables."""
    arg_values = {name: getattr(args, name, None) for name in _JOB_OPTIONS}
    options = {name: value for name, value in arg_values.items() if value is not None}
    if "output" in inspect.signature(args.job).parameters:
        result = args.job(spark, args.data, output=args.output, **options)
    else:
        result = args.job(spark, args.data, **options)
        if args.output:
            result = publish(result, Location(spark, args.output))
    _show(result)


def _resolve_location(spark: SparkSession, args: Namespace, name: str) -> Location:
    return Location(spark, getattr(args, name) or f"{args.home}/{name}")


def _build_deployment(spark: SparkSession, args: Namespace) -> Deployment:
    table_format = "iceberg" if args.iceberg_warehouse else args.table_format
    predictions_dir = _resolve_location(spark, args, "predictions")
    table = CatalogTable(predictions_dir, args.table, table_format=table_format)
    return Deployment(
        _resolve_location(spark, args, "model"),
        table,
        _resolve_location(spark, args, "progress"),
    )


def _read_record_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    inbox = _resolve_location(spark, args, "inbox")
    inbox.make_folder()
    options = {
        name: getattr(args, name, None) for name in ("files_per_batch", "archive")
    }
    return read_feed_stream(spark, inbox.uri, **options)


def _run_stream(job: StreamJob, args: Namespace) -> None:
    if args.once:
        job.catch_up()
    else:
        job.start(args.interval).awaitTermination()


def _show(df: DataFrame) -> None:
    df.show(_SHOW_MAX_ROWS, truncate=_SHOW_TRUNCATE_WIDTH)


def _build_parser() -> ArgumentParser:
    export_parser = ArgumentParser(add_help=False)
    export_parser.add_argument(
        "--export", required=True, help="historical CSV file, or a folder of them"
    )

    location_parser = ArgumentParser(add_help=False)
    add = location_parser.add_argument_group("locations").add_argument
    add("--home", required=True, help="folder for every location that is not given")
    add("--inbox", help="watched folder of CSV files")
    add("--model", help="saved model")
    add("--predictions", help="files of the predictions table")
    add("--progress", help="saved progress of the scoring stream")
    add(
        "--table",
        default="sales.predictions",
        help="[catalog.]namespace.table (%(default)s)",
    )
    add("--table-format", default="parquet", help="format of that table (%(default)s)")
    add(
        "--iceberg-warehouse",
        help="set up the table's catalog as an Iceberg catalog here",
    )

    stream_parser = ArgumentParser(add_help=False)
    stream_parser.add_argument(
        "--once", action="store_true", help="stop after the present backlog"
    )
    stream_parser.add_argument(
        "--interval", help="time between batches, such as '30 seconds'"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="most files to take in one batch"
    )
    stream_parser.add_argument(
        "--archive", help="folder to which finished files are moved"
    )

    parser = ArgumentParser(
        "playtally", description="Analytics for video-game sales on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("train", _train, export_parser, location_parser)
    add = add_command("publish", _publish, export_parser, location_parser).add_argument
    add(
        "--sample-seed",
        type=int,
        help="publish only the ten listings that this seed draws",
    )
    add("--time", type=datetime.fromisoformat, help="time to stamp on them (now)")
    add = add_command("score", _score, location_parser, stream_parser).add_argument
    add(
        "--reset",
        action="store_true",
        help="start with an empty table and read all files again",
    )
    add_command("console", _score_to_console, location_parser, stream_parser)
    add = add_command("live-report", _show_live_report, location_parser).add_argument
    add("--watch", action="store_true", help="refresh every two seconds until stopped")
    add("--view", help="folder in which --watch keeps its state, so that it can resume")
    add = add_command("market-report", _run_market_report, export_parser).add_argument
    add("--genre", help="show one genre rather than all")
    add("--output", help="write the report's tables below this folder instead")
    add_command("run", _run, export_parser, location_parser)

    job_subparsers = add_command("job", _job).add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in discover_jobs().items():
        help_text = inspect.getdoc(job)
        job_parser = job_subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        job_parser.add_argument(
            "--data", required=True, help="folder of Parquet tables"
        )
        job_parser.add_argument("--output", help="folder to write to")
        for option in sorted(
            _JOB_OPTIONS.keys() & inspect.signature(job).parameters.keys()
        ):
            arg_type, help_text = _JOB_OPTIONS[option]
            job_parser.add_argument(
                f"--{option.replace('_', '-')}", type=arg_type, help=help_text
            )
        job_parser.set_defaults(job=job)
    return parser
