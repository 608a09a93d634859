"""Run the library's jobs from the command line."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fieldmeter import queries
from fieldmeter.config import DEFAULT_SETTINGS, Settings
from fieldmeter.operators.timestamps import DayColumn
from fieldmeter.plans import (
    backfills,
    exports,
    incremental,
    ingestion,
    learning,
    processing,
    transformation,
    validation,
)
from fieldmeter.schema import READING_SCHEMA, READING_WITH_ARRIVAL_SCHEMA
from fieldmeter.session import build_session
from fieldmeter.sources.inbox import Inbox
from fieldmeter.sources.parquet import read_parquet, write_parquet
from fieldmeter.sources.store import BY_DATE, BY_DATE_AND_SENSOR, Store
from fieldmeter.sources.uploads import read_drop_folder
from fieldmeter.streaming import alerts, averages, landing, monitors
from fieldmeter.streaming.nightly import NightlyUpdate

STREAMS = {
    "land": landing.FileLander,
    "clean": landing.CleanReadings,
    "daily-averages": averages.DailyAverageStream,
    "weekly-windows": averages.WeeklyWindows,
    "rolling-means": averages.RollingMeans,
    "quality-log": monitors.QualityLog,
    "hourly-statistics": monitors.HourlyStatistics,
    "latest-readings": monitors.LatestReadings,
    "outlier-alerts": alerts.OutlierAlerts,
    "gap-alerts": alerts.GapAlerts,
    "overdue-sensors": alerts.OverdueSensors,
}


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of ``fieldmeter.queries`` that take a session and a folder of tables."""
    found = {}
    for entry in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(entry.name), inspect.isfunction
        ):
            if not name.startswith("_") and list(
                inspect.signature(function).parameters
            ) == ["spark", "data_dir"]:
                found[name] = function
    return found


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check a Parquet table of readings and write its raw, train and test snapshots."""
    ingestion.ingest(spark, args.input, args.output, args.settings)


def transform(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the processed table of a Parquet table of readings, with its scaler and stage counts."""
    raw = read_parquet(spark, args.input)
    processed = transformation.transform(
        raw, args.settings, f"{args.output}/scaler", f"{args.output}/stages.json"
    )
    write_parquet(processed.rows, f"{args.output}/processed")


def validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the quality report of a Parquet table as a CSV file and, on request, append its rows to a store."""
    if args.store:
        validation.validate_and_store(
            spark, args.input, args.report, args.store, args.folders
        )
    else:
        validation.export_quality_report(read_parquet(spark, args.input), args.report)


def process(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest, transform, validate and store a folder of daily files."""
    inbox = Inbox(args.input, trusted=args.trusted)
    processing.process_daily_files(
        spark, inbox, args.output, args.settings, args.folders
    )


def update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Carry what is new in a folder of daily files into the processed store, which the first run builds."""
    job = NightlyUpdate(
        spark, args.checkpoint, Store(spark, args.store, args.folders), args.settings
    )
    inbox = Inbox(args.input, trusted=args.trusted)
    if args.archive:
        job.build(read_parquet(spark, args.archive))
    if args.track == "name":
        job.catch_up(inbox)
    else:
        job.add_newer(
            ingestion.read_inbox_with_audit(
                spark, inbox, f"{args.checkpoint}/last_audit"
            )
        )


def load_days(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the daily files that are named for a range of days."""
    inbox = Inbox(args.input, trusted=args.trusted)
    n_days = (args.last_day - args.first_day).days + 1
    rows = ingestion.load_days(
        spark,
        inbox,
        n_days,
        args.last_day,
        f"{args.output}/files.json",
        f"{args.output}/audit",
    )
    write_parquet(rows, f"{args.output}/raw")


def load_newer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the rows of a Parquet table that are newer than all that were loaded before."""
    loader = incremental.TimestampLoader(spark, args.table)
    loader.run(
        read_parquet(spark, args.input),
        datetime.now(UTC).date(),
        _day_column_from_args(args),
    )


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a Parquet table of readings into a duplicate-free table, as the given batch."""
    incremental.DistinctReadings(spark, args.table).apply(
        read_parquet(spark, args.input), args.batch
    )


def upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Let a Parquet table of readings correct a table of current readings, as the given batch."""
    incremental.CurrentReadings(spark, args.table).apply(
        read_parquet(spark, args.input), args.batch
    )


def calibrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a store by the usable rows of a Parquet table, with calibrated values, daily averages and flags."""
    backfills.store_calibrated(
        read_parquet(spark, args.input),
        Store(spark, args.store, args.folders),
        args.settings,
    )


def recalibrate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Redo a calibrated store with a Parquet table of calibration lines, and write how averages and flags moved."""
    write_parquet(
        backfills.recalibrate(
            Store(spark, args.store), read_parquet(spark, args.lines)
        ),
        args.output,
    )


def load_uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Audit a drop folder of uploaded files and load the sound ones."""
    ingestion.load_uploads(read_drop_folder(spark, args.input), args.output, args.align)


def load_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of CSV exports and set malformed lines aside."""
    ingestion.load_csv_exports(spark, args.input, args.output)


def quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Route a Parquet table of readings to a valid table and a quarantine."""
    ingestion.quarantine_invalid(read_parquet(spark, args.input), args.output)


def rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a new build of the processed table and its scaler, which becomes current once it is complete."""
    processing.ProcessedBuilds(spark, args.output).rebuild(
        read_parquet(spark, args.input), args.settings
    )


def rerun(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace whole days of a store of raw readings by the cleaned rows of a Parquet table."""
    backfills.backfill_days(
        read_parquet(spark, args.input),
        Store(spark, args.store),
        args.days,
        _day_column_from_args(args),
    )


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a Parquet table of readings in one total order by sensor, type and time."""
    exports.export_sorted_series(read_parquet(spark, args.input), args.output)


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train sensor-error models on a Parquet table of spot checks and save them."""
    learning.save_error_models(read_parquet(spark, args.checks), args.models)


def correct(spark: SparkSession, args: argparse.Namespace) -> None:
    """Correct a Parquet table of readings with saved sensor-error models."""
    learning.apply_saved_error_models(
        read_parquet(spark, args.input), args.models, args.output
    )


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files of a store, or of some of its days."""
    Store(spark, args.store).compact(args.days)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on a folder of daily files, until it has caught up or for good."""
    job_type = STREAMS[args.job]
    options = (
        {"wall_clock": args.wall_clock} if job_type is alerts.OverdueSensors else {}
    )
    job = job_type(spark, args.output, args.settings, **options)
    if args.history and job_type is alerts.OutlierAlerts:
        job.save_baselines(read_parquet(spark, args.history))
    schema = READING_WITH_ARRIVAL_SCHEMA if job.NEEDS_ARRIVAL_TIMES else READING_SCHEMA
    inbox = Inbox(args.input, schema, args.trusted, args.files_per_batch)
    if args.every:
        job.start(inbox, args.every)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(inbox)


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of the fleet's tables, and show or save its result."""
    result = available_queries()[args.name](spark, args.data_dir)
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show(truncate=40)


def _day_column_from_args(args: argparse.Namespace) -> DayColumn | None:
    return DayColumn(args.day_column, args.day_zone) if args.day_column else None


def _settings_file(path: str) -> Settings:
    return Settings.from_dict(json.loads(Path(path).read_text(encoding="utf-8")))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fieldmeter", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *paths: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        layout = argparse.RawDescriptionHelpFormatter
        subparser = subparsers.add_parser(
            name, help=run.__doc__, description=run.__doc__, formatter_class=layout
        )
        subparser.set_defaults(run=run)
        for path in paths:
            subparser.add_argument(f"--{path}", required=True, metavar="PATH")
        if run in (ingest, transform, process, update, calibrate, rebuild, stream):
            subparser.add_argument(
                "--settings",
                type=_settings_file,
                default=DEFAULT_SETTINGS,
                metavar="JSON_FILE",
            )
        if run in (process, update, load_days, stream):
            subparser.add_argument(
                "--trusted",
                action="store_true",
                help="do not check the files for damage or drift",
            )
        if run in (rerun, load_newer):
            subparser.add_argument(
                "--day-column",
                metavar="NAME",
                help="the input's column with each timestamp's day",
            )
            subparser.add_argument(
                "--day-zone", default="UTC", metavar="ZONE", help="the zone of that day"
            )
        if run in (process, update, calibrate, validate):
            choice = {
                "action": "store_const",
                "const": BY_DATE,
                "default": BY_DATE_AND_SENSOR,
            }
            subparser.add_argument(
                "--by-date", dest="folders", help="make no folders per sensor", **choice
            )
        return subparser

    for run in (ingest, transform, process, rebuild, quarantine, load_csv, export):
        command(run, "input", "output")
    command(validate, "input", "report").add_argument("--store", metavar="PATH")
    command(load_uploads, "input", "output").add_argument(
        "--align", action="store_true", help="load drifted files too"
    )
    days = {"nargs": "+", "type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    command(rerun, "input", "store").add_argument("--days", required=True, **days)
    command(compact, "store").add_argument("--days", **days)
    loading = command(load_days, "input", "output")
    for end in ("--first-day", "--last-day"):
        loading.add_argument(
            end, required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
        )
    command(load_newer, "input", "table")
    for run in (merge, upsert):
        numbered = {
            "type": int,
            "metavar": "N",
            "help": "above every earlier batch's number; reuse it to retry",
        }
        command(run, "input", "table").add_argument(
            "--batch", required=True, **numbered
        )
    command(calibrate, "input", "store")
    command(recalibrate, "store", "lines", "output")
    updating = command(update, "input", "store", "checkpoint")
    updating.add_argument(
        "--archive",
        metavar="PATH",
        help="readings to build the store from, if it is not built yet",
    )
    updating.add_argument(
        "--track",
        choices=("name", "timestamp"),
        default="name",
        help="how new input is recognized",
    )
    command(train, "checks", "models")
    command(correct, "input", "models", "output")

    streaming = command(stream, "input", "output")
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as every '5 minutes'"
    )
    streaming.add_argument("--files-per-batch", type=int, metavar="N")
    streaming.add_argument(
        "--history",
        metavar="PATH",
        help="for outlier-alerts: readings to take new baselines from",
    )
    streaming.add_argument(
        "--wall-clock",
        action="store_true",
        help="for overdue-sensors: judge by the present time",
    )

    querying = command(query, "data-dir")
    by_name = available_queries()
    querying.add_argument("name", choices=by_name, metavar="NAME")
    querying.add_argument("--output", metavar="PATH")
    querying.epilog = "\n".join(
        f"{name}: {function.__doc__}" for name, function in sorted(by_name.items())
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("fieldmeter").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
