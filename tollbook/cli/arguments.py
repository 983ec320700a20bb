"""Argument parser for the CLI subcommands."""

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import UTC, date, datetime

from tollbook.cli import commands
from tollbook.jobs.retention import RetentionPolicy
from tollbook.plans.directory import discover_queries
from tollbook.sinks.catalog import TABLE_FORMATS
from tollbook.sources.jdbc import JdbcLog
from tollbook.streaming.runner import DEFAULT_BATCH_BYTES


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed arguments expose the selected command's handler as `run`."""
    parser = ArgumentParser(
        prog="tollbook", epilog="Times are ISO 8601, in UTC unless they say otherwise."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    source = _source_arguments()
    target = _target_arguments()
    time_range = _range_arguments()
    run_time = ArgumentParser(add_help=False)
    run_time.add_argument(
        "--run-time",
        type=iso_time,
        help="the processed_at of the new rows; by default now",
    )
    history = ArgumentParser(add_help=False)
    history.add_argument(
        "--history",
        required=True,
        help="the namespace to read, which is left unchanged",
    )

    hourly = add_command("hourly", commands.run_hour, source, target)
    hourly.add_argument(
        "--run-time",
        type=iso_time,
        help="the end of the hour; by default the last full hour",
    )
    hourly.add_argument(
        "--resumable",
        action="store_true",
        help="make retries safe, with tables by hour",
    )

    add_command("backfill", commands.backfill, source, target, time_range)
    late_rows = ArgumentParser(add_help=False)
    late_rows.add_argument(
        "--late-rows",
        required=True,
        help="Parquet files with the rows that the source lacks",
    )
    add_command("late-hours", commands.late_hours, source, target, run_time, late_rows)
    add_command("seed", commands.seed, source, target, time_range).add_argument(
        "job", choices=commands.SEEDED_JOBS
    )
    add_command("late-routes", commands.late_routes, target, late_rows)

    add_command("check", commands.check, source, target, time_range)
    add_command("repair", commands.repair, source, target, time_range, run_time)
    add_command("compact", commands.compact, history, target)
    add_command("downsample", commands.downsample, history, target)

    ingest = add_command("ingest", commands.ingest, target)
    ingest.add_argument(
        "--lines",
        required=True,
        help="Parquet files with line_id, received_at and line",
    )

    archive = add_command(
        "archive", commands.archive, source, time_range, _format_argument()
    )
    archive.add_argument(
        "--folder",
        required=True,
        help="the archive; a range that is added twice is stored twice",
    )

    add_command("store", commands.store, source, target, time_range)
    retain = add_command("retain", commands.retain, target)
    retain.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="the day from which ages count; by default today",
    )
    for flag, days in (
        ("--unmasked-days", RetentionPolicy.unmasked_days),
        ("--kept-days", RetentionPolicy.kept_days),
    ):
        retain.add_argument(
            flag, type=int, default=days, help="an age in days; by default %(default)s"
        )

    stream = add_command("stream", commands.stream, target)
    stream.add_argument("job", choices=commands.STREAM_JOBS)
    stream.add_argument(
        "--landing", required=True, help="the folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--checkpoint", required=True, help="a shared folder, the same on every start"
    )
    stream.add_argument(
        "--every", help='such as "1 minute"; by default stop when all files are read'
    )
    size = stream.add_mutually_exclusive_group()
    size.add_argument("--batch-files", type=int, help="the most files in one batch")
    size.add_argument(
        "--batch-bytes",
        type=int,
        default=DEFAULT_BATCH_BYTES,
        help="the most bytes; by default a TiB",
    )

    query = add_command("query", commands.query)
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument(
        "data_dir", help="a folder that holds each table as NAME.parquet"
    )
    query.add_argument(
        "--output",
        help="a new folder for the result; by default its first rows are shown",
    )
    return parser


def iso_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    dt = datetime.fromisoformat(text)
    return dt if dt.tzinfo else dt.replace(tzinfo=UTC)


def key_and_value(text: str) -> tuple[str, str]:
    """Parse `KEY=VALUE` into a (key, value) pair."""
    key, value = text.split("=", 1)
    return key, value


def _source_arguments() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    sources = parser.add_mutually_exclusive_group(required=True)
    sources.add_argument(
        "--jdbc-url",
        help=f"read a database; the password comes from ${commands.PASSWORD_ENV_VAR}",
    )
    sources.add_argument("--parquet", help="read Parquet files")
    sources.add_argument("--table", help="read a catalog table")
    sources.add_argument("--archive", help="read a log archive")
    parser.add_argument(
        "--jdbc-table", default="access_logs", help="by default %(default)s"
    )
    parser.add_argument("--jdbc-user")
    parser.add_argument(
        "--jdbc-driver", help="the JDBC class, if the URL does not identify it"
    )
    parser.add_argument(
        "--jdbc-quote",
        default=JdbcLog.quote,
        help="encloses column names; by default %(default)s",
    )
    parser.add_argument(
        "--jdbc-text-type",
        default=JdbcLog.text_type,
        help="for times as text; by default %(default)s",
    )
    parser.add_argument(
        "--jdbc-option",
        type=key_and_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for Spark's reader",
    )
    parser.add_argument(
        "--connections", type=int, default=8, help="parallel reads of the database"
    )
    return parser


def _format_argument() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--table-format",
        choices=TABLE_FORMATS,
        default="parquet",
        help="of the catalog's tables",
    )
    return parser


def _target_arguments() -> ArgumentParser:
    parser = ArgumentParser(add_help=False, parents=[_format_argument()])
    parser.add_argument(
        "--namespace", required=True, help="such as metrics or lake.metrics"
    )
    parser.add_argument(
        "--location", help="the folder of a namespace that has to be created"
    )
    return parser


def _range_arguments() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--start", type=iso_time, help="included; by default the start of the log"
    )
    parser.add_argument(
        "--end", type=iso_time, help="excluded; by default the end of the log"
    )
    return parser
