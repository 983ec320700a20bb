"""CLI command handlers.

Each handler takes the Spark session and parsed arguments, and may return a report. Its docstring is the help text.
"""

import os
from argparse import Namespace as Arguments
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count, count_if

from tollbook.functions.clock import EPOCH, HOUR, floor_datetime, hour_label
from tollbook.interval import Interval
from tollbook.jobs import hourly
from tollbook.jobs.ingest import LineLoader
from tollbook.jobs.late import RouteUpserts, replace_late_hours
from tollbook.jobs.maintenance import compact_history, downsample_routes
from tollbook.jobs.repair import repair_hours
from tollbook.jobs.resumable import ResumableRun
from tollbook.jobs.retention import RetainedLog, RetentionPolicy
from tollbook.operators.history import get_latest_attempts
from tollbook.operators.reconciliation import reconcile
from tollbook.plans.directory import discover_queries
from tollbook.schema import LATE_LOG_COLUMNS, conform_to_schema
from tollbook.sinks.archive import LogArchive
from tollbook.sinks.catalog import Namespace, Table
from tollbook.sinks.incremental import FIRST_LOAD, Batch
from tollbook.sinks.metric_tables import MetricTables
from tollbook.sources.jdbc import JdbcLog
from tollbook.sources.logs import DataFrameLogSource, LogSource
from tollbook.streaming.activity import SessionStream, SilenceStream
from tollbook.streaming.alerts import AlertStream
from tollbook.streaming.lag import ArrivalLagStream
from tollbook.streaming.metrics import (
    LateStatusStream,
    LineStatusStream,
    MetricsStream,
    SlidingTrafficStream,
)
from tollbook.streaming.runner import file_stream
from tollbook.workspace import checkpoint_with_aggregates

# Read the password from the environment because CLI arguments are visible in process listings.
PASSWORD_ENV_VAR = "TOLLBOOK_JDBC_PASSWORD"

STREAM_JOBS = {
    "metrics": MetricsStream,
    "lines": LineStatusStream,
    "late-status": LateStatusStream,
    "sliding-traffic": SlidingTrafficStream,
    "alerts": AlertStream,
    "silences": SilenceStream,
    "sessions": SessionStream,
    "arrival-lag": ArrivalLagStream,
}

SEEDED_JOBS = {"late-status": LateStatusStream, "late-routes": RouteUpserts}
# Sentinel hour index for an unbounded range.
_MAX_HOUR = 2**40

Report = dict[str, int]


def run_hour(spark: SparkSession, args: Arguments) -> Report:
    """Roll up one hour."""
    source = _create_source(spark, args)
    namespace = _create_namespace(spark, args)
    run_time = args.run_time or floor_datetime(datetime.now(UTC), HOUR)
    if args.resumable:
        return asdict(
            ResumableRun(
                source, namespace, Interval.before(run_time), run_time
            ).finish()
        )
    return asdict(hourly.run_hour(source, namespace, run_time))


def backfill(spark: SparkSession, args: Arguments) -> Report:
    """Build a range of whole hours."""
    return asdict(
        hourly.backfill(
            _create_source(spark, args),
            _create_namespace(spark, args),
            _interval_from_args(args),
        )
    )


def late_hours(spark: SparkSession, args: Arguments) -> Report:
    """Rebuild the hours that have late rows."""
    late_logs = spark.read.parquet(args.late_rows)
    run_time = args.run_time or datetime.now(UTC)
    return asdict(
        replace_late_hours(
            _create_source(spark, args),
            late_logs,
            _create_namespace(spark, args),
            run_time,
        )
    )


def seed(spark: SparkSession, args: Arguments) -> None:
    """Load whole hours of the log into the table of a job that merges late rows. No hour is loaded twice."""
    interval = _interval_from_args(args)
    interval.require_whole_hours()
    start_hour = (interval.start - EPOCH) // HOUR if interval.start else -_MAX_HOUR
    end_hour = (interval.end - EPOCH) // HOUR if interval.end else _MAX_HOUR
    job = SEEDED_JOBS[args.job](_create_namespace(spark, args))
    job.store(
        _create_source(spark, args).read(interval),
        Batch(FIRST_LOAD.feed, start_hour, end_hour - start_hour),
    )


def late_routes(spark: SparkSession, args: Arguments) -> None:
    """Merge late rows into a seeded route rollup. Rows that were merged before are recognised."""
    job = RouteUpserts(_create_namespace(spark, args))
    _require_seeded(job.table, "late-routes")
    job.merge_by_arrival_day(
        conform_to_schema(spark.read.parquet(args.late_rows), LATE_LOG_COLUMNS)
    )


def check(spark: SparkSession, args: Arguments) -> Report:
    """Compare the metric tables with the log, and fail if they differ."""
    interval = _interval_from_args(args)
    interval.require_whole_hours()
    checks = reconcile(
        _create_source(spark, args).read(interval),
        MetricTables(_create_namespace(spark, args)).read(interval),
    )
    is_failed = ~col("ok")
    checks, report = checkpoint_with_aggregates(
        checks, checks=count("*"), failed=count_if(is_failed)
    )
    if report["failed"]:
        checks.filter(is_failed).withColumn(
            "hour_start", hour_label("hour_start")
        ).orderBy("hour_start", "rule").show()
        raise ValueError(f"{report['failed']} of {report['checks']} checks failed")
    return report


def repair(spark: SparkSession, args: Arguments) -> Report:
    """Rebuild the hours in which the metric tables differ from the log."""
    run_time = args.run_time or datetime.now(UTC)
    return asdict(
        repair_hours(
            _create_source(spark, args),
            _create_namespace(spark, args),
            run_time,
            _interval_from_args(args),
        )
    )


def compact(spark: SparkSession, args: Arguments) -> None:
    """Copy append-only metric tables into tables by hour, without retries and split windows."""
    history = MetricTables.existing(Namespace(spark, args.history))
    if not history.is_append_only:
        raise ValueError(
            f"{args.history} is partitioned by hour already; repair it instead"
        )
    compact_history(history.read(), _create_namespace(spark, args), by_hour=True)


def downsample(spark: SparkSession, args: Arguments) -> None:
    """Copy the route metrics into an hourly and a daily table."""
    history = MetricTables.existing(Namespace(spark, args.history))
    route_df = history.read().route_metrics
    downsample_routes(
        get_latest_attempts(route_df) if history.is_append_only else route_df,
        _create_namespace(spark, args),
    )


def ingest(spark: SparkSession, args: Arguments) -> Report:
    """Load collector lines into a log table, and quarantine the unreadable ones."""
    accepted, quarantined = LineLoader(_create_namespace(spark, args)).load(
        spark.read.parquet(args.lines)
    )
    return {"accepted": accepted, "quarantined": quarantined}


def archive(spark: SparkSession, args: Arguments) -> None:
    """Add a range of the log to an archive with one folder per day."""
    LogArchive(spark, args.folder).add(
        _create_source(spark, args).read(_interval_from_args(args))
    )


def store(spark: SparkSession, args: Arguments) -> Report:
    """Add a range of the log to the table that `retain` looks after."""
    return {
        "input_rows": RetainedLog(_create_namespace(spark, args)).add(
            _create_source(spark, args).read(_interval_from_args(args))
        )
    }


def retain(spark: SparkSession, args: Arguments) -> Report:
    """Mask the personal data of the stored log's ageing days, and delete its expired days."""
    run_date = args.run_date or datetime.now(UTC).date()
    policy = RetentionPolicy(args.unmasked_days, args.kept_days)
    return asdict(RetainedLog(_create_namespace(spark, args)).enforce(run_date, policy))


def stream(spark: SparkSession, args: Arguments) -> None:
    """Keep tables current from files as they land."""
    job = STREAM_JOBS[args.job](_create_namespace(spark, args))
    if isinstance(job, LateStatusStream):
        _require_seeded(job.status, args.job)
    stream_df = file_stream(
        spark, args.landing, job.input_columns, args.batch_files, args.batch_bytes
    )
    job.start(stream_df, args.checkpoint, args.every).awaitTermination()


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query on a dataset."""
    result = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output, compression="zstd")
    else:
        result.show()


def _create_source(spark: SparkSession, args: Arguments) -> LogSource:
    if args.jdbc_url:
        password = os.environ.get(PASSWORD_ENV_VAR)
        conn_props = {
            "user": args.jdbc_user,
            "password": password,
            "driver": args.jdbc_driver,
        }
        dialect = {
            "quote": args.jdbc_quote,
            "text_type": args.jdbc_text_type,
            "options": dict(args.jdbc_option),
        }
        return JdbcLog(
            spark,
            args.jdbc_url,
            args.jdbc_table,
            connections=args.connections,
            **conn_props,
            **dialect,
        )
    if args.archive:
        return LogArchive(spark, args.archive)
    return DataFrameLogSource(
        spark.table(args.table) if args.table else spark.read.parquet(args.parquet)
    )


def _require_seeded(table: Table, job_name: str) -> None:
    if not table.exists():
        raise ValueError(
            f"{table.full_name} would hold late rows alone; fill it with `tollbook seed {job_name}` first"
        )


def _create_namespace(spark: SparkSession, args: Arguments) -> Namespace:
    return Namespace(spark, args.namespace, args.table_format, args.location)


def _interval_from_args(args: Arguments) -> Interval:
    return Interval(args.start, args.end)
