"""The scheduled job: read an interval of the log and append the route and status rollups to their tables."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tollbook.functions.clock import (
    HOUR,
    WINDOW,
    floor_timestamp,
    timestamp_literal,
    shift_timestamp,
)
from tollbook.functions.logic import sum_if
from tollbook.interval import ALL_TIME, Interval
from tollbook.operators.joins import join_intervals
from tollbook.operators.rollups import Rollups, is_route_row, build_stacked_rollups
from tollbook.operators.schedule import filter_successful_runs, with_read_interval
from tollbook.sinks.catalog import Namespace
from tollbook.sinks.metric_tables import MetricTables
from tollbook.sources.logs import LogSource
from tollbook.workspace import checkpoint_with_aggregates, scratch_checkpoints

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunReport:
    """Row counts for a run: requests read and rows written to each table."""

    input_rows: int = 0
    route_rows: int = 0
    status_rows: int = 0


def compute_rollups(
    logs: DataFrame, by: Sequence[str] = (), width: timedelta = WINDOW
) -> tuple[Rollups, int]:
    """Compute both rollups and the request count in a single scan of `logs`.

    The rollups are checkpointed instead of caching the much larger log. Losing an executor between the two
    writes therefore does not trigger a rescan, in which a live source could return different rows for the second table.
    """
    stacked_df, totals = checkpoint_with_aggregates(
        build_stacked_rollups(logs, width, by),
        requests=sum_if("request_count", is_route_row()),
    )
    return Rollups.unstack(stacked_df), totals["requests"] or 0


def run_hour(source: LogSource, namespace: Namespace, run_time: datetime) -> RunReport:
    """Run the job once, appending the rollups for the hour before `run_time`."""
    return run_interval(source, namespace, Interval.before(run_time), run_time)


@scratch_checkpoints()
def run_interval(
    source: LogSource,
    namespace: Namespace,
    interval: Interval,
    run_time: datetime,
    width: timedelta = WINDOW,
) -> RunReport:
    """Append the rollups for an interval, with `processed_at` set to `run_time`.

    Creates the namespace and tables if needed. An interval with no requests succeeds without touching any table.
    Rerunning an interval appends duplicates; use `ResumableRun` for idempotent retries.
    """
    namespace.ensure()
    rollups, request_count = compute_rollups(source.read(interval), width=width)
    return _write_unless_empty(
        MetricTables(namespace).append, rollups.stamped(run_time), request_count
    )


@scratch_checkpoints()
def replay_schedule(
    source: LogSource, runs: DataFrame, namespace: Namespace, by_hour: bool = False
) -> RunReport:
    """Populate the tables by replaying the successful runs in `runs`, including their gaps and overlaps.

    All runs are computed in a single scan of the log. A request is counted once for each run that
    read it, in both the tables and the report.
    """
    namespace.ensure()
    run_intervals = with_read_interval(
        filter_successful_runs(runs).select("started_at").distinct()
    )
    logs_by_run = join_intervals(
        source.read(), run_intervals.withColumnRenamed("started_at", "processed_at")
    )
    rollups, request_count = compute_rollups(logs_by_run, by=["processed_at"])
    return _write_unless_empty(
        MetricTables(namespace, by_hour).append, rollups, request_count
    )


def backfill(
    source: LogSource, namespace: Namespace, interval: Interval = ALL_TIME
) -> RunReport:
    """Backfill an hour-aligned interval in one pass, as if a run had started at the end of each hour.

    Hour partitions are overwritten, so intervals may overlap and a failed backfill is safe to retry.
    """
    interval.require_whole_hours()
    namespace.ensure()
    return rebuild_hours(source.read(interval), MetricTables.replaceable(namespace))


@scratch_checkpoints()
def rebuild_hours(
    logs: DataFrame, tables: MetricTables, run_time: datetime | None = None
) -> RunReport:
    """Recompute and overwrite every hour present in `logs`, which must contain all requests for those hours.

    `processed_at` is set to `run_time` if given, otherwise to the end of each row's hour.
    """
    rollups, request_count = compute_rollups(logs)
    processed_at = (
        timestamp_literal(run_time)
        if run_time
        else shift_timestamp(floor_timestamp("window_start", HOUR), HOUR)
    )
    timestamped_rollups = Rollups(
        *(df.withColumn("processed_at", processed_at) for df in rollups)
    )
    return _write_unless_empty(tables.replace_hours, timestamped_rollups, request_count)


def _write_unless_empty(
    write: Callable[[Rollups], tuple[int, int]], rollups: Rollups, request_count: int
) -> RunReport:
    if not request_count:
        log.warning("There are no requests to roll up, so nothing is written")
        return RunReport()
    report = RunReport(request_count, *write(rollups))
    log.info(
        "Rolled up %d requests into %d route rows and %d status rows", *astuple(report)
    )
    return report
