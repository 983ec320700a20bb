"""Repair hours that scheduled runs missed, double-counted or wrote to only one table."""

import logging
from datetime import datetime

from tollbook.interval import ALL_TIME, Interval, hour_ranges
from tollbook.jobs.hourly import RunReport, rebuild_hours
from tollbook.operators.reconciliation import find_miscounted_windows
from tollbook.sinks.catalog import Namespace
from tollbook.sinks.metric_tables import MetricTables
from tollbook.sources.logs import LogSource

log = logging.getLogger(__name__)


def repair_hours(
    source: LogSource,
    namespace: Namespace,
    run_time: datetime,
    interval: Interval = ALL_TIME,
) -> RunReport:
    """Rebuild each hour where a table's request count differs from the log for any window and route.

    Mismatch detection reads only timestamps and routes. Hours that match, or are no longer in the log at all,
    are not rewritten. Keep `interval` within the log's retention period, or a partially expired hour will be
    rebuilt from incomplete data.
    """
    interval.require_whole_hours()
    tables = MetricTables.replaceable(namespace)
    mismatched_ranges = hour_ranges(
        find_miscounted_windows(source.read(interval), tables.read(interval)),
        "window_start",
    )
    if not mismatched_ranges:
        return RunReport()
    log.info(
        "%s differs from the log in %d stretches from %s on",
        namespace.name,
        len(mismatched_ranges),
        mismatched_ranges[0].start,
    )
    return rebuild_hours(source.read(*mismatched_ranges), tables, run_time)
