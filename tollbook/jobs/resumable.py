"""Resumable rollup runs that can be interrupted at any point without dropping or double-counting requests."""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from tollbook.functions.clock import timestamp_literal
from tollbook.interval import Interval
from tollbook.jobs.hourly import RunReport, compute_rollups
from tollbook.operators.rollups import ROUTE_TABLE, STATUS_TABLE, with_processed_at
from tollbook.sinks.catalog import Namespace, Table
from tollbook.sinks.metric_tables import MetricTables
from tollbook.sources.logs import LogSource
from tollbook.workspace import scratch_checkpoints

LEDGER_TABLE = "metric_writes"


@dataclass(frozen=True)
class ResumableRun:
    """A run over an hour-aligned interval, identified by that interval and its run time.

    Each write overwrites its hourly partitions, so an interrupted write is safe to retry. Completed writes
    are recorded in the `metric_writes` ledger table, which a restart reads to find the pending writes.
    """

    source: LogSource
    namespace: Namespace
    hours: Interval
    run_time: datetime

    def __post_init__(self) -> None:
        self.hours.require_whole_hours()

    @scratch_checkpoints()
    def finish(self) -> RunReport:
        """Run all pending writes and return their report. This is a no-op for a completed run."""
        reports = list(self.writes())
        return reports[-1] if reports else RunReport()

    def writes(self) -> Iterator[RunReport]:
        """Run the pending writes one at a time, yielding a progress report after each."""
        self.namespace.ensure()
        entries = self._entries()
        # The status table is written last, so its ledger entry marks the run as complete.
        if any(table == STATUS_TABLE for table, _ in entries):
            return
        tables = MetricTables.replaceable(self.namespace)
        rollups, request_count = compute_rollups(self.source.read(self.hours))
        if not request_count:
            return
        route_rows = 0
        # If the source row count changed since the interruption, rewrite the route table to keep both consistent.
        if entries != {(ROUTE_TABLE, request_count)}:
            route_rows = tables.route.replace_partitions(
                with_processed_at(rollups.route_metrics, self.run_time)
            )
            self._enter(tables.route, request_count)
            yield RunReport(request_count, route_rows)
        status_rows = tables.status.replace_partitions(
            with_processed_at(rollups.status_metrics, self.run_time)
        )
        self._enter(tables.status, request_count)
        yield RunReport(request_count, route_rows, status_rows)

    def _identity(self) -> dict[str, Column]:
        times = {
            "interval_start": self.hours.start,
            "interval_end": self.hours.end,
            "run_time": self.run_time,
        }
        return {
            name: timestamp_literal(time) if time else lit(None).cast("timestamp")
            for name, time in times.items()
        }

    def _entries(self) -> set[tuple[str, int]]:
        ledger = Table(self.namespace, LEDGER_TABLE)
        if not ledger.exists():
            return set()
        entries_df = ledger.read()
        for name, value in self._identity().items():
            entries_df = entries_df.filter(col(name).eqNullSafe(value))
        return {
            tuple(entry)
            for entry in entries_df.select("metric_table", "input_rows").collect()
        }

    def _enter(self, table: Table, request_count: int) -> None:
        write_columns = {
            "metric_table": lit(table.name),
            "input_rows": lit(request_count).cast("bigint"),
        }
        entry_df = self.namespace.spark.range(1, numPartitions=1).withColumns(
            self._identity() | write_columns
        )
        Table(self.namespace, LEDGER_TABLE).append(entry_df.drop("id"))
