"""The route and status metric tables that store the rollups."""

from collections.abc import Callable
from typing import Self

from pyspark.sql import DataFrame

from tollbook.interval import ALL_TIME, Interval
from tollbook.operators.rollups import (
    ROUTE_TABLE,
    STATUS_TABLE,
    Rollups,
    route_metrics,
    with_processed_at,
    status_metrics,
)
from tollbook.schema import LOG_COLUMNS, to_ddl
from tollbook.sinks.catalog import Namespace, Table
from tollbook.sinks.partitioned import BY_HOUR, TimePartitionedTable
from tollbook.workspace import run_concurrently


class MetricTables:
    """The `route_metrics` and `status_metrics` tables of a namespace.

    Unpartitioned tables have exactly the rollup columns and are append-only. With `by_hour`, new tables are
    partitioned by hour, so jobs can also overwrite individual hours. Existing tables keep their partitioning.
    """

    def __init__(self, namespace: Namespace, by_hour: bool = False) -> None:
        self.namespace = namespace
        self.route = _open(namespace, ROUTE_TABLE, by_hour)
        self.status = _open(namespace, STATUS_TABLE, by_hour)

    @classmethod
    def existing(cls, namespace: Namespace) -> Self:
        """Open existing tables. Raises if either is missing, so a mistyped name is not read as an empty table."""
        tables = cls(namespace)
        for table in (tables.route, tables.status):
            if not table.exists():
                raise ValueError(f"{table.full_name} does not exist")
        return tables

    @classmethod
    def replaceable(cls, namespace: Namespace) -> Self:
        """Open the tables for hourly partition overwrites. Raises if an existing table is not partitioned by hour."""
        tables = cls(namespace, by_hour=True)
        for table in (tables.route, tables.status):
            if not isinstance(table, TimePartitionedTable):
                raise ValueError(
                    f"{table.full_name} is not partitioned by hour; compact it into tables that are"
                )
        return tables

    @property
    def is_append_only(self) -> bool:
        """Whether both tables are unpartitioned, and so retain the rows from every attempt of a run."""
        return not any(
            isinstance(table, TimePartitionedTable)
            for table in (self.route, self.status)
        )

    def read(self, interval: Interval = ALL_TIME) -> Rollups:
        """Read the windows that start in `interval` from both tables. A missing table is treated as empty."""
        return Rollups(
            _read_interval(self.route, route_metrics, interval),
            _read_interval(self.status, status_metrics, interval),
        )

    def create(self, rollups: Rollups) -> tuple[int, int]:
        """Create both tables from the rollups. Returns the two row counts."""
        return self.route.create(rollups.route_metrics), self.status.create(
            rollups.status_metrics
        )

    def append(self, rollups: Rollups) -> tuple[int, int]:
        """Append to the route table, then to the status table. Returns the two row counts."""
        return self.route.append(rollups.route_metrics), self.status.append(
            rollups.status_metrics
        )

    def replace_hours(self, rollups: Rollups) -> tuple[int, int]:
        """Overwrite the rollups' hourly partitions in both tables concurrently. Returns the two row counts."""
        route_count, status_count = run_concurrently(
            self.namespace.spark,
            lambda: self.route.replace_partitions(rollups.route_metrics),
            lambda: self.status.replace_partitions(rollups.status_metrics),
        )
        return route_count, status_count


def _open(namespace: Namespace, name: str, by_hour: bool) -> Table:
    table = Table(namespace, name)
    if table.exists():
        by_hour = BY_HOUR.column in table.columns()
    return TimePartitionedTable(namespace, name, BY_HOUR) if by_hour else table


def _read_interval(
    table: Table, rollup: Callable[[DataFrame], DataFrame], interval: Interval
) -> DataFrame:
    if not table.exists():
        return with_processed_at(
            rollup(table.spark.createDataFrame([], to_ddl(LOG_COLUMNS)))
        )
    if isinstance(table, TimePartitionedTable):
        return table.read(interval)
    return table.read().filter(interval.holds("window_start"))
