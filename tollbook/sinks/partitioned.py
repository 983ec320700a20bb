"""Time-partitioned tables, which let jobs read and overwrite only the partitions they need."""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit

from tollbook.functions.clock import day_label, hour_label
from tollbook.functions.logic import any_of
from tollbook.interval import ALL_TIME, Interval
from tollbook.sinks.catalog import Namespace, Table


class PartitionGranularity(NamedTuple):
    """A partition column and the function that derives its value from a timestamp. Values sort chronologically."""

    column: str
    label: Callable[[Column | str], Column]


BY_HOUR = PartitionGranularity("utc_hour", hour_label)
BY_DAY = PartitionGranularity("utc_day", day_label)
SINGLE_PARTITION = PartitionGranularity("part", lambda _: lit("all"))


class TimePartitionedTable(Table):
    """A table partitioned by the UTC hour or day of the timestamp column `at`.

    The partition column is added on write and dropped on read.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        grain: PartitionGranularity,
        at: str = "window_start",
    ) -> None:
        super().__init__(namespace, name, grain.column)
        self.grain = grain
        self.at = at

    def read(
        self, interval: Interval = ALL_TIME, *extra_intervals: Interval
    ) -> DataFrame:
        """Read the rows in the given intervals, pruning all other partitions."""
        partition_filter = any_of(
            [
                iv.touches(self.grain.column, self.grain.label)
                for iv in (interval, *extra_intervals)
            ]
        )
        time_filter = any_of([iv.holds(self.at) for iv in (interval, *extra_intervals)])
        return (
            super()
            .read()
            .filter(partition_filter & time_filter)
            .drop(self.grain.column)
        )

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions, pruning all others."""
        return (
            super()
            .read()
            .filter(col(self.grain.column).isin(list(partitions)))
            .drop(self.grain.column)
        )

    def partition(self) -> Column:
        """Return the expression that computes a row's partition value."""
        return self.grain.label(self.at)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of `df`. The result grows with time range, not data volume."""
        return sorted(df.agg(collect_set(self.partition())).first()[0])

    def _as_stored(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.grain.column, self.partition())
