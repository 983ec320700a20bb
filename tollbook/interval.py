"""Time intervals that bound a run's input."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit

from tollbook.functions.clock import (
    EPOCH,
    HOUR,
    MICROSECOND,
    SECOND,
    floor_datetime,
    timestamp_literal,
    period_index,
)


@dataclass(frozen=True)
class Interval:
    """A half-open time interval `[start, end)`. A bound of `None` leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self) -> None:
        for bound in self._bounds():
            if bound.utcoffset() is None:
                raise ValueError(f"{bound} has no time zone")
        if self.start and self.end and self.end < self.start:
            raise ValueError(
                f"the interval ends at {self.end}, before it starts at {self.start}"
            )

    def __contains__(self, dt: datetime) -> bool:
        return (self.start is None or self.start <= dt) and (
            self.end is None or dt < self.end
        )

    @classmethod
    def before(cls, run_time: datetime, lookback: timedelta = HOUR) -> Self:
        """Return the lookback interval ending at `run_time` truncated to the second."""
        if run_time.utcoffset() is None:
            raise ValueError(f"{run_time} has no time zone")
        end = floor_datetime(run_time, SECOND)
        return cls(end - lookback, end)

    def holds(self, column: str = "timestamp") -> Column:
        """Build a range filter on the raw column, allowing predicate pushdown to Parquet and JDBC scans."""
        predicate = col(column).isNotNull()
        if self.start:
            predicate &= col(column) >= timestamp_literal(self.start)
        if self.end:
            predicate &= col(column) < timestamp_literal(self.end)
        return predicate

    def touches(
        self, partition_column: str, partition_transform: Callable[[Column], Column]
    ) -> Column:
        """Build a partition pruning predicate. Partition values must sort chronologically."""
        predicate = lit(True)
        if self.start:
            predicate &= col(partition_column) >= partition_transform(
                timestamp_literal(self.start)
            )
        if self.end:
            predicate &= col(partition_column) <= partition_transform(
                timestamp_literal(self.end - MICROSECOND)
            )
        return predicate

    def require_whole_hours(self) -> None:
        """Raise `ValueError` if a bound is not aligned to a UTC hour."""
        for bound in self._bounds():
            if floor_datetime(bound, HOUR) != bound:
                raise ValueError(f"{bound} is not on a whole UTC hour")

    def _bounds(self) -> list[datetime]:
        return [bound for bound in (self.start, self.end) if bound]


ALL_TIME = Interval()


def hour_ranges(df: DataFrame, timestamp_column: str = "timestamp") -> list[Interval]:
    """Return the hours present in `df` as sorted intervals, merging consecutive hours.

    The result collected to the driver is bounded by the time range, regardless of traffic volume.
    """
    hour_indices = df.agg(collect_set(period_index(timestamp_column, HOUR))).first()[0]
    ranges: list[Interval] = []
    for start in sorted(EPOCH + index * HOUR for index in hour_indices):
        if ranges and ranges[-1].end == start:
            ranges[-1] = Interval(ranges[-1].start, start + HOUR)
        else:
            ranges.append(Interval(start, start + HOUR))
    return ranges
