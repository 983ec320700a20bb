"""The access log source interface used by batch jobs."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from tollbook.functions.logic import any_of
from tollbook.interval import ALL_TIME, Interval
from tollbook.schema import conform_to_schema


class LogSource(Protocol):
    """A source of access logs that can be read by time interval."""

    def read(
        self, interval: Interval = ALL_TIME, *extra_intervals: Interval
    ) -> DataFrame:
        """Read the requests in the given non-overlapping intervals, conformed to the log schema. Raises on failure."""


@dataclass(frozen=True)
class DataFrameLogSource:
    """A log source backed by any DataFrame, such as Parquet files, a catalog table or a query result."""

    rows: DataFrame

    def read(
        self, interval: Interval = ALL_TIME, *extra_intervals: Interval
    ) -> DataFrame:
        """Read the requests in the given intervals, conformed to the log schema."""
        return conform_to_schema(self.rows).filter(
            any_of([iv.holds() for iv in (interval, *extra_intervals)])
        )
