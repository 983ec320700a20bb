"""Ingestion lag of the log store, aggregated by arrival hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from tollbook.functions.clock import hour_start, seconds_between
from tollbook.schema import LATE_LOG_COLUMNS, only
from tollbook.sinks.catalog import Namespace
from tollbook.sinks.incremental import Batch, IncrementalTable
from tollbook.sinks.partitioned import BY_HOUR, PartitionGranularity
from tollbook.streaming.runner import StreamJob

_KEYS = ("hour_start", "http_route")


class ArrivalLagStream(StreamJob):
    """Maintains `arrival_lag`: late request counts and delay statistics per arrival hour and route.

    Counts, sums and maxima merge exactly, so every row with an arrival time is included regardless of order.
    """

    input_columns = only(LATE_LOG_COLUMNS, "timestamp", "http_route", "arrived_at")

    def __init__(
        self, namespace: Namespace, grain: PartitionGranularity = BY_HOUR
    ) -> None:
        self.lag = IncrementalTable(namespace, "arrival_lag", grain, at="hour_start")

    def apply(self, batch: Batch, df: DataFrame) -> None:
        delay = seconds_between("timestamp", "arrived_at")
        arrivals = df.filter(col("arrived_at").isNotNull()).select(
            hour_start("arrived_at"),
            "http_route",
            lit(1).alias("late_requests"),
            delay.isNotNull().cast("int").alias("known_delays"),
            delay.alias("total_delay_seconds"),
            delay.alias("max_delay_seconds"),
        )
        self.lag.merge(
            batch, _merge_partial_aggregates(arrivals), _merge_partial_aggregates
        )

    def result(self) -> DataFrame:
        avg_delay = try_divide("total_delay_seconds", "known_delays").alias(
            "avg_delay_seconds"
        )
        return self.lag.read().select(
            *_KEYS, "late_requests", avg_delay, "max_delay_seconds"
        )


def _merge_partial_aggregates(pieces: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name)
        for name in ("late_requests", "known_delays", "total_delay_seconds")
    ]
    return pieces.groupBy(*_KEYS).agg(
        *sums, F.max("max_delay_seconds").alias("max_delay_seconds")
    )
