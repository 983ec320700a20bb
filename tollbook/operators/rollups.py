"""Route and status rollups, and the windowed aggregation they share.

Grouping keys match exactly and null is a valid key. Input is not validated or deduplicated. Measures ignore
nulls, and a single NaN latency makes a window's mean and maximum NaN. All aggregations use a map-side combine,
so even a hot route shuffles only one row per window from each task.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    current_timestamp,
    grouping,
    lit,
    try_divide,
    when,
)

from tollbook.functions.clock import (
    WINDOW,
    timestamp_literal,
    shift_timestamp,
    window_start,
)
from tollbook.schema import (
    ROUTE_KEYS,
    ROUTE_MEASURES,
    STATUS_COLUMNS,
    STATUS_KEYS,
    WINDOW_BOUNDS,
)

ROUTE_TABLE = "route_metrics"
STATUS_TABLE = "status_metrics"


class Rollups(NamedTuple):
    """Route and status rollups computed from the same requests."""

    route_metrics: DataFrame
    status_metrics: DataFrame

    @classmethod
    def unstack(cls, stacked_df: DataFrame) -> "Rollups":
        """Split the output of `stacked` back into route and status rollups."""
        route_df = stacked_df.filter(is_route_row()).drop("metric_table", "status_code")
        status_df = stacked_df.filter(~is_route_row()).withColumnRenamed(
            "request_count", "count"
        )
        return cls(
            route_df, status_df.select(*STATUS_COLUMNS, *_get_extra_keys(stacked_df))
        )

    def stacked(self) -> DataFrame:
        """Union both rollups, tagging rows with `metric_table` and filling missing columns with null."""
        route_df = self.route_metrics.withColumn("metric_table", lit(ROUTE_TABLE))
        status_df = self.status_metrics.withColumn("metric_table", lit(STATUS_TABLE))
        stacked_df = route_df.unionByName(
            status_df.withColumnRenamed("count", "request_count"),
            allowMissingColumns=True,
        )
        keys = ["metric_table", *ROUTE_KEYS, "status_code"]
        return stacked_df.select(
            *keys, *ROUTE_MEASURES, *WINDOW_BOUNDS, *_get_extra_keys(self.route_metrics)
        )

    def stamped(self, run_time: datetime) -> "Rollups":
        """Add the same `processed_at` timestamp to both rollups."""
        return Rollups(*(with_processed_at(df, run_time) for df in self))


def is_route_row() -> Column:
    """Return whether a row of the stacked rollups belongs to the route rollup."""
    return col("metric_table") == ROUTE_TABLE


def request_count() -> list[Column]:
    """Return the request count aggregate, which includes requests with null measures."""
    return [count("*").alias("request_count")]


def latency_stats() -> list[Column]:
    """Return the mean, minimum and maximum latency aggregates."""
    return [
        avg("response_time_ms").alias("avg_response_time_ms"),
        F.min("response_time_ms").alias("min_response_time_ms"),
        F.max("response_time_ms").alias("max_response_time_ms"),
    ]


def byte_totals() -> list[Column]:
    """Return the aggregates for total bytes sent and received."""
    return [
        F.sum(name).alias(f"total_{name}") for name in ("bytes_sent", "bytes_received")
    ]


def route_measures(mergeable: bool = False) -> list[Column]:
    """Return the route rollup's measures. `mergeable` adds the latency count and sum needed for exact merges."""
    measures = request_count() + latency_stats() + byte_totals()
    if mergeable:
        latency = col("response_time_ms")
        measures += [
            count(latency).alias("latency_count"),
            F.sum(latency).alias("latency_sum_ms"),
        ]
    return measures


def with_window(logs: DataFrame, width: timedelta = WINDOW) -> DataFrame:
    """Add the start of each request's half-open, epoch-aligned window. Rows with a null timestamp are dropped."""
    return logs.filter(col("timestamp").isNotNull()).select(
        "*", window_start(width=width)
    )


def with_window_end(df: DataFrame, width: timedelta = WINDOW) -> DataFrame:
    """Add the exclusive end of each window. It is derived from the start, so it need not be shuffled."""
    return df.withColumn("window_end", shift_timestamp("window_start", width))


def rollup(
    logs: DataFrame,
    keys: Sequence[str],
    measures: Sequence[Column],
    width: timedelta = WINDOW,
) -> DataFrame:
    """Aggregate by window and key, omitting empty windows. Columns are the keys, measures, then window bounds."""
    grouped = with_window(logs, width).groupBy("window_start", *keys).agg(*measures)
    return with_window_end(grouped.select(*grouped.columns[1:], "window_start"), width)


def route_metrics(
    logs: DataFrame, width: timedelta = WINDOW, mergeable: bool = False
) -> DataFrame:
    """Aggregate requests, latency and bytes per window, route and host."""
    return rollup(logs, ROUTE_KEYS, route_measures(mergeable), width)


def status_metrics(logs: DataFrame, width: timedelta = WINDOW) -> DataFrame:
    """Count requests per window, route and exact status code."""
    return rollup(logs, STATUS_KEYS, [count("*").alias("count")], width)


def build_stacked_rollups(
    logs: DataFrame,
    width: timedelta = WINDOW,
    by: Sequence[str] = (),
    mergeable: bool = False,
) -> DataFrame:
    """Build both rollups in the `Rollups.stacked` schema, using two grouping sets for one scan and one shuffle.

    `by` lists additional grouping keys for both rollups, which are appended as the last columns.
    """
    shared_keys = ["window_start", "http_route", *by]
    metric_table = when(grouping("hostname") == 0, ROUTE_TABLE).otherwise(STATUS_TABLE)
    stacked_df = (
        with_window(logs, width)
        .groupingSets(
            [[*shared_keys, "hostname"], [*shared_keys, "status_code"]],
            *shared_keys,
            "hostname",
            "status_code",
        )
        .agg(metric_table.alias("metric_table"), *route_measures(mergeable))
    )
    keys = ["metric_table", *ROUTE_KEYS, "status_code"]
    route_only_columns = [
        name
        for name in stacked_df.columns
        if name not in (*keys, *shared_keys, "request_count")
    ]
    return with_window_end(stacked_df, width).select(
        *keys,
        "request_count",
        *(when(is_route_row(), col(name)).alias(name) for name in route_only_columns),
        *WINDOW_BOUNDS,
        *by,
    )


def with_processed_at(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add `processed_at`, set to `run_time` if given and to the query's current timestamp otherwise."""
    return df.withColumn(
        "processed_at", timestamp_literal(run_time) if run_time else current_timestamp()
    )


def merge_route_metrics(pieces: DataFrame, also_sum: Sequence[str] = ()) -> DataFrame:
    """Merge partial route rollups into one row per window, route and host. Input and output are both mergeable."""
    additive_columns = [
        "request_count",
        "total_bytes_sent",
        "total_bytes_received",
        "latency_count",
        "latency_sum_ms",
    ]
    merged = pieces.groupBy(*ROUTE_KEYS, *WINDOW_BOUNDS).agg(
        *(F.sum(name).alias(name) for name in (*additive_columns, *also_sum)),
        F.min("min_response_time_ms").alias("min_response_time_ms"),
        F.max("max_response_time_ms").alias("max_response_time_ms"),
    )
    return merged.withColumn(
        "avg_response_time_ms", try_divide("latency_sum_ms", "latency_count")
    )


def merge_status_metrics(pieces: DataFrame) -> DataFrame:
    """Merge partial status rollups into one row per window, route and status."""
    return sum_by(pieces, [*STATUS_KEYS, *WINDOW_BOUNDS])


def sum_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys` and sum all other columns, preserving column order."""
    sum_exprs = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sum_exprs).select(*df.columns)


def _get_extra_keys(df: DataFrame) -> list[str]:
    """Return the columns after the window bounds, such as `processed_at`."""
    return df.columns[df.columns.index("window_end") + 1 :]
