"""Operators for append-only metric tables, where retries duplicate windows and a window can span multiple runs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    count,
    explode,
    lead,
    least,
    lit,
    try_divide,
    when,
)

from tollbook.functions.clock import (
    HOUR,
    WINDOW,
    floor_timestamp,
    hour_start,
    period_index,
    period_start,
)
from tollbook.operators.joins import broadcast_if_small, union_measures
from tollbook.operators.rollups import ROUTE_TABLE, STATUS_TABLE, Rollups
from tollbook.schema import ROUTE_COLUMNS, ROUTE_KEYS, STATUS_COLUMNS, STATUS_KEYS


def get_latest_attempts(history: DataFrame) -> DataFrame:
    """Deduplicate retries by keeping only the latest write within each clock hour.

    Assumes only the hourly run appends to the table. A repair written in the same hour would be mistaken for a retry.
    """
    last_writes = history.groupBy(hour_start("processed_at")).agg(
        F.max("processed_at").alias("processed_at")
    )
    last_writes = broadcast_if_small(last_writes.select("processed_at"))
    return history.join(last_writes, "processed_at", "left_semi").select(
        *history.columns
    )


def compact(history: Rollups) -> Rollups:
    """Drop superseded attempts from both tables and merge partial aggregates into one row per window and key."""
    max_timestamps = [
        F.max(name).alias(name) for name in ("window_end", "processed_at")
    ]
    # Pass a single mean through unchanged: reweighting it would add floating-point drift on every compaction.
    has_single_mean = (count("avg_response_time_ms") == 1) & (
        F.sum("latency_weight") != 0
    )
    mean = when(has_single_mean, F.min("avg_response_time_ms")).otherwise(
        _weighted_mean()
    )
    route_df = (
        _with_latency_weights(get_latest_attempts(history.route_metrics))
        .groupBy("window_start", *ROUTE_KEYS)
        .agg(*_merged_measures(mean), *max_timestamps)
    )
    status_df = (
        get_latest_attempts(history.status_metrics)
        .groupBy("window_start", *STATUS_KEYS)
        .agg(F.sum("count").alias("count"), *max_timestamps)
    )
    return Rollups(
        route_df.select(*ROUTE_COLUMNS, "processed_at"),
        status_df.select(*STATUS_COLUMNS, "processed_at"),
    )


def downsample(route_metrics: DataFrame, width: timedelta) -> DataFrame:
    """Aggregate a stored route rollup into longer periods. The input must not contain superseded attempts.

    The result includes the weight and weighted sum of each mean, which `coarsen` requires.
    """
    weighted_df = _with_latency_weights(route_metrics)
    return coarsen(weighted_df.withColumnRenamed("window_start", "period_start"), width)


def coarsen(period_metrics: DataFrame, width: timedelta) -> DataFrame:
    """Re-aggregate the output of `downsample` into longer periods."""
    period = floor_timestamp("period_start", width).alias("period_start")
    return period_metrics.groupBy(period, *ROUTE_KEYS).agg(
        *_merged_measures(_weighted_mean())
    )


def cross_check_request_counts(history: Rollups) -> DataFrame:
    """Return the windows and routes whose request counts differ between the two tables, with the mismatch type."""
    keys = ["window_start", "http_route"]
    route_df = history.route_metrics.select(
        *keys, col("request_count").alias("route_requests")
    )
    status_df = history.status_metrics.select(
        *keys, col("count").alias("status_requests")
    )
    mismatch_type = (
        when(col("route_requests").isNull(), "missing_in_route")
        .when(col("status_requests").isNull(), "missing_in_status")
        .when(col("route_requests") != col("status_requests"), "counts_differ")
    )
    return (
        union_measures(route_df, status_df)
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("route_requests", "status_requests"))
        )
        .withColumn("finding", mismatch_type)
        .filter(col("finding").isNotNull())
    )


def find_history_gaps(history: Rollups) -> DataFrame:
    """Return the ranges of whole hours that are missing from each table and need a backfill.

    A write covers its run's entire scheduled hour (the one before `processed_at`), including windows without traffic,
    plus any earlier hours it has rows for. Both tables are expected to span the first to the last hour covered by
    either. A run with no requests writes nothing, so its hour is also reported as a gap.

    Only distinct hours are sorted, so the sort handles 24 per day regardless of traffic volume.
    """
    hour, table = col("hour"), col("metric_table")
    covered_hour = least(
        period_index("window_start", HOUR), period_index("processed_at", HOUR) - 1
    )
    table_window = Window.partitionBy(table)
    # Add sentinel hours just before and after the history so that leading and trailing gaps are detected too.
    hour_markers = array(
        when(hour == F.min(hour).over(table_window), hour - 1),
        when(array_contains("written", table), hour),
        when(hour == F.max(hour).over(table_window), hour + 1),
    )
    missing_hours = col("next_mark") - col("mark") - 1
    return (
        history.stacked()
        .groupBy(covered_hour.alias("hour"))
        .agg(collect_set(table).alias("written"))
        .withColumn("metric_table", explode(lit([ROUTE_TABLE, STATUS_TABLE])))
        .withColumn("marks", array_compact(hour_markers))
        .select(table, explode("marks").alias("mark"))
        .withColumn("next_mark", lead("mark").over(table_window.orderBy("mark")))
        .filter(missing_hours > 0)
        .select(
            table,
            period_start(col("mark") + 1, HOUR).alias("gap_start"),
            period_start(col("next_mark"), HOUR).alias("gap_end"),
            (missing_hours * (HOUR // WINDOW)).alias("missing_windows"),
        )
    )


def _with_latency_weights(route_metrics: DataFrame) -> DataFrame:
    """Weight each mean by its request count, since stored rows do not record the number of latency samples."""
    mean = col("avg_response_time_ms")
    requests = col("request_count")
    return route_metrics.withColumns(
        {
            "latency_weight": when(mean.isNotNull(), requests).otherwise(0),
            "weighted_latency_ms": mean * requests,
        }
    )


def _weighted_mean() -> Column:
    return try_divide(F.sum("weighted_latency_ms"), F.sum("latency_weight"))


def _merged_measures(mean: Column) -> list[Column]:
    sum_columns = (
        "total_bytes_sent",
        "total_bytes_received",
        "latency_weight",
        "weighted_latency_ms",
    )
    return [
        F.sum("request_count").alias("request_count"),
        mean.alias("avg_response_time_ms"),
        F.min("min_response_time_ms").alias("min_response_time_ms"),
        F.max("max_response_time_ms").alias("max_response_time_ms"),
        *(F.sum(name).alias(name) for name in sum_columns),
    ]
