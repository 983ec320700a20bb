"""Reconciliation checks between the rollups and their source logs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, inline, lit, nanvl, struct

from tollbook.functions.clock import (
    WINDOW,
    hour_start,
    micros,
    micros_between,
    window_start,
)
from tollbook.operators.joins import union_measures
from tollbook.operators.rollups import Rollups, sum_by

# Relative tolerance for floating-point error when checking that a mean lies between its minimum and maximum.
_LATENCY_TOLERANCE = 1e-9


def reconcile(
    logs: DataFrame, rollups: Rollups, width: timedelta = WINDOW
) -> DataFrame:
    """Reconcile both rollups with the logs, returning one row per hour and rule with `expected`, `actual` and `ok`.

    Four rules compare totals. `latency_order` counts rows whose mean lies outside their minimum and maximum,
    and `window_width` counts rows whose window duration differs from `width`.
    """
    expectations = {
        "route_requests": col("log_requests"),
        "status_requests": col("log_requests"),
        "bytes_sent": col("log_bytes_sent"),
        "bytes_received": col("log_bytes_received"),
        "latency_order": lit(0),
        "window_width": lit(0),
    }
    checks = [
        struct(
            lit(rule).alias("rule"),
            expected.alias("expected"),
            col(rule).alias("actual"),
        )
        for rule, expected in expectations.items()
    ]
    report = _hourly_totals(logs, rollups, width).select(
        "hour_start", inline(array(*checks))
    )
    return report.withColumn("ok", col("expected") == col("actual"))


def find_miscounted_windows(logs: DataFrame, rollups: Rollups) -> DataFrame:
    """Return the windows and routes where either rollup's total request count differs from the logs."""
    keys = ["window_start", "http_route"]
    counts = union_measures(
        logs.select(window_start(), "http_route", lit(1).alias("log_requests")),
        rollups.route_metrics.select(
            *keys, col("request_count").alias("route_requests")
        ),
        rollups.status_metrics.select(*keys, col("count").alias("status_requests")),
    )
    log_requests = col("log_requests")
    is_mismatch = (col("route_requests") != log_requests) | (
        col("status_requests") != log_requests
    )
    return sum_by(counts, keys).fillna(0).filter(is_mismatch)


def status_code_coverage(logs: DataFrame, status_rollup: DataFrame) -> DataFrame:
    """Return one row per status code, including null, with flags for its presence in the logs and the rollup."""
    status_codes = union_measures(
        logs.select("status_code", lit(True).alias("is_log")),
        status_rollup.select("status_code", lit(False).alias("is_log")),
    )
    return status_codes.groupBy("status_code").agg(
        bool_or("is_log").alias("in_logs"), bool_or(~col("is_log")).alias("in_rollup")
    )


def _hourly_totals(logs: DataFrame, rollups: Rollups, width: timedelta) -> DataFrame:
    """Compute hourly log totals, plus each rule's actual value in a column named after the rule."""
    rollup_hour = hour_start("window_start")
    wrong_width = ~micros_between("window_start", "window_end").eqNullSafe(
        micros(width)
    )
    wrong_width = wrong_width.cast("int").alias("window_width")
    log_df = logs.select(
        hour_start(),
        lit(1).alias("log_requests"),
        col("bytes_sent").alias("log_bytes_sent"),
        col("bytes_received").alias("log_bytes_received"),
    )
    route_df = rollups.route_metrics.select(
        rollup_hour,
        col("request_count").alias("route_requests"),
        col("total_bytes_sent").alias("bytes_sent"),
        col("total_bytes_received").alias("bytes_received"),
        _is_mean_out_of_bounds().cast("int").alias("latency_order"),
        wrong_width,
    )
    status_df = rollups.status_metrics.select(
        rollup_hour, col("count").alias("status_requests"), wrong_width
    )
    return sum_by(union_measures(log_df, route_df, status_df), ["hour_start"]).fillna(0)


def _is_mean_out_of_bounds() -> Column:
    # Spark treats NaN as greater than any number, so convert it to null to avoid reporting a violation.
    mean, min_ms, max_ms = (
        nanvl(f"{stat}_response_time_ms", lit(None)) for stat in ("avg", "min", "max")
    )
    is_below_min = (mean < min_ms) & (
        min_ms - mean > F.abs(min_ms) * _LATENCY_TOLERANCE
    )
    is_above_max = (mean > max_ms) & (
        mean - max_ms > F.abs(max_ms) * _LATENCY_TOLERANCE
    )
    return is_below_min | is_above_max
