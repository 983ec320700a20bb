"""Route reliability metrics: health, error budgets, alerts, outages and incidents.

Window functions here run over a route's aggregated time windows or days, never over raw requests. Partition
size is therefore bounded at 288 rows per day, regardless of the route's traffic volume.
"""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    lag,
    try_divide,
    unix_date,
    when,
)

from tollbook.functions.clock import (
    HOUR,
    WINDOW,
    period_index,
    shift_timestamp,
    utc_day,
    window_start,
)
from tollbook.functions.logic import ratio_margin, sum_if
from tollbook.functions.requests import in_status_class, is_error, valid_latency
from tollbook.operators.history import get_latest_attempts
from tollbook.operators.joins import join_intervals

AVAILABILITY_TARGET = Fraction("0.999")
# This burn rate consumes 2% of a 30-day error budget in one hour.
FAST_BURN = Fraction("14.4")
FAILING_MIN_ERRORS = 3
FAILING_MIN_SHARE = Fraction(1, 5)
RECOVERY_WINDOWS = 3
FIRING, OK = "firing", "ok"


def error_windows(logs: DataFrame) -> DataFrame:
    """Count `requests` and `errors` per route and window."""
    return logs.groupBy("http_route", window_start()).agg(
        F.count("*").alias("requests"), count_if(is_error()).alias("errors")
    )


def is_failing() -> Column:
    """Return whether a row of `error_windows` meets both the error count and error rate thresholds."""
    errors = col("errors")
    return (errors >= FAILING_MIN_ERRORS) & (
        ratio_margin(errors, col("requests"), FAILING_MIN_SHARE) >= 0
    )


def health_windows(logs: DataFrame) -> DataFrame:
    """Compute request and status class counts, error rate and mean valid latency per window and route."""
    status_counts = {
        f"count_{status_class}xx": count_if(in_status_class(status_class))
        for status_class in range(1, 6)
    }
    requests = F.count("*")
    return logs.groupBy(window_start(), "http_route").agg(
        requests.alias("request_count"),
        *(count.alias(name) for name, count in status_counts.items()),
        (requests - sum(status_counts.values())).alias("count_other"),
        (status_counts["count_5xx"] / requests).alias("error_rate"),
        avg(valid_latency()).alias("avg_response_time_ms"),
    )


def error_budget(
    status_history: DataFrame, target: Fraction = AVAILABILITY_TARGET, days: int = 30
) -> DataFrame:
    """Compute availability and rolling error budget usage per route and day from the stored status rollup.

    A `budget_used` above 1 means the budget for the last `days` days is exhausted. Superseded attempts are ignored.
    """
    daily = (
        get_latest_attempts(status_history)
        .groupBy("http_route", utc_day("window_start"))
        .agg(
            F.sum("count").alias("requests"),
            sum_if("count", is_error()).alias("errors"),
        )
    )
    rolling_window = (
        Window.partitionBy("http_route")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    return daily.select(
        "*",
        try_divide(col("requests") - col("errors"), "requests").alias("availability"),
        _burn_rate(
            F.sum("errors").over(rolling_window),
            F.sum("requests").over(rolling_window),
            target,
        ).alias("budget_used"),
    )


def burn_rate_alerts(
    logs: DataFrame,
    target: Fraction = AVAILABILITY_TARGET,
    threshold: Fraction = FAST_BURN,
    long_lookback: timedelta = HOUR,
) -> DataFrame:
    """Return windows where a route's burn rate exceeds `threshold` in both the window and the trailing
    `long_lookback`. The long window suppresses transient spikes, and the short one resolves alerts promptly.
    """
    long_window = (
        Window.partitionBy("http_route")
        .orderBy(period_index("window_start", WINDOW))
        .rangeBetween(1 - long_lookback // WINDOW, 0)
    )
    window_counts = error_windows(logs).withColumns(
        {
            f"long_{name}": F.sum(name).over(long_window)
            for name in ("requests", "errors")
        }
    )
    short_counts = col("errors"), col("requests")
    long_counts = col("long_errors"), col("long_requests")
    max_error_rate = threshold * (1 - target)
    is_fast_burn = (ratio_margin(*short_counts, max_error_rate) > 0) & (
        ratio_margin(*long_counts, max_error_rate) > 0
    )
    return window_counts.filter(is_fast_burn).select(
        "http_route",
        "window_start",
        col("requests").alias("short_requests"),
        "long_requests",
        _burn_rate(*short_counts, target).alias("short_burn"),
        _burn_rate(*long_counts, target).alias("long_burn"),
    )


def find_outage_episodes(logs: DataFrame) -> DataFrame:
    """Group each route's consecutive failing windows into outages, with their time bounds and error metrics."""
    row_number = F.row_number().over(
        Window.partitionBy("http_route").orderBy("window_start")
    )
    return (
        error_windows(logs)
        .filter(is_failing())
        .withColumn("episode", period_index("window_start", WINDOW) - row_number)
        .groupBy("http_route", "episode")
        .agg(
            F.min("window_start").alias("started_at"),
            shift_timestamp(F.max("window_start"), WINDOW).alias("ended_at"),
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
            F.max(col("errors") / col("requests")).alias("peak_error_rate"),
        )
        .drop("episode")
    )


def find_alert_transitions(window_counts: DataFrame) -> DataFrame:
    """Return the rows of `error_windows` where a route's alert state changes, with the new `state`.

    Each route starts as ok. A failing window fires the alert, and three consecutive error-free windows
    resolve it. Neither event depends on the previous state, so the latest event determines the state and no
    sequential pass is needed.
    """
    route_window = Window.partitionBy("http_route").orderBy("window_start")
    has_recovered = (
        F.max("errors").over(route_window.rowsBetween(1 - RECOVERY_WINDOWS, 0)) == 0
    )
    return (
        window_counts.withColumn(
            "state", when(is_failing(), FIRING).when(has_recovered, OK)
        )
        .filter(col("state").isNotNull())
        .withColumn("before", lag("state", default=OK).over(route_window))
        .filter(col("state") != col("before"))
        .select("http_route", "window_start", "state", "requests", "errors")
    )


def ticket_intervals(tickets: DataFrame) -> DataFrame:
    """Rename the incident ticket time columns to match the schema that `join_intervals` expects."""
    return tickets.withColumnsRenamed(
        {"started_at": "interval_start", "ended_at": "interval_end"}
    )


def incident_impact(logs: DataFrame, tickets: DataFrame) -> DataFrame:
    """Count requests, errors and affected visitors on each ticket's route while the ticket was open."""
    error_at = when(is_error(), col("timestamp"))
    impact = (
        join_intervals(logs, ticket_intervals(tickets), on=["http_route"])
        .groupBy("incident_id")
        .agg(
            F.count("*").alias("requests"),
            count_if(is_error()).alias("errors"),
            count_distinct(when(is_error(), col("remote_addr"))).alias(
                "affected_visitors"
            ),
            F.min(error_at).alias("first_error_at"),
            F.max(error_at).alias("last_error_at"),
        )
    )
    return (
        tickets.select("incident_id", "http_route")
        .join(impact, "incident_id", "left")
        .fillna(0, ["requests", "errors", "affected_visitors"])
    )


def _burn_rate(errors: Column, requests: Column, target: Fraction) -> Column:
    """Return the error rate as a multiple of the rate allowed by the availability target."""
    return try_divide(errors * float(1 / (1 - target)), requests)
