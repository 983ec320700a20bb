"""Incident detection per time window, trained on tickets from routes that have an on-call team."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    log1p,
    sqrt,
    try_divide,
    when,
)

from tollbook.functions.clock import (
    WINDOW,
    timestamp_literal,
    period_index,
    shift_timestamp,
    window_start,
)
from tollbook.functions.requests import is_error, valid_latency
from tollbook.models.logistic import fit_and_score
from tollbook.operators.joins import join_intervals
from tollbook.operators.reliability import ticket_intervals
from tollbook.workspace import checkpoint

# Each metric is computed over these trailing spans, which end with the window being scored.
RECENT_SPANS = (WINDOW, timedelta(minutes=15), timedelta(minutes=30))
# A route's baseline is computed over this span before the window.
BASELINE_SPAN = timedelta(hours=6)


def score_windows(logs: DataFrame, tickets: DataFrame, cutoff: datetime) -> DataFrame:
    """Score the incident probability of each route's windows from `cutoff` on, training on the earlier windows.

    `in_incident` is the label derived from tickets, and is null for routes with no tickets. A score depends neither
    on requests after its window nor on tickets that start after the cutoff.
    """
    windows = checkpoint(_aggregate_window_metrics(logs))
    features = _build_features()
    labelled = _with_labels(windows, tickets).withColumns(features)
    is_before_cutoff = shift_timestamp("window_start", WINDOW) <= timestamp_literal(
        cutoff
    )
    was_monitored = col("first_ticket_at") < timestamp_literal(cutoff)
    scored = fit_and_score(
        labelled,
        when(is_before_cutoff & was_monitored, col("in_incident")),
        list(features),
    )
    return scored.filter(col("window_start") >= timestamp_literal(cutoff)).select(
        "http_route", "window_start", "requests", "in_incident", "score"
    )


def _aggregate_window_metrics(logs: DataFrame) -> DataFrame:
    return (
        logs.filter(col("http_route").isNotNull())
        .groupBy("http_route", window_start())
        .agg(
            count("*").alias("requests"),
            count_if(is_error()).alias("errors"),
            count(valid_latency()).alias("timed"),
            F.sum(log1p(valid_latency())).alias("log_latency"),
        )
    )


def _with_labels(windows: DataFrame, tickets: DataFrame) -> DataFrame:
    """Label a window `in_incident` if it overlaps a ticket. Tickets that were never closed do not mark any window."""
    join_keys = ["http_route", "window_start"]
    closed_tickets = ticket_intervals(
        tickets.filter(col("ended_at") > col("started_at"))
    )
    aligned_tickets = closed_tickets.withColumn(
        "interval_start", window_start("interval_start")
    )
    overlaps = (
        join_intervals(windows, aligned_tickets, on=["http_route"], at="window_start")
        .groupBy(*join_keys)
        .count()
    )
    monitored_routes = tickets.groupBy("http_route").agg(
        F.min("started_at").alias("first_ticket_at")
    )
    return (
        windows.join(overlaps, join_keys, "left")
        .join(monitored_routes, "http_route", "left")
        .withColumn(
            "in_incident",
            when(col("first_ticket_at").isNotNull(), col("count").isNotNull()),
        )
    )


def _build_features() -> dict[str, Column]:
    """Build error and latency features relative to each route's baseline, so the model generalizes across routes."""
    route_window = Window.partitionBy("http_route").orderBy(
        period_index("window_start", WINDOW)
    )
    baseline_frame = route_window.rangeBetween(-(BASELINE_SPAN // WINDOW), -1)
    baseline_latency = try_divide(
        F.sum("log_latency").over(baseline_frame), F.sum("timed").over(baseline_frame)
    )
    features = {
        "normal_error_rate": try_divide(
            F.sum("errors").over(baseline_frame), F.sum("requests").over(baseline_frame)
        )
    }
    for num_windows in (span // WINDOW for span in RECENT_SPANS):
        recent_frame = route_window.rangeBetween(1 - num_windows, 0)
        requests, errors, latency_count, log_latency = (
            F.sum(name).over(recent_frame)
            for name in ("requests", "errors", "timed", "log_latency")
        )
        # Smooth with one normal pseudo-request, so a single failed or slow request does not look like an outage.
        error_rate = errors / (requests + 1)
        features[f"error_rate_{num_windows}"] = error_rate
        features[f"root_error_rate_{num_windows}"] = sqrt(error_rate)
        features[f"slowness_{num_windows}"] = (
            log_latency - latency_count * baseline_latency
        ) / (latency_count + 1)
    return {name: coalesce(feature, lit(0.0)) for name, feature in features.items()}
