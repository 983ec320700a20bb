"""Sessionization: group each key's requests into sessions separated by an inactivity gap.

Sessions are built by merging partial sessions. Merging is associative: stored sessions and new partial
sessions can be merged in any order with the same result. The streaming jobs rely on this.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
    unix_micros,
)

from tollbook.functions.clock import HOUR, SECOND, micros, micros_between, period_index
from tollbook.functions.requests import is_error
from tollbook.operators.visitors import SESSION_GAP, filter_known_addresses

MAX_IDLE_GAP = HOUR


def build_partial_sessions(
    logs: DataFrame, key: str, gap: timedelta, measures: Sequence[Column] = ()
) -> DataFrame:
    """Compute `first_at`, `last_at` and the additive `measures` per key and time bucket of width `gap`.

    A key's requests in one bucket always belong to the same session, so this simple aggregation does nearly
    all of the work and reduces even a hot key to a few rows per day.
    """
    return (
        logs.filter(col("timestamp").isNotNull())
        .groupBy(key, period_index("timestamp", gap).alias("period"))
        .agg(
            F.min("timestamp").alias("first_at"),
            F.max("timestamp").alias("last_at"),
            *measures
        )
        .drop("period")
    )


def merge_partial_sessions(partials: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Merge each key's partial sessions that overlap or are at most `gap` apart, summing their measures."""
    key_window = Window.partitionBy(key).orderBy("first_at")
    previous_max_end = F.max("last_at").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in partials.columns
        if name not in (key, "first_at", "last_at")
    ]
    return (
        partials.withColumn(
            "follows_gap", micros_between(previous_max_end, "first_at") > micros(gap)
        )
        .withColumn("spell", count_if("follows_gap").over(key_window))
        .groupBy(key, "spell")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            *sum_exprs
        )
        .drop("spell")
    )


def build_partial_visitor_sessions(
    logs: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Build partial sessions per client address, with request, error and byte totals."""
    measures = [
        count("*").alias("requests"),
        count_if(is_error()).alias("errors"),
        F.sum("bytes_sent").alias("total_bytes_sent"),
    ]
    return build_partial_sessions(
        filter_known_addresses(logs), "remote_addr", gap, measures
    )


def silences(
    route_sessions: DataFrame, max_idle_gap: timedelta = MAX_IDLE_GAP
) -> DataFrame:
    """Return the idle periods between each route's sessions, which must have been merged with `max_idle_gap`.

    If the log extends more than `max_idle_gap` past a route's last session, that idle period has a null
    `resumed_at`. Requests with a null route count when finding the end of the log, but produce no idle periods.
    """
    log_end = lit(route_sessions.agg(F.max(unix_micros("last_at"))).first()[0]).cast(
        "bigint"
    )
    idle_micros = coalesce(unix_micros("resumed_at"), log_end) - unix_micros(
        "silent_from"
    )
    resumed_at = lead("first_at").over(
        Window.partitionBy("http_route").orderBy("first_at")
    )
    return (
        route_sessions.filter(col("http_route").isNotNull())
        .select(
            "http_route",
            col("last_at").alias("silent_from"),
            resumed_at.alias("resumed_at"),
        )
        .filter(idle_micros > micros(max_idle_gap))
        .withColumn(
            "silent_seconds", call_function("div", idle_micros, lit(micros(SECOND)))
        )
    )
