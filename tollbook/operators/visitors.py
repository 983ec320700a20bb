"""Per-address analytics: traffic volume, request rates, retries and abuse detection.

A single address can be a proxy carrying a large share of all traffic, which skews partitions. Order-dependent
operators split such a hot key into short time blocks and copy only the few rows needed across block boundaries.
"""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from tollbook.functions.clock import (
    MINUTE,
    SECOND,
    hour_start,
    micros,
    period_index,
    window_start,
)
from tollbook.functions.logic import ratio_margin, sum_if
from tollbook.functions.requests import (
    billable_bytes,
    is_denied,
    is_error,
    is_not_found,
    is_success,
)
from tollbook.operators.blocks import block_window, assign_overlapping_blocks
from tollbook.operators.joins import keep_likely_matches, split_hot_keys

SESSION_GAP = timedelta(minutes=30)
# An address with more requests than this is treated as a hot key and is never sorted in a single task.
MAX_SORTED_REQUESTS = 50_000


def filter_known_addresses(logs: DataFrame) -> DataFrame:
    """Return the requests with a non-null remote address."""
    return logs.filter(col("remote_addr").isNotNull())


def top_visitors(logs: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top addresses by bytes served in each hour, with their share of the hourly total.

    The hourly total is ranked with the addresses as an extra row (`place` 0), which avoids a second scan. Spark
    applies the limit within each task, so no single task receives all of an hour's addresses.
    """
    bytes_sent = col("total_bytes_sent")
    totals = (
        filter_known_addresses(logs)
        .groupBy(hour_start(), "remote_addr", "http_route")
        .agg(
            count("*").alias("requests"),
            F.sum(billable_bytes()).alias("total_bytes_sent"),
        )
        .groupingSets(
            [["hour_start", "remote_addr"], ["hour_start"]], "hour_start", "remote_addr"
        )
        .agg(
            F.sum("requests").alias("requests"),
            count("http_route").alias("routes"),
            F.sum(bytes_sent).alias("total_bytes_sent"),
        )
    )
    hour_window = Window.partitionBy("hour_start")
    rank_window = hour_window.orderBy(
        bytes_sent.desc(), desc("requests"), asc_nulls_first("remote_addr")
    )
    return (
        totals.withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n + 1)
        .select(
            "hour_start",
            (col("position") - 1).alias("place"),
            "remote_addr",
            "requests",
            "routes",
            bytes_sent,
            try_divide(bytes_sent, F.max(bytes_sent).over(hour_window)).alias(
                "byte_share"
            ),
        )
        .filter(col("place") > 0)
    )


def peak_rates(
    logs: DataFrame,
    limit: int = 30,
    span: timedelta = MINUTE,
    most_sorted: int = MAX_SORTED_REQUESTS,
) -> DataFrame:
    """Return each address's peak request count in a sliding window of `span`, and its requests over `limit`."""
    regular_df, hot_df = split_hot_keys(
        filter_known_addresses(logs).select("remote_addr", "timestamp"),
        ["remote_addr"],
        most_sorted,
    )
    requests = regular_df.select(
        "remote_addr", unix_micros("timestamp").alias("micros"), lit(1).alias("count")
    )
    address_window = Window.partitionBy("remote_addr").orderBy("micros")
    peaks = _aggregate_peak_rates(
        requests.withColumn("rate", _sliding_count(address_window, span)), limit
    )
    if hot_df is None:
        return peaks
    hot_counts = assign_overlapping_blocks(
        hot_df.groupBy("remote_addr", "timestamp").count(), span
    )
    rates = hot_counts.withColumn(
        "rate", _sliding_count(block_window("remote_addr"), span)
    ).filter(~col("is_copy"))
    return peaks.unionByName(_aggregate_peak_rates(rates, limit))


def _sliding_count(ordered_window: WindowSpec, span: timedelta) -> Column:
    """Compute a sliding count by subtracting two running sums; a sliding frame would be recomputed for every row."""
    running_total = F.sum("count").over(
        ordered_window.rangeBetween(Window.unboundedPreceding, 0)
    )
    expired_total = F.sum("count").over(
        ordered_window.rangeBetween(Window.unboundedPreceding, -micros(span))
    )
    return running_total - coalesce(expired_total, lit(0))


def _aggregate_peak_rates(rates: DataFrame, limit: int) -> DataFrame:
    peak = F.max(struct("rate", (-col("micros")).alias("earliness")))
    return rates.groupBy("remote_addr").agg(
        F.sum("count").alias("requests"),
        peak["rate"].alias("peak_rate"),
        timestamp_micros(-peak["earliness"]).alias("peak_at"),
        sum_if("count", col("rate") > limit).alias("over_limit"),
    )


def error_recovery(logs: DataFrame, max_retry_delay: timedelta = MINUTE) -> DataFrame:
    """Return retry counts, recovery counts and mean recovery time for each hour and route with errors.

    An error is `retried` if the same address requests the route again within `max_retry_delay`, and `recovered` if
    one of those requests succeeds. Recovered errors have less impact than the error rate suggests, but add load.

    Only errors and the requests shortly after them on the same address and route affect the result, so the log is
    prefiltered before the shuffle.
    """
    requests = filter_known_addresses(logs)
    period = period_index("timestamp", max_retry_delay)
    key, next_key = (
        struct("remote_addr", "http_route", (period + offset).alias("period"))
        for offset in (0, 1)
    )
    outcomes = (
        keep_likely_matches(
            requests,
            key,
            requests.filter(is_error()).select(explode(array(key, next_key))),
        )
        .groupBy("remote_addr", "http_route", "timestamp")
        .agg(
            count_if(is_error()).alias("errors"),
            bool_or(is_success()).alias("succeeded"),
        )
    )
    # Sort descending so the lookahead becomes a running minimum. A forward-looking frame is rescanned for every row.
    latest_first = block_window("remote_addr", "http_route").orderBy(desc("micros"))
    lookahead_window = latest_first.rowsBetween(Window.unboundedPreceding, -1)

    def seconds_until_next(event_micros: Column) -> Column:
        delay_micros = F.min(event_micros).over(lookahead_window) - col("micros")
        return when(
            delay_micros <= micros(max_retry_delay), delay_micros / micros(SECOND)
        )

    success_at = when(col("succeeded"), col("micros"))
    recovered = sum_if("errors", col("until_success").isNotNull())
    return (
        assign_overlapping_blocks(outcomes, -max_retry_delay)
        .withColumns(
            {
                "until_retry": seconds_until_next(col("micros")),
                "until_success": seconds_until_next(success_at),
            }
        )
        .filter(~col("is_copy") & (col("errors") > 0))
        .groupBy(hour_start(), "http_route")
        .agg(
            F.sum("errors").alias("errors"),
            sum_if("errors", col("until_retry").isNotNull()).alias("retried"),
            recovered.alias("recovered"),
            try_divide(F.sum(col("errors") * col("until_success")), recovered).alias(
                "avg_recovery_seconds"
            ),
        )
    )


def detect_abuse_windows(
    logs: DataFrame, min_rejected: int = 10, min_share: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Find windows where an address's requests were mostly not found (probing) or denied (credential guessing)."""
    rejected = col("not_found") + col("denied")
    return (
        filter_known_addresses(logs)
        .groupBy(window_start(), "remote_addr")
        .agg(
            count("*").alias("requests"),
            count_if(is_not_found()).alias("not_found"),
            count_if(is_denied()).alias("denied"),
            count_distinct(when(is_not_found(), col("path"))).alias("missing_paths"),
        )
        .filter(
            (rejected >= min_rejected)
            & (ratio_margin(rejected, col("requests"), min_share) >= 0)
        )
        .withColumn(
            "kind",
            when(col("denied") > col("not_found"), "guessing").otherwise("probing"),
        )
    )
