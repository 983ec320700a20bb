"""Traffic volume and distribution: subtotals, time series, billing and day-over-day changes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    grouping,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from tollbook.functions.clock import (
    DAY,
    HOUR,
    WINDOW,
    period_index,
    period_start,
    utc_day,
    window_start,
)
from tollbook.functions.requests import (
    billable_bytes,
    in_status_class,
    is_error,
    valid_latency,
)
from tollbook.functions.text import agent_product, canonical_host, endpoint
from tollbook.operators.joins import broadcast_if_small, join_null_safe
from tollbook.operators.rollups import byte_totals, request_count
from tollbook.schema import LOG_COLUMNS
from tollbook.workspace import checkpoint

WINDOWS_PER_DAY = DAY // WINDOW


def compute_subtotals(logs: DataFrame) -> DataFrame:
    """Aggregate requests, errors and bytes over every subset of the day, host and route dimensions.

    Flags such as `all_hosts` distinguish a subtotal across hosts from a null host in the logs. The cube runs on
    pre-aggregated totals, so its eightfold row expansion does not apply to the raw logs.
    """
    grouping_flags = {
        "all_days": "day",
        "all_hosts": "hostname",
        "all_routes": "http_route",
    }
    base_totals = logs.groupBy(utc_day(), "hostname", "http_route").agg(
        *request_count(), count_if(is_error()).alias("error_count"), *byte_totals()
    )
    measures = base_totals.columns[len(grouping_flags) :]
    cube = base_totals.cube(*grouping_flags.values()).agg(
        *((grouping(key) == 1).alias(flag) for flag, key in grouping_flags.items()),
        *(F.sum(name).alias(name) for name in measures),
    )
    return cube.select(*grouping_flags, *grouping_flags.values(), *measures)


def build_gap_filled_series(
    logs: DataFrame, moving_avg_span: timedelta = HOUR
) -> DataFrame:
    """Build a time series for charting, with every window of each day on which a route had traffic.

    Empty windows have 0 requests. The moving average crosses day boundaries, while latency is
    forward-filled only within the same day.
    """
    observed = logs.groupBy(
        "http_route", period_index("timestamp", WINDOW).alias("slot")
    ).agg(count("*").alias("request_count"), avg(valid_latency()).alias("latency"))
    route_window = Window.partitionBy("http_route").orderBy("slot")
    num_slots = moving_avg_span // WINDOW
    reading = when(col("latency").isNotNull(), struct("slot", "latency"))
    last_reading = last(reading, ignorenulls=True).over(route_window)
    return _with_empty_windows(observed).select(
        "http_route",
        period_start(col("slot"), WINDOW).alias("window_start"),
        "request_count",
        (
            F.sum("request_count").over(route_window.rangeBetween(1 - num_slots, 0))
            / num_slots
        ).alias("moving_avg_requests"),
        when(
            last_reading["slot"] >= _first_slot_of_day(), last_reading["latency"]
        ).alias("last_latency_ms"),
    )


def _with_empty_windows(observed: DataFrame) -> DataFrame:
    """Gap-fill each day without a join: each row fills the gap after it, and the first also fills the leading gap."""
    slot = col("slot")
    day_start = _first_slot_of_day()
    route_window = Window.partitionBy("http_route").orderBy("slot")
    first_slot = when(lag(slot).over(route_window) >= day_start, slot).otherwise(
        day_start
    )
    last_slot = least(lead(slot).over(route_window), day_start + WINDOWS_PER_DAY) - 1
    is_observed = slot == col("observed_slot")
    return (
        observed.withColumns(
            {"observed_slot": slot, "first": first_slot, "last": last_slot}
        )
        .withColumn("slot", explode(sequence("first", "last")))
        .select(
            "http_route",
            "slot",
            when(is_observed, col("request_count")).otherwise(0).alias("request_count"),
            when(is_observed, col("latency")).alias("latency"),
        )
    )


def _first_slot_of_day() -> Column:
    return col("slot") - pmod("slot", lit(WINDOWS_PER_DAY))


def bandwidth_billing(logs: DataFrame, percentile: int = 95) -> DataFrame:
    """Compute total egress bytes, and the billing percentile and peak of window totals, per day and canonical host.

    Windows without traffic count as 0. Host names are normalised after the first aggregation, once
    per window instead of once per request.
    """
    num_unbilled_windows = WINDOWS_PER_DAY * (100 - percentile) // 100
    return (
        logs.groupBy(window_start(), "hostname")
        .agg(F.sum(billable_bytes()).alias("volume"))
        .groupBy("window_start", canonical_host().alias("host"))
        .agg(F.sum("volume").alias("volume"))
        .groupBy(utc_day("window_start"), "host")
        .agg(
            F.sum("volume").alias("total_bytes"),
            sort_array(collect_list("volume"), False).alias("volumes"),
        )
        .select(
            "day",
            "host",
            "total_bytes",
            coalesce(get("volumes", num_unbilled_windows), lit(0)).alias(
                f"p{percentile}_window_bytes"
            ),
            get("volumes", 0).alias("peak_window_bytes"),
        )
    )


def daily_change(logs: DataFrame) -> DataFrame:
    """Compute each route's daily rank by request count and its day-over-day traffic and latency ratios."""
    daily = checkpoint(
        logs.groupBy(utc_day(), "http_route").agg(
            count("*").alias("requests"),
            avg(valid_latency()).alias("avg_response_time_ms"),
        )
    )
    # Rank the distinct request counts (at most sqrt(2n) for n requests), so no single task
    # has to sort all routes of a day.
    higher_traffic_window = (
        Window.partitionBy("day")
        .orderBy(desc("requests"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = (coalesce(F.sum("count").over(higher_traffic_window), lit(0)) + 1).cast(
        "int"
    )
    ranks = (
        daily.groupBy("day", "requests")
        .count()
        .select("day", "requests", rank.alias("traffic_rank"))
    )
    previous_day_window = (
        Window.partitionBy("http_route").orderBy(unix_date("day")).rangeBetween(-1, -1)
    )
    previous_requests = F.max("requests").over(previous_day_window)
    previous_latency = F.max("avg_response_time_ms").over(previous_day_window)
    return daily.join(ranks, ["day", "requests"]).select(
        "day",
        "http_route",
        "requests",
        "traffic_rank",
        coalesce(previous_requests, lit(0)).alias("previous_requests"),
        try_divide("requests", previous_requests).alias("request_ratio"),
        "avg_response_time_ms",
        try_divide("avg_response_time_ms", previous_latency).alias("latency_ratio"),
    )


def endpoint_metrics(logs: DataFrame) -> DataFrame:
    """Aggregate requests, failures, latency and bytes per route, method and endpoint, with path IDs normalised."""
    return logs.groupBy("http_route", "method", endpoint().alias("endpoint")).agg(
        count("*").alias("requests"),
        count_if(in_status_class(4)).alias("count_4xx"),
        count_if(in_status_class(5)).alias("count_5xx"),
        avg(valid_latency()).alias("avg_response_time_ms"),
        F.sum("bytes_sent").alias("total_bytes_sent"),
    )


def user_agent_mix(logs: DataFrame) -> DataFrame:
    """Compute requests, exact distinct visitors and traffic share for each user agent product within a day and route.

    User agents are client-controlled, so product cardinality per route is unbounded. Route totals are
    therefore joined in rather than computed with a window function.
    """
    route_day_keys = ["day", "http_route"]
    products = (
        logs.groupBy(
            utc_day(), "http_route", agent_product().alias("product"), "remote_addr"
        )
        .count()
        .groupBy(*route_day_keys, "product")
        .agg(F.sum("count").alias("requests"), count("remote_addr").alias("visitors"))
    )
    products = checkpoint(products)
    totals = broadcast_if_small(
        products.groupBy(*route_day_keys).agg(F.sum("requests").alias("total"))
    )
    share = col("requests") / col("total")
    return join_null_safe(products, totals, route_day_keys).select(
        *products.columns, share.alias("share")
    )


def sample_keeping_errors(logs: DataFrame, one_in: int = 10) -> DataFrame:
    """Keep all server errors with weight 1, and sample other requests at rate 1 / `one_in` with weight `one_in`.

    Sampling uses a hash of the whole row, so it is independent of row order and task retries, and
    duplicate rows are either all kept or all dropped.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    # Spark's hash skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*LOG_COLUMNS, *(isnull(name) for name in LOG_COLUMNS))
    sampled_logs = logs.filter(is_error() | (pmod(row_hash, lit(one_in)) == 0))
    return sampled_logs.withColumn("weight", when(is_error(), 1).otherwise(one_in))
