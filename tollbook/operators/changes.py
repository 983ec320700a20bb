"""Compare logs with stored history to detect route and host changes and status code drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, try_divide, when

from tollbook.functions.clock import utc_day, window_start
from tollbook.operators.history import get_latest_attempts
from tollbook.operators.joins import join_null_safe, union_measures
from tollbook.schema import ROUTE_KEYS


def detect_inventory_changes(logs: DataFrame, route_history: DataFrame) -> DataFrame:
    """Return the route and host pairs found only in the logs (`new`) or only in the history (`gone`).

    A new pair may indicate a release or a misrouted host, and a missing pair may have been removed by mistake.
    The request count and the first and last window come from whichever input contains the pair.
    """
    observations = union_measures(
        logs.select(*ROUTE_KEYS, window_start(), lit(1).alias("logged")),
        get_latest_attempts(route_history).select(
            *ROUTE_KEYS, "window_start", col("request_count").alias("stored")
        ),
    )
    log_count = F.sum("logged")
    history_count = F.sum("stored")
    return (
        observations.groupBy(*ROUTE_KEYS)
        .agg(
            when(history_count.isNull(), "new")
            .when(log_count.isNull(), "gone")
            .alias("change"),
            coalesce(log_count, history_count).alias("requests"),
            F.min("window_start").alias("first_window"),
            F.max("window_start").alias("last_window"),
        )
        .filter(col("change").isNotNull())
    )


def status_mix_drift(logs: DataFrame, status_history: DataFrame) -> DataFrame:
    """Return the total variation distance between each route's daily and historical status code distributions.

    Codes found only in the history contribute their full share. This is computed as the complement of the
    historical share of the day's codes, which avoids replicating the history for every day.
    """
    history = (
        status_history.filter(col("count") > 0)
        .groupBy("http_route", "status_code")
        .agg(F.sum("count").alias("history_count"))
    )
    history_totals = history.groupBy("http_route").agg(
        F.sum("history_count").alias("history_requests")
    )
    status_counts = logs.groupBy(utc_day(), "http_route", "status_code").count()
    status_counts = join_null_safe(
        status_counts, history, ["http_route", "status_code"], "left"
    )
    status_counts = join_null_safe(
        status_counts, history_totals, ["http_route"], "left"
    )
    history_requests = col("history_requests")
    share_diff = F.abs(
        col("count") / col("requests") - try_divide("history_count", history_requests)
    )
    unmatched_share = try_divide(
        history_requests - F.sum("history_count"), history_requests
    )
    return (
        status_counts.fillna(0, ["history_count", "history_requests"])
        .withColumn(
            "requests", F.sum("count").over(Window.partitionBy("day", "http_route"))
        )
        .groupBy("day", "http_route", "requests", "history_requests")
        .agg(
            when(
                history_requests > 0,
                least((F.sum(share_diff) + unmatched_share) / 2, lit(1.0)),
            ).alias("drift"),
            count_if(col("history_count") == 0).alias("new_codes"),
        )
    )
