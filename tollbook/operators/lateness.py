"""Analysis of late-arriving rows, which reach the log store after the hourly run has read their hour."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, inline, lit, struct

from tollbook.functions.clock import (
    HOUR,
    hour_start,
    seconds_between,
    shift_timestamp,
    utc_day,
)
from tollbook.operators.joins import union_measures

WAITS_MINUTES = (0, 5, 15, 30, 60, 120, 360, 720, 1440, 2880)


def summarize_late_arrivals(logs: DataFrame, late_logs: DataFrame) -> DataFrame:
    """Compute the count, share and arrival delay of late rows for each hour and route that has any."""
    delay = seconds_between("timestamp", "arrived_at")
    requests = union_measures(
        logs.select(hour_start(), "http_route"),
        late_logs.select(hour_start(), "http_route", delay.alias("delay")),
    )
    return (
        requests.groupBy("hour_start", "http_route")
        .agg(
            count("delay").alias("late_requests"),
            (count("*") - count("delay")).alias("on_time_requests"),
            (count("delay") / count("*")).alias("late_share"),
            avg("delay").alias("avg_delay_seconds"),
            F.max("delay").alias("max_delay_seconds"),
        )
        .filter(col("late_requests") > 0)
    )


def completeness_by_wait(
    logs: DataFrame, late_logs: DataFrame, waits_minutes: Sequence[int] = WAITS_MINUTES
) -> DataFrame:
    """Compute daily missed requests and completeness for each wait time between the end of an hour and its run.

    This shows how much late data a delayed schedule would capture, and how much would still need a correction.
    """
    overdue = seconds_between(shift_timestamp(hour_start(), HOUR), "arrived_at") / 60
    requests = union_measures(
        logs.select(utc_day()),
        late_logs.select(utc_day(), overdue.alias("overdue_minutes")),
    )
    missed_counts = [
        struct(
            lit(wait).alias("wait_minutes"),
            count_if(col("overdue_minutes") > wait).alias("missed"),
        )
        for wait in waits_minutes
    ]
    return (
        requests.groupBy("day")
        .agg(count("*").alias("requests"), array(*missed_counts).alias("outcomes"))
        .select("day", inline("outcomes"), "requests")
        .withColumn("completeness", 1 - col("missed") / col("requests"))
    )
