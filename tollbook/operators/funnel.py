"""Conversion funnel analysis over an ordered list of routes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from tollbook.functions.clock import DAY, shift_timestamp, utc_day
from tollbook.functions.requests import is_error, is_success
from tollbook.operators.joins import broadcast_if_small, union_measures
from tollbook.operators.rollups import sum_by
from tollbook.operators.visitors import filter_known_addresses


def conversion_funnel(logs: DataFrame, routes: Sequence[str]) -> DataFrame:
    """Return the visitor count, conversion rate and drop-offs after a server error per day and funnel step.

    An address enters the funnel once a day, at its first successful request to the first route. It reaches each later
    step at its earliest successful request to that route after the previous step and within a day of entering.

    Requests are never sorted per address. Each step reads only its own route, and a request joins to at most two
    funnel entries: those of its address on the same day and the previous day.
    """
    if not routes:
        raise ValueError("a funnel needs at least one route")
    requests = filter_known_addresses(logs)
    timestamp = col("timestamp")
    progress = broadcast_if_small(
        requests.filter(
            (col("http_route") == routes[0]) & is_success() & timestamp.isNotNull()
        )
        .groupBy("remote_addr", utc_day())
        .agg(
            shift_timestamp(F.min(timestamp), DAY).alias("deadline"),
            F.min(timestamp).alias("reached_at"),
        )
    )
    step_counts = [_aggregate_funnel_step(progress, 1)]
    for step, route in enumerate(routes[1:], start=2):
        progress = broadcast_if_small(
            requests.filter((col("http_route") == route) & (is_success() | is_error()))
            .withColumn(
                "day",
                explode(array(utc_day(), utc_day(shift_timestamp(timestamp, -DAY)))),
            )
            .join(progress, ["remote_addr", "day"])
            .filter((timestamp > col("reached_at")) & (timestamp <= col("deadline")))
            # Grouping by a struct forces a separate shuffle, which lets Spark split a skewed address in the join.
            .groupBy(struct("remote_addr", "day", "deadline").alias("entry"))
            .agg(F.min(when(is_success(), timestamp)).alias("reached_at"))
            .select("entry.*", "reached_at")
        )
        step_counts.append(_aggregate_funnel_step(progress, step))

    steps = sequence(lit(1), lit(len(routes)))
    day_step_grid = (
        step_counts[0].select("day").distinct().withColumn("step", explode(steps))
    )
    visitors = col("visitors")
    return (
        sum_by(union_measures(*step_counts, day_step_grid), ["day", "step"])
        .fillna(0)
        .select(
            "day",
            "step",
            element_at(lit(list(routes)), col("step")).alias("http_route"),
            visitors,
            (visitors / F.max(visitors).over(Window.partitionBy("day"))).alias(
                "conversion"
            ),
            col("lost").alias("lost_after_error"),
        )
    )


def _aggregate_funnel_step(progress: DataFrame, step: int) -> DataFrame:
    """Flag each entry as converted or lost at this step. A null `reached_at` means it received only server errors."""
    reached = col("reached_at").isNotNull().cast("int")
    return progress.select(
        "day",
        lit(step).alias("step"),
        reached.alias("visitors"),
        (1 - reached).alias("lost"),
    )
