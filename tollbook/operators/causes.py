"""Find the traffic segments with elevated server error rates in each hour."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    exists,
    explode,
    lit,
    map_from_entries,
    map_keys,
    struct,
    transform,
    try_divide,
)

from tollbook.functions.clock import hour_start
from tollbook.functions.logic import ratio_margin
from tollbook.functions.requests import is_error
from tollbook.operators.joins import broadcast_if_small
from tollbook.operators.rollups import sum_by

DIMENSIONS = ("http_route", "hostname", "method", "user_agent")


def find_error_segments(
    logs: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    max_conditions: int = 3,
    min_errors: int = 5,
    min_share: Fraction = Fraction(1, 10),
    min_ratio: int = 3,
) -> DataFrame:
    """Return each hour's minimal segments whose error rate is at least `min_ratio` times that of other requests.

    A segment is a combination of dimension values. It also needs `min_errors` errors and `min_share` of the hour's
    errors, and is excluded if a proper subset of its conditions qualifies. Each value has at least as many errors as
    its segment, so an hour has at most `1 / min_share` candidates per dimension. These are found first, from error
    rows only. Requests are then grouped by the candidates they match, which bounds the number of groups per hour
    regardless of host and user agent cardinality.
    """
    errors = col("errors")
    requests = col("requests")
    hour_window = Window.partitionBy("hour_start")
    has_min_support = (errors >= min_errors) & (
        ratio_margin(errors, col("hour_errors"), min_share) >= 0
    )
    events = logs.select(hour_start(), is_error().alias("failed"), *dimensions)
    candidates = broadcast_if_small(
        _find_candidate_conditions(events.filter("failed"), dimensions, has_min_support)
    )

    # Encode a condition as its candidate's position and a segment as an array. The empty segment covers the whole hour.
    positions = [array_position("suspects", _condition(name)) for name in dimensions]
    sizes = range(max_conditions + 1)
    subsets = [
        array(*names).cast("array<bigint>")
        for size in sizes
        for names in combinations(dimensions, size)
    ]
    partial_counts = (
        events.join(candidates, "hour_start")
        .groupBy(
            "hour_start",
            *(
                position.alias(name)
                for position, name in zip(positions, dimensions, strict=True)
            ),
        )
        .agg(count("*").alias("requests"), count_if("failed").alias("errors"))
        .select(
            "hour_start", explode(array(*subsets)).alias("segment"), requests, errors
        )
        .filter(~array_contains("segment", 0))
    )

    other_requests = col("other_requests")
    other_errors = col("other_errors")
    segment = col("segment")
    meets_risk_ratio = (
        errors.cast("decimal(18)") * other_requests
        >= other_errors.cast("decimal(18)") * requests * min_ratio
    )
    is_redundant = exists(
        "qualified",
        lambda other: (other != segment) & (F.size(array_except(other, segment)) == 0),
    )
    conditions = map_from_entries(
        transform(segment, lambda pos: element_at("suspects", pos.cast("int")))
    )
    return (
        sum_by(partial_counts, ["hour_start", "segment"])
        .withColumns(
            {
                "hour_errors": F.max(errors).over(hour_window),
                "other_requests": F.max(requests).over(hour_window) - requests,
            }
        )
        .withColumn("other_errors", col("hour_errors") - errors)
        .filter(has_min_support & (other_requests > 0) & meets_risk_ratio)
        .withColumn("qualified", collect_list(segment).over(hour_window))
        .filter(~is_redundant)
        .join(candidates, "hour_start")
        .select(
            "hour_start",
            array_join(map_keys(conditions), ",").alias("dimensions"),
            *(conditions[name].alias(name) for name in dimensions),
            requests,
            errors,
            other_requests,
            other_errors,
            try_divide(errors / requests, other_errors / other_requests).alias(
                "risk_ratio"
            ),
        )
    )


def _condition(dimension: str) -> Column:
    """Return a struct of the dimension name and the row's value. Struct fields compare with null-safe equality."""
    return struct(
        lit(dimension).alias("dimension"), col(dimension).cast("string").alias("value")
    )


def _find_candidate_conditions(
    failures: DataFrame, dimensions: Sequence[str], has_min_support: Column
) -> DataFrame:
    """Return each hour's single-dimension conditions that meet the error count and share thresholds."""
    hourly_errors = broadcast_if_small(
        failures.groupBy("hour_start").agg(count("*").alias("hour_errors"))
    )
    return (
        failures.select(
            "hour_start",
            explode(array(*map(_condition, dimensions))).alias("condition"),
        )
        .groupBy("hour_start", "condition")
        .agg(count("*").alias("errors"))
        .join(hourly_errors, "hour_start")
        .filter(has_min_support)
        .groupBy("hour_start")
        .agg(collect_list("condition").alias("suspects"))
    )
