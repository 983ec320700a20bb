"""Approximate aggregations using fixed-size, mergeable sketches, so raw logs need not be retained or shuffled."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    create_map,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from tollbook.functions.clock import DAY, floor_timestamp, hour_start, utc_day
from tollbook.functions.logic import ratio_margin
from tollbook.functions.requests import has_valid_latency
from tollbook.functions.text import strip_query_and_fragment
from tollbook.operators.latency import PERCENTILES

# A KLL sketch of this size takes at most 50 KB and has a rank error of about 0.15%.
_KLL_SIZE = 2048
# A HyperLogLog sketch with 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
_HLL_BITS = 14
# Path sketches are first merged into this many shards, so no single task merges a sketch from every input split.
_PATH_SHARDS = 64


def latency_summaries(logs: DataFrame) -> DataFrame:
    """Build a KLL quantile sketch of valid latencies, with an exact sample count, per hour and route."""
    return (
        logs.filter(has_valid_latency())
        .groupBy(hour_start(), "http_route")
        .agg(
            count("*").alias("samples"),
            kll_sketch_agg_double("response_time_ms", _KLL_SIZE).alias("sketch"),
        )
    )


def daily_percentiles(
    sketches: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate latency percentiles per day and route from `latency_summaries`, with rank error within 0.5%."""
    estimates = kll_sketch_get_quantile_double(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    return (
        sketches.groupBy(utc_day("hour_start"), "http_route")
        .agg(
            F.sum("samples").alias("samples"),
            kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
        )
        .withColumn("estimates", estimates)
        .select(
            "day",
            "http_route",
            "samples",
            *(
                get("estimates", index).alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def visitor_summaries(logs: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of client addresses, with an exact request count, per hour and route."""
    # The sketch ignores empty strings, so hash the address to count an empty one as a distinct value.
    address_hash = when(col("remote_addr").isNotNull(), xxhash64("remote_addr"))
    return logs.groupBy(hour_start(), "http_route").agg(
        count("*").alias("requests"),
        hll_sketch_agg(address_hash, _HLL_BITS).alias("sketch"),
    )


def estimate_distinct_visitors(sketches: DataFrame) -> DataFrame:
    """Count requests and estimate distinct visitors per route at hourly, daily and all-time grain."""
    period_start_by_grain = create_map(
        *(lit("hour"), col("hour_start")),
        *(lit("day"), floor_timestamp("hour_start", DAY)),
        *(lit("all"), lit(None).cast("timestamp")),
    )
    return (
        sketches.select(
            "*", explode(period_start_by_grain).alias("grain", "period_start")
        )
        .groupBy("grain", "period_start", "http_route")
        .agg(
            F.sum("requests").alias("requests"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors"),
        )
    )


def find_frequent_paths(
    logs: DataFrame,
    min_share: Fraction = Fraction("0.005"),
    max_error: Fraction = Fraction("0.001"),
) -> DataFrame:
    """Find paths with at least `min_share` of each day's requests, ignoring query strings and fragments.

    Counts come from frequent-items sketches and are within `max_error` times the day's requests. Every path that
    reaches `min_share` is returned, and none that falls short by more than `max_error`. These bounds are deterministic.
    """
    if not 0 < max_error < min_share:
        raise ValueError("the error must be positive and below the least share")
    # The sketch's count error is at most 3.5 / max_items_tracked of its input. Size it for half of max_error.
    max_items_tracked = lit(math.ceil(7 / max_error))
    max_paths = lit(math.ceil(1 / (min_share - max_error)))
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    return (
        logs.filter(col("path").isNotNull())
        .select(
            utc_day(),
            (spark_partition_id() % _PATH_SHARDS).alias("shard"),
            strip_query_and_fragment().alias("path"),
        )
        .groupBy("day", "shard")
        .agg(
            count("*").alias("requests"),
            call_function(
                "approx_top_k_accumulate", col("path"), max_items_tracked
            ).alias("sketch"),
        )
        .groupBy("day")
        .agg(
            call_function("approx_top_k_estimate", merged_sketch, max_paths).alias(
                "top"
            ),
            F.sum("requests").alias("day_requests"),
        )
        .select(
            "day", inline("top").alias("path", "estimated_requests"), "day_requests"
        )
        .filter(
            ratio_margin(
                col("estimated_requests"),
                col("day_requests"),
                min_share - max_error / 2,
            )
            >= 0
        )
    )
