"""Estimate the savings from a response cache at the gateway.

An object's first request is a miss, as is the first request at least one TTL after its latest miss. Each miss
therefore depends on the previous one. For most objects, a single task follows that chain through the sorted requests.
A hot object's requests are never collected in one task: each timestamp gets a pointer to the miss that would follow
it, and the chain is resolved by pointer doubling.
"""

from collections.abc import Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from tollbook.functions.clock import SECOND, micros, utc_day
from tollbook.functions.logic import sum_if
from tollbook.functions.requests import billable_bytes
from tollbook.operators.joins import union_measures, split_hot_keys
from tollbook.operators.rollups import sum_by
from tollbook.workspace import (
    checkpoint,
    checkpoint_with_aggregates,
    keeping_only_the_result,
    release_checkpoints,
)

TTLS_SECONDS = (60, 600, 3600)

# A hot object's timestamps are sorted within time blocks of this width.
_BLOCK_WIDTH = timedelta(seconds=10)
_CHAIN_KEYS = ("object", "ttl_seconds")


def is_cacheable() -> Column:
    """Return whether a request is a GET with status 200 and a non-null hostname and path."""
    has_cache_key = col("hostname").isNotNull() & col("path").isNotNull()
    return (col("method") == "GET") & (col("status_code") == 200) & has_cache_key


def estimate_cache_savings(
    logs: DataFrame,
    ttls_seconds: Sequence[int] = TTLS_SECONDS,
    most_sorted: int = 200_000,
) -> DataFrame:
    """Return total requests, cacheable requests, cache hits and bytes saved per TTL, day and route.

    An object is keyed by route, host and full path, and is hot if it has more than `most_sorted` requests. Hits do
    not refresh the TTL, and cache capacity is unlimited. Timestamp ties are broken by fewest bytes sent.
    """
    if min(ttls_seconds) < 1:
        raise ValueError("a lifetime must be at least a second")
    lifetimes = sorted(set(ttls_seconds))
    logs = logs.filter(col("timestamp").isNotNull())
    cache_key = struct("http_route", "hostname", "path")
    fetches = logs.filter(is_cacheable()).select(
        cache_key.alias("object"),
        xxhash64(cache_key).alias("key"),
        unix_micros("timestamp").alias("at"),
        "bytes_sent",
    )
    regular_fetches, hot_fetches = split_hot_keys(fetches, ["key"], most_sorted)
    misses = _find_misses_by_sorting(regular_fetches, lifetimes)
    if hot_fetches is not None:
        misses = misses.unionByName(
            _find_misses_by_pointer_doubling(hot_fetches, lifetimes)
        )

    # Count every cacheable request as a hit, then subtract the misses.
    gross_totals = (
        logs.withColumn("bytes", billable_bytes())
        .groupBy(utc_day(), "http_route")
        .agg(
            count("*").alias("requests"),
            *(
                count_if(is_cacheable()).alias(name)
                for name in ("cacheable_requests", "hits")
            ),
            sum_if("bytes", is_cacheable()).alias("saved_bytes"),
        )
        .select(explode(lit(lifetimes)).alias("ttl_seconds"), "*")
    )
    miss_adjustments = misses.select(
        "ttl_seconds",
        utc_day(timestamp_micros("at")),
        "object.http_route",
        lit(-1).alias("hits"),
        (-billable_bytes()).alias("saved_bytes"),
    )
    savings = sum_by(
        union_measures(gross_totals, miss_adjustments),
        ["ttl_seconds", "day", "http_route"],
    )
    return savings.withColumn("saved_share", col("hits") / col("requests"))


def _find_misses_by_sorting(fetches: DataFrame, lifetimes: list[int]) -> DataFrame:
    """Find cache misses by collecting each object's requests into a sorted array. Hot keys must be excluded first."""
    micros_per_second = micros(SECOND)

    # The UDF is nested so that it is pickled by value and executors do not need this package installed.
    @arrow_udf("array<struct<ttl_seconds: int, place: int>>")
    def find_misses(timestamp_lists: pa.Array) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(timestamp_lists.value_lengths())])
        gaps = np.diff(timestamp_lists.flatten().to_numpy(), prepend=0, append=0)
        gaps[offsets] = max(lifetimes) * micros_per_second
        miss_masks = gaps >= np.multiply(lifetimes, micros_per_second)[:, None]
        for is_miss, ttl in zip(
            miss_masks, np.multiply(lifetimes, micros_per_second), strict=True
        ):
            # A request after a gap of at least one TTL always misses. Advance all chains from those misses at once.
            elapsed = np.cumsum(np.minimum(gaps, ttl))
            frontier = np.flatnonzero(is_miss[:-1])
            while len(frontier):
                frontier = np.searchsorted(elapsed, elapsed[frontier] + ttl)
                frontier = frontier[~is_miss[frontier]]
                is_miss[frontier] = True
        miss_indices, ttl = np.nonzero(miss_masks[:, :-1].T)
        positions = (
            miss_indices - offsets[np.searchsorted(offsets, miss_indices, "right") - 1]
        )
        misses = pa.StructArray.from_arrays(
            np.int32([np.take(lifetimes, ttl), positions]), ["ttl_seconds", "place"]
        )
        return pa.ListArray.from_arrays(np.searchsorted(miss_indices, offsets), misses)

    sorted_fetches = sort_array(
        collect_list(struct("at", isnull("bytes_sent"), "bytes_sent"))
    )
    miss = get("fetches", "place")
    return (
        fetches.groupBy("object")
        .agg(sorted_fetches.alias("fetches"))
        .select("*", inline(find_misses("fetches.at")))
        .select(
            *_CHAIN_KEYS, miss["at"].alias("at"), miss["bytes_sent"].alias("bytes_sent")
        )
    )


@keeping_only_the_result
def _find_misses_by_pointer_doubling(
    fetches: DataFrame, lifetimes: list[int]
) -> DataFrame:
    """Find cache misses for hot objects by pointer doubling.

    After n iterations, each chain's first 2**n misses are known and each pointer jumps 2**n misses ahead. Chains
    from different timestamps merge, so fewer timestamps are referenced in each iteration and the rest are pruned.
    """
    timestamps = checkpoint(
        fetches.groupBy("object", "at").agg(F.min("bytes_sent").alias("bytes_sent"))
    )
    first_requests = timestamps.groupBy("object").agg(F.min("at").alias("at"))
    misses = first_requests.select(
        "object", explode(lit(lifetimes)).alias("ttl_seconds"), "at"
    )
    node_keys = [*_CHAIN_KEYS, "at"]
    target_cols = [*_CHAIN_KEYS, col("next").alias("at")]
    pointers, stats = checkpoint_with_aggregates(
        _find_next_misses(timestamps, lifetimes), pointers=count("*")
    )
    while stats["pointers"]:
        misses = checkpoint(
            misses.unionByName(pointers.join(misses, node_keys).select(*target_cols))
        )
        candidates = pointers.select(*target_cols).distinct().unionByName(misses)
        next_hops = pointers.select(
            *_CHAIN_KEYS, col("at").alias("next"), col("next").alias("onward")
        )
        doubled = pointers.join(candidates, node_keys, "left_semi").join(
            next_hops, [*_CHAIN_KEYS, "next"]
        )
        previous_pointers = pointers
        doubled = doubled.select(*node_keys, col("onward").alias("next"))
        pointers, stats = checkpoint_with_aggregates(doubled, pointers=count("*"))
        release_checkpoints(previous_pointers)
    return misses.join(timestamps, ["object", "at"])


def _find_next_misses(timestamps: DataFrame, lifetimes: list[int]) -> DataFrame:
    """For each object, timestamp and TTL, return as `next` the first request time at least one TTL later."""
    # Emit one event at each request time, marked with a TTL of 0, and one at each of its expiry times.
    events = timestamps.select(
        "object", "at", explode(lit([0, *lifetimes])).alias("ttl_seconds")
    )
    events = events.withColumn(
        "due", col("at") + col("ttl_seconds").cast("bigint") * micros(SECOND)
    )
    events = events.withColumn("block", floor(col("due") / micros(_BLOCK_WIDTH)))
    request_time = when(col("ttl_seconds") == 0, col("at"))
    later_blocks = (
        Window.partitionBy("object")
        .orderBy(desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_by_block = events.groupBy("object", "block").agg(
        F.min(request_time).alias("first")
    )
    next_by_block = next_by_block.select(
        "object", "block", F.min("first").over(later_blocks).alias("beyond")
    )
    lookahead_window = Window.partitionBy("object", "block").orderBy(desc("due"))
    return (
        events.join(next_by_block, ["object", "block"])
        .select(
            *_CHAIN_KEYS,
            "at",
            coalesce(F.min(request_time).over(lookahead_window), "beyond").alias(
                "next"
            ),
        )
        .filter((col("ttl_seconds") > 0) & col("next").isNotNull())
    )
