"""Exact percentiles for groups of any size.

Groups are counted first, and those that fit in one task are sorted directly. Larger groups use an iterative range
search that never shuffles their raw rows. For each percentile, the search tracks a range from `low` to `high` that
contains it, and its `rank` among the range's `size` values. Each scan of the input splits every range into buckets,
counts the values per bucket and keeps the bucket containing that rank, until a single value remains.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    element_at,
    explode,
    floor,
    lit,
    log,
    sort_array,
    try_divide,
    when,
)

from tollbook.operators.joins import broadcast_if_small, join_null_safe, split_hot_keys
from tollbook.workspace import keeping_only_the_result

# The initial buckets are logarithmic bins. Each is 6% wide, so fewer than 24,000 cover the full range of doubles.
_BINS_PER_LOG_UNIT = 16
# A range with too many values for one task is split into this many equal-width buckets.
_BUCKETS_PER_RANGE = 1024


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    most_sorted: int = 200_000,
) -> DataFrame:
    """Return the `samples` count and one column per named percentile of `value_column` for each group.

    Uses the nearest-rank method: a percentile is the smallest value with at least that share of the group at or
    below it. Values must be finite and non-negative. No task receives more than `most_sorted` values of a group.
    `df` is scanned multiple times and must be deterministic.
    """
    if not all(0 < percentile <= 100 for percentile in percentiles.values()):
        raise ValueError("percentiles lie between 1 and 100")
    small_groups, large_groups = split_hot_keys(
        df.select(*keys, col(value_column).alias("value")), keys, most_sorted
    )
    result = _percentiles_by_sorting(small_groups, keys, percentiles)
    if large_groups is None:
        return result
    return result.unionByName(
        _percentiles_by_range_search(large_groups, keys, percentiles, most_sorted)
    )


def _target_rank(percentile: Column | int) -> Column:
    """Compute `ceil(samples * percentile / 100)` in integer arithmetic to avoid floating-point error."""
    return call_function("div", col("samples") * percentile + 99, lit(100))


def _percentiles_by_sorting(
    values: DataFrame, keys: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute percentiles by collecting each group into a sorted array. Only safe for groups known to be small."""
    columns = {
        name: element_at("sorted", _target_rank(pct).cast("int"))
        for name, pct in percentiles.items()
    }
    return (
        values.groupBy(*keys)
        .agg(
            count("*").alias("samples"),
            sort_array(collect_list("value")).alias("sorted"),
        )
        .withColumns(columns)
        .drop("sorted")
    )


@keeping_only_the_result
def _percentiles_by_range_search(
    values: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, int],
    most_sorted: int,
) -> DataFrame:
    # log(0) is null and nulls sort first, so zeros are ordered correctly.
    values = values.withColumn("bin", floor(log("value") * _BINS_PER_LOG_UNIT))
    low, high = col("low"), col("high")
    ranges = broadcast_if_small(
        _find_initial_ranges(values, keys, sorted(set(percentiles.values())))
    )
    while not ranges.filter((low < high) & (col("size") > most_sorted)).isEmpty():
        bucket = floor(try_divide(col("value") - low, high - low) * _BUCKETS_PER_RANGE)
        ranges = broadcast_if_small(_narrow_ranges(ranges, values, keys, bucket))
    columns = [
        F.min(when(col("percentile") == pct, low)).alias(name)
        for name, pct in percentiles.items()
    ]
    return (
        _narrow_ranges(ranges, values, keys, col("value"))
        .groupBy(*keys, "samples")
        .agg(*columns)
    )


def _find_initial_ranges(
    values: DataFrame, keys: Sequence[str], percentiles: list[int]
) -> DataFrame:
    running_window = Window.partitionBy(*keys).orderBy("bin")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return _select_buckets_containing_rank(
        values.groupBy(*keys, "bin")
        .agg(*_bucket_measures())
        .withColumns(
            {
                "up_to": F.sum("size").over(running_window),
                "samples": F.sum("size").over(group_window),
            }
        )
        .withColumn("percentile", explode(lit(percentiles)))
        .withColumn("rank", _target_rank(col("percentile")))
    )


def _narrow_ranges(
    ranges: DataFrame, values: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Narrow each range to the bucket containing its percentile. `bucket` must be non-decreasing in the value."""
    range_keys = [*keys, "bin", "samples", "percentile", "rank"]
    return _select_buckets_containing_rank(
        join_null_safe(values, ranges, [*keys, "bin"])
        .filter(col("value").between(col("low"), col("high")))
        .groupBy(*range_keys, bucket.alias("part"))
        .agg(*_bucket_measures())
        .withColumn(
            "up_to", F.sum("size").over(Window.partitionBy(*range_keys).orderBy("part"))
        )
        .drop("part")
    )


def _bucket_measures() -> list[Column]:
    return [
        count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _select_buckets_containing_rank(buckets: DataFrame) -> DataFrame:
    rank_in_bucket = col("rank") - (col("up_to") - col("size"))
    return (
        buckets.withColumn("rank", rank_in_bucket)
        .filter(col("rank").between(1, col("size")))
        .drop("up_to")
    )
