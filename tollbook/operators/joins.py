"""Join helpers for lookup tables, skewed keys, nullable keys and time intervals."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from tollbook.functions.clock import HOUR, period_index
from tollbook.workspace import checkpoint_with_aggregates

BROADCAST_LIMIT_SETTING = "spark.tollbook.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT_BYTES = 64 * 2**20
# Intervals are exploded into at most this many hourly buckets. Longer intervals use the wildcard bucket instead.
_MAX_HOUR_BUCKETS = 7 * 24
_WILDCARD_HOUR = -(2**62)
# Maximum number of 64-bit words in a Bloom filter. Each key sets three bits in one word.
_BLOOM_FILTER_WORDS = 2**20
_BLOOM_FILTER_BIT_SHIFTS = (40, 48, 56)
# At this many keys, the filter's false positive rate is about 50%.
MOST_FILTER_KEYS = 32 * _BLOOM_FILTER_WORDS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join, estimate its size, and add a broadcast hint if it fits.

    Above `spark.tollbook.broadcastLimitBytes`, a sort-merge join hint is used instead. The checkpoint then gives
    this side its own shuffle, which adaptive query execution (AQE) needs to split the join's skewed partitions.
    """
    df, stats = checkpoint_with_aggregates(df, size=size_in_bytes(df))
    return with_join_hint(df, stats["size"])


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on the join keys."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows with regular keys and rows with hot keys, which occur more than `max_rows` times.

    The second result is None if there are no hot keys. The split costs one count aggregation and lets the
    non-skewed keys use a simpler, cheaper plan.
    """
    hot_keys = df.groupBy(*keys).count().filter(col("count") > max_rows).select(*keys)
    hot_keys, stats = checkpoint_with_aggregates(hot_keys, size=size_in_bytes(hot_keys))
    if not stats["size"]:
        return df, None
    hot_keys = with_join_hint(hot_keys, stats["size"])
    return join_null_safe(df, hot_keys, keys, "left_anti"), join_null_safe(
        df, hot_keys, keys, "left_semi"
    )


def keep_likely_matches(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Keep the rows whose `key` may be in the single-column `keys_df`, without shuffling `df`.

    Uses a Bloom filter, broadcast as a table of bounded size. False positives become increasingly common beyond
    tens of millions of keys, but there are no false negatives.
    """
    return _join_bloom_filter(df, key, keys_df, "left_semi")


def mark_likely_matches(
    df: DataFrame, key: Column, keys_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column` that is true for the rows `keep_likely_matches` would keep."""
    joined = _join_bloom_filter(df, key, keys_df, "left")
    return joined.withColumn(flag_column, col("_word").isNotNull()).drop(
        "_word", "_bits"
    )


def _join_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    def get_word_index_and_mask(value: Column) -> tuple[Column, Column]:
        hashed = xxhash64(value)
        one = lit(1).cast("bigint")
        bit_positions = (
            shiftright(hashed, shift).bitwiseAND(63).cast("int")
            for shift in _BLOOM_FILTER_BIT_SHIFTS
        )
        bits = (call_function("shiftleft", one, position) for position in bit_positions)
        return pmod(hashed, lit(_BLOOM_FILTER_WORDS)), reduce(
            lambda acc, bit: acc.bitwiseOR(bit), bits
        )

    # Cast to the key's type, since equal values only hash equally when their types match.
    word_index, mask = get_word_index_and_mask(
        keys_df[0].try_cast(df.select(key).schema[0].dataType)
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    word_index, mask = get_word_index_and_mask(key)
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_filter), might_contain, how)


def union_measures(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames with different measure columns. Aggregating the result by key acts as a null-safe outer join."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_intervals(
    df: DataFrame, intervals: DataFrame, on: Sequence[str] = (), at: str = "timestamp"
) -> DataFrame:
    """Range join each row to every interval that matches the join keys `on` and contains the timestamp `at`.

    Intervals run from `interval_start` (inclusive) to `interval_end` (exclusive, null if open-ended). They are
    exploded into hourly buckets, so this runs as an equi-join that compares a row only with the intervals in its
    hour. Any open-ended or very long intervals share a wildcard bucket that every row also probes.
    """
    start = col("interval_start")
    end = col("interval_end")
    first = period_index(start, HOUR)
    last = period_index(end, HOUR)
    wildcard = lit(_WILDCARD_HOUR)
    hour_buckets = when(
        last - first < _MAX_HOUR_BUCKETS, sequence(first, last)
    ).otherwise(array(wildcard))
    bucketed = intervals.filter(end.isNull() | (end > start)).withColumn(
        "_hour", explode(hour_buckets)
    )
    bucketed, stats = checkpoint_with_aggregates(
        bucketed,
        size=size_in_bytes(bucketed),
        any_long=bool_or(col("_hour") == wildcard),
    )
    if stats["any_long"] and on:
        df = keep_likely_matches(df, struct(*on), bucketed.select(struct(*on)))
    row_hour = period_index(at, HOUR)
    return (
        df.withColumn(
            "_hour",
            explode(array(row_hour, wildcard)) if stats["any_long"] else row_hour,
        )
        .join(with_join_hint(bucketed, stats["size"]), [*on, "_hour"])
        .filter((col(at) >= start) & (end.isNull() | (col(at) < end)))
        .drop("_hour")
    )


def size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate for the JSON size of `df`. It includes field names, so it overestimates broadcast size."""
    return F.sum(
        octet_length(to_json(struct(*df.columns), {"ignoreNullFields": "false"}))
    )


def with_join_hint(df: DataFrame, size_bytes: int | None) -> DataFrame:
    """Add a broadcast hint if `size_bytes` is within the broadcast limit, or a sort-merge join hint otherwise."""
    limit = int(
        df.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT_BYTES)
        )
    )
    return df.hint("broadcast" if (size_bytes or 0) <= limit else "merge")
