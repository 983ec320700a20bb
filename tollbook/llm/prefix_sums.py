"""Distributed prefix sums over arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from tollbook.workspace import generate_unique_name

ROWS_PER_BLOCK = 100_000


def lot(*columns: Column | str, seed: int = 0) -> Column:
    """Hash the columns and seed to a pseudorandom value in [0, 1) that is stable across retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)


def range_block_id(random_key: Column, num_rows: int) -> Column:
    """Range-partition keys in [0, 1) into enough blocks for all tasks, each of at most about `ROWS_PER_BLOCK` rows."""
    return floor(random_key * max(256, num_rows // ROWS_PER_BLOCK))


def with_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    block_id: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add `output_col`, the exclusive prefix sum of `value` per `keys` group, ordered by `block_id` and `order_by`.

    To avoid processing a whole group in one task, the window runs within each block and is offset by the totals of
    the preceding blocks. The input is shuffled once but scanned twice, so it must be deterministic. Keys and block
    ids must not be null. Ties are ordered arbitrarily.
    """
    block_col, total_col, offset_col = (
        generate_unique_name(label) for label in ("block", "total", "start")
    )

    def sum_preceding(column: Column | str, window: Window) -> Column:
        return zeroifnull(
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    df = df.withColumn(block_col, block_id)
    block_offsets = (
        df.groupBy(*keys, block_col)
        .agg(F.sum(value).alias(total_col))
        .select(
            *keys,
            block_col,
            sum_preceding(
                total_col, Window.partitionBy(*keys).orderBy(block_col)
            ).alias(offset_col),
        )
    )
    block_window = Window.partitionBy(*keys, block_col).orderBy(*order_by)
    return (
        df.join(block_offsets.hint("shuffle_hash"), [*keys, block_col])
        .withColumn(output_col, col(offset_col) + sum_preceding(value, block_window))
        .drop(block_col, offset_col)
    )
