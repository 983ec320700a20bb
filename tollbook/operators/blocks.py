"""Helpers for window functions with a short lookback or lookahead over skewed keys.

Rows are partitioned into time blocks, and rows near a boundary are copied into the adjacent block. Each key and
block partition then contains the full frame for its original rows, and a hot key is spread across many tasks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, explode, sequence, unix_micros

from tollbook.functions.clock import period_index, shift_timestamp

# Wider blocks duplicate fewer rows, but put more of a hot key's rows in one task.
_BLOCK_WIDTH_FACTOR = 4


def assign_overlapping_blocks(df: DataFrame, overlap: timedelta) -> DataFrame:
    """Assign each row to every block from its `timestamp` to `timestamp + overlap`. `overlap` may be negative.

    Adds `block`, `micros` (epoch microseconds) and `is_copy`. Drop the copies after applying the window functions.
    """
    width = _BLOCK_WIDTH_FACTOR * abs(overlap)
    source_block = period_index("timestamp", width)
    target_block = period_index(shift_timestamp("timestamp", overlap), width)
    return df.withColumn(
        "block", explode(sequence(source_block, target_block))
    ).withColumns(
        {"micros": unix_micros("timestamp"), "is_copy": col("block") != source_block}
    )


def block_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by block and `keys` and ordered by time. Range frames are in microseconds."""
    # The block comes first because numbers sort faster than strings.
    return Window.partitionBy("block", *keys).orderBy("micros")
