"""Input coverage of a wall-clock schedule, where each run reads the hour before its start time.

Runs can be delayed, skipped or retried, so their read intervals have gaps and overlaps.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    stack,
)

from tollbook.functions.clock import (
    HOUR,
    SECOND,
    floor_timestamp,
    hour_start,
    period_index,
    period_start,
    shift_timestamp,
)
from tollbook.functions.logic import sum_if
from tollbook.operators.joins import broadcast_if_small, join_intervals
from tollbook.operators.rollups import is_route_row, build_stacked_rollups


def filter_successful_runs(runs: DataFrame) -> DataFrame:
    """Return runs with exit code 0. Lost runs have a null exit code and are excluded."""
    return runs.filter(col("exit_code") == 0)


def with_read_interval(runs: DataFrame, lookback: timedelta = HOUR) -> DataFrame:
    """Add each run's read interval, with bounds truncated to whole seconds."""
    end = floor_timestamp("started_at", SECOND)
    return runs.withColumns(
        {"interval_start": shift_timestamp(end, -lookback), "interval_end": end}
    )


def run_row_counts(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Count input, route rollup and status rollup rows per run, and flag runs with nothing to write."""
    intervals = with_read_interval(runs).select(
        "run_id", "interval_start", "interval_end"
    )
    counts = (
        build_stacked_rollups(join_intervals(logs, intervals), by=["run_id"])
        .groupBy("run_id")
        .agg(
            sum_if("request_count", is_route_row()).alias("input_rows"),
            count_if(is_route_row()).alias("route_rows"),
            count_if(~is_route_row()).alias("status_rows"),
        )
    )
    return (
        intervals.join(counts, "run_id", "left")
        .fillna(0, ["input_rows", "route_rows", "status_rows"])
        .withColumn("is_empty", col("input_rows") == 0)
    )


def run_coverage(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the requests per hour and route that successful runs missed, read once or read multiple times.

    Each request matches at most one disjoint interval within its hour, so the join does not fan out.
    """
    timestamp = col("timestamp")
    read_count = coalesce("reads", lit(0))
    in_interval = (
        (period_index(timestamp, HOUR) == col("hour"))
        & (timestamp >= col("start"))
        & (timestamp < col("end"))
    )
    return (
        logs.join(
            broadcast_if_small(_count_reads_by_interval(runs)), in_interval, "left"
        )
        .groupBy(hour_start(), "http_route")
        .agg(
            count("*").alias("requests"),
            count_if(read_count == 0).alias("never_read"),
            count_if(read_count == 1).alias("read_once"),
            count_if(read_count > 1).alias("read_again"),
        )
    )


def _count_reads_by_interval(runs: DataFrame) -> DataFrame:
    """Split each `hour` at the read bounds of successful runs and count `reads` per [`start`, `end`) interval."""
    hour = col("hour")
    hours = sequence(
        period_index("interval_start", HOUR), period_index("interval_end", HOUR)
    )
    clipped_start = greatest("interval_start", period_start(hour, HOUR))
    clipped_end = least("interval_end", period_start(hour + 1, HOUR))
    hour_window = Window.partitionBy(hour).orderBy("start")
    return (
        with_read_interval(filter_successful_runs(runs))
        .withColumn("hour", explode(hours))
        .select(
            hour,
            stack(lit(2), clipped_start, lit(1), clipped_end, lit(-1)).alias(
                "start", "change"
            ),
        )
        .groupBy(hour, "start")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "end": lead("start").over(hour_window),
                "reads": F.sum("change").over(hour_window),
            }
        )
        .filter(col("reads") > 0)
    )
