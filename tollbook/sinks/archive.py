"""Archive of raw access logs, kept beyond the log store's retention period."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, floor, pmod, xxhash64

from tollbook.functions.clock import hour_start, utc_day
from tollbook.functions.logic import any_of
from tollbook.interval import ALL_TIME, Interval
from tollbook.operators.rollups import byte_totals
from tollbook.schema import LOG_COLUMNS, conform_to_schema, to_ddl

# Sorting this many typical requests takes about 70 MB of memory.
ROWS_PER_PART = 250_000


@dataclass(frozen=True)
class LogArchive:
    """A zstd Parquet archive partitioned by UTC day. Also implements `LogSource`, so jobs can backfill from it."""

    spark: SparkSession
    path: str

    def add(self, logs: DataFrame) -> None:
        """Append requests to their day partitions without modifying existing files.

        Each day is split into parts, which Spark coalesces into tasks of the advisory partition size. The amount
        each task sorts is therefore independent of daily volume and source partition size. Files are sorted by
        timestamp, so a one-hour read skips most of a day if the session writes timestamps as `TIMESTAMP_MICROS`.
        """
        rebalanced_df = _assign_day_parts(conform_to_schema(logs)).hint(
            "rebalance", "day", "part"
        )
        sorted_df = rebalanced_df.drop("part").sortWithinPartitions("day", "timestamp")
        sorted_df.write.parquet(
            self.path, mode="append", partitionBy="day", compression="zstd"
        )

    def read(
        self, interval: Interval = ALL_TIME, *extra_intervals: Interval
    ) -> DataFrame:
        """Read the requests in the given intervals, pruning all other day partitions."""
        time_filter = any_of(
            [
                iv.touches("day", utc_day) & iv.holds()
                for iv in (interval, *extra_intervals)
            ]
        )
        return self._files().filter(time_filter).drop("day")

    def listing(self) -> DataFrame:
        """Summarize the archive by hour: row count, first and last timestamp, and byte totals."""
        return (
            self._files()
            .groupBy("day", hour_start())
            .agg(
                count("*").alias("row_count"),
                F.min("timestamp").alias("first_at"),
                F.max("timestamp").alias("last_at"),
                *byte_totals(),
            )
        )

    def _files(self) -> DataFrame:
        return self.spark.read.schema(to_ddl(LOG_COLUMNS | {"day": "date"})).parquet(
            self.path
        )


def _assign_day_parts(logs: DataFrame) -> DataFrame:
    """Add `day` and `part` columns that split each day into parts of up to roughly `ROWS_PER_PART` rows.

    A first pass reads only timestamps to count rows per hour. Consecutive low-volume hours share a part, while a
    high-volume hour is spread across several by a row hash, which is deterministic across task retries.
    """
    running_count = F.sum("count").over(
        Window.partitionBy(utc_day("hour_start")).orderBy("hour_start")
    )
    hourly_counts = (
        logs.groupBy(hour_start())
        .count()
        .withColumn("earlier", running_count - col("count"))
    )
    row_offset = col("earlier") + pmod(xxhash64(*LOG_COLUMNS), col("count"))
    # Use a left join because a live source can receive rows for a new hour after the counting pass.
    joined_df = logs.join(
        broadcast(hourly_counts), hour_start().eqNullSafe(col("hour_start")), "left"
    )
    return joined_df.select(
        *LOG_COLUMNS, utc_day(), floor(row_offset / ROWS_PER_PART).alias("part")
    )
