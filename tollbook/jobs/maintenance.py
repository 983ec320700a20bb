"""Compaction and downsampling of stored metrics. Results are written to new tables; the input is never modified."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tollbook.functions.clock import DAY, HOUR
from tollbook.operators import history
from tollbook.operators.rollups import Rollups
from tollbook.schema import ROUTE_KEYS, ROUTE_MEASURES
from tollbook.sinks.catalog import Namespace, Table
from tollbook.sinks.metric_tables import MetricTables
from tollbook.workspace import scratch_checkpoints


@scratch_checkpoints()
def compact_history(
    stored: Rollups, target: Namespace, by_hour: bool = False
) -> Rollups:
    """Compact both rollups to one row per window and key, write them to `target` and return the tables' contents.

    With `by_hour`, this also migrates append-only tables to hourly partitions that can be overwritten.
    """
    tables = MetricTables(target, by_hour)
    tables.create(history.compact(stored))
    return tables.read()


def downsample_routes(route_df: DataFrame, target: Namespace) -> DataFrame:
    """Write `route_metrics_hourly` and derive `route_metrics_daily` from it. Return their union with a `grain` column.

    Input from an append-only table must first be deduplicated with `get_latest_attempts`.
    """
    hourly = Table(target, "route_metrics_hourly")
    daily = Table(target, "route_metrics_daily")
    hourly.create(history.downsample(route_df, HOUR))
    daily.create(history.coarsen(hourly.read(), DAY))
    hourly_df = hourly.read().withColumn("grain", lit("hour"))
    daily_df = daily.read().withColumn("grain", lit("day"))
    return hourly_df.unionByName(daily_df).select(
        "grain", "period_start", *ROUTE_KEYS, *ROUTE_MEASURES
    )
