"""The route and status rollups and their individual transformation steps."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.interval import Interval
from tollbook.operators import rollups
from tollbook.plans.common import (
    BYTE_MEASURES_SQL,
    LATENCY_MEASURES_SQL,
    WINDOW_BOUNDS_SQL,
    WINDOW_SQL,
    both_rollups_sql,
    log_store,
    route_rollup_sql,
    status_rollup_sql,
    utc,
)
from tollbook.schema import LOG_COLUMNS, ROUTE_KEYS
from tollbook.sources.dataset import access_logs


def route_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request count, latency and bytes by route, host and 5-minute window."""
    return rollups.route_metrics(access_logs(spark, data_dir))


ROUTE_METRICS_SQL = route_rollup_sql()


def status_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by route, exact status code and 5-minute window."""
    return rollups.status_metrics(access_logs(spark, data_dir))


STATUS_METRICS_SQL = status_rollup_sql()


def shared_input_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute both rollups from a single scan of the log and return their union."""
    return rollups.build_stacked_rollups(access_logs(spark, data_dir))


SHARED_INPUT_ROLLUPS_SQL = both_rollups_sql()


def access_log_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the access log with the columns, order and types of its declared schema."""
    return access_logs(spark, data_dir)


ACCESS_LOG_PROJECTION_SQL = f"""
    SELECT {", ".join(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in LOG_COLUMNS.items())}
    FROM access_logs"""


def time_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests read by a run at 13:00 on 2024-02-29."""
    return log_store(spark, data_dir).read(Interval.before(utc("2024-02-29 13:00")))


TIME_RANGE_FILTER_SQL = f"""
    {ACCESS_LOG_PROJECTION_SQL}
    WHERE timestamp >= '2024-02-29 12:00:00' AND timestamp < '2024-02-29 13:00:00'"""


def time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the window start time to each request."""
    return rollups.with_window(access_logs(spark, data_dir))


TIME_BUCKET_SQL = (
    f"SELECT *, {WINDOW_SQL} AS window_start FROM ({ACCESS_LOG_PROJECTION_SQL})"
)


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gateway-wide request count, start time and end time of each non-empty window."""
    return rollups.rollup(access_logs(spark, data_dir), [], rollups.request_count())


GATEWAY_WINDOWS_SQL = f"SELECT count(*) AS request_count, {WINDOW_BOUNDS_SQL} FROM access_logs GROUP BY ALL"


def processed_at_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status rollup with `processed_at` set to 2024-03-02 00:00 UTC."""
    return rollups.with_processed_at(status_metrics(spark, data_dir), utc("2024-03-02"))


PROCESSED_AT_STAMP_SQL = status_rollup_sql(
    more="TIMESTAMP '2024-03-02' AS processed_at"
)


def _route_measures_sql(measures: str) -> str:
    return f"SELECT http_route, hostname, {measures}, {WINDOW_BOUNDS_SQL} FROM access_logs GROUP BY ALL"


def request_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute only the route rollup's request counts, without reading any measure columns."""
    return rollups.rollup(
        access_logs(spark, data_dir), ROUTE_KEYS, rollups.request_count()
    )


REQUEST_COUNT_SQL = _route_measures_sql("count(*) AS request_count")


def latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute only the route rollup's average, minimum and maximum latency."""
    return rollups.rollup(
        access_logs(spark, data_dir), ROUTE_KEYS, rollups.latency_stats()
    )


LATENCY_STATS_SQL = _route_measures_sql(LATENCY_MEASURES_SQL)


def byte_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute only the route rollup's total bytes sent and received."""
    return rollups.rollup(
        access_logs(spark, data_dir), ROUTE_KEYS, rollups.byte_totals()
    )


BYTE_TOTALS_SQL = _route_measures_sql(BYTE_MEASURES_SQL)
