"""Shared helpers for the predefined queries: output namespaces and reference SQL fragments."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tollbook.sinks.catalog import Namespace
from tollbook.sources.dataset import read_table
from tollbook.sources.logs import DataFrameLogSource
from tollbook.workspace import get_shared_dir, generate_unique_name


def utc(iso_string: str) -> datetime:
    """Parse an ISO 8601 string without a time zone as a UTC datetime."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def new_namespace(spark: SparkSession, label: str) -> Namespace:
    """Return a uniquely named namespace in the shared directory, without creating it."""
    name = generate_unique_name(label)
    return Namespace(spark, name, location=f"{get_shared_dir(spark)}/{name}")


def log_store(spark: SparkSession, data_dir: str) -> DataFrameLogSource:
    """Wrap a dataset's access log as a job source."""
    return DataFrameLogSource(read_table(spark, data_dir, "access_logs"))


def floor_sql(column: str, seconds: int) -> str:
    """Build SQL that floors a timestamp to the start of its epoch-aligned time bucket."""
    return f"time_bucket(INTERVAL {seconds} SECOND, CAST({column} AS TIMESTAMP), TIMESTAMP '1970-01-01')"


WINDOW_SQL = floor_sql("timestamp", 300)
HOUR_SQL = floor_sql("timestamp", 3600)
DAY_SQL = "CAST(timestamp AS DATE)"
IS_ERROR_SQL = "status_code BETWEEN 500 AND 599"
ERRORS_SQL = f"count(*) FILTER ({IS_ERROR_SQL})"
IS_USABLE_SQL = "isfinite(response_time_ms) AND response_time_ms >= 0"
USABLE_MEAN_SQL = f"avg(response_time_ms) FILTER ({IS_USABLE_SQL})"
WINDOW_BOUNDS_SQL = (
    f"{WINDOW_SQL} AS window_start, {WINDOW_SQL} + INTERVAL 5 MINUTE AS window_end"
)
LATENCY_MEASURES_SQL = """
    avg(response_time_ms) AS avg_response_time_ms,
    min(response_time_ms) AS min_response_time_ms,
    max(response_time_ms) AS max_response_time_ms"""
BYTE_MEASURES_SQL = """
    sum(bytes_sent)::BIGINT AS total_bytes_sent,
    sum(bytes_received)::BIGINT AS total_bytes_received"""
CANONICAL_HOST_SQL = r"""
    nullif(nullif(lower(hostname).regexp_replace(':\d+$', '').regexp_replace('\.$', ''), ''), '-')"""
ALL_REQUESTS_SQL = "(FROM access_logs UNION ALL BY NAME FROM late_logs)"


def route_rollup_sql(logs: str = "access_logs", more: str = "") -> str:
    """Build the route rollup SQL for a relation. `more` is appended to the select list."""
    return f"""
    SELECT http_route, hostname, count(*) AS request_count, {LATENCY_MEASURES_SQL}, {BYTE_MEASURES_SQL},
           {WINDOW_BOUNDS_SQL} {more and ", " + more}
    FROM {logs} GROUP BY ALL"""


def status_rollup_sql(logs: str = "access_logs", more: str = "") -> str:
    """Build the status rollup SQL for a relation. `more` is appended to the select list."""
    return f"""
    SELECT http_route, status_code, count(*) AS count, {WINDOW_BOUNDS_SQL} {more and ", " + more}
    FROM {logs} GROUP BY ALL"""


def stacked_sql(route_sql: str, status_sql: str) -> str:
    """Build SQL that unions the two rollups into the schema of `Rollups.stacked`."""
    return f"""
    SELECT metric_table, http_route, hostname, status_code,
           * EXCLUDE (metric_table, http_route, hostname, status_code)
    FROM (SELECT 'route_metrics' AS metric_table, * FROM ({route_sql})
          UNION ALL BY NAME
          SELECT 'status_metrics' AS metric_table, * EXCLUDE (count), count AS request_count FROM ({status_sql}))"""


def both_rollups_sql(logs: str = "access_logs", processed_at: str = "") -> str:
    """Build SQL that unions both rollups of a relation, adding a `processed_at` column if an expression is given."""
    extra_column = processed_at and f"CAST({processed_at} AS TIMESTAMP) AS processed_at"
    return stacked_sql(
        route_rollup_sql(logs, extra_column), status_rollup_sql(logs, extra_column)
    )


def latest_attempts_sql(history_table: str) -> str:
    """Build SQL that filters a history table to the latest attempt in each processing hour."""
    hour_sql = floor_sql("processed_at", 3600)
    return f"(FROM {history_table} QUALIFY processed_at = max(processed_at) OVER (PARTITION BY {hour_sql}))"
