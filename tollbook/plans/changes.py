"""Change and drift reports comparing the access log with the stored history."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.operators import changes
from tollbook.plans.common import DAY_SQL, WINDOW_SQL, latest_attempts_sql
from tollbook.sources.dataset import access_logs, read_table


def route_inventory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (route, host) pairs added or removed relative to the stored history."""
    return changes.detect_inventory_changes(
        access_logs(spark, data_dir), read_table(spark, data_dir, "route_history")
    )


ROUTE_INVENTORY_CHANGES_SQL = f"""
    WITH pairs AS (
        SELECT http_route, hostname, 'new' AS change, count(*) AS requests,
               min({WINDOW_SQL}) AS first_window, max({WINDOW_SQL}) AS last_window
        FROM access_logs GROUP BY ALL
        UNION ALL
        SELECT http_route, hostname, 'gone', sum(request_count)::BIGINT,
               min(window_start)::TIMESTAMP, max(window_start)::TIMESTAMP
        FROM {latest_attempts_sql("route_history")} GROUP BY ALL
    )
    FROM pairs QUALIFY count(*) OVER (PARTITION BY http_route, hostname) = 1"""


def status_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each route's daily status code distribution from its stored history."""
    status_history = read_table(spark, data_dir, "status_history")
    return changes.status_mix_drift(access_logs(spark, data_dir), status_history)


STATUS_MIX_DRIFT_SQL = f"""
    WITH codes AS (
        SELECT day, http_route, status_code, sum(today) AS today, sum(past) AS past
        FROM (SELECT {DAY_SQL} AS day, http_route, status_code, 1 AS today, 0 AS past FROM access_logs
              UNION ALL
              SELECT day, seen.http_route, status_code, 0, count
              FROM (SELECT DISTINCT {DAY_SQL} AS day, http_route FROM access_logs) AS seen
              JOIN status_history AS kept ON kept.http_route IS NOT DISTINCT FROM seen.http_route AND count > 0)
        GROUP BY ALL
    )
    SELECT day, http_route, requests::BIGINT AS requests, history_requests::BIGINT AS history_requests,
           sum(abs(today / requests - past / nullif(history_requests, 0))) / 2 AS drift,
           count(*) FILTER (past = 0) AS new_codes
    FROM (SELECT *, sum(today) OVER route_day AS requests, sum(past) OVER route_day AS history_requests
          FROM codes WINDOW route_day AS (PARTITION BY day, http_route))
    GROUP BY ALL"""
