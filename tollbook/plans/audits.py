"""Data quality reports for the access log, its rollups and the job schedule."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.jobs.hourly import compute_rollups
from tollbook.operators import history, lateness, quality, reconciliation, schedule
from tollbook.plans.common import (
    ALL_REQUESTS_SQL,
    CANONICAL_HOST_SQL,
    DAY_SQL,
    HOUR_SQL,
    WINDOW_SQL,
    floor_sql,
    route_rollup_sql,
    status_rollup_sql,
)
from tollbook.schema import LOG_COLUMNS, conform_to_schema
from tollbook.sources.dataset import (
    access_logs,
    late_logs,
    read_metric_history,
    read_table,
)

_RUN_INTERVALS_SQL = f"""
    SELECT *, {floor_sql("started_at", 1)} AS interval_end, interval_end - INTERVAL 1 HOUR AS interval_start
    FROM job_runs"""


def run_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows and the rows of both rollups for each job run."""
    return schedule.run_row_counts(
        access_logs(spark, data_dir), read_table(spark, data_dir, "job_runs")
    )


RUN_ROW_COUNTS_SQL = f"""
    SELECT run_id, interval_start, interval_end, count(timestamp) AS input_rows,
           count(DISTINCT ({WINDOW_SQL}, http_route, hostname)) FILTER (timestamp NOT NULL) AS route_rows,
           count(DISTINCT ({WINDOW_SQL}, http_route, status_code)) FILTER (timestamp NOT NULL) AS status_rows,
           count(timestamp) = 0 AS is_empty
    FROM ({_RUN_INTERVALS_SQL})
    LEFT JOIN access_logs ON timestamp >= interval_start AND timestamp < interval_end
    GROUP BY ALL"""


def run_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests that scheduled runs missed or double-counted, per hour and route."""
    return schedule.run_coverage(
        access_logs(spark, data_dir), read_table(spark, data_dir, "job_runs")
    )


RUN_COVERAGE_AUDIT_SQL = f"""
    SELECT {HOUR_SQL} AS hour_start, http_route, count(*) AS requests,
           count(*) FILTER (times = 0) AS never_read, count(*) FILTER (times = 1) AS read_once,
           count(*) FILTER (times > 1) AS read_again
    FROM (SELECT *, (SELECT count(*) FROM ({_RUN_INTERVALS_SQL})
                     WHERE exit_code = 0 AND timestamp >= interval_start AND timestamp < interval_end) AS times
          FROM access_logs)
    GROUP BY ALL"""


def log_domain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests with an out-of-range status code, latency or byte count."""
    return quality.count_domain_violations(access_logs(spark, data_dir))


LOG_DOMAIN_AUDIT_SQL = """
    UNPIVOT (SELECT count(*) FILTER (status_code < 100 OR status_code > 599) AS status_out_of_range,
                    count(*) FILTER (response_time_ms < 0) AS negative_latency,
                    count(*) FILTER (bytes_sent < 0) AS negative_bytes_sent,
                    count(*) FILTER (bytes_received < 0) AS negative_bytes_received
             FROM access_logs)
    ON COLUMNS(*) INTO NAME rule VALUE violations"""


def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the rollups of on-time requests against the full log, including late arrivals, for each hour."""
    logs = access_logs(spark, data_dir)
    rollups, _ = compute_rollups(logs)
    return reconciliation.reconcile(
        logs.unionByName(conform_to_schema(late_logs(spark, data_dir))), rollups
    )


_WRONG_WIDTHS_SQL = "count(*) FILTER (window_end <> window_start + INTERVAL 300 SECOND)"
ROLLUP_RECONCILIATION_SQL = f"""
    WITH logged AS (
        SELECT {HOUR_SQL} AS hour_start, count(*) AS n, sum(bytes_sent) AS sent, sum(bytes_received) AS received
        FROM {ALL_REQUESTS_SQL} GROUP BY ALL
    ), route AS (
        SELECT {floor_sql("window_start", 3600)} AS hour_start, sum(request_count) AS n,
               sum(total_bytes_sent) AS sent, sum(total_bytes_received) AS received, {_WRONG_WIDTHS_SQL} AS wide,
               count(*) FILTER (isfinite(avg_response_time_ms) AND avg_response_time_ms NOT BETWEEN
                   min_response_time_ms - 1e-9 * abs(min_response_time_ms) AND
                   max_response_time_ms + 1e-9 * abs(max_response_time_ms)) AS disordered
        FROM ({route_rollup_sql()}) GROUP BY ALL
    ), status AS (
        SELECT {floor_sql("window_start", 3600)} AS hour_start, sum(count) AS n, {_WRONG_WIDTHS_SQL} AS wide
        FROM ({status_rollup_sql()}) GROUP BY ALL
    )
    SELECT hour_start, rule, coalesce(wanted, 0)::BIGINT AS expected, coalesce(found, 0)::BIGINT AS actual,
           expected = actual AS ok
    FROM logged LEFT JOIN route USING (hour_start) LEFT JOIN status USING (hour_start), LATERAL (
        VALUES ('route_requests', logged.n, route.n), ('status_requests', logged.n, status.n),
               ('bytes_sent', logged.sent, route.sent), ('bytes_received', logged.received, route.received),
               ('latency_order', 0, route.disordered), ('window_width', 0, route.wide + status.wide)
    ) AS checks(rule, wanted, found)"""


def status_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each status code appears in the log, the stored status rollup or both."""
    status_history = read_table(spark, data_dir, "status_history")
    return reconciliation.status_code_coverage(
        access_logs(spark, data_dir), status_history
    )


STATUS_CODE_COVERAGE_SQL = """
    SELECT coalesce(logged.status_code, kept.status_code) AS status_code,
           logged.seen NOT NULL AS in_logs, kept.seen NOT NULL AS in_rollup
    FROM (SELECT DISTINCT status_code, 1 AS seen FROM access_logs) AS logged
    FULL JOIN (SELECT DISTINCT status_code, 1 AS seen FROM status_history) AS kept
        ON logged.status_code IS NOT DISTINCT FROM kept.status_code"""


def history_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows where failed or duplicate writes left the two history tables inconsistent."""
    return history.cross_check_request_counts(read_metric_history(spark, data_dir))


HISTORY_CROSS_CHECK_SQL = """
    SELECT coalesce(r.window_start, s.window_start)::TIMESTAMP AS window_start,
           coalesce(r.http_route, s.http_route) AS http_route, r.n AS route_requests, s.n AS status_requests,
           CASE WHEN r.n IS NULL THEN 'missing_in_route' WHEN s.n IS NULL THEN 'missing_in_status'
                ELSE 'counts_differ' END AS finding
    FROM (SELECT window_start, http_route, sum(request_count)::BIGINT AS n FROM route_history GROUP BY ALL) r
    FULL JOIN (SELECT window_start, http_route, sum(count)::BIGINT AS n FROM status_history GROUP BY ALL) s
        ON r.window_start = s.window_start AND r.http_route IS NOT DISTINCT FROM s.http_route
    WHERE r.n IS DISTINCT FROM s.n"""


def history_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours missing from each history table because of skipped or failed runs."""
    return history.find_history_gaps(read_metric_history(spark, data_dir))


HISTORY_GAP_REPORT_SQL = """
    WITH covered AS (
        SELECT DISTINCT metric_table,
               date_trunc('hour', least(window_start, processed_at - INTERVAL 1 HOUR)::TIMESTAMP) AS hour_start
        FROM (SELECT 'route_metrics' AS metric_table, window_start, processed_at FROM route_history
              UNION ALL SELECT 'status_metrics', window_start, processed_at FROM status_history)
    ), missing AS (
        SELECT metric_table, hour_start
        FROM (VALUES ('route_metrics'), ('status_metrics')) names(metric_table),
             (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
              FROM covered)
        EXCEPT FROM covered
    )
    SELECT metric_table, min(hour_start) AS gap_start, max(hour_start) + INTERVAL 1 HOUR AS gap_end,
           12 * count(*) AS missing_windows
    FROM (SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY metric_table ORDER BY hour_start)) AS stretch
          FROM missing)
    GROUP BY metric_table, stretch"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where late-arriving rows cause the hourly metrics to undercount, with their arrival delays."""
    return lateness.summarize_late_arrivals(
        access_logs(spark, data_dir), late_logs(spark, data_dir)
    )


LATE_ARRIVAL_REPORT_SQL = f"""
    WITH late AS (
        SELECT {HOUR_SQL} AS hour_start, http_route, count(*) AS n, avg(delay) AS mean, max(delay) AS longest
        FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(timestamp)) / 1e6 AS delay FROM late_logs) GROUP BY ALL
    ), punctual AS (SELECT {HOUR_SQL} AS hour_start, http_route, count(*) AS n FROM access_logs GROUP BY ALL)
    SELECT late.hour_start, late.http_route, late.n AS late_requests, coalesce(punctual.n, 0) AS on_time_requests,
           late.n / (late.n + on_time_requests) AS late_share,
           mean AS avg_delay_seconds, longest AS max_delay_seconds
    FROM late LEFT JOIN punctual
        ON late.hour_start = punctual.hour_start AND late.http_route IS NOT DISTINCT FROM punctual.http_route"""


def run_delay_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how complete each day's metrics would be if runs waited from 0 minutes to 2 days for late rows."""
    return lateness.completeness_by_wait(
        access_logs(spark, data_dir), late_logs(spark, data_dir)
    )


RUN_DELAY_COMPLETENESS_SQL = f"""
    SELECT {DAY_SQL} AS day, wait_minutes,
           count(*) FILTER (arrived_at > {HOUR_SQL} + to_minutes(60 + wait_minutes)) AS missed,
           count(*) AS requests, 1 - missed / requests AS completeness
    FROM (SELECT *, unnest([0, 5, 15, 30, 60, 120, 360, 720, 1440, 2880]) AS wait_minutes FROM {ALL_REQUESTS_SQL})
    GROUP BY 1, 2"""


def key_spelling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of routes and hosts that split their metrics across multiple keys."""
    return quality.find_key_variants(access_logs(spark, data_dir))


KEY_SPELLING_REPORT_SQL = f"""
    SELECT key_column, spelling, first_value(spelling) OVER (alike ORDER BY requests DESC, spelling) AS usual_spelling,
           requests, requests / sum(requests) OVER alike AS share
    FROM (SELECT 'http_route' AS key_column, http_route AS spelling, lower(trim(http_route, ' ')) AS canonical,
                 count(*) AS requests
          FROM access_logs GROUP BY ALL
          UNION ALL SELECT 'hostname', hostname, {CANONICAL_HOST_SQL}, count(*) FROM access_logs GROUP BY ALL)
    WHERE canonical NOT IN ('', '-')
    WINDOW alike AS (PARTITION BY key_column, canonical) QUALIFY spelling <> usual_spelling"""


def repeated_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much exact duplicate rows inflate each route's daily request and byte counts."""
    return quality.summarize_duplicates(access_logs(spark, data_dir))


REPEATED_ROWS_REPORT_SQL = f"""
    SELECT {DAY_SQL} AS day, http_route, count(*) AS requests, count(*) FILTER (nth = 1) AS distinct_rows,
           count(*) FILTER (nth > 1) AS surplus_rows,
           coalesce(sum(bytes_sent) FILTER (nth > 1), 0)::BIGINT AS surplus_bytes_sent, max(nth) AS most_copies
    FROM (SELECT *, row_number() OVER (PARTITION BY {", ".join(LOG_COLUMNS)}) AS nth FROM access_logs)
    GROUP BY ALL"""


def log_column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls, placeholders and distinct values in each log column, by day."""
    return quality.column_completeness(access_logs(spark, data_dir))


_PLACEHOLDER_SQL = {
    "string": "{} IN ('', '-')",
    "int": "{} = 0",
    "double": "isnan({})",
    "bigint": "false",
}
LOG_COLUMN_COMPLETENESS_SQL = " UNION ALL ".join(
    f"""
    SELECT {DAY_SQL} AS day, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count,
           count(*) FILTER ({_PLACEHOLDER_SQL[data_type].format(name)}) AS placeholder_count,
           count(DISTINCT {name}) AS distinct_count
    FROM access_logs GROUP BY ALL"""
    for name, data_type in LOG_COLUMNS.items()
    if name != "timestamp"
)
