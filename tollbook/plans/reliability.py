"""Route reliability reports."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.operators import backtest, causes, reliability, topology
from tollbook.plans.common import (
    ERRORS_SQL,
    HOUR_SQL,
    IS_ERROR_SQL,
    USABLE_MEAN_SQL,
    WINDOW_SQL,
    latest_attempts_sql,
)
from tollbook.sources.dataset import access_logs, read_table

ERROR_WINDOWS_SQL = f"""
    SELECT http_route, {WINDOW_SQL} AS window_start, count(*) AS requests, {ERRORS_SQL} AS errors,
           errors >= 3 AND errors * 5 >= requests AS failing
    FROM access_logs GROUP BY 1, 2"""


def route_health_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute health metrics per route and window: traffic, status classes, error rate and latency."""
    return reliability.health_windows(access_logs(spark, data_dir))


ROUTE_HEALTH_WINDOWS_SQL = f"""
    SELECT {WINDOW_SQL} AS window_start, http_route, count(*) AS request_count,
           {", ".join(f"count(*) FILTER (status_code // 100 = {n}) AS count_{n}xx" for n in range(1, 6))},
           count(*) FILTER ((status_code BETWEEN 100 AND 599) IS NOT TRUE) AS count_other,
           count_5xx / request_count AS error_rate, {USABLE_MEAN_SQL} AS avg_response_time_ms
    FROM access_logs GROUP BY 1, 2"""


def route_error_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's daily availability and 30-day error budget consumption for a 99.9% SLO."""
    return reliability.error_budget(read_table(spark, data_dir, "status_history"))


ROUTE_ERROR_BUDGET_SQL = f"""
    SELECT *, (requests - errors) / nullif(requests, 0) AS availability,
           1000 * sum(errors) OVER recent / nullif(sum(requests) OVER recent, 0) AS budget_used
    FROM (SELECT http_route, window_start::DATE AS day, sum(count)::BIGINT AS requests,
                 coalesce(sum(count) FILTER ({IS_ERROR_SQL}), 0)::BIGINT AS errors
          FROM {latest_attempts_sql("status_history")} GROUP BY ALL)
    WINDOW recent AS (PARTITION BY http_route ORDER BY day RANGE INTERVAL 29 DAY PRECEDING)"""


def burn_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find windows where a route's five-minute and one-hour error budget burn rates both exceed the threshold."""
    return reliability.burn_rate_alerts(access_logs(spark, data_dir))


BURN_RATE_ALERTS_SQL = f"""
    SELECT http_route, window_start, requests AS short_requests,
           (sum(requests) OVER recent)::BIGINT AS long_requests, 1000 * errors / requests AS short_burn,
           1000 * sum(errors) OVER recent / long_requests AS long_burn
    FROM ({ERROR_WINDOWS_SQL})
    WINDOW recent AS (PARTITION BY http_route ORDER BY window_start RANGE INTERVAL 55 MINUTE PRECEDING)
    QUALIFY 10000 * errors > 144 * requests AND 10000 * sum(errors) OVER recent > 144 * long_requests"""


def route_outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each route's consecutive failing windows into outages with a start, an end and error metrics."""
    return reliability.find_outage_episodes(access_logs(spark, data_dir))


ROUTE_OUTAGE_EPISODES_SQL = f"""
    WITH marked AS (
        SELECT *, lag(window_start) OVER (PARTITION BY http_route ORDER BY window_start)
                  IS DISTINCT FROM window_start - INTERVAL 5 MINUTE AS opens
        FROM ({ERROR_WINDOWS_SQL}) WHERE failing
    )
    SELECT http_route, min(window_start) AS started_at, max(window_start) + INTERVAL 5 MINUTE AS ended_at,
           sum(requests)::BIGINT AS requests, sum(errors)::BIGINT AS errors,
           max(errors / requests) AS peak_error_rate
    FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY http_route ORDER BY window_start) AS episode FROM marked)
    GROUP BY http_route, episode"""


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests, errors and affected visitors for each incident ticket."""
    tickets = read_table(spark, data_dir, "incident_labels")
    return reliability.incident_impact(access_logs(spark, data_dir), tickets)


INCIDENT_IMPACT_SQL = f"""
    SELECT incident_id, ticket.http_route, count(timestamp) AS requests, {ERRORS_SQL} AS errors,
           count(DISTINCT remote_addr) FILTER ({IS_ERROR_SQL}) AS affected_visitors,
           min(timestamp::TIMESTAMP) FILTER ({IS_ERROR_SQL}) AS first_error_at,
           max(timestamp::TIMESTAMP) FILTER ({IS_ERROR_SQL}) AS last_error_at
    FROM incident_labels AS ticket LEFT JOIN access_logs AS request
        ON request.http_route = ticket.http_route
        AND timestamp >= started_at AND timestamp < coalesce(ended_at, 'infinity')
    GROUP BY ALL"""


def outage_route_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group routes that fail together, directly or transitively, into connected components."""
    return topology.find_outage_groups(access_logs(spark, data_dir))


OUTAGE_ROUTE_GROUPS_SQL = f"""
    WITH RECURSIVE failures AS (
        SELECT http_route, window_start, count(*) OVER (PARTITION BY http_route) AS n
        FROM ({ERROR_WINDOWS_SQL}) WHERE failing AND http_route NOT NULL
    ), links AS (
        SELECT a.http_route AS here, b.http_route AS there FROM failures a JOIN failures b USING (window_start)
        GROUP BY here, there, a.n, b.n HAVING count(*) >= 2 AND 2 * count(*) >= a.n + b.n - count(*)
    ), reached AS (
        SELECT http_route, n, http_route AS other FROM failures
        UNION SELECT http_route, n, there FROM reached JOIN links ON here = other
    )
    SELECT http_route, n AS failing_windows, min(other) AS group_route, count(DISTINCT other) AS group_size
    FROM reached GROUP BY ALL"""


def alert_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nine alert rules on each route with tickets, reporting detections, false alarms and time to detect."""
    return backtest.backtest_rules(
        access_logs(spark, data_dir), read_table(spark, data_dir, "incident_labels")
    )


ALERT_RULE_BACKTEST_SQL = f"""
    WITH rules AS (
        FROM (SELECT DISTINCT http_route FROM incident_labels), (VALUES (5), (20), (50)) percents(min_percent),
             (VALUES (1), (2), (3)) holds(hold_windows)
    ), alerts AS MATERIALIZED (
        SELECT http_route, min_percent, hold_windows, window_start, window_start + INTERVAL 5 MINUTE AS window_end
        FROM rules JOIN ({ERROR_WINDOWS_SQL}) USING (http_route)
        WHERE errors >= 3 AND 100 * errors >= min_percent * requests
        QUALIFY window_start - to_minutes(5 * (hold_windows - 1)) = lag(window_start, hold_windows - 1)
                OVER (PARTITION BY http_route, min_percent, hold_windows ORDER BY window_start)
    ), closed AS (FROM incident_labels WHERE ended_at > started_at),
    met AS (FROM alerts JOIN closed USING (http_route) WHERE window_start < ended_at AND window_end > started_at),
    caught AS (
        SELECT http_route, min_percent, hold_windows, incident_id,
               min(epoch_us(window_end) - epoch_us(started_at)) / 1e6 AS delay
        FROM met GROUP BY ALL
    )
    SELECT http_route, min_percent, hold_windows, coalesce(alerting, 0) AS alert_windows,
           alert_windows - coalesce(justified, 0) AS false_windows, coalesce(filed, 0) AS tickets,
           coalesce(found, 0) AS detected, avg_detect_seconds
    FROM rules
    NATURAL LEFT JOIN (SELECT http_route, count(*) AS filed FROM closed GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT http_route, min_percent, hold_windows, count(*) AS alerting FROM alerts GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT http_route, min_percent, hold_windows, count(DISTINCT window_start) AS justified
                       FROM met GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT http_route, min_percent, hold_windows, count(*) AS found, avg(delay) AS avg_detect_seconds
                       FROM caught GROUP BY ALL)"""


def error_root_cause_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimal combinations of route, host, method and user agent where each hour's errors concentrate."""
    return causes.find_error_segments(access_logs(spark, data_dir))


ERROR_ROOT_CAUSE_SEGMENTS_SQL = f"""
    WITH cubed AS (
        SELECT {HOUR_SQL} AS hour_start, grouping(http_route, hostname, method, user_agent) AS free,
               http_route, hostname, method, user_agent, count(*) AS requests, {ERRORS_SQL} AS errors
        FROM access_logs GROUP BY hour_start, CUBE (http_route, hostname, method, user_agent)
    ), qualified AS MATERIALIZED (
        SELECT *, max(requests) OVER same_hour - requests AS other_requests,
               max(errors) OVER same_hour - errors AS other_errors
        FROM cubed WINDOW same_hour AS (PARTITION BY hour_start)
        QUALIFY free > 0 AND errors >= 5 AND 9 * errors >= other_errors AND other_requests > 0
                AND errors * other_requests >= 3 * other_errors * requests
    )
    SELECT hour_start,
           concat_ws(',', if(free & 8 = 0, 'http_route', NULL), if(free & 4 = 0, 'hostname', NULL),
                     if(free & 2 = 0, 'method', NULL), if(free & 1 = 0, 'user_agent', NULL)) AS dimensions,
           * EXCLUDE (hour_start, free), errors / requests / (nullif(other_errors, 0) / other_requests) AS risk_ratio
    FROM qualified narrow ANTI JOIN qualified wide
        ON wide.hour_start = narrow.hour_start AND wide.free > narrow.free AND wide.free & narrow.free = narrow.free
        AND (wide.free & 8 > 0 OR wide.http_route IS NOT DISTINCT FROM narrow.http_route)
        AND (wide.free & 4 > 0 OR wide.hostname IS NOT DISTINCT FROM narrow.hostname)
        AND (wide.free & 2 > 0 OR wide.method IS NOT DISTINCT FROM narrow.method)
        AND (wide.free & 1 > 0 OR wide.user_agent IS NOT DISTINCT FROM narrow.user_agent)"""
