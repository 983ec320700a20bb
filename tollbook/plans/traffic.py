"""Reports on traffic volume and distribution."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.text import UUID_PATTERN
from tollbook.operators import anomalies, caching, sketches, traffic
from tollbook.plans.common import (
    BYTE_MEASURES_SQL,
    CANONICAL_HOST_SQL,
    DAY_SQL,
    ERRORS_SQL,
    HOUR_SQL,
    USABLE_MEAN_SQL,
    WINDOW_SQL,
    floor_sql,
)
from tollbook.sources.dataset import access_logs, read_table


def traffic_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate requests, errors and bytes over a cube of day, host and route, including all subtotals."""
    return traffic.compute_subtotals(access_logs(spark, data_dir))


TRAFFIC_SUBTOTALS_SQL = f"""
    SELECT grouping(day) = 1 AS all_days, grouping(hostname) = 1 AS all_hosts,
           grouping(http_route) = 1 AS all_routes, day, hostname, http_route,
           count(*) AS request_count, {ERRORS_SQL} AS error_count, {BYTE_MEASURES_SQL}
    FROM (SELECT *, {DAY_SQL} AS day FROM access_logs)
    GROUP BY CUBE (day, hostname, http_route) HAVING count(*) > 0"""


def route_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled 5-minute series per route, with a moving average of requests and forward-filled latency."""
    return traffic.build_gap_filled_series(access_logs(spark, data_dir))


_ALL_WINDOWS_OF_DAY_SQL = (
    "unnest(range(day::TIMESTAMP, day + INTERVAL 1 DAY, INTERVAL 5 MINUTE))"
)
ROUTE_SERIES_FILLED_SQL = f"""
    WITH seen AS (
        SELECT http_route, {DAY_SQL} AS day, {WINDOW_SQL} AS seen_at, count(*) AS n, {USABLE_MEAN_SQL} AS latency
        FROM access_logs GROUP BY ALL
    ), grid AS (
        SELECT *, {_ALL_WINDOWS_OF_DAY_SQL} AS window_start FROM (SELECT DISTINCT http_route, day FROM seen)
    )
    SELECT grid.http_route, window_start, coalesce(n, 0) AS request_count,
           sum(coalesce(n, 0)) OVER (PARTITION BY grid.http_route ORDER BY window_start
                                     RANGE INTERVAL 55 MINUTE PRECEDING) / 12 AS moving_avg_requests,
           last_value(latency IGNORE NULLS)
               OVER (PARTITION BY grid.http_route, grid.day ORDER BY window_start) AS last_latency_ms
    FROM grid LEFT JOIN seen ON window_start = seen_at AND grid.http_route IS NOT DISTINCT FROM seen.http_route"""


def host_bandwidth_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each host's daily egress bytes and the 95th percentile of its 5-minute totals."""
    return traffic.bandwidth_billing(access_logs(spark, data_dir))


HOST_BANDWIDTH_BILLING_SQL = f"""
    WITH seen AS (
        SELECT {DAY_SQL} AS day, {WINDOW_SQL} AS seen_at, sum(bytes_sent) FILTER (bytes_sent > 0) AS volume,
               {CANONICAL_HOST_SQL} AS host
        FROM access_logs GROUP BY ALL
    ), grid AS (SELECT *, {_ALL_WINDOWS_OF_DAY_SQL} AS window_start FROM (SELECT DISTINCT day, host FROM seen))
    SELECT grid.day, grid.host, sum(coalesce(volume, 0))::BIGINT AS total_bytes,
           list_sort(list(coalesce(volume, 0)))[274]::BIGINT AS p95_window_bytes,
           max(coalesce(volume, 0))::BIGINT AS peak_window_bytes
    FROM grid LEFT JOIN seen ON window_start = seen_at AND grid.host IS NOT DISTINCT FROM seen.host
    GROUP BY ALL"""


def compute_route_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by daily traffic and compute day-over-day request and latency ratios."""
    return traffic.daily_change(access_logs(spark, data_dir))


ROUTE_DAILY_CHANGE_SQL = f"""
    WITH daily AS (
        SELECT {DAY_SQL} AS day, http_route, count(*) AS n, {USABLE_MEAN_SQL} AS latency
        FROM access_logs GROUP BY ALL
    )
    SELECT today.day, today.http_route, today.n AS requests,
           (rank() OVER (PARTITION BY today.day ORDER BY today.n DESC))::INT AS traffic_rank,
           coalesce(earlier.n, 0) AS previous_requests, today.n / earlier.n AS request_ratio,
           today.latency AS avg_response_time_ms, today.latency / nullif(earlier.latency, 0) AS latency_ratio
    FROM daily AS today LEFT JOIN daily AS earlier
        ON earlier.day = today.day - 1 AND earlier.http_route IS NOT DISTINCT FROM today.http_route"""


def compute_endpoint_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics by route, method and endpoint, normalizing IDs in paths to `{id}`."""
    return traffic.endpoint_metrics(access_logs(spark, data_dir))


ENDPOINT_METRICS_SQL = f"""
    SELECT http_route, method,
           array_to_string([if(regexp_full_match(piece, '[0-9]+|{UUID_PATTERN}'), '{{id}}', piece)
                            FOR piece IN string_split(regexp_extract(path, '^[^?#]*'), '/')], '/') AS endpoint,
           count(*) AS requests, count(*) FILTER (status_code BETWEEN 400 AND 499) AS count_4xx,
           {ERRORS_SQL} AS count_5xx, {USABLE_MEAN_SQL} AS avg_response_time_ms,
           sum(bytes_sent)::BIGINT AS total_bytes_sent
    FROM access_logs GROUP BY 1, 2, 3"""


def compute_user_agent_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each route's daily traffic by user agent product (browser, app or tool)."""
    return traffic.user_agent_mix(access_logs(spark, data_dir))


USER_AGENT_MIX_SQL = f"""
    SELECT day, http_route, coalesce(nullif(nullif(named, ''), '-'), 'unknown') AS product, count(*) AS requests,
           count(DISTINCT remote_addr) AS visitors,
           count(*) / sum(count(*)) OVER (PARTITION BY day, http_route) AS share
    FROM (SELECT *, {DAY_SQL} AS day, lower(regexp_extract(user_agent, '^ *([^ /]*)', 1)) AS named
          FROM access_logs)
    GROUP BY 1, 2, 3"""


def find_approx_frequent_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paths with at least 0.5% of a day's requests. Counts are accurate to within 0.1% of the daily total."""
    return sketches.find_frequent_paths(access_logs(spark, data_dir))


def detect_route_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly traffic spikes and drops relative to each route's baseline for that hour of the day."""
    return anomalies.detect_traffic_anomalies(
        access_logs(spark, data_dir), read_table(spark, data_dir, "traffic_history")
    )


ROUTE_TRAFFIC_ANOMALIES_SQL = f"""
    WITH counted AS (
        SELECT http_route AS route, {floor_sql("hour_start", 3600)} AS past, sum(greatest(request_count, 0)) AS n
        FROM traffic_history GROUP BY ALL
    ), logged AS (SELECT http_route AS route, {HOUR_SQL} AS present, count(*) AS n FROM access_logs GROUP BY ALL),
    hours AS (
        SELECT DISTINCT present::DATE + to_hours(slot) AS hour_start FROM logged, range(24) slots(slot)
        WHERE hour_start <= (SELECT max(present) FROM logged)
    ), usual AS (
        SELECT http_route, hour_start, median(coalesce(n, 0)::DOUBLE) AS usual_requests,
               mad(coalesce(n, 0)::DOUBLE) AS deviation
        FROM (SELECT route AS http_route FROM counted UNION SELECT route FROM logged) CROSS JOIN hours
        JOIN (SELECT DISTINCT past AS recorded FROM counted)
            ON recorded < hour_start AND hour(recorded) = hour(hour_start)
        LEFT JOIN counted ON past = recorded AND route IS NOT DISTINCT FROM http_route
        GROUP BY ALL HAVING count(*) >= 7
    )
    SELECT http_route, hour_start, coalesce(n, 0) AS requests, usual_requests,
           (requests - usual_requests) / greatest(1.5 * deviation, sqrt(usual_requests), 5) AS score,
           CASE WHEN score > 3.5 AND requests >= 2 * usual_requests THEN 'spike'
                WHEN score < -3.5 AND 2 * requests <= usual_requests THEN 'drop' END AS kind
    FROM usual LEFT JOIN logged ON present = hour_start AND route IS NOT DISTINCT FROM http_route
    WHERE kind NOT NULL"""


def estimate_response_cache_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the requests and bytes a response cache would save per route and day, for three TTLs."""
    return caching.estimate_cache_savings(access_logs(spark, data_dir))


RESPONSE_CACHE_SAVINGS_SQL = f"""
    WITH marked AS (
        SELECT *, coalesce(method = 'GET' AND status_code = 200 AND hostname NOT NULL AND path NOT NULL, false)
               AS cacheable,
               epoch_us(timestamp) AS micros, row(http_route, hostname, path, cacheable)::JSON AS object
        FROM access_logs, (VALUES (60), (600), (3600)) lifetimes(ttl_seconds)
    ), misses AS (
        SELECT object, ttl_seconds, true AS at_miss, unnest(list_reduce(
            list([micros] ORDER BY micros),
            lambda so_far, next: if(next[1] >= so_far[-1] + ttl_seconds * 1000000::BIGINT, so_far || next, so_far)
        )) AS micros
        FROM marked WHERE cacheable GROUP BY object, ttl_seconds
    ), judged AS (
        SELECT *, cacheable AND (at_miss IS NULL OR 1 < row_number()
                  OVER (PARTITION BY object, ttl_seconds, micros ORDER BY bytes_sent NULLS LAST)) AS hit
        FROM marked LEFT JOIN misses USING (object, ttl_seconds, micros)
    )
    SELECT ttl_seconds, {DAY_SQL} AS day, http_route, count(*) AS requests,
           count(*) FILTER (cacheable) AS cacheable_requests, count(*) FILTER (hit) AS hits,
           sum(if(hit, greatest(bytes_sent, 0), 0))::BIGINT AS saved_bytes, hits / requests AS saved_share
    FROM judged GROUP BY ttl_seconds, day, http_route"""
