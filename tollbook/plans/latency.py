"""Route latency reports."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.operators import latency
from tollbook.plans.common import DAY_SQL, HOUR_SQL, IS_USABLE_SQL, WINDOW_SQL
from tollbook.sources.dataset import access_logs


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p95 and p99 latency per route and hour."""
    return latency.hourly_percentiles(access_logs(spark, data_dir))


LATENCY_PERCENTILES_SQL = f"""
    SELECT hour_start, http_route, samples,
           {", ".join(f"sorted[({p} * samples + 99) // 100] AS p{p}_ms" for p in (50, 95, 99))}
    FROM (SELECT {HOUR_SQL} AS hour_start, http_route, count(*) AS samples,
                 list_sort(list(response_time_ms)) AS sorted
          FROM access_logs WHERE {IS_USABLE_SQL} GROUP BY ALL)"""


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative latency histograms per route and hour."""
    return latency.hourly_histogram(access_logs(spark, data_dir))


LATENCY_HISTOGRAM_SQL = f"""
    SELECT hour_start, http_route, upper_ms,
           n - lag(n, 1, 0) OVER (PARTITION BY hour_start, http_route ORDER BY upper_ms NULLS LAST) AS bin_count,
           n AS cumulative_count, n / samples AS cumulative_share
    FROM (SELECT {HOUR_SQL} AS hour_start, http_route, upper_ms, count(*) AS samples,
                 count(*) FILTER (upper_ms IS NULL OR response_time_ms <= upper_ms) AS n
          FROM (SELECT *, unnest([5, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000, 10000, NULL]) AS upper_ms
                FROM access_logs WHERE {IS_USABLE_SQL})
          GROUP BY ALL)"""


def slowest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten slowest requests per route and day."""
    return latency.slowest_requests(access_logs(spark, data_dir))


SLOWEST_REQUESTS_SQL = f"""
    SELECT {DAY_SQL} AS day, http_route,
           (row_number() OVER (PARTITION BY day, http_route
                ORDER BY response_time_ms DESC, timestamp, path, remote_addr, status_code))::INT AS place,
           response_time_ms, timestamp::TIMESTAMP AS timestamp, path, remote_addr, status_code
    FROM access_logs WHERE {IS_USABLE_SQL} QUALIFY place <= 10"""


def route_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent requests per route and hour."""
    return latency.peak_concurrency(access_logs(spark, data_dir))


ROUTE_PEAK_CONCURRENCY_SQL = f"""
    WITH events AS (
        SELECT http_route, unnest([1, -1]) AS change,
               make_timestamp(epoch_us(timestamp) + unnest([0, ceil(response_time_ms)::BIGINT * 1000]))
                   AS timestamp
        FROM access_logs WHERE response_time_ms > 0 AND response_time_ms <= 86400000 AND {IS_USABLE_SQL}
    ), levels AS (
        SELECT *, sum(change) OVER (PARTITION BY http_route ORDER BY timestamp) AS in_flight FROM events
    )
    SELECT {HOUR_SQL} AS hour_start, http_route, count(*) AS started, max(in_flight)::BIGINT AS peak_in_flight,
           first(timestamp ORDER BY in_flight DESC, timestamp) AS peak_at
    FROM levels WHERE change = 1 GROUP BY ALL"""


def latency_baseline_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each window's mean latency against a per-route baseline that is robust to spikes."""
    return latency.track_baseline(access_logs(spark, data_dir))


LATENCY_BASELINE_TRACKING_SQL = f"""
    WITH RECURSIVE means AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY http_route ORDER BY window_start) AS nth
        FROM (SELECT http_route, {WINDOW_SQL} AS window_start, avg(response_time_ms) AS mean
              FROM access_logs WHERE isfinite(response_time_ms) AND response_time_ms > 0 GROUP BY ALL)
    ), tracked AS (
        SELECT *, mean AS baseline_ms, NULL::DOUBLE AS spike_ratio FROM means WHERE nth = 1
        UNION ALL
        SELECT means.*, 0.9 * baseline_ms + 0.1 * least(means.mean, 3 * baseline_ms), means.mean / baseline_ms
        FROM tracked JOIN means
            ON means.nth = tracked.nth + 1 AND means.http_route IS NOT DISTINCT FROM tracked.http_route
    )
    SELECT http_route, window_start, mean AS avg_response_time_ms, baseline_ms, spike_ratio FROM tracked"""


def latency_size_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each route's latency on response size to estimate a base latency and a cost per KiB."""
    return latency.fit_size_regression(access_logs(spark, data_dir))


LATENCY_SIZE_REGRESSION_SQL = f"""
    SELECT http_route, count(*) AS samples, any_value(base) AS base_ms, any_value(slope) AS ms_per_kib,
           sqrt(avg((ms - base - slope * kib) ** 2)) AS rmse_ms
    FROM (SELECT *, if(min(kib) OVER route < max(kib) OVER route, regr_slope(ms, kib) OVER route, NULL) AS slope,
                 avg(ms) OVER route - slope * avg(kib) OVER route AS base
          FROM (SELECT http_route, response_time_ms AS ms, bytes_sent / 1024 AS kib FROM access_logs
                WHERE status_code BETWEEN 200 AND 299 AND {IS_USABLE_SQL} AND bytes_sent >= 0)
          WINDOW route AS (PARTITION BY http_route))
    GROUP BY http_route HAVING count(*) >= 30"""
