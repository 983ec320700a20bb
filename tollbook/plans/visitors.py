"""Reports on visitor behavior, keyed by client IP."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.operators import funnel, topology, visitors
from tollbook.plans.common import DAY_SQL, HOUR_SQL, IS_ERROR_SQL, WINDOW_SQL
from tollbook.sources.dataset import access_logs

CHECKOUT_STEPS = ("catalog-read", "basket-write", "till-checkout")


def top_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 client IPs per hour by bytes served."""
    return visitors.top_visitors(access_logs(spark, data_dir))


TOP_VISITORS_SQL = f"""
    SELECT hour_start,
           (row_number() OVER (PARTITION BY hour_start
                               ORDER BY total_bytes_sent DESC, requests DESC, remote_addr))::INT AS place,
           remote_addr, requests, routes, total_bytes_sent,
           total_bytes_sent / nullif(sum(total_bytes_sent) OVER (PARTITION BY hour_start), 0) AS byte_share
    FROM (SELECT {HOUR_SQL} AS hour_start, remote_addr, count(*) AS requests,
                 count(DISTINCT http_route) AS routes,
                 coalesce(sum(bytes_sent) FILTER (bytes_sent > 0), 0)::BIGINT AS total_bytes_sent
          FROM access_logs WHERE remote_addr NOT NULL GROUP BY ALL)
    QUALIFY place <= 20"""


def compute_visitor_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client IP's peak rolling 60-second request count and its requests over a rate limit of 30."""
    return visitors.peak_rates(access_logs(spark, data_dir))


VISITOR_PEAK_RATES_SQL = """
    SELECT remote_addr, count(*) AS requests, max(rate) AS peak_rate,
           first(timestamp::TIMESTAMP ORDER BY rate DESC, timestamp) AS peak_at,
           count(*) FILTER (rate > 30) AS over_limit
    FROM (SELECT *, count(*) OVER (PARTITION BY remote_addr ORDER BY epoch_us(timestamp)
                                   RANGE 59999999 PRECEDING) AS rate
          FROM access_logs WHERE remote_addr NOT NULL)
    GROUP BY ALL"""


def visitor_error_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors per hour and route, and how many the client retried and recovered from within a minute."""
    return visitors.error_recovery(access_logs(spark, data_dir))


VISITOR_ERROR_RECOVERY_SQL = f"""
    WITH followed AS (
        SELECT *, count(*) OVER next_minute AS retries,
               min(epoch_us(timestamp)) FILTER (status_code BETWEEN 200 AND 399) OVER next_minute AS success_at
        FROM access_logs WHERE remote_addr NOT NULL
        WINDOW next_minute AS (PARTITION BY remote_addr, http_route ORDER BY epoch_us(timestamp)
                               RANGE BETWEEN 1 FOLLOWING AND 60000000 FOLLOWING)
    )
    SELECT {HOUR_SQL} AS hour_start, http_route, count(*) AS errors, count(*) FILTER (retries > 0) AS retried,
           count(success_at) AS recovered, avg(success_at - epoch_us(timestamp)) / 1e6 AS avg_recovery_seconds
    FROM followed WHERE {IS_ERROR_SQL} GROUP BY ALL"""


def detect_visitor_abuse_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect windows in which a client IP scanned for paths or attempted to brute-force credentials."""
    return visitors.detect_abuse_windows(access_logs(spark, data_dir))


VISITOR_ABUSE_WINDOWS_SQL = f"""
    SELECT {WINDOW_SQL} AS window_start, remote_addr, count(*) AS requests,
           count(*) FILTER (status_code = 404) AS not_found,
           count(*) FILTER (status_code IN (401, 403, 429)) AS denied,
           count(DISTINCT path) FILTER (status_code = 404) AS missing_paths,
           if(denied > not_found, 'guessing', 'probing') AS kind
    FROM access_logs WHERE remote_addr NOT NULL GROUP BY 1, 2
    HAVING not_found + denied >= 10 AND 2 * (not_found + denied) >= requests"""


def rank_routes_by_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by PageRank over the graph of visitors' route-to-route transitions."""
    return topology.compute_route_pagerank(access_logs(spark, data_dir))


def route_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily conversion funnel from catalog to basket to checkout, including drop-offs after errors."""
    return funnel.conversion_funnel(access_logs(spark, data_dir), CHECKOUT_STEPS)


ROUTE_CONVERSION_FUNNEL_SQL = f"""
    WITH RECURSIVE steps AS (SELECT unnest([1, 2, 3]) AS step, unnest({list(CHECKOUT_STEPS)}) AS route),
    progress AS (
        SELECT 1 AS step, remote_addr AS address, {DAY_SQL} AS day, min(timestamp) AS entered,
               min(timestamp) AS reached, false AS failed
        FROM access_logs JOIN steps ON step = 1 AND http_route = route
        WHERE remote_addr NOT NULL AND status_code BETWEEN 200 AND 399 GROUP BY address, day
        UNION ALL
        SELECT steps.step, address, day, entered, min(timestamp) FILTER (status_code BETWEEN 200 AND 399),
               bool_or({IS_ERROR_SQL})
        FROM progress JOIN steps ON steps.step = progress.step + 1
        JOIN access_logs ON remote_addr = address AND http_route = route
            AND timestamp > reached AND timestamp <= entered + INTERVAL 24 HOUR
        GROUP BY ALL
    )
    SELECT day, step, route AS http_route, count(reached) AS visitors, visitors / entries AS conversion,
           count(*) FILTER (failed AND reached IS NULL) AS lost_after_error
    FROM (SELECT day, count(*) AS entries FROM progress WHERE step = 1 GROUP BY day) CROSS JOIN steps
    LEFT JOIN progress USING (day, step) GROUP BY day, step, route, entries"""
