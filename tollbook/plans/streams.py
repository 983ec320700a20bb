"""Streaming jobs run against a dataset's stored tables.

Source files are streamed in place. Some jobs are stopped halfway and restarted, so the second run has to update
the output of the first. Tables are partitioned by day when micro-batches span whole days.
"""

from pyspark.sql import DataFrame, SparkSession

from tollbook.interval import Interval
from tollbook.plans.common import (
    ALL_REQUESTS_SQL,
    ERRORS_SQL,
    USABLE_MEAN_SQL,
    WINDOW_SQL,
    both_rollups_sql,
    floor_sql,
    new_namespace,
    status_rollup_sql,
    utc,
)
from tollbook.plans.reliability import ERROR_WINDOWS_SQL
from tollbook.plans.retention import PARSED_LINES_SQL
from tollbook.schema import conform_to_schema
from tollbook.sinks.partitioned import BY_DAY
from tollbook.sources.dataset import access_logs, read_table, table_pattern
from tollbook.streaming.activity import SessionStream, SilenceStream
from tollbook.streaming.alerts import AlertStream
from tollbook.streaming.lag import ArrivalLagStream
from tollbook.streaming.metrics import (
    LateStatusStream,
    LineStatusStream,
    MetricsStream,
    SlidingTrafficStream,
)
from tollbook.streaming.runner import StreamJob, file_stream, replay
from tollbook.workspace import generate_scratch_path

# Cutoff timestamp for splitting the input between two runs. It falls mid-window.
RESTART_AT = utc("2024-02-29 12:02:30")


def _stream_with_restart(
    job: StreamJob, spark: SparkSession, data_dir: str, table: str, arrival: str
) -> DataFrame:
    source_df = read_table(spark, data_dir, table)
    num_files = len(source_df.inputFiles())
    if num_files < 2:
        # A stream cannot stop in the middle of a file.
        return _replay_in_order(job, source_df, arrival)
    stream = file_stream(
        spark,
        table_pattern(data_dir, table),
        job.input_columns,
        batch_files=(num_files + 1) // 2,
    )
    checkpoint_dir = generate_scratch_path(spark, "stream")
    job.step(stream, checkpoint_dir)
    job.drain(stream, checkpoint_dir)
    return job.result()


def _replay_in_order(job: StreamJob, rows: DataFrame, arrival: str) -> DataFrame:
    rows, intervals = conform_to_schema(rows, job.input_columns), (
        Interval(end=RESTART_AT),
        Interval(start=RESTART_AT),
    )
    return replay(
        job,
        rows.sparkSession,
        (rows.filter(interval.holds(arrival)) for interval in intervals),
    )


def _stream_in_place(
    job: StreamJob, spark: SparkSession, data_dir: str, table: str = "access_logs"
) -> DataFrame:
    stream = file_stream(spark, table_pattern(data_dir, table), job.input_columns)
    job.drain(stream, generate_scratch_path(spark, "stream"))
    return job.result()


def stream_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update both metric tables from the access log stream."""
    job = MetricsStream(new_namespace(spark, "live"), BY_DAY)
    return _stream_with_restart(
        job, spark, data_dir, "access_logs", arrival="timestamp"
    )


STREAM_METRICS_JOB_SQL = both_rollups_sql()


def stream_lines_to_status_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the status rollup directly from raw collector lines, deduplicating redeliveries."""
    job = LineStatusStream(new_namespace(spark, "lines"), BY_DAY)
    return _stream_with_restart(
        job, spark, data_dir, "log_lines", arrival="received_at"
    )


STREAM_LINES_TO_STATUS_METRICS_SQL = status_rollup_sql(
    f"""({PARSED_LINES_SQL})
    WHERE timestamp NOT NULL AND (status_code NOT NULL OR (entry ->> 'status_code') IS NULL)"""
)


def stream_status_late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored status rollup with late rows that arrive within six hours of their window's end."""
    job = LateStatusStream(new_namespace(spark, "corrected"))
    job.store(access_logs(spark, data_dir))
    return _stream_with_restart(job, spark, data_dir, "late_logs", arrival="arrived_at")


STREAM_STATUS_LATE_UPDATES_SQL = status_rollup_sql(
    f"{ALL_REQUESTS_SQL} WHERE arrived_at IS NULL OR arrived_at <= {WINDOW_SQL} + INTERVAL '6 hours 5 minutes'",
    "count(arrived_at) AS late_count",
)


def stream_sliding_route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request rate, error rate and latency per route over 15-minute windows sliding every 5 minutes."""
    return _stream_in_place(
        SlidingTrafficStream(new_namespace(spark, "sliding"), BY_DAY), spark, data_dir
    )


STREAM_SLIDING_ROUTE_TRAFFIC_SQL = f"""
    SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, http_route, count(*) AS request_count,
           count(*) / 900 AS requests_per_second, {ERRORS_SQL} / count(*) AS error_rate,
           {USABLE_MEAN_SQL} AS avg_response_time_ms
    FROM (SELECT *, {WINDOW_SQL} - to_minutes(unnest([0, 5, 10])) AS window_start FROM access_logs)
    GROUP BY ALL"""


def stream_route_alert_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's alert state transitions between `ok` and `firing`."""
    job = AlertStream(new_namespace(spark, "alerts"), BY_DAY)
    return _stream_with_restart(
        job, spark, data_dir, "access_logs", arrival="timestamp"
    )


STREAM_ROUTE_ALERT_STATES_SQL = f"""
    WITH RECURSIVE counted AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY http_route ORDER BY window_start) AS nth
        FROM ({ERROR_WINDOWS_SQL})
    ), walked AS (
        SELECT *, (errors = 0)::INT AS clean, false AS was_firing, failing AS firing FROM counted WHERE nth = 1
        UNION ALL
        SELECT counted.*, if(counted.errors = 0, clean + 1, 0), firing,
               if(firing, counted.errors > 0 OR clean < 2, counted.failing)
        FROM walked JOIN counted
            ON counted.nth = walked.nth + 1 AND counted.http_route IS NOT DISTINCT FROM walked.http_route
    )
    SELECT http_route, window_start, if(firing, 'firing', 'ok') AS state, requests, errors
    FROM walked WHERE firing <> was_firing"""


def stream_silent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than an hour in which a route received no requests."""
    return _stream_in_place(
        SilenceStream(new_namespace(spark, "silences"), BY_DAY), spark, data_dir
    )


STREAM_SILENT_ROUTES_SQL = """
    WITH gaps AS (
        SELECT http_route, timestamp::TIMESTAMP AS silent_from,
               lead(timestamp::TIMESTAMP) OVER (PARTITION BY http_route ORDER BY timestamp) AS resumed_at,
               coalesce(epoch_us(resumed_at), epoch_us(max(timestamp) OVER ())) - epoch_us(timestamp) AS micros
        FROM access_logs
    )
    SELECT http_route, silent_from, resumed_at, micros // 1000000 AS silent_seconds
    FROM gaps WHERE http_route NOT NULL AND micros > 3600000000"""


def stream_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize requests by client IP with a 30-minute inactivity timeout."""
    return _stream_in_place(
        SessionStream(new_namespace(spark, "sessions"), BY_DAY), spark, data_dir
    )


STREAM_VISITOR_SESSIONS_SQL = f"""
    WITH marked AS (
        SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY remote_addr ORDER BY timestamp)
                              + INTERVAL 30 MINUTE AS opens
        FROM access_logs WHERE remote_addr NOT NULL
    )
    SELECT remote_addr, min(timestamp)::TIMESTAMP AS first_at, max(timestamp)::TIMESTAMP AS last_at,
           count(*) AS requests, {ERRORS_SQL} AS errors, sum(bytes_sent)::BIGINT AS total_bytes_sent
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY remote_addr ORDER BY timestamp) AS nth FROM marked)
    GROUP BY remote_addr, nth"""


def stream_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late-arriving row counts and arrival lag by arrival hour and route."""
    return _stream_in_place(
        ArrivalLagStream(new_namespace(spark, "lag"), BY_DAY),
        spark,
        data_dir,
        "late_logs",
    )


STREAM_ARRIVAL_LAG_SQL = f"""
    SELECT {floor_sql("arrived_at", 3600)} AS hour_start, http_route, count(*) AS late_requests,
           avg(delay) AS avg_delay_seconds, max(delay) AS max_delay_seconds
    FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(timestamp)) / 1e6 AS delay FROM late_logs) GROUP BY ALL"""
