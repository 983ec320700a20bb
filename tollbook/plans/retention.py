"""Access log ingestion, validation, archiving, sampling and retention, plus compaction of stored metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tollbook.jobs.ingest import LineLoader, validate_and_roll_up
from tollbook.jobs.maintenance import compact_history, downsample_routes
from tollbook.jobs.retention import RetainedLog
from tollbook.operators import sketches
from tollbook.operators.history import get_latest_attempts
from tollbook.operators.traffic import sample_keeping_errors
from tollbook.plans.common import (
    ALL_REQUESTS_SQL,
    BYTE_MEASURES_SQL,
    DAY_SQL,
    HOUR_SQL,
    IS_USABLE_SQL,
    WINDOW_BOUNDS_SQL,
    latest_attempts_sql,
    new_namespace,
    stacked_sql,
)
from tollbook.schema import LOG_COLUMNS
from tollbook.sinks.archive import LogArchive
from tollbook.sinks.catalog import Table
from tollbook.sources.dataset import (
    access_logs,
    late_logs,
    read_metric_history,
    read_table,
)
from tollbook.workspace import generate_scratch_path


def log_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate collector lines, returning each line's parse verdict and request fields."""
    loader = LineLoader(new_namespace(spark, "ingest"))
    loader.load(read_table(spark, data_dir, "log_lines"))
    return loader.verdicts()


# Regex that a JSON field's value must match, keyed by data type.
_JSON_FIELD_PATTERNS = {
    "timestamp": r"\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)",
    "string": "(?s).*",
    "int": r"-?\d+",
    "bigint": r"-?\d+",
    "double": r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?",
}
_TYPED_MEMBERS_SQL = ", ".join(
    f"""CASE WHEN regexp_full_match(entry ->> '{name}', '{_JSON_FIELD_PATTERNS[dtype]}')
        THEN TRY_CAST(entry ->> '{name}' AS {dtype.replace("timestamp", "timestamptz")})::{dtype} END AS {name}"""
    for name, dtype in LOG_COLUMNS.items()
)
PARSED_LINES_SQL = f"""
    SELECT line_id, entry, {_TYPED_MEMBERS_SQL}
    FROM (SELECT DISTINCT line_id, CASE WHEN json_type(TRY_CAST(line AS JSON)) = 'OBJECT' THEN line END AS entry
          FROM log_lines)"""
LOG_LINES_INGEST_SQL = f"""
    SELECT line_id,
           CASE WHEN entry IS NULL THEN 'malformed'
                WHEN timestamp IS NULL THEN 'bad_timestamp'
                WHEN (entry ->> 'status_code') NOT NULL AND status_code IS NULL
                  OR (entry ->> 'bytes_sent') NOT NULL AND bytes_sent IS NULL
                  OR (entry ->> 'bytes_received') NOT NULL AND bytes_received IS NULL
                  OR (entry ->> 'response_time_ms') NOT NULL AND isfinite(response_time_ms) IS NOT TRUE
                THEN 'bad_number' ELSE 'ok' END AS verdict,
           {", ".join(f"if(verdict = 'ok', {name}, NULL) AS {name}" for name in LOG_COLUMNS)}
    FROM ({PARSED_LINES_SQL})"""


def validated_route_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the route rollup over valid requests. Invalid requests are counted and quarantined."""
    return validate_and_roll_up(
        access_logs(spark, data_dir), new_namespace(spark, "validated")
    )


VALIDATED_ROUTE_METRICS_SQL = f"""
    SELECT http_route, hostname, count(*) FILTER (accepted) AS request_count,
           avg(response_time_ms) FILTER (accepted) AS avg_response_time_ms,
           min(response_time_ms) FILTER (accepted) AS min_response_time_ms,
           max(response_time_ms) FILTER (accepted) AS max_response_time_ms,
           (sum(bytes_sent) FILTER (accepted))::BIGINT AS total_bytes_sent,
           (sum(bytes_received) FILTER (accepted))::BIGINT AS total_bytes_received,
           {WINDOW_BOUNDS_SQL}, count(*) FILTER (NOT accepted) AS rejected_count
    FROM (SELECT *, (status_code BETWEEN 100 AND 599 AND {IS_USABLE_SQL}
                     AND bytes_sent >= 0 AND bytes_received >= 0) IS NOT FALSE AS accepted
          FROM access_logs)
    GROUP BY ALL"""


def log_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the access log, then its late-arriving rows, and return the archive's hourly summary."""
    archive = LogArchive(spark, generate_scratch_path(spark, "archive"))
    archive.add(access_logs(spark, data_dir))
    archive.add(late_logs(spark, data_dir))
    return archive.listing()


LOG_ARCHIVE_BY_DAY_SQL = f"""
    SELECT {DAY_SQL} AS day, {HOUR_SQL} AS hour_start, count(*) AS row_count,
           min(timestamp)::TIMESTAMP AS first_at, max(timestamp)::TIMESTAMP AS last_at, {BYTE_MEASURES_SQL}
    FROM {ALL_REQUESTS_SQL} GROUP BY ALL"""


def metrics_history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact both history tables to one row per window and key, dropping superseded attempts."""
    return compact_history(
        read_metric_history(spark, data_dir), new_namespace(spark, "compacted")
    ).stacked()


_MERGED_MEASURES_SQL = """
    sum(request_count)::BIGINT AS request_count,
    sum(avg_response_time_ms * request_count)
        / nullif(sum(request_count) FILTER (avg_response_time_ms NOT NULL), 0) AS avg_response_time_ms,
    min(min_response_time_ms) AS min_response_time_ms, max(max_response_time_ms) AS max_response_time_ms,
    sum(total_bytes_sent)::BIGINT AS total_bytes_sent,
    sum(total_bytes_received)::BIGINT AS total_bytes_received"""
_MERGED_TIMES_SQL = """
    window_start::TIMESTAMP AS window_start, max(window_end)::TIMESTAMP AS window_end,
    max(processed_at)::TIMESTAMP AS processed_at"""
METRICS_HISTORY_COMPACTION_SQL = stacked_sql(
    f"""SELECT http_route, hostname, {_MERGED_MEASURES_SQL}, {_MERGED_TIMES_SQL}
        FROM {latest_attempts_sql("route_history")} GROUP BY ALL""",
    f"""SELECT http_route, status_code, sum(count)::BIGINT AS count, {_MERGED_TIMES_SQL}
        FROM {latest_attempts_sql("status_history")} GROUP BY ALL""",
)


def route_history_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample stored route metrics to hourly and daily grains for long-term retention."""
    route_history_df = get_latest_attempts(read_table(spark, data_dir, "route_history"))
    return downsample_routes(route_history_df, new_namespace(spark, "downsampled"))


ROUTE_HISTORY_DOWNSAMPLE_SQL = " UNION ALL ".join(
    f"""
    SELECT '{grain}' AS grain, date_trunc('{grain}', window_start)::TIMESTAMP AS period_start,
           http_route, hostname, {_MERGED_MEASURES_SQL}
    FROM {latest_attempts_sql("route_history")} GROUP BY ALL"""
    for grain in ("hour", "day")
)


def log_sample_keep_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return all server errors plus a weighted 10% sample of the remaining requests."""
    return _write_and_read_back(
        "sampled_requests", sample_keeping_errors(access_logs(spark, data_dir))
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles per route using only stored hourly sketches."""
    sketches_df = _write_and_read_back(
        "latency_summaries", sketches.latency_summaries(access_logs(spark, data_dir))
    )
    return sketches.daily_percentiles(sketches_df)


def approx_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly, daily and overall distinct visitors per route using only stored hourly sketches."""
    sketches_df = _write_and_read_back(
        "visitor_summaries", sketches.visitor_summaries(access_logs(spark, data_dir))
    )
    return sketches.estimate_distinct_visitors(sketches_df)


def _write_and_read_back(table_name: str, df: DataFrame) -> DataFrame:
    table = Table(new_namespace(df.sparkSession, table_name), table_name)
    table.create(df)
    return table.read()


def log_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enforce retention on 2024-03-01 and 2024-03-02 and return the stored log.

    Rows are masked after one day and deleted after 30 days.
    """
    retained_log = RetainedLog(new_namespace(spark, "retention"))
    retained_log.add(access_logs(spark, data_dir))
    for run_date in (date(2024, 3, 1), date(2024, 3, 2)):
        retained_log.enforce(run_date)
    return retained_log.read()


LOG_RETENTION_JOB_SQL = rf"""
    WITH aged AS (
        SELECT *, DATE '2024-03-02' - {DAY_SQL} AS age, split(remote_addr, '.') AS numbers,
               8 - len(regexp_extract_all(remote_addr, '[^:]+')) AS omitted,
               remote_addr.lower().regexp_replace('^::', '<::').regexp_replace('::\z', '::>')
                   .regexp_replace('::', if(omitted > 0, ':' || repeat('0:', omitted), '::'))
                   .replace('<:', '').replace(':>', '') AS whole,
               CASE WHEN len(numbers) = 4 AND list_has_all([n::VARCHAR FOR n IN range(256)], numbers)
                    THEN array_to_string(numbers[:3], '.') || '.0'
                    WHEN regexp_full_match(whole, '([0-9a-f]{{1,4}}:){{7}}[0-9a-f]{{1,4}}')
                    THEN array_to_string([printf('%x', ('0x' || g)::INT) FOR g IN split(whole, ':')[:3]], ':') || '::'
               END AS network
        FROM access_logs
    )
    SELECT * EXCLUDE (age, numbers, omitted, whole, network) REPLACE (
        timestamp::TIMESTAMP AS timestamp, if(age > 1, regexp_extract(path, '^[^?#]*'), path) AS path,
        if(age > 1, NULL, user_agent) AS user_agent, if(age > 1, network, remote_addr) AS remote_addr
    )
    FROM aged WHERE age <= 30"""
