"""Batch runs of the metrics job that populate, append to and repair the metric tables."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from tollbook.interval import ALL_TIME, Interval
from tollbook.jobs.hourly import backfill, replay_schedule, run_hour, run_interval
from tollbook.jobs.late import RouteUpserts, replace_late_hours
from tollbook.jobs.repair import repair_hours
from tollbook.jobs.resumable import ResumableRun
from tollbook.operators.rollups import route_metrics, status_metrics
from tollbook.plans.common import (
    ALL_REQUESTS_SQL,
    HOUR_SQL,
    WINDOW_SQL,
    both_rollups_sql,
    floor_sql,
    log_store,
    new_namespace,
    route_rollup_sql,
    stacked_sql,
    utc,
)
from tollbook.plans.rollups import TIME_RANGE_FILTER_SQL
from tollbook.sinks.catalog import Table
from tollbook.sinks.metric_tables import MetricTables
from tollbook.sources.dataset import (
    access_logs,
    late_logs,
    read_metric_history,
    read_table,
)

_BEFORE_AND_AFTER_NOON = (
    Interval(end=utc("2024-02-29 12:00")),
    Interval(start=utc("2024-02-29 12:00")),
)


def hourly_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both metric tables after a single run at 13:00 on 2024-02-29."""
    namespace = new_namespace(spark, "hourly")
    run_hour(log_store(spark, data_dir), namespace, utc("2024-02-29 13:00"))
    return MetricTables(namespace).read().stacked()


HOURLY_METRICS_JOB_SQL = both_rollups_sql(
    f"({TIME_RANGE_FILTER_SQL})", "'2024-02-29 13:00:00'"
)


def interval_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full log in two runs, split at noon on 2024-02-29, and return both metric tables."""
    namespace = new_namespace(spark, "intervals")
    source = log_store(spark, data_dir)
    for interval in _BEFORE_AND_AFTER_NOON:
        run_interval(source, namespace, interval, interval.end or utc("2024-03-02"))
    return MetricTables(namespace).read().stacked()


INTERVAL_RUNS_SQL = both_rollups_sql(
    processed_at="if(timestamp < '2024-02-29 12:00:00', '2024-02-29 12:00:00', '2024-03-02')"
)


def empty_input_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows read, rows written and the table count after each of three runs. The first covers an outage."""
    namespace = new_namespace(spark, "guard")
    source = log_store(spark, data_dir)
    outage = Interval(utc("2024-02-29 03:00"), utc("2024-02-29 04:00"))
    run_stats = []
    for run_number, interval in enumerate(
        (outage, Interval(end=outage.start), Interval(start=outage.end)), start=1
    ):
        report = run_interval(
            source, namespace, interval, interval.end or utc("2024-03-02")
        )
        run_stats.append(
            (
                run_number,
                *astuple(report),
                len(spark.catalog.listTables(namespace.name)),
            )
        )
    schema = "run int, input_rows bigint, route_rows bigint, status_rows bigint, tables_after int"
    return spark.createDataFrame(run_stats, schema)


EMPTY_INPUT_GUARD_SQL = f"""
    WITH shared_out AS (
        SELECT *, {WINDOW_SQL} AS window_start,
               CASE WHEN timestamp < '2024-02-29 03:00:00' THEN 2
                    WHEN timestamp < '2024-02-29 04:00:00' THEN 1 ELSE 3 END AS run
        FROM access_logs
    )
    SELECT run, count(timestamp) AS input_rows,
           count(DISTINCT (window_start, http_route, hostname)) FILTER (timestamp NOT NULL) AS route_rows,
           count(DISTINCT (window_start, http_route, status_code)) FILTER (timestamp NOT NULL) AS status_rows,
           if(sum(count(timestamp)) OVER (ORDER BY run) > 0, 2, 0) AS tables_after
    FROM (VALUES (1), (2), (3)) runs(run) LEFT JOIN shared_out USING (run) GROUP BY run"""


def scheduled_runs_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay `job_runs` and return both metric tables, with the resulting split, duplicated and missing windows."""
    namespace = new_namespace(spark, "schedule")
    replay_schedule(
        log_store(spark, data_dir), read_table(spark, data_dir, "job_runs"), namespace
    )
    return MetricTables(namespace).read().stacked()


SCHEDULED_RUNS_REPLAY_SQL = both_rollups_sql(
    f"""access_logs JOIN (
        SELECT DISTINCT started_at, {floor_sql("started_at", 1)} AS read_to FROM job_runs WHERE exit_code = 0
    ) ON timestamp >= read_to - INTERVAL 1 HOUR AND timestamp < read_to""",
    "started_at",
)


def metrics_append_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append metrics for the full log to copies of both history tables and return the copies."""
    tables = MetricTables(new_namespace(spark, "history"))
    tables.append(read_metric_history(spark, data_dir))
    run_interval(
        log_store(spark, data_dir), tables.namespace, ALL_TIME, utc("2024-03-02")
    )
    return tables.read().stacked()


METRICS_APPEND_TO_HISTORY_SQL = f"""
    SELECT * REPLACE (window_start::TIMESTAMP AS window_start, window_end::TIMESTAMP AS window_end,
                      processed_at::TIMESTAMP AS processed_at)
    FROM ({stacked_sql("FROM route_history", "FROM status_history")})
    UNION ALL {both_rollups_sql(processed_at="'2024-03-02'")}"""


def metrics_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both metric tables from the full log as if every hourly run had started on schedule."""
    namespace = new_namespace(spark, "backfill")
    backfill(log_store(spark, data_dir), namespace)
    return MetricTables(namespace).read().stacked()


METRICS_BACKFILL_SQL = both_rollups_sql(processed_at=f"{HOUR_SQL} + INTERVAL 1 HOUR")


def metrics_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both metric tables after three resumable runs.

    One run is interrupted between writes and resumed, and another is launched twice.
    """
    namespace = new_namespace(spark, "restart")
    source = log_store(spark, data_dir)
    leap_day = utc("2024-02-29")
    march_start = utc("2024-03-01")

    def create_run(interval: Interval) -> ResumableRun:
        return ResumableRun(
            source, namespace, interval, interval.end or utc("2024-03-02")
        )

    create_run(Interval(end=leap_day)).finish()
    next(create_run(Interval(leap_day, march_start)).writes(), None)
    create_run(Interval(leap_day, march_start)).finish()
    create_run(Interval(start=march_start)).finish()
    create_run(Interval(start=march_start)).finish()
    return MetricTables(namespace).read().stacked()


METRICS_RESTART_AFTER_STOP_SQL = both_rollups_sql(
    processed_at="""CASE WHEN timestamp < '2024-02-29' THEN '2024-02-29'
                         WHEN timestamp < '2024-03-01' THEN '2024-03-01' ELSE '2024-03-02' END"""
)


def metrics_replace_late_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both metric tables from the full log, then recompute hours with late-arriving rows two days later."""
    namespace = new_namespace(spark, "late_hours")
    source = log_store(spark, data_dir)
    ResumableRun(source, namespace, ALL_TIME, utc("2024-03-02")).finish()
    replace_late_hours(source, late_logs(spark, data_dir), namespace, utc("2024-03-04"))
    return MetricTables(namespace).read().stacked()


METRICS_REPLACE_LATE_HOURS_SQL = both_rollups_sql(
    f"(SELECT *, {HOUR_SQL} IN (SELECT {HOUR_SQL} FROM late_logs) AS replaced FROM {ALL_REQUESTS_SQL})",
    "if(replaced, '2024-03-04', '2024-03-02')",
)


def metrics_repair_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the schedule, rebuild hours with incorrect counts on 2024-03-04 and return both metric tables."""
    namespace = new_namespace(spark, "repair")
    source = log_store(spark, data_dir)
    replay_schedule(
        source, read_table(spark, data_dir, "job_runs"), namespace, by_hour=True
    )
    repair_hours(source, namespace, utc("2024-03-04"))
    return MetricTables(namespace).read().stacked()


_WINDOW_HOUR_SQL = floor_sql("window_start", 3600)
METRICS_REPAIR_HOURS_SQL = f"""
    WITH stored AS ({SCHEDULED_RUNS_REPLAY_SQL}),
    rebuilt AS ({both_rollups_sql(processed_at="'2024-03-04'")}),
    wrong AS (
        SELECT {_WINDOW_HOUR_SQL} FROM (SELECT *, 1 AS side FROM stored UNION ALL SELECT *, -1 FROM rebuilt)
        GROUP BY metric_table, window_start, http_route HAVING sum(side * request_count) <> 0
    )
    FROM stored WHERE {_WINDOW_HOUR_SQL} NOT IN (FROM wrong)
    UNION ALL FROM rebuilt WHERE {_WINDOW_HOUR_SQL} IN (FROM wrong)"""


def route_metrics_late_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving rows into the stored route rollup, one batch per arrival day."""
    table = RouteUpserts(new_namespace(spark, "upsert"))
    table.store(access_logs(spark, data_dir))
    table.merge_by_arrival_day(late_logs(spark, data_dir))
    return table.read()


ROUTE_METRICS_LATE_UPSERT_SQL = route_rollup_sql(
    ALL_REQUESTS_SQL, "count(arrived_at) AS late_requests"
)


def ensure_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the status rollup, ensuring its namespace exists both before and after the write."""
    table = Table(new_namespace(spark, "ensured"), "status_metrics")
    table.namespace.ensure()
    table.create(status_metrics(access_logs(spark, data_dir)))
    table.namespace.ensure()
    return table.read()


def sink_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route rollup from a zstd-compressed table created on first write."""
    table = Table(new_namespace(spark, "created"), "route_metrics")
    table.append(route_metrics(access_logs(spark, data_dir)))
    return table.read()


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the route rollups for two consecutive intervals to one table and read it back."""
    table = Table(new_namespace(spark, "appended"), "route_metrics")
    source = log_store(spark, data_dir)
    for interval in _BEFORE_AND_AFTER_NOON:
        table.append(route_metrics(source.read(interval)))
    return table.read()
