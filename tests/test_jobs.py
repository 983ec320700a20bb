from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.compare import assert_same_rows, to_sorted_rows
from tests.rows import at, create_dataframe, request
from tollbook.interval import ALL_TIME, Interval
from tollbook.jobs.hourly import (
    RunReport,
    backfill,
    compute_rollups,
    run_hour,
    run_interval,
)
from tollbook.jobs.ingest import validate_and_roll_up
from tollbook.jobs.late import RouteUpserts, replace_late_hours
from tollbook.jobs.maintenance import compact_history, downsample_routes
from tollbook.jobs.repair import repair_hours
from tollbook.jobs.resumable import ResumableRun
from tollbook.operators.history import compact
from tollbook.operators.rollups import Rollups, route_metrics, status_metrics
from tollbook.schema import LATE_LOG_COLUMNS, LOG_COLUMNS
from tollbook.sinks.catalog import Table
from tollbook.sinks.incremental import Batch
from tollbook.sinks.metric_tables import MetricTables
from tollbook.sinks.partitioned import BY_DAY
from tollbook.sources.dataset import access_logs, late_logs, read_metric_history
from tollbook.sources.logs import DataFrameLogSource
from tollbook.workspace import get_shared_dir

REQUESTS = [
    request("00:10"),
    request("00:11", status_code=500),
    request("01:00"),
    request("02:59", None),
]


class UnreachableLog:
    def read(self, interval=ALL_TIME):
        raise ConnectionError


@pytest.fixture
def source(spark):
    return DataFrameLogSource(create_dataframe(spark, REQUESTS))


def assert_no_double_counting(namespace, logs):
    stored = MetricTables(namespace).read().stacked().drop("processed_at")
    assert_same_rows(
        stored, Rollups(route_metrics(logs), status_metrics(logs)).stacked()
    )


def list_data_files(namespace) -> set[str]:
    return {
        file for table in MetricTables(namespace).read() for file in table.inputFiles()
    }


def test_run_hour_reports_row_counts_and_matches_history_schema(
    spark, source, namespace, small_data
):
    assert run_hour(source, namespace, at("01:00")) == RunReport(
        input_rows=2, route_rows=1, status_rows=2
    )
    for written, history in zip(
        MetricTables(namespace).read(),
        read_metric_history(spark, small_data),
        strict=True,
    ):
        assert written.dtypes == history.dtypes
        assert set(to_sorted_rows(written.select("processed_at"))) == {(at("01:00"),)}


def test_empty_hour_creates_namespace_but_no_tables(spark, source, namespace):
    assert run_hour(source, namespace, at("09:00")) == RunReport()
    assert spark.catalog.listTables(namespace.name) == []
    assert MetricTables(namespace).read().stacked().isEmpty()


def test_read_failure_raises_and_writes_nothing(spark, namespace):
    with pytest.raises(ConnectionError):
        run_hour(UnreachableLog(), namespace, at("01:00"))
    with pytest.raises(ValueError, match="user_agent"):
        run_hour(
            DataFrameLogSource(create_dataframe(spark, REQUESTS).drop("user_agent")),
            namespace,
            at("01:00"),
        )
    assert spark.catalog.listTables(namespace.name) == []


def test_overlapping_backfills_followed_by_hourly_run_do_not_double_count(
    source, namespace
):
    backfill(source, namespace, Interval(end=at("01:00")))
    backfill(source, namespace, Interval(at("00:00"), at("02:00")))
    run_hour(source, namespace, at("03:00"))
    assert_no_double_counting(namespace, source.rows)


def test_backfill_rejects_partial_hours_and_append_only_tables(source, namespace):
    with pytest.raises(ValueError, match="whole UTC hour"):
        backfill(source, namespace, Interval(at("00:30")))
    run_interval(source, namespace, ALL_TIME, at("03:00"))
    with pytest.raises(ValueError, match="not partitioned by hour"):
        backfill(source, namespace)


def test_restart_runs_only_pending_writes_and_is_noop_once_complete(source, namespace):
    next(ResumableRun(source, namespace, ALL_TIME, at("03:00")).writes())
    assert not MetricTables(namespace).status.exists()
    assert ResumableRun(source, namespace, ALL_TIME, at("03:00")).finish() == RunReport(
        4, 0, 4
    )
    files_before = list_data_files(namespace)
    assert (
        ResumableRun(UnreachableLog(), namespace, ALL_TIME, at("03:00")).finish()
        == RunReport()
    )
    assert list_data_files(namespace) == files_before
    assert_no_double_counting(namespace, source.rows)


def test_restart_keeps_tables_consistent_after_new_rows_arrive(
    spark, source, namespace
):
    next(ResumableRun(source, namespace, ALL_TIME, at("03:00")).writes())
    updated_source = DataFrameLogSource(
        create_dataframe(spark, [*REQUESTS, request("00:12")])
    )
    ResumableRun(updated_source, namespace, ALL_TIME, at("03:00")).finish()
    assert_no_double_counting(namespace, updated_source.rows)


def test_restart_does_not_duplicate_completed_but_unrecorded_write(
    source, namespace, monkeypatch
):
    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "append", simulate_crash)
        ResumableRun(source, namespace, ALL_TIME, at("03:00")).finish()
    ResumableRun(source, namespace, ALL_TIME, at("03:00")).finish()
    assert_no_double_counting(namespace, source.rows)


def test_replace_late_hours_is_idempotent_and_preserves_other_partitions(
    spark, source, namespace
):
    backfill(source, namespace)
    unaffected_files = {
        file for file in list_data_files(namespace) if "2024-01-01T00" not in file
    }
    late = create_dataframe(
        spark, [request("00:10", response_time_ms=9.0), request("05:00")]
    )
    for _ in range(2):
        assert replace_late_hours(source, late, namespace, at("09:00")).input_rows == 4
        assert_no_double_counting(namespace, source.rows.union(late))
    assert unaffected_files < list_data_files(namespace)


def test_repair_rebuilds_duplicated_and_missing_hours_and_is_idempotent(
    source, namespace
):
    backfill(source, namespace, Interval(end=at("02:00")))
    run_hour(source, namespace, at("01:00"))
    unaffected_files = {
        file for file in list_data_files(namespace) if "2024-01-01T01" in file
    }
    assert repair_hours(source, namespace, at("09:00")) == RunReport(
        input_rows=3, route_rows=2, status_rows=3
    )
    assert_no_double_counting(namespace, source.rows)
    assert unaffected_files and unaffected_files < list_data_files(namespace)
    assert repair_hours(source, namespace, at("10:00")) == RunReport()


def test_repair_preserves_hours_past_log_retention(spark, source, namespace):
    backfill(source, namespace)
    assert (
        repair_hours(
            DataFrameLogSource(create_dataframe(spark, REQUESTS[2:])),
            namespace,
            at("09:00"),
        )
        == RunReport()
    )
    assert_no_double_counting(namespace, source.rows)


def test_upserts_are_idempotent_and_independent_of_batch_boundaries(spark, namespace):
    rows = awkward.requests(Random(2), 200)
    table = RouteUpserts(namespace)
    table.store(create_dataframe(spark, rows[:100]))
    for batch_id, late_rows in [
        (3, rows[100:103]),
        (3, rows[100:103]),
        (2, []),
        (1, rows[103:]),
    ]:
        table.merge(Batch("late", batch_id), create_dataframe(spark, late_rows))
    with pytest.raises(ValueError, match="does not repeat"):
        table.merge(Batch("late", 3), create_dataframe(spark, rows[:3]))
    assert_same_rows(
        table.read().drop("late_requests"), route_metrics(create_dataframe(spark, rows))
    )
    assert table.read().agg(F.sum("late_requests")).first()[0] == len(rows) - 100


def test_merge_by_arrival_day_handles_partial_days_out_of_order_batches_and_replays(
    spark, namespace, medium_data
):
    on_time = access_logs(spark, medium_data)
    late = late_logs(spark, medium_data)
    noon = at("2024-02-29 12:00")
    evening = at("2024-02-29 18:00")
    table = RouteUpserts(namespace, grain=BY_DAY)
    table.store(on_time)
    for interval in (
        Interval(noon, evening),
        Interval(end=noon),
        Interval(noon, evening),
        ALL_TIME,
    ):
        table.merge_by_arrival_day(late.filter(interval.holds("arrived_at")))
    assert_same_rows(
        table.read().drop("late_requests"),
        route_metrics(on_time.unionByName(late.drop("arrived_at"))),
    )
    assert table.read().agg(F.sum("late_requests")).first()[0] == late.count()


def test_merge_rejects_entire_batch_with_overlapping_or_null_arrival_times(
    spark, namespace
):
    def make_late_logs(*times):
        return create_dataframe(
            spark,
            (request("00:00", arrived_at=time and at(time)) for time in times),
            LATE_LOG_COLUMNS,
        )

    table = RouteUpserts(namespace)
    table.merge_by_arrival_day(make_late_logs("02:00", "04:00", "2024-01-02 01:00"))
    assert len(table.table.applied("arrivals")) == 2
    for ambiguous_batch in (
        make_late_logs("01:00", "03:00"),
        make_late_logs("05:00", None),
    ):
        with pytest.raises(ValueError, match="does not repeat|no time of arrival"):
            table.merge_by_arrival_day(ambiguous_batch)
    assert_same_rows(table.read().select("request_count"), [(3,)])


def test_finished_jobs_leave_no_checkpoints(spark, source, namespace):
    def list_checkpoints() -> set[Path]:
        return set(Path(urlparse(get_shared_dir(spark)).path).glob("**/rdd-*"))

    checkpoints_before = list_checkpoints()
    backfill(source, namespace)
    run_hour(source, namespace, at("01:00"))
    ResumableRun(source, namespace, ALL_TIME, at("09:00")).finish()
    RouteUpserts(namespace, "upserted").store(source.read())
    assert list_checkpoints() == checkpoints_before


def test_compaction_is_idempotent(spark, namespace, awkward_data):
    compacted = compact_history(read_metric_history(spark, awkward_data), namespace)
    assert_same_rows(compact(compacted).stacked(), compacted.stacked(), tolerance=0)


def test_daily_mean_includes_hours_with_zero_total_weight(spark, namespace):
    def make_history_row(time, request_count, mean):
        row = {"window_start": at(time), "processed_at": at("05:00")}
        return row | {"request_count": request_count, "avg_response_time_ms": mean}

    rows = [
        make_history_row("00:00", 1, 9.0),
        make_history_row("00:05", -1, 1.0),
        make_history_row("01:00", 2, 3.0),
    ]
    means = downsample_routes(
        create_dataframe(spark, rows, awkward.ROUTE_HISTORY_COLUMNS), namespace
    )
    assert_same_rows(
        means.select("grain", "avg_response_time_ms"),
        [("hour", None), ("hour", 3.0), ("day", 7.0)],
    )


def test_both_rollups_survive_source_corruption_and_cache_clearing(
    spark, source, tmp_path
):
    source.rows.write.parquet(f"{tmp_path}/log")
    rollups, _ = compute_rollups(spark.read.parquet(f"{tmp_path}/log"))
    for file in tmp_path.glob("log/*.parquet"):
        file.write_text("made unreadable for this test")
    spark.catalog.clearCache()
    assert_same_rows(rollups.route_metrics, route_metrics(source.rows))
    assert_same_rows(rollups.status_metrics, status_metrics(source.rows))


def test_invalid_requests_are_quarantined_with_all_columns_and_violated_rules(
    spark, namespace
):
    invalid = [
        request("00:00", status_code=0, bytes_sent=-1),
        request("00:01", response_time_ms=float("nan")),
    ]
    metrics = validate_and_roll_up(
        create_dataframe(spark, [*invalid, request("00:02", status_code=None)]),
        namespace,
    )
    assert_same_rows(metrics.select("request_count", "rejected_count"), [(1, 2)])
    quarantine = Table(namespace, "quarantined_requests").read()
    assert_same_rows(quarantine.select(*LOG_COLUMNS), create_dataframe(spark, invalid))
    expected_rules = [
        (["status_out_of_range", "negative_bytes_sent"],),
        (["non_finite_latency"],),
    ]
    assert_same_rows(quarantine.select("broken_rules"), expected_rules)
