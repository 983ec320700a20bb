"""Streaming tests for out-of-order data, restarts and replayed batches."""

import os
import time
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_same_rows, to_sorted_rows
from tests.rows import at, create_dataframe, request
from tollbook.functions.clock import WINDOW
from tollbook.operators.reliability import find_alert_transitions, error_windows
from tollbook.plans import streams
from tollbook.schema import LATE_LOG_COLUMNS, LINE_COLUMNS
from tollbook.sinks.incremental import Batch
from tollbook.sinks.partitioned import BY_DAY, BY_HOUR
from tollbook.sources.dataset import read_table
from tollbook.streaming.activity import SessionStream, SilenceStream
from tollbook.streaming.alerts import AlertStream
from tollbook.streaming.lag import ArrivalLagStream
from tollbook.streaming.metrics import (
    LateStatusStream,
    LineStatusStream,
    MetricsStream,
    SlidingTrafficStream,
)
from tollbook.streaming.runner import file_stream, replay
from tollbook.workspace import generate_scratch_path


def feed(job, spark, batch_id, rows):
    job.apply(Batch("test", batch_id), create_dataframe(spark, rows, job.input_columns))


def errors(timestamp, count=3):
    return [request(timestamp, status_code=500)] * count


def corrupt_partition(table, partition: str) -> None:
    """Corrupt a partition's files so that any attempt to read them fails."""
    files = table.read_partitions([partition]).inputFiles()
    assert files
    for file in files:
        Path(urlparse(file).path).write_text("made unreadable for this test")


@pytest.mark.parametrize(
    ("job", "grain", "table", "sql"),
    [
        (AlertStream, BY_HOUR, "access_logs", streams.STREAM_ROUTE_ALERT_STATES_SQL),
        (SessionStream, BY_HOUR, "access_logs", streams.STREAM_VISITOR_SESSIONS_SQL),
        (SilenceStream, BY_HOUR, "access_logs", streams.STREAM_SILENT_ROUTES_SQL),
        (SilenceStream, BY_DAY, "access_logs", streams.STREAM_SILENT_ROUTES_SQL),
        (
            SlidingTrafficStream,
            BY_DAY,
            "access_logs",
            streams.STREAM_SLIDING_ROUTE_TRAFFIC_SQL,
        ),
        (
            LineStatusStream,
            BY_DAY,
            "log_lines",
            streams.STREAM_LINES_TO_STATUS_METRICS_SQL,
        ),
        (ArrivalLagStream, BY_DAY, "late_logs", streams.STREAM_ARRIVAL_LAG_SQL),
    ],
    ids=[
        "alerts",
        "sessions",
        "silences by hour",
        "silences by day",
        "sliding traffic",
        "lines",
        "arrival lag",
    ],
)
def test_randomly_split_batches_match_reference_sql(
    spark, namespace, awkward_data, job, grain, table, sql
):
    batches = read_table(spark, awkward_data, table).randomSplit(
        [0.1, 0.3, 0.6], seed=3
    )
    assert_matches_sql(replay(job(namespace, grain), spark, batches), awkward_data, sql)


@pytest.mark.parametrize(
    ("query", "streamed"),
    [
        (streams.stream_metrics_job, "access_logs"),
        (streams.stream_route_alert_states, "access_logs"),
        (streams.stream_lines_to_status_metrics, "log_lines"),
        (streams.stream_status_late_updates, "late_logs"),
    ],
)
def test_multi_file_table_is_fully_processed_across_restart(
    spark, awkward_data, tmp_path, query, streamed
):
    for table in {"access_logs", streamed}:
        read_table(spark, awkward_data, table).repartition(5).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    for month_offset, file in enumerate(tmp_path.glob("*/*.parquet")):
        os.utime(file, (0, 1_600_000_000 + month_offset * 2_600_000))
    assert_matches_sql(
        query(spark, str(tmp_path)),
        awkward_data,
        getattr(streams, f"{query.__name__.upper()}_SQL"),
    )


def test_new_file_with_year_old_mtime_is_processed_after_restart(
    spark, namespace, tmp_path
):
    landing_dir = tmp_path / "in"
    job = SlidingTrafficStream(namespace, span=WINDOW)
    for age_in_days in (0, 365):
        existing_files = set(landing_dir.glob("*.parquet"))
        create_dataframe(spark, [request("00:00")]).write.parquet(
            str(landing_dir), mode="append"
        )
        for file in set(landing_dir.glob("*.parquet")) - existing_files:
            os.utime(file, (0, time.time() - age_in_days * 86400))
        job.drain(file_stream(spark, str(landing_dir)), f"{tmp_path}/state")
    assert_same_rows(job.result().select("request_count"), [(2,)])


def test_step_processes_only_one_micro_batch(spark, namespace):
    base_dir = generate_scratch_path(spark, "stream")
    job = SlidingTrafficStream(namespace, span=WINDOW)
    for _ in range(2):
        create_dataframe(spark, [request("00:00")]).coalesce(1).write.parquet(
            f"{base_dir}/in", mode="append"
        )
    job.step(file_stream(spark, f"{base_dir}/in", batch_files=1), f"{base_dir}/state")
    assert_same_rows(job.result().select("request_count"), [(1,)])


def test_metrics_stream_is_exactly_once_after_crash_between_table_writes(
    spark, namespace, awkward_data, monkeypatch
):
    def simulate_crash(*_):
        raise InterruptedError

    base_dir = generate_scratch_path(spark, "stream")
    read_table(spark, awkward_data, "access_logs").write.parquet(f"{base_dir}/in")
    failing_job = MetricsStream(namespace)
    monkeypatch.setattr(failing_job.status, "merge", simulate_crash)
    with pytest.raises(StreamingQueryException):
        failing_job.start(
            file_stream(spark, f"{base_dir}/in"), f"{base_dir}/state"
        ).awaitTermination()
    assert not failing_job.route.read().isEmpty()

    restarted_job = MetricsStream(namespace)
    restarted_job.start(
        file_stream(spark, f"{base_dir}/in"), f"{base_dir}/state"
    ).awaitTermination()
    assert_matches_sql(
        restarted_job.result(), awkward_data, streams.STREAM_METRICS_JOB_SQL
    )


def test_arrival_lag_recovers_from_crash_between_write_and_commit(spark, namespace):
    class FailingStream(ArrivalLagStream):
        def apply(self, batch, rows):
            super().apply(batch, rows)
            raise InterruptedError

    def ingest(job, *arrival_times):
        batch_df = create_dataframe(
            spark,
            (
                request("00:00", None, arrived_at=at(arrival_time))
                for arrival_time in arrival_times
            ),
            job.input_columns,
        )
        batch_df.write.parquet(f"{base_dir}/in", mode="append")
        job.drain(
            file_stream(spark, f"{base_dir}/in", job.input_columns), f"{base_dir}/state"
        )

    base_dir = generate_scratch_path(spark, "stream")
    job = ArrivalLagStream(namespace)
    with pytest.raises(StreamingQueryException):
        ingest(FailingStream(namespace), "01:00")
    ingest(job, "01:30", "20:00")
    expected = [
        (at("01:00"), None, 2, 4500.0, 5400.0),
        (at("20:00"), None, 1, 72000.0, 72000.0),
    ]
    assert_same_rows(job.result(), expected)


def test_late_request_merges_two_sessions_even_if_one_ends_hours_later(
    spark, namespace
):
    job = SessionStream(namespace)
    feed(
        job,
        spark,
        0,
        map(request, ["00:50", "01:50", "02:20", "02:50", "03:20", "03:50", "04:20"]),
    )
    assert job.result().count() == 2
    feed(job, spark, 1, [request("01:20")])
    assert_same_rows(job.result(), [("192.0.2.1", at("00:50"), at("04:20"), 8, 0, 8)])


def test_epoch_timestamp_does_not_scan_intervening_session_partitions(spark, namespace):
    job = SessionStream(namespace)
    feed(job, spark, 0, map(request, ["00:10", "09:10"]))
    corrupt_partition(job.sessions, "2024-01-01T00")
    feed(job, spark, 1, map(request, ["1970-01-01", "09:20"]))
    assert_same_rows(
        job.sessions.read_partitions(["1970-01-01T00", "2024-01-01T09"]).select(
            "requests"
        ),
        [(1,), (2,)],
    )


def test_exact_one_hour_gap_is_not_reported_and_null_routes_advance_event_time(
    spark, namespace
):
    job = SilenceStream(namespace)
    feed(
        job,
        spark,
        0,
        [
            request("00:00"),
            request("01:00"),
            request("02:00:00.5"),
            request("04:00", None),
        ],
    )
    expected = [
        ("a", at("01:00"), at("02:00:00.5"), 3600),
        ("a", at("02:00:00.5"), None, 7199),
    ]
    assert_same_rows(job.result(), expected)


def test_alert_state_survives_restarts_and_late_rows_retract_transitions(
    spark, namespace
):
    def restart_and_process_batch(batch_id, rows):
        job = AlertStream(namespace)
        feed(job, spark, batch_id, rows)
        return to_sorted_rows(job.result().select("window_start", "state"))

    fired = (at("00:00"), "firing")
    cleared = (at("07:00"), "ok")
    assert restart_and_process_batch(
        0, [*errors("00:00"), request("01:00"), request("02:00")]
    ) == [fired]
    assert restart_and_process_batch(1, [request("07:00")]) == [fired, cleared]
    assert restart_and_process_batch(2, errors("03:00", count=1)) == [fired]
    assert restart_and_process_batch(3, [request("00:01")] * 13) == []


def test_in_order_alert_batch_does_not_scan_old_partitions(spark, namespace):
    job = AlertStream(namespace)
    feed(
        job,
        spark,
        0,
        [
            *errors("00:00"),
            *map(request, ["00:05", "00:10", "00:15"]),
            *errors("08:55"),
        ],
    )
    for table in (job.windows, job.changes):
        corrupt_partition(table, "2024-01-01T00")
    feed(
        job,
        spark,
        1,
        [
            *errors("08:56"),
            *map(request, ["09:00", "09:05", "09:10"]),
            request("09:10", "new"),
        ],
    )
    feed(job, spark, 2, errors("09:15"))
    recent_transitions = job.changes.read_partitions(["2024-01-01T09"]).select(
        "window_start", "state"
    )
    assert_same_rows(recent_transitions, [(at("09:10"), "ok"), (at("09:15"), "firing")])


def test_alerts_match_full_recompute_after_each_batch_despite_crashes_between_table_writes(
    spark, namespace, monkeypatch
):
    def simulate_crash(*_):
        raise InterruptedError

    rng, processed_rows = Random(4), []
    for batch_id in range(5):
        window_route_keys = [
            (at("00:00") + rng.randrange(14) * WINDOW, f"r{rng.randrange(150)}")
            for _ in range(600)
        ]
        status_counts = rng.choices(
            [(500, 3), (500, 1), (200, 1), (200, 14)],
            [3, 1, 6, 3],
            k=len(window_route_keys),
        )
        rows = [
            request(*key, status_code=code)
            for key, (code, n) in zip(window_route_keys, status_counts)
            for _ in range(n)
        ]
        if batch_id in (2, 3):
            failing_job = AlertStream(namespace)
            monkeypatch.setattr(
                failing_job.changes if batch_id == 2 else failing_job.last_alerts,
                "rewrite",
                simulate_crash,
            )
            with pytest.raises(InterruptedError):
                feed(failing_job, spark, batch_id, rows)
        feed(AlertStream(namespace), spark, batch_id, rows)
        processed_rows += rows
        assert_same_rows(
            AlertStream(namespace).result(),
            find_alert_transitions(
                error_windows(create_dataframe(spark, processed_rows))
            ),
        )


def test_replaying_log_lines_is_idempotent(spark, namespace):
    # Synthetic log lines; the second is intentionally malformed.
    lines = ['{"timestamp":"2024-01-01T00:00:00Z"}', "{"]
    rows = [
        dict(zip(LINE_COLUMNS, (n, at("00:00"), line))) for n, line in enumerate(lines)
    ]
    job = LineStatusStream(namespace)
    for batch_id in (0, 0, 1):
        feed(job, spark, batch_id, rows)
    assert_same_rows(job.result().select("count"), [(1,)])
    assert_same_rows(job.quarantine.read().select("line_id", "line"), [(1, "{")])


def test_grace_period_starts_at_window_end(spark, namespace):
    job = LateStatusStream(namespace)
    job.store(create_dataframe(spark, [request("00:00")]))
    within_grace_row, too_late_row = (
        request("00:01", arrived_at=at(arrival_time))
        for arrival_time in ("06:05", "06:05:00.000001")
    )
    for _ in range(2):
        feed(job, spark, 0, [within_grace_row, too_late_row])
    assert_same_rows(job.result().select("count", "late_count"), [(2, 1)])
    assert_same_rows(
        job.too_late.read().drop("batch"),
        create_dataframe(spark, [too_late_row], LATE_LOG_COLUMNS),
    )


def test_late_row_with_null_arrival_time_goes_to_side_output(spark, namespace):
    job = LateStatusStream(namespace)
    feed(job, spark, 0, [request("00:01", arrived_at=None)])
    assert (job.result().count(), job.too_late.read().count()) == (0, 1)


def test_store_rejects_reused_load_name_with_different_rows(spark, namespace):
    job = LateStatusStream(namespace)
    for _ in range(2):
        job.store(create_dataframe(spark, [request("00:00")]))
    with pytest.raises(ValueError, match="does not repeat"):
        job.store(create_dataframe(spark, [request("00:00")] * 2))
    assert_same_rows(job.result().select("count"), [(1,)])
