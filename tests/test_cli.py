import json
import re
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameReader

from tests.compare import assert_same_rows
from tests.rows import at, create_dataframe, request
from tollbook.cli import main
from tollbook.plans.common import new_namespace
from tollbook.plans.directory import discover_queries
from tollbook.schema import LATE_LOG_COLUMNS
from tollbook.sinks.catalog import Table


@pytest.fixture
def log_folder(spark, tmp_path) -> str:
    folder = f"{tmp_path}/access_logs.parquet"
    create_dataframe(
        spark, [request("00:10"), request("00:11", status_code=404), request("01:00")]
    ).write.parquet(folder)
    return folder


@pytest.fixture
def late_folder(spark, tmp_path) -> str:
    late_rows = [request("00:12", arrived_at=at(time)) for time in ("02:00", "03:00")]
    create_dataframe(spark, late_rows, LATE_LOG_COLUMNS).write.option(
        "maxRecordsPerFile", 1
    ).parquet(f"{tmp_path}/late")
    return f"{tmp_path}/late"


@pytest.fixture
def target(namespace) -> list[str]:
    return ["--namespace", namespace.name, "--location", namespace.location]


def test_resumable_hourly_run_prints_report_and_can_be_retried(
    log_folder, target, capsys
):
    command = [
        "hourly",
        "--parquet",
        log_folder,
        *target,
        "--run-time",
        "2024-01-01T02:00+01:00",
        "--resumable",
    ]
    assert [main(command), main(command)] == [0, 0]
    first_report, retry_report = map(json.loads, capsys.readouterr().out.splitlines())
    assert first_report == {"input_rows": 2, "route_rows": 1, "status_rows": 2}
    assert not any(retry_report.values())


def test_failure_returns_exit_code_one(target):
    assert main(["hourly", "--jdbc-url", "jdbc:derby:memory:absent", *target]) == 1


def test_check_fails_until_tables_are_repaired(log_folder, target):
    source_args = ["--parquet", log_folder]
    assert main(["backfill", *source_args, *target, "--end", "2024-01-01T01:00"]) == 0
    assert [
        main([command, *source_args, *target])
        for command in ("check", "repair", "check")
    ] == [1, 0, 0]


def test_second_rebuild_in_same_hour_is_not_treated_as_retry(
    spark, log_folder, target, namespace
):
    source_args = ["--parquet", log_folder]
    assert (
        main(
            [
                "repair",
                *source_args,
                *target,
                "--end",
                "2024-01-01T01:00",
                "--run-time",
                "2024-01-01T09:10",
            ]
        )
        == 0
    )
    assert (
        main(["repair", *source_args, *target, "--run-time", "2024-01-01T09:20"]) == 0
    )
    destination = new_namespace(spark, "copy")
    namespace_args = [
        "--history",
        namespace.name,
        "--namespace",
        destination.name,
        "--location",
        destination.location,
    ]
    assert [
        main([command, *namespace_args]) for command in ("compact", "downsample")
    ] == [1, 0]
    assert_same_rows(
        Table(destination, "route_metrics_daily").read().select("request_count"), [(3,)]
    )


def test_archive_can_be_used_as_log_source(log_folder, target, tmp_path):
    assert (
        main(["archive", "--parquet", log_folder, "--folder", f"{tmp_path}/archive"])
        == 0
    )
    assert main(["backfill", "--archive", f"{tmp_path}/archive", *target]) == 0
    assert main(["check", "--parquet", log_folder, *target]) == 0


def test_compact_fails_when_history_is_missing(target):
    assert main(["compact", "--history", "mistyped", *target]) == 1


def test_stream_processes_all_files_in_landing_folder(
    log_folder, target, namespace, tmp_path
):
    assert (
        main(
            [
                "stream",
                "sessions",
                *target,
                "--landing",
                log_folder,
                "--checkpoint",
                f"{tmp_path}/state",
            ]
        )
        == 0
    )
    assert_same_rows(
        Table(namespace, "visitor_sessions").read().select("requests"), [(2,), (1,)]
    )


def test_late_rows_are_streamed_into_a_seeded_rollup(
    log_folder, late_folder, target, namespace, tmp_path, caplog
):
    seed_command = ["seed", "late-status", "--parquet", log_folder, *target]
    stream_command = [
        "stream",
        "late-status",
        *target,
        "--landing",
        late_folder,
        "--checkpoint",
        f"{tmp_path}/state",
    ]
    assert main(stream_command) == 1 and "tollbook seed late-status" in caplog.text
    first_hour = ["--end", "2024-01-01T01:00"]
    later_hours = ["--start", "2024-01-01T01:00"]
    assert [
        main(seed_command + hours)
        for hours in (later_hours, first_hour, later_hours, [])
    ] == [0, 0, 0, 1]
    assert main([*stream_command, "--batch-bytes", "1"]) == 0
    counts = (
        Table(namespace, "status_metrics")
        .read()
        .select("status_code", "count", "late_count")
    )
    assert_same_rows(counts, [(200, 3, 2), (404, 1, 0), (200, 1, 0)])
    assert (tmp_path / "state" / "commits" / "1").exists()


def test_late_rows_are_merged_into_seeded_route_metrics_once(
    log_folder, late_folder, target, namespace
):
    merge_command = ["late-routes", *target, "--late-rows", late_folder]
    seed_command = ["seed", "late-routes", "--parquet", log_folder, *target]
    assert [
        main(command)
        for command in (merge_command, seed_command, merge_command, merge_command)
    ] == [1, 0, 0, 0]
    counts = (
        Table(namespace, "route_metrics")
        .read()
        .select("request_count", "late_requests")
    )
    assert_same_rows(counts, [(4, 2), (1, 0)])


def test_late_row_jobs_reject_batch_job_tables(log_folder, late_folder, target, caplog):
    assert main(["backfill", "--parquet", log_folder, *target]) == 0
    assert main(["seed", "late-status", "--parquet", log_folder, *target]) == 1
    assert main(["late-routes", *target, "--late-rows", late_folder]) == 1
    errors = [str(record.exc_info[1]) for record in caplog.records if record.exc_info]
    assert ["a namespace of its own" in error for error in errors] == [True, True]
    assert main(["check", "--parquet", log_folder, *target]) == 0


def test_jdbc_query_uses_configured_dialect(target, monkeypatch):
    monkeypatch.setattr(
        DataFrameReader, "jdbc", mock_jdbc := Mock(side_effect=ConnectionError)
    )
    dialect_args = [
        "--jdbc-quote",
        "`",
        "--jdbc-text-type",
        "String",
        "--jdbc-option",
        "sessionInitStatement=SET a=1",
    ]
    source_args = ["--jdbc-url", "jdbc:other:logs", "--connections", "1"]
    main(
        ["hourly", *source_args, *dialect_args, *target, "--run-time", "2024-01-01T01"]
    )
    (_, query), options = mock_jdbc.call_args
    assert query.endswith(
        "`remote_addr`, CAST(`timestamp` AS String) AS `time_text` FROM access_logs) requests"
    )
    assert options["predicates"] == [
        "`timestamp` >= '2024-01-01 00:00:00' AND `timestamp` < '2024-01-01 01:00:00'"
    ]
    assert options["properties"]["sessionInitStatement"] == "SET a=1"


def test_retention_masks_then_deletes_stored_logs(log_folder, target, capsys):
    assert main(["store", "--parquet", log_folder, *target]) == 0
    for day in (2, 3, 4):
        assert (
            main(
                ["retain", *target, "--run-date", f"2024-01-0{day}", "--kept-days", "2"]
            )
            == 0
        )
    reports = [
        tuple(json.loads(line).values())
        for line in capsys.readouterr().out.splitlines()
    ]
    assert reports == [(3,), (0, 0), (0, 1), (1, 0)]


def test_query_writes_only_to_new_output_folder(spark, log_folder, tmp_path):
    command = [
        "query",
        "status_metrics",
        str(tmp_path),
        "--output",
        f"{tmp_path}/result",
    ]
    assert [main(command), main(command)] == [0, 1]
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3


def test_documentation_lists_every_query():
    catalogue = (
        (Path(__file__).parents[1] / "docs" / "queries.md")
        .read_text()
        .partition("\n## ")[2]
    )
    assert set(re.findall(r"^\| `(\w+)`", catalogue, re.MULTILINE)) == set(
        discover_queries()
    )
