import math
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward import EDGE_CASE_VALUES
from tests.compare import assert_same_rows, to_records, to_sorted_rows
from tests.rows import at, create_dataframe, request
from tollbook.functions.clock import EPOCH, MINUTE
from tollbook.jobs.hourly import compute_rollups
from tollbook.operators.reconciliation import reconcile, status_code_coverage
from tollbook.operators.rollups import route_metrics, with_processed_at, status_metrics

FIELDS = ("hostname", "status_code", "response_time_ms", "bytes_sent", "bytes_received")


@pytest.fixture
def logs(spark):
    rows = [
        ("00:04:59.999999", "a", "h", 200, 4.0, 1, 1),
        ("00:01", "a", "h", 200, None, None, 1),
        ("00:02", "a", "h", 404, 1.0, 2**40, 3),
        ("00:00", None, None, None, None, None, None),
        ("00:05", "a", "h", 200, math.nan, 1, 1),
        ("00:05:01", "a", "h", 200, 2.0, 1, 1),
        (None, "a", "h", 200, 1.0, 1, 1),
        ("00:15", "a", "h", 999, -1.0, -5, 0),
        ("00:15", "a", "h", 999, -1.0, -5, 0),
        ("00:16", "a", "g", 999, 3.0, 2, 2),
    ]
    return create_dataframe(
        spark,
        (
            request(time, route, **dict(zip(FIELDS, values)))
            for time, route, *values in rows
        ),
    )


def test_route_rollup_handles_edge_cases(logs):
    expected = [
        ("a", "h", 3, 2.5, 1.0, 4.0, 2**40 + 1, 5, at("00:00"), at("00:05")),
        (None, None, 1, None, None, None, None, None, at("00:00"), at("00:05")),
        ("a", "h", 2, math.nan, 2.0, math.nan, 2, 2, at("00:05"), at("00:10")),
        ("a", "h", 2, -1.0, -1.0, -1.0, -10, 0, at("00:15"), at("00:20")),
        ("a", "g", 1, 3.0, 3.0, 3.0, 2, 2, at("00:15"), at("00:20")),
    ]
    assert_same_rows(route_metrics(logs), expected)


def test_status_rollup_aggregates_across_hosts_and_keeps_exact_codes(logs):
    expected = [
        ("a", 200, 2, at("00:00"), at("00:05")),
        ("a", 404, 1, at("00:00"), at("00:05")),
        (None, None, 1, at("00:00"), at("00:05")),
        ("a", 200, 2, at("00:05"), at("00:10")),
        ("a", 999, 3, at("00:15"), at("00:20")),
    ]
    assert_same_rows(status_metrics(logs), expected)


def test_custom_width_windows_are_epoch_aligned_including_before_1970(spark):
    logs = create_dataframe(
        spark, [request(EPOCH - timedelta(microseconds=1)), request(EPOCH)]
    )
    bounds = status_metrics(logs, 7 * MINUTE).select("window_start", "window_end")
    assert_same_rows(bounds, [(EPOCH - 7 * MINUTE, EPOCH), (EPOCH, EPOCH + 7 * MINUTE)])


def test_extra_grouping_keys_appear_in_both_rollups(logs):
    rollups, _ = compute_rollups(logs, by=["method"])
    assert [df.columns[-1] for df in (*rollups, rollups.stacked())] == ["method"] * 3


def test_processed_at_defaults_to_current_timestamp(logs):
    start_time = datetime.now(UTC)
    ((processed_at,),) = set(
        to_sorted_rows(with_processed_at(logs).select("processed_at"))
    )
    assert start_time <= processed_at <= datetime.now(UTC)


any_request = st.fixed_dictionaries(
    {name: st.sampled_from(values) for name, values in EDGE_CASE_VALUES.items()}
    | {
        "timestamp": st.integers(-400, 400).map(
            lambda seconds: EPOCH + timedelta(seconds=seconds)
        )
    }
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(rows=st.lists(any_request, min_size=10, max_size=60))
def test_single_scan_rollups_match_individual_rollups_and_reconcile_with_source(
    spark, rows
):
    logs = create_dataframe(spark, rows)
    rollups, request_count = compute_rollups(logs)
    assert request_count == len(rows)
    assert_same_rows(rollups.route_metrics, route_metrics(logs))
    assert_same_rows(rollups.status_metrics, status_metrics(logs))
    assert all(check["ok"] for check in to_records(reconcile(logs, rollups)))
    coverage = status_code_coverage(logs, rollups.status_metrics)
    assert_same_rows(coverage, {(row["status_code"], True, True) for row in rows})
