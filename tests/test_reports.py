"""Boundary-condition tests for reports, with hand-computed expected results."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import lit, xxhash64

from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import at, create_dataframe, request
from tollbook.functions.clock import MINUTE, WINDOW, shift_timestamp
from tollbook.functions.requests import has_valid_latency
from tollbook.operators import (
    history,
    latency,
    lateness,
    quality,
    reliability,
    traffic,
    visitors,
)
from tollbook.operators.quantiles import exact_percentiles
from tollbook.operators.reconciliation import reconcile
from tollbook.operators.rollups import (
    Rollups,
    route_metrics,
    build_stacked_rollups,
    status_metrics,
)
from tollbook.plans.latency import ROUTE_PEAK_CONCURRENCY_SQL
from tollbook.plans.visitors import VISITOR_PEAK_RATES_SQL
from tollbook.schema import LATE_LOG_COLUMNS, LOG_COLUMNS
from tollbook.sources.dataset import access_logs


def test_reconciliation_detects_each_injected_error(spark):
    logs = create_dataframe(spark, [request("00:00"), request("00:01")])
    route_df = route_metrics(logs).withColumns(
        {"avg_response_time_ms": lit(1.001), "total_bytes_sent": lit(3)}
    )
    status_df = status_metrics(logs).withColumns(
        {"count": lit(1), "window_end": shift_timestamp("window_end", MINUTE)}
    )
    failed_checks = (
        reconcile(logs, Rollups(route_df, status_df))
        .filter("NOT ok")
        .select("rule", "expected", "actual")
    )
    expected = [
        ("latency_order", 0, 1),
        ("bytes_sent", 2, 3),
        ("status_requests", 2, 1),
        ("window_width", 0, 1),
    ]
    assert_same_rows(failed_checks, expected)


def test_domain_violations_list_every_rule_for_empty_input(spark):
    assert_same_rows(
        quality.count_domain_violations(create_dataframe(spark, [])).select(
            "violations"
        ),
        [(0,)] * 4,
    )


@pytest.mark.parametrize("singles", [1, 100], ids=["mostly copies", "few copies"])
def test_duplicates_match_on_all_columns_with_null_and_nan_safe_equality(
    spark, singles
):
    timestamp_only_row = dict.fromkeys(LOG_COLUMNS) | {"timestamp": at("00:00")}
    rows = [
        *[timestamp_only_row] * 2,
        *(request("00:00", None, path=f"/{n}") for n in range(singles)),
        *[dict.fromkeys(LOG_COLUMNS)] * 3,
        *(request(None, None, path=path) for path in ("/a", "/A")),
        *(
            request("01:00", response_time_ms=value)
            for value in (math.nan, -math.nan, 0.0, -0.0, None)
        ),
        *[request("1969-12-31 23:59", "", bytes_sent=-5)] * 4,
        *[request("1969-12-31 23:59", "", bytes_sent=2**40)] * 2,
        request("1969-12-31 23:59", "b"),
    ]
    expected = [
        (date(2024, 1, 1), None, singles + 2, singles + 1, 1, 0, 2),
        (None, None, 5, 3, 2, 0, 3),
        (date(2024, 1, 1), "a", 5, 3, 2, 2, 2),
        (date(1969, 12, 31), "", 6, 2, 4, 2**40 - 15, 4),
        (date(1969, 12, 31), "b", 1, 1, 0, 0, 1),
    ]
    assert_same_rows(
        quality.summarize_duplicates(create_dataframe(spark, rows)), expected
    )


def test_hash_collisions_are_not_counted_as_duplicates(spark):
    # Spark's hash functions skip nulls, so swapping a value and a null between two columns causes a collision.
    logs = create_dataframe(
        spark,
        [request("00:00", bytes_sent=None), request("00:00", bytes_received=None)],
    )
    assert logs.select(xxhash64(*LOG_COLUMNS)).distinct().count() == 1
    other_logs = create_dataframe(
        spark, (request("00:00", path=f"/{n}") for n in range(8))
    )
    assert_same_rows(
        quality.summarize_duplicates(logs.union(other_logs)),
        [(date(2024, 1, 1), "a", 10, 10, 0, 0, 1)],
    )


def test_duplicate_summary_handles_unique_rows_and_empty_input(spark):
    logs = create_dataframe(spark, [request("00:00"), request("00:01")])
    assert_same_rows(
        quality.summarize_duplicates(logs), [(date(2024, 1, 1), "a", 2, 2, 0, 0, 1)]
    )
    assert_same_rows(quality.summarize_duplicates(create_dataframe(spark, [])), [])


def test_burn_rate_equal_to_threshold_does_not_alert(spark):
    rows = [
        request("00:00", route, status_code=500 if n < 9 else 200)
        for route, request_count in {"exactly": 625, "above": 624}.items()
        for n in range(request_count)
    ]
    assert_same_rows(
        reliability.burn_rate_alerts(create_dataframe(spark, rows)).select(
            "http_route"
        ),
        [("above",)],
    )


def test_p95_billing_excludes_top_fourteen_windows(spark):
    rows = [
        request(at("00:00") + n * WINDOW, hostname=host, bytes_sent=100 + n)
        for host, window_count in {"A.test.:80": 15, "b.test": 14}.items()
        for n in range(window_count)
    ]
    billing_df = traffic.bandwidth_billing(create_dataframe(spark, rows)).select(
        "host", "p95_window_bytes", "peak_window_bytes"
    )
    assert_same_rows(billing_df, [("a.test", 100, 114), ("b.test", 0, 113)])


def test_percentiles_are_exact_when_all_values_share_one_bin(spark):
    rows = [
        request("00:00", response_time_ms=100 + n * 1e-7) for n in range(200, 0, -1)
    ]
    expected = [(at("00:00"), "a", 200, *(100 + n * 1e-7 for n in (100, 190, 198)))]
    assert_same_rows(
        latency.hourly_percentiles(create_dataframe(spark, rows)), expected, tolerance=0
    )


def test_percentile_search_refines_bins_until_within_sort_limit(spark):
    latencies_by_route = {
        "nested": [
            100 + n * 10.0**-exponent for exponent in (1, 5, 9, 13) for n in range(40)
        ],
        "tied": [0.0] * 30 + [15000.0] * 70,
        "extreme": [5e-324 * n for n in range(200, 230)]
        + [1.7e308 - 1e300 * n for n in range(30)],
        None: [7.0],
    }
    rows = [
        request("00:00", route, response_time_ms=value)
        for route, values in latencies_by_route.items()
        for value in values
    ]
    percentiles = {
        "least": 1,
        "median": 50,
        "also_median": 50,
        "tail": 95,
        "greatest": 100,
    }
    expected = [
        (
            route,
            len(values),
            *(
                sorted(values)[(len(values) * percentile + 99) // 100 - 1]
                for percentile in percentiles.values()
            ),
        )
        for route, values in latencies_by_route.items()
    ]
    actual = exact_percentiles(
        create_dataframe(spark, rows),
        ["http_route"],
        "response_time_ms",
        percentiles,
        most_sorted=3,
    )
    assert_same_rows(actual, expected, tolerance=0)


def test_percentile_search_matches_full_sort_for_large_groups(spark, awkward_data):
    latencies = access_logs(spark, awkward_data).filter(has_valid_latency())
    args = ["http_route", "method"], "response_time_ms", {"median": 50, "tail": 99}
    actual = exact_percentiles(latencies, *args, most_sorted=30)
    assert_same_rows(actual, exact_percentiles(latencies, *args), tolerance=0)


@pytest.mark.parametrize("most_sorted", [1, 1000], ids=["hot", "ordinary"])
def test_concurrency_includes_in_flight_requests_from_earlier_hours_and_excludes_just_completed(
    spark, most_sorted
):
    rows = [
        request("00:30", response_time_ms=7_200_000.0),
        request("02:00", response_time_ms=999.1),
        *(request("02:00:01"), request("02:10"), request("02:10")),
        *[request("02:30")] * 3,
    ]
    expected = [
        (at("00:00"), "a", 1, 1, at("00:30")),
        (at("02:00"), "a", 7, 3, at("02:10")),
    ]
    assert_same_rows(
        latency.peak_concurrency(create_dataframe(spark, rows), most_sorted), expected
    )


@pytest.mark.parametrize("most_sorted", [1, 4, 1000], ids=["hot", "mixed", "ordinary"])
def test_concurrency_counts_each_request_once_across_minute_boundaries(
    spark, most_sorted
):
    rows = [
        *(
            request("1969-12-31 23:59:59", None, response_time_ms=ms)
            for ms in (999.0, 1000.0, 1000.1, 61_001.0)
        ),
        *[request("1970-01-01 00:00", None)] * 2,
        *[request("1970-01-01 00:01", None)] * 3,
        request("1970-01-01 01:00", None),
    ]
    expected = [
        (at("1969-12-31 23:00"), None, 4, 4, at("1969-12-31 23:59:59")),
        (at("1970-01-01 00:00"), None, 5, 4, at("1970-01-01 00:00")),
        (at("1970-01-01 01:00"), None, 1, 1, at("1970-01-01 01:00")),
    ]
    assert_same_rows(
        latency.peak_concurrency(create_dataframe(spark, rows), most_sorted), expected
    )


def test_concurrency_skips_invalid_latencies_but_keeps_null_timestamps(spark):
    invalid_rows = [
        request("00:00", response_time_ms=ms)
        for ms in (None, math.nan, math.inf, 0.0, -1.0, 86_400_000.1)
    ]
    valid_rows = [
        request("00:00", response_time_ms=86_400_000.0),
        request(None),
        request(None),
    ]
    expected = [(at("00:00"), "a", 1, 1, at("00:00")), (None, "a", 2, 0, None)]
    assert_same_rows(
        latency.peak_concurrency(create_dataframe(spark, invalid_rows + valid_rows)),
        expected,
    )
    assert_same_rows(
        latency.peak_concurrency(create_dataframe(spark, invalid_rows)), []
    )
    assert_same_rows(latency.peak_concurrency(create_dataframe(spark, [])), [])


def test_concurrency_is_exact_across_skewed_and_unskewed_time_buckets(
    spark, awkward_data
):
    peaks = latency.peak_concurrency(access_logs(spark, awkward_data), most_sorted=5)
    assert_matches_sql(peaks, awkward_data, ROUTE_PEAK_CONCURRENCY_SQL)


@pytest.mark.parametrize("most_sorted", [1, 1000], ids=["hot", "ordinary"])
def test_peak_rate_excludes_request_exactly_one_minute_earlier(spark, most_sorted):
    logs = create_dataframe(
        spark, map(request, ["00:00:30", "00:00:30.000001", "00:01:30", "00:01:30"])
    )
    peaks = visitors.peak_rates(logs, limit=2, most_sorted=most_sorted)
    assert_same_rows(peaks, [("192.0.2.1", 4, 3, at("00:01:30"), 2)])


def test_peak_rates_for_hot_keys_are_exact_across_time_bucket_boundaries(
    spark, awkward_data
):
    peaks = visitors.peak_rates(access_logs(spark, awkward_data), most_sorted=20)
    assert_matches_sql(peaks, awkward_data, VISITOR_PEAK_RATES_SQL)


def test_error_recovery_looks_ahead_exactly_one_minute_across_time_buckets(spark):
    rows = [
        *[request("00:03:30", status_code=503)] * 2,
        request("00:03:30"),
        request("00:04:30"),
        request("00:10", status_code=500),
        request("00:10:01", status_code=404),
        request("00:10:02", "other"),
        request("00:11:00.000001"),
        request("00:20", status_code=500),
    ]
    assert_same_rows(
        visitors.error_recovery(create_dataframe(spark, rows)),
        [(at("00:00"), "a", 4, 3, 2, 60.0)],
    )


def test_completeness_includes_late_row_when_wait_equals_lateness(spark):
    late_logs = create_dataframe(
        spark, [request("00:10", arrived_at=at("01:05"))], LATE_LOG_COLUMNS
    )
    completeness_df = lateness.completeness_by_wait(
        create_dataframe(spark, [request("00:20")] * 3), late_logs, waits_minutes=[4, 5]
    )
    assert_same_rows(completeness_df.drop("day"), [(4, 1, 4, 0.75), (5, 0, 4, 1.0)])


def test_key_variants_map_to_most_frequent_spelling_and_ignore_placeholders(spark):
    logs = create_dataframe(
        spark,
        (
            request("00:00", route)
            for route in ("pay", "pay", "pay", "Pay ", "alone", "", "-", None)
        ),
    )
    assert_same_rows(
        quality.find_key_variants(logs), [("http_route", "Pay ", "pay", 1, 0.25)]
    )


@pytest.mark.parametrize(
    ("status_runs", "status_gaps"),
    [
        (["01:02", "02:00", "05:10"], [("02:00", "04:00", 24)]),
        (["02:00"], [("00:00", "01:00", 12), ("02:00", "05:00", 36)]),
        ([], [("00:00", "05:00", 60)]),
    ],
    ids=["skipped hours", "starts late and stops early", "never written"],
)
def test_history_gaps_report_missed_runs_and_ignore_empty_windows(
    spark, status_runs, status_gaps
):
    request_times_by_run = {
        "01:02": ["00:05", "00:45", "01:01"],
        "02:00": ["01:30"],
        "05:10": ["05:05"],
    }

    def build_rollups(runs) -> Rollups:
        rows = (
            request(time, processed_at=at(run))
            for run in runs
            for time in request_times_by_run[run]
        )
        logs = create_dataframe(
            spark, rows, LOG_COLUMNS | {"processed_at": "timestamp"}
        )
        return Rollups.unstack(build_stacked_rollups(logs, by=["processed_at"]))

    gaps = history.find_history_gaps(
        Rollups(
            build_rollups(request_times_by_run).route_metrics,
            build_rollups(status_runs).status_metrics,
        )
    )
    expected = [
        ("status_metrics", at(start), at(end), window_count)
        for start, end, window_count in status_gaps
    ]
    assert_same_rows(gaps, [("route_metrics", at("02:00"), at("04:00"), 24), *expected])


def test_baseline_state_is_preserved_across_arrow_batches(spark):
    window_count = (
        2 * int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) + 1
    )
    logs = create_dataframe(
        spark, (request(at("00:00") + n * WINDOW, None) for n in range(window_count))
    )
    assert latency.track_baseline(logs).filter("spike_ratio IS NULL").count() == 1


def test_size_regression_has_zero_error_for_linear_data_and_no_fit_for_constant_sizes(
    spark,
):
    sizes = [n**3 * 977 for n in range(30)]
    rows = [
        request("00:00", None, bytes_sent=size, response_time_ms=3 + 0.7 * size / 1024)
        for size in sizes
    ]
    rows += [
        request("00:00", "flat", bytes_sent=100, response_time_ms=float(n))
        for n in range(30)
    ]
    rows += [request("00:00", "few")] * 29
    expected = [(None, 30, 3.0, 0.7, 0.0), ("flat", 30, None, None, None)]
    assert_same_rows(
        latency.fit_size_regression(create_dataframe(spark, rows)), expected
    )
