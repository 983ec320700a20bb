"""Test boundary cases of backtests, error segments, caches, funnels and anomalies against hand-computed results."""

from datetime import date
from random import Random

import pytest

from tests.awkward import COUNTER_COLUMNS, TICKET_COLUMNS
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import at, create_dataframe, request
from tollbook.functions.clock import DAY, SECOND
from tollbook.operators.anomalies import detect_traffic_anomalies
from tollbook.operators.backtest import backtest_rules
from tollbook.operators.caching import estimate_cache_savings
from tollbook.operators.causes import find_error_segments
from tollbook.operators.funnel import conversion_funnel
from tollbook.plans import reliability, visitors

NEW_YEAR = date(2024, 1, 1)


def test_alert_rule_requires_consecutive_windows_and_fires_at_window_end(spark):
    logs = create_dataframe(
        spark,
        (request(time, status_code=500) for time in ["00:00", "00:05", "00:15"] * 3),
    )
    spans = [
        ("a", "00:02", "00:15"),
        ("a", "00:02", "00:15"),
        ("a", "00:20", "00:30"),
        ("b", "00:00", None),
    ]
    tickets = (
        {"http_route": key, "started_at": at(start), "ended_at": end and at(end)}
        for key, start, end in spans
    )
    expected = [
        ("a", 50, 1, 3, 1, 3, 2, 180.0),
        ("a", 50, 2, 1, 0, 3, 2, 480.0),
        ("a", 50, 3, 0, 0, 3, 0, None),
    ]
    expected += [("b", 50, min_windows, 0, 0, 0, 0, None) for min_windows in (1, 2, 3)]
    assert_same_rows(
        backtest_rules(
            logs, create_dataframe(spark, tickets, TICKET_COLUMNS), percents=[50]
        ),
        expected,
    )


def test_error_segments_report_value_pair_only_if_neither_qualifies_alone(spark):
    def make_requests(time, route, host, successes, errors=0):
        return [
            request(time, route, hostname=host, status_code=code)
            for code in [200] * successes + [500] * errors
        ]

    rows = make_requests("00:00", "a", None, 0, 5) + make_requests(
        "00:00", "b", "h", 10, 3
    )
    rows += make_requests("00:00", "a", "h", 60) + make_requests("00:00", "b", None, 60)
    rows += make_requests("01:00", "a", "h", 0, 5) + make_requests("01:00", "b", "h", 1)
    expected = [
        (
            at("00:00"),
            "http_route,hostname",
            "a",
            None,
            None,
            None,
            5,
            5,
            133,
            3,
            133 / 3,
        ),
        (at("01:00"), "http_route", "a", None, None, None, 5, 5, 1, 0, None),
    ]
    assert_same_rows(find_error_segments(create_dataframe(spark, rows)), expected)


@pytest.mark.parametrize("most_sorted", [1, 1000], ids=["hot", "ordinary"])
def test_cache_entry_expires_exactly_at_ttl_regardless_of_hits(spark, most_sorted):
    sizes = [
        ("23:58:30", None),
        ("23:58:30", 7),
        ("23:58:30", 5),
        ("23:59:29.999999", 100),
        ("23:59:30", 1000),
    ]
    rows = [
        request(time, None, bytes_sent=size)
        for time, size in [*sizes, ("2024-01-02 00:00:29", -1)]
    ]
    rows += [
        request("23:58:31", None, path="/?other"),
        request("23:58:31", None, method="get"),
    ]
    expected = [
        (60, NEW_YEAR, None, 7, 6, 3, 107, 3 / 7),
        (60, NEW_YEAR + DAY, None, 1, 1, 1, 0, 1.0),
    ]
    assert_same_rows(
        estimate_cache_savings(create_dataframe(spark, rows), [60], most_sorted),
        expected,
    )


def test_long_cache_miss_chains_for_hot_keys_match_sort_based_result(spark):
    rng = Random(0)
    quarter_seconds = (
        rng.choice([0, 0, 6000]) + rng.randrange(2400) for _ in range(3000)
    )
    times = (at("1969-12-31 23:55") + offset * SECOND / 4 for offset in quarter_seconds)
    rows = (
        request(time, path=rng.choice("aaaabbbc"), bytes_sent=rng.randrange(999))
        for time in times
    )
    logs = create_dataframe(spark, rows)
    assert_same_rows(
        estimate_cache_savings(logs, [3, 60], most_sorted=600),
        estimate_cache_savings(logs, [3, 60]),
    )


def test_funnel_steps_must_be_strictly_ordered_and_within_one_day_of_entry(spark):
    visits = {
        "in time": [
            ("10:00", "a", 200),
            ("10:01", "b", 500),
            ("2024-01-02 10:00", "b", 200),
        ],
        "too late": [
            ("10:00", "a", 200),
            ("11:00", "a", 200),
            ("2024-01-02 10:00:01", "b", 200),
        ],
        "put off": [
            ("10:00", "a", 200),
            ("10:00", "b", 200),
            ("10:01", "b", 503),
            ("10:02", "c", 200),
        ],
    }
    rows = [
        request(*step, status_code=code, remote_addr=addr)
        for addr in visits
        for *step, code in visits[addr]
    ]
    expected = [
        (NEW_YEAR, 1, "a", 3, 1.0, 0),
        (NEW_YEAR, 2, "b", 1, 1 / 3, 1),
        (NEW_YEAR, 3, "c", 0, 0.0, 0),
    ]
    assert_same_rows(
        conversion_funnel(create_dataframe(spark, rows), ["a", "b", "c"]), expected
    )


def test_detects_inactive_route_drop_and_new_route_spike_after_seven_days_of_history(
    spark,
):
    history_days_by_hour = {"00:00": 6, "01:00": 7, "02:00": 7}
    counters = [
        {
            "hour_start": at(time) - days_ago * DAY,
            "http_route": "old",
            "request_count": 100,
        }
        for time, days in history_days_by_hour.items()
        for days_ago in range(1, days + 1)
    ]
    result = detect_traffic_anomalies(
        create_dataframe(spark, [request("01:30", None)] * 18),
        create_dataframe(spark, counters, COUNTER_COLUMNS),
    )
    assert_same_rows(
        result,
        [
            ("old", at("01:00"), 0, 100.0, -10.0, "drop"),
            (None, at("01:00"), 18, 0.0, 3.6, "spike"),
        ],
    )


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (reliability.alert_rule_backtest, reliability.ALERT_RULE_BACKTEST_SQL),
        (
            reliability.error_root_cause_segments,
            reliability.ERROR_ROOT_CAUSE_SEGMENTS_SQL,
        ),
        (visitors.route_conversion_funnel, visitors.ROUTE_CONVERSION_FUNNEL_SQL),
    ],
    ids=["backtest", "segments", "funnel"],
)
def test_query_matches_sql_without_broadcast_joins(spark, awkward_data, query, sql):
    assert_matches_sql(query(spark, awkward_data), awkward_data, sql)
