from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import assert_same_rows
from tests.rows import at, create_dataframe, request
from tollbook.interval import Interval, hour_ranges
from tollbook.schema import LOG_COLUMNS, conform_to_schema
from tollbook.sources.logs import DataFrameLogSource

NOON_HOUR = Interval(at("12:00"), at("13:00"))
STORED_REQUESTS = [
    request("11:59:59.999999"),
    request("12:00", "", hostname="h ", path="/" + "ü\U0001f600" * 20000),
    request("12:30:00.000001", None, **dict.fromkeys(list(LOG_COLUMNS)[2:])),
    request("12:30", bytes_sent=2**40),
    request("12:30", bytes_sent=2**40),
    request("12:59:59.999999"),
    request("13:00"),
]


def test_conform_to_schema_orders_and_casts_columns_and_reads_timestamp_ntz_as_utc(
    spark,
):
    logs = create_dataframe(spark, [request("2024-03-10 02:30:00.000001")])
    nonconforming_df = logs.select(
        *logs.columns[::-1], lit(1).alias("extra")
    ).withColumns(
        {
            "timestamp": lit("2024-03-10 02:30:00.000001").cast("timestamp_ntz"),
            "BYTES_SENT": col("bytes_sent").cast("decimal(20,0)"),
        }
    )
    assert conform_to_schema(nonconforming_df).dtypes == list(LOG_COLUMNS.items())
    assert_same_rows(conform_to_schema(nonconforming_df), logs)


def test_conform_to_schema_reports_missing_columns(spark):
    with pytest.raises(ValueError, match="method, path"):
        conform_to_schema(create_dataframe(spark, []).drop("path", "method"))


def test_interval_covers_hour_before_run_time_truncated_to_seconds():
    non_utc_timezone = timezone(timedelta(hours=5, minutes=30))
    run_time = datetime(2024, 1, 1, 18, 30, 7, 999999, non_utc_timezone)
    assert Interval.before(run_time) == Interval(at("12:00:07"), at("13:00:07"))


@pytest.mark.parametrize(
    "bounds", [(datetime(2024, 1, 1), None), (at("13:00"), at("12:00"))]
)
def test_interval_rejects_naive_datetimes_and_reversed_bounds(bounds):
    with pytest.raises(ValueError):
        Interval(*bounds)


def test_hour_ranges_merge_adjacent_hours(spark):
    logs = create_dataframe(spark, map(request, ["03:00", "00:59", "01:00"]))
    assert hour_ranges(logs) == [
        Interval(at("00:00"), at("02:00")),
        Interval(at("03:00"), at("04:00")),
    ]


def test_interval_includes_start_and_excludes_end(spark):
    assert_same_rows(
        DataFrameLogSource(create_dataframe(spark, STORED_REQUESTS)).read(NOON_HOUR),
        create_dataframe(spark, STORED_REQUESTS[1:-1]),
    )
