"""Test that sketches and samples meet their error bounds on inputs too large to represent exactly."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    floor,
    format_string,
    grouping_id,
    lit,
    rand,
    randn,
    timestamp_millis,
    unix_seconds,
)

from tests.compare import assert_same_rows, to_records, to_sorted_rows, run_sql
from tollbook.operators.traffic import sample_keeping_errors
from tollbook.plans import retention, traffic
from tollbook.plans.common import DAY_SQL, HOUR_SQL, IS_USABLE_SQL
from tollbook.schema import conform_to_schema
from tollbook.sources.dataset import access_logs


@pytest.fixture(scope="module")
def data_dir(spark, awkward_data, tmp_path_factory) -> str:
    """Write the edge-case rows plus a high-traffic route with high-cardinality latencies, addresses and paths."""
    folder = tmp_path_factory.mktemp("busy")
    high_traffic_df = spark.range(150_000, numPartitions=3).select(
        timestamp_millis(col("id") * 100 + 1_709_200_000_000).alias("timestamp"),
        lit("busy").alias("http_route"),
        exp(randn(1) + col("id") / 50_000).alias("response_time_ms"),
        floor(rand(2) * 80_000).cast("string").alias("remote_addr"),
        format_string("/%d?page=%d", floor(exp(rand(3) * 16)), "id").alias("path"),
    )
    logs = access_logs(spark, awkward_data).unionByName(
        high_traffic_df, allowMissingColumns=True
    )
    conform_to_schema(logs).write.parquet(f"{folder}/access_logs.parquet")
    return str(folder)


def test_daily_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = f"""SELECT {DAY_SQL}, http_route, list_sort(list(response_time_ms))
              FROM access_logs WHERE {IS_USABLE_SQL} GROUP BY ALL"""
    sorted_latencies = {
        (day, route): values
        for day, route, values in to_sorted_rows(run_sql(data_dir, sql))
    }
    for day, route, num_samples, *estimates in to_sorted_rows(
        retention.approx_latency_percentiles(spark, data_dir)
    ):
        values = sorted_latencies.pop((day, route))
        assert num_samples == len(values)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * num_samples), 1)
            max_rank = math.ceil((quantile + 0.005) * num_samples)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]
    assert not sorted_latencies


def test_distinct_visitor_estimates_are_within_five_percent(spark, data_dir):
    periods = {"hour": HOUR_SQL, "day": f"{DAY_SQL}::TIMESTAMP", "all": "NULL"}
    sql = " UNION ALL ".join(
        f"SELECT '{grain}', {start}, http_route, count(*), count(DISTINCT remote_addr) FROM access_logs GROUP BY ALL"
        for grain, start in periods.items()
    )
    exact_counts = {
        tuple(key): visitors
        for *key, visitors in to_sorted_rows(run_sql(data_dir, sql))
    }
    for *key, estimate in to_sorted_rows(
        retention.approx_distinct_visitors(spark, data_dir)
    ):
        assert estimate == pytest.approx(exact_counts.pop(tuple(key)), rel=0.05)
    assert not exact_counts


def test_finds_all_frequent_paths_with_counts_within_error_bound(spark, data_dir):
    sql = f"""SELECT {DAY_SQL} AS day, regexp_extract(path, '^[^?#]*'), count(*),
                     (sum(count(*)) OVER (PARTITION BY day))::BIGINT
              FROM access_logs WHERE path NOT NULL GROUP BY 1, 2"""
    estimates = {
        (day, path): counts
        for day, path, *counts in to_sorted_rows(
            traffic.find_approx_frequent_paths(spark, data_dir)
        )
    }
    for day, path, count, total in to_sorted_rows(run_sql(data_dir, sql)):
        if (day, path) in estimates:
            assert count >= 0.004 * total
            assert estimates.pop((day, path)) == [
                pytest.approx(count, abs=0.001 * total),
                total,
            ]
        else:
            assert count < 0.005 * total
    assert not estimates


def test_sample_keeps_ten_percent_of_non_5xx_rows_per_route_and_hour(spark, data_dir):
    def count_distinct_non_5xx(df):
        non_5xx_df = df.filter(
            "status_code IS NULL OR status_code NOT BETWEEN 500 AND 599"
        ).distinct()
        with_hour_df = non_5xx_df.withColumn(
            "hour", floor(unix_seconds("timestamp") / 3600)
        )
        counts = with_hour_df.cube("http_route", "hour").agg(
            grouping_id(), F.count("*")
        )
        return {tuple(key): count for *key, count in to_sorted_rows(counts)}

    sample_counts = count_distinct_non_5xx(
        retention.log_sample_keep_errors(spark, data_dir)
    )
    for key, count in count_distinct_non_5xx(access_logs(spark, data_dir)).items():
        assert abs(sample_counts.get(key, 0) - count / 10) <= 3 + 2 * math.sqrt(count)


def test_sample_keeps_all_5xx_rows_and_all_or_no_duplicates_regardless_of_order(
    spark, awkward_data
):
    logs = access_logs(spark, awkward_data)
    sample = sample_keeping_errors(logs)
    assert_same_rows(sample, sample_keeping_errors(logs.repartition(5)))
    assert_same_rows(
        sample.filter("weight = 1").drop("weight"),
        logs.filter("status_code BETWEEN 500 AND 599"),
    )
    assert {row["weight"] for row in to_records(sample)} == {1, 10}
    input_row_counts = Counter(map(repr, to_sorted_rows(logs)))
    assert (
        Counter(map(repr, to_sorted_rows(sample.drop("weight")))).items()
        <= input_row_counts.items()
    )
