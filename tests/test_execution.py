"""Test the physical plan properties that determine performance at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tests.compare import assert_same_rows
from tests.rows import create_dataframe, request
from tollbook.operators import latency, quality
from tollbook.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    join_intervals,
    keep_likely_matches,
)
from tollbook.operators.reliability import ticket_intervals
from tollbook.plans.directory import discover_queries
from tollbook.sources.dataset import access_logs, read_table
from tollbook.workspace import get_shared_dir

QUERIES = discover_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def collect_shuffle_stats(df) -> list[tuple[list[str], int]]:
    """Run a query and return the column names and row count of each shuffle, starting with the last shuffle."""

    def iter_shuffle_stats(node):
        if node.nodeName() == "Exchange":
            yield list(node.schema().fieldNames()), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_shuffle_stats(node.plan())
        for child_index in range(node.children().size()):
            yield from iter_shuffle_stats(node.children().apply(child_index))

    df.collect()
    return list(
        iter_shuffle_stats(df._jdf.queryExecution().executedPlan().executedPlan())
    )


@pytest.mark.parametrize(
    "name",
    [
        "route_metrics",
        "status_metrics",
        "shared_input_rollups",
        "route_health_windows",
        "latency_histogram",
        "log_domain_audit",
    ],
)
def test_aggregations_scan_and_shuffle_once_with_partial_aggregation_and_pruning(
    spark, small_data, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_data))
    assert (
        count_plan_nodes(plan, "Scan"),
        count_plan_nodes(plan, "Exchange"),
        count_plan_nodes(plan, "HashAggregate"),
    ) == (1, 1, 2)
    assert "user_agent" not in plan


def test_concurrency_shuffles_events_once_then_only_minute_and_hour_aggregates(
    spark, small_data, plan_of
):
    plan = plan_of(QUERIES["route_peak_concurrency"](spark, small_data))
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        1,
        3,
    )
    assert re.findall(r"hashpartitioning\((\w+)#", plan) == [
        "block",
        "block",
        "http_route",
    ]


def test_concurrency_shuffles_a_request_twice_only_if_it_ends_in_another_minute(spark):
    rows = [request("00:00")] * 100 + [request("00:00", response_time_ms=600_000.0)] * 5
    columns, count = collect_shuffle_stats(
        latency.peak_concurrency(create_dataframe(spark, rows))
    )[-1]
    assert (len(columns), count) == (4, 110)


def test_concurrency_sort_uses_initial_shuffle_partition_count(spark, plan_of):
    session = spark.newSession()
    for setting, num_partitions in {
        "shuffle.partitions": 13,
        "adaptive.coalescePartitions.initialPartitionNum": 17,
    }.items():
        session.conf.set(f"spark.sql.{setting}", str(num_partitions))
        plan = plan_of(
            latency.peak_concurrency(create_dataframe(session, [request("00:00")]))
        )
        assert f", {num_partitions}), REPARTITION_BY_NUM" in plan


def test_full_rows_are_shuffled_only_for_duplicate_candidates(spark):
    rows = [
        request("00:00", path=f"/{n}") for n in [*range(4000), *range(10), *[0] * 1000]
    ]
    report = quality.summarize_duplicates(create_dataframe(spark, rows).coalesce(4))
    assert (
        10
        <= sum(
            count
            for columns, count in collect_shuffle_stats(report)
            if "path" in columns
        )
        < 50
    )


@pytest.mark.parametrize(
    ("repeated", "most_keys", "filters"),
    [(10, 100, 1), (90, 100, 0), (10, 9, 0)],
    ids=["few copies", "mostly copies", "full filter"],
)
def test_duplicate_filter_is_broadcast_only_when_selective(
    spark, plan_of, monkeypatch, repeated, most_keys, filters
):
    monkeypatch.setattr(quality, "MOST_FILTER_KEYS", most_keys)
    rows = [request("00:00", path=f"/{n}") for n in [*range(100), *range(repeated)]]
    report = quality.summarize_duplicates(create_dataframe(spark, rows))
    assert count_plan_nodes(plan_of(report), "BroadcastExchange") == filters
    assert_same_rows(report.select("distinct_rows", "surplus_rows"), [(100, repeated)])


def test_error_recovery_filters_requests_before_shuffling_them(
    spark, medium_data, plan_of
):
    plan = plan_of(QUERIES["visitor_error_recovery"](spark, medium_data))
    plan_steps = re.findall(r"hashpartitioning\((\w+)#|Join type: (\w+)", plan)
    assert ["".join(step) for step in plan_steps][:3] == [
        "_groupingexpression",
        "LeftSemi",
        "remote_addr",
    ]
    assert (
        count_plan_nodes(plan, "BroadcastHashJoin"),
        count_plan_nodes(plan, "Exchange"),
    ) == (1, 4)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(0, 1_000_000, 10).select(col("id").cast("int"))
    filtered_df = keep_likely_matches(spark.range(1_000_000), col("id"), keys_df)
    match_count, row_count = filtered_df.agg(
        count_if(col("id") % 10 == 0), F.count("*")
    ).first()
    assert match_count == 100_000 and row_count < 101_000


def test_time_range_filter_is_pushed_down_to_scan(spark, small_data, plan_of):
    plan = plan_of(QUERIES["time_range_filter"](spark, small_data))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(timestamp.*LessThan\(timestamp", plan
    )


@pytest.mark.parametrize("name", ["slowest_requests", "top_visitors"])
def test_rankings_apply_window_group_limit_before_and_after_shuffle(
    spark, small_data, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_data))
    assert (
        count_plan_nodes(plan, "Scan"),
        count_plan_nodes(plan, "WindowGroupLimit"),
    ) == (1, 2)


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_intervals_are_broadcast_only_within_size_limit(spark, awkward_data, plan_of):
    logs = access_logs(spark, awkward_data).select("timestamp", "http_route")
    tickets = ticket_intervals(read_table(spark, awkward_data, "incident_labels"))
    spark.conf.set(BROADCAST_LIMIT_SETTING, str(2**20))
    broadcast_df = join_intervals(logs, tickets, on=["http_route"])
    spark.conf.set(BROADCAST_LIMIT_SETTING, "100")
    sort_merge_df = join_intervals(logs, tickets, on=["http_route"])
    assert (
        count_plan_nodes(plan_of(broadcast_df), "BroadcastHashJoin")
        == count_plan_nodes(plan_of(sort_merge_df), "BroadcastHashJoin") + 1
    )
    assert count_plan_nodes(plan_of(sort_merge_df), "SortMergeJoin") == 1
    assert_same_rows(broadcast_df, sort_merge_df)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
