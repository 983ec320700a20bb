"""Route dependencies inferred from correlated failures and visitor transitions."""

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, struct, unix_seconds, when

from tollbook.functions.clock import MINUTE, micros, micros_between, period_index
from tollbook.operators.graph import pagerank
from tollbook.operators.joins import union_measures, split_hot_keys
from tollbook.operators.reliability import error_windows, is_failing
from tollbook.operators.rollups import sum_by
from tollbook.operators.similarity import similar_set_groups
from tollbook.operators.visitors import (
    MAX_SORTED_REQUESTS,
    SESSION_GAP,
    filter_known_addresses,
)
from tollbook.workspace import checkpoint


def find_outage_groups(
    logs: DataFrame, min_common: int = 2, min_jaccard: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Group routes that fail together, directly or transitively, which suggests a shared backend.

    Two routes are linked if their sets of failing windows share at least `min_common` windows and have a
    Jaccard similarity of at least `min_jaccard`. Each group is labelled with its lexicographically smallest route.
    """
    failures = error_windows(logs.filter(col("http_route").isNotNull())).filter(
        is_failing()
    )
    members = failures.select(
        col("http_route").alias("name"), unix_seconds("window_start").alias("item")
    )
    routes = checkpoint(similar_set_groups(members, min_jaccard, min_common))
    groups = routes.groupBy("group").agg(
        F.min("name").alias("group_route"), count("*").alias("group_size")
    )
    return routes.join(groups, "group").select(
        col("name").alias("http_route"),
        col("size").alias("failing_windows"),
        "group_route",
        "group_size",
    )


def compute_route_pagerank(logs: DataFrame) -> DataFrame:
    """Compute each route's incoming and outgoing transition counts and its PageRank in the transition graph."""
    transitions = checkpoint(count_route_transitions(logs))
    has_source = col("source").isNotNull()
    edges = transitions.filter(has_source).withColumnRenamed("count", "weight")
    partial_degrees = union_measures(
        transitions.select(
            col("target").alias("node"),
            when(has_source, col("count")).alias("moves_in"),
        ),
        edges.select(col("source").alias("node"), col("weight").alias("moves_out")),
    )
    routes = sum_by(partial_degrees, ["node"]).fillna(0)
    return routes.join(pagerank(routes, edges), "node").withColumnRenamed(
        "node", "http_route"
    )


def count_route_transitions(
    logs: DataFrame,
    gap: timedelta = SESSION_GAP,
    most_sorted: int = MAX_SORTED_REQUESTS,
) -> DataFrame:
    """Count direct visitor transitions from a `source` route to a different `target` route within `gap`.

    Other requests appear with a null source, so every visited route is a target. A hot address with more than
    `most_sorted` requests, such as a proxy, is never sorted in a single task.
    """
    visits = (
        filter_known_addresses(logs)
        .filter(col("http_route").isNotNull())
        .select("remote_addr", "timestamp", "http_route")
    )
    regular_visits, hot_visits = split_hot_keys(visits, ["remote_addr"], most_sorted)
    visit_pairs = regular_visits.withColumn("before", _previous_visit("remote_addr"))
    if hot_visits is not None:
        visit_pairs = visit_pairs.unionByName(_get_transitions_by_minute(hot_visits))
    source = col("before.http_route")
    is_transition = (source != col("http_route")) & (
        micros_between("before.timestamp", "timestamp") <= micros(gap)
    )
    return visit_pairs.groupBy(
        when(is_transition, source).alias("source"), col("http_route").alias("target")
    ).count()


def _get_transitions_by_minute(visits: DataFrame) -> DataFrame:
    """Deduplicate visits and add the previous one as `before`, comparing only boundary visits across minutes."""
    minute_visits = (
        visits.distinct()
        .withColumn("minute", period_index("timestamp", MINUTE))
        .withColumns(
            {
                "before": _previous_visit("minute", "remote_addr"),
                "closes_minute": lead("timestamp")
                .over(_visit_order_window("minute", "remote_addr"))
                .isNull(),
            }
        )
        .withColumn("opens_minute", col("before").isNull())
    )
    is_first_in_minute = col("opens_minute")
    boundary_visits = minute_visits.filter(is_first_in_minute | col("closes_minute"))
    first_visits = boundary_visits.withColumn(
        "before", _previous_visit("remote_addr")
    ).filter(is_first_in_minute)
    return (
        minute_visits.filter(~is_first_in_minute)
        .unionByName(first_visits)
        .select(*visits.columns, "before")
    )


def _previous_visit(*keys: str) -> Column:
    return lag(struct("timestamp", "http_route")).over(_visit_order_window(*keys))


def _visit_order_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("timestamp", "http_route")
