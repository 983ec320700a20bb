"""Test the models for held-out accuracy, data leakage and edge cases."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, sqrt

from tests.compare import assert_same_rows, to_records, to_sorted_rows, run_sql
from tests.rows import at, create_dataframe, request
from tollbook.functions.clock import DAY, HOUR, MINUTE, SECOND
from tollbook.interval import Interval
from tollbook.models.bots import score_visitors
from tollbook.models.forecast import forecast_next_day
from tollbook.models.incidents import score_windows
from tollbook.models.rhythms import cluster_routes
from tollbook.models.templates import mine_templates
from tollbook.models.unusual import score_visitor_anomalies
from tollbook.plans import learning
from tollbook.plans.common import HOUR_SQL, WINDOW_SQL
from tollbook.plans.learning import CUTOFF
from tollbook.sources.dataset import access_logs, read_table


def roc_auc(scored, label_col: str) -> float:
    pairs = pd.DataFrame(
        to_sorted_rows(scored.select("score", label_col).dropna()),
        columns=["score", "label"],
    )
    positives = pairs.label.sum()
    return (pairs.score.rank()[pairs.label].mean() - (positives + 1) / 2) / (
        len(pairs) - positives
    )


def test_forecast_beats_previous_day_baseline_without_leakage(spark, medium_data):
    forecast = learning.route_traffic_forecast(spark, medium_data)
    sql = f"SELECT http_route, {HOUR_SQL}, count(*) FROM access_logs GROUP BY ALL"
    counts = {
        (route, hour): count
        for route, hour, count in to_sorted_rows(run_sql(medium_data, sql))
    }
    rows = to_sorted_rows(forecast)
    assert len(rows) == 24 * len({route for route, hour in counts if hour < CUTOFF})
    assert all(
        actual == counts.get((route, hour), 0) for route, hour, actual, _ in rows
    )
    squared_error = sum((predicted - actual) ** 2 for _, _, actual, predicted in rows)
    assert squared_error < sum(
        (counts.get((route, hour - DAY), 0) - actual) ** 2
        for route, hour, actual, _ in rows
    )
    leak_free = forecast_next_day(
        access_logs(spark, medium_data).where(Interval(end=CUTOFF).holds()), CUTOFF
    )
    assert_same_rows(
        leak_free.drop("actual_requests"), forecast.drop("actual_requests")
    )


@pytest.mark.parametrize("dataset", ["small_data", "medium_data"])
def test_forecast_is_robust_to_outlier_timestamps(spark, dataset, request):
    logs = access_logs(spark, request.getfixturevalue(dataset))
    outliers = create_dataframe(
        spark, ({"timestamp": CUTOFF - days * DAY} for days in (5, 9, 27))
    )
    rmse = sqrt(avg((col("predicted_requests") - col("actual_requests")) ** 2))
    baseline, with_outliers = (
        forecast_next_day(df, CUTOFF).agg(rmse, F.sum("predicted_requests"))
        for df in (logs, logs.union(outliers))
    )
    assert_same_rows(with_outliers, baseline, tolerance=0.03)


def test_forecast_learns_from_old_data_and_empty_hours_when_traffic_is_sparse(spark):
    rows = [request(at("09:30") + day * DAY) for day in range(5)]
    forecast = forecast_next_day(
        create_dataframe(spark, rows), at("2024-06-01")
    ).select("hour_start", "predicted_requests")
    assert_same_rows(
        forecast,
        [(at("2024-06-01") + hour * HOUR, float(hour == 9)) for hour in range(24)],
    )


def test_forecast_preserves_daily_peak_and_ignores_outage(spark):
    hourly_counts = [200 if hour == 3 else 12 for hour in range(24)]
    hours = [hour for hour in range(48) if hour != 30]
    rows = [
        request(at("00:00") + hour * HOUR, None)
        for hour in hours
        for _ in range(hourly_counts[hour % 24])
    ]
    rows += [request("1970-01-01", "retired"), request("2024-01-03", "new")]
    forecast = forecast_next_day(create_dataframe(spark, rows), at("2024-01-03"))
    expected = [
        (None, at("2024-01-03") + hour * HOUR, 0, float(hourly_counts[hour]))
        for hour in range(24)
    ]
    assert_same_rows(
        forecast, expected + [("retired", hour, 0, 0.0) for _, hour, _, _ in expected]
    )


def test_incident_scores_are_accurate_and_ignore_future_rows_and_tickets(
    spark, medium_data
):
    scored = learning.incident_window_classifier(spark, medium_data)
    assert roc_auc(scored, "in_incident") >= 0.85
    until_noon = Interval(end=CUTOFF + 12 * HOUR)
    tickets = read_table(spark, medium_data, "incident_labels").where(
        Interval(end=CUTOFF).holds("started_at")
    )
    leak_free = score_windows(
        access_logs(spark, medium_data).where(until_noon.holds()), tickets, CUTOFF
    )
    morning_scores = scored.where(until_noon.holds("window_start"))
    assert_same_rows(leak_free.drop("in_incident"), morning_scores.drop("in_incident"))


def test_windows_are_labelled_by_overlapping_closed_tickets(spark, awkward_data):
    sql = f"""
        SELECT *, (SELECT bool_or(coalesce(greatest(started_at, opens) < ended_at
                                           AND started_at < opens + INTERVAL 5 MINUTE, false))
                   FROM incident_labels WHERE http_route = route)
        FROM (SELECT http_route AS route, {WINDOW_SQL} AS opens, count(*) FROM access_logs
              WHERE http_route NOT NULL AND timestamp >= '2024-03-01' GROUP BY ALL)"""
    scored = learning.incident_window_classifier(spark, awkward_data)
    assert_same_rows(
        scored.where("score BETWEEN 0 AND 1").drop("score"), run_sql(awkward_data, sql)
    )


def test_bot_scores_are_accurate_and_ignore_held_out_labels(spark, medium_data):
    scored = learning.bot_visitor_classifier(spark, medium_data)
    assert roc_auc(scored.where("held_out"), "is_bot") >= 0.8
    flipped = read_table(spark, medium_data, "visitor_labels").withColumn(
        "is_bot", expr("is_bot <> held_out")
    )
    assert_same_rows(
        score_visitors(access_logs(spark, medium_data), flipped).drop("is_bot"),
        scored.drop("is_bot"),
    )


@pytest.mark.parametrize(
    "labelled",
    ["true", "is_bot", "false"],
    ids=["both classes", "one class", "no labels"],
)
def test_every_address_gets_a_bot_score(spark, awkward_data, labelled):
    logs = access_logs(spark, awkward_data)
    scored = score_visitors(
        logs, read_table(spark, awkward_data, "visitor_labels").where(labelled)
    )
    valid = scored.where("score BETWEEN 0 AND 1").select("remote_addr", "requests")
    assert_same_rows(valid, logs.groupBy("remote_addr").count().dropna())


def test_route_profile_clusters_have_low_inertia_and_correct_distances(
    spark, medium_data
):
    sql = "SELECT http_route, list(hour(timestamp)) FROM access_logs WHERE http_route NOT NULL GROUP BY ALL"
    hours = {
        route: values
        for route, values in to_sorted_rows(run_sql(medium_data, sql))
        if len(values) >= 50
    }
    routes = pd.DataFrame(
        to_records(learning.route_profile_clusters(spark, medium_data))
    )
    assert sorted(routes.http_route) == sorted(hours)
    assert set(routes.cluster) == {0, 1, 2, 3}
    profiles = np.array(
        [
            np.bincount(hours[route], minlength=24) / len(hours[route])
            for route in routes.http_route
        ]
    )
    centroids = np.array(
        [profiles[routes.cluster == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert routes.peak_hour.tolist() == profiles.argmax(axis=1).tolist()
    assert routes.distance.tolist() == pytest.approx(
        distances[routes.index, routes.cluster]
    )
    assert routes.cluster.tolist() == distances.argmin(axis=1).tolist()
    assert (routes.distance**2).sum() <= 0.85 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("peak_hours", [[], [5, 5], [1, 1, 1, 2, 3]])
def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark, peak_hours):
    rows = [
        request(f"0{hour}:00", f"route {n}")
        for n, hour in enumerate(peak_hours)
        for _ in range(50 + n)
    ]
    routes = to_records(
        cluster_routes(create_dataframe(spark, [*rows, request("00:00", "quiet")]))
    )
    assert sorted(route["peak_hour"] for route in routes) == peak_hours
    assert len({route["cluster"] for route in routes}) == len(set(peak_hours))
    assert all(route["distance"] == 0 for route in routes)


def test_templates_parameterize_variable_segments_and_keep_static_endpoints(spark):
    words = [
        prefix + suffix
        for prefix in "bcdfg"
        for suffix in ("ane", "ilo", "ora", "ume", "ynt")
    ]
    paths = {
        "/guide/{slug}": [f"/guide/how-to-{word}?from=1" for word in words[:6]],
        "/assets/{token}.js": [f"/assets/app.{n}f3a9.js" for n in range(4)],
        "/users/{name}/repos/{name}": [
            f"/users/{word}/repos/{word[::-1]}" for word in words
        ],
        "/v1/orders/{id}": ["/v1/orders/1", "/v1/orders/2"],
        "/v2/orders/{id}": ["/v2/orders/1"],
        "/v1/baskets/{id}": ["/v1/baskets/1"],
        "/{name}": [f"/{word}" for word in words],
        "/search": ["/search"] * 100,
        "": [""],
    }
    rows = [
        request("00:00", None, path=path)
        for examples in paths.values()
        for path in examples
    ]
    rows += [
        request("00:00", "other", path="/guide/how-to-bane"),
        request("00:00", path=None),
    ]
    expected = [
        (None, template, len(examples), len(set(examples)))
        for template, examples in paths.items()
    ]
    result = mine_templates(create_dataframe(spark, rows)).drop("example_path")
    assert_same_rows(result, [*expected, ("other", "/guide/how-to-bane", 1, 1)])


def test_templates_account_for_every_request_with_a_path(spark, awkward_data):
    templates = learning.path_template_mining(spark, awkward_data)
    with_path = access_logs(spark, awkward_data).dropna(subset="path")
    assert_same_rows(
        templates.groupBy("http_route").sum("requests"),
        with_path.groupBy("http_route").count(),
    )


def test_injected_anomalies_score_highest_with_correct_reason(spark):
    def make_visit(address, start="12:00", pause=MINUTE, **overrides):
        base_rows = [
            request(at(start) + n * pause, "ab"[n % 2], path=f"/items/{n}")
            for n in range(12)
        ]
        return [row | {"remote_addr": address} | overrides for row in base_rows]

    anomalies = {
        "routes": {"http_route": None},
        "paths": {"path": "/.env"},
        "statuses": {"status_code": 401},
        "hours": {"start": "03:00"},
        "pace": {"pause": SECOND},
    }
    rows = [row for n in range(40) for row in make_visit(f"person {n}")]
    rows += [
        row
        for feature, overrides in anomalies.items()
        for row in make_visit(feature, **overrides)
    ]
    outliers = score_visitor_anomalies(create_dataframe(spark, rows)).where("score > 1")
    assert_same_rows(
        outliers.select("remote_addr", "reason"),
        [(feature, feature) for feature in anomalies],
    )


def test_every_address_gets_a_finite_anomaly_score(spark, awkward_data):
    scored = learning.unusual_visitor_scores(spark, awkward_data)
    valid = scored.where((col("score") >= 0) & (col("score") < math.inf)).select(
        "remote_addr", "requests"
    )
    assert_same_rows(
        valid, access_logs(spark, awkward_data).groupBy("remote_addr").count().dropna()
    )
