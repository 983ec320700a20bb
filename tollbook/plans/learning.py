"""Queries that train models on a dataset. Models that predict later periods train on data before 2024-03-01."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.models.bots import score_visitors
from tollbook.models.forecast import forecast_next_day
from tollbook.models.incidents import score_windows
from tollbook.models.rhythms import cluster_routes
from tollbook.models.templates import mine_templates
from tollbook.models.unusual import score_visitor_anomalies
from tollbook.plans.common import utc
from tollbook.sources.dataset import access_logs, read_table

CUTOFF = utc("2024-03-01")


def route_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each route's predicted and actual request counts for the 24 hours starting at the cutoff."""
    return forecast_next_day(access_logs(spark, data_dir), CUTOFF)


def incident_window_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each route's windows from the cutoff onward with a classifier trained on earlier incidents."""
    return score_windows(
        access_logs(spark, data_dir),
        read_table(spark, data_dir, "incident_labels"),
        CUTOFF,
    )


def bot_visitor_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each address is a bot."""
    return score_visitors(
        access_logs(spark, data_dir), read_table(spark, data_dir, "visitor_labels")
    )


def route_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group routes into four clusters by their daily traffic profile."""
    return cluster_routes(access_logs(spark, data_dir))


def path_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine each route's endpoint templates, replacing IDs, slugs and hashes with placeholders."""
    return mine_templates(access_logs(spark, data_dir))


def unusual_visitor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each address from its routes, paths, status codes and timing."""
    return score_visitor_anomalies(access_logs(spark, data_dir))
