"""Readers for a dataset directory, which stores each table as a `NAME.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.operators.rollups import Rollups
from tollbook.schema import LATE_LOG_COLUMNS, conform_to_schema


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset table with its stored schema."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_pattern(data_dir: str, name: str) -> str:
    """Return a glob matching only this table, which a file stream accepts even if the table is a single file."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the access logs, one row per request."""
    return conform_to_schema(read_table(spark, data_dir, "access_logs"))


def late_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read late-arriving requests, which reached the store after their hour was read, with their `arrived_at`."""
    return conform_to_schema(read_table(spark, data_dir, "late_logs"), LATE_LOG_COLUMNS)


def read_metric_history(spark: SparkSession, data_dir: str) -> Rollups:
    """Read the route and status metrics written by previous runs."""
    return Rollups(
        read_table(spark, data_dir, "route_history"),
        read_table(spark, data_dir, "status_history"),
    )
