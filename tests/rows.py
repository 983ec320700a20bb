"""Helpers for building small test datasets."""

from collections.abc import Iterable
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tollbook.plans.common import utc
from tollbook.schema import LOG_COLUMNS

ARROW_TYPES = {
    "timestamp": pa.timestamp("us", "UTC"),
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
}


def at(time: str) -> datetime:
    """Parse a UTC timestamp, defaulting the date to 2024-01-01 if only a time of day is given."""
    return utc(time if "-" in time else f"2024-01-01 {time}")


def request(time: str | datetime | None, route: str | None = "a", **fields) -> dict:
    """Build an access log record with default values, overridden by `fields`."""
    defaults = {
        "timestamp": at(time) if isinstance(time, str) else time,
        "http_route": route,
        "hostname": "h",
        "method": "GET",
        "path": "/",
        "status_code": 200,
        "response_time_ms": 1.0,
        "bytes_sent": 1,
        "bytes_received": 1,
        "user_agent": "agent/1",
        "remote_addr": "192.0.2.1",
    }
    return defaults | fields


def create_arrow_table(rows: Iterable[dict], columns: dict[str, str]) -> pa.Table:
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_dataframe(
    spark: SparkSession, rows: Iterable[dict], columns: dict[str, str] = LOG_COLUMNS
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, columns))
