"""Schemas for the access log and the two metric tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tollbook.functions.clock import from_utc_ntz

# Access log columns and their Spark types, in storage order.
LOG_COLUMNS = {
    "timestamp": "timestamp",
    "http_route": "string",
    "hostname": "string",
    "method": "string",
    "path": "string",
    "status_code": "int",
    "response_time_ms": "double",
    "bytes_sent": "bigint",
    "bytes_received": "bigint",
    "user_agent": "string",
    "remote_addr": "string",
}
LATE_LOG_COLUMNS = LOG_COLUMNS | {"arrived_at": "timestamp"}
LINE_COLUMNS = {"line_id": "bigint", "received_at": "timestamp", "line": "string"}

# Route and status rollup columns, in storage order. Batch runs append `processed_at`.
ROUTE_KEYS = ("http_route", "hostname")
ROUTE_MEASURES = (
    "request_count",
    "avg_response_time_ms",
    "min_response_time_ms",
    "max_response_time_ms",
    "total_bytes_sent",
    "total_bytes_received",
)
STATUS_KEYS = ("http_route", "status_code")
WINDOW_BOUNDS = ("window_start", "window_end")
ROUTE_COLUMNS = (*ROUTE_KEYS, *ROUTE_MEASURES, *WINDOW_BOUNDS)
STATUS_COLUMNS = (*STATUS_KEYS, "count", *WINDOW_BOUNDS)


def only(schema: dict[str, str], *column_names: str) -> dict[str, str]:
    """Return the subset of the schema for the given columns."""
    return {name: schema[name] for name in column_names}


def to_ddl(schema: dict[str, str]) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def conform_to_schema(df: DataFrame, schema: dict[str, str] = LOG_COLUMNS) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types.

    Raises ValueError if a column is missing. Timestamps without a time zone are interpreted as UTC.
    """
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    if missing_columns := [name for name in schema if name not in source_types]:
        raise ValueError(f"the input lacks these columns: {', '.join(missing_columns)}")

    def conform_column(name: str, dtype: str) -> Column | str:
        if source_types[name] == dtype and name in df.columns:
            return name
        if (source_types[name], dtype) == ("timestamp_ntz", "timestamp"):
            return from_utc_ntz(col(name)).alias(name)
        return col(name).cast(dtype).alias(name)

    return df.select(*(conform_column(name, dtype) for name, dtype in schema.items()))
