"""What the fields of a logged request mean: errors, usable latencies and impossible values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

NOT_FOUND = 404
# Unauthorized, Forbidden and Too Many Requests.
DENIED_STATUS_CODES = (401, 403, 429)


def in_status_class(hundreds: int) -> Column:
    """Whether the status is in a class; 4 stands for 400 to 499. Null for a null status."""
    return col("status_code").between(hundreds * 100, hundreds * 100 + 99)


def is_error() -> Column:
    """Whether the server failed. Client errors do not count against a route."""
    return in_status_class(5)


def is_success() -> Column:
    """Whether the request was served or redirected."""
    return col("status_code").between(200, 399)


def is_not_found() -> Column:
    """Whether the path does not exist."""
    return col("status_code") == NOT_FOUND


def is_denied() -> Column:
    """Whether the caller was turned away."""
    return col("status_code").isin(*DENIED_STATUS_CODES)


def has_valid_latency() -> Column:
    """Whether the latency is finite and not negative. NaN fails because it sorts above infinity."""
    latency = col("response_time_ms")
    return (latency >= 0) & (latency < math.inf)


def valid_latency() -> Column:
    """The latency if it is usable, otherwise null."""
    return when(has_valid_latency(), col("response_time_ms"))


def billable_bytes() -> Column:
    """Outgoing bytes, with missing and negative sizes as 0."""
    return greatest("bytes_sent", lit(0))


def domain_violations() -> dict[str, Column]:
    """Values that no real request has, by rule name. A null breaks no rule."""
    return {
        "status_out_of_range": ~col("status_code").between(100, 599),
        "negative_latency": col("response_time_ms") < 0,
        "negative_bytes_sent": col("bytes_sent") < 0,
        "negative_bytes_received": col("bytes_received") < 0,
    }


def rejection_rules() -> dict[str, Column]:
    """The domain rules, and one for NaN and infinite latencies, which would spoil a window's mean."""
    return domain_violations() | {
        "non_finite_latency": F.abs("response_time_ms") >= math.inf
    }
