"""Data quality checks on the logs: invalid values, inconsistent key spellings, duplicates and missing values."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    isnan,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from tollbook.functions.clock import DAY, floor_timestamp, utc_day
from tollbook.functions.logic import any_of, sum_if
from tollbook.functions.requests import domain_violations, rejection_rules
from tollbook.functions.text import PLACEHOLDERS, canonical_host, canonical_route
from tollbook.operators.joins import (
    MOST_FILTER_KEYS,
    broadcast_if_small,
    mark_likely_matches,
)
from tollbook.operators.rollups import byte_totals, latency_stats, rollup
from tollbook.schema import LOG_COLUMNS, ROUTE_COLUMNS, ROUTE_KEYS
from tollbook.workspace import checkpoint

# One value column per data type, so that numbers are compared numerically and never cast to strings.
_VALUE_SLOTS = {"string": "text", "bigint": "whole", "double": "real"}
# If more than this fraction of distinct rows have duplicates, most of the log needs a full-row comparison anyway.
_MOST_REPEATED_SHARE = 1 / 3


def count_domain_violations(logs: DataFrame) -> DataFrame:
    """Return one row per domain rule with the number of requests that violate it."""
    rules = domain_violations()
    counts = logs.agg(
        *(count_if(is_violated).alias(rule) for rule, is_violated in rules.items())
    )
    return counts.unpivot([], list(rules), "rule", "violations")


def get_rejected_requests(logs: DataFrame) -> DataFrame:
    """Return the full rows that fail validation, with the names of the violated rules in `broken_rules`."""
    violated_rules = array(
        *(when(is_violated, rule) for rule, is_violated in rejection_rules().items())
    )
    return logs.filter(_violates_any_rule()).withColumn(
        "broken_rules", array_compact(violated_rules)
    )


def validated_route_metrics(logs: DataFrame) -> DataFrame:
    """Compute the route rollup over valid requests, counting rejected requests in `rejected_count`."""
    is_rejected = col("rejected")
    flagged_logs = logs.withColumn(
        "rejected", _violates_any_rule().eqNullSafe(True)
    ).withColumns(
        {
            name: when(~is_rejected, col(name))
            for name in ("response_time_ms", "bytes_sent", "bytes_received")
        }
    )
    counts = [
        count_if(~is_rejected).alias("request_count"),
        count_if(is_rejected).alias("rejected_count"),
    ]
    metrics = rollup(flagged_logs, ROUTE_KEYS, counts + latency_stats() + byte_totals())
    return metrics.select(*ROUTE_COLUMNS, "rejected_count")


def find_key_variants(logs: DataFrame) -> DataFrame:
    """Return each route or host spelling variant, with the most common spelling and the variant's share of requests.

    Rollups match keys exactly, so a difference in case, whitespace or port splits a route's or host's metrics.
    """
    keys = ["key_column", "canonical"]
    canonical = when(
        col("key_column") == "hostname", canonical_host("spelling")
    ).otherwise(canonical_route("spelling"))
    spelling_counts = checkpoint(
        logs.unpivot([], list(ROUTE_KEYS), "key_column", "spelling")
        .groupBy("key_column", "spelling")
        .agg(F.count("*").alias("requests"))
        .withColumn("canonical", canonical)
    )
    most_common = F.min(struct(-col("requests"), "spelling"))["spelling"]
    inconsistent_keys = (
        spelling_counts.groupBy(*keys)
        .agg(
            most_common.alias("usual_spelling"),
            F.sum("requests").alias("total"),
            F.count("*").alias("spellings"),
        )
        .filter(col("spellings") > 1)
    )
    share = col("requests") / col("total")
    return (
        spelling_counts.join(broadcast_if_small(inconsistent_keys), keys)
        .filter(col("spelling") != col("usual_spelling"))
        .select(
            "key_column", "spelling", "usual_spelling", "requests", share.alias("share")
        )
    )


def summarize_duplicates(logs: DataFrame) -> DataFrame:
    """Measure how much exact duplicate rows inflate request and byte totals, per day and route.

    Duplicate rows share a hash, so the first pass shuffles only hashes to find candidates. Candidates are then
    compared on all columns, while other rows are only counted. Identical hashes and rows are aggregated before each
    shuffle, so heavily duplicated rows do not cause skew. The log is scanned twice and must not change between
    scans.
    """
    count = col("count")
    is_candidate = col("suspect")
    # Reduce non-candidate rows to their day and route so they can be aggregated before the shuffle.
    masked_columns = {
        name: when(is_candidate, col(name))
        for name in LOG_COLUMNS
        if name != "http_route"
    }
    masked_columns["timestamp"] = masked_columns["timestamp"].otherwise(
        floor_timestamp("timestamp", DAY)
    )
    duplicate_count = when(is_candidate, count - 1).otherwise(0)
    return (
        _mark_duplicate_candidates(logs)
        .withColumns(masked_columns)
        .groupBy(*LOG_COLUMNS, is_candidate)
        .count()
        .groupBy(utc_day(), "http_route")
        .agg(
            F.sum(count).alias("requests"),
            F.sum(count - duplicate_count).alias("distinct_rows"),
            F.sum(duplicate_count).alias("surplus_rows"),
            F.sum(duplicate_count * coalesce("bytes_sent", lit(0))).alias(
                "surplus_bytes_sent"
            ),
            F.max(duplicate_count + 1).alias("most_copies"),
        )
    )


def column_completeness(logs: DataFrame) -> DataFrame:
    """Compute null, placeholder and exact distinct counts per day and log column in a single scan."""
    columns = [name for name in LOG_COLUMNS if name != "timestamp"]
    string_value, long_value, double_value = map(col, _VALUE_SLOTS.values())
    is_null = string_value.isNull() & long_value.isNull() & double_value.isNull()
    is_unset_status = (col("position") == columns.index("status_code")) & (
        long_value == 0
    )
    is_placeholder = (
        string_value.isin(*PLACEHOLDERS) | is_unset_status | isnan(double_value)
    )
    return (
        _unpivot_columns(logs, columns)
        .groupBy("day", "position", string_value, long_value, double_value)
        .count()
        .groupBy("day", lit(columns)[col("position")].alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            sum_if("count", is_null).alias("null_count"),
            sum_if("count", is_placeholder).alias("placeholder_count"),
            count_if(~is_null).alias("distinct_count"),
        )
    )


def _mark_duplicate_candidates(logs: DataFrame) -> DataFrame:
    """Flag possible duplicates in `suspect`, with no false negatives. If there are too many, flag every row."""
    hashed = logs.select(*LOG_COLUMNS, xxhash64(*LOG_COLUMNS).alias("digest"))
    is_duplicate = col("count") > 1
    obs = Observation()
    totals = F.count("*").alias("distinct"), count_if(is_duplicate).alias("repeated")
    dup_hashes = checkpoint(
        hashed.groupBy("digest")
        .count()
        .observe(obs, *totals)
        .filter(is_duplicate)
        .select("digest")
    )
    stats = obs.get
    if stats["repeated"] > min(
        stats["distinct"] * _MOST_REPEATED_SHARE, MOST_FILTER_KEYS
    ):
        return hashed.withColumn("suspect", lit(True))
    return mark_likely_matches(hashed, col("digest"), dup_hashes, "suspect")


def _unpivot_columns(logs: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot into rows of `day`, the `position` in `columns`, and the value in its type's `_VALUE_SLOTS` column."""
    stack_args = []
    for position, name in enumerate(columns):
        col_type = "bigint" if LOG_COLUMNS[name] == "int" else LOG_COLUMNS[name]
        stack_args.append(lit(position))
        stack_args.extend(
            (col(name) if dtype == col_type else lit(None)).cast(dtype)
            for dtype in _VALUE_SLOTS
        )
    values = stack(lit(len(columns)), *stack_args).alias(
        "position", *_VALUE_SLOTS.values()
    )
    return logs.select(utc_day(), *columns).select("day", values)


def _violates_any_rule() -> Column:
    return any_of(list(rejection_rules().values()))
