"""Ingestion jobs that load valid requests and quarantine invalid ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tollbook.operators.quality import get_rejected_requests, validated_route_metrics
from tollbook.schema import LINE_COLUMNS, LOG_COLUMNS, conform_to_schema
from tollbook.sinks.catalog import Namespace, Table
from tollbook.sources.lines import (
    ACCEPTED,
    is_accepted,
    parse_lines,
    clear_accepted_raw_text,
)
from tollbook.workspace import checkpoint_with_aggregates, scratch_checkpoints


class LineLoader:
    """Loads collector lines into `access_logs` and routes malformed ones to `quarantined_lines`.

    The collector has at-least-once delivery, and redelivered rows are exact duplicates. Both tables store
    `line_id` and `received_at`, so lines are also deduplicated across loads and a failed load is safe to retry.
    """

    def __init__(self, namespace: Namespace) -> None:
        self.accepted = Table(namespace, "access_logs")
        self.quarantine = Table(namespace, "quarantined_lines")

    @scratch_checkpoints()
    def load(self, lines: DataFrame) -> tuple[int, int]:
        """Deduplicate and append new lines. Return the accepted and quarantined row counts."""
        parsed_df = clear_accepted_raw_text(
            parse_lines(conform_to_schema(lines, LINE_COLUMNS).distinct())
        )
        received_us = unix_micros("received_at")
        parsed_df, bounds = checkpoint_with_aggregates(
            parsed_df, first=F.min(received_us), last=F.max(received_us)
        )
        min_ts, max_ts = (
            timestamp_micros(lit(bounds[key]).cast("bigint"))
            for key in ("first", "last")
        )
        in_dedup_range = col("received_at").between(min_ts, max_ts)

        def append_new_rows(table: Table, df: DataFrame) -> int:
            if table.exists():
                df = df.join(
                    table.read().filter(in_dedup_range), "line_id", "left_anti"
                )
            return table.append(df)

        accepted_df = parsed_df.filter(is_accepted()).select(
            *LOG_COLUMNS, "line_id", "received_at"
        )
        malformed_df = parsed_df.filter(~is_accepted()).select(*LINE_COLUMNS, "verdict")
        return append_new_rows(self.accepted, accepted_df), append_new_rows(
            self.quarantine, malformed_df
        )

    def verdicts(self) -> DataFrame:
        """Return the parse status (`verdict`) of every stored line, with the request fields for accepted lines."""
        accepted_df = self.accepted.read().withColumn("verdict", lit(ACCEPTED))
        combined_df = accepted_df.unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return combined_df.select("line_id", "verdict", *LOG_COLUMNS)


def validate_and_roll_up(logs: DataFrame, namespace: Namespace) -> DataFrame:
    """Append invalid requests to `quarantined_requests` and the rollup of valid requests to
    `validated_route_metrics`. Return the contents of the metrics table.
    """
    metrics_table = Table(namespace, "validated_route_metrics")
    Table(namespace, "quarantined_requests").append(get_rejected_requests(logs))
    metrics_table.append(validated_route_metrics(logs))
    return metrics_table.read()
