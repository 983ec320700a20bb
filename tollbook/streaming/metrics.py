"""Streaming aggregations over requests, raw log lines and late-arriving records."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    try_divide,
    xxhash64,
)

from tollbook.functions.clock import WINDOW, shift_timestamp, window_start
from tollbook.functions.requests import is_error, valid_latency
from tollbook.operators.rollups import (
    Rollups,
    merge_route_metrics,
    merge_status_metrics,
    rollup,
    build_stacked_rollups,
    status_metrics,
    sum_by,
    with_window_end,
)
from tollbook.schema import (
    LATE_LOG_COLUMNS,
    LINE_COLUMNS,
    LOG_COLUMNS,
    ROUTE_COLUMNS,
    STATUS_KEYS,
    WINDOW_BOUNDS,
    only,
)
from tollbook.sinks.catalog import Namespace
from tollbook.sinks.incremental import (
    FIRST_LOAD,
    Batch,
    IncrementalTable,
    SideOutputTable,
)
from tollbook.sinks.partitioned import (
    BY_HOUR,
    PartitionGranularity,
    TimePartitionedTable,
)
from tollbook.sources.lines import is_accepted, parse_lines, clear_accepted_raw_text
from tollbook.streaming.runner import StreamJob
from tollbook.workspace import (
    cached,
    checkpoint_with_aggregates,
    run_concurrently,
    scratch_checkpoints,
)


class MetricsStream(StreamJob):
    """Incrementally updates `route_metrics` and `status_metrics`, with one row per window and key."""

    def __init__(
        self, namespace: Namespace, grain: PartitionGranularity = BY_HOUR
    ) -> None:
        self.route = IncrementalTable(namespace, "route_metrics", grain)
        self.status = IncrementalTable(namespace, "status_metrics", grain)

    def apply(self, batch: Batch, batch_df: DataFrame) -> None:
        with cached(build_stacked_rollups(batch_df, mergeable=True)) as stacked_df:
            route_df, status_df = Rollups.unstack(stacked_df)
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.route.merge(batch, route_df, merge_route_metrics),
                lambda: self.status.merge(batch, status_df, merge_status_metrics),
            )

    def result(self) -> DataFrame:
        return Rollups(
            self.route.read().select(*ROUTE_COLUMNS), self.status.read()
        ).stacked()


class LineStatusStream(StreamJob):
    """Incrementally updates `status_metrics` from raw collector lines, deduplicated by `line_id`.

    Only a line's timestamp and status must parse; lines that fail go to `quarantined_lines`. Processed IDs are
    stored in `seen_lines`, partitioned by hour of `received_at`. A redelivered line has the same `received_at`,
    so deduplication only needs to scan that partition, however late the line arrives.
    """

    input_columns = LINE_COLUMNS

    def __init__(
        self, namespace: Namespace, grain: PartitionGranularity = BY_HOUR
    ) -> None:
        self.status = IncrementalTable(namespace, "status_metrics", grain)
        self.quarantine = SideOutputTable(namespace, "quarantined_lines")
        self.seen = TimePartitionedTable(
            namespace, "seen_lines", BY_HOUR, at="received_at"
        )

    def apply(self, batch: Batch, batch_df: DataFrame) -> None:
        seen_columns = ["line_id", "received_at", lit(batch.tag).alias("batch")]
        self.seen.ensure(batch_df.select(*seen_columns))
        # Exclude IDs recorded by this batch so that a retry identifies the same lines as new.
        seen_df = self.seen.read_partitions(self.seen.partitions_of(batch_df)).filter(
            col("batch") != batch.tag
        )
        parsed_df = clear_accepted_raw_text(
            parse_lines(batch_df, ["timestamp", *STATUS_KEYS])
        )
        with cached(
            parsed_df.distinct().join(seen_df, "line_id", "left_anti")
        ) as new_df:
            run_concurrently(
                batch_df.sparkSession,
                lambda: self.status.merge(
                    batch,
                    status_metrics(new_df.filter(is_accepted())),
                    merge_status_metrics,
                ),
                lambda: self.quarantine.put(
                    batch,
                    new_df.filter(~is_accepted()).select(*LINE_COLUMNS, "verdict"),
                ),
            )
            self.seen.append(new_df.select(*seen_columns))

    def result(self) -> DataFrame:
        return self.status.read()


class LateStatusStream(StreamJob):
    """Merges late-arriving records into `status_metrics`, tracking the number per metric row in `late_count`.

    A record that arrives more than `grace` after the end of its window goes to `too_late_requests` instead.
    Lateness depends only on the record's event time and arrival time, so processing order does not affect it.
    """

    input_columns = LATE_LOG_COLUMNS

    def __init__(
        self,
        namespace: Namespace,
        grain: PartitionGranularity = BY_HOUR,
        grace: timedelta = timedelta(hours=6),
    ) -> None:
        self.status = IncrementalTable(namespace, "status_metrics", grain)
        self.too_late = SideOutputTable(namespace, "too_late_requests")
        self.grace = grace

    @scratch_checkpoints()
    def store(self, logs_df: DataFrame, batch: Batch = FIRST_LOAD) -> None:
        """Load on-time requests. Each additional load must use a distinct `batch`, or it is rejected."""
        counts_df = status_metrics(logs_df).withColumn(
            "late_count", lit(0).cast("bigint")
        )
        counts_df, aggregates = checkpoint_with_aggregates(
            counts_df, digest=bit_xor(xxhash64(*counts_df.columns))
        )
        self.status.merge(
            batch._replace(digest=str(aggregates["digest"])),
            counts_df,
            merge_status_metrics,
        )

    def apply(self, batch: Batch, batch_df: DataFrame) -> None:
        deadline = shift_timestamp(window_start(), WINDOW + self.grace)
        is_within_grace = coalesce(col("arrived_at") <= deadline, lit(False))
        counts_df = status_metrics(batch_df.filter(is_within_grace)).withColumn(
            "late_count", col("count")
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.status.merge(batch, counts_df, merge_status_metrics),
            lambda: self.too_late.put(batch, batch_df.filter(~is_within_grace)),
        )

    def result(self) -> DataFrame:
        return self.status.read()


class SlidingTrafficStream(StreamJob):
    """Computes each route's request rate, error rate and latency over a sliding window of length `span`.

    The slide interval is one metric window. Requests are pre-aggregated per metric window, and only those
    aggregates are exploded into the overlapping sliding windows.
    """

    input_columns = only(
        LOG_COLUMNS, "timestamp", "http_route", "status_code", "response_time_ms"
    )

    def __init__(
        self,
        namespace: Namespace,
        grain: PartitionGranularity = BY_HOUR,
        span: timedelta = timedelta(minutes=15),
    ) -> None:
        if span < WINDOW or span % WINDOW:
            raise ValueError(f"the span must be a multiple of {WINDOW}")
        self.traffic = IncrementalTable(namespace, "route_traffic", grain)
        self.span = span

    def apply(self, batch: Batch, batch_df: DataFrame) -> None:
        aggregates = {
            "request_count": count("*"),
            "errors": count_if(is_error()),
            "latency_count": count(valid_latency()),
            "latency_sum_ms": F.sum(valid_latency()),
        }
        tumbling_df = rollup(
            batch_df,
            ["http_route"],
            [expr.alias(name) for name, expr in aggregates.items()],
        )
        window_starts = array(
            *(
                shift_timestamp("window_start", -offset * WINDOW)
                for offset in range(self.span // WINDOW)
            )
        )
        sliding_df = with_window_end(
            tumbling_df.withColumn("window_start", explode(window_starts)), self.span
        )
        self.traffic.merge(
            batch,
            sliding_df,
            lambda combined_df: sum_by(combined_df, ["http_route", *WINDOW_BOUNDS]),
        )

    def result(self) -> DataFrame:
        request_count = col("request_count")
        return self.traffic.read().select(
            *WINDOW_BOUNDS,
            "http_route",
            request_count,
            (request_count / self.span.total_seconds()).alias("requests_per_second"),
            (col("errors") / request_count).alias("error_rate"),
            try_divide("latency_sum_ms", "latency_count").alias("avg_response_time_ms"),
        )
