"""Late-arriving data handling: recompute the affected hours or upsert into the existing rollup."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    size,
    struct,
    unix_micros,
    xxhash64,
)

from tollbook.functions.clock import utc_day
from tollbook.functions.logic import array_literal
from tollbook.interval import hour_ranges
from tollbook.jobs.hourly import RunReport, rebuild_hours
from tollbook.operators.rollups import merge_route_metrics, rollup, route_measures
from tollbook.schema import ROUTE_COLUMNS, ROUTE_KEYS, conform_to_schema
from tollbook.sinks.catalog import Namespace
from tollbook.sinks.incremental import FIRST_LOAD, Batch, IncrementalTable
from tollbook.sinks.metric_tables import MetricTables
from tollbook.sinks.partitioned import BY_HOUR, PartitionGranularity
from tollbook.sources.logs import LogSource
from tollbook.workspace import (
    checkpoint,
    checkpoint_with_aggregates,
    scratch_checkpoints,
)

# Key of the feed whose offsets are arrival times in epoch microseconds.
_ARRIVALS_KEY = "arrivals"


def replace_late_hours(
    source: LogSource, late_logs: DataFrame, namespace: Namespace, run_time: datetime
) -> RunReport:
    """Recompute every hour with late rows in both tables, using the union of the source and `late_logs`.

    `late_logs` must contain all late rows for those hours, and the source must contain none of them.
    Other hours are neither read nor written. The operation is idempotent.
    """
    tables = MetricTables.replaceable(namespace)
    ranges = hour_ranges(late_logs)
    if not ranges:
        return RunReport()
    return rebuild_hours(
        source.read(*ranges).unionByName(conform_to_schema(late_logs)), tables, run_time
    )


class RouteUpserts:
    """Upserts late requests into a route rollup without rereading the original log.

    In addition to the rollup columns, each row stores its latency sum and count, so that merged means
    are exact, and `late_requests`, the number of its requests that arrived late.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str = "route_metrics",
        grain: PartitionGranularity = BY_HOUR,
    ) -> None:
        self.table = IncrementalTable(namespace, name, grain)

    def store(self, logs: DataFrame, batch: Batch = FIRST_LOAD) -> None:
        """Load on-time requests. Each subsequent load must use a distinct batch or it is rejected."""
        self._merge_requests(batch, logs, are_late=False)

    def merge(self, batch: Batch, late_logs: DataFrame) -> None:
        """Merge a batch of late requests. Batches may arrive in any order, and identical replays are skipped."""
        self._merge_requests(batch, late_logs, are_late=True)

    @scratch_checkpoints()
    def merge_by_arrival_day(self, late_logs: DataFrame) -> None:
        """Merge one batch per UTC day of `arrived_at`, oldest first.

        A batch is identified by its min and max arrival time and a digest of its rows. Calls may therefore split
        the input at any arrival time, run in any order, and replay earlier data. Rows that overlap an applied batch
        without matching it exactly could be either new or duplicates. Such rows, and rows with a null
        `arrived_at`, raise `ValueError` before anything is merged.
        """
        offset = unix_micros("arrived_at")
        min_offset, max_offset, null_count = late_logs.agg(
            F.min(offset), F.max(offset), count_if(offset.isNull())
        ).first()
        if null_count:
            raise ValueError(f"{null_count} late rows have no time of arrival")
        if min_offset is None:
            return
        applied_batches = self.table.applied(_ARRIVALS_KEY)
        bounds = [
            bound
            for batch in applied_batches
            for bound in (batch.number, batch.end)
            if min_offset < bound <= max_offset
        ]
        range_index = size(
            F.filter(array_literal(bounds, "bigint"), lambda bound: bound <= offset)
        )
        offset_aggs = [F.min(offset).alias("first"), F.max(offset).alias("last")]
        batched_logs = late_logs.withColumn(
            "part", struct(utc_day("arrived_at"), range_index)
        )
        partial_aggs = checkpoint(_pieces(batched_logs, ["part"], offset_aggs))

        batch_stats = (
            partial_aggs.groupBy("part")
            .agg(F.min("first"), F.max("last"), F.sum("digest"))
            .drop("part")
            .collect()
        )
        batches = sorted(
            Batch(_ARRIVALS_KEY, start, end + 1 - start, str(digest))
            for start, end, digest in batch_stats
        )
        for batch in list(filter(self.table.is_new, batches)):
            batch_df = partial_aggs.filter(
                col("first").between(batch.number, batch.end - 1)
            )
            self._merge(batch, batch_df.drop("part", "first", "last"), are_late=True)

    def read(self) -> DataFrame:
        """Read the current rollup, including both on-time and late requests."""
        return self.table.read().select(*ROUTE_COLUMNS, "late_requests")

    @scratch_checkpoints()
    def _merge_requests(self, batch: Batch, logs: DataFrame, are_late: bool) -> None:
        partial_aggs, totals = checkpoint_with_aggregates(
            _pieces(logs), digest=F.sum("digest")
        )
        self._merge(
            batch._replace(digest=str(totals["digest"])), partial_aggs, are_late
        )

    def _merge(self, batch: Batch, partial_aggs: DataFrame, are_late: bool) -> None:
        late_requests = col("request_count") if are_late else lit(0).cast("bigint")
        updates_df = partial_aggs.drop("digest").withColumn(
            "late_requests", late_requests
        )
        self.table.merge(
            batch,
            updates_df,
            lambda df: merge_route_metrics(df, also_sum=["late_requests"]),
        )


def _pieces(
    logs: DataFrame, by: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute mergeable partial route aggregates, each with an additive, order-independent `digest` of its requests."""
    request = struct(
        "timestamp", *ROUTE_KEYS, "response_time_ms", "bytes_sent", "bytes_received"
    )
    digest = F.sum(xxhash64(request).cast("decimal(20)")).alias("digest")
    return rollup(
        logs, [*ROUTE_KEYS, *by], [*route_measures(mergeable=True), digest, *extra_aggs]
    )
