"""Streaming jobs that track visitor sessions and route silences (gaps in traffic)."""

from collections.abc import Callable, Collection
from datetime import timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tollbook.functions.clock import MICROSECOND, timestamp_literal, micros_between
from tollbook.functions.logic import any_of
from tollbook.interval import Interval, hour_ranges
from tollbook.operators.sessions import (
    MAX_IDLE_GAP,
    build_partial_visitor_sessions,
    silences,
    build_partial_sessions,
    merge_partial_sessions,
)
from tollbook.operators.visitors import SESSION_GAP
from tollbook.schema import LOG_COLUMNS, only
from tollbook.sinks.catalog import Namespace
from tollbook.sinks.incremental import Batch, IncrementalTable
from tollbook.sinks.partitioned import BY_HOUR, PartitionGranularity
from tollbook.streaming.runner import StreamJob

# Table property holding the duration, in microseconds, of the longest session ever stored.
_MAX_DURATION_PROPERTY = "tollbook.longest"


class SessionTable(IncrementalTable):
    """A table with one row per session, partitioned by the session's current end time.

    A new partial session can extend an existing session at either end, or merge two existing sessions.
    """

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        grain: PartitionGranularity,
        key: str,
        gap: timedelta,
    ) -> None:
        super().__init__(namespace, name, grain, at="last_at")
        self.key = key
        self.gap = gap

    def extend(self, batch: Batch, partial_sessions: DataFrame) -> None:
        """Merge a batch's partial sessions, from `build_partial_sessions`, into the existing sessions."""
        self.merge(
            batch,
            partial_sessions,
            lambda combined_df: merge_partial_sessions(combined_df, self.key, self.gap),
        )

    def partitions_touched_by(self, df: DataFrame) -> list[str]:
        """Return the partitions of the partial sessions and of existing sessions within `gap` of their hours."""
        # Look back two gaps: a partial session can start one gap before its end hour and merge across one more.
        merge_ranges = [
            Interval(hours.start - 2 * self.gap, hours.end + self.gap)
            for hours in hour_ranges(df, "last_at")
        ]
        if not merge_ranges:
            return []
        first_at = col("first_at")
        last_at = col("last_at")
        overlaps = any_of(
            [
                (last_at >= timestamp_literal(iv.start))
                & (first_at <= timestamp_literal(iv.end))
                for iv in merge_ranges
            ]
        )
        lookahead = (self._longest() + 1) * MICROSECOND
        candidates_df = self.read(
            *(Interval(iv.start, iv.end + lookahead) for iv in merge_ranges)
        ).filter(overlaps)
        return self.partitions_of(candidates_df.unionByName(df))

    def apply(
        self,
        batch: Batch,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply the batch and record the maximum session duration, which bounds the lookahead for sessions to merge."""
        observation = Observation()
        max_duration = F.max(micros_between("first_at", "last_at")).alias("longest")
        self.rewrite(
            partitions,
            lambda existing_df: transform(existing_df).observe(
                observation, max_duration
            ),
            lambda: self.record_of(batch)
            | {
                _MAX_DURATION_PROPERTY: str(
                    max(self._longest(), observation.get["longest"])
                )
            },
        )

    def _longest(self) -> int:
        return int(self.properties().get(_MAX_DURATION_PROPERTY, 0))


class SessionStream(StreamJob):
    """Maintains `visitor_sessions` by sessionizing requests per remote address, with a maximum idle time of `gap`."""

    input_columns = only(
        LOG_COLUMNS, "timestamp", "status_code", "bytes_sent", "remote_addr"
    )

    def __init__(
        self,
        namespace: Namespace,
        grain: PartitionGranularity = BY_HOUR,
        gap: timedelta = SESSION_GAP,
    ) -> None:
        self.sessions = SessionTable(
            namespace, "visitor_sessions", grain, "remote_addr", gap
        )

    def apply(self, batch: Batch, df: DataFrame) -> None:
        self.sessions.extend(
            batch, build_partial_visitor_sessions(df, self.sessions.gap)
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


class SilenceStream(StreamJob):
    """Reports routes that receive no requests for longer than `max_idle_gap`.

    The `route_activity` table stores each route's traffic sessions, and silences are the gaps between them. An
    ongoing silence grows with every batch, so its duration is computed at read time.
    """

    input_columns = only(LOG_COLUMNS, "timestamp", "http_route")

    def __init__(
        self,
        namespace: Namespace,
        grain: PartitionGranularity = BY_HOUR,
        max_idle_gap: timedelta = MAX_IDLE_GAP,
    ) -> None:
        self.activity = SessionTable(
            namespace, "route_activity", grain, "http_route", max_idle_gap
        )

    def apply(self, batch: Batch, df: DataFrame) -> None:
        self.activity.extend(
            batch, build_partial_sessions(df, "http_route", self.activity.gap)
        )

    def result(self) -> DataFrame:
        return silences(self.activity.read(), self.activity.gap)
