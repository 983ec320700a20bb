"""Incrementally updated tables that apply each batch exactly once."""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tollbook.operators.joins import join_null_safe
from tollbook.sinks.catalog import Namespace, Table
from tollbook.sinks.rewritable import RewritableTable
from tollbook.workspace import cached

# Prefix of the table properties that track applied batches, one per contiguous offset range of a feed.
_APPLIED_PROPERTY = "tollbook.applied"


class Batch(NamedTuple):
    """A batch from a feed, identified by its offset range: `length` offsets starting at `number`.

    Offsets can be batch numbers, hours or arrival times, and batches may arrive out of order. An optional content
    `digest` distinguishes an exact replay from different data with the same offsets.
    """

    feed: str
    number: int
    length: int = 1
    digest: str = ""

    @property
    def end(self) -> int:
        """The exclusive end offset of the batch."""
        return self.number + self.length

    @property
    def tag(self) -> str:
        """The string identifier used to tag rows written by this batch."""
        return f"{self.feed}-{self.number}"


FIRST_LOAD = Batch("on_time", 0)


class SideOutputTable(Table):
    """A side output table with one partition per batch, so that retries do not create duplicates."""

    def __init__(self, namespace: Namespace, name: str) -> None:
        super().__init__(namespace, name, partition_column="batch")

    def put(self, batch: Batch, df: DataFrame) -> None:
        """Write a batch's side output to its partition."""
        self.replace_partitions(df.withColumn("batch", lit(batch.tag)))


class IncrementalTable(RewritableTable):
    """A table that is updated by merging in batches.

    A merge reads and rewrites only the affected partitions, so its cost is independent of table size and rows can
    arrive arbitrarily late. All state lives in the table: the property update that commits a rewrite also records
    its batch as applied.
    """

    def merge(
        self, batch: Batch, df: DataFrame, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge `df` into the table. `combine` reduces rows with the table's schema to one row per key."""
        self._update(
            batch, df, lambda existing_df: combine(existing_df.unionByName(df))
        )

    def upsert(self, batch: Batch, df: DataFrame, keys: Sequence[str]) -> None:
        """Replace existing rows that match `df` on `keys` and insert the rest. `keys` must determine the partition."""
        self._update(
            batch,
            df,
            lambda existing_df: join_null_safe(
                existing_df, df, keys, "left_anti"
            ).unionByName(df),
        )

    def partitions_touched_by(self, df: DataFrame) -> list[str]:
        """Return the partitions that merging `df` could affect."""
        return self.partitions_of(df)

    def begin(self, batch: Batch, like: DataFrame) -> bool:
        """Create or recover the table, validating its columns against `like`. Returns whether the batch is new."""
        self.ensure(like)
        if mismatched_columns := set(self.columns()) ^ {
            *like.columns,
            self.grain.column,
        }:
            raise ValueError(
                f"{self.full_name} belongs to another job: it differs from this job's table in the columns "
                f"{', '.join(sorted(mismatched_columns))}. Give this job a namespace of its own."
            )
        self.recover()
        return self.is_new(batch)

    def applied(self, feed: str) -> list[Batch]:
        """Return a feed's applied batches in offset order. Adjacent batches without digests appear as one."""
        batches = []
        for key, value in (self.properties() if self.exists() else {}).items():
            prefix, _, number = key.rpartition(".")
            if prefix == _property_prefix(feed):
                length, _, digest = value.partition(" ")
                batches.append(Batch(feed, int(number), int(length), digest))
        return sorted(batches)

    def is_new(self, batch: Batch) -> bool:
        """Return whether the batch has yet to be applied. Raises on any overlap that is not a replay."""
        for previous in self.applied(batch.feed):
            if (
                previous.number <= batch.number
                and batch.end <= previous.end
                and previous.digest == batch.digest
            ):
                return False
            if previous.number < batch.end and batch.number < previous.end:
                raise ValueError(
                    f"{self.full_name} has {previous}, which {batch} overlaps but does not repeat"
                )
        return True

    def apply(
        self,
        batch: Batch,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite `partitions` for a new batch and record the batch as applied."""
        self.rewrite(partitions, transform, lambda: self.record_of(batch))

    def record_of(self, batch: Batch) -> dict[str, str]:
        """Build the table property that marks a new batch as applied."""
        for previous in self.applied(batch.feed):
            if previous.end == batch.number and not (previous.digest or batch.digest):
                batch = previous._replace(length=previous.length + batch.length)
        return {
            f"{_property_prefix(batch.feed)}.{batch.number}": f"{batch.length} {batch.digest}".strip()
        }

    def _update(
        self, batch: Batch, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        if not self.begin(batch, like=df):
            return
        with cached(df):
            if partitions := self.partitions_touched_by(df):
                self.apply(batch, partitions, transform)


def _property_prefix(feed: str) -> str:
    """Build a feed's prefix. Its name is hex-encoded because Spark redacts properties with "url", as in "hourly"."""
    return f"{_APPLIED_PROPERTY}.{feed.encode().hex()}"
