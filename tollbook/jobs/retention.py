"""Log retention: mask PII in older daily partitions and delete expired ones."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tollbook.functions.clock import DAY
from tollbook.functions.privacy import masked_pii_columns
from tollbook.interval import ALL_TIME, Interval
from tollbook.schema import conform_to_schema
from tollbook.sinks.catalog import Namespace
from tollbook.sinks.partitioned import BY_DAY
from tollbook.sinks.rewritable import RewritableTable


@dataclass(frozen=True)
class RetentionPolicy:
    """The maximum age, in UTC days, of a request before it is masked (`unmasked_days`) or deleted (`kept_days`)."""

    unmasked_days: int = 1
    kept_days: int = 30

    def __post_init__(self) -> None:
        if not 0 <= self.unmasked_days <= self.kept_days:
            raise ValueError("the unmasked days must lie between 0 and the kept days")


@dataclass(frozen=True)
class RetentionReport:
    """The number of daily partitions that a run deleted and masked."""

    deleted_days: int
    masked_days: int


class RetainedLog:
    """The `retained_logs` table, partitioned by day. It can also be used as a log source.

    Each row has an `is_masked` flag. Parquet statistics on that column identify the partitions that need masking,
    including masked partitions that later received new rows, so the job needs no separate state.
    """

    def __init__(self, namespace: Namespace) -> None:
        self.table = RewritableTable(namespace, "retained_logs", BY_DAY, at="timestamp")

    def add(self, logs: DataFrame) -> int:
        """Append requests unmasked and return the row count. Rows without a timestamp cannot expire and are dropped."""
        unmasked_df = (
            conform_to_schema(logs)
            .filter(ALL_TIME.holds())
            .withColumn("is_masked", lit(False))
        )
        self.table.ensure(unmasked_df)
        self.table.recover()
        return self.table.append(unmasked_df)

    def read(
        self, interval: Interval = ALL_TIME, *extra_intervals: Interval
    ) -> DataFrame:
        """Return the retained requests in the given intervals."""
        return self.table.read(interval, *extra_intervals).drop("is_masked")

    def enforce(
        self, run_date: date, policy: RetentionPolicy = RetentionPolicy()
    ) -> RetentionReport:
        """Truncate expired partitions and mask those that are due. Others are not rewritten, so a rerun is a no-op."""
        midnight = datetime.combine(run_date, time(), UTC)
        mask_window = Interval(
            midnight - policy.kept_days * DAY, midnight - policy.unmasked_days * DAY
        )
        self.table.recover()
        if expired := self.table.partitions_of(
            self.table.read(Interval(end=mask_window.start))
        ):
            self.table.empty(expired)
        if unmasked := self.table.partitions_of(
            self.table.read(mask_window).filter(col("is_masked") == lit(False))
        ):
            self.table.rewrite(
                unmasked,
                lambda df: df.withColumns(
                    masked_pii_columns() | {"is_masked": lit(True)}
                ),
            )
        return RetentionReport(len(expired), len(unmasked))
