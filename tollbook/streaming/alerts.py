"""Route alerts with hysteresis: they fire immediately and resolve only after a sustained recovery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from tollbook.functions.clock import EPOCH, MICROSECOND, WINDOW, shift_timestamp
from tollbook.interval import Interval
from tollbook.operators.joins import join_null_safe
from tollbook.operators.reliability import (
    FIRING,
    OK,
    find_alert_transitions,
    error_windows,
)
from tollbook.operators.rollups import sum_by
from tollbook.schema import LOG_COLUMNS, only
from tollbook.sinks.catalog import Namespace
from tollbook.sinks.incremental import Batch, IncrementalTable
from tollbook.sinks.partitioned import BY_HOUR, SINGLE_PARTITION, PartitionGranularity
from tollbook.streaming.runner import StreamJob
from tollbook.workspace import (
    cached,
    checkpoint,
    checkpoint_with_aggregates,
    run_concurrently,
)

_EPISODE_COLUMNS = "http_route string, fired_at timestamp, ok_from timestamp"


class AlertStream(StreamJob):
    """Maintains `route_alert_changes`, with one row per state transition between ok and firing.

    Windowed counts are stored in `route_error_windows`. Each route in a batch is re-evaluated from its earliest
    affected window, or from the start of the alert firing at that time, so late data can add, move or retract an
    earlier transition. `route_last_alerts` has one row per route that has ever fired, so older transitions are read
    only for rows that predate a route's latest alert. Only partitions whose transitions changed are rewritten.
    """

    input_columns = only(LOG_COLUMNS, "timestamp", "http_route", "status_code")

    def __init__(
        self, namespace: Namespace, grain: PartitionGranularity = BY_HOUR
    ) -> None:
        self.windows = IncrementalTable(namespace, "route_error_windows", grain)
        self.changes = IncrementalTable(namespace, "route_alert_changes", grain)
        self.last_alerts = IncrementalTable(
            namespace, "route_last_alerts", SINGLE_PARTITION, at="fired_at"
        )

    def apply(self, batch: Batch, df: DataFrame) -> None:
        spark = df.sparkSession
        with cached(error_windows(df.filter(col("timestamp").isNotNull()))) as counts:
            self.windows.merge(
                batch,
                counts,
                lambda combined_df: sum_by(combined_df, ["http_route", "window_start"]),
            )
            changes_pending = self.changes.begin(
                batch, like=find_alert_transitions(counts)
            )
            if not (
                self.last_alerts.begin(
                    batch, like=spark.createDataFrame([], _EPISODE_COLUMNS)
                )
                or changes_pending
            ):
                return
            restart_points, affected_interval = self._restart_points(counts)

        def read_since_restart(table: IncrementalTable) -> DataFrame:
            existing_df = join_null_safe(
                table.read(affected_interval),
                restart_points.select("http_route", "restart_at"),
                ["http_route"],
            )
            return existing_df.filter(col("window_start") >= col("restart_at")).drop(
                "restart_at"
            )

        new_transitions = checkpoint(
            find_alert_transitions(read_since_restart(self.windows))
        )
        run_concurrently(
            spark,
            lambda: changes_pending
            and self._replace_changes(
                batch, read_since_restart(self.changes), new_transitions
            ),
            lambda: self.last_alerts.upsert(
                batch,
                _get_latest_alerts(restart_points, new_transitions),
                ["http_route"],
            ),
        )

    def result(self) -> DataFrame:
        return self.changes.read()

    def _restart_points(self, counts: DataFrame) -> tuple[DataFrame, Interval]:
        """Return each affected route's restart point, and the interval starting at the earliest one.

        A restart point is the latest window, up to the route's first affected one, that it entered in the ok state.
        """
        touched_at = col("touched_at")
        fired_at = col("fired_at")
        restart_if_ok = when(
            fired_at.isNull() | (touched_at >= col("ok_from")), touched_at
        )
        affected_routes = counts.groupBy("http_route").agg(
            F.min("window_start").alias("touched_at")
        )
        restart_points = join_null_safe(
            affected_routes, self.last_alerts.read(), ["http_route"], "left"
        )
        restart_points = restart_points.withColumn(
            "restart_at", restart_if_ok.when(touched_at >= fired_at, fired_at)
        )
        aggregates = {
            "earliest": F.min(unix_micros("restart_at")),
            "last_unknown": F.max(when(isnull("restart_at"), unix_micros(touched_at))),
        }
        restart_points, bounds = checkpoint_with_aggregates(
            restart_points, **aggregates
        )
        if bounds["last_unknown"] is not None:
            history_df = self.changes.read(
                Interval(end=EPOCH + bounds["last_unknown"] * MICROSECOND)
            )
            previous = _get_latest_change(col("window_start") < touched_at)
            restart_at = when(
                previous["state"] == FIRING, previous["window_start"]
            ).otherwise(touched_at)
            points_from_history = (
                join_null_safe(
                    restart_points.filter(isnull("restart_at")),
                    history_df,
                    ["http_route"],
                    "left",
                )
                .groupBy(*restart_points.drop("restart_at").columns)
                .agg(restart_at.alias("restart_at"))
            )
            restart_points, bounds = checkpoint_with_aggregates(
                restart_points.dropna(subset="restart_at").unionByName(
                    points_from_history
                ),
                **aggregates,
            )
        if bounds["earliest"] is None:
            return restart_points, Interval(EPOCH, EPOCH)
        return restart_points, Interval(start=EPOCH + bounds["earliest"] * MICROSECOND)

    def _replace_changes(
        self, batch: Batch, old_transitions: DataFrame, new_transitions: DataFrame
    ) -> None:
        diff_df = _compute_net_changes(
            _with_multiplicity(old_transitions, -1).unionByName(
                _with_multiplicity(new_transitions, 1)
            )
        )
        diff_df, diff_summary = checkpoint_with_aggregates(
            diff_df, partitions=collect_set(self.changes.partition())
        )
        if partitions := list(diff_summary["partitions"]):
            self.changes.apply(
                batch,
                partitions,
                lambda existing_df: _compute_net_changes(
                    _with_multiplicity(existing_df, 1).unionByName(diff_df)
                ).drop("copies"),
            )


def _get_latest_change(condition: Column) -> Column:
    return F.max(when(condition, struct("window_start", "state")))


def _get_latest_alerts(
    restart_points: DataFrame, new_transitions: DataFrame
) -> DataFrame:
    """Return `fired_at` and `ok_from` (null while firing) for each route whose latest alert may have changed.

    A retracted alert is replaced by a zero-length alert at the point from which the route is known to be ok.
    """
    latest = _get_latest_change(lit(True))
    retracted_at = F.max(when(col("fired_at") >= col("restart_at"), col("restart_at")))
    next_window_start = shift_timestamp(latest["window_start"], WINDOW)
    ok_from = when(latest["state"] == OK, next_window_start).when(
        latest["state"].isNull(), retracted_at
    )
    fired_at = coalesce(
        _get_latest_change(col("state") == FIRING)["window_start"], retracted_at
    )
    return (
        join_null_safe(restart_points, new_transitions, ["http_route"], "left")
        .groupBy("http_route")
        .agg(fired_at.alias("fired_at"), ok_from.alias("ok_from"))
        .dropna(subset="fired_at")
    )


def _with_multiplicity(transitions: DataFrame, multiplicity: int) -> DataFrame:
    return transitions.withColumn("copies", lit(multiplicity))


def _compute_net_changes(transitions: DataFrame) -> DataFrame:
    """Sum `copies` across otherwise identical rows and drop those that net to zero."""
    return sum_by(transitions, transitions.drop("copies").columns).filter(
        col("copies") != 0
    )
