"""Backtest alert rules against historical incident tickets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, row_number, try_divide

from tollbook.functions.clock import (
    WINDOW,
    floor_timestamp,
    period_index,
    seconds_between,
    shift_timestamp,
)
from tollbook.operators.joins import (
    broadcast_if_small,
    join_intervals,
    keep_likely_matches,
    union_measures,
)
from tollbook.operators.reliability import FAILING_MIN_ERRORS, error_windows
from tollbook.operators.rollups import sum_by
from tollbook.workspace import checkpoint

_RULE_KEYS = ("http_route", "min_percent", "hold_windows")


def backtest_rules(
    logs: DataFrame,
    tickets: DataFrame,
    percents: Sequence[int] = (5, 20, 50),
    hold_windows: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Return alert window, false positive and detection counts and mean time to detect per ticketed route and rule.

    A rule fires once `hold_windows` consecutive windows each have at least `FAILING_MIN_ERRORS` errors and an error
    rate of at least `min_percent`. A ticket is detected at the end of the first alert window that overlaps it. Open
    and zero-duration tickets are ignored. Logs are scanned once for all rules, and only per-window counts are shuffled.
    """
    routes = broadcast_if_small(tickets.select("http_route").distinct())
    percent_col, hold_col = (
        explode(lit(sorted(set(values)))) for values in (percents, hold_windows)
    )
    windows = error_windows(keep_likely_matches(logs, col("http_route"), routes)).join(
        routes, "http_route"
    )
    alerts = _with_streaks(windows.withColumn("min_percent", percent_col)).withColumn(
        "hold_windows", hold_col
    )
    alerts = checkpoint(
        alerts.filter(col("streak") >= col("hold_windows")).select(
            *_RULE_KEYS, "window_start"
        )
    )

    ticket_cols = ["started_at", "ended_at", "filed"]
    closed_tickets = tickets.filter(col("ended_at") > col("started_at"))
    closed_tickets = closed_tickets.groupBy("http_route", "started_at", "ended_at").agg(
        count("*").alias("filed")
    )
    intervals = closed_tickets.withColumns(
        {
            "interval_start": floor_timestamp("started_at", WINDOW),
            "interval_end": col("ended_at"),
        }
    )
    overlaps = join_intervals(alerts, intervals, on=["http_route"], at="window_start")
    detection_delay = seconds_between(
        "started_at", shift_timestamp(F.min("window_start"), WINDOW)
    )
    detected = overlaps.groupBy(*_RULE_KEYS, *ticket_cols).agg(
        (col("filed") * detection_delay).alias("delays")
    )
    rules = (
        union_measures(routes, closed_tickets)
        .withColumn("min_percent", percent_col)
        .withColumn("hold_windows", hold_col)
    )
    measures = union_measures(
        alerts.select(
            *_RULE_KEYS, lit(1).alias("alert_windows"), lit(1).alias("false_windows")
        ),
        overlaps.dropDuplicates([*_RULE_KEYS, "window_start"]).select(
            *_RULE_KEYS, lit(-1).alias("false_windows")
        ),
        rules.select(*_RULE_KEYS, col("filed").alias("tickets")),
        detected.select(*_RULE_KEYS, col("filed").alias("detected"), "delays"),
    )
    totals = sum_by(measures, _RULE_KEYS).fillna(0)
    return totals.withColumn(
        "avg_detect_seconds", try_divide("delays", "detected")
    ).drop("delays")


def _with_streaks(windows: DataFrame) -> DataFrame:
    """Filter to windows that breach the error thresholds and add `streak`, their position in a consecutive run."""
    errors = col("errors")
    threshold_window = Window.partitionBy("http_route", "min_percent").orderBy(
        "window_start"
    )
    run_window = Window.partitionBy("http_route", "min_percent", "run").orderBy(
        "window_start"
    )
    return (
        windows.filter(
            (errors >= FAILING_MIN_ERRORS)
            & (100 * errors >= col("min_percent") * col("requests"))
        )
        .withColumn(
            "run",
            period_index("window_start", WINDOW) - row_number().over(threshold_window),
        )
        .withColumn("streak", row_number().over(run_window))
    )
