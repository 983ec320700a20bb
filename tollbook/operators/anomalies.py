"""Detect hourly traffic spikes and drops against each route's time-of-day baseline."""

from bisect import bisect_left

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    collect_set,
    concat,
    get,
    greatest,
    inline,
    lit,
    map_filter,
    map_from_arrays,
    map_values,
    pmod,
    shiftright,
    size,
    sort_array,
    sqrt,
    transform,
    when,
    zeroifnull,
)

from tollbook.functions.clock import DAY, HOUR, period_index, period_start
from tollbook.functions.logic import array_literal
from tollbook.operators.joins import union_measures
from tollbook.workspace import checkpoint_with_aggregates

_HOURS_PER_DAY = DAY // HOUR
# For a normal distribution, the standard deviation is about this multiple of the median absolute deviation.
_MAD_SCALE_FACTOR = 1.5
_MIN_SPREAD = 5.0


def detect_traffic_anomalies(
    logs: DataFrame,
    counters: DataFrame,
    min_history: int = 7,
    min_score: float = 3.5,
    min_factor: int = 2,
) -> DataFrame:
    """Return each route's hourly spikes and drops on the days in `logs`, relative to historical hourly `counters`.

    The baseline is the route's median count over earlier recorded hours at the same time of day. An hour is recorded
    if any route has a counter for it. The score is a robust z-score: the difference from the baseline divided by the
    largest of the scaled median absolute deviation, Poisson noise and `_MIN_SPREAD`. Both inputs are first aggregated
    by route and hour, so the arrays used for medians grow only with the number of days.
    """
    hour = col("hour")
    requests = col("requests")
    baseline = col("usual_requests")
    grouped_counters = counters.groupBy(
        "http_route", period_index("hour_start", HOUR).alias("hour")
    )
    grouped_logs = logs.groupBy(
        "http_route", period_index("timestamp", HOUR).alias("hour")
    )
    hourly = union_measures(
        grouped_counters.agg(F.sum(greatest("request_count", lit(0))).alias("counted")),
        grouped_logs.agg(F.count("*").alias("logged")),
    )
    hour_cols = {
        source: when(col(source).isNotNull(), hour) for source in ("counted", "logged")
    }
    hourly, distinct_hours = checkpoint_with_aggregates(
        hourly.dropna(subset="hour"),
        **{source: collect_set(hours) for source, hours in hour_cols.items()}
    )
    scorable_hours = _get_scorable_hours(
        sorted(distinct_hours["counted"]), list(distinct_hours["logged"]), min_history
    )

    prior_counts = map_values(
        map_filter("counted", lambda counter_hour, _: counter_hour < hour)
    )
    counts = concat(
        prior_counts, array_repeat(lit(0), col("history") - size(prior_counts))
    )
    mad = _median(transform("counts", lambda count: F.abs(count - baseline)))
    score = (requests - baseline) / greatest(
        _MAD_SCALE_FACTOR * mad, sqrt(baseline), lit(_MIN_SPREAD)
    )
    is_spike = (col("score") > min_score) & (requests >= min_factor * baseline)
    is_drop = (col("score") < -min_score) & (requests * min_factor <= baseline)
    count_maps = (
        map_from_arrays(collect_list(hour_cols[source]), collect_list(source)).alias(
            source
        )
        for source in hour_cols
    )
    return (
        hourly.groupBy(
            "http_route", pmod(hour, lit(_HOURS_PER_DAY)).cast("int").alias("slot")
        )
        .agg(*count_maps)
        .select(
            "*",
            inline(
                get(
                    array_literal(
                        scorable_hours, "array<struct<hour: bigint, history: int>>"
                    ),
                    "slot",
                )
            ),
        )
        .select(
            "http_route",
            hour,
            zeroifnull(col("logged")[hour]).alias("requests"),
            counts.alias("counts"),
        )
        .withColumn("usual_requests", _median(col("counts")))
        .select(
            "http_route",
            period_start(hour, HOUR).alias("hour_start"),
            requests,
            baseline,
            score.alias("score"),
        )
        .withColumn("kind", when(is_spike, "spike").when(is_drop, "drop"))
        .dropna(subset="kind")
    )


def _get_scorable_hours(
    recorded_hours: list[int], log_hours: list[int], min_history: int
) -> list[list[dict]]:
    """For each hour of day, list the hours with enough history and their history size, up to the last logged hour."""
    days = sorted({hour // _HOURS_PER_DAY for hour in log_hours})
    last_hour = max(log_hours, default=0)
    scorable = []
    for hour_of_day in range(_HOURS_PER_DAY):
        history = [
            hour for hour in recorded_hours if hour % _HOURS_PER_DAY == hour_of_day
        ]
        hours = (day * _HOURS_PER_DAY + hour_of_day for day in days)
        entries = (
            {"hour": hour, "history": bisect_left(history, hour)}
            for hour in hours
            if hour <= last_hour
        )
        scorable.append([entry for entry in entries if entry["history"] >= min_history])
    return scorable


def _median(values: Column) -> Column:
    middle_values = (
        get(sort_array(values), shiftright(size(values) - offset, 1))
        for offset in (1, 0)
    )
    return sum(middle_values) / 2
