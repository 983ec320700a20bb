"""Route latency metrics: percentiles, histograms, slowest requests, concurrency and baselines."""

import math
from collections.abc import Iterator, Sequence
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    covar_pop,
    desc,
    explode,
    get,
    greatest,
    lit,
    posexplode,
    row_number,
    sqrt,
    stack,
    struct,
    timestamp_micros,
    try_divide,
    unix_micros,
    var_pop,
    when,
)

from tollbook.functions.clock import (
    DAY,
    HOUR,
    floor_timestamp,
    hour_start,
    utc_day,
    window_start,
)
from tollbook.functions.requests import has_valid_latency, in_status_class
from tollbook.operators.joins import broadcast_if_small, join_null_safe, split_hot_keys
from tollbook.operators.quantiles import exact_percentiles
from tollbook.operators.rollups import sum_by
from tollbook.schema import to_ddl
from tollbook.workspace import checkpoint_with_aggregates

PERCENTILES = (50, 95, 99)
HISTOGRAM_BOUNDS_MS = (5, 10, 25, 50, 100, 250, 500, 1000, 2500, 5000, 10000)
MAX_REQUEST_DURATION_MS = DAY // timedelta(milliseconds=1)

# The concurrency sweep sorts events per route and time block. Blocks with too many events are split into slices.
_SWEEP_BLOCK = timedelta(minutes=1)
_SWEEP_SLICE = timedelta(milliseconds=100)
# Below this fraction of unexplained variance, the residual is lost to floating-point cancellation.
_EXACT_FIT_TOLERANCE = 1e-6


def hourly_percentiles(
    logs: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact percentiles of valid latencies per hour and route, without interpolation."""
    latencies = logs.filter(has_valid_latency()).select(
        hour_start(), "http_route", "response_time_ms"
    )
    percentiles_by_name = {
        f"p{percentile}_ms": percentile for percentile in percentiles
    }
    return exact_percentiles(
        latencies, ["hour_start", "http_route"], "response_time_ms", percentiles_by_name
    )


def hourly_histogram(
    logs: DataFrame, bounds_ms: Sequence[int] = HISTOGRAM_BOUNDS_MS
) -> DataFrame:
    """Compute bin and cumulative counts of valid latencies per hour and route. A null `upper_ms` means unbounded."""
    bounds = sorted(set(bounds_ms))
    cumulative_counts = [count_if(col("response_time_ms") <= bound) for bound in bounds]
    count = col("cumulative_count")
    position = col("position")
    return (
        logs.filter(has_valid_latency())
        .groupBy(hour_start(), "http_route")
        .agg(array(*cumulative_counts, F.count("*")).alias("counts"))
        .select("*", posexplode("counts").alias("position", "cumulative_count"))
        .select(
            "hour_start",
            "http_route",
            get(lit(bounds), position).alias("upper_ms"),
            (count - coalesce(get("counts", position - 1), lit(0))).alias("bin_count"),
            count,
            (count / get("counts", len(bounds))).alias("cumulative_share"),
        )
    )


def slowest_requests(logs: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` slowest requests per day and route. Spark applies the limit per task, before the shuffle."""
    details = ["timestamp", "path", "remote_addr", "status_code"]
    rank_window = Window.partitionBy("day", "http_route").orderBy(
        desc("response_time_ms"), *map(asc_nulls_last, details)
    )
    return (
        logs.filter(has_valid_latency())
        .select("*", utc_day())
        .select(
            "day",
            "http_route",
            row_number().over(rank_window).alias("place"),
            "response_time_ms",
            *details,
        )
        .filter(col("place") <= top_n)
    )


def peak_concurrency(logs: DataFrame, most_sorted: int = 1_000_000) -> DataFrame:
    """Compute requests started, peak concurrency and the time it was first reached, per hour and route.

    Concurrency is a running sum of start and end events, measured at each request start. Sorting a route's entire
    log would put the busiest route in a single task, so the sum is computed in short time blocks. Each block is
    reduced to its net change and its peak relative to its initial concurrency, and these summaries are then combined
    like individual events. A request is shuffled as one row (two if it ends in another block) and only then expanded
    into events. Blocks that may exceed `most_sorted` events are instead pre-aggregated by timestamp and by slice.
    """
    latency = col("response_time_ms")
    start_block = floor_timestamp("timestamp", _SWEEP_BLOCK)
    end_block = floor_timestamp(_request_end(), _SWEEP_BLOCK)
    request_blocks = when(
        start_block != end_block, array(start_block, end_block)
    ).otherwise(array(start_block))
    requests = (
        logs.filter((latency > 0) & (latency <= MAX_REQUEST_DURATION_MS))
        .withColumn("duration_ms", ceil(latency))
        .select(
            explode(request_blocks).alias("block"),
            "timestamp",
            "duration_ms",
            "http_route",
        )
    )
    peak_columns = {
        "peak": when(col("started") > 0, col("change")),
        "peak_at": col("at"),
    }
    # Halve the limit because each request produces up to two events per block.
    regular_df, hot_df = split_hot_keys(
        requests, ["block", "http_route"], most_sorted // 2
    )
    blocks = _combine_sweep_blocks(
        _events_in_block(_repartition_by_block(regular_df)).withColumns(peak_columns)
    )
    if hot_df is not None:
        event_totals = sum_by(
            _events_in_block(hot_df).drop("block"), ["http_route", "at"]
        )
        event_totals = _repartition_by_block(
            event_totals.withColumn("block", floor_timestamp("at", _SWEEP_SLICE))
        )
        slices = _combine_sweep_blocks(event_totals.withColumns(peak_columns))
        blocks = blocks.unionByName(_combine_sweep_blocks(slices, _SWEEP_BLOCK))
    blocks = _combine_sweep_blocks(blocks, HOUR)
    initial_concurrency = F.sum("change").over(
        Window.partitionBy("http_route").orderBy("at")
    ) - col("change")
    return blocks.select(
        col("at").alias("hour_start"),
        "http_route",
        "started",
        (initial_concurrency + col("peak")).alias("peak_in_flight"),
        "peak_at",
    ).filter(col("started") > 0)


def track_baseline(
    logs: DataFrame, alpha: float = 0.1, spike_cap: float = 3.0
) -> DataFrame:
    """Compute mean latency, a moving baseline and the mean's ratio to the previous baseline, per route and window.

    The baseline is an exponential moving average with smoothing factor `alpha`. Each window's mean is capped at
    `spike_cap` times the baseline to limit the effect of spikes. The cap makes the recurrence sequential, so it
    runs over the sorted window means batch by batch, carrying only the current route's baseline as state.
    """
    window_means = (
        logs.filter(has_valid_latency() & (col("response_time_ms") > 0))
        .groupBy("http_route", window_start())
        .agg(avg("response_time_ms").alias("avg_response_time_ms"))
    )

    def add_baseline_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_route, baseline = None, None
        for batch in batches:
            baselines, ratios = [], []
            for route, mean in zip(
                batch["http_route"].to_pylist(),
                batch["avg_response_time_ms"].to_pylist(),
            ):
                if baseline is None or route != current_route:
                    current_route, baseline, ratio = route, mean, None
                else:
                    ratio = mean / baseline if baseline else math.inf
                    baseline = (1 - alpha) * baseline + alpha * min(
                        mean, spike_cap * baseline
                    )
                baselines.append(baseline)
                ratios.append(ratio)
            batch = batch.append_column(
                "baseline_ms", pa.array(baselines, pa.float64())
            )
            yield batch.append_column("spike_ratio", pa.array(ratios, pa.float64()))

    return (
        window_means.repartition("http_route")
        .sortWithinPartitions("http_route", "window_start")
        .mapInArrow(
            add_baseline_columns,
            to_ddl(
                dict(window_means.dtypes, baseline_ms="double", spike_ratio="double")
            ),
        )
    )


def fit_size_regression(logs: DataFrame, min_samples: int = 30) -> DataFrame:
    """Fit a least-squares regression of latency on response size in KiB for each route's successful requests.

    The coefficients and error are computed from mergeable moments in a single pass. Only routes with a near-exact
    fit need a second pass to aggregate residuals directly. The fit is null if all of a route's sizes are equal.
    """
    points = logs.filter(
        in_status_class(2) & has_valid_latency() & (col("bytes_sent") >= 0)
    ).select(
        "http_route",
        (col("bytes_sent") / 1024).alias("kib"),
        col("response_time_ms").alias("ms"),
    )
    covariance = covar_pop("kib", "ms")
    slope = when(F.min("kib") < F.max("kib"), try_divide(covariance, var_pop("kib")))
    mse = var_pop("ms") - slope * covariance
    fits = points.groupBy("http_route").agg(
        F.count("*").alias("samples"),
        (avg("ms") - slope * avg("kib")).alias("base_ms"),
        slope.alias("ms_per_kib"),
        mse.alias("mean_square"),
        (mse < var_pop("ms") * _EXACT_FIT_TOLERANCE).alias("nearly_exact"),
    )
    fits, stats = checkpoint_with_aggregates(
        fits.filter(col("samples") >= min_samples), any_exact=bool_or("nearly_exact")
    )
    if stats["any_exact"]:
        residual = col("ms") - col("base_ms") - col("ms_per_kib") * col("kib")
        recomputed_mse = (
            join_null_safe(
                points, broadcast_if_small(fits.filter("nearly_exact")), ["http_route"]
            )
            .groupBy("http_route")
            .agg(avg(residual * residual).alias("summed"))
        )
        fits = join_null_safe(fits, recomputed_mse, ["http_route"], "left")
        fits = fits.withColumn("mean_square", coalesce("summed", "mean_square"))
    return fits.select(
        "http_route",
        "samples",
        "base_ms",
        "ms_per_kib",
        sqrt("mean_square").alias("rmse_ms"),
    )


def _request_end() -> Column:
    return timestamp_micros(unix_micros("timestamp") + col("duration_ms") * 1000)


def _events_in_block(requests: DataFrame) -> DataFrame:
    """Expand each request into start and end events, keeping those that fall within the row's `block`."""
    events = stack(lit(2), "timestamp", lit(1), _request_end(), lit(-1)).alias(
        "at", "change"
    )
    return (
        requests.select("block", "http_route", events)
        .filter(floor_timestamp("at", _SWEEP_BLOCK).eqNullSafe(col("block")))
        .withColumn("started", greatest("change", lit(0)))
    )


def _repartition_by_block(df: DataFrame) -> DataFrame:
    """Repartition by block and route, using the session's full shuffle partition count.

    Rows expand between the shuffle and the sort, so letting AQE coalesce by shuffle size would create oversized tasks.
    """
    conf = df.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return df.repartition(
        int(initial_partitions or conf.get("spark.sql.shuffle.partitions")),
        "block",
        "http_route",
    )


def _combine_sweep_blocks(df: DataFrame, width: timedelta | None = None) -> DataFrame:
    """Aggregate to one summary per route and block of `width`, or per route and existing `block` if it is omitted."""
    if width:
        df = df.withColumn("block", floor_timestamp("at", width))
    # End events sort before start events with the same timestamp.
    running_window = Window.partitionBy("block", "http_route").orderBy("at", "change")
    running_window = running_window.rowsBetween(Window.unboundedPreceding, 0)
    initial_concurrency = F.sum("change").over(running_window) - col("change")
    max_peak = F.max(struct("peak", (-unix_micros("peak_at")).alias("earliness")))
    return (
        df.withColumn("peak", initial_concurrency + col("peak"))
        .groupBy(col("block").alias("at"), "http_route")
        .agg(
            F.sum("started").alias("started"),
            F.sum("change").alias("change"),
            max_peak["peak"].alias("peak"),
            timestamp_micros(-max_peak["earliness"]).alias("peak_at"),
        )
    )
