"""Next-day forecasting of hourly request counts per route."""

from datetime import datetime, timedelta
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    posexplode,
    size,
    struct,
    when,
)

from tollbook.functions.clock import DAY, EPOCH, HOUR, period_index, period_start
from tollbook.interval import Interval
from tollbook.workspace import checkpoint

HOURS_PER_DAY = DAY // HOUR
# Typical relative variation in a healthy gateway's traffic, beyond Poisson noise.
_USUAL_VARIATION = 0.15
# Hourly rates are capped at this multiple of their typical value, plus a margin for Poisson noise.
_BURST_CAP = 1.5
# A harmonic with k cycles per day is halved when its power equals _SMOOTHING * k**3 * noise.
_SMOOTHING = 0.1
_MAX_COUNTS_PER_BATCH = 2**21


class _History(NamedTuple):
    """Hour offsets from the forecast start, with each hour's log coverage and recency weight."""

    hours: np.ndarray
    logged: np.ndarray
    recency: np.ndarray


def forecast_next_day(
    logs: DataFrame, start: datetime, half_life: timedelta = 14 * DAY
) -> DataFrame:
    """Return predicted and actual (so far) requests for the 24 hours from `start`, for each route seen before it.

    All earlier rows are used for training, with a weight that halves every `half_life`. Days and hours are also
    weighted by gateway traffic, so neither an outage nor a row with a bad timestamp is mistaken for low demand.
    Bursts are capped, and the mean daily profile is smoothed according to the day-to-day variance.
    """
    horizon = Interval(start, start + DAY)
    horizon.require_whole_hours()
    start_hour = (start - EPOCH) // HOUR
    offset = col("ahead")
    hourly = checkpoint(
        logs.filter(Interval(end=horizon.end).holds())
        .groupBy(
            "http_route", (period_index("timestamp", HOUR) - start_hour).alias("ahead")
        )
        .count()
    )
    history = _compute_hour_weights(
        dict(hourly.filter(offset < 0).groupBy("ahead").sum("count").collect())
        or {-1: 1},
        half_life,
    )
    past, future = (
        collect_list(when(condition, struct("ahead", "count")))
        for condition in (offset < 0, offset >= 0)
    )
    return (
        hourly.groupBy("http_route")
        .agg(past.alias("past"), map_from_entries(future).alias("actual"))
        .filter(size("past") > 0)
        .select(
            "*",
            posexplode(_estimate_daily_profile(col("past"), history)).alias(
                "ahead", "predicted_requests"
            ),
        )
        .select(
            "http_route",
            period_start(offset + start_hour, HOUR).alias("hour_start"),
            coalesce(col("actual")[offset], lit(0)).alias("actual_requests"),
            "predicted_requests",
        )
    )


def _compute_hour_weights(
    hourly_totals: dict[int, int], half_life: timedelta
) -> _History:
    """Compute hourly log coverage and recency weights for days with traffic, from the gateway's nonzero totals."""
    day, hour = np.divmod(list(hourly_totals), HOURS_PER_DAY)
    days, day_idx = np.unique(day, return_inverse=True)
    traffic = np.zeros((len(days), HOURS_PER_DAY))
    traffic[day_idx, hour] = list(hourly_totals.values())
    recency = 0.5 ** ((days.max() - days) / (half_life / DAY))

    daily_totals = traffic.sum(axis=1)
    day_coverage = _estimate_log_coverage(
        daily_totals, _weighted_median(daily_totals, recency * np.sqrt(daily_totals))
    )[:, None]
    weights = recency[:, None] * day_coverage * (traffic > 0)
    hour_windows = [
        np.arange(hour - 1, hour + 2) % HOURS_PER_DAY for hour in range(HOURS_PER_DAY)
    ]
    baseline = np.array(
        [
            _weighted_median(traffic[:, window], weights[:, window])
            for window in hour_windows
        ]
    )
    # A partially logged day can still contain fully logged hours.
    coverage = np.minimum(
        _estimate_log_coverage(traffic, baseline),
        np.maximum(day_coverage, (traffic - 1) / np.maximum(baseline - 1, 1)),
    )

    recency = np.broadcast_to(recency[:, None], coverage.shape)
    has_weight = coverage * recency > 0
    return _History(
        (days[:, None] * HOURS_PER_DAY + np.arange(HOURS_PER_DAY))[has_weight],
        coverage[has_weight],
        recency[has_weight],
    )


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return (
        np.quantile(values, 0.5, weights=weights, method="inverted_cdf")
        if weights.any()
        else 0.0
    )


def _estimate_log_coverage(
    requests: np.ndarray, baseline: np.ndarray | float
) -> np.ndarray:
    """Estimate the logged fraction of a period: 1 if noise explains the shortfall, else down to requests / baseline."""
    shortfall = np.maximum(baseline - requests, 0)
    scale = np.maximum(baseline, 1)
    confidence = np.clip(
        shortfall / np.sqrt(scale + (_USUAL_VARIATION * baseline) ** 2) - 2, 0, 1
    )
    return 1 - confidence * shortfall / scale


def _estimate_daily_profile(past_counts: Column, history: _History) -> Column:
    """Estimate a route's 24 expected hourly counts from its nonzero historical counts."""
    hours, coverage, recency = history
    weights = coverage * recency
    hours_of_day = np.mod(hours, HOURS_PER_DAY)
    hour_masks = [hours_of_day == hour for hour in range(HOURS_PER_DAY)]
    window_masks = [
        hour_masks[hour - 1] | hour_masks[hour] | hour_masks[(hour + 1) % HOURS_PER_DAY]
        for hour in range(HOURS_PER_DAY)
    ]
    weight_sums = np.bincount(hours_of_day, weights, minlength=HOURS_PER_DAY)

    # The helpers are nested so that they are serialized with the UDF, as executors may not have this package.
    def compute_median(rates: np.ndarray, selector: np.ndarray | slice) -> np.ndarray:
        return np.quantile(
            rates[:, selector],
            0.5,
            axis=1,
            weights=weights[selector],
            method="inverted_cdf",
        )

    def compute_mean_profile(rates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each route's mean rate per hour of day and its pooled variance, with bursts capped."""
        level = compute_median(rates, slice(None))
        noise_margin = 3 * np.sqrt(level + 1) + 3
        means = np.repeat(level[:, None], HOURS_PER_DAY, axis=1)
        sum_squares = np.zeros(len(rates))
        for hour in np.flatnonzero(weight_sums):
            mask = hour_masks[hour]
            typical = compute_median(rates, window_masks[hour])
            if weight_sums[hour] > 1.5:
                # A peak that recurs in the same hour on most days is seasonality rather than a burst.
                recurring = np.quantile(
                    rates[:, mask],
                    0.4,
                    axis=1,
                    weights=weights[mask],
                    method="inverted_cdf",
                )
                typical = np.maximum(typical, recurring)
            capped = np.minimum(
                rates[:, mask], (_BURST_CAP * typical + noise_margin)[:, None]
            )
            means[:, hour] = capped @ weights[mask] / weight_sums[hour]
            sum_squares += (capped - means[:, [hour]]) ** 2 @ weights[mask]
        return means, sum_squares / max(np.maximum(weight_sums - 1, 0).sum(), 1)

    def smooth_profile(means: np.ndarray, variance: np.ndarray) -> np.ndarray:
        """Apply a Wiener filter, attenuating each daily harmonic to the extent that noise could explain it."""
        noise = variance[:, None] * (1 / np.maximum(weight_sums, 1)).sum()
        spectrum = np.fft.rfft(means)
        power = np.abs(spectrum) ** 2 + np.finfo(float).tiny
        gain = power / (power + _SMOOTHING * np.arange(spectrum.shape[1]) ** 3 * noise)
        return np.maximum(np.fft.irfft(spectrum * gain), 0)

    @arrow_udf("array<double>")
    def predict(routes: pa.Array) -> pa.Array:
        profiles = []
        batch_size = 1 + _MAX_COUNTS_PER_BATCH // len(hours)
        for start in range(0, len(routes), batch_size):
            batch = routes.slice(start, batch_size)
            offsets, requests = (
                field.to_numpy() for field in batch.flatten().flatten()
            )
            route_idx = np.repeat(np.arange(len(batch)), batch.value_lengths())
            counts = np.zeros((len(batch), len(hours)))
            has_weight = np.isin(offsets, hours)
            counts[
                route_idx[has_weight], np.searchsorted(hours, offsets[has_weight])
            ] = requests[has_weight]
            profiles.extend(smooth_profile(*compute_mean_profile(counts / coverage)))
        return pa.array(profiles, pa.list_(pa.float64()))

    return predict(past_counts)
