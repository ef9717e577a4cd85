"""Forecast a week of hourly message volume per country.

Most countries have too little data to estimate their own seasonality, so the model starts from a
global fit: hour of day times day of week times weekly growth. Each country gets its share of that
volume, adjusted per hour of the week only to the extent that its own history differs consistently.
All past hours contribute, with a weight that decays with age but never reaches zero.
"""

import logging
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.messages import decode
from rosterflow.sources.dataset import Dataset
from rosterflow.sources.tables import save_table
from rosterflow.workspace import job_folder, create_small_table, stage

HOURS_PER_WEEK = 168
# An hour of this age has half the weight of the latest one.
HALF_LIFE_HOURS = 8 * HOURS_PER_WEEK
# Lookback for compound growth. The trend is assumed to be flat before that.
GROWTH_HOURS = 26 * HOURS_PER_WEEK
# An hour counts as a one-off burst beyond this many standard deviations above the fit.
BURST_DEVIATIONS = 4
FITTING_PASSES = 20
# A slot is one of the hours of the week.
CALENDAR_SCHEMA = (
    "hour bigint, slot int, volume double, slot_volume double, usual_part double"
)

log = logging.getLogger(__name__)


def hourly_counts(messages: DataFrame) -> DataFrame:
    """Count ``messages`` per ``country`` and ``hour``, expressed in hours since the epoch."""
    hour = F.floor(F.unix_seconds("msg_timestamp") / 3600)
    with_country = decode(messages, ["country"]).filter(F.isnotnull("country"))
    return with_country.groupBy("country", hour.alias("hour")).agg(
        F.count("*").alias("messages")
    )


def forecast_week(counts: DataFrame, first_hour: int) -> DataFrame:
    """Return ``predicted_messages`` for the week from ``first_hour``, using only earlier counts."""
    history = counts.filter(F.col("hour") < first_hour)
    totals = dict(history.groupBy("hour").sum("messages").collect())
    hours, volume, non_burst_share, active_hours = _fit_hourly_totals(
        totals, first_hour
    )
    is_past = hours < first_hour
    slot_volume = np.bincount(
        hours[is_past] % HOURS_PER_WEEK, volume[is_past], HOURS_PER_WEEK
    )[hours % HOURS_PER_WEEK]
    is_needed = ~is_past | (non_burst_share > 0)
    columns = (hours, hours % HOURS_PER_WEEK, volume, slot_volume, non_burst_share)
    rows = list(zip(*(column[is_needed].tolist() for column in columns), strict=True))
    calendar = stage(create_small_table(counts.sparkSession, rows, CALENDAR_SCHEMA))

    slots = (
        history.join(calendar, "hour")
        .withColumn("usual", F.col("messages") * F.col("usual_part"))
        .groupBy("country", "slot", "slot_volume")
        .agg(
            F.sum("usual").alias("seen"),
            F.expr("sum(usual * usual / volume) AS squares"),
        )
    )
    shares = _country_shares(slots, active_hours, float(volume[is_past].sum()))
    slot_share = F.zeroifnull(F.try_divide("seen", "slot_volume"))
    share = F.col("own_weight") * slot_share + (1 - F.col("own_weight")) * F.col(
        "share"
    )
    return (
        history.select("country")
        .distinct()
        .withColumn(
            "hour",
            F.explode(
                F.expr(f"sequence({first_hour}L, {first_hour + HOURS_PER_WEEK - 1}L)")
            ),
        )
        .join(calendar, "hour")
        .join(shares, "country", "left")
        .join(slots.select("country", "slot", "seen"), ["country", "slot"], "left")
        .withColumn(
            "predicted_messages", F.round(F.col("volume") * F.zeroifnull(share), 6)
        )
        .select("country", "hour", "predicted_messages")
    )


def _fit_hourly_totals(totals: dict[int, int], first_hour: int) -> tuple:
    """Fit trend and seasonality to the hourly totals.

    Returns the historical and forecast hours, the fitted volume of each, the share of each hour's
    messages left after clipping bursts, and the number of hours the feed was active. Historical
    volumes and shares are multiplied by their decay weights.
    """
    past_hours = _hours_after_messages(totals, first_hour)
    hours = np.append(past_hours, first_hour + np.arange(HOURS_PER_WEEK))
    past = slice(len(past_hours))
    counts, previous_week, next_week = (
        np.array(
            [totals.get(hour + shift, 0) for hour in past_hours.tolist()], dtype=float
        )
        for shift in (0, -HOURS_PER_WEEK, HOURS_PER_WEEK)
    )
    weights = 1 / (1 + (np.maximum(first_hour - hours, 0) / HALF_LIFE_HOURS) ** 2)

    day_numbers, day_index = np.unique(
        (past_hours - first_hour) // 24, return_inverse=True
    )
    daily_totals = dict(
        zip(day_numbers.tolist(), np.bincount(day_index, counts), strict=True)
    )
    activity = _daily_activity_weights(daily_totals)
    active_totals = {
        day: daily_totals[day]
        for day in daily_totals
        if daily_totals[day] and activity[day] == 1
    }
    ratios = [
        active_totals[day] / active_totals[day - 7]
        for day in active_totals
        if day - 7 in active_totals
    ]
    growth = np.clip(np.median(ratios), 0.5, 2) if ratios else 1.0
    exposure = np.append(
        np.array(list(activity.values()))[day_index], np.ones(HOURS_PER_WEEK)
    )
    trend = growth ** (np.maximum(hours - first_hour, -GROWTH_HOURS) / HOURS_PER_WEEK)
    volume = exposure * trend * max(counts.sum() / exposure[past].sum(), 1e-9)

    clipped = counts
    for _ in range(FITTING_PASSES):
        for group, num_groups in ((hours % 24, 24), (hours // 24 % 7, 7)):
            observed = np.bincount(group[past], weights[past] * clipped, num_groups)
            fitted = np.bincount(group[past], (weights * volume)[past], num_groups)
            volume *= ((observed + 0.5) / (fitted + 0.5))[group]
        clipped = _clip_bursts(
            counts, volume[past], np.maximum(previous_week, next_week)
        )
    non_burst_share = np.append(
        clipped / np.maximum(counts, 1), np.ones(HOURS_PER_WEEK)
    )
    return (
        hours,
        weights * volume,
        weights * non_burst_share,
        round(exposure[past].sum()),
    )


def _hours_after_messages(totals: dict[int, int], first_hour: int) -> np.ndarray:
    """Return the hours with messages and up to a week after each. Longer gaps add no signal."""
    message_hours = sorted(totals) or [first_hour - 1]
    gaps = pairwise([*message_hours, first_hour])
    return np.concatenate(
        [np.arange(start, min(start + HOURS_PER_WEEK, end)) for start, end in gaps]
    )


def _daily_activity_weights(daily_totals: dict[int, float]) -> dict[int, float]:
    """Weight each day's feed activity from 0 to 1, by the peak daily total of the trailing week.

    This keeps a few messages with bad timestamps from being read as weeks of zero traffic.
    An early low-volume day gets full weight if volume is similarly low a week later.
    """
    totals = np.sort(list(daily_totals.values()))
    typical = totals[
        np.searchsorted(np.sqrt(totals).cumsum(), np.sqrt(totals).sum() / 2)
    ]
    rolling_max = {
        day: max(daily_totals.get(day - lag, 0) for lag in range(8))
        for day in daily_totals
    }
    weights = {
        day: min(1.0, 2 * rolling_max[day] / typical) if typical else 1.0
        for day in daily_totals
    }
    normal_days = (
        day
        for day in daily_totals
        if weights.get(day + 7) == 1 and 2 * daily_totals[day] >= daily_totals[day + 7]
    )
    return weights | dict.fromkeys(normal_days, 1.0)


def _clip_bursts(
    observed: np.ndarray, fitted: np.ndarray, adjacent_max: np.ndarray
) -> np.ndarray:
    """Clip counts that are far above the fit and also exceed the same hour of adjacent weeks."""
    poisson_std = np.sqrt(fitted + 1)
    # The median absolute deviation times 1.48 estimates a standard deviation despite the bursts.
    dispersion = max(1.0, 1.48 * np.median(np.abs(observed - fitted) / poisson_std))
    upper_bound = np.maximum(
        fitted + BURST_DEVIATIONS * dispersion * poisson_std, adjacent_max
    )
    return np.minimum(observed, upper_bound)


def _country_shares(
    slots: DataFrame, active_hours: int, total_volume: float
) -> DataFrame:
    """Compute each country's overall ``share`` and the ``own_weight`` given to its per-slot shares.

    The weight compares the variance of the share between slots with its week-to-week variance
    within slots, as in ANOVA. It is 0 if the between-slot variance is just noise.
    """
    num_slots = min(active_hours, HOURS_PER_WEEK)
    explained = F.sum(F.pow("seen", 2) / F.col("slot_volume"))
    share = F.sum("seen") / total_volume
    between_var = (explained - share * F.sum("seen")) / max(num_slots - 1, 1)
    within_var = (
        (F.sum("squares") - explained) / (active_hours - num_slots)
        if active_hours > HOURS_PER_WEEK
        else share
    )
    weight = F.when(
        between_var > F.abs(within_var), 1 - F.abs(within_var) / between_var
    ).otherwise(0.0)
    return slots.groupBy("country").agg(
        share.alias("share"), weight.alias("own_weight")
    )


def backtest(counts: DataFrame) -> DataFrame:
    """Forecast the last week of ``counts`` from the preceding hours and join the actual counts.

    ``baseline_messages`` is the count of the same hour one week earlier.
    """
    last_hour = counts.agg(F.max("hour")).first()[0] or 0
    actual = counts.withColumnRenamed("messages", "actual_messages")
    baseline = counts.selectExpr(
        "country", f"hour + {HOURS_PER_WEEK} AS hour", "messages"
    )
    return (
        forecast_week(counts, last_hour - HOURS_PER_WEEK + 1)
        .join(actual, ["country", "hour"], "left")
        .join(baseline, ["country", "hour"], "left")
        .select(
            "country",
            F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
            F.zeroifnull("actual_messages").alias("actual_messages"),
            "predicted_messages",
            F.zeroifnull("messages").alias("baseline_messages"),
        )
    )


def error_report(backtest_results: DataFrame) -> DataFrame:
    """Return one row with the root mean squared errors of the forecast and the baseline."""
    return backtest_results.selectExpr(
        "sqrt(avg(pow(predicted_messages - actual_messages, 2))) AS rmse",
        "sqrt(avg(pow(baseline_messages - actual_messages, 2))) AS baseline_rmse",
    )


def forecast_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the topic's last week of hourly volume per country, and report the error."""
    folder = job_folder(spark, "forecast_volume")
    counts = stage(hourly_counts(Dataset(spark, data_dir).topic().read()))
    backtest_results = save_table(backtest(counts), f"{folder}/forecast")
    report = save_table(error_report(backtest_results), f"{folder}/errors")
    log.info("Volume forecast: %s", report.first().asDict())
    return backtest_results.drop("baseline_messages")
