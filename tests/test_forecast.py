"""Tests for the volume forecast, evaluated on a held-out week."""

import math
from collections import Counter

import numpy as np
import pytest

from rosterflow.functions.times import HOUR
from rosterflow.plans.capacity.forecast import (
    HOURS_PER_WEEK,
    backtest,
    error_report,
    forecast_volume,
)
from rosterflow.workspace import create_small_table
from tests.comparing import query, collect_rows

COUNTS_SCHEMA = "country string, hour bigint, messages bigint"


@pytest.mark.parametrize("feed", ["tiny_dir", "sample_dir"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, request, feed):
    data_dir = request.getfixturevalue(feed)
    hourly = query(
        """SELECT country, date_trunc('hour', msg_timestamp) FROM profile_messages
           WHERE country IS NOT NULL""",
        data_dir,
    )
    counts = Counter(tuple(row.values()) for row in hourly)
    week = HOURS_PER_WEEK * HOUR
    last_hour = max(ts for _, ts in counts)
    countries = {country for country, ts in counts if ts <= last_hour - week}
    grid = sorted(
        (country, last_hour - lag * HOUR)
        for country in countries
        for lag in range(HOURS_PER_WEEK)
    )

    forecast = sorted(
        tuple(row.values()) for row in collect_rows(forecast_volume(spark, data_dir))
    )
    assert [row[:3] for row in forecast] == [(*key, counts[key]) for key in grid]
    assert all(0 <= row[3] < math.inf for row in forecast)
    forecast_sse = sum((predicted - actual) ** 2 for *_, actual, predicted in forecast)
    naive_sse = sum(
        (counts[country, ts - week] - counts[country, ts]) ** 2 for country, ts in grid
    )
    assert forecast_sse < 0.7 * naive_sse


def test_purely_seasonal_series_have_zero_forecast_error(spark):
    rows = [
        ("nightly", hour, 5) for hour in range(3 * HOURS_PER_WEEK) if hour % 24 == 23
    ]
    rows += [
        ("weekly", hour, 1 + hour % HOURS_PER_WEEK)
        for hour in range(3 * HOURS_PER_WEEK)
        if hour % HOURS_PER_WEEK > 100
    ]
    assert error_report(
        backtest(create_small_table(spark, rows, COUNTS_SCHEMA))
    ).first() == (0, 0)


def test_single_spike_does_not_inflate_forecast(spark):
    counts = np.random.default_rng(1).poisson(50, 4 * HOURS_PER_WEEK)
    counts[30] += counts.sum() // 2
    rows = [("a", hour, messages) for hour, messages in enumerate(counts.tolist())]
    report = error_report(
        backtest(create_small_table(spark, rows, COUNTS_SCHEMA))
    ).first()
    assert report.rmse < 0.85 * report.baseline_rmse


def test_oldest_of_twelve_training_weeks_affect_forecast(spark):
    def forecast_weekly_total(early_messages):
        rows = [("steady", hour, 50) for hour in range(13 * HOURS_PER_WEEK)]
        rows += [("early", hour, early_messages) for hour in range(2 * HOURS_PER_WEEK)]
        backtest_df = backtest(create_small_table(spark, rows, COUNTS_SCHEMA)).filter(
            "country = 'early'"
        )
        return sum(row.predicted_messages for row in backtest_df.collect())

    assert 0 < forecast_weekly_total(2) < forecast_weekly_total(6) < HOURS_PER_WEEK


def test_old_outlier_timestamps_do_not_lower_forecast(spark):
    rows = [("a", hour, 50) for hour in range(3 * HOURS_PER_WEEK)] + [
        ("a", -(9**n), 1) for n in range(1, 7)
    ]
    assert (
        error_report(backtest(create_small_table(spark, rows, COUNTS_SCHEMA)))
        .first()
        .rmse
        < 0.5
    )


def test_held_out_week_does_not_leak_into_forecast(spark):
    def get_predictions(held_out):
        history = [("a", hour, 1 + hour % 5) for hour in range(-40, 0)] + [
            ("gone", -99_999, 1)
        ]
        backtest_df = backtest(
            create_small_table(spark, history + held_out, COUNTS_SCHEMA)
        )
        return sorted(
            backtest_df.select("country", "hour_start", "predicted_messages").collect()
        )

    baseline = get_predictions([("a", HOURS_PER_WEEK - 1, 1)])
    assert baseline == get_predictions([("a", 0, 900), ("new", HOURS_PER_WEEK - 1, 70)])
    assert Counter(row.country for row in baseline) == {
        "a": HOURS_PER_WEEK,
        "gone": HOURS_PER_WEEK,
    }
