"""The best model per series, on made-up series that each suit one model."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tests.builders import daily, series
from tripmart.locations import warehouse_root
from tripmart.operators.model_choice import MODELS
from tripmart.operators.series import SeriesValidationError
from tripmart.plans.forecast_jobs import forecast_accuracy_by_horizon, forecast_with_best_model

START = dt.date(2025, 1, 1)
WEEK = [10, 50, 20, 70, 30, 5, 90]


def _series() -> dict[str, list[int]]:
    return {
        "same every week": [WEEK[t % 7] for t in range(95)],
        "weekdays as factors": [round((100 + 4 * t) * (1 + WEEK[t % 7] / 100)) for t in range(130)],
        "weekdays as steps": [3 * t + 10 * WEEK[t % 7] for t in range(130)],
        "waves": [round(500 + 300 * math.sin(t / 9.0) + WEEK[t % 7]) for t in range(330)],
        "short": [5] * 80,
    }


BEST = dict(zip(_series(), MODELS, strict=False))


def test_each_series_gets_the_model_with_the_lowest_error(spark, tmp_path):
    rows = [row for key, values in _series().items() for row in daily(spark, key, START, values)]
    series(spark, rows).write.parquet(f"{tmp_path}/demand_series.parquet")
    found = {key: [] for key in _series()}
    for row in forecast_with_best_model(spark, str(tmp_path)).orderBy("date").collect():
        found[row["series_key"]].append(row)
    assert [len(rows) for rows in found.values()] == [30, 30, 30, 30, 0]
    for key, values in list(_series().items())[:4]:
        assert found[key][0]["date"] == START + dt.timedelta(days=len(values))
        assert {r["model_name"] for r in found[key]} == {BEST[key]}

    assert [r["forecast_trips"] for r in found["same every week"]] == [WEEK[t % 7] for t in range(95, 125)]

    errors = spark.read.parquet(f"{warehouse_root(spark, str(tmp_path))}/forecasting/model_backtests").collect()
    by_series = {}
    for r in errors:
        by_series.setdefault(r["series_key"], {})[r["model_name"]] = r["backtest_mae"]
    # The lag model also needs its 90 rows without the last 30 days and the warm-up.
    assert {key: len(models) for key, models in by_series.items()} == dict(zip(BEST, [3, 3, 3, 4], strict=True))
    assert all(min(models.values()) == found[key][0]["backtest_mae"] for key, models in by_series.items())
    # The naive forecast of the days held back repeats the week before them.
    values = _series()["waves"]
    blind = [abs(values[300 + k] - values[293 + k % 7]) for k in range(30)]
    assert by_series["waves"]["naive_weekly"] == pytest.approx(sum(blind) / 30)


def test_no_series_to_model_is_an_error(spark, tmp_path):
    series(spark, daily(spark, "short", START, [5] * 80)).write.parquet(f"{tmp_path}/demand_series.parquet")
    with pytest.raises(SeriesValidationError):
        forecast_with_best_model(spark, str(tmp_path))


def test_accuracy_counts_every_cutoff_and_day_ahead(spark, tmp_path):
    # Cutoffs after 120, 150 and 180 rows of the first series, and none in the second.
    values = [WEEK[t % 7] + 20 * (t >= 185) for t in range(215)]
    rows = daily(spark, "long", START, values) + daily(spark, "short", START, values[:149])
    series(spark, rows).write.parquet(f"{tmp_path}/demand_series.parquet")
    found = {(r["model_name"], r["days_ahead"]): r for r in forecast_accuracy_by_horizon(spark, str(tmp_path)).collect()}
    assert set(found) == {(model, ahead) for model in MODELS for ahead in range(1, 31)}
    assert {r["forecasts"] for r in found.values()} == {3}
    # The naive model misses the jump only from the last cutoff, on its days from the sixth on.
    for ahead in range(1, 31):
        jump = 20 if ahead > 5 else 0
        actual = values[180 + ahead - 1]
        assert tuple(found["naive_weekly", ahead])[3:] == pytest.approx((-jump / 3, jump / 3, jump / 3**0.5, 100 * jump / actual / 3))
