"""Whole forecasting jobs over made-up series and trips whose forecasts are known."""

from __future__ import annotations

import datetime as dt
from statistics import fmean

import pytest

from tests.builders import daily, series, trip, trips, zones
from tripmart.locations import warehouse_root
from tripmart.operators.series import SeriesValidationError
from tripmart.plans import forecast_jobs

START = dt.date(2025, 1, 1)
WEEK = [10, 50, 20, 70, 30, 5, 90]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("series")
    rows = daily(spark, "weekly", START, [WEEK[t % 7] for t in range(140)])
    rows += daily(spark, "growing", START, [100 + 3 * t + WEEK[t % 7] for t in range(140)])
    series(spark, rows).write.parquet(f"{root}/demand_series.parquet")
    return str(root)


def _metrics(rows, actual, forecast):
    errors = [abs(r[actual] - r[forecast]) for r in rows]
    shares = [e / r[actual] for e, r in zip(errors, rows, strict=True) if r[actual]]
    return [round(v, 2) for v in (fmean(errors), fmean(e * e for e in errors) ** 0.5, 100 * fmean(shares))]


@pytest.mark.parametrize(
    "scores, forecasts, unit, train_rows",
    [
        ("demand_model_comparison", "forecast_daily_demand_job", "trips", 110),
        ("revenue_forecast_metrics", "ridge_calendar_revenue", "revenue", 110),
        ("series_forecast_metrics", "ridge_lags_backtest", "trips", 96),
    ],
)
def test_scores_follow_from_the_forecasts(spark, folder, scores, forecasts, unit, train_rows):
    rows = getattr(forecast_jobs, forecasts)(spark, folder).filter("split = 'backtest'").collect()
    found = getattr(forecast_jobs, scores)(spark, folder).collect()
    assert len(found) == len({(r["series_key"], r["model_name"]) for r in rows})
    for score in found:
        own = [r for r in rows if (r["series_key"], r["model_name"]) == (score["series_key"], score["model_name"])]
        assert (len(own), score["train_rows"], score["test_rows"]) == (30, train_rows, 30)
        expected = _metrics(own, f"actual_{unit}", f"forecast_{unit}")
        assert [score["mae"], score["rmse"], score["mape_pct"]] == pytest.approx(expected, abs=0.011)
    weekly = [r for r in found if r["series_key"] == "weekly"]
    assert weekly[0]["mae"] < 12  # the week repeats; the penalty of the ridge models costs a little


def test_coefficients_solve_the_penalised_equations(spark, folder):
    found = {(r["series_key"], r["feature"]): r["coefficient"] for r in forecast_jobs.ridge_coefficients(spark, folder).collect()}
    own = {feature: value for (key, feature), value in found.items() if key == "growing"}
    # One weekday and one month are left out; no April day from the 21st on is learnt from.
    assert set(own) == {"intercept", "is_weekend", "week_of_year", *(f"day_of_week_{d}" for d in range(1, 7)), "month_2", "month_3", "month_4"}
    # At the minimum, each coefficient equals the sum of its feature times the residuals.
    residuals = []
    for t in range(110):
        day = START + dt.timedelta(days=t)
        x = {f"day_of_week_{day.weekday()}": 1, f"month_{day.month}": 1, "is_weekend": int(day.weekday() > 4), "week_of_year": day.isocalendar()[1]}
        residuals.append((x, 100 + 3 * t + WEEK[t % 7] - own["intercept"] - sum(own.get(k, 0) * v for k, v in x.items())))
    assert sum(r for _, r in residuals) == pytest.approx(0, abs=1e-6)
    for feature in set(own) - {"intercept"}:
        assert sum(x.get(feature, 0) * r for x, r in residuals) == pytest.approx(own[feature], abs=1e-5)


def test_one_axis_holds_history_and_all_forecasts(spark, folder):
    rows = forecast_jobs.forecast_vs_actual(spark, folder).filter("series_key = 'weekly'").collect()
    counts = {}
    for r in rows:
        counts[r["split"], r["model_name"]] = counts.get((r["split"], r["model_name"]), 0) + 1
        assert (r["year"], r["month_number"], r["day_name"]) == (r["date"].year, r["date"].month, f"{r['date']:%A}")
    assert counts.pop(("history", None)) == 140
    both = ["naive_weekly", "trend_plus_weekday", forecast_jobs.LAG_MODEL]
    assert counts == {(split, m): 30 for m in both for split in ("backtest", "future")} | {("backtest", "ridge_calendar"): 30}


def _city(spark, root, days: list[int]) -> str:
    rows = []
    for t in days:
        start = dt.datetime.combine(START, dt.time(9)) + dt.timedelta(days=t)
        rows += [trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(minutes=9), PULocationID=1 + k % 2,
                      total_amount=float(WEEK[t % 7]) + 0.1) for k in range(1 + t % 7)]
    trips(spark, rows).write.parquet(f"{root}/trip_records.parquet")
    zones(spark).write.parquet(f"{root}/zone_lookup.parquet")
    return str(root)


def test_jobs_from_trips_to_forecasts(spark, tmp_path):
    folder = _city(spark, tmp_path, list(range(140)))
    revenue = forecast_jobs.forecast_daily_revenue_job(spark, folder).orderBy("date").collect()
    assert [r["split"] for r in revenue] == ["backtest"] * 30 + ["future"] * 30
    per_day = [round((1 + t % 7) * (WEEK[t % 7] + 0.1), 2) for t in range(140)]
    assert [r["actual_revenue"] for r in revenue] == per_day[110:] + [None] * 30
    # The week repeats, so the model comes close to it; its penalty pulls weekdays together a little.
    assert all(abs(r["forecast_revenue"] - per_day[(110 + k) % 7]) < 60 for k, r in enumerate(revenue))
    root = warehouse_root(spark, folder)
    metrics = spark.read.csv(f"{root}/forecasting/forecast_city_revenue_metrics_csv", header=True, inferSchema=True).first()
    assert metrics["mae"] == pytest.approx(_metrics(revenue[:30], "actual_revenue", "forecast_revenue")[0], abs=0.011)
    assert metrics["train_rows"] == 110 and "series_key" not in metrics.asDict()

    boroughs = forecast_jobs.forecast_borough_demand_job(spark, folder).collect()
    assert {(r["borough"], r["split"]) for r in boroughs} == {(b, s) for b in ("Northgate", "Riverside") for s in ("backtest", "future")}
    for r in boroughs:
        t, first = (r["date"] - START).days, r["borough"] == "Northgate"
        expected = (1 + t % 7 + first) // 2
        assert r["actual_trips"] == (expected if t < 140 else None)
        assert abs(r["forecast_trips"] - expected) <= 1


@pytest.mark.parametrize("days", [[*range(50), *range(51, 120)], list(range(89))])
def test_revenue_needs_every_day_and_enough_of_them(spark, tmp_path, days):
    with pytest.raises(SeriesValidationError):
        forecast_jobs.forecast_daily_revenue_job(spark, _city(spark, tmp_path, days))
