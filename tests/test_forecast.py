"""Forecast models against independent NumPy implementations on made-up series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from tests.builders import daily, series
from tripmart.operators import demand_models as dm
from tripmart.operators import forecast as fc
from tripmart.operators import series as sr
from tripmart.operators.metrics import forecast_metrics
from tripmart.operators.ridge import recursive_lag_forecast

D = dt.date
KEYS = ["series_key"]


def _values(n: int, seed: int, level: float) -> list[int]:
    rng = np.random.default_rng(seed)
    t = np.arange(n)
    weekly = 1 + 0.3 * np.sin(2 * np.pi * t / 7)
    return [int(v) for v in np.maximum(0, np.round(level * weekly + 0.5 * t + rng.normal(0, level * 0.1, n)))]


@pytest.fixture(scope="module")
def made_up(spark):
    # Three series: a full year, one starting in July, and one whose holdout enters a month
    # never seen in its training rows.
    rows = (
        daily(spark, "full", D(2025, 1, 1), _values(365, 1, 500))
        + daily(spark, "july", D(2025, 7, 1), _values(184, 2, 80))
        + daily(spark, "edge", D(2025, 1, 1), _values(120, 3, 40))
    )
    df = series(spark, rows)
    pdf = pd.DataFrame(rows, columns=["series_key", "date", "total_trips", "total_revenue"])
    return df, pdf


def _positions(df):
    return sr.positions(df.select("series_key", "date", "total_trips"), KEYS, "date")


def _design(dates: pd.Series, cats_dow, cats_month, lags: pd.DataFrame | None = None) -> np.ndarray:
    dts = pd.to_datetime(dates)
    dow = dts.dt.dayofweek.to_numpy()
    month = dts.dt.month.to_numpy()
    cols = [(dow == c).astype(float) for c in cats_dow[1:]] + [(month == c).astype(float) for c in cats_month[1:]]
    cols += [(dow >= 5).astype(float), dts.dt.isocalendar().week.to_numpy().astype(float)]
    if lags is not None:
        cols += [lags[c].to_numpy(dtype=float) for c in ["lag_7", "lag_14", "rolling_mean_7", "rolling_mean_14"]]
    return np.column_stack(cols)


def _ridge(x: np.ndarray, y: np.ndarray, alpha: float = 1.0):
    xm, ym = x.mean(axis=0), y.mean()
    xc, yc = x - xm, y - ym
    beta = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    return ym - xm @ beta, beta


def test_calendar_ridge_matches_numpy(spark, made_up):
    df, pdf = made_up
    got = dm.calendar_ridge(_positions(df), KEYS, "total_trips", "ridge_calendar").toPandas()
    for key, g in pdf.groupby("series_key"):
        g = g.sort_values("date")
        train, test = g.iloc[:-30], g.iloc[-30:]
        dts = pd.to_datetime(train["date"])
        cats_dow = sorted(dts.dt.dayofweek.unique())
        cats_month = sorted(dts.dt.month.unique())
        b, beta = _ridge(_design(train["date"], cats_dow, cats_month), train["total_trips"].to_numpy(float))
        pred = b + _design(test["date"], cats_dow, cats_month) @ beta
        mine = got[got.series_key == key].sort_values("date")
        assert len(mine) == 30
        diff = np.abs(mine["forecast_trips"].to_numpy() - np.round(pred))
        assert diff.max() <= 1 and (diff > 0).sum() <= 1, (key, diff)


def test_trend_weekday_matches_numpy(spark, made_up):
    df, pdf = made_up
    got = fc.trend_weekday_forecast(_positions(df), KEYS).toPandas()
    for key, g in pdf.groupby("series_key"):
        g = g.sort_values("date")
        for split, rows, t0, dates in (
            ("backtest", g.iloc[:-30], len(g) - 30, g.iloc[-30:]["date"]),
            ("future", g, len(g), [g["date"].max() + dt.timedelta(days=h) for h in range(1, 31)]),
        ):
            y = rows["total_trips"].to_numpy(float)
            t = np.arange(len(y), dtype=float)
            slope, intercept = np.polyfit(t, y, 1)
            trend = np.clip(intercept + slope * t, 1.0, None)
            dow = pd.to_datetime(rows["date"]).dt.dayofweek.to_numpy()
            raw = pd.Series(y / trend).groupby(dow).mean()
            factors = raw / raw.mean()
            std = np.std(y - trend * factors.loc[dow].to_numpy(), ddof=1)
            tt = np.arange(t0, t0 + 30, dtype=float)
            fdow = pd.to_datetime(pd.Series(dates)).dt.dayofweek.to_numpy()
            pred = np.clip(intercept + slope * tt, 1.0, None) * factors.reindex(fdow).fillna(1.0).to_numpy()
            mine = got[(got.series_key == key) & (got.split == split)].sort_values("date")
            assert np.abs(mine["forecast_trips"].to_numpy() - np.round(pred)).max() <= 1
            assert np.abs(mine["upper_ci"].to_numpy() - np.round(pred + 1.96 * std)).max() <= 1


def test_constant_and_zero_series(spark):
    rows = daily(spark, "five", D(2025, 1, 1), [5] * 120) + daily(spark, "zero", D(2025, 1, 1), [0] * 120)
    out = fc.trend_weekday_forecast(_positions(series(spark, rows)), KEYS).collect()
    five = [r for r in out if r["series_key"] == "five"]
    assert {(r["forecast_trips"], r["lower_ci"], r["upper_ci"]) for r in five} == {(5, 5, 5)}
    assert {r["forecast_trips"] for r in out if r["series_key"] == "zero"} == {1}


def test_naive_weekly_repeats_last_week(spark):
    vals = list(range(1, 101))
    out = fc.naive_weekly(_positions(series(spark, daily(spark, "A", D(2025, 1, 1), vals))), KEYS).toPandas()
    back = out[out.split == "backtest"].sort_values("date")
    assert back["forecast_trips"].tolist() == vals[63:93]
    fut = out[out.split == "future"].sort_values("date")
    assert fut["forecast_trips"].tolist() == (vals[-7:] * 5)[:30]
    assert fut["actual_trips"].isna().all()


def test_lag_model_backtest_and_recursive_future(spark, made_up):
    df, pdf = made_up
    usable = df.select("series_key", "date", "total_trips")
    rows = dm.lag_model_rows(sr.complete_daily_series(usable, KEYS), KEYS)
    models = dm.lag_ridge_models(rows, KEYS, "total_trips", with_future=True)
    back = dm.lag_ridge_backtest(rows, KEYS, "total_trips", "m", models).toPandas()
    ahead = dm.lag_ridge_future(rows, KEYS, "total_trips", "m", models=models).toPandas()
    refit = models.filter("fit = 'future'").drop("fit")
    fractions = recursive_lag_forecast(rows.select(*KEYS, "date", "total_trips"), refit, KEYS, whole=False).toPandas()
    comp = sr.complete_daily_series(usable, KEYS).toPandas()
    for key, g in comp.groupby("series_key"):
        g = g.sort_values("date").reset_index(drop=True)
        y = g["total_trips"].astype(float)
        feats = pd.DataFrame({
            "lag_7": y.shift(7), "lag_14": y.shift(14),
            "rolling_mean_7": y.shift(1).rolling(7).mean(), "rolling_mean_14": y.shift(1).rolling(14).mean(),
        })
        model = g.iloc[14:]
        f = feats.iloc[14:]
        for split in ("backtest", "future"):
            fit_rows = model.iloc[:-30] if split == "backtest" else model
            fit_feats = f.iloc[:-30] if split == "backtest" else f
            dts = pd.to_datetime(fit_rows["date"])
            cats_dow, cats_month = sorted(dts.dt.dayofweek.unique()), sorted(dts.dt.month.unique())
            b, beta = _ridge(_design(fit_rows["date"], cats_dow, cats_month, fit_feats), fit_rows["total_trips"].to_numpy(float))
            if split == "backtest":
                pred = b + _design(model.iloc[-30:]["date"], cats_dow, cats_month, f.iloc[-30:]) @ beta
                mine = back[back.series_key == key].sort_values("date")["forecast_trips"].to_numpy()
                assert np.abs(mine - np.round(pred)).max() <= 1
            else:
                last = g["date"].max()
                for predicted, whole in ((ahead, True), (fractions, False)):
                    hist = list(y)
                    for h in range(1, 31):
                        d = last + dt.timedelta(days=h)
                        lag = pd.DataFrame({"lag_7": [hist[-7]], "lag_14": [hist[-14]],
                                            "rolling_mean_7": [np.mean(hist[-7:])], "rolling_mean_14": [np.mean(hist[-14:])]})
                        v = max(0.0, (b + _design(pd.Series([d]), cats_dow, cats_month, lag) @ beta)[0])
                        hist.append(float(np.round(v)) if whole else v)
                    mine = predicted[predicted.series_key == key].sort_values("date")["forecast_trips"].to_numpy()
                    assert len(mine) == 30
                    assert np.abs(mine - np.array(hist[-30:])).max() <= (1 if whole else 1e-6)


def test_metrics(spark):
    df = spark.createDataFrame([("a", 0, 2), ("a", 10, 8), ("z", 0, 1), ("z", 0, 3)], "k string, y long, f long")
    out = {r["k"]: r for r in forecast_metrics(df, ["k"], "y", "f").collect()}
    assert (out["a"]["mae"], out["a"]["rmse"], out["a"]["mape_pct"]) == (2.0, 2.0, 20.0)
    assert out["z"]["mape_pct"] is None


def test_citywide_metrics_follow_its_backtest(spark, sf001):
    from tripmart.plans import forecast_jobs

    fc_rows = forecast_jobs.ridge_lags_citywide(spark, sf001).toPandas()
    back = fc_rows[fc_rows.split == "backtest"]
    assert len(back) == 30 and (fc_rows.split == "future").sum() == 30
    m = forecast_jobs.ridge_lags_citywide_metrics(spark, sf001).first()
    err = (back["actual_trips"] - back["forecast_trips"]).astype(float)
    assert m["mae"] == pytest.approx(round(float(np.abs(err).mean()), 2), abs=0.006)
    assert m["rmse"] == pytest.approx(round(float(np.sqrt((err ** 2).mean())), 2), abs=0.006)
    assert m["test_rows"] == 30 and m["model_name"] == "ridge_calendar_lags"
