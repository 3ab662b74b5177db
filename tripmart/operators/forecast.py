"""Baseline demand forecasts for many series at once: seasonal naive and trend x weekday.

Inputs are long tables ``keys, date, value`` with one row per series and day, already
positioned by ``series.positions`` (``t``, ``n``, ``is_test``). Fits are per-series
aggregates (``groupBy(keys, fit)``); forecasts join each row or future day to its
series' model. Backtests cover the last ``HOLDOUT_DAYS`` rows; future forecasts cover the
``HORIZON_DAYS`` days after the last date, from a refit on all rows.

The seasonal naive backtest reads actuals seven days earlier even inside the holdout,
while the trend model forecasts the whole holdout blind; their scores are therefore not
like for like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.expressions import round_half_even, weekday_monday0
from tripmart.locations import cut_lineage
from tripmart.operators.series import HORIZON_DAYS

Z_95 = 1.96


def _finish(df: DataFrame, keys: list[str], model_name: str, split: str) -> DataFrame:
    return df.select(
        *keys,
        "date",
        F.col("actual_trips").cast("long").alias("actual_trips"),
        F.col("forecast_trips").cast("long").alias("forecast_trips"),
        F.col("lower_ci").cast("long").alias("lower_ci"),
        F.col("upper_ci").cast("long").alias("upper_ci"),
        F.lit(split).alias("split"),
        F.lit(model_name).alias("model_name"),
    )


def future_days(rows: DataFrame, keys: list[str], date: str = "date", horizon: int = HORIZON_DAYS) -> DataFrame:
    """``keys, h, date, t`` for the ``horizon`` days after each series' last row."""
    last = rows.groupBy(*keys).agg(F.max(date).alias("_last"), F.count(F.lit(1)).alias("_n"))
    steps = last.select(*keys, "_last", "_n", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    return steps.select(
        *keys, "h", F.date_add("_last", F.col("h")).alias(date), (F.col("_n") + F.col("h") - 1).alias("t")
    )


# ---------------------------------------------------------------- seasonal naive


def naive_weekly(rows: DataFrame, keys: list[str], value: str = "total_trips", horizon: int = HORIZON_DAYS) -> DataFrame:
    """Each day repeats the value seven days earlier; the future repeats the last week.

    Backtest: ``lag(value, 7)`` over the whole series, kept on the holdout rows.
    Future step h: the actual on ``last - 6 + (h - 1) mod 7``.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    lagged = rows.select(*keys, "date", "is_test", F.col(value).alias("actual_trips"),
                         F.lag(value, 7).over(w).alias("forecast_trips"))
    backtest = lagged.filter("is_test").select(
        *keys, "date", "actual_trips", "forecast_trips",
        F.lit(None).alias("lower_ci"), F.lit(None).alias("upper_ci"),
    )
    days = future_days(rows, keys, horizon=horizon)
    # The future day h = date - last, so the source day is date - 7 - 7 * ((h - 1) div 7).
    src = days.select(*keys, "date", F.date_sub("date", 7 + 7 * F.floor((F.col("h") - 1) / 7).cast("int")).alias("_src"))
    hist = rows.select(*keys, F.col("date").alias("_src"), F.col(value).alias("forecast_trips"))
    future = src.join(hist, [*keys, "_src"], "inner").select(
        *keys, "date", F.lit(None).alias("actual_trips"), "forecast_trips",
        F.lit(None).alias("lower_ci"), F.lit(None).alias("upper_ci"),
    )
    return _finish(backtest, keys, "naive_weekly", "backtest").unionByName(
        _finish(future, keys, "naive_weekly", "future")
    )


# ---------------------------------------------------------------- trend x weekday


def _fit_rows(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows tagged with the fit they belong to: ``backtest`` (training rows) and ``future`` (all)."""
    base = rows.select(*keys, "date", "t", "is_test", F.col(value).cast("double").alias("y"))
    train = base.filter(~F.col("is_test")).withColumn("fit", F.lit("backtest"))
    full = base.withColumn("fit", F.lit("future"))
    return train.unionByName(full).drop("is_test")


def trend_weekday_fit(rows: DataFrame, keys: list[str], value: str = "total_trips") -> DataFrame:
    """Per series and fit: least-squares line on t, weekday factors, residual spread.

    trend(t) = max(1, intercept + slope t); a weekday's raw factor is the mean of
    y / trend over its rows and the factors are divided by the unweighted mean of the raw
    factors present; residual_std is the sample standard deviation of y - trend x factor
    (0 for a single row). All steps are per-series aggregates.
    """
    data = _fit_rows(rows, keys, value)
    group = [*keys, "fit"]
    line = data.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.regr_slope("y", "t"), F.lit(0.0)).alias("slope"),
        F.coalesce(F.regr_intercept("y", "t"), F.avg("y")).alias("intercept"),
    )
    trended = data.join(line, group, "inner").select(
        *group, "date", "y",
        F.greatest(F.lit(1.0), F.col("intercept") + F.col("slope") * F.col("t")).alias("trend"),
        weekday_monday0(F.col("date")).alias("dow"),
    )
    raw = trended.groupBy(*group, "dow").agg(F.avg(F.col("y") / F.col("trend")).alias("raw_factor"))
    # A series of zeros has raw factors of 0; like any constant series its factors are 1.
    mean_raw = F.avg("raw_factor").over(Window.partitionBy(*group))
    factors = raw.select(
        *group,
        "dow",
        F.when(mean_raw == 0, F.lit(1.0)).otherwise(F.col("raw_factor") / mean_raw).alias("factor"),
    )
    resid = trended.join(factors, [*group, "dow"], "inner").groupBy(*group).agg(
        F.coalesce(F.stddev_samp(F.col("y") - F.col("trend") * F.col("factor")), F.lit(0.0)).alias("residual_std")
    )
    factor_map = factors.groupBy(*group).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col("dow").cast("int"), "factor")))).alias(
            "weekday_factors"
        )
    )
    return (
        line.join(factor_map, group, "inner")
        .join(resid, group, "inner")
        .select(*keys, "fit", F.col("n_rows").cast("long"), "slope", "intercept", "weekday_factors", "residual_std")
    )


def trend_weekday_forecast(
    rows: DataFrame, keys: list[str], value: str = "total_trips", horizon: int = HORIZON_DAYS, models: DataFrame | None = None
) -> DataFrame:
    """Backtest on the holdout (training fit) and forecast ahead (fit on all rows).

    Prediction: max(1, intercept + slope t) times the weekday factor (1 if unseen),
    with a 95% band from the residual spread; all three rounded half to even last.
    """
    models = models if models is not None else cut_lineage(trend_weekday_fit(rows, keys, value))
    holdout = rows.filter("is_test").select(*keys, "date", "t", F.col(value).alias("actual_trips"),
                                            F.lit("backtest").alias("fit"))
    ahead = future_days(rows, keys, horizon=horizon).select(
        *keys, "date", "t", F.lit(None).cast("long").alias("actual_trips"), F.lit("future").alias("fit")
    )
    days = holdout.unionByName(ahead)
    joined = days.join(models, [*keys, "fit"], "inner")
    factor = F.coalesce(F.try_element_at(F.col("weekday_factors"), weekday_monday0(F.col("date"))), F.lit(1.0))
    pred = F.greatest(F.lit(1.0), F.col("intercept") + F.col("slope") * F.col("t")) * factor
    band = F.lit(Z_95) * F.col("residual_std")
    out = joined.select(
        *keys, "date", "actual_trips", "fit",
        round_half_even(pred).alias("forecast_trips"),
        round_half_even(F.greatest(F.lit(0.0), pred - band)).alias("lower_ci"),
        round_half_even(pred + band).alias("upper_ci"),
    )
    back = _finish(out.filter(F.col("fit") == "backtest"), keys, "trend_plus_weekday", "backtest")
    fut = _finish(out.filter(F.col("fit") == "future"), keys, "trend_plus_weekday", "future")
    return back.unionByName(fut)
