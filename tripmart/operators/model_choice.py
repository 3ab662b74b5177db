"""How well each demand model forecasts days it has not seen, and the best one for each series.

Every model follows one rule: given some rows, fit on all of them and forecast the days
after the last. Applied to all rows it gives the forecast, and applied to the first rows
only, a backtest in which no model sees a later value. All these versions of a series are
told apart by one more key, the number of rows known, so each model runs once for all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.expressions import round_half_even
from tripmart.locations import cut_lineage
from tripmart.operators import forecast as fc
from tripmart.operators import ridge
from tripmart.operators.demand_models import lag_model_rows
from tripmart.operators.series import HORIZON_DAYS, LAG_WARMUP_ROWS, MIN_MODEL_ROWS, positions

#: Of models with equal errors the first is chosen.
MODELS = ["naive_weekly", "trend_plus_weekday", "ridge_calendar", "ridge_calendar_lags"]
#: The lag model needs its rows after the warm-up also without the days held back.
MIN_LAG_ROWS = MIN_MODEL_ROWS + LAG_WARMUP_ROWS + HORIZON_DAYS


def _versions(rows: DataFrame, keys: list[str], value: str, known: Column) -> DataFrame:
    placed = positions(rows.select(*keys, "date", value), keys).withColumnRenamed("n", "rows")
    each = F.explode(F.filter(known.cast("array<int>"), lambda k: F.col("t") < k)).alias("known_rows")
    return placed.select(*keys, "rows", "date", value, "t", each).withColumn("is_test", F.lit(False))


def with_last_days_unseen() -> Column:
    """Each series whole, and without its last ``HORIZON_DAYS`` rows."""
    return F.array(F.col("rows"), F.col("rows") - HORIZON_DAYS)


def with_regular_cutoffs(first: int = 120, step: int = 30) -> Column:
    """The first 120, 150, 180, ... rows of each series, as long as ``HORIZON_DAYS`` more follow."""
    last = F.col("rows") - HORIZON_DAYS
    return F.when(last >= first, F.sequence(F.lit(first).cast("long"), last, F.lit(step).cast("long"))).otherwise(
        F.array().cast("array<long>")
    )


def forecasts_ahead(rows: DataFrame, keys: list[str], known: Column, value: str = "total_trips") -> DataFrame:
    """``keys..., known_rows, date, model_name, forecast``: every model from each number of ``known`` rows.

    ``rows`` holds dense series; ``known`` is an array of row numbers that may use ``rows``, the
    length of the series. Forecasts are whole numbers, rounded half to even, and never negative.
    """
    versions = cut_lineage(_versions(rows, keys, value, known))
    every = [*keys, "known_rows"]

    naive = fc.naive_weekly(versions, every, value).filter(F.col("split") == "future")
    trend_models = cut_lineage(fc.trend_weekday_fit(versions, every, value).filter(F.col("fit") == "future"))
    trend = fc.trend_weekday_forecast(versions, every, value, models=trend_models)
    calendar_models = cut_lineage(ridge.fit_ridge(versions, every, value, with_lags=False))
    calendar = ridge.predict(fc.future_days(versions, every), calendar_models, every, with_lags=False)

    long = lag_model_rows(versions.filter(F.col("rows") >= MIN_LAG_ROWS).select(*every, "date", value), every, value)
    lag_models = cut_lineage(ridge.fit_ridge(long.filter("model_row"), every, value, with_lags=True))
    lags = ridge.recursive_lag_forecast(long.select(*every, "date", value), lag_models, every, value, HORIZON_DAYS)

    def named(forecasts: DataFrame, model: str, forecast: Column) -> DataFrame:
        whole = F.greatest(forecast, F.lit(0)).cast("long").alias("forecast")
        return forecasts.select(*every, "date", F.lit(model).alias("model_name"), whole)

    parts = [
        named(naive, MODELS[0], F.col("forecast_trips")),
        named(trend, MODELS[1], F.col("forecast_trips")),
        named(calendar, MODELS[2], round_half_even(F.col("prediction"))),
        named(lags, MODELS[3], F.col("forecast_trips")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])


def against_actuals(forecasts: DataFrame, rows: DataFrame, keys: list[str], value: str = "total_trips") -> DataFrame:
    """The forecasts of days that the series has, with the ``actual`` value of the day."""
    return forecasts.join(rows.select(*keys, "date", F.col(value).alias("actual")), [*keys, "date"])


def backtest_errors(unseen: DataFrame, keys: list[str]) -> DataFrame:
    """``keys..., model_name, backtest_mae``: the mean absolute error of each model."""
    error = F.avg(F.abs(F.col("actual") - F.col("forecast")).cast("double"))
    return unseen.groupBy(*keys, "model_name").agg(error.alias("backtest_mae"))


def best_forecasts(forecasts: DataFrame, errors: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """``keys..., date, forecast, model_name, backtest_mae``: what each series' best model makes of all its rows."""
    order = F.array_position(F.array(*map(F.lit, MODELS)), F.col("model_name"))
    best = errors.groupBy(*keys).agg(F.min(F.struct("backtest_mae", order.alias("order"), "model_name")).alias("best"))
    best = best.select(*keys, "best.model_name", "best.backtest_mae")
    whole = rows.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("known_rows"))
    ahead = forecasts.join(whole, [*keys, "known_rows"]).join(best, [*keys, "model_name"])
    return ahead.select(*keys, "date", "forecast", "model_name", "backtest_mae")


def accuracy_by_horizon(unseen: DataFrame) -> DataFrame:
    """``model_name, days_ahead, forecasts, bias, mae, rmse, mape_pct`` over all series and cutoffs."""
    error = (F.col("forecast") - F.col("actual")).cast("double")
    return unseen.groupBy("model_name", "days_ahead").agg(
        F.count(F.lit(1)).alias("forecasts"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        (100 * F.avg(F.when(F.col("actual") != 0, F.abs(error) / F.col("actual")))).alias("mape_pct"),
    )
