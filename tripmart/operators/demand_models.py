"""The demand and revenue models assembled from the series, ridge and baseline operators.

* ``calendar_ridge``: ridge on the calendar design, fitted on each series' training rows
  (backtest) and, when asked, refitted on all rows (future).
* ``lag_ridge_backtest`` / ``lag_ridge_future``: ridge on calendar + lag features over
  zero-filled series; the first 14 rows are warm-up. The backtest reads lag features from
  actuals inside the holdout; the future feeds its own rounded predictions back.

All take ``keys`` (possibly empty) and handle every series in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.expressions import round_half_even
from tripmart.locations import cut_lineage
from tripmart.operators import ridge
from tripmart.operators.forecast import future_days
from tripmart.operators.series import HORIZON_DAYS, LAG_WARMUP_ROWS, lag_features, positions


def _fit_sets(rows: DataFrame, keys: list[str], with_future: bool) -> DataFrame:
    train = rows.filter(~F.col("is_test")).withColumn("fit", F.lit("backtest"))
    if not with_future:
        return train
    return train.unionByName(rows.withColumn("fit", F.lit("future")))


def calendar_ridge_models(rows: DataFrame, keys: list[str], value: str, with_future: bool) -> DataFrame:
    """Per series: ``fit = backtest`` on training rows, and ``future`` on all rows."""
    return cut_lineage(ridge.fit_ridge(_fit_sets(rows, keys, with_future), [*keys, "fit"], value, with_lags=False))


def calendar_ridge(
    rows: DataFrame,
    keys: list[str],
    value: str,
    model_name: str,
    digits: int = 0,
    with_future: bool = False,
    horizon: int = HORIZON_DAYS,
    actual: str = "actual_trips",
    forecast: str = "forecast_trips",
    bounds: bool = True,
) -> DataFrame:
    """Backtest (and optionally forecast ahead) with the calendar ridge model.

    Predictions are rounded half to even to ``digits`` and not floored.
    """
    models = calendar_ridge_models(rows, keys, value, with_future)
    test = rows.filter("is_test").select(*keys, "date", F.col(value).alias(actual), F.lit("backtest").alias("fit"))
    days = test
    if with_future:
        ahead = future_days(rows, keys, horizon=horizon).select(
            *keys, "date", F.lit(None).cast(rows.schema[value].dataType).alias(actual), F.lit("future").alias("fit")
        )
        days = days.unionByName(ahead)
    pred = ridge.predict(days, models, [*keys, "fit"], with_lags=False)
    value_type = "long" if digits == 0 else "double"
    out = pred.select(
        *keys,
        "date",
        F.col(actual).cast(value_type).alias(actual),
        round_half_even(F.col("prediction"), digits).cast(value_type).alias(forecast),
        *([F.lit(None).cast("long").alias("lower_ci"), F.lit(None).cast("long").alias("upper_ci")] if bounds else []),
        F.when(F.col("fit") == "backtest", "backtest").otherwise("future").alias("split"),
        F.lit(model_name).alias("model_name"),
    )
    return out


def lag_model_rows(complete: DataFrame, keys: list[str], value: str = "total_trips") -> DataFrame:
    """Zero-filled series rows with lag features, positions and the warm-up marked.

    ``model_row`` is true after the first 14 rows, where every lag feature is present.
    The holdout is the last 30 rows, i.e. the last 30 model rows.
    """
    featured = lag_features(complete, keys, "date", value)
    pos = positions(featured, keys, "date")
    return pos.withColumn("model_row", F.col("t") >= LAG_WARMUP_ROWS)


def lag_ridge_models(rows: DataFrame, keys: list[str], value: str, with_future: bool) -> DataFrame:
    model_rows = rows.filter("model_row")
    return cut_lineage(ridge.fit_ridge(_fit_sets(model_rows, keys, with_future), [*keys, "fit"], value, with_lags=True))


def lag_ridge_backtest(rows: DataFrame, keys: list[str], value: str, model_name: str, models: DataFrame | None = None) -> DataFrame:
    """Backtest the lag model on the holdout, lags taken from actuals."""
    models = models if models is not None else lag_ridge_models(rows, keys, value, with_future=False)
    test = rows.filter(F.col("is_test") & F.col("model_row")).withColumn("fit", F.lit("backtest"))
    pred = ridge.predict(test, models.filter(F.col("fit") == "backtest"), [*keys, "fit"], with_lags=True)
    return pred.select(
        *keys,
        "date",
        F.col(value).cast("long").alias("actual_trips"),
        round_half_even(F.col("prediction")).cast("long").alias("forecast_trips"),
        F.lit(None).cast("long").alias("lower_ci"),
        F.lit(None).cast("long").alias("upper_ci"),
        F.lit("backtest").alias("split"),
        F.lit(model_name).alias("model_name"),
    )


def lag_ridge_future(
    rows: DataFrame, keys: list[str], value: str, model_name: str, horizon: int = HORIZON_DAYS, models: DataFrame | None = None
) -> DataFrame:
    """Refit on all model rows and forecast ``horizon`` days recursively."""
    models = models if models is not None else lag_ridge_models(rows, keys, value, with_future=True)
    future_models = models.filter(F.col("fit") == "future").drop("fit")
    fc = ridge.recursive_lag_forecast(rows.select(*keys, "date", value), future_models, keys, value, horizon)
    return fc.select(
        *keys,
        "date",
        F.lit(None).cast("long").alias("actual_trips"),
        "forecast_trips",
        F.lit(None).cast("long").alias("lower_ci"),
        F.lit(None).cast("long").alias("upper_ci"),
        F.lit("future").alias("split"),
        F.lit(model_name).alias("model_name"),
    )
