"""Forecast accuracy: MAE, RMSE and MAPE per series and model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.expressions import round_half_even


def forecast_metrics(df: DataFrame, group: list[str], actual: str, forecast: str, digits: int = 2) -> DataFrame:
    """``group..., mae, rmse, mape_pct`` over the rows of each group.

    MAPE is 100 x the mean of |error / actual| over rows whose actual is not 0, NULL when
    every actual is 0. Metrics are computed from the (already rounded) forecasts and then
    rounded half to even.
    """
    err = F.col(actual).cast("double") - F.col(forecast).cast("double")
    ape = F.when(F.col(actual) != 0, F.abs(err / F.col(actual).cast("double")))
    out = df.groupBy(*group).agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.avg(ape) * 100.0).alias("mape_pct"),
    )
    return out.select(
        *group,
        round_half_even(F.col("mae"), digits).alias("mae"),
        round_half_even(F.col("rmse"), digits).alias("rmse"),
        round_half_even(F.col("mape_pct"), digits).alias("mape_pct"),
    )
