"""Forecasting jobs over the daily series export and over the trips themselves.

Series are identified by ``series_key`` and handled all at once. The calendar models use
the dense usable series with at least 90 rows; the lag model uses the usable series
zero-filled to the global date range, with at least 90 rows after the 14 warm-up rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.expressions import round_half_even
from tripmart.operators import demand_models as dm
from tripmart.operators import forecast as fc
from tripmart.operators import model_choice as choice
from tripmart.operators import series as sr
from tripmart.operators.aggregates import agg_daily_borough_demand as borough_daily
from tripmart.operators.aggregates import agg_daily_demand as daily_demand
from tripmart.operators.metrics import forecast_metrics
from tripmart.locations import cut_lineage
from tripmart.operators.ridge import coefficients
from tripmart.plans.inputs import Inputs, Layers
from tripmart.plans.warehouse_jobs import warehouse
from tripmart.sources.exports import write_csv

KEYS = ["series_key"]
DEMAND_MODELS = ["naive_weekly", "trend_plus_weekday", "ridge_calendar"]
LAG_MODEL = "ridge_calendar_lags_borough"
CITYWIDE_LAG_MODEL = "ridge_calendar_lags"
FORECAST_COLUMNS = ["date", "actual_trips", "forecast_trips", "lower_ci", "upper_ci", "split", "model_name"]


class SeriesPrep:
    """The prepared forms of one daily series table, built lazily."""

    def __init__(self, df: DataFrame, keys: list[str] = KEYS, value: str = "total_trips"):
        self.df = df
        self.keys = keys
        self.value = value

    @cached_property
    def report(self) -> DataFrame:
        return cut_lineage(sr.validate_daily_series(self.df, self.keys, "date", self.value))

    @cached_property
    def usable(self) -> DataFrame:
        return cut_lineage(sr.usable_rows(self.df, self.report, self.keys, "date", self.value))

    @cached_property
    def date_range(self) -> tuple | None:
        """First and last date over all usable series (two scalars)."""
        return sr.global_date_range(self.usable, "date")

    @cached_property
    def complete(self) -> DataFrame:
        return cut_lineage(sr.complete_daily_series(self.usable, self.keys, "date", self.value, self.date_range))

    @cached_property
    def history(self) -> DataFrame:
        return sr.min_history_filter(self.report, self.keys, self.date_range)

    def _eligible(self, flag: str) -> DataFrame:
        return self.history.filter(F.col(flag)).select(*self.keys)

    @cached_property
    def calendar_rows(self) -> DataFrame:
        """Dense usable series with enough rows, positioned (t, n, is_test)."""
        rows = self.usable.join(self._eligible("calendar_eligible"), self.keys, "left_semi")
        return cut_lineage(sr.positions(rows, self.keys, "date"))

    @cached_property
    def lag_rows(self) -> DataFrame:
        rows = self.complete.join(self._eligible("lag_eligible"), self.keys, "left_semi")
        return cut_lineage(dm.lag_model_rows(rows, self.keys, self.value))


def _prep(spark: SparkSession, data_dir: str, value: str = "total_trips") -> SeriesPrep:
    return SeriesPrep(Inputs(spark, data_dir).daily_series(), KEYS, value)


# ---------------------------------------------------------------- preparation


def validate_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prep(spark, data_dir).report


def validate_keyed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.validate_keyed_series(Inputs(spark, data_dir).daily_series(), KEYS)


def complete_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prep(spark, data_dir).complete


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.calendar_features(_prep(spark, data_dir).complete)


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.lag_features(_prep(spark, data_dir).complete, KEYS)


def min_history_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prep(spark, data_dir).history


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.holdout_split(_prep(spark, data_dir).complete, KEYS)


def future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sr.future_dates(_prep(spark, data_dir).complete, KEYS)


def zone_daily_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dense daily trip and revenue series per pickup zone, from the staged trips."""
    staged = Layers(spark, data_dir).staged
    per_day = staged.groupBy(F.col("PULocationID").alias("location_id"), F.col("pickup_date").alias("date")).agg(
        F.count(F.lit(1)).alias("total_trips"), F.sum("total_amount").alias("total_revenue")
    )
    per_day = cut_lineage(per_day)
    return sr.complete_daily_series(per_day, ["location_id"], "date", ["total_trips", "total_revenue"])


# ---------------------------------------------------------------- demand models


def naive_weekly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.naive_weekly(_prep(spark, data_dir).calendar_rows, KEYS)


def trend_weekday_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.trend_weekday_fit(_prep(spark, data_dir).calendar_rows, KEYS)


def trend_weekday_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.trend_weekday_forecast(_prep(spark, data_dir).calendar_rows, KEYS)


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _prep(spark, data_dir).calendar_rows
    models = dm.calendar_ridge_models(rows, KEYS, "total_trips", with_future=False).drop("fit")
    return coefficients(models, KEYS, with_lags=False)


def _ridge_calendar(prep: SeriesPrep) -> DataFrame:
    return dm.calendar_ridge(prep.calendar_rows, KEYS, "total_trips", "ridge_calendar")


def ridge_calendar_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ridge_calendar(_prep(spark, data_dir))


def _demand_forecasts(prep: SeriesPrep) -> DataFrame:
    rows = prep.calendar_rows
    return (
        fc.naive_weekly(rows, KEYS)
        .unionByName(fc.trend_weekday_forecast(rows, KEYS))
        .unionByName(_ridge_calendar(prep))
    )


def _train_rows(rows: DataFrame, keys: list[str], holdout: int = sr.HOLDOUT_DAYS) -> DataFrame:
    return rows.groupBy(*keys).agg((F.count(F.lit(1)) - holdout).cast("long").alias("train_rows"))


def _scored(forecasts: DataFrame, train_rows: DataFrame, keys: list[str], actual: str, forecast: str) -> DataFrame:
    backtest = forecasts.filter(F.col("split") == "backtest")
    m = forecast_metrics(backtest, [*keys, "model_name"], actual, forecast)
    if keys:
        joined = m.join(train_rows, keys, "inner")
    else:
        # A single series: one metrics row per model and one training count.
        one = F.lit(1).alias("_series")
        joined = m.select("*", one).join(train_rows.select("*", one), "_series", "inner")
    return joined.select(
        *keys,
        "model_name",
        "train_rows",
        F.lit(sr.HOLDOUT_DAYS).cast("long").alias("test_rows"),
        F.lit(sr.HORIZON_DAYS).cast("int").alias("forecast_horizon_days"),
        "mae",
        "rmse",
        "mape_pct",
    )


def _demand_comparison(prep: SeriesPrep, forecasts: DataFrame) -> DataFrame:
    scored = _scored(forecasts, _train_rows(prep.calendar_rows, KEYS), KEYS, "actual_trips", "forecast_trips")
    return scored.orderBy("series_key", "mae", "model_name")


def demand_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prep(spark, data_dir)
    return _demand_comparison(prep, _demand_forecasts(prep))


def forecast_daily_demand_job(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Validate the series export, forecast with three models, write forecasts and metrics.

    ``strict`` fails the job when any series has gaps, conflicts or nulls; otherwise such
    series are reported and left out.
    """
    prep = _prep(spark, data_dir)
    if strict:
        sr.require_all_dense(prep.report, KEYS)
    wh = warehouse(spark, data_dir)
    wh.write("forecasting/daily_series_validation", prep.report)
    eligible = prep.history.filter("calendar_eligible").limit(1).count()
    if eligible == 0:
        raise sr.SeriesValidationError("no series has the 90 dense daily rows the demand models need")
    forecasts = wh.write("forecasting/forecast_daily_demand", _demand_forecasts(prep))
    write_csv(forecasts, wh.path("forecasting/forecast_daily_demand_csv"), order_by=[*KEYS, "model_name", "date"])
    metrics = _demand_comparison(prep, forecasts)
    write_csv(metrics, wh.path("forecasting/forecast_daily_demand_metrics_csv"), order_by=[*KEYS, "mae"])
    return forecasts


def forecast_with_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series with the model that best predicts its last 30 days unseen.

    Writes the forecasts and every model's error on those days.
    """
    rows = _prep(spark, data_dir).calendar_rows.select(*KEYS, "date", "total_trips")
    if rows.isEmpty():
        raise sr.SeriesValidationError(f"no series has the {sr.MIN_MODEL_ROWS} dense daily rows the demand models need")
    wh = warehouse(spark, data_dir)
    forecasts = cut_lineage(choice.forecasts_ahead(rows, KEYS, choice.with_last_days_unseen()))
    errors = wh.write("forecasting/model_backtests", choice.backtest_errors(choice.against_actuals(forecasts, rows, KEYS), KEYS))
    best = choice.best_forecasts(forecasts, errors, rows, KEYS).withColumnRenamed("forecast", "forecast_trips")
    return wh.write("forecasting/forecast_best_model", best)


def forecast_accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of every demand model by days ahead, over forecasts from many past dates of each series.

    Writes every forecast with its cutoff and the actual value, and the table of errors.
    """
    rows = _prep(spark, data_dir).calendar_rows.select(*KEYS, "date", "total_trips")
    wh = warehouse(spark, data_dir)
    forecasts = choice.forecasts_ahead(rows, KEYS, choice.with_regular_cutoffs())
    first = rows.groupBy(*KEYS).agg(F.min("date").alias("_first"))
    unseen = choice.against_actuals(forecasts, rows, KEYS).join(first, KEYS)
    cutoff = F.date_add("_first", F.col("known_rows") - 1)
    unseen = unseen.withColumn("cutoff", cutoff).withColumn("days_ahead", F.datediff("date", "cutoff")).drop("_first")
    stored = wh.write("forecasting/forecasts_from_past_dates", unseen)
    return wh.write("forecasting/accuracy_by_horizon", choice.accuracy_by_horizon(stored))


# ---------------------------------------------------------------- revenue model


def _revenue_prep(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prep(spark, data_dir, value="total_revenue")
    dense = prep.report.filter(F.col("is_dense") & (F.col("rows") >= sr.MIN_MODEL_ROWS)).select(*KEYS)
    rows = sr.usable_rows(prep.df, prep.report, KEYS, "date", "total_revenue", dense_only=True)
    return cut_lineage(sr.positions(rows.join(dense, KEYS, "left_semi"), KEYS, "date"))


def _revenue_forecasts(rows: DataFrame, keys: list[str] = KEYS) -> DataFrame:
    return dm.calendar_ridge(
        rows, keys, "total_revenue", "ridge_calendar_revenue", digits=2, with_future=True,
        actual="actual_revenue", forecast="forecast_revenue", bounds=False,
    )


def _revenue_metrics(rows: DataFrame, forecasts: DataFrame) -> DataFrame:
    scored = _scored(forecasts, _train_rows(rows, KEYS), KEYS, "actual_revenue", "forecast_revenue")
    return scored.orderBy("series_key")


def ridge_calendar_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue forecasts per series; writes the forecasts and their metrics as CSV."""
    rows = _revenue_prep(spark, data_dir)
    if rows.isEmpty():
        raise sr.SeriesValidationError(f"no series has the {sr.MIN_MODEL_ROWS} dense daily rows the revenue model needs")
    wh = warehouse(spark, data_dir)
    forecasts = wh.write("forecasting/forecast_daily_revenue", _revenue_forecasts(rows))
    write_csv(forecasts, wh.path("forecasting/forecast_daily_revenue_csv"), order_by=[*KEYS, "date"])
    write_csv(_revenue_metrics(rows, forecasts), wh.path("forecasting/forecast_daily_revenue_metrics_csv"))
    return forecasts


def revenue_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _revenue_prep(spark, data_dir)
    return _revenue_metrics(rows, _revenue_forecasts(rows))


def forecast_daily_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the city's daily revenue from the trips; writes the series, forecasts and metrics as CSV.

    The series must have every day from its first to its last and enough of them to model.
    """
    layers = Layers(spark, data_dir)
    wh = warehouse(spark, data_dir)
    revenue = round_half_even(F.col("total_revenue"), 2).alias("total_revenue")
    daily = cut_lineage(daily_demand(layers.fact, layers.dim_date).select(F.col("full_date").alias("date"), revenue))
    write_csv(daily, wh.path("forecasting/daily_revenue_csv"), order_by=["date"], single_file=True)
    found, days = daily.count(), sr.global_date_range(daily)
    if days is None or found < max(sr.MIN_MODEL_ROWS, (days[1] - days[0]).days + 1):
        raise sr.SeriesValidationError(f"daily revenue has {found} days in {days}; every day is needed, and {sr.MIN_MODEL_ROWS} at least")
    rows = cut_lineage(sr.positions(daily, []))
    forecasts = wh.write("forecasting/forecast_city_revenue", _revenue_forecasts(rows, []))
    write_csv(forecasts, wh.path("forecasting/forecast_city_revenue_csv"), order_by=["date"])
    metrics = _scored(forecasts, _train_rows(rows, []), [], "actual_revenue", "forecast_revenue")
    write_csv(metrics, wh.path("forecasting/forecast_city_revenue_metrics_csv"))
    return forecasts


# ---------------------------------------------------------------- lag model


def ridge_lags_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return dm.lag_ridge_backtest(_prep(spark, data_dir).lag_rows, KEYS, "total_trips", LAG_MODEL)


def ridge_lags_future(spark: SparkSession, data_dir: str) -> DataFrame:
    return dm.lag_ridge_future(_prep(spark, data_dir).lag_rows, KEYS, "total_trips", LAG_MODEL)


def _lag_metrics(rows: DataFrame, backtest: DataFrame, keys: list[str]) -> DataFrame:
    train = rows.filter("model_row").groupBy(*keys).agg(
        (F.count(F.lit(1)) - sr.HOLDOUT_DAYS).cast("long").alias("train_rows")
    )
    scored = _scored(backtest, train, keys, "actual_trips", "forecast_trips")
    return scored.orderBy(F.col("mape_pct").asc_nulls_last(), F.col("mae").asc_nulls_last(), *keys)


def series_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _prep(spark, data_dir).lag_rows
    return _lag_metrics(rows, dm.lag_ridge_backtest(rows, KEYS, "total_trips", LAG_MODEL), KEYS)


def _citywide(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The city-wide lag model's rows and its backtest + future forecasts."""
    layers = Layers(spark, data_dir)
    daily = daily_demand(layers.fact, layers.dim_date).select(F.col("full_date").alias("date"), "total_trips")
    complete = sr.complete_daily_series(cut_lineage(daily), [], "date", "total_trips")
    rows = cut_lineage(dm.lag_model_rows(complete, [], "total_trips"))
    model_rows = rows.filter("model_row").count()
    if model_rows < sr.MIN_MODEL_ROWS:
        raise sr.SeriesValidationError(
            f"the city-wide series has {model_rows} model rows after warm-up; {sr.MIN_MODEL_ROWS} are needed"
        )
    models = dm.lag_ridge_models(rows, [], "total_trips", with_future=True)
    back = dm.lag_ridge_backtest(rows, [], "total_trips", CITYWIDE_LAG_MODEL, models)
    ahead = dm.lag_ridge_future(rows, [], "total_trips", CITYWIDE_LAG_MODEL, models=models)
    return rows, back.unionByName(ahead).select(*FORECAST_COLUMNS)


def ridge_lags_citywide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city-wide daily trip series from the staged trips, modelled by the lag ridge."""
    return _citywide(spark, data_dir)[1]


def ridge_lags_citywide_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE and MAPE of the city-wide lag model's 30-day backtest (one row)."""
    rows, forecasts = _citywide(spark, data_dir)
    return _lag_metrics(rows, forecasts, [])


def forecast_borough_demand_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily borough series from the trips, lag ridge per borough, written with metrics."""
    layers = Layers(spark, data_dir)
    wh = warehouse(spark, data_dir)
    keys = ["borough"]
    per_day = borough_daily(layers.fact, layers.dim_date, layers.dim_location, layers.dim_borough)
    series = wh.write(
        "forecasting/borough_daily_series",
        per_day.select(F.col("full_date").alias("date"), "borough", "total_trips"),
    )
    write_csv(series, wh.path("forecasting/borough_daily_series_csv"), order_by=["borough", "date"])
    sr.require_keyed_pass(sr.validate_keyed_series(series, keys))
    complete = sr.complete_daily_series(series.select("borough", "date", "total_trips"), keys)
    rows = cut_lineage(dm.lag_model_rows(complete, keys))
    counts = rows.filter("model_row").groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    eligible = counts.filter(F.col("_m") >= sr.MIN_MODEL_ROWS).select(*keys)
    rows = cut_lineage(rows.join(eligible, keys, "left_semi"))
    if rows.limit(1).count() == 0:
        raise sr.SeriesValidationError("no borough has 90 model rows after warm-up")
    models = dm.lag_ridge_models(rows, keys, "total_trips", with_future=True)
    back = dm.lag_ridge_backtest(rows, keys, "total_trips", LAG_MODEL, models)
    ahead = dm.lag_ridge_future(rows, keys, "total_trips", LAG_MODEL, models=models)
    out = back.unionByName(ahead).select("date", "borough", *FORECAST_COLUMNS[1:])
    stored = wh.write("forecasting/forecast_borough_demand", out)
    write_csv(stored, wh.path("forecasting/forecast_borough_demand_csv"), order_by=["borough", "date"])
    metrics = _lag_metrics(rows, stored, keys)
    write_csv(metrics, wh.path("forecasting/forecast_borough_demand_metrics_csv"), order_by=[
        F.col("mape_pct").asc_nulls_last(), F.col("mae").asc_nulls_last(), "borough"])
    return stored


# ---------------------------------------------------------------- dashboard axis


def forecast_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """History, backtests and futures of every model on one dated axis per series."""
    prep = _prep(spark, data_dir)
    rows = prep.calendar_rows
    lag_rows = prep.lag_rows
    models = (
        fc.naive_weekly(rows, KEYS)
        .unionByName(fc.trend_weekday_forecast(rows, KEYS))
        .unionByName(_ridge_calendar(prep))
        .unionByName(dm.lag_ridge_backtest(lag_rows, KEYS, "total_trips", LAG_MODEL))
        .unionByName(dm.lag_ridge_future(lag_rows, KEYS, "total_trips", LAG_MODEL))
    )
    history = prep.complete.select(
        *KEYS,
        "date",
        F.col("total_trips").cast("long").alias("actual_trips"),
        F.lit(None).cast("long").alias("forecast_trips"),
        F.lit(None).cast("long").alias("lower_ci"),
        F.lit(None).cast("long").alias("upper_ci"),
        F.lit("history").alias("split"),
        F.lit(None).cast("string").alias("model_name"),
    )
    both = history.unionByName(models)
    return both.select(
        "series_key", "date", "model_name", "split", "actual_trips", "forecast_trips", "lower_ci", "upper_ci",
        F.year("date").alias("year"), F.month("date").alias("month_number"),
        F.date_format("date", "EEEE").alias("day_name"),
    )

