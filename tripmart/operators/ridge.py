"""Ridge regression for many daily series at once, and the calendar and lag models.

Design. Weekday (Monday 0) and month are one-hot encoded over their full ranges, followed
by ``is_weekend`` and the ISO ``week_of_year`` as plain numbers and, for the lag model,
``lag_7, lag_14, rolling_mean_7, rolling_mean_14``. Per series, the smallest category
seen in the fitting rows is dropped from each one-hot group and categories never seen
there are excluded, so a category unseen in training predicts like an all-zero encoding.

Fit. The penalised least squares problem min sum (y - b - x.beta)^2 + alpha |beta|^2
(intercept unpenalised, no scaling) has the closed form beta = (Sxx + alpha I)^-1 Sxy on
the centred cross products, b = mean(y) - mean(x).beta. The cross products are additive,
so Spark computes them as one grouped aggregate per series, weekday and month (partial
aggregation on every task, whatever the series' length); the one-hot blocks follow from
the cell counts and sums. Only these small per-series sums - at most 84 cells of a few
dozen numbers - reach Python, where ``mapInPandas`` assembles and solves each system
with NumPy.

Prediction is a dot product in Spark (``zip_with`` + ``aggregate``). The recursive lag
forecast folds over the horizon inside one expression (``aggregate`` over the per-step
calendar contributions, carrying the last 14 values), so it needs no loop of jobs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DateType, DoubleType, StructField, StructType

from tripmart.functions.expressions import round_half_even, weekday_monday0

ALPHA = 1.0
WEEKDAYS = list(range(7))
MONTHS = list(range(1, 13))
LAG_FEATURES = ["lag_7", "lag_14", "rolling_mean_7", "rolling_mean_14"]


def feature_names(with_lags: bool) -> list[str]:
    names = [f"day_of_week_{d}" for d in WEEKDAYS] + [f"month_{m}" for m in MONTHS] + ["is_weekend", "week_of_year"]
    return names + (LAG_FEATURES if with_lags else [])


def calendar_vector(date: Column) -> list[Column]:
    """The calendar part of the design for a date column, as double columns."""
    dow = weekday_monday0(date)
    month = F.month(date)
    onehots = [F.when(dow == d, 1.0).otherwise(0.0) for d in WEEKDAYS]
    onehots += [F.when(month == m, 1.0).otherwise(0.0) for m in MONTHS]
    return onehots + [F.when(dow >= 5, 1.0).otherwise(0.0), F.weekofyear(date).cast("double")]


def design(df: DataFrame, with_lags: bool, date: str = "date") -> DataFrame:
    """Add the design vector ``x`` (array<double>) to each row."""
    parts = calendar_vector(F.col(date))
    if with_lags:
        parts += [F.col(c).cast("double") for c in LAG_FEATURES]
    return df.withColumn("x", F.array(*parts))


def _numeric_features(with_lags: bool, date: str) -> list[Column]:
    """The plain-number part of the design, in design order."""
    dow = weekday_monday0(F.col(date))
    cols = [F.when(dow >= 5, 1.0).otherwise(0.0), F.weekofyear(F.col(date)).cast("double")]
    if with_lags:
        cols += [F.col(c).cast("double") for c in LAG_FEATURES]
    return cols


def _cell_sums(df: DataFrame, group: list[str], value: str, with_lags: bool, date: str) -> DataFrame:
    """Per group, weekday and month: sums of products of ``z = [1, numeric..., y]``.

    The one-hot part of the design needs no products of its own: within one
    (weekday, month) cell its columns are constant, so every cross product involving them
    is a count or a plain sum of that cell. One grouped aggregate with a few dozen sums
    (partial aggregation on every task) therefore carries everything the normal
    equations need; the cells of a group - at most 7 x 12 - are gathered into one row.
    """
    z = [F.lit(1.0), *_numeric_features(with_lags, date), F.col(value).cast("double")]
    k = len(z)
    sums = [F.sum(z[a] * z[b]).alias(f"s{a}_{b}") for a in range(k) for b in range(a, k)]
    cells = df.groupBy(
        *group, weekday_monday0(F.col(date)).alias("dow"), F.month(F.col(date)).alias("month")
    ).agg(*sums)
    packed = F.struct(
        "dow", "month", F.array(*[F.col(f"s{a}_{b}") for a in range(k) for b in range(a, k)]).alias("s")
    )
    return cells.groupBy(*group).agg(F.collect_list(packed).alias("cells"))


def _solver(width: int, n_numeric: int, alpha: float, group: list[str]):
    groups = [list(range(0, 7)), list(range(7, 19))]
    k = n_numeric + 2
    pairs = [(a, b) for a in range(k) for b in range(a, k)]
    # Position of each z entry in the extended vector [1, x (width), y].
    ext = [0] + [1 + 19 + i for i in range(n_numeric)] + [width + 1]

    def add(m, p, q, v):
        m[p, q] += v
        if p != q:
            m[q, p] += v

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            intercepts, coefs, kepts = [], [], []
            for cells in pdf["cells"]:
                m = np.zeros((width + 2, width + 2))
                for cell in cells:
                    s = dict(zip(pairs, cell["s"]))
                    day, month = 1 + int(cell["dow"]), 1 + 7 + int(cell["month"]) - 1
                    for (a, b), v in s.items():
                        add(m, ext[a], ext[b], v)
                    for b in range(k):
                        add(m, day, ext[b], s[(0, b)])
                        add(m, month, ext[b], s[(0, b)])
                    add(m, day, day, s[(0, 0)])
                    add(m, month, month, s[(0, 0)])
                    add(m, day, month, s[(0, 0)])
                n, sx, sy = m[0, 0], m[0, 1 : width + 1], m[0, width + 1]
                xx, xy = m[1 : width + 1, 1 : width + 1], m[1 : width + 1, width + 1]
                keep = np.ones(width, dtype=bool)
                for members in groups:
                    seen = [i for i in members if sx[i] > 0]
                    for i in members:
                        if sx[i] <= 0:
                            keep[i] = False
                    if seen:
                        keep[min(seen)] = False
                idx = np.flatnonzero(keep)
                xbar = sx[idx] / n
                ybar = sy / n
                s_xx = xx[np.ix_(idx, idx)] - n * np.outer(xbar, xbar)
                s_xy = xy[idx] - n * xbar * ybar
                beta = np.linalg.solve(s_xx + alpha * np.eye(len(idx)), s_xy)
                coef = np.zeros(width)
                coef[idx] = beta
                intercepts.append(float(ybar - xbar @ beta))
                coefs.append(coef.tolist())
                kepts.append(keep.tolist())
            out = pdf[group].copy()
            out["intercept"] = intercepts
            out["coef"] = coefs
            out["kept"] = kepts
            yield out

    return solve


def fit_ridge(
    df: DataFrame, group: list[str], value: str, with_lags: bool, alpha: float = ALPHA, date: str = "date"
) -> DataFrame:
    """Fit one ridge model per ``group`` on the rows of ``df``.

    Returns ``group..., intercept, coef (array<double>, one per design feature, 0 when the
    feature is dropped or unseen), kept (array<boolean>)``.
    """
    width = len(feature_names(with_lags))
    n_numeric = width - 19
    cells = _cell_sums(df, group, value, with_lags, date)
    group_fields = [f for f in cells.schema.fields if f.name in group]
    schema = StructType(
        [
            *group_fields,
            StructField("intercept", DoubleType()),
            StructField("coef", ArrayType(DoubleType())),
            StructField("kept", ArrayType(BooleanType())),
        ]
    )
    return cells.mapInPandas(_solver(width, n_numeric, alpha, group), schema)


def dot(coef: Column, x: Column) -> Column:
    return F.aggregate(F.zip_with(coef, x, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def predict(df: DataFrame, models: DataFrame, on: list[str], with_lags: bool, date: str = "date") -> DataFrame:
    """Join each row to its model on ``on`` and add the raw prediction ``prediction``."""
    rows = design(df, with_lags, date)
    joined = rows.join(models, on, "inner")
    return joined.withColumn("prediction", F.col("intercept") + dot(F.col("coef"), F.col("x"))).drop(
        "x", "intercept", "coef", "kept"
    )


def coefficients(models: DataFrame, keys: list[str], with_lags: bool) -> DataFrame:
    """Long form ``keys..., feature, coefficient``: the intercept and each kept feature."""
    names = feature_names(with_lags)
    entries = F.arrays_zip(
        F.array(*[F.lit(n) for n in names]).alias("feature"), F.col("coef").alias("coefficient"), F.col("kept").alias("kept")
    )
    per_feature = models.select(*keys, F.explode(entries).alias("e")).filter(F.col("e.kept")).select(
        *keys, F.col("e.feature").alias("feature"), F.col("e.coefficient").alias("coefficient")
    )
    intercept = models.select(*keys, F.lit("intercept").alias("feature"), F.col("intercept").alias("coefficient"))
    return intercept.unionByName(per_feature)


# ---------------------------------------------------------------- recursive lag forecast


def recursive_lag_forecast(
    history: DataFrame, models: DataFrame, keys: list[str], value: str = "total_trips", horizon: int = 30, whole: bool = True
) -> DataFrame:
    """Forecast ``horizon`` days per series, feeding each prediction back, rounded if ``whole``.

    Each step's lags and trailing means come from the last 14 history values, which start
    as the series' last 14 actuals; the prediction, at least 0 and rounded half to even unless
    fractions are asked for, is appended to that history. The calendar part of each step's prediction is computed in Spark for
    the future dates; the fold over the steps runs inside one ``aggregate`` expression.
    Returns ``keys..., date, forecast_trips``.
    """
    width_cal = len(feature_names(False))
    last_rows = history.select(*keys, "date", F.col(value).cast("double").alias("v"))
    w = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("date").desc()))
    tail = last_rows.select("*", w.alias("_r")).filter(F.col("_r") <= 14)
    hist = tail.groupBy(*keys).agg(
        F.max("date").alias("_last"),
        F.transform(F.array_sort(F.collect_list(F.struct("date", "v"))), lambda s: s["v"]).alias("h"),
    )
    steps = hist.select(*keys, "h", "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    steps = steps.withColumn("date", F.date_add("_last", F.col("step")))
    cal = F.array(*calendar_vector(F.col("date")))
    if keys:
        with_model = steps.join(models, keys, "inner")
    else:
        # A single series: one model row, joined on a constant key.
        one = F.lit(1).alias("_series")
        with_model = steps.select("*", one).join(models.select("*", one), "_series", "inner")
    contrib = with_model.select(
        *keys, "step", "date", "h", "coef",
        (F.col("intercept") + dot(F.slice(F.col("coef"), 1, width_cal), cal)).alias("c"),
    )
    per_series = contrib.groupBy(*keys).agg(
        F.first("h").alias("h"),
        F.first("coef").alias("coef"),
        F.array_sort(F.collect_list(F.struct("step", "date", "c"))).alias("steps"),
    )
    b7, b14, m7, m14 = (F.col("coef")[width_cal + i] for i in range(4))

    def step(acc, s):
        h = acc["h"]
        mean7 = F.aggregate(F.slice(h, -7, 7), F.lit(0.0), lambda a, v: a + v) / 7.0
        mean14 = F.aggregate(h, F.lit(0.0), lambda a, v: a + v) / 14.0
        pred = s["c"] + b7 * F.element_at(h, -7) + b14 * F.element_at(h, -14) + m7 * mean7 + m14 * mean14
        v = F.greatest(F.lit(0.0), round_half_even(pred) if whole else pred)
        return F.struct(
            F.concat(F.slice(h, 2, 13), F.array(v)).alias("h"),
            F.concat(acc["out"], F.array(F.struct(s["date"].alias("date"), v.alias("forecast")))).alias("out"),
        )

    out_type = ArrayType(StructType([StructField("date", DateType()), StructField("forecast", DoubleType())]))
    init = F.struct(F.col("h").alias("h"), F.array().cast(out_type).alias("out"))
    folded = per_series.select(*keys, F.aggregate("steps", init, step)["out"].alias("out"))
    return folded.select(*keys, F.explode("out").alias("o")).select(
        *keys, F.col("o.date").alias("date"), F.col("o.forecast").cast("long" if whole else "double").alias("forecast_trips")
    )
