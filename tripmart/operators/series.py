"""Daily series preparation for forecasting, for many series in one job.

Every operator takes ``keys`` (a list of key columns; empty for a single series), the
``date`` column and the ``value`` column. Per-series work is expressed with
``groupBy(keys)`` and ``Window.partitionBy(keys)``, so series are distributed over tasks
by key; each series holds one row per day, so a group is bounded by its date range, not
by the volume of trips behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.expressions import weekday_monday0

HOLDOUT_DAYS = 30
HORIZON_DAYS = 30
MIN_MODEL_ROWS = 90
LAG_WARMUP_ROWS = 14
LAGS = (7, 14)
ROLLING_WINDOWS = (7, 14)


class SeriesValidationError(ValueError):
    """A series table that cannot be modelled as asked."""


def _w(keys: list[str]) -> Window:
    return Window.partitionBy(*keys)


def validate_daily_series(df: DataFrame, keys: list[str], date: str = "date", value: str = "total_trips") -> DataFrame:
    """One row per series: row and date counts, gaps, conflicts, NULLs, usable and dense.

    Exact repeated rows count once. A date carried by two or more different rows is a
    conflict. ``is_usable``: key not NULL, no conflicting date and no NULL value.
    ``is_dense``: usable with no missing day between the first and last date.
    """
    rows = df.distinct()
    per_date = rows.groupBy(*keys, date).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col(value).isNull()).alias("_nulls")
    )
    summary = per_date.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias("rows"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        F.count(F.lit(1)).alias("distinct_dates"),
        F.count_if(F.col("_n") >= 2).cast("long").alias("conflicting_dates"),
        F.sum("_nulls").cast("long").alias("null_values"),
    )
    key_present = F.lit(True)
    for k in keys:
        key_present = key_present & F.col(k).isNotNull()
    missing = (F.datediff("last_date", "first_date") + 1 - F.col("distinct_dates")).cast("long")
    usable = key_present & (F.col("conflicting_dates") == 0) & (F.col("null_values") == 0)
    return summary.select(
        *keys,
        "rows",
        "first_date",
        "last_date",
        "distinct_dates",
        missing.alias("missing_days"),
        "conflicting_dates",
        "null_values",
        usable.alias("is_usable"),
        (usable & (missing == 0)).alias("is_dense"),
    )


def require_all_dense(report: DataFrame, keys: list[str]) -> None:
    """Strict mode: raise when any series is not dense."""
    bad = report.filter(~F.col("is_dense")).select(*keys).limit(5).collect()
    if bad:
        raise SeriesValidationError(f"series that cannot be modelled as dense daily data: {bad}")


def validate_keyed_series(df: DataFrame, keys: list[str], date: str = "date", value: str = "total_trips") -> DataFrame:
    """One row summarising the keyed checks over the whole table (gaps allowed)."""
    rows = df.distinct()
    key_null = F.lit(False)
    for k in keys:
        key_null = key_null | F.col(k).isNull()
    per_date = rows.groupBy(*keys, date).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(key_null).alias("_null_keys"),
        F.count_if(F.col(value).isNull()).alias("_null_values"),
    )
    key_struct = F.struct(*keys) if keys else F.lit(1)
    out = per_date.agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count_distinct(F.when(~key_null, key_struct)).alias("series"),
        F.coalesce(F.sum("_null_keys"), F.lit(0)).cast("long").alias("null_key_rows"),
        F.coalesce(F.sum("_null_values"), F.lit(0)).cast("long").alias("null_value_rows"),
        F.count_if(F.col("_n") >= 2).cast("long").alias("conflicting_dates"),
    )
    passed = (F.col("null_key_rows") == 0) & (F.col("null_value_rows") == 0) & (F.col("conflicting_dates") == 0)
    return out.select(
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        "series",
        "null_key_rows",
        "null_value_rows",
        "conflicting_dates",
        passed.alias("passed"),
    )


def require_keyed_pass(summary: DataFrame) -> None:
    row = summary.first()
    if row is None or not row["passed"]:
        raise SeriesValidationError(f"keyed series failed validation: {row}")


def usable_rows(df: DataFrame, report: DataFrame, keys: list[str], date: str, value: str, dense_only: bool = False) -> DataFrame:
    """The distinct rows ``keys, date, value`` of usable (or dense) series."""
    flag = "is_dense" if dense_only else "is_usable"
    good = report.filter(F.col(flag)).select(*keys)
    rows = df.select(*keys, date, value).distinct()
    return rows.join(good, keys, "left_semi") if keys else rows


def global_date_range(df: DataFrame, date: str = "date") -> tuple | None:
    """(first, last) date over all rows, or None for an empty table (two scalars)."""
    row = df.agg(F.min(date).alias("lo"), F.max(date).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def complete_daily_series(
    rows: DataFrame,
    keys: list[str],
    date: str = "date",
    value: str | list[str] = "total_trips",
    date_range: tuple | None = None,
) -> DataFrame:
    """Every series of ``rows`` on every day of the global range; missing days become 0.

    Each series generates its own dense calendar from the range's two end dates, and is
    left-joined to its rows on (keys, date); no cross product is formed.
    """
    values = [value] if isinstance(value, str) else list(value)
    rng = date_range or global_date_range(rows, date)
    if rng is None:
        return rows.select(*keys, date, *values).limit(0)
    lo, hi = rng
    series = rows.select(*keys).distinct() if keys else rows.sparkSession.range(1).select()
    calendar = series.select(*keys, F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias(date))
    dense = calendar.join(rows.select(*keys, date, *values), [*keys, date], "left")
    return dense.select(
        *keys,
        date,
        *[F.coalesce(F.col(v), F.lit(0)).cast(rows.schema[v].dataType).alias(v) for v in values],
    )


def calendar_features(df: DataFrame, date: str = "date") -> DataFrame:
    """Forecasting calendar: weekday (Monday 0), month, ISO week, weekend flag (0/1)."""
    d = F.col(date)
    dow = weekday_monday0(d)
    return df.select(
        *df.columns,
        dow.alias("day_of_week"),
        F.month(d).alias("month"),
        F.weekofyear(d).alias("week_of_year"),
        F.when(dow >= 5, 1).otherwise(0).alias("is_weekend"),
    )


def lag_features(df: DataFrame, keys: list[str], date: str = "date", value: str = "total_trips") -> DataFrame:
    """Lags of 7 and 14 rows and trailing means of the previous 7 and 14 rows.

    The current row is never in its own features; a feature is NULL until enough
    earlier rows exist. Rows must be dense (one per day) for lags to mean days.
    """
    w = _w(keys).orderBy(date)
    cols = [F.lag(value, k).over(w).alias(f"lag_{k}") for k in LAGS]
    for k in ROLLING_WINDOWS:
        frame = w.rowsBetween(-k, -1)
        cols.append(F.when(F.count(value).over(frame) == k, F.avg(value).over(frame)).alias(f"rolling_mean_{k}"))
    return df.select(*df.columns, *cols)


def min_history_filter(
    report: DataFrame,
    keys: list[str],
    date_range: tuple | None,
    min_rows: int = MIN_MODEL_ROWS,
    warmup: int = LAG_WARMUP_ROWS,
) -> DataFrame:
    """Per usable series: rows available to the calendar models and to the lag model.

    Calendar models use a dense series' own rows; the lag model uses the series filled
    to the global ``date_range`` of all usable series, less the warm-up rows. Every usable
    series fills to the same length, so the lag rows follow from the range alone.
    """
    usable = report.filter(F.col("is_usable"))
    filled = 0 if date_range is None else (date_range[1] - date_range[0]).days + 1
    calendar_rows = F.when(F.col("is_dense"), F.col("rows"))
    lag_rows = F.lit(max(filled - warmup, 0)).cast("long")
    return usable.select(
        *keys,
        calendar_rows.alias("calendar_rows"),
        F.coalesce(calendar_rows >= min_rows, F.lit(False)).alias("calendar_eligible"),
        lag_rows.alias("lag_rows"),
        (lag_rows >= min_rows).alias("lag_eligible"),
    )


def holdout_split(df: DataFrame, keys: list[str], date: str = "date", holdout: int = HOLDOUT_DAYS) -> DataFrame:
    """``split`` = test for each series' ``holdout`` latest dates, else train."""
    latest_first = _w(keys).orderBy(F.col(date).desc())
    return df.select(
        *df.columns, F.when(F.row_number().over(latest_first) <= holdout, "test").otherwise("train").alias("split")
    )


def future_dates(df: DataFrame, keys: list[str], date: str = "date", horizon: int = HORIZON_DAYS) -> DataFrame:
    """The ``horizon`` days after each series' last date: ``keys, step, date``."""
    last = df.groupBy(*keys).agg(F.max(date).alias("_last"))
    steps = last.select(*keys, "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    return steps.select(*keys, F.col("step").cast("int").alias("step"), F.date_add("_last", F.col("step")).alias(date))


def positions(df: DataFrame, keys: list[str], date: str = "date", holdout: int = HOLDOUT_DAYS) -> DataFrame:
    """Add ``t`` (0-based position in date order), ``n`` (series length), ``is_test``."""
    w = _w(keys).orderBy(date)
    n = F.count(F.lit(1)).over(_w(keys))
    t = F.row_number().over(w) - 1
    return df.select(*df.columns, t.alias("t"), n.alias("n")).withColumn("is_test", F.col("t") >= F.col("n") - holdout)
