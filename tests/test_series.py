"""Daily series validation, completion, features, history filter and holdout."""

from __future__ import annotations

import datetime as dt

from tests.builders import daily, series
from tripmart.operators import series as sr

D = dt.date


def test_validation_flags(spark):
    rows = (
        daily(spark, "A", D(2025, 1, 1), [1, 2, 3, 4])
        + daily(spark, "A", D(2025, 1, 1), [1])  # exact repeat: counted once
        + daily(spark, "B", D(2025, 1, 1), [1, 2]) + daily(spark, "B", D(2025, 1, 5), [7])  # gap
        + daily(spark, "C", D(2025, 1, 1), [1, 2]) + [("C", D(2025, 1, 2), 9, 5.0)]  # conflict
        + daily(spark, "D", D(2025, 1, 1), [1, None])  # NULL value
        + daily(spark, None, D(2025, 1, 1), [3])
        + daily(spark, "a ", D(2025, 1, 1), [3])
    )
    rep = {r["series_key"]: r for r in sr.validate_daily_series(series(spark, rows), ["series_key"]).collect()}
    assert (rep["A"]["rows"], rep["A"]["is_dense"]) == (4, True)
    assert (rep["B"]["missing_days"], rep["B"]["is_usable"], rep["B"]["is_dense"]) == (2, True, False)
    assert (rep["C"]["conflicting_dates"], rep["C"]["is_usable"]) == (1, False)
    assert (rep["D"]["null_values"], rep["D"]["is_usable"]) == (1, False)
    assert rep[None]["is_usable"] is False
    assert rep["a "]["is_usable"] is True
    keyed = sr.validate_keyed_series(series(spark, rows), ["series_key"]).first()
    assert (keyed["null_key_rows"], keyed["null_value_rows"], keyed["conflicting_dates"], keyed["passed"]) == (1, 1, 1, False)


def test_completion_fills_to_global_range(spark):
    rows = series(spark, daily(spark, "A", D(2025, 1, 1), [5, 5, 5, 5]) + daily(spark, "B", D(2025, 1, 3), [2]))
    rep = sr.validate_daily_series(rows, ["series_key"])
    usable = sr.usable_rows(rows, rep, ["series_key"], "date", "total_trips")
    out = {(r["series_key"], r["date"]): r["total_trips"] for r in sr.complete_daily_series(usable, ["series_key"]).collect()}
    assert len(out) == 8
    assert out[("B", D(2025, 1, 1))] == 0 and out[("B", D(2025, 1, 3))] == 2 and out[("B", D(2025, 1, 4))] == 0


def test_lags_and_trailing_means(spark):
    rows = series(spark, daily(spark, "A", D(2025, 1, 1), list(range(1, 16))))
    out = sr.lag_features(rows.select("series_key", "date", "total_trips"), ["series_key"]).orderBy("date").collect()
    last = out[-1]
    assert (last["lag_7"], last["lag_14"], last["rolling_mean_7"], last["rolling_mean_14"]) == (8, 1, 11.0, 7.5)
    assert out[6]["rolling_mean_7"] is None and out[7]["rolling_mean_7"] == 4.0
    assert out[13]["rolling_mean_14"] is None


def test_features_do_not_see_the_future(spark):
    base = list(range(1, 31))
    changed = base[:20] + [999] + base[21:]
    a = sr.lag_features(series(spark, daily(spark, "A", D(2025, 1, 1), base)).drop("total_revenue"), ["series_key"])
    b = sr.lag_features(series(spark, daily(spark, "A", D(2025, 1, 1), changed)).drop("total_revenue"), ["series_key"])
    cols = ["lag_7", "lag_14", "rolling_mean_7", "rolling_mean_14"]
    ra = a.orderBy("date").select(*cols).collect()
    rb = b.orderBy("date").select(*cols).collect()
    assert ra[:21] == rb[:21]
    assert ra[21] != rb[21]


def test_history_filter_lag_threshold(spark):
    for days, eligible in ((103, False), (104, True)):
        rows = series(spark, daily(spark, "A", D(2025, 1, 1), [3] * days))
        rep = sr.validate_daily_series(rows, ["series_key"])
        usable = sr.usable_rows(rows, rep, ["series_key"], "date", "total_trips")
        h = sr.min_history_filter(rep, ["series_key"], sr.global_date_range(usable)).first()
        assert h["lag_eligible"] is eligible
        assert h["calendar_eligible"] is True


def test_holdout_and_future_dates(spark):
    rows = series(spark, daily(spark, "A", D(2025, 1, 1), [1] * 40) + daily(spark, "B", D(2025, 1, 1), [1] * 10))
    split = sr.holdout_split(rows.drop("total_revenue"), ["series_key"]).collect()
    a = [r for r in split if r["series_key"] == "A"]
    assert sum(r["split"] == "train" for r in a) == 10
    assert all(r["split"] == "test" for r in split if r["series_key"] == "B")
    fut = sr.future_dates(rows, ["series_key"]).filter("series_key = 'A'").orderBy("step").collect()
    assert len(fut) == 30 and fut[0]["date"] == D(2025, 2, 10) and fut[-1]["step"] == 30
