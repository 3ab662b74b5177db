, eligible AS (
    SELECT series_key FROM series_report
    WHERE series_key IS NOT NULL AND conflicting_dates = 0 AND null_values = 0 AND missing_days = 0 AND "rows" >= 90
), s AS (
    SELECT u.series_key, u.date, u.total_trips,
           lag(u.total_trips, 7) OVER (PARTITION BY u.series_key ORDER BY u.date) AS lag7,
           row_number() OVER (PARTITION BY u.series_key ORDER BY u.date DESC) AS back
    FROM series_usable AS u JOIN eligible USING (series_key)
), last AS (SELECT series_key, max(date) AS last FROM s GROUP BY ALL)
SELECT series_key, date, total_trips AS actual_trips, lag7 AS forecast_trips, NULL::BIGINT AS lower_ci, NULL::BIGINT AS upper_ci,
       'backtest' AS split, 'naive_weekly' AS model_name
FROM s WHERE back <= 30
UNION ALL
SELECT l.series_key, CAST(l.last + CAST(h.h AS INTEGER) AS DATE), NULL, s.total_trips, NULL, NULL, 'future', 'naive_weekly'
FROM last AS l CROSS JOIN range(1, 31) AS h(h)
JOIN s ON s.series_key = l.series_key AND s.date = CAST(l.last - 6 + CAST((h.h - 1) % 7 AS INTEGER) AS DATE)
