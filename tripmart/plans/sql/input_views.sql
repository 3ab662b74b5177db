raw AS (
    SELECT * FROM trip_records
),
series_rows AS (
    SELECT DISTINCT * FROM demand_series
),
series_report AS (
    SELECT series_key,
           sum(n) AS "rows",
           min(date) AS first_date,
           max(date) AS last_date,
           count(*) AS distinct_dates,
           date_diff('day', min(date), max(date)) + 1 - count(*) AS missing_days,
           count(*) FILTER (WHERE n >= 2) AS conflicting_dates,
           sum(nulls) AS null_values
    FROM (SELECT series_key, date, count(*) AS n, count(*) FILTER (WHERE total_trips IS NULL) AS nulls
          FROM series_rows GROUP BY series_key, date)
    GROUP BY series_key
),
series_usable AS (
    SELECT DISTINCT r.series_key, r.date, r.total_trips
    FROM series_rows AS r
    JOIN series_report AS p ON r.series_key = p.series_key
    WHERE p.series_key IS NOT NULL AND p.conflicting_dates = 0 AND p.null_values = 0
),
series_complete AS (
    SELECT k.series_key, CAST(g.ts AS DATE) AS date, CAST(COALESCE(u.total_trips, 0) AS BIGINT) AS total_trips
    FROM (SELECT DISTINCT series_key FROM series_usable) AS k
    CROSS JOIN generate_series((SELECT CAST(min(date) AS TIMESTAMP) FROM series_usable),
                               (SELECT CAST(max(date) AS TIMESTAMP) FROM series_usable), INTERVAL 1 DAY) AS g(ts)
    LEFT JOIN series_usable AS u ON u.series_key = k.series_key AND u.date = CAST(g.ts AS DATE)
)
