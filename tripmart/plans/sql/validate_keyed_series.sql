, per_date AS (SELECT series_key, date, count(*) AS n, count(*) FILTER (WHERE total_trips IS NULL) AS nv FROM series_rows GROUP BY ALL)
SELECT CAST(sum(n) AS BIGINT) AS "rows", count(DISTINCT series_key) AS series,
       CAST(COALESCE(sum(n) FILTER (WHERE series_key IS NULL), 0) AS BIGINT) AS null_key_rows,
       CAST(COALESCE(sum(nv), 0) AS BIGINT) AS null_value_rows,
       count(*) FILTER (WHERE n >= 2) AS conflicting_dates,
       (COALESCE(sum(n) FILTER (WHERE series_key IS NULL), 0) = 0 AND COALESCE(sum(nv), 0) = 0 AND count(*) FILTER (WHERE n >= 2) = 0) AS passed
FROM per_date
