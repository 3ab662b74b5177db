, c AS (SELECT series_key, count(*) AS n FROM series_complete GROUP BY ALL)
SELECT r.series_key,
       CASE WHEN r.missing_days = 0 THEN CAST(r."rows" AS BIGINT) END AS calendar_rows,
       COALESCE(r.missing_days = 0 AND r."rows" >= 90, false) AS calendar_eligible,
       CAST(greatest(COALESCE(c.n, 0) - 14, 0) AS BIGINT) AS lag_rows,
       greatest(COALESCE(c.n, 0) - 14, 0) >= 90 AS lag_eligible
FROM series_report AS r LEFT JOIN c ON r.series_key = c.series_key
WHERE r.series_key IS NOT NULL AND r.conflicting_dates = 0 AND r.null_values = 0
