SELECT series_key, CAST(s.step AS INTEGER) AS step, CAST(last + CAST(s.step AS INTEGER) AS DATE) AS date
FROM (SELECT series_key, max(date) AS last FROM series_complete GROUP BY ALL) CROSS JOIN range(1, 31) AS s(step)
