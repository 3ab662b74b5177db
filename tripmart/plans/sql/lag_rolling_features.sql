SELECT series_key, date, total_trips,
       lag(total_trips, 7) OVER w AS lag_7, lag(total_trips, 14) OVER w AS lag_14,
       CASE WHEN count(total_trips) OVER w7 = 7 THEN avg(total_trips) OVER w7 END AS rolling_mean_7,
       CASE WHEN count(total_trips) OVER w14 = 14 THEN avg(total_trips) OVER w14 END AS rolling_mean_14
FROM series_complete
WINDOW w AS (PARTITION BY series_key ORDER BY date),
       w7 AS (PARTITION BY series_key ORDER BY date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w14 AS (PARTITION BY series_key ORDER BY date ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
