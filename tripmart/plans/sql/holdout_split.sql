SELECT series_key, date, total_trips,
       CASE WHEN row_number() OVER (PARTITION BY series_key ORDER BY date DESC) <= 30 THEN 'test' ELSE 'train' END AS split
FROM series_complete
