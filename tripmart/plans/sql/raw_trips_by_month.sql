SELECT CAST(month(tpep_pickup_datetime) AS INTEGER) AS month, count(*) AS trips
FROM raw GROUP BY 1 ORDER BY 1
