SELECT source_file, count(*) AS total_rows,
       count(*) FILTER (WHERE tpep_pickup_datetime < m) AS late_rows,
       count(*) FILTER (WHERE tpep_pickup_datetime >= m + INTERVAL 1 MONTH) AS early_rows,
       min(tpep_pickup_datetime) AS first_pickup, max(tpep_pickup_datetime) AS last_pickup
FROM (SELECT *, CAST(regexp_extract(source_file, '(\d{4}-\d{2})', 1) || '-01' AS TIMESTAMP) AS m FROM raw)
GROUP BY source_file ORDER BY source_file
