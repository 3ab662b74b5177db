SELECT count(*) AS total_trips,
       min(tpep_pickup_datetime) AS first_trip,
       max(tpep_pickup_datetime) AS last_trip,
       avg(trip_distance) AS avg_distance,
       min(trip_distance) AS min_distance,
       max(trip_distance) AS max_distance,
       avg(total_amount) AS avg_total,
       avg(fare_amount) AS avg_fare,
       avg(tip_amount) AS avg_tip,
       avg(date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime)) AS avg_duration_minutes
FROM raw
