, checked AS (
    SELECT
        COALESCE(year(tpep_pickup_datetime) = 2025, false) AS r1,
        COALESCE(tpep_dropoff_datetime >= tpep_pickup_datetime, false) AS r2,
        COALESCE(trip_distance >= 0, false) AS r3,
        COALESCE(fare_amount >= 0, false) AS r4,
        COALESCE(tip_amount >= 0, false) AS r5,
        COALESCE(total_amount >= 0, false) AS r6,
        PULocationID IS NOT NULL AS r7,
        DOLocationID IS NOT NULL AS r8,
        COALESCE(date_diff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) BETWEEN 1 AND 600, false) AS r9,
        COALESCE(trip_distance <= 200, false) AS r10,
        COALESCE(passenger_count BETWEEN 0 AND 8, false) AS r11
    FROM raw
), counts AS (
    SELECT 'year_2025' AS rule, count(*) FILTER (WHERE NOT r1) AS n FROM checked
    UNION ALL SELECT 'dropoff_not_before_pickup', count(*) FILTER (WHERE NOT r2) FROM checked
    UNION ALL SELECT 'distance_not_negative', count(*) FILTER (WHERE NOT r3) FROM checked
    UNION ALL SELECT 'fare_not_negative', count(*) FILTER (WHERE NOT r4) FROM checked
    UNION ALL SELECT 'tip_not_negative', count(*) FILTER (WHERE NOT r5) FROM checked
    UNION ALL SELECT 'total_not_negative', count(*) FILTER (WHERE NOT r6) FROM checked
    UNION ALL SELECT 'pickup_location_present', count(*) FILTER (WHERE NOT r7) FROM checked
    UNION ALL SELECT 'dropoff_location_present', count(*) FILTER (WHERE NOT r8) FROM checked
    UNION ALL SELECT 'duration_1_to_600', count(*) FILTER (WHERE NOT r9) FROM checked
    UNION ALL SELECT 'distance_at_most_200', count(*) FILTER (WHERE NOT r10) FROM checked
    UNION ALL SELECT 'passengers_0_to_8', count(*) FILTER (WHERE NOT r11) FROM checked
    UNION ALL SELECT 'any_rule', count(*) FILTER (WHERE NOT (r1 AND r2 AND r3 AND r4 AND r5 AND r6 AND r7 AND r8 AND r9 AND r10 AND r11)) FROM checked
)
SELECT rule, CAST(n AS BIGINT) AS rejected_rows,
       CASE WHEN (SELECT count(*) FROM raw) > 0 THEN n / (SELECT count(*) FROM raw) END AS share_of_raw
FROM counts
