SELECT payment_type, count(*) AS trips FROM raw GROUP BY payment_type
ORDER BY trips DESC, payment_type ASC NULLS LAST
