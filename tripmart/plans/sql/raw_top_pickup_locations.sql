SELECT PULocationID, count(*) AS trips FROM raw GROUP BY PULocationID
ORDER BY trips DESC, PULocationID ASC NULLS LAST
LIMIT 10
