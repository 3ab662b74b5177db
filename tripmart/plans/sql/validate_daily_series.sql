SELECT series_key, CAST("rows" AS BIGINT) AS "rows", first_date, last_date, CAST(distinct_dates AS BIGINT) AS distinct_dates,
       CAST(missing_days AS BIGINT) AS missing_days, CAST(conflicting_dates AS BIGINT) AS conflicting_dates,
       CAST(null_values AS BIGINT) AS null_values,
       (series_key IS NOT NULL AND conflicting_dates = 0 AND null_values = 0) AS is_usable,
       (series_key IS NOT NULL AND conflicting_dates = 0 AND null_values = 0 AND missing_days = 0) AS is_dense
FROM series_report
