-- The given requests, each with the day that its text starts with.
SELECT * EXCLUDE (sent), sent IS NOT NULL AND dates IS NULL AS is_rejected,
       year(dates)::INT AS year_num, month(dates)::INT AS month_num, week(dates)::INT AS week_num
FROM (
    SELECT *, CASE WHEN regexp_matches(sent, '^\d{4}-\d\d-\d\d') AND sent NOT LIKE '0000%'
                   THEN try_cast(left(sent, 10) AS DATE) END AS dates
    FROM (SELECT * RENAME (dates AS sent) FROM {{requests}})
)
