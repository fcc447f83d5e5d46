-- Daily demand over the purchases table and the good lines of the till exports together.
SELECT dates, sku, count(user_id) AS num_purchases, avg(price) AS price,
       CASE WHEN bool_and(from_file) THEN 'inserted'
            WHEN bool_or(from_file) THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM (
    SELECT dates, sku, user_id, price, false AS from_file FROM {{clean_purchases}}
    UNION ALL
    SELECT dates, sku, user_id, price, true FROM {{till_line_verdicts}} WHERE verdict = 'ok'
)
WHERE dates IS NOT NULL AND sku IS NOT NULL
GROUP BY ALL
