-- Each distinct request with the feedback that followed within a day.
WITH asked AS (
    SELECT run_id, batch_idx, sku, user_id, received_at, count(*) AS requests
    FROM {{reply_records log=request_batches}}
    WHERE sku IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
)
SELECT r.run_id, r.batch_idx, r.sku, r.user_id, requests, count(f.run_id) AS answers,
       count(*) FILTER (bought = 1) AS sold, coalesce(sum(price) FILTER (bought = 1), 0) AS revenue
FROM asked r
LEFT JOIN {{reply_records log=feedback_batches}} f
    ON f.run_id = r.run_id AND f.batch_idx = r.batch_idx AND f.sku = r.sku AND f.user_id = r.user_id
   AND epoch_us(f.received_at) - epoch_us(r.received_at) BETWEEN 0 AND epoch_us(INTERVAL 24 HOURS)
GROUP BY ALL
