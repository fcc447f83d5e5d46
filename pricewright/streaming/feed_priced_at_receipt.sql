-- The feed's requests priced from the quotes loaded by the time their batch was received.
WITH quotes AS {{quote_rows}},
quoted AS (
    SELECT r.*,
           (SELECT min_canc_price * 0.99 FROM quotes q
            WHERE q.sku = r.sku AND q.year_num = r.year_num AND q.week_num = r.week_num
              AND loaded_at <= received_at
            ORDER BY loaded_at DESC, min_canc_price NULLS LAST LIMIT 1) AS rival_price
    FROM {{request_days requests=decoded_requests}} r
    JOIN (SELECT DISTINCT run_id, batch_idx, received_at FROM request_batches)
        USING (run_id, batch_idx)
    WHERE NOT is_rejected
)
SELECT run_id, batch_idx, dates::VARCHAR AS dates, sku, user_id,
       coalesce(rival_price, last_train_price) AS price,
       CASE WHEN rival_price IS NOT NULL THEN 'rivals'
            WHEN last_train_price IS NOT NULL THEN 'history' ELSE 'none' END AS price_source
FROM quoted LEFT JOIN {{last_prices}} USING (sku)
