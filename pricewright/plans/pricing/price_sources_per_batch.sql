-- Where each strategy's prices come from, per batch.
WITH priced AS (
    SELECT batch_idx, unnest(['min_related', 'max_related', 'mean']) AS strategy,
           unnest([min_canc_price, max_canc_price, mean_canc_price]) AS quote,
           unnest([min_related, max_related, mean]) AS price
    FROM {{request_prices requests=price_requests}}
),
batches AS (
    SELECT unnest(['min_related', 'max_related', 'mean']) AS strategy, batch_idx,
           count(*) FILTER (is_rejected) AS rejected
    FROM {{request_days requests=price_requests}}
    GROUP BY batch_idx
)
SELECT strategy, batch_idx, count(quote) AS from_rivals,
       count(price) - count(quote) AS from_fallback,
       count(priced.batch_idx) - count(price) AS unpriced,
       count(*) FILTER (price <= 0) AS not_positive, rejected
FROM batches LEFT JOIN priced USING (strategy, batch_idx)
GROUP BY ALL
