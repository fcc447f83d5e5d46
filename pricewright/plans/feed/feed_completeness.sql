-- What each run's request log holds and lacks.
WITH kinds AS (
    SELECT run_id, count(*) AS batches, count(content) AS readable_batches,
           count(*) FILTER (content IS NULL AND NOT ends_feed) AS unreadable_batches,
           bool_or(ends_feed) AS finished,
           coalesce(list(batch_idx) FILTER (content IS NOT NULL), []) AS fetched
    FROM {{reply_contents log=request_batches}}
    GROUP BY run_id
)
SELECT run_id, logged - batches AS repeated_rows, readable_batches, unreadable_batches,
       coalesce(requests, 0) AS requests, finished,
       [batch::INT FOR batch IN range(30) IF NOT list_contains(fetched, batch)] AS refetch
FROM kinds
JOIN (SELECT run_id, count(*) AS logged FROM request_batches GROUP BY run_id) USING (run_id)
LEFT JOIN (SELECT run_id, count(*) AS requests FROM {{decoded_requests}} GROUP BY run_id)
    USING (run_id)
