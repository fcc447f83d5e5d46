-- All runs ranked by final score, with their sales.
WITH finals AS (
    SELECT run_id, arg_max(score, batch_idx) AS final_score, max(batch_idx) AS last_batch_idx,
           rank() OVER (ORDER BY arg_max(score, batch_idx) DESC) AS score_rank
    FROM {{scores_with_changes}}
    WHERE score IS NOT NULL
    GROUP BY run_id
),
sales AS (
    SELECT run_id, count(*) AS offers, count(*) FILTER (bought = 1) AS sold,
           sum(price) FILTER (bought = 1) AS revenue
    FROM {{decoded_feedback}}
    GROUP BY run_id
)
SELECT run_id, final_score, last_batch_idx, score_rank, coalesce(offers, 0) AS offers,
       coalesce(sold, 0) AS sold, coalesce(revenue, 0) AS revenue
FROM (SELECT run_id FROM score_replies UNION SELECT run_id FROM feedback_batches)
LEFT JOIN finals USING (run_id)
LEFT JOIN sales USING (run_id)
