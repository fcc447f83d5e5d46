-- Each scored run's latest score and its number of falls.
SELECT run_id, count(*) AS scored_batches, count(*) FILTER (score_diff < 0) AS falls,
       max(batch_idx) AS last_batch_idx, arg_max(score, batch_idx) AS score,
       arg_max(score_diff, batch_idx) AS score_diff
FROM {{scores_with_changes}} scores
WHERE scores.score IS NOT NULL
GROUP BY run_id
