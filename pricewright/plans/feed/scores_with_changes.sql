-- Each run's score after each batch, and its change.
WITH scores AS (
    SELECT DISTINCT run_id, batch_idx,
           CASE WHEN json_type(reply, '$.result') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(reply ->> '$.result' AS DOUBLE) END AS score
    FROM (SELECT *, try_cast(body AS JSON) AS reply FROM score_replies)
)
SELECT *, score - coalesce(last_value(score IGNORE NULLS) OVER earlier, 0) AS score_diff
FROM scores
WINDOW earlier AS (
    PARTITION BY run_id ORDER BY batch_idx ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
