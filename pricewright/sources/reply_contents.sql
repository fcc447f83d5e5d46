-- Each distinct reply of a log with the batch that it holds; null if it holds none.
WITH unwrapped AS (
    SELECT DISTINCT *, try_cast(body AS JSON) AS outer_json,
           try_cast(CASE WHEN json_type(outer_json) = 'VARCHAR' THEN outer_json ->> '$' END AS JSON)
               AS inner_json
    FROM {{log}}
)
SELECT run_id, batch_idx, received_at,
       coalesce((outer_json ->> '$.status') = 'batch processing finished ', false) AS ends_feed,
       CASE WHEN json_type(inner_json) IN ('ARRAY', 'OBJECT')
             AND list_has_all(['OBJECT'], json_type(inner_json, '$[*]'))
             AND list_has_all(['OBJECT'], json_type(inner_json, '$.*'))
            THEN inner_json END AS content
FROM unwrapped
