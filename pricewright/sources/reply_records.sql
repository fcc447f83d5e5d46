-- The typed records of a log's batches, from either layout.
WITH replies AS {{reply_contents}},
records AS (
    SELECT run_id, batch_idx, received_at, e.value AS record
    FROM replies, json_each(content) e
    WHERE json_type(content) = 'ARRAY'
    UNION ALL
    SELECT run_id, batch_idx, received_at, json_group_object(field.key, cell.value)
    FROM replies, json_each(content) field, json_each(field.value) cell
    WHERE json_type(content) = 'OBJECT'
    GROUP BY run_id, batch_idx, received_at, cell.key
)
SELECT run_id, batch_idx, received_at, record ->> '$.dates' AS dates,
       CASE WHEN json_type(record, '$.SKU') LIKE '%BIGINT'
            THEN try_cast(record ->> '$.SKU' AS BIGINT) END AS sku,
       CASE WHEN json_type(record, '$.user_id') LIKE '%BIGINT'
            THEN try_cast(record ->> '$.user_id' AS BIGINT) END AS user_id,
       CASE WHEN json_type(record, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(record ->> '$.price' AS DOUBLE) END AS price,
       CASE WHEN json_type(record, '$.bought') LIKE '%BIGINT'
            THEN try_cast(record ->> '$.bought' AS INT) END AS bought
FROM records
