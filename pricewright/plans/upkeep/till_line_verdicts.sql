-- Every data line of the till exports with its verdict and, if it is good, its values.
WITH files AS (
    SELECT DISTINCT file_name,
           string_split_regex(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM purchase_files
),
split AS (
    SELECT *,
           CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*')
                THEN [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
                      FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)]
           END AS fields
    FROM (SELECT file_name, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
          FROM files)
),
bound AS (
    SELECT file_name, l.line_no::INT AS line_no, l.fields, h.fields AS header,
           [nullif(nullif(l.fields[list_position(h.fields, name)], ''), 'NaN')
            FOR name IN ['dates', 'SKU', 'user', 'price']] AS texts
    FROM split l JOIN split h USING (file_name)
    WHERE h.line_no = 1 AND l.line_no > 1 AND l.line <> ''
),
judged AS (
    SELECT *,
           CASE WHEN header IS NULL OR NOT list_has_all(header, ['dates', 'SKU', 'user', 'price'])
                THEN 'missing_column'
                WHEN len(fields) IS DISTINCT FROM len(header) THEN 'field_count'
                WHEN texts[1] IS DISTINCT FROM try_cast(texts[1] AS DATE)::VARCHAR
                  OR length(texts[1]) <> 10 THEN 'bad_date'
                WHEN list_bool_or([NOT regexp_full_match(id, '-?\d+')
                                       OR try_cast(id AS BIGINT) IS NULL
                                   FOR id IN texts[2:3] IF id IS NOT NULL])
                  OR NOT regexp_full_match(texts[4], '-?\d+(\.\d+)?') THEN 'bad_number'
                ELSE 'ok' END AS verdict,
           CASE WHEN verdict = 'ok' THEN texts END AS good
    FROM bound
)
SELECT file_name, line_no, verdict, good[1]::DATE AS dates, good[2]::BIGINT AS sku,
       good[3]::BIGINT AS user_id, good[4]::DOUBLE AS price
FROM judged
