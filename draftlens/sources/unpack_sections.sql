-- List and object sections of every JSON object payload, with row counts and table names.
WITH p AS (
    SELECT * FROM raw_payloads WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
),
k AS (SELECT file_name, endpoint, body, unnest(json_keys(body)) AS section FROM p),
t AS (
    SELECT *, json_extract(body, '$."' || section || '"') AS v FROM k
)
SELECT file_name, section, CASE json_type(v) WHEN 'ARRAY' THEN 'list' ELSE 'object' END AS shape,
       CASE json_type(v) WHEN 'ARRAY' THEN json_array_length(v) ELSE 1 END::BIGINT AS rows,
       split_part(endpoint, '/', -1) || '_' || section AS table_name
FROM t WHERE json_type(v) IN ('ARRAY', 'OBJECT')
