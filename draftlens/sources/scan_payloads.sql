-- Every payload with whether its body is a JSON object, its sorted top-level keys and its length.
WITH p AS (
    SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_object FROM raw_payloads
)
SELECT file_name, endpoint, league_id, fetched_at, is_object,
       CASE WHEN is_object THEN list_sort(json_keys(body)) END AS top_keys,
       length(body)::BIGINT AS body_chars
FROM p
