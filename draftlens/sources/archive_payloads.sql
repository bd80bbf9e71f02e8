-- Accepted payloads as they read back from the archive.
WITH p AS (
    SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS is_object,
           CASE endpoint WHEN 'league/element-status' THEN 'element_status' WHEN 'draft/league/trades' THEN 'trades'
                WHEN 'pl/event-status' THEN 'status' WHEN 'game' THEN 'current_event'
                WHEN 'bootstrap-static' THEN 'elements' WHEN 'event/live' THEN 'elements'
                WHEN 'element-summary' THEN 'fixtures' WHEN 'entry/history' THEN 'history' END AS required
    FROM raw_payloads
),
q AS (
    SELECT *, coalesce(is_object AND list_contains(CASE WHEN is_object THEN json_keys(body) END, required), false) AS accepted
    FROM p
)
SELECT file_name, endpoint, league_id, fetched_at, body FROM q WHERE accepted
