-- Every request a crawl must make for players, entry histories, entry-gameweeks and gameweeks.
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
),
ce AS (
    SELECT arg_max(TRY_CAST(json_extract(body, '$.current_event') AS INTEGER), fetched_at) AS c
    FROM q WHERE accepted AND endpoint = 'game'
)
SELECT 'element-summary' AS request, r::BIGINT AS id, NULL::INTEGER AS event
FROM range(1, (SELECT max(id) FROM elements) + 1) t(r)
UNION ALL SELECT 'entry-history', entry_id, NULL FROM league_entries
UNION ALL SELECT 'entry-event', e.entry_id, g::INTEGER
FROM league_entries e, ce, range(1, coalesce(ce.c, 0) + 1) t(g)
UNION ALL SELECT 'event-live', NULL, g::INTEGER FROM range(1, 39) t(g)
