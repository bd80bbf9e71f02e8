-- Attempted and successful transfers and their ratio by gameweek, by entry and by both.
WITH r5 AS (
    SELECT t.*, e.league_id, e.short_name AS manager
    FROM (SELECT * FROM transactions QUALIFY row_number() OVER (PARTITION BY id ORDER BY added) = 1) t
    JOIN league_entries e ON e.entry_id = t.entry
),
g AS (
    SELECT 'event' AS grouping, league_id, NULL::BIGINT AS entry, NULL::VARCHAR AS manager, event,
           count(result) AS a, count(*) FILTER (WHERE result = 'a') AS s
    FROM r5 GROUP BY league_id, event
    UNION ALL
    SELECT 'entry', league_id, entry, any_value(manager), NULL::INTEGER, count(result), count(*) FILTER (WHERE result = 'a')
    FROM r5 GROUP BY league_id, entry
    UNION ALL
    SELECT 'entry_event', league_id, entry, any_value(manager), event, count(result), count(*) FILTER (WHERE result = 'a')
    FROM r5 GROUP BY league_id, entry, event
)
SELECT grouping, league_id, entry, manager, event, a::BIGINT AS attempted_transfers,
       s::BIGINT AS successful_transfers, CASE WHEN a = 0 THEN NULL ELSE s::DOUBLE / a END AS successful_proportion
FROM g
