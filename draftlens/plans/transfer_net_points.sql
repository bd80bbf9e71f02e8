-- Gameweek points of the players in and out of every accepted move.
WITH r5 AS (
    SELECT t.*, e.league_id, e.short_name AS manager
    FROM (SELECT * FROM transactions QUALIFY row_number() OVER (PARTITION BY id ORDER BY added) = 1) t
    JOIN league_entries e ON e.entry_id = t.entry
),
pts AS (SELECT element, event, sum(total_points) AS p FROM player_history GROUP BY ALL)
SELECT r5.id, r5.league_id, r5.entry, r5.event, r5.element_in, r5.element_out,
       coalesce(pi.p, 0)::BIGINT AS points_in, coalesce(po.p, 0)::BIGINT AS points_out,
       (coalesce(pi.p, 0) - coalesce(po.p, 0))::BIGINT AS net
FROM r5
LEFT JOIN pts pi ON pi.element = r5.element_in AND pi.event = r5.event
LEFT JOIN pts po ON po.element = r5.element_out AND po.event = r5.event
WHERE r5.result = 'a'
