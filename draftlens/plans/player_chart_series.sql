-- One player's (id 30) points per gameweek in each league, with owner, bench label and owner order.
WITH latest AS (
    SELECT manager, event, picks FROM gw_squads
    QUALIFY row_number() OVER (PARTITION BY manager, event ORDER BY fetched_at DESC) = 1
),
lpicks AS (
    SELECT e.league_id, s.manager AS entry, s.event, s.p.element AS element, s.p.position AS position
    FROM (SELECT manager, event, unnest(picks) AS p FROM latest) s
    JOIN league_entries e ON e.entry_id = s.manager
),
h AS (SELECT * FROM player_history WHERE element = 30),
rows AS (
    SELECT l.league_id, h.event, h.total_points, p.entry, p.position, e.short_name
    FROM (SELECT DISTINCT league_id FROM league_entries) l CROSS JOIN h
    LEFT JOIN lpicks p ON p.league_id = l.league_id AND p.element = h.element AND p.event = h.event
    LEFT JOIN league_entries e ON e.entry_id = p.entry
),
wk AS (
    SELECT league_id, event, avg(total_points) AS points,
           arg_min(CASE WHEN entry IS NULL THEN 'None' ELSE short_name END, coalesce(entry, 9223372036854775807)) AS owner,
           arg_min(CASE WHEN entry IS NOT NULL AND NOT coalesce(position <= 11, false) THEN 'Sub' END,
                   coalesce(entry, 9223372036854775807)) AS label
    FROM rows GROUP BY league_id, event
),
fo AS (
    SELECT league_id, owner, dense_rank() OVER (PARTITION BY league_id ORDER BY min(event), owner)::INTEGER AS owner_order
    FROM wk GROUP BY league_id, owner
)
SELECT wk.league_id, wk.event, (SELECT web_name FROM elements WHERE id = 30) AS web_name, wk.points, wk.owner,
       wk.label, fo.owner_order
FROM wk JOIN fo USING (league_id, owner)
