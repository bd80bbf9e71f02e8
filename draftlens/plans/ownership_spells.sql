-- Maximal runs of consecutive gameweeks in which one entry held a player, per league.
WITH latest AS (
    SELECT manager, event, picks FROM gw_squads
    QUALIFY row_number() OVER (PARTITION BY manager, event ORDER BY fetched_at DESC) = 1
),
lpicks AS (
    SELECT e.league_id, s.manager AS entry, s.event, s.p.element AS element, s.p.position AS position,
           coalesce(s.p.position <= 11, false) AS started
    FROM (SELECT manager, event, unnest(picks) AS p FROM latest) s
    JOIN league_entries e ON e.entry_id = s.manager
),
hold AS (SELECT DISTINCT league_id, element, entry, event FROM lpicks),
isl AS (
    SELECT *, event - row_number() OVER (PARTITION BY league_id, element, entry ORDER BY event) AS g FROM hold
)
SELECT league_id, element, entry, min(event)::INTEGER AS first_event, max(event)::INTEGER AS last_event,
       (max(event) - min(event) + 1)::INTEGER AS gameweeks
FROM isl GROUP BY league_id, element, entry, g
