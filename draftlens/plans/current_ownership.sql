-- Each player's owner in each league at the latest gameweek of the match history.
WITH latest AS (
    SELECT manager, event, picks FROM gw_squads
    QUALIFY row_number() OVER (PARTITION BY manager, event ORDER BY fetched_at DESC) = 1
),
lpicks AS (
    SELECT e.league_id, s.manager AS entry, s.event, s.p.element AS element, s.p.position AS position,
           coalesce(s.p.position <= 11, false) AS started
    FROM (SELECT manager, event, unnest(picks) AS p FROM latest) s
    JOIN league_entries e ON e.entry_id = s.manager
), leagues AS (SELECT DISTINCT league_id FROM league_entries),
own AS (
    SELECT l.league_id, h.id, h.element, h.event, h.total_points, h.minutes,
           p.entry AS manager, p.started
    FROM leagues l CROSS JOIN player_history h
    LEFT JOIN lpicks p ON p.league_id = l.league_id AND p.element = h.element AND p.event = h.event
), cur AS (
    SELECT league_id, element, event, arg_min(manager, (id, manager)) AS owner_entry
    FROM own
    WHERE event = (SELECT max(event) FROM player_history) AND element IN (SELECT id FROM elements)
    GROUP BY ALL
),
curn AS (
    SELECT c.league_id, c.element, c.event, c.owner_entry, e.short_name AS owner
    FROM cur c LEFT JOIN league_entries e ON e.entry_id = c.owner_entry
)
SELECT * FROM curn
