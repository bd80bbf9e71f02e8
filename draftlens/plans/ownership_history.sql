-- Every match row of every known player in every league, with owner and starter flag.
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
), players AS (
    SELECT el.*, t.short_name AS team_short_name, t.name AS team_name, et.singular_name_short AS position
    FROM elements el
    LEFT JOIN teams t ON t.id = el.team
    LEFT JOIN element_types et ON et.id = el.element_type
), oh AS (
    SELECT o.league_id, o.id, o.element, o.event, o.total_points, o.manager, o.started,
           p.team_short_name, p.position, p.web_name, p.total_points AS current_points
    FROM own o JOIN players p ON p.id = o.element
)
SELECT * FROM oh
