-- Best eleven of each owned squad and gameweek under the position quotas; null when unowned.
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
),
q AS (
    SELECT *,
           row_number() OVER (PARTITION BY league_id, manager, event, position ORDER BY total_points DESC, id) AS pr,
           count(*) OVER (PARTITION BY league_id, manager, event, position) AS pn,
           CASE position WHEN 'GKP' THEN 1 WHEN 'DEF' THEN 3 WHEN 'MID' THEN 2 WHEN 'FWD' THEN 1 END AS mn,
           CASE position WHEN 'GKP' THEN 1 WHEN 'DEF' THEN 5 WHEN 'MID' THEN 5 WHEN 'FWD' THEN 3 END AS mx
    FROM oh WHERE manager IS NOT NULL
),
t AS (
    SELECT *, CASE WHEN mn IS NULL THEN 2 WHEN pr <= mn THEN 0 WHEN pr <= mx THEN 1 ELSE 2 END AS tier FROM q
),
s AS (
    SELECT *, tier < 2 AND row_number() OVER (PARTITION BY league_id, manager, event
                                              ORDER BY tier, total_points DESC, id) <= 11 AS ideal
    FROM t
),
il AS (
    SELECT s.league_id, s.id, s.element, s.event, s.total_points, s.manager AS entry, e.short_name AS manager,
           s.started, s.position, s.web_name, s.ideal
    FROM s LEFT JOIN league_entries e ON e.entry_id = s.manager
    UNION ALL
    SELECT league_id, id, element, event, total_points, NULL::BIGINT, NULL::VARCHAR, started, position, web_name, NULL::BOOLEAN
    FROM oh WHERE manager IS NULL
)
SELECT * FROM il
