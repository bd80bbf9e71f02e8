-- Match points of bench, started and all rows by owner, by gameweek and by both, per league.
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
),
tagged AS (
    SELECT *, 'all' AS row_set FROM own
    UNION ALL SELECT *, 'started' FROM own WHERE started
    UNION ALL SELECT *, 'bench' FROM own WHERE NOT started
)
SELECT row_set, 'manager' AS grouping, league_id, manager, NULL::INTEGER AS event, count(*)::BIGINT AS matches,
       sum(total_points)::BIGINT AS total_points, sum(minutes)::BIGINT AS minutes
FROM tagged WHERE manager IS NOT NULL GROUP BY row_set, league_id, manager
UNION ALL
SELECT row_set, 'event', league_id, NULL::BIGINT, event, count(*)::BIGINT, sum(total_points)::BIGINT, sum(minutes)::BIGINT
FROM tagged WHERE event IS NOT NULL GROUP BY row_set, league_id, event
UNION ALL
SELECT row_set, 'manager_event', league_id, manager, event, count(*)::BIGINT, sum(total_points)::BIGINT, sum(minutes)::BIGINT
FROM tagged WHERE manager IS NOT NULL AND event IS NOT NULL GROUP BY row_set, league_id, manager, event
