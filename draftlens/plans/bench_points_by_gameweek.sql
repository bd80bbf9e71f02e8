-- Points, bench points and gameweek rank within the league, per entry and gameweek.
WITH mh AS (
    SELECT * FROM manager_history
    QUALIFY row_number() OVER (PARTITION BY entry, event ORDER BY points) = 1
),
weeks AS (
    SELECT e.league_id, m.entry, m.event, e.short_name AS manager, m.points AS gw_points
    FROM mh m JOIN league_entries e ON e.entry_id = m.entry
),
latest AS (
    SELECT manager, event, picks FROM gw_squads
    QUALIFY row_number() OVER (PARTITION BY manager, event ORDER BY fetched_at DESC) = 1
),
picks AS (
    SELECT manager AS entry, event, p.element AS element, p.position AS position
    FROM (SELECT manager, event, unnest(picks) AS p FROM latest)
),
bench AS (
    SELECT p.entry, p.event, sum(h.total_points) AS points_on_bench
    FROM picks p JOIN player_history h ON h.element = p.element AND h.event = p.event
    WHERE p.position > 11
    GROUP BY ALL
)
SELECT w.league_id, w.entry, w.event, w.manager,
       w.gw_points::INTEGER AS gw_points,
       coalesce(b.points_on_bench, 0)::BIGINT AS points_on_bench,
       trunc(rank() OVER (PARTITION BY w.league_id, w.event ORDER BY w.gw_points DESC)
             + (count(*) OVER (PARTITION BY w.league_id, w.event, w.gw_points) - 1) / 2.0)::INTEGER
           AS gw_rank_by_gw
FROM weeks w LEFT JOIN bench b ON b.entry = w.entry AND b.event = w.event
