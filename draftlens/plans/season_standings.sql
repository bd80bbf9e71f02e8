-- Final points, last gameweek and average-tie place of each entry in its league.
WITH mh AS (SELECT DISTINCT * FROM manager_history),
k AS (SELECT m.*, e.league_id, e.short_name, e.entry_name FROM mh m JOIN league_entries e ON e.entry_id = m.entry),
f AS (
    SELECT league_id, entry, any_value(short_name) AS manager, any_value(entry_name) AS entry_name,
           arg_max(total_points, (event, total_points))::INTEGER AS final_points,
           max(event)::INTEGER AS last_event, count(DISTINCT event)::BIGINT AS gameweeks
    FROM k GROUP BY league_id, entry
)
SELECT league_id, entry, manager, entry_name, final_points, last_event, gameweeks,
       (rank() OVER (PARTITION BY league_id ORDER BY final_points DESC)
        + (count(*) OVER (PARTITION BY league_id, final_points) - 1) / 2.0)::DOUBLE AS place
FROM f
