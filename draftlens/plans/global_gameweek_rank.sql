-- Weekly scores ranked against all managers of all leagues, per gameweek and overall.
WITH mh AS (SELECT DISTINCT * FROM manager_history),
w AS (
    SELECT m.entry, m.event, e.league_id, max(m.points) AS points
    FROM mh m JOIN league_entries e ON e.entry_id = m.entry GROUP BY ALL
)
SELECT entry, event, league_id, points::INTEGER AS points,
       (rank() OVER (PARTITION BY event ORDER BY points DESC)
        + (count(*) OVER (PARTITION BY event, points) - 1) / 2.0)::DOUBLE AS event_rank,
       (rank() OVER (ORDER BY points DESC) + (count(*) OVER (PARTITION BY points) - 1) / 2.0)::DOUBLE AS overall_rank,
       CASE WHEN count(*) OVER (PARTITION BY event) = 1 THEN 1.0
            ELSE (rank() OVER (PARTITION BY event ORDER BY points) - 1)::DOUBLE / (count(*) OVER (PARTITION BY event) - 1) END
           AS event_percentile
FROM w
