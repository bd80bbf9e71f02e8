WITH squads AS (
  SELECT DISTINCT ON (manager, event) * FROM captain_squads ORDER BY manager, event, fetched_at DESC
),
picks AS (SELECT league_id, manager, event, unnest(picks, recursive := true) FROM squads),
scored AS (
  SELECT p.*, coalesce(multiplier, 1) AS times,
    coalesce((SELECT sum(total_points) FROM player_history h WHERE h.element = p.element AND h.event = p.event), 0) AS points
  FROM picks p
),
sums AS (
  SELECT league_id, manager,
    sum(points * times) FILTER (is_captain) AS captain,
    sum(points * times) FILTER (is_vice_captain) AS vice,
    sum(points * (times - 1)) FILTER (times > 1) AS extra
  FROM scored GROUP BY ALL
)
SELECT s.league_id, s.manager AS entry, count(*) AS gameweeks,
  coalesce(any_value(captain), 0)::BIGINT AS captain_points,
  coalesce(any_value(vice), 0)::BIGINT AS vice_captain_points,
  coalesce(any_value(extra), 0)::BIGINT AS extra_points
FROM squads s LEFT JOIN sums USING (league_id, manager)
GROUP BY s.league_id, s.manager
