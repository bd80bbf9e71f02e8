WITH scores AS (
  SELECT DISTINCT league_id, entry, short_name, event, points
  FROM manager_history h JOIN league_entries e ON e.entry_id = h.entry
),
results AS (
  SELECT a.league_id, a.entry, a.short_name AS manager,
    count(*) FILTER (a.points > b.points) AS wins,
    count(*) FILTER (a.points = b.points) AS draws,
    count(*) FILTER (a.points < b.points) AS losses
  FROM scores a LEFT JOIN scores b ON a.league_id = b.league_id AND a.event = b.event AND a.entry <> b.entry
  GROUP BY ALL
),
shares AS (SELECT *, (wins + draws / 2) / nullif(wins + draws + losses, 0) AS win_share FROM results)
SELECT *, CASE WHEN win_share IS NOT NULL THEN
  1 + (SELECT count(*) FROM shares x WHERE x.league_id = s.league_id AND x.win_share > s.win_share)
    + ((SELECT count(*) FROM shares x WHERE x.league_id = s.league_id AND x.win_share = s.win_share) - 1) / 2 END AS place
FROM shares s
