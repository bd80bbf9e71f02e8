WITH RECURSIVE accepted AS (SELECT DISTINCT ON (id) * FROM trades WHERE state = 'a'),
sides AS (
  SELECT id AS trade_id, 'offered' AS side, league_id, event, offered_entry AS entry,
    list_distinct(list_transform(tradeitems, lambda x: x.element_in)) AS incoming FROM accepted
  UNION ALL
  SELECT id, 'received', league_id, event, received_entry,
    list_distinct(list_transform(tradeitems, lambda x: x.element_out)) FROM accepted
),
squads AS (SELECT DISTINCT ON (manager, event) * FROM gw_squads ORDER BY manager, event, fetched_at DESC),
listed AS (SELECT DISTINCT manager, event, element FROM (SELECT manager, event, unnest(picks, recursive := true) FROM squads)),
kept AS (
  SELECT trade_id, side, entry, s.event, l.element
  FROM (SELECT *, unnest(incoming) AS element FROM sides) s
  JOIN listed l ON l.manager = s.entry AND l.event = s.event AND l.element = s.element
  UNION ALL
  SELECT trade_id, side, entry, l.event, l.element
  FROM kept k JOIN listed l ON l.manager = k.entry AND l.event = k.event + 1 AND l.element = k.element
),
scored AS (
  SELECT trade_id, side, sum(total_points) AS points
  FROM kept k JOIN player_history h ON h.element = k.element AND h.event = k.event GROUP BY ALL
)
SELECT trade_id, side, league_id, event, entry,
  coalesce(len(incoming), 0)::BIGINT AS players, coalesce(points, 0)::BIGINT AS points_after
FROM sides LEFT JOIN scored USING (trade_id, side)
