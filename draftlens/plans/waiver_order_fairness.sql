WITH waivers AS (
  SELECT t.*, e.league_id
  FROM (SELECT DISTINCT ON (id) * FROM transactions) t JOIN league_entries e ON e.entry_id = t.entry
  WHERE kind = 'w'
),
demand AS (
  SELECT league_id, event, element_in, count(DISTINCT entry) AS demand
  FROM waivers GROUP BY ALL HAVING bool_or(result = 'a')
),
most AS (
  SELECT * FROM demand d
  WHERE demand = (SELECT max(demand) FROM demand x WHERE x.league_id = d.league_id AND x.event = d.event)
),
orders AS (SELECT DISTINCT league_id, o.* FROM waiver_orders o JOIN league_entries e ON e.entry_id = o.entry),
leaders AS (
  SELECT * FROM orders o
  WHERE waiver_pick = (SELECT min(waiver_pick) FROM orders x WHERE x.league_id = o.league_id AND x.event = o.event)
),
asked AS (
  SELECT w.league_id, w.event, w.element_in, coalesce(bool_or(w.result = 'a'), false) AS won
  FROM waivers w JOIN leaders l ON l.entry = w.entry AND l.event = w.event GROUP BY ALL
)
SELECT
  m.league_id, m.event, max(m.demand) AS demand, count(*) AS most_wanted,
  CASE WHEN (m.league_id, m.event) IN (SELECT (league_id, event) FROM leaders) THEN count(a.element_in) END AS asked_by_first,
  CASE WHEN (m.league_id, m.event) IN (SELECT (league_id, event) FROM leaders) THEN count(*) FILTER (a.won) END AS won_by_first
FROM most m LEFT JOIN asked a ON a.league_id = m.league_id AND a.event = m.event AND a.element_in = m.element_in
GROUP BY m.league_id, m.event
