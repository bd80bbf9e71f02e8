WITH requests AS (
  SELECT t.*, e.league_id, e.short_name, p.web_name
  FROM (SELECT DISTINCT ON (id) * FROM transactions) t
  JOIN league_entries e ON e.entry_id = t.entry
  LEFT JOIN elements p ON p.id = t.element_in
)
SELECT
  CASE WHEN grouping(entry) = 1 THEN 'event' WHEN grouping(event) = 1 THEN 'entry' ELSE 'entry_event' END AS grouping,
  league_id, entry, event,
  count(DISTINCT element_in) AS players_in,
  count(DISTINCT element_out) AS players_out,
  count(DISTINCT web_name) AS names_in,
  count(DISTINCT kind) AS kinds,
  count(DISTINCT result) AS results,
  count(DISTINCT short_name) AS managers
FROM requests
GROUP BY GROUPING SETS ((league_id, entry), (league_id, event), (league_id, entry, event))
