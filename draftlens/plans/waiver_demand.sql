-- Requests per player and gameweek across all leagues.
WITH r5 AS (
    SELECT t.*, e.league_id, e.short_name AS manager
    FROM (SELECT * FROM transactions QUALIFY row_number() OVER (PARTITION BY id ORDER BY added) = 1) t
    JOIN league_entries e ON e.entry_id = t.entry
)
SELECT event, element_in, count(*)::BIGINT AS requests, count(DISTINCT entry)::BIGINT AS entries,
       count(DISTINCT league_id)::BIGINT AS leagues,
       count(*) FILTER (WHERE result = 'a')::BIGINT AS accepted,
       count(*) FILTER (WHERE result IN ('di', 'do'))::BIGINT AS failed,
       count(*) FILTER (WHERE result IS NULL)::BIGINT AS pending
FROM r5 GROUP BY event, element_in
