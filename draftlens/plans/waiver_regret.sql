-- Points that players missed by failed waivers scored in that gameweek and the four after it.
WITH requests AS (
    SELECT DISTINCT t.id, league_id, entry, event, element_in AS element, kind, result
    FROM transactions t JOIN league_entries ON entry_id = entry
), missed AS (
    SELECT league_id, entry, event, element, count(*) AS failed_waivers
    FROM requests r WHERE kind = 'w' AND result IN ('di', 'do') AND NOT EXISTS (
        SELECT 1 FROM requests a WHERE a.result = 'a' AND a.entry = r.entry AND a.event = r.event AND a.element = r.element)
    GROUP BY ALL
)
SELECT league_id, entry, event, element, failed_waivers, CAST(coalesce((
    SELECT sum(total_points) FROM player_history h
    WHERE h.element = m.element AND h.event BETWEEN m.event AND m.event + 4), 0) AS BIGINT) AS points_missed
FROM missed m
