-- Waiver outcomes on the dense grid of entries and gameweeks seen in each league.
WITH r5 AS (
    SELECT t.*, e.league_id, e.short_name AS manager
    FROM (SELECT * FROM transactions QUALIFY row_number() OVER (PARTITION BY id ORDER BY added) = 1) t
    JOIN league_entries e ON e.entry_id = t.entry
),
grid AS (
    SELECT a.league_id, a.entry, b.event
    FROM (SELECT DISTINCT league_id, entry FROM r5) a JOIN (SELECT DISTINCT league_id, event FROM r5) b USING (league_id)
),
c AS (
    SELECT entry, event,
           count(*) FILTER (WHERE result = 'a') AS a, count(*) FILTER (WHERE result = 'di') AS di,
           count(*) FILTER (WHERE result = 'do') AS d_o
    FROM r5 WHERE kind = 'w' GROUP BY ALL
),
j AS (
    SELECT g.league_id, g.entry, e.short_name AS manager, g.event,
           coalesce(c.a, 0)::BIGINT AS a, coalesce(c.di, 0)::BIGINT AS di, coalesce(c.d_o, 0)::BIGINT AS d_o
    FROM grid g LEFT JOIN c ON c.entry = g.entry AND c.event = g.event
    LEFT JOIN league_entries e ON e.entry_id = g.entry
)
SELECT league_id, entry, manager, event, a AS accepted, di AS player_in_not_available,
       d_o AS player_out_not_available, di + d_o AS failed,
       round_even(coalesce(CASE WHEN a + di + d_o = 0 THEN NULL ELSE a::DOUBLE / (a + di + d_o) END, 0) * 100, 0) / 100 AS accepted_ratio,
       round_even(coalesce(CASE WHEN a + di = 0 THEN NULL ELSE di::DOUBLE / (a + di) END, 0) * 100, 0) / 100 AS rejected_ratio
FROM j
