-- Transactions once per id with league, manager short name and player names.
WITH r5 AS (
    SELECT t.*, e.league_id, e.short_name AS manager
    FROM (SELECT * FROM transactions QUALIFY row_number() OVER (PARTITION BY id ORDER BY added) = 1) t
    JOIN league_entries e ON e.entry_id = t.entry
)
SELECT r5.id, r5.league_id, r5.entry, r5.manager, r5.event, r5.element_in, r5.element_out,
       r5.kind, r5.result, r5.added, pi.web_name AS player_in, po.web_name AS player_out
FROM r5 LEFT JOIN elements pi ON pi.id = r5.element_in LEFT JOIN elements po ON po.id = r5.element_out
