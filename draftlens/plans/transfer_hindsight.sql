-- Accepted moves: incoming player's points while held by the entry against the outgoing player's over the same gameweeks.
WITH r5 AS (
    SELECT t.*, e.league_id
    FROM (SELECT * FROM transactions QUALIFY row_number() OVER (PARTITION BY id ORDER BY added) = 1) t
    JOIN league_entries e ON e.entry_id = t.entry
),
moves AS (SELECT id, league_id, entry, event, element_in, element_out FROM r5 WHERE result = 'a'),
latest AS (
    SELECT manager, event, picks FROM gw_squads
    QUALIFY row_number() OVER (PARTITION BY manager, event ORDER BY fetched_at DESC) = 1
),
hold AS (
    SELECT DISTINCT e.league_id, s.p.element AS element, s.manager AS entry, s.event
    FROM (SELECT manager, event, unnest(picks) AS p FROM latest) s JOIN league_entries e ON e.entry_id = s.manager
),
spells AS (
    SELECT league_id, element, entry, min(event) AS first_event, max(event) AS last_event
    FROM (SELECT *, event - row_number() OVER (PARTITION BY league_id, element, entry ORDER BY event) AS g FROM hold)
    GROUP BY league_id, element, entry, g
),
held AS (
    SELECT m.*, (SELECT max(s.last_event) FROM spells s
                 WHERE s.league_id = m.league_id AND s.element = m.element_in AND s.entry = m.entry
                   AND s.first_event <= m.event AND m.event <= s.last_event) AS held_until
    FROM moves m
),
pts AS (SELECT element, event, sum(total_points) AS p FROM player_history GROUP BY ALL)
SELECT h.id, h.league_id, h.entry, h.event, h.element_in, h.element_out, h.held_until::INTEGER AS held_until,
       coalesce(h.held_until - h.event + 1, 0)::INTEGER AS gameweeks_held,
       coalesce((SELECT sum(p) FROM pts WHERE pts.element = h.element_in AND pts.event BETWEEN h.event AND h.held_until), 0)::BIGINT AS points_in,
       coalesce((SELECT sum(p) FROM pts WHERE pts.element = h.element_out AND pts.event BETWEEN h.event AND h.held_until), 0)::BIGINT AS points_out,
       (coalesce((SELECT sum(p) FROM pts WHERE pts.element = h.element_in AND pts.event BETWEEN h.event AND h.held_until), 0)
        - coalesce((SELECT sum(p) FROM pts WHERE pts.element = h.element_out AND pts.event BETWEEN h.event AND h.held_until), 0))::BIGINT AS gain
FROM held h
