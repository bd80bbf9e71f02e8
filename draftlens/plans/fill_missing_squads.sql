-- Players of squads that were never fetched, from the last known squad or the draft and the moves since.
WITH latest AS (
    SELECT manager AS entry, event, picks FROM gw_squads
    QUALIFY row_number() OVER (PARTITION BY manager, event ORDER BY fetched_at DESC) = 1
), squads AS (
    SELECT * FROM latest WHERE len(picks) > 0
), missing AS (
    SELECT DISTINCT league_id, entry, event,
           coalesce((SELECT max(s.event) FROM squads s WHERE s.entry = h.entry AND s.event < h.event), 0) AS base_event
    FROM manager_history h JOIN league_entries ON entry_id = entry ANTI JOIN squads q ON q.entry = h.entry AND q.event = h.event
), bases AS (
    SELECT DISTINCT entry, event, p.element AS element FROM (SELECT entry, event, unnest(picks) AS p FROM squads)
    UNION SELECT entry, 0, element FROM draft_choices
), moves AS (
    SELECT DISTINCT id, entry, event, element_in, element_out FROM transactions WHERE result = 'a'
), changes AS (
    SELECT m.*, element, 1 AS change FROM missing m JOIN bases b ON b.entry = m.entry AND b.event = base_event
    UNION ALL
    SELECT m.*, element_in, 1 FROM missing m JOIN moves t ON t.entry = m.entry AND t.event > base_event AND t.event <= m.event
    UNION ALL
    SELECT m.*, element_out, -1 FROM missing m JOIN moves t ON t.entry = m.entry AND t.event > base_event AND t.event <= m.event
)
SELECT league_id, entry, event, element, base_event FROM changes
WHERE element IS NOT NULL GROUP BY ALL HAVING sum(change) >= 1
