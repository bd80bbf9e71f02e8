-- Best match rows per gameweek and position, up to the squad maximum.
WITH m AS (
    SELECT h.id, h.element, h.event, h.total_points, et.singular_name_short AS position
    FROM player_history h JOIN elements el ON el.id = h.element JOIN element_types et ON et.id = el.element_type
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY event, position ORDER BY total_points DESC, id) AS place
    FROM m WHERE position IN ('GKP', 'DEF', 'MID', 'FWD')
)
SELECT event, position, place::INTEGER AS place, id, element, total_points
FROM r
WHERE place <= CASE position WHEN 'GKP' THEN 1 WHEN 'DEF' THEN 5 WHEN 'MID' THEN 5 ELSE 3 END
