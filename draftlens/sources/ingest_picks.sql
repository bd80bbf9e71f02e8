-- One picks row per slot of each manager-gameweek's latest fetch, with the starter flag.
WITH latest AS (
    SELECT * FROM gw_squads
    QUALIFY row_number() OVER (PARTITION BY manager, event ORDER BY fetched_at DESC) = 1
),
x AS (SELECT manager, event, unnest(picks) AS p FROM latest)
SELECT manager, event, p.element AS element, p.position AS position, p.multiplier AS multiplier,
       p.is_captain AS is_captain, p.is_vice_captain AS is_vice_captain, coalesce(p.position <= 11, false) AS played
FROM x
