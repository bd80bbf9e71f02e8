-- The stored picks table after all day batches: latest fetch per manager and gameweek, with its time.
WITH latest AS (
    SELECT * FROM gw_squads
    QUALIFY row_number() OVER (PARTITION BY manager, event ORDER BY fetched_at DESC) = 1
),
x AS (SELECT manager, event, fetched_at, unnest(picks) AS p FROM latest)
SELECT manager, event, p.element AS element, p.position AS position,
       coalesce(p.position <= 11, false) AS played, fetched_at
FROM x
