-- Automatic substitutions of each latest fetch, numbered in list order.
WITH latest AS (
    SELECT * FROM gw_squads
    QUALIFY row_number() OVER (PARTITION BY manager, event ORDER BY fetched_at DESC) = 1
),
x AS (SELECT manager, event, unnest(subs) AS s, generate_subscripts(subs, 1) AS n FROM latest)
SELECT manager, event, n::INTEGER AS seq_per_wk_per_manager, s.element_in AS element_in, s.element_out AS element_out
FROM x
