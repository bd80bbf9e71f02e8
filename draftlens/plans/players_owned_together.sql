-- Pairs and triples of players listed together by at least 0.5 percent of all squads.
WITH latest AS (
    SELECT manager, event, picks FROM gw_squads SEMI JOIN league_entries ON entry_id = manager
    QUALIFY row_number() OVER (PARTITION BY manager, event ORDER BY fetched_at DESC) = 1
), picks AS (
    SELECT DISTINCT manager, event, p.element AS element
    FROM (SELECT manager, event, unnest(picks) AS p FROM latest) WHERE p.element IS NOT NULL
), total AS (
    SELECT count(*) AS n FROM (SELECT DISTINCT manager, event FROM picks)
), own AS (
    SELECT element, count(*) / (SELECT n FROM total) AS share FROM picks GROUP BY element
), sets AS (
    SELECT a.element AS element_1, b.element AS element_2, CAST(NULL AS BIGINT) AS element_3, count(*) AS squads
    FROM picks a JOIN picks b ON a.manager = b.manager AND a.event = b.event AND a.element < b.element GROUP BY ALL
    UNION ALL
    SELECT a.element, b.element, c.element, count(*)
    FROM picks a JOIN picks b ON a.manager = b.manager AND a.event = b.event AND a.element < b.element
    JOIN picks c ON a.manager = c.manager AND a.event = c.event AND b.element < c.element GROUP BY ALL
)
SELECT element_1, element_2, element_3, squads, squads / n AS share,
       squads / n / (x.share * y.share * coalesce(z.share, 1)) AS lift
FROM sets CROSS JOIN total JOIN own x ON x.element = element_1 JOIN own y ON y.element = element_2
LEFT JOIN own z ON z.element = element_3
WHERE squads * 1000 >= n * 5
