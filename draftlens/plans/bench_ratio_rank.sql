-- Rank of each gameweek's bench points relative to points scored, over all leagues and gameweeks.
WITH weeks AS (
    SELECT DISTINCT league_id, entry, event, points FROM manager_history JOIN league_entries ON entry_id = entry
), squads AS (
    SELECT manager AS entry, event, picks FROM gw_squads
    QUALIFY row_number() OVER (PARTITION BY manager, event ORDER BY fetched_at DESC) = 1
), picks AS (
    SELECT entry, event, p.element AS element
    FROM (SELECT entry, event, unnest(picks) AS p FROM squads) WHERE p.position > 11
), bench AS (
    SELECT entry, event, sum(total_points) AS bench
    FROM picks JOIN player_history USING (element, event) GROUP BY ALL
), ratios AS (
    SELECT league_id, entry, event,
           CASE WHEN points = 0 OR bench IS NULL THEN 0.0 ELSE CAST(bench AS DOUBLE) / points END AS bench_ratio
    FROM weeks LEFT JOIN bench USING (entry, event)
)
SELECT league_id, entry, event, CAST(bench_ratio AS DOUBLE) AS bench_ratio,
       CAST(rank() OVER (ORDER BY bench_ratio DESC) + (count(*) OVER (PARTITION BY bench_ratio) - 1) / 2.0 AS DOUBLE) AS overall_rank
FROM ratios
