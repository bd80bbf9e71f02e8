-- Changes of every squad's scored and benched points, by the day of the fetches that caused them.
WITH fetches AS (
    SELECT DISTINCT league_id, manager AS entry, event, fetched_at, picks, subs,
           CAST(date_trunc('day', fetched_at AT TIME ZONE 'UTC') AS DATE) AS day
    FROM gw_squads JOIN league_entries ON entry_id = manager
), daily AS (
    SELECT * FROM fetches
    QUALIFY row_number() OVER (PARTITION BY entry, event, day ORDER BY fetched_at DESC) = 1
), points AS (
    SELECT element, event, sum(total_points) AS points FROM player_history GROUP BY ALL
), items AS (
    SELECT entry, event, day, p.element AS element,
           CASE WHEN p.position <= 11 THEN 1 ELSE 0 END AS scored,
           CASE WHEN p.position <= 11 THEN 0 ELSE 1 END AS benched
    FROM (SELECT entry, event, day, unnest(picks) AS p FROM daily)
    UNION ALL
    SELECT entry, event, day, s.element_in, 1, -1 FROM (SELECT entry, event, day, unnest(subs) AS s FROM daily)
    UNION ALL
    SELECT entry, event, day, s.element_out, -1, 1 FROM (SELECT entry, event, day, unnest(subs) AS s FROM daily)
), sums AS (
    SELECT entry, event, day, sum(scored * points) AS scored, sum(benched * points) AS benched
    FROM items JOIN points USING (element, event) GROUP BY ALL
), totals AS (
    SELECT league_id, entry, event, day, coalesce(scored, 0) AS scored, coalesce(benched, 0) AS benched
    FROM daily LEFT JOIN sums USING (entry, event, day)
), changes AS (
    SELECT day, league_id, entry, event,
           scored - lag(scored, 1, 0) OVER (PARTITION BY entry, event ORDER BY day) AS scored_change,
           benched - lag(benched, 1, 0) OVER (PARTITION BY entry, event ORDER BY day) AS benched_change
    FROM totals
)
SELECT day, league_id, entry, event, CAST(scored_change AS BIGINT) AS scored_change,
       CAST(benched_change AS BIGINT) AS benched_change
FROM changes WHERE scored_change <> 0 OR benched_change <> 0
