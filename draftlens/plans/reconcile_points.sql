-- Published totals that disagree with the match or weekly points they summarise.
WITH ps AS (SELECT element, sum(total_points) AS s FROM player_history GROUP BY element),
players AS (
    SELECT 'player' AS "check", el.id AS subject, NULL::INTEGER AS event,
           el.total_points::BIGINT AS published, coalesce(ps.s, 0)::BIGINT AS computed
    FROM elements el LEFT JOIN ps ON ps.element = el.id
),
mh AS (SELECT DISTINCT * FROM manager_history),
managers AS (
    SELECT 'manager' AS "check", entry AS subject, event, total_points::BIGINT AS published,
           (sum(points) OVER (PARTITION BY entry ORDER BY event
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS computed
    FROM mh
)
SELECT * FROM players WHERE published IS DISTINCT FROM computed
UNION ALL
SELECT * FROM managers WHERE published IS DISTINCT FROM computed
