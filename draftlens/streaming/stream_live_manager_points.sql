-- Starters' match points per squad once every match row has arrived; 0 for squads without any.
WITH latest AS (
    SELECT * FROM gw_squads
    QUALIFY row_number() OVER (PARTITION BY manager, event ORDER BY fetched_at DESC) = 1
),
sq AS (SELECT e.league_id, l.manager AS entry, l.event, l.picks FROM latest l JOIN league_entries e ON e.entry_id = l.manager),
st AS (SELECT league_id, entry, event, p.element AS element FROM (SELECT *, unnest(picks) AS p FROM sq) WHERE p.position <= 11),
pts AS (
    SELECT st.league_id, st.entry, st.event, sum(h.total_points) AS s, count(*) AS n
    FROM st JOIN player_history h ON h.element = st.element AND h.event = st.event GROUP BY ALL
)
SELECT sq.league_id, sq.entry, sq.event, coalesce(pts.s, 0)::BIGINT AS live_points, coalesce(pts.n, 0)::BIGINT AS matches
FROM sq LEFT JOIN pts ON pts.league_id = sq.league_id AND pts.entry = sq.entry AND pts.event = sq.event
