-- Share of leagues owning and starting each player per gameweek.
WITH latest AS (
    SELECT manager, event, picks FROM gw_squads
    QUALIFY row_number() OVER (PARTITION BY manager, event ORDER BY fetched_at DESC) = 1
),
lpicks AS (
    SELECT e.league_id, s.manager AS entry, s.event, s.p.element AS element, s.p.position AS position,
           coalesce(s.p.position <= 11, false) AS started
    FROM (SELECT manager, event, unnest(picks) AS p FROM latest) s
    JOIN league_entries e ON e.entry_id = s.manager
),
lg AS (
    SELECT l.event, count(DISTINCT e.league_id) AS leagues
    FROM latest l JOIN league_entries e ON e.entry_id = l.manager GROUP BY l.event
),
o AS (
    SELECT event, element, count(DISTINCT league_id) AS owned_leagues,
           count(DISTINCT CASE WHEN started THEN league_id END) AS started_leagues
    FROM lpicks GROUP BY ALL
)
SELECT o.event, o.element, owned_leagues::BIGINT AS owned_leagues, started_leagues::BIGINT AS started_leagues,
       leagues::BIGINT AS leagues, owned_leagues / leagues AS owned_share, started_leagues / leagues AS started_share
FROM o JOIN lg USING (event)
