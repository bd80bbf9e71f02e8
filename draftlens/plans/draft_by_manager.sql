-- Draft totals per drafting entry within each league.
WITH latest AS (
    SELECT manager, event, picks FROM gw_squads
    QUALIFY row_number() OVER (PARTITION BY manager, event ORDER BY fetched_at DESC) = 1
),
lpicks AS (
    SELECT e.league_id, s.manager AS entry, s.event, s.p.element AS element, s.p.position AS position,
           coalesce(s.p.position <= 11, false) AS started
    FROM (SELECT manager, event, unnest(picks) AS p FROM latest) s
    JOIN league_entries e ON e.entry_id = s.manager
), leagues AS (SELECT DISTINCT league_id FROM league_entries),
own AS (
    SELECT l.league_id, h.id, h.element, h.event, h.total_points, h.minutes,
           p.entry AS manager, p.started
    FROM leagues l CROSS JOIN player_history h
    LEFT JOIN lpicks p ON p.league_id = l.league_id AND p.element = h.element AND p.event = h.event
), cur AS (
    SELECT league_id, element, event, arg_min(manager, (id, manager)) AS owner_entry
    FROM own
    WHERE event = (SELECT max(event) FROM player_history) AND element IN (SELECT id FROM elements)
    GROUP BY ALL
),
curn AS (
    SELECT c.league_id, c.element, c.event, c.owner_entry, e.short_name AS owner
    FROM cur c LEFT JOIN league_entries e ON e.entry_id = c.owner_entry
),
dc AS (
    SELECT d.id, d.league, d.entry, d.element, d.round, d.pick, d.was_auto, d.player_last_name,
           el.web_name AS player, el.total_points AS current_points
    FROM draft_choices d LEFT JOIN elements el ON el.id = d.element
),
dr AS (
    SELECT *, CASE WHEN current_points IS NULL THEN NULL ELSE
           (rank() OVER (PARTITION BY league ORDER BY current_points DESC NULLS LAST)
            + (count(*) OVER (PARTITION BY league, current_points) - 1) / 2.0)::DOUBLE END AS current_points_rank
    FROM dc
),
dpa AS (
    SELECT dr.*, e.short_name AS original_owner, c.owner AS current_owner
    FROM dr LEFT JOIN league_entries e ON e.entry_id = dr.entry
    LEFT JOIN curn c ON c.league_id = dr.league AND c.element = dr.element
)
, ln AS (
    SELECT league, entry, arg_min(player_last_name, (-n, player_last_name)) AS player_last_name FROM (
        SELECT league, entry, player_last_name, count(*) AS n FROM dpa
        WHERE player_last_name IS NOT NULL GROUP BY ALL
    ) GROUP BY ALL
)
SELECT d.league, d.entry, ln.player_last_name, count(*)::BIGINT AS picks, sum(round)::BIGINT AS round_sum,
       count(*) FILTER (WHERE was_auto)::BIGINT AS auto_picks,
       coalesce(sum(current_points), 0)::BIGINT AS current_points,
       coalesce(sum(current_points_rank), 0)::DOUBLE AS current_points_rank
FROM dpa d LEFT JOIN ln ON ln.league = d.league AND ln.entry = d.entry
GROUP BY d.league, d.entry, ln.player_last_name
