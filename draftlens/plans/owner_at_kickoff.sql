-- The owner of each player in each league at kickoff, by the squads fetched before it.
WITH squads AS (
    SELECT DISTINCT league_id, manager AS entry, event AS squad_event, fetched_at, picks
    FROM gw_squads JOIN league_entries ON entry_id = manager
), kickoffs AS (
    SELECT DISTINCT kickoff_time FROM player_history
), known AS (
    SELECT * FROM kickoffs JOIN squads ON fetched_at < kickoff_time
    QUALIFY row_number() OVER (PARTITION BY kickoff_time, entry ORDER BY squad_event DESC, fetched_at DESC) = 1
), picks AS (
    SELECT kickoff_time, league_id, entry, squad_event, fetched_at, p.element AS element
    FROM (SELECT * EXCLUDE picks, unnest(picks) AS p FROM known)
)
SELECT h.id, league_id, h.element, h.event, entry, squad_event, fetched_at
FROM player_history h JOIN picks USING (element, kickoff_time)
QUALIFY row_number() OVER (PARTITION BY h.id, league_id ORDER BY squad_event DESC, fetched_at DESC, entry) = 1
